"""Word shingling and PartEnum signatures. Any two similar shingle sets share at least one signature.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006. The shingle domain is partitioned into
parts, and each part into subparts. A signature is a set's projection onto all but one subpart of a part. One shingle
that differs between two sets changes all but one signature of its part, and it takes two to change them all.

There are more parts than this guarantee requires, so each set keeps only the signatures with the most shingles: enough
that the maximum symmetric difference can't change them all. All sets rank signatures the same way, so two similar sets
both keep their top-ranked common signature. This filters out empty signatures, which unrelated sets would share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from changelake.llm.batches import lengths_to_offsets
from changelake.llm.hashing import mix64

# Size bands end at powers of two, starting with this exponent. A pair is matched in the band of its larger set.
_FIRST_BAND = 6
_PARTS_PER_NEEDED_PART = 1.75
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for matching sets of ``width``-word shingles with Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 75
    subparts: int = 3

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100 or self.subparts < 2:
            raise ValueError(
                "need a width from 1, a percentage from 1 to 100 and at least two subparts"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles, after ASCII lowercasing.

        Words are split on ASCII whitespace. Fewer than ``width`` words produce one shingle; no words produce none.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        num_shingles = max(len(words) - self.width + 1, 1)
        shingle_hashes = word_hashes[:num_shingles]
        for offset in range(1, min(self.width, len(words))):
            shingle_hashes = (
                shingle_hashes * _ODD_MULTIPLIER
                + word_hashes[offset : offset + num_shingles]
            )
        sorted_hashes = np.sort(mix64(shingle_hashes))
        return np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """Return a set's signatures for its own size band and the bands of any larger sets it could match."""
        if not len(shingles):
            return shingles
        max_match_size = len(shingles) * 100 // self.percent
        first, last = (
            max((size - 1).bit_length(), _FIRST_BAND)
            for size in (len(shingles), max_match_size)
        )
        return np.concatenate(
            [
                self._in_band(shingles, band, max_match_size)
                for band in range(first, last + 1)
            ]
        )

    def _max_difference(self, size: int, other_size: int) -> int:
        """Return the maximum size of the symmetric difference of two matching sets of at most these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _in_band(
        self, shingles: np.ndarray, band: int, max_match_size: int
    ) -> np.ndarray:
        band_limit = 1 << band
        num_parts = (
            int(
                _PARTS_PER_NEEDED_PART
                * self._max_difference(band_limit, band_limit)
                / 2
            )
            + 1
        )
        num_cells = num_parts * self.subparts
        counts = np.bincount(
            ((shingles >> 32) * num_cells >> 32).view(np.int64), minlength=num_cells
        )
        # Each cell is a range of the sorted hashes. A group of cells is fingerprinted by the sum of its hashes.
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
        sums = np.diff(prefix_sums[lengths_to_offsets(counts)]).reshape(
            self.subparts, num_parts
        )
        counts = counts.reshape(self.subparts, num_parts)
        fingerprints = sums.sum(axis=0) - sums
        sizes = counts.sum(axis=0) - counts

        ranks = np.arange(num_cells).reshape(sizes.shape) - sizes * num_cells
        # A part's first and last signatures each add one to the differences needed to change all selected signatures.
        boundary_ranks = np.concatenate([ranks.min(axis=0), ranks.max(axis=0)])
        max_difference = self._max_difference(
            len(shingles), min(max_match_size, band_limit)
        )
        selected = np.flatnonzero(
            ranks <= np.partition(boundary_ranks, max_difference)[max_difference]
        )
        return mix64(
            fingerprints.ravel()[selected] + (selected << 6 | band).view(np.uint64)
        )
