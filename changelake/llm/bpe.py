"""Byte-level byte-pair encoding (BPE) and decoding, run as DuckDB queries within each partition.

Texts are split into words, and each distinct word in a batch is exploded into one row per token position. A
recursive query joins these rows to the merge table and merges each word's leftmost lowest-rank pair until no
mergeable pairs remain. Decoding joins token ids to the vocabulary and concatenates their bytes in order.

No shuffle is required, and each task holds either a bounded number of bytes or one full text in memory.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from changelake.llm.batches import (
    slice_by_size,
    slice_by_bytes,
    lengths_to_offsets,
    release_memory,
    build_output_schema,
    select_texts,
)

# Pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace. Merges never cross matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# The query rewrites the whole word on every merge, which is quadratic. Longer words use a heap-based equivalent.
MAX_QUERY_WORD_LENGTH = 256

_TEXT_BYTES_PER_BATCH = 20 << 20
_WORD_BYTES_PER_QUERY = 256 << 10
_TOKENS_PER_QUERY = 150_000

# Each merge drops the pair's left row and writes the merged token, whose id is the pair's rank, to the right row.
_APPLY_MERGES_SQL = """
WITH RECURSIVE state(word, position, token, next_token, is_final) AS (
    SELECT word, position, token, next_token, false FROM positions
    UNION ALL (
        WITH lowest AS (
            SELECT word, min(rank::BIGINT << 32 | position) AS rank_and_position
            FROM state JOIN merges ON token = left_token AND next_token = right_token
            WHERE NOT is_final
            GROUP BY word
        ), chosen AS (
            SELECT word, (rank_and_position >> 32)::INT AS merged, (rank_and_position & 4294967295)::INT AS place
            FROM lowest
        )
        SELECT word,
               if(position > place, position - 1, position),
               if(position = place + 1, merged, token),
               if(position = place - 1, merged, next_token),
               place IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT is_final AND position IS DISTINCT FROM place
    )
)
SELECT word, token FROM state WHERE is_final ORDER BY word, position
"""

_CONCAT_BYTES_SQL = """
SELECT line, unhex(string_agg(coalesce(hex_bytes, hex(chr(65533))), '' ORDER BY position)) AS decoded
FROM tokens LEFT JOIN vocabulary USING (token)
GROUP BY line
"""


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: ``tokens`` and their bytes, the pairwise ``merges``, and the token id of each single byte."""

    tokens: pa.Table
    merges: pa.Table
    byte_tokens: np.ndarray

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """Build a vocabulary from a map of token bytes to rank (the token id). All 256 single bytes are required."""
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        return cls(
            pa.table(
                {
                    "token": pa.array(ranks.values(), pa.int32()),
                    "hex_bytes": [token.hex() for token in ranks],
                }
            ),
            pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T),
                names=["left_token", "right_token", "rank"],
            ),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        )

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Load a vocabulary from a local rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            return cls.from_ranks(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, file)
                }
            )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's full ``text`` and return ``doc_id`` and ``token_ids``, without special tokens.

    Null or empty text yields no tokens. Rows with a null ``doc_id`` and duplicate rows are preserved.
    """
    texts = select_texts(docs)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with Codec(vocabulary) as codec:
            for doc_ids, token_ids in codec.encode_batches(batches):
                yield pa.record_batch({"doc_id": doc_ids, "token_ids": token_ids})

    return texts.mapInArrow(
        encode_partition, build_output_schema(texts, ["doc_id"], "token_ids array<int>")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and the ``decoded`` bytes.

    A null or empty list decodes to empty bytes. Null or unknown token ids decode to the bytes of U+FFFD.
    """
    tokens_df = encoded.selectExpr(
        "doc_id", "coalesce(cast(token_ids AS array<int>), array()) AS token_ids"
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with Codec(vocabulary) as codec:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "decoded": codec.decode(batch["token_ids"]),
                    }
                )

    return tokens_df.mapInArrow(
        decode_partition, build_output_schema(tokens_df, ["doc_id"], "decoded binary")
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` followed by :func:`decode` in a single task.

    Returns ``doc_id``, ``packed_ids`` (little-endian uint32, the format training jobs read) and the
    bytes ``decoded`` from those ids.
    """
    texts = select_texts(docs)

    def round_trip_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with Codec(vocabulary) as codec:
            for doc_ids, ids in codec.encode_batches(batches):
                packed = _from_byte_buffers(
                    ids.flatten().to_numpy().astype("<u4"),
                    4 * lengths_to_offsets(ids.value_lengths()),
                    pa.binary(),
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "packed_ids": packed,
                        "decoded": codec.decode(ids),
                    }
                )

    return texts.mapInArrow(
        round_trip_partition,
        build_output_schema(texts, ["doc_id"], "packed_ids binary, decoded binary"),
    )


class Codec:
    """Per-task BPE encoder and decoder, backed by in-memory DuckDB vocabulary and merge tables."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._ranks: dict[tuple[int, int], int] = {}
        self._db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._db.from_arrow(vocabulary.tokens).create("vocabulary")
        self._db.from_arrow(vocabulary.merges).create("merges")

    def __enter__(self) -> Codec:
        release_memory()
        return self

    def __exit__(self, *_) -> None:
        self._db.close()
        release_memory()

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """Yield the ``doc_id`` and token ids of each ``text``, in chunks with a bounded number of tokens."""
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _TEXT_BYTES_PER_BATCH):
                doc_ids = batch["doc_id"][chunk]
                texts = batch["text"][chunk]
                phrase_codes, distinct_phrases = _factorize(_split_phrases(texts))
                word_codes, distinct_words = _factorize(_split_words(distinct_phrases))
                phrase_tokens = _substitute(
                    word_codes, self._encode_words(distinct_words)
                )
                release_memory()
                for output_chunk in slice_by_bytes(texts):
                    yield doc_ids[output_chunk], _substitute(
                        phrase_codes[output_chunk], phrase_tokens
                    )

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        decoded = [b""] * len(token_ids)
        for chunk in slice_by_size(
            token_ids.value_lengths().to_numpy(), _TOKENS_PER_QUERY
        ):
            row_indices = pc.list_parent_indices(token_ids[chunk]).cast(pa.int32())
            positions = np.arange(len(row_indices), dtype=np.int32)
            tokens = pa.table(
                {
                    "line": row_indices,
                    "position": positions,
                    "token": token_ids[chunk].flatten(),
                }
            )
            for row_index, data in (
                self._db.register("tokens", tokens)
                .execute(_CONCAT_BYTES_SQL)
                .fetchall()
            ):
                decoded[chunk.start + row_index] = data
        return pa.array(decoded, pa.binary())

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        is_long = pc.binary_length(words).to_numpy() > MAX_QUERY_WORD_LENGTH
        short_words = words.filter(~is_long)
        short_tokens = [
            self._contract_by_query(short_words[chunk])
            for chunk in slice_by_bytes(short_words, _WORD_BYTES_PER_QUERY)
        ]
        long_tokens = [
            self._contract_by_heap(word.encode())
            for word in words.filter(is_long).to_pylist()
        ]
        combined = pa.concat_arrays(
            [*short_tokens, pa.array(long_tokens, pa.list_(pa.int32()))]
        )
        return combined.take(
            np.argsort(np.argsort(is_long, kind="stable"), kind="stable")
        )

    def _contract_by_query(self, words: pa.StringArray) -> pa.ListArray:
        data, offsets = _to_byte_buffers(words)
        token = self._vocabulary.byte_tokens[data]
        next_token = np.roll(token, -1)
        next_token[offsets[1:] - 1] = -1
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        position = (np.arange(len(data)) - offsets[word]).astype(np.int32)
        positions = pa.table(
            {
                "word": word,
                "position": position,
                "token": token,
                "next_token": next_token,
            }
        )
        merged = (
            self._db.register("positions", positions)
            .execute(_APPLY_MERGES_SQL)
            .fetchnumpy()
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(merged["word"], np.arange(len(words) + 1)), merged["token"]
        )

    def _contract_by_heap(self, word: bytes) -> list[int]:
        if not self._ranks:
            left_tokens, right_tokens, ranks = (
                self._vocabulary.merges.to_pydict().values()
            )
            self._ranks = dict(zip(zip(left_tokens, right_tokens), ranks))
        # Doubly linked list with a None sentinel at each end. Removed nodes also hold None, which matches no merge.
        tokens = [None, *self._vocabulary.byte_tokens[list(word)].tolist(), None]
        prev_index = list(range(-1, len(tokens) - 1))
        next_index = list(range(1, len(tokens) + 1))
        heap: list[tuple[int, int]] = []

        def get_pair_rank(left: int) -> int | None:
            return self._ranks.get((tokens[left], tokens[next_index[left]]))

        def push_pair(left: int) -> None:
            if (rank := get_pair_rank(left)) is not None:
                heapq.heappush(heap, (rank, left))

        for position in range(1, len(word)):
            push_pair(position)
        while heap:
            merged_token, left = heapq.heappop(heap)
            if get_pair_rank(left) == merged_token:
                right = next_index[left]
                tokens[left], tokens[right] = merged_token, None
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_pair(prev_index[left])
                push_pair(left)
        return [token for token in tokens if token is not None]


def _split_phrases(texts: pa.StringArray) -> pa.ListArray:
    """Split texts before each space followed by non-whitespace, where ``SPLIT_PATTERN`` always starts a new word.

    The regex is slow, so this lets it run on distinct phrases only.
    """
    data, offsets = _to_byte_buffers(texts)
    is_non_whitespace = np.arange(256) > ord(" ")
    is_non_whitespace[list(_UNICODE_SPACE_LEAD_BYTES)] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_whitespace[data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets),
        _from_byte_buffers(data, boundaries, pa.string()),
    )


def _split_words(phrases: pa.StringArray) -> pa.ListArray:
    find_words = regex.compile(SPLIT_PATTERN).findall
    list_type = pa.list_(pa.string())
    chunks = slice_by_bytes(phrases, _WORD_BYTES_PER_QUERY)
    word_arrays = [
        pa.array(
            list(map(find_words, phrases[chunk].to_numpy(zero_copy_only=False))),
            list_type,
        )
        for chunk in chunks
    ]
    return pa.chunked_array(word_arrays, list_type).combine_chunks()


def _factorize(lists: pa.ListArray) -> tuple[pa.ListArray, pa.Array]:
    """Dictionary-encode the list elements and return the lists of codes and the distinct values they index."""
    encoded = lists.values.dictionary_encode()
    return pa.ListArray.from_arrays(lists.offsets, encoded.indices), encoded.dictionary


def _substitute(codes: pa.ListArray, replacements: pa.ListArray) -> pa.ListArray:
    """Replace each code with the list it indexes in ``replacements``, flattening the result within each row."""
    expanded = replacements.take(codes.flatten())
    return pa.ListArray.from_arrays(
        expanded.offsets.take(lengths_to_offsets(codes.value_lengths())),
        expanded.values,
    )


def _to_byte_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    _, offset_buffer, data = (texts := texts.cast(pa.string())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
