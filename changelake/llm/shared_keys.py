"""Find keys shared by multiple documents, in data where most keys occur in only one.

Keys are shuffled as packed arrays. Each batch sends at most two occurrences of a key to that key's shard. Further
occurrences are flagged as shared and partitioned by document id instead, so hot keys cannot skew a shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from changelake.llm.batches import slice_by_bytes
from changelake.llm.hashing import mix64

KeyExtractor = Callable[[bytes], np.ndarray]

_TEXT_BYTES_PER_BATCH = 12 << 20
_KEYS_PER_SHARD = 1 << 18


def find_shared_keys(
    texts: DataFrame, extract_keys: KeyExtractor, expected_keys: int
) -> DataFrame:
    """Return a (``doc_id``, ``key``) row for each document key that also occurs in another input row.

    ``texts`` has a long ``doc_id`` and a binary ``text``. ``extract_keys`` must map a text to distinct, uniformly
    distributed unsigned 64-bit keys. ``expected_keys`` is the estimated total and only affects the shard count.
    """

    def list_shared(shard: pa.Table) -> pa.Table:
        return pa.table(list(_find_shared_in_shard(shard)), names=["doc_id", "key"])

    return _group_by_shard(texts, extract_keys, expected_keys).applyInArrow(
        list_shared, "doc_id long, key long"
    )


def count_shared_keys(
    texts: DataFrame, extract_keys: KeyExtractor, expected_keys: int
) -> DataFrame:
    """Count the :func:`find_shared_keys` rows per ``doc_id`` as ``shared``. Documents with none are omitted."""

    def count_shared(shard: pa.Table) -> pa.Table:
        return pa.table(
            list(np.unique(_find_shared_in_shard(shard)[0], return_counts=True)),
            names=["doc_id", "shared"],
        )

    counts = _group_by_shard(texts, extract_keys, expected_keys).applyInArrow(
        count_shared, "doc_id long, shared long"
    )
    return counts.groupBy("doc_id").agg(F.sum("shared").alias("shared"))


def _group_by_shard(
    texts: DataFrame, extract_keys: KeyExtractor, expected_keys: int
) -> GroupedData:
    num_shards = math.ceil(expected_keys / _KEYS_PER_SHARD) or 1

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _TEXT_BYTES_PER_BATCH):
                keys = [extract_keys(text) for text in batch["text"][chunk].to_pylist()]
                doc_ids = np.repeat(
                    batch["doc_id"][chunk].to_numpy(),
                    [len(doc_keys) for doc_keys in keys],
                )
                yield _pack_keys_by_shard(np.concatenate(keys), doc_ids, num_shards)

    # Shard assignment depends on batch contents, so sort to ensure that task retries produce the same batches.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    packed_keys = sorted_texts.mapInArrow(
        assign_shards,
        "shard long, is_shared boolean, keys array<long>, doc_ids array<long>",
    )
    return packed_keys.groupBy("shard")


def _pack_keys_by_shard(
    keys: np.ndarray, doc_ids: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    key_order = np.argsort(keys)
    is_shared = np.zeros(len(keys), bool)
    is_shared[key_order[2:]] = keys[key_order[2:]] == keys[key_order[:-2]]
    shard_ids = (
        np.where(is_shared, mix64(doc_ids.view(np.uint64)), keys) % num_shards
    ).view(np.int64)
    group_order = np.argsort(group_ids := 2 * shard_ids + is_shared, kind="stable")
    group_starts = np.flatnonzero(np.diff(group_ids[group_order], prepend=-1))
    offsets = np.append(group_starts, len(group_order))
    first_indices = group_order[group_starts]
    return pa.record_batch(
        {
            "shard": shard_ids[first_indices],
            "is_shared": is_shared[first_indices],
            "keys": pa.ListArray.from_arrays(offsets, keys.view(np.int64)[group_order]),
            "doc_ids": pa.ListArray.from_arrays(offsets, doc_ids[group_order]),
        }
    )


def _find_shared_in_shard(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, doc_ids = (
        pc.list_flatten(shard[name]).to_numpy() for name in ("keys", "doc_ids")
    )
    is_shared = np.repeat(
        shard["is_shared"].to_numpy(), pc.list_value_length(shard["keys"]).to_numpy()
    )
    key_order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[key_order]) == 0)
    is_shared[key_order[duplicate_indices]] = is_shared[
        key_order[duplicate_indices + 1]
    ] = True
    return doc_ids[is_shared], keys[is_shared]
