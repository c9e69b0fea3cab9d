"""Hot key detection and skew-aware joins.

Inputs with a small storage size skip skew detection. Larger inputs are counted and sampled, which reads only their
key and sort columns. Sampling affects how the work is partitioned, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.columns import count_below
from changelake.functions.frames import estimate_input_bytes
from changelake.scratch import materialize, scratch_folder, write_partitioned
from changelake.session import cached, splits_of_at_most
from changelake.settings import TASK_ROWS

# Approximate limit on the number of hot key buckets; on larger input the buckets grow instead.
# This bounds the sample size, the number of hot keys and the broadcast size regardless of data volume.
MAX_BUCKETS = 16_384
SAMPLES_PER_BUCKET = 32

_STORED_BYTES_PER_ROW = 100
# Decoding a split of the usual size takes minutes, so a few straggler tasks would leave all other cores idle.
_EXPENSIVE_SCAN_SPLIT_BYTES = 8 << 20
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated input size of ``rows`` is small enough for a single task."""
    return (
        estimate_input_bytes(rows)
        <= TASK_ROWS.get(rows.sparkSession) * _STORED_BYTES_PER_ROW
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if the input is large enough to be sampled, to avoid expensive recomputation."""
    return rows if is_small(rows) else materialize(rows)


@contextmanager
def held(rows: DataFrame, partition_by: str) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse by several actions that each filter on the ``partition_by`` column.

    Small inputs are cached. Larger ones are written to shared scratch space, partitioned by that column, and
    removed when the context exits.
    """
    if is_small(rows):
        with cached(rows):
            yield rows
        return
    folder = scratch_folder(rows.sparkSession, "held")
    try:
        with splits_of_at_most(rows.sparkSession, _EXPENSIVE_SCAN_SPLIT_BYTES):
            write_partitioned(rows, folder / "rows", partition_by)
        yield rows.sparkSession.read.schema(rows.schema).parquet(
            (folder / "rows").path
        ).select(rows.columns)
    finally:
        folder.remove()


@dataclass(frozen=True)
class HotKeys:
    """A predicate matching hot key rows (``holds``) and their bucket ID (``piece``), non-decreasing in sort order."""

    holds: Column
    piece: Column


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> HotKeys | None:
    """Find the keys of ``rows`` that fill at least two buckets, or return None if there are none.

    Ties in ``order_by`` are broken by a random salt, so even duplicate rows are spread across buckets. This makes
    ``piece`` nondeterministic, so it must be materialized before it is used as a shuffle key.
    """
    if is_small(rows):
        return None
    row_count = rows.count()
    bucket_size = max(TASK_ROWS.get(rows.sparkSession), row_count // MAX_BUCKETS)
    if row_count < 2 * bucket_size:
        return None

    key_hash = F.xxhash64(F.lit(0), *keys)
    sort_key = F.struct(key_hash.alias("_key"), *order_by, F.rand(seed=1).alias("_lot"))
    samples_per_bucket = min(SAMPLES_PER_BUCKET, bucket_size)
    sample = (
        rows.select(*keys, *order_by)
        .sample(fraction=samples_per_bucket / bucket_size, seed=0)
        .select(sort_key.alias("place"))
    )
    bounds = _bucket_boundaries(sample, samples_per_bucket)
    hot_hashes, num_bounds, bounds_json = bounds.select(
        F.array_distinct("places._key"),
        F.size("places"),
        F.to_json("places", _MICROSECOND_TIMESTAMP_OPTIONS),
    ).first()
    if not num_bounds:
        return None
    sorted_bounds = F.from_json(
        F.lit(bounds_json),
        bounds.schema["places"].dataType,
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )
    bucket_id = F.transform(
        F.array(sort_key), lambda x: count_below(sorted_bounds, num_bounds, x)
    )[0]
    return HotKeys(key_hash.isin(hot_hashes), bucket_id)


def _bucket_boundaries(sample: DataFrame, samples_per_bucket: int) -> DataFrame:
    """Return one row of sorted bucket upper bounds (``places``), omitting any followed by less than a full bucket."""
    key_window = Window.partitionBy("place._key")
    ranked = sample.withColumns(
        {
            "rank": F.row_number().over(key_window.orderBy("place")),
            "samples": F.count("*").over(key_window),
        }
    )
    upper_bounds = ranked.where(
        f"rank % {samples_per_bucket} = 0 AND rank + {samples_per_bucket} <= samples"
    )
    return upper_bounds.agg(F.sort_array(F.collect_list("place")).alias("places"))


def lookup_join(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``facts`` to a lookup table with one row per join key.

    Lookup rows for hot keys are broadcast, so the fact rows with those keys are not shuffled.
    """
    return join_with_hot_keys(find_hot_keys(facts, keys), facts, lookup, keys)


def join_with_hot_keys(
    hot_keys: HotKeys | None, facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a :func:`lookup_join` with precomputed ``hot_keys``."""
    keys = list(keys)
    if any(dict(facts.dtypes)[key] != dict(lookup.dtypes)[key] for key in keys):
        raise TypeError(
            f"hot keys are known by their hash, so {keys} must have the same types on both sides"
        )
    if hot_keys is None:
        return facts.join(lookup, keys, "left")
    lookup = materialize(lookup)
    shuffle_joined = facts.where(~hot_keys.holds).join(lookup, keys, "left")
    broadcast_joined = facts.where(hot_keys.holds).join(
        F.broadcast(lookup.where(hot_keys.holds)), keys, "left"
    )
    return shuffle_joined.union(broadcast_joined)
