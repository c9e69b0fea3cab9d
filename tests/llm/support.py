"""Builders for small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.messages import create_df

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu we xi yo zu é ün".split()

# Output and intermediate column names used by the operators, added to inputs to expose name collisions.
CLASHING_COLUMNS = """
    a b block bytes digest found host id key label n_shingles path payload point rule score shingle size stack strength
    token_ids value verdict words wrapper
""".split()


def generate_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    return " ".join(generate_words(count, seed))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with a few partitions, adding any ``CLASHING_COLUMNS`` missing from the schema."""
    names = [column.split()[0] for column in schema.split(", ")]
    df = create_df(spark, [dict(zip(names, row)) for row in rows], schema)
    return df.withColumns(
        {name: F.lit("clash") for name in CLASHING_COLUMNS if name not in names}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string, lang string")


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, label int")


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "page_id long, url string, html string")


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
