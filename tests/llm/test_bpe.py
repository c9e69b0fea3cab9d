from __future__ import annotations

import base64
import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from changelake.llm import bpe, queries
from tests.llm.support import documents, generate_text, read_parquet_rows, table
from tests.support.compare import collect_sorted_values

EDGE_CASE_TEXTS = [
    "",
    " ",
    "it's we'LL  they've'd ''s",
    "a   b \n\n c\t\td  e   f　 \u0085g \x1c \x00h  ",
    "<|endoftext|> 12345 3.14 ½ ٣٤",
    "日本語のテキスト、Привет мир 👩‍👩‍👧 é",
    "a" * bpe.MAX_QUERY_WORD_LENGTH,
    "a" * (bpe.MAX_QUERY_WORD_LENGTH + 1),
    "=" * 50_001 + " " * 3000 + "x",
    generate_text(5000, 1).replace(" ", ""),
]


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"]) / queries.RANK_FILE


@pytest.fixture(scope="module")
def vocabulary(rank_file):
    return bpe.Vocabulary.read(rank_file)


@pytest.fixture(scope="module")
def expected_ids(rank_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, rank_file.read_text().splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_random_and_edge_case_texts_match_tiktoken_and_round_trip(
    vocabulary, expected_ids
):
    rng = random.Random(0)
    fragments = [*"aab  \n\t's1.é漢   ", "ll", "the", "😀"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)),
    ]
    batch = pa.record_batch(
        {"doc_id": range(len(texts) + 1), "text": ["skipped", *texts]}
    )[1:]
    with bpe.Codec(vocabulary) as codec:
        ids = pa.concat_arrays(
            [batch_ids for _, batch_ids in codec.encode_batches([batch])]
        )
        assert ids.to_pylist() == list(map(expected_ids, texts))
        assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("repeats", [1, 200])
def test_merges_leftmost_lowest_rank_pair_first_including_newly_formed_pairs(repeats):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aaa": 256, b"aa": 257}
    batch = pa.record_batch({"doc_id": [0], "text": ["aaaab" * repeats]})
    with bpe.Codec(bpe.Vocabulary.from_ranks(ranks)) as codec:
        ((_, ids),) = codec.encode_batches([batch])
    assert ids.to_pylist() == [[256, ord("a"), ord("b")] * repeats]


def test_round_trip_handles_null_empty_long_and_duplicate_rows(
    spark, vocabulary, expected_ids
):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(600_000, 2)),
        (None, "no id"),
    ]
    encoded_df = bpe.encode(documents(spark, rows), vocabulary)
    assert collect_sorted_values(encoded_df, "doc_id", "token_ids") == [
        (doc_id, expected_ids(text or "")) for doc_id, text in rows
    ]
    decoded = collect_sorted_values(
        bpe.decode(encoded_df, vocabulary), "doc_id", "decoded"
    )
    assert decoded == [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert collect_sorted_values(
        bpe.round_trip(documents(spark, rows[:2]), vocabulary), "packed_ids"
    ) == [b"", b""]
    assert bpe.round_trip(documents(spark, []), vocabulary).isEmpty()


def test_unknown_ids_and_invalid_utf8_become_replacement_characters(
    spark, vocabulary, expected_ids
):
    encoded_df = table(
        spark,
        [(1, None), (2, [*expected_ids("a"), None, -5])],
        "doc_id long, token_ids array<int>",
    )
    assert collect_sorted_values(bpe.decode(encoded_df, vocabulary), "decoded") == [
        b"",
        "a��".encode(),
    ]
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, cast(X'61FF' AS string) AS text")
    assert collect_sorted_values(
        bpe.round_trip(invalid_utf8_df, vocabulary), "decoded"
    ) == ["a�".encode()]


def test_token_digests_match_reference_on_sample_documents(
    spark, data_dirs, expected_ids
):
    def build_expected_row(doc):
        ids = expected_ids(doc["text"])
        payloads = (struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode())
        return doc["doc_id"], len(ids), *(sha256(data).hexdigest() for data in payloads)

    result_df = queries.token_digests(spark, data_dirs["sample"])
    assert collect_sorted_values(result_df, *result_df.columns) == sorted(
        map(build_expected_row, read_parquet_rows(data_dirs["sample"], "documents"))
    )
