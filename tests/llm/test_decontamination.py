from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from changelake.llm import queries
from changelake.llm.decontamination import (
    MAX_WEIGHT,
    MatchConfig,
    drop_contaminated,
    find_contamination,
    build_hamming_index,
    hamming_join,
)
from tests.llm.support import (
    documents,
    generate_words,
    generate_text,
    read_parquet_rows,
    table,
)
from tests.support.compare import collect_sorted_values


def benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string")


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(*(words[offset:] for offset in range(5))))


def find_matches_brute_force(texts, items):
    """Return the best window per (text, item) pair whose weighted Jaccard similarity is at least 0.75."""
    item_frequencies = Counter(
        shingle for item in items for shingle in set(shingles(item))
    )

    def sum_weights(shingle_set):
        idfs = (
            math.log(1 + len(items) / (item_frequencies[shingle] or 1), 1 + len(items))
            for shingle in shingle_set
        )
        return sum(math.ceil(idf * MAX_WEIGHT) for idf in idfs)

    matches = []
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for item_id, item_shingles in enumerate(map(shingles, items)):
            windows = [
                set(doc_shingles[start : start + len(item_shingles)])
                for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1)
            ]
            similarities = [
                sum_weights(window & set(item_shingles))
                / sum_weights(window | set(item_shingles))
                for window in windows
            ]
            if max(similarities) >= 0.75:
                matches.append(
                    (
                        doc_id,
                        item_id,
                        max(similarities),
                        similarities.index(max(similarities)),
                    )
                )
    return matches


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=3, blocks=4)])
def test_hamming_join_returns_exactly_the_pairs_within_radius(spark, matching):
    rng = random.Random(0)
    indexed = [rng.getrandbits(64) for _ in range(20)]
    bit_flips = (
        rng.sample(range(64), matching.radius + rng.randint(-1, 1)) for _ in range(600)
    )
    probes = [rng.choice(indexed) ^ sum(1 << bit for bit in bits) for bits in bit_flips]

    def create_fingerprints_df(id_column, fingerprints):
        rows = [
            (row_id, 1, fingerprint - 2**63)
            for row_id, fingerprint in enumerate(fingerprints)
        ]
        return spark.createDataFrame(
            rows, f"{id_column} long, size int, fingerprint long"
        )

    matches_df = hamming_join(
        create_fingerprints_df("probe", probes),
        build_hamming_index(create_fingerprints_df("item", indexed), matching),
        matching,
    )
    distances = [
        (i, j, (a ^ b).bit_count())
        for i, a in enumerate(probes)
        for j, b in enumerate(indexed)
    ]
    assert collect_sorted_values(matches_df, "probe", "item", "distance") == [
        pair for pair in distances if pair[2] <= matching.radius
    ]


@pytest.mark.parametrize("broadcast_values", [0, 10**6])
def test_exact_edited_and_partial_matches_agree_with_brute_force(
    spark, broadcast_values
):
    rng = random.Random(1)
    instruction = generate_text(14, "instruction")
    items = [generate_text(size, size) for size in (5, 9, 20, 45, 70, 71)]
    items += [f"{instruction} {generate_text(12, n)}" for n in range(6)]
    texts = [instruction, f"{instruction} {generate_text(30, 'other')}"]
    for i in range(90):
        words = rng.choice(items).split()[rng.choice([0, 0, 2, 6]) :]
        if words and i % 2:
            words.insert(rng.randrange(len(words)), "inserted")
        padding = [generate_words(rng.choice([0, 3, 80]), (i, side)) for side in "ab"]
        texts.append(" ".join([*padding[0], *words, *padding[1]]))
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = benchmark(spark, enumerate(items))
    matches_df = find_contamination(
        docs_df, benchmark_df, broadcast_values=broadcast_values
    )
    expected = find_matches_brute_force(texts, items)
    assert len({similarity for _, _, similarity, _ in expected}) > 5
    assert (
        collect_sorted_values(
            matches_df, "doc_id", "item_id", "similarity", "start_word"
        )
        == expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text(30, 1)
    benchmark_df = benchmark(
        spark,
        [
            (7, item),
            (8, item.upper()),
            (9, None),
            (10, "too short"),
            (None, "a a a a a a a"),
        ],
    )
    texts = [
        None,
        "",
        "too short",
        item.title().replace(" ", ",\n"),
        f"{generate_text(200_000, 2)} {item}",
        "b " + "a " * 50,
    ]
    docs_df = documents(spark, [*enumerate(texts), (3, texts[3]), (None, item)])
    matches = collect_sorted_values(
        find_contamination(docs_df, benchmark_df),
        "doc_id",
        "item_id",
        "start_word",
        "distance",
    )
    assert matches == [(2, 10, 0, 0), (3, 7, 0, 0), (4, 7, 200_000, 0), (5, None, 1, 0)]
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert filtered_df.columns == docs_df.columns and collect_sorted_values(
        filtered_df, "doc_id"
    ) == [0, 1, None]


@pytest.mark.parametrize("broadcast_values", [0, 10**6])
def test_items_shorter_than_a_shingle_require_a_full_match(spark, broadcast_values):
    long_text = generate_text(20, "long")
    items = [
        (1, "Zebra"),
        (2, "red fox"),
        (3, "RED, fox!"),
        (4, "one two three four"),
        (4, long_text),
        (5, "?!"),
        (6, ""),
    ]
    contaminated_texts = [
        "zebra",
        "a red\nFox, a red fox, a zebra",
        "so one two three four",
        f"{long_text} one two three four",
    ]
    clean_texts = ["zebras", "fox red", "red old fox", "one two three", "?!", "", None]
    docs_df = documents(
        spark,
        [*enumerate(contaminated_texts + clean_texts), (0, "zebra"), (None, "zebra")],
    )
    matches_df = find_contamination(
        docs_df, benchmark(spark, items), broadcast_values=broadcast_values
    )
    expected = [
        (*match, 1.0, 0)
        for match in [(0, 1, 0), (1, 1, 7), (1, 2, 1), (2, 4, 1), (3, 4, 0)]
    ]
    assert (
        collect_sorted_values(
            matches_df, "doc_id", "item_id", "start_word", "similarity", "distance"
        )
        == expected
    )


def test_empty_tables_return_no_matches(spark):
    rows = [(1, generate_text(30, 1))]
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).isEmpty()
    assert find_contamination(documents(spark, rows), benchmark(spark, [])).isEmpty()


def test_flags_only_sample_documents_containing_a_benchmark_item(spark, data_dirs):
    items = [
        set(shingles(item["text"]))
        for item in read_parquet_rows(data_dirs["sample"], "benchmark")
    ]
    docs = {
        doc["doc_id"]: set(shingles(doc["text"]))
        for doc in read_parquet_rows(data_dirs["sample"], "documents")
    }
    max_containment = {
        doc_id: max(len(item & doc_shingles) / len(item) for item in items)
        for doc_id, doc_shingles in docs.items()
    }
    is_contaminated = dict(
        collect_sorted_values(
            queries.benchmark_contamination(spark, data_dirs["sample"]),
            "doc_id",
            "contaminated",
        )
    )
    assert is_contaminated.keys() == docs.keys() and any(is_contaminated.values())
    assert all(
        is_contaminated[doc_id] == (containment == 1)
        for doc_id, containment in max_containment.items()
        if not 0.75 <= containment < 1
    )
