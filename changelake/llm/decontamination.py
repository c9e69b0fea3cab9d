"""Detect benchmark contamination in documents using only DataFrame operations.

A weighted 64-bit SimHash is computed for each sliding window with as many word shingles as a benchmark item.
Fingerprints are split into blocks. Two fingerprints within Hamming distance ``radius`` differ by at most
``radius // blocks`` bits in some block, so joining on blocks finds every such pair (Norouzi, Punjani and Fleet,
"Fast Search in Hamming Space with Multi-Index Hashing", 2012). Candidates are then verified with the exact weighted
Jaccard similarity of their shingles.

A prefilter scan first finds the text spans with enough benchmark shingles for a window to reach the similarity
threshold. Only these spans are fingerprinted, which does not affect the results.

An item shorter than the shingle width is treated as a single shingle. Such items, if any, are matched in a second scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.sql_text import constant
from changelake.llm.batches import select_texts, sanitize_text
from changelake.llm.lookups import BROADCAST_VALUES, stored_for_joins, exclude_ids
from changelake.scratch import materialize

FINGERPRINT_BITS = 64
# A feature is a shingle hash with its weight packed into the low byte. Shingles in at most one item get this weight.
MAX_WEIGHT = 255

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class MatchConfig:
    """Match settings: ``radius`` is the maximum Hamming distance and ``percent`` the minimum weighted similarity.

    An exact copy has distance 0. At 75% similarity the distance is about 11, and exceeds 20 in 1 of 500 cases.
    """

    width: int = 5
    percent: int = 75
    radius: int = 20
    blocks: int = 7

    def __post_init__(self):
        if (
            self.width < 1
            or not 0 < self.percent <= 100
            or self.radius < 0
            or not 2 <= self.blocks <= FINGERPRINT_BITS
        ):
            raise ValueError(
                "need a width from 1, a percentage from 1 to 100, a radius and 2 to 64 blocks"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    broadcast_values: int = BROADCAST_VALUES,
) -> DataFrame:
    """Return each matching ``doc_id`` and ``item_id`` pair with the best window's ``similarity``, ``start_word`` and
    Hamming ``distance``.

    Both inputs need a ``text`` column. Words are lowercased alphanumeric sequences. A document shorter than an item
    is treated as a single window, and ties go to the earliest window. Shingles are IDF-weighted across items, so
    instructions shared by all items contribute little.

    Items shorter than the shingle width require an exact phrase match. Null texts, texts without words and documents
    with a null id never match. Items with identical words are deduplicated, keeping the smallest id.
    Duplicate rows count once.
    """
    materialize_lookup = partial(stored_for_joins, limit=broadcast_values)
    texts = select_texts(docs)
    all_items = materialize(_distinct_items(benchmark, config.width))
    items = all_items.where("size > 0")
    short_items = all_items.where("size <= 0")
    item_shingles = _explode_shingles(items, config.width)
    weights = materialize_lookup(
        _compute_idf_weights(item_shingles, items.count()), "2"
    )
    item_features = materialize_lookup(
        _build_features(item_shingles, weights), "size + 3"
    )
    prefilter = materialize_lookup(_build_prefilter(item_shingles, weights), "4")

    candidate_spans = materialize_lookup(
        _find_candidate_spans(texts, prefilter, config), "3 + 2 * size(found)"
    )
    spans = _extract_span_words(
        texts.join(candidate_spans, "doc_id").distinct(), config
    )
    span_features = materialize(
        _build_features(_explode_shingles(spans, config.width), weights)
    )
    item_fingerprints = _compute_fingerprints(item_features).selectExpr(
        "id AS item", "size", "fingerprint"
    )
    neighbors = hamming_join(
        _compute_fingerprints(span_features),
        materialize_lookup(build_hamming_index(item_fingerprints, config), "6"),
        config,
    )

    candidates = neighbors.groupBy("id", "item").agg(
        F.collect_list(F.struct("offset", "distance")).alias("windows")
    )
    candidate_features = candidates.join(span_features, "id").join(
        item_features.selectExpr("id AS item", "features AS item_features"), "item"
    )
    windows = _compute_similarities(candidate_features)
    if lengths := [
        length for (length,) in short_items.select(F.size("words")).distinct().collect()
    ]:
        phrases = short_items.selectExpr(
            "id.item_id", "array_join(words, ' ') AS phrase"
        )
        windows = windows.unionByName(
            _find_phrase_matches(
                texts, materialize_lookup(phrases, "3 + length(phrase) div 4"), lengths
            )
        )
    return _select_best_windows(windows, config.percent)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_contamination` finds no match."""
    return exclude_ids(docs, find_contamination(docs, benchmark, config))


def build_hamming_index(fingerprints: DataFrame, config: MatchConfig) -> DataFrame:
    """Index each row (``size``, ``fingerprint``, ...) by every ``block`` and ``value`` within the per-block radius."""
    max_block_bits = -(-FINGERPRINT_BITS // config.blocks)
    max_flips = config.radius // config.blocks
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(max_flips + 1)
        for bits in combinations(range(max_block_bits), n)
    ]
    probes = _explode_blocks(fingerprints, config).withColumn(
        "flips", F.expr(f"explode({constant(flip_masks, 'array<bigint>')})")
    )
    flipped = probes.where("flips <= mask").withColumn("value", F.expr("value ^ flips"))
    return flipped.drop("flips", "mask").withColumnRenamed("fingerprint", "indexed")


def hamming_join(
    fingerprints: DataFrame, index: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join to indexed rows of the same ``size`` within the Hamming radius. Return each pair once with its ``distance``."""
    joined = _explode_blocks(fingerprints, config).join(
        index, ["size", "block", "value"]
    )
    when_clauses = [
        f"WHEN bit_count({value}) <= {config.radius // config.blocks} THEN {block}"
        for block, (value, _) in enumerate(
            _block_expressions("fingerprint ^ indexed", config.blocks)
        )
    ]
    deduplicated = joined.where(f"block = CASE {' '.join(when_clauses)} END")
    with_distance = deduplicated.withColumn(
        "distance", F.expr("bit_count(fingerprint ^ indexed)")
    )
    return with_distance.where(F.col("distance") <= config.radius).drop(
        "block", "value", "mask", "indexed"
    )


def _block_expressions(bits_expr: str, num_blocks: int) -> list[tuple[str, int]]:
    """Return the SQL expression and bit mask (maximum value) for each block of ``bits_expr``."""
    bounds = [FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)]
    masks = [(1 << (end - start)) - 1 for start, end in zip(bounds, bounds[1:])]
    return [
        (f"shiftrightunsigned({bits_expr}, {start}) & {mask}L", mask)
        for start, mask in zip(bounds, masks)
    ]


def _explode_blocks(fingerprints: DataFrame, config: MatchConfig) -> DataFrame:
    block_structs = [
        f"struct({block} AS block, {value} AS value, {mask}L AS mask)"
        for block, (value, mask) in enumerate(
            _block_expressions("fingerprint", config.blocks)
        )
    ]
    return fingerprints.selectExpr("*", f"inline(array({', '.join(block_structs)}))")


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "words", F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    )


def _distinct_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct item's ``id``, ``words`` and ``size`` in shingles (below 1 if shorter than ``width``)."""
    tokenized = _with_words(
        benchmark.select("item_id", sanitize_text("text").alias("text"))
    )
    items = tokenized.groupBy("words").agg(
        F.expr("struct(min(item_id) AS item_id, xxhash64(words) AS key) AS id")
    )
    return items.withColumn("size", F.size("words") - (width - 1)).where(
        "size(words) > 0"
    )


def _explode_shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per ``position``, with the hash of the ``shingle`` that starts there."""
    position_expr = f"explode(if(size(words) >= {width}, sequence(0, size(words) - {width}), array())) AS position"
    words_sql = ", ".join(f"words[position + {offset}]" for offset in range(width))
    return df.selectExpr("*", position_expr).selectExpr(
        "* EXCEPT (words)", f"xxhash64({words_sql}) AS shingle"
    )


def _compute_idf_weights(item_shingles: DataFrame, num_items: int) -> DataFrame:
    """Compute each shingle's inverse document frequency across benchmark items, scaled to an integer weight."""
    item_counts = item_shingles.groupBy("shingle").agg(
        F.count_distinct("id").alias("holders")
    )
    return item_counts.selectExpr(
        "shingle",
        f"ceil(log(1 + {num_items}, 1 + {num_items} / holders) * {MAX_WEIGHT}) AS weight",
    )


def _build_features(shingles: DataFrame, weights: DataFrame) -> DataFrame:
    """Collect the ``features`` for each ``id`` and window ``size``, ordered by position."""
    feature = F.expr(
        f"shingle & ~{MAX_WEIGHT}L | coalesce(weight, {MAX_WEIGHT})"
    ).alias("feature")
    ordered = F.sort_array(F.collect_list(F.struct("position", feature)))
    return (
        shingles.join(weights, "shingle", "left")
        .groupBy("id", "size")
        .agg(ordered["feature"].alias("features"))
    )


def _build_prefilter(item_shingles: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the minimum total item weight (``lightest``) for each ``shingle``, ``weight`` and item ``size``."""
    weighted_shingles = (
        item_shingles.select("id", "size", "shingle")
        .distinct()
        .join(weights, "shingle")
    )
    totals = weighted_shingles.withColumn(
        "total", F.expr("sum(weight) OVER (PARTITION BY id)")
    )
    return totals.groupBy("shingle", "weight", "size").agg(
        F.min("total").alias("lightest")
    )


def _find_candidate_spans(
    texts: DataFrame, prefilter: DataFrame, config: MatchConfig
) -> DataFrame:
    """Per ``doc_id``, collect as ``found`` the spans of ``size`` windows with enough weight to match an item of that size."""
    matches = _explode_shingles(_with_words(texts).drop("text"), config.width).join(
        prefilter, "shingle"
    )
    span_expr = "explode(sequence(greatest(position - size + 1, 0) div size, position div size)) AS stretch"
    meets_threshold = F.expr(
        f"100 * sum(weight) >= {config.percent} * min(lightest) AS is_suspect"
    )
    candidates = (
        matches.selectExpr("*", span_expr)
        .groupBy("doc_id", "size", "stretch")
        .agg(meets_threshold)
        .where("is_suspect")
    )
    return candidates.groupBy("doc_id").agg(
        F.expr("collect_list(struct(size, int(stretch * size) AS start)) AS found")
    )


def _extract_span_words(candidates: DataFrame, config: MatchConfig) -> DataFrame:
    """Extract the ``words`` of each candidate span in ``found`` from the document's ``text``."""
    spans = _with_words(candidates).selectExpr(
        "doc_id", "xxhash64(text) AS key", "words", "inline(found)"
    )
    return spans.where(
        f"start = 0 OR start + size + {config.width - 1} <= size(words)"
    ).selectExpr(
        "struct(doc_id, key, size, start) AS id",
        "size",
        f"slice(words, start + 1, 2 * size + {config.width - 2}) AS words",
    )


def _compute_fingerprints(spans: DataFrame) -> DataFrame:
    """Compute a rolling SimHash ``fingerprint`` per window ``offset``, adding one feature and removing one per step."""
    steps = spans.selectExpr(
        "*", "posexplode(features) AS (last, entering)"
    ).selectExpr(
        "id",
        "size",
        "last + 1 - least(size, size(features)) AS offset",
        "entering",
        "coalesce(get(features, last - size), 0) AS leaving",
    )
    hashed = steps.withColumns(
        {f"{column}_bits": F.xxhash64(column) for column in ("entering", "leaving")}
    )

    def signed_weight_sql(column: str, bit: int) -> str:
        return f"(2 * getbit({column}_bits, {bit}) - 1) * ({column} & {MAX_WEIGHT})"

    window_spec = "OVER (PARTITION BY id ORDER BY offset ROWS UNBOUNDED PRECEDING)"
    running_sums = [
        f"sum({signed_weight_sql('entering', bit)} - {signed_weight_sql('leaving', bit)}) {window_spec} AS tally_{bit}"
        for bit in range(FINGERPRINT_BITS)
    ]
    fingerprint = " | ".join(
        f"shiftleft(bigint(tally_{bit} > 0), {bit})" for bit in range(FINGERPRINT_BITS)
    )
    bit_sums = hashed.selectExpr("id", "size", "offset", *running_sums).where(
        "offset >= 0"
    )
    # Wrap this long expression in a generator so the optimizer does not inline it into every block and filter.
    return bit_sums.selectExpr(
        "id", "size", "offset", f"explode(array({fingerprint})) AS fingerprint"
    )


def _find_phrase_matches(
    texts: DataFrame, phrases: DataFrame, lengths: list[int]
) -> DataFrame:
    """Find windows that exactly match an item's ``phrase``. ``lengths`` lists the phrases' word counts."""
    tokenized = _with_words(texts.where("doc_id IS NOT NULL"))
    positions = tokenized.selectExpr(
        "doc_id", "words", "posexplode(words) AS (start_word, word)"
    )
    ngrams_sql = ", ".join(
        f"array_join(slice(words, start_word + 1, {length}), ' ')" for length in lengths
    )
    matches = positions.selectExpr(
        "doc_id", "start_word", f"explode(array({ngrams_sql})) AS phrase"
    ).join(phrases, "phrase")
    return matches.selectExpr(
        "doc_id", "item_id", "1D AS similarity", "start_word", "0 AS distance"
    )


def _compute_similarities(candidates: DataFrame) -> DataFrame:
    def total_weight_sql(set_operation: str) -> str:
        features = f"{set_operation}(slice(features, offset + 1, size), item_features)"
        return f"aggregate({features}, 0L, (total, feature) -> total + (feature & {MAX_WEIGHT}))"

    return candidates.selectExpr("*", "inline(windows)").selectExpr(
        "id.doc_id",
        "item.item_id",
        f"{total_weight_sql('array_intersect')} / {total_weight_sql('array_union')} AS similarity",
        "id.start + offset AS start_word",
        "distance",
    )


def _select_best_windows(windows: DataFrame, threshold_percent: int) -> DataFrame:
    best = F.min_by(
        F.struct("similarity", "start_word", "distance"),
        F.struct(-F.col("similarity"), "start_word"),
    )
    best_windows = (
        windows.groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
    return best_windows.where(F.col("similarity") >= threshold_percent / 100)
