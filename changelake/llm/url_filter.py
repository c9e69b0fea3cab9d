"""URL filtering against allowlists and blocklists of any size, using only DataFrame operations.

Reversing a host's labels makes it a prefix of all its subdomains: ``net.example.`` prefixes ``net.example.www.``.
One range join finds the rule hosts that match each URL, and a second finds the matching rule paths for each host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.batches import sanitize_text
from changelake.llm.prefix_join import PREFIXES_PER_RANGE, find_matching_prefixes
from changelake.scratch import materialize

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_range: int = PREFIXES_PER_RANGE,
) -> DataFrame:
    """Return each ``page_id`` with the ``host`` and ``path`` of its ``url``, the best matching ``rule`` and the ``verdict``.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain whose path starts with the
    rule's path. The longest rule takes precedence, with ties broken by longer host, then ``block``. Unmatched URLs
    get the ``default`` verdict. Host matching is ASCII case-insensitive; path matching is case-sensitive.

    A URL that is null or lacks ``://`` has an empty host and path. Rows are deduplicated on id, host and path, and
    null ids are preserved. A null rule path is treated as empty; rules without a host or a valid verdict are
    ignored. ``rules_per_range`` only affects partitioning, not the result.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    url = sanitize_text("url")
    urls = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rules = _deduplicate_rules(rules)

    host_prefixes = rules.select(
        _host_key("host").alias("key"), F.col("host").alias("value")
    ).distinct()
    urls_by_host = urls.select(
        _host_key("host").alias("key"), F.struct("*").alias("point")
    )
    host_matches = materialize(
        find_matching_prefixes(urls_by_host, host_prefixes, rules_per_range)
    )

    rule = F.concat("host", "path")
    priority = F.struct(
        F.length(rule).alias("size"),
        F.length("host").alias("host_size"),
        rule.alias("rule"),
        "verdict",
    )
    path_prefixes = rules.select(
        _path_key("host", "path").alias("key"), priority.alias("value")
    )
    url_host_pairs = host_matches.select(
        "point", F.explode("stack").alias("listed_host")
    )
    urls_by_path = url_host_pairs.select(
        _path_key("listed_host", "point.path").alias("key"), "point"
    )
    path_matches = find_matching_prefixes(
        urls_by_path, path_prefixes, rules_per_range
    ).selectExpr("point", "try_element_at(stack, -1) AS best")

    unmatched = host_matches.where("size(stack) = 0").select("point")
    best_matches = (
        path_matches.unionByName(unmatched, allowMissingColumns=True)
        .groupBy("point")
        .agg(F.max("best").alias("best"))
    )
    return best_matches.select(
        "point.*",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.select(
        _ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    ).where(F.col("host").rlike(r"\A[^/?#]+\z") & F.col("verdict").isin(*VERDICTS))
    return normalized.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _host_key(host_col: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host_col, r"\.")), "."), F.lit("."))


def _path_key(host_col: str, path_col: str) -> Column:
    """Build the join key for a host and path. Hosts cannot contain ``#``, so prefixes only match within the same host."""
    return F.concat(_host_key(host_col), F.lit("#"), path_col)
