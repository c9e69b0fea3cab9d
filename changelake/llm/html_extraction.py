"""Extract the main text of web pages using wrappers inferred from all pages of each host.

Wrapper induction is a tree aggregation: each batch aligns its own pages, and the partial wrappers are merged in
small groups, so no task has to collect a whole host. Each page is then aligned with its host's wrapper. Per-slot
statistics across the host's pages separate the article from template boilerplate, link lists and short side notes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, reduce
from itertools import batched, count, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.batches import slice_by_bytes, build_output_schema, sanitize_text
from changelake.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    MAIN,
    SUSPECT,
    TEXT,
    parse_page,
)
from changelake.llm.lookups import stored_for_joins, join_lookup
from changelake.llm.wrappers import (
    Node,
    Outline,
    Slot,
    fill_text_nodes,
    generalize,
    collapse_long_sequences,
    prune_wrapper,
)
from changelake.scratch import materialize

# Larger wrappers are not copied to every page. The host's pages are shuffled into buckets, with one copy per bucket.
LARGE_WRAPPER_BYTES = 128 << 10
# A slot is template text if at least this many pages have the same text in it and no page has a different one.
MIN_TEMPLATE_PAGES = 4
# Without semantic markup, the article is the innermost container with at least ARTICLE_SHARE of the non-link text,
# or HEADED_SHARE if it contains the headline and paragraphs.
ARTICLE_SHARE, HEADED_SHARE = 2 / 3, 1 / 3

_HTML_BYTES_PER_BATCH = 16 << 20
_CACHED_ALIGNMENTS = 512
_CACHED_WRAPPERS = 16
_WRAPPERS_SCHEMA = "host string, wrapper string"
# Elements that can be part of an article but are never its container.
_ARTICLE_TAGS = frozenset(
    f"{TEXT} blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre ul".split()
)


def infer_wrappers(pages: DataFrame, fan_in: int = 64) -> DataFrame:
    """Infer a ``wrapper`` for each ``host`` in ``pages`` (``url``, ``html``), serialized for ``Node.from_json``.

    Pages are not sampled, so a wrapper grows with the number of layouts on its host. Each task merges about
    ``fan_in`` partial wrappers of a host.
    """

    def infer_partial_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["html"], _HTML_BYTES_PER_BATCH):
                wrappers = _infer_host_wrappers(
                    zip(
                        batch["host"][chunk].to_pylist(),
                        batch["html"][chunk].to_pylist(),
                    )
                )
                yield pa.record_batch(
                    {
                        "host": list(wrappers),
                        "wrapper": list(map(Node.to_json, wrappers.values())),
                    }
                )

    def merge(partials: pa.Table) -> pa.Table:
        wrapper = _generalize_all(
            map(Node.from_json, sorted(partials["wrapper"].to_pylist()))
        )
        return pa.table({"host": partials["host"][:1], "wrapper": [wrapper.to_json()]})

    host_pages = (
        _with_host(pages.select("url", "html"))
        .where("host != ''")
        .select("host", "html")
    )
    partials = materialize(
        host_pages.mapInArrow(infer_partial_wrappers, _WRAPPERS_SCHEMA)
    )
    while (
        max_partials := partials.groupBy("host").count().agg(F.max("count")).first()[0]
        or 0
    ) > 1:
        salt = F.expr(
            f"pmod(xxhash64(_metadata.file_name, _metadata.row_index), {math.ceil(max_partials / fan_in)})"
        )
        partials = materialize(
            partials.withColumn("lot", salt)
            .groupBy("host", "lot")
            .applyInArrow(merge, _WRAPPERS_SCHEMA)
        )
    return partials


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` from each row's full ``html``, one line per block.

    By default, ``wrappers`` are inferred from ``pages``. A page with no host or wrapper is processed on its own.
    HTML that is null or has no article produces empty text. Null ids and duplicate rows are preserved.
    """
    wrappers = (
        infer_wrappers(pages)
        if wrappers is None
        else materialize(wrappers.select("host", "wrapper"))
    )
    rows = _with_host(pages.select("page_id", "url", "html"))
    is_large = F.octet_length("wrapper") > LARGE_WRAPPER_BYTES
    large_wrappers = wrappers.where(is_large)
    if large_wrappers.isEmpty():
        return _extract_per_row(rows, wrappers)
    large_hosts = stored_for_joins(
        large_wrappers.select("host"), "2 + octet_length(host) div 8"
    )
    per_row_texts = _extract_per_row(
        rows.join(large_hosts, "host", "left_anti"), wrappers.where(~is_large)
    )
    return per_row_texts.union(
        _extract_in_batches(rows.join(large_hosts, "host", "left_semi"), large_wrappers)
    )


def _extract_per_row(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text by joining each page to its host's wrapper."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract_text = _make_text_extractor()
        for batch in batches:
            for sub_batch in (batch[chunk] for chunk in slice_by_bytes(batch["html"])):
                texts = map(
                    extract_text,
                    sub_batch["html"].to_pylist(),
                    sub_batch["wrapper"].to_pylist(),
                )
                yield sub_batch.select(["page_id", "url"]).append_column(
                    "text", pa.array(texts, pa.string())
                )

    rows = join_lookup(
        rows,
        wrappers,
        "host",
        values_per_row="4 + octet_length(concat(host, wrapper)) div 8",
    )
    return rows.mapInArrow(
        extract, build_output_schema(rows, ["page_id", "url"], "text string")
    )


def _extract_in_batches(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text by salting pages into roughly batch-sized buckets and cogrouping each with its wrapper."""

    def extract(bucket: pa.Table, host_wrapper: pa.Table) -> pa.Table:
        texts = map(
            _make_text_extractor(),
            bucket["html"].to_pylist(),
            repeat(host_wrapper["wrapper"][0].as_py()),
        )
        return bucket.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    num_buckets = F.expr(
        f"1 + sum(octet_length(url) + octet_length(html)) div {_HTML_BYTES_PER_BATCH} AS lots"
    )
    sizes = stored_for_joins(
        rows.groupBy("host").agg(num_buckets), "3 + octet_length(host) div 8"
    )
    salted = rows.join(sizes, "host").selectExpr(
        *rows.columns, "pmod(xxhash64(page_id, url, html), lots) AS lot"
    )
    replicated = wrappers.join(sizes, "host").selectExpr(
        "host", "wrapper", "explode(sequence(0, lots - 1)) AS lot"
    )
    cogrouped = salted.groupBy("host", "lot").cogroup(replicated.groupBy("host", "lot"))
    return cogrouped.applyInArrow(
        extract, build_output_schema(rows, ["page_id", "url"], "text string")
    )


def _make_text_extractor() -> Callable[[str, str | None], str]:
    """Build a function that extracts article text from a page's HTML and wrapper, caching recent alignments."""
    parse_wrapper = lru_cache(_CACHED_WRAPPERS)(Node.from_json)
    find_positions = lru_cache(_CACHED_ALIGNMENTS)(_find_article_positions)

    @lru_cache(_CACHED_ALIGNMENTS)
    def align(wrapper: str | None, shape: Node) -> tuple[Slot | None, ...]:
        return _align_wrapper_slots(parse_wrapper(wrapper) if wrapper else None, shape)

    def extract_text(html: str, wrapper: str | None) -> str:
        page = Outline.of(parse_page(html))
        slots = align(wrapper, page.shape)
        if None in slots:
            slots = tuple(
                wrapper_slot or page_slot
                for wrapper_slot, page_slot in zip(slots, page.slots())
            )
        article_positions = find_positions(page.shape, slots)
        return "\n".join(
            block.text
            for pos, block in zip(page.places, page.blocks)
            if pos in article_positions
        )

    return extract_text


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(sanitize_text("url"), "://([^/?#]*)", 1))
    return pages.withColumns({"host": host, "html": sanitize_text("html")})


def _infer_host_wrappers(pages: Iterable[tuple[str, str]]) -> dict[str, Node]:
    """Infer a wrapper per host from (host, html) pairs. Pages of the same shape align by position, without a search."""
    by_host: dict[str, dict[Node, list[Slot]]] = {}
    for host, html in pages:
        page, shapes = Outline.of(parse_page(html)), by_host.setdefault(host, {})
        existing_slots = shapes.get(page.shape)
        shapes[page.shape] = (
            list(map(Slot.plus, existing_slots, page.slots()))
            if existing_slots
            else page.slots()
        )

    def build_expression(shape: Node, slots: list[Slot]) -> Node:
        return collapse_long_sequences(
            fill_text_nodes(shape, "slot", iter(slots)), slots[0].pages if slots else 0
        )

    return {
        host: _generalize_all(
            build_expression(shape, shapes[shape]) for shape in sorted(shapes)
        )
        for host, shapes in by_host.items()
    }


def _generalize_all(expressions: Iterable[Node]) -> Node:
    """Merge expressions with a pairwise tree reduction to avoid traversing a wide wrapper once per expression."""
    merged = list(expressions)
    while len(merged) > 1:
        merged = [reduce(generalize, pair) for pair in batched(merged, 2)]
    return merged[0]


def _number_text_nodes(shape: Node) -> Node:
    return fill_text_nodes(shape, "places", ((pos,) for pos in count()))


def _align_wrapper_slots(wrapper: Node | None, shape: Node) -> tuple[Slot | None, ...]:
    """Return the wrapper slot aligned with each text position in a page's shape."""
    labels = {node.label for node in shape.walk()}
    aligned = (
        generalize(prune_wrapper(wrapper, labels), _number_text_nodes(shape))
        if wrapper
        else _number_text_nodes(shape)
    )
    slots = {pos: node.slot for node in aligned.walk() for pos in node.places}
    return tuple(slots[pos] for pos in range(len(slots)))


def _find_article_positions(shape: Node, slots: Sequence[Slot]) -> set[int]:
    """Return the text positions that belong to the page's article."""
    non_link_chars = [(slot.chars - slot.link_chars) / slot.pages for slot in slots]
    min_pages = max([MIN_TEMPLATE_PAGES, *(slot.pages / 2 for slot in slots)])
    is_template = [
        slot.constant is not None and slot.pages >= min_pages for slot in slots
    ]
    variable_chars = [
        0 if is_constant else chars
        for chars, is_constant in zip(non_link_chars, is_template)
    ]

    page = _without(_number_text_nodes(shape), FURNITURE)
    # If all of a host's pages are duplicates, no text varies, so the constant text is the article.
    weights = (
        variable_chars if _subtree_weight(page, variable_chars) else non_link_chars
    )
    region = _without(_find_article_node(page, weights), SUSPECT)
    positions = {pos for node in region.walk() for pos in node.places}
    if 2 * _subtree_weight(region, variable_chars) >= _subtree_weight(
        region, non_link_chars
    ):
        positions = {pos for pos in positions if not is_template[pos]}
    for node in region.walk():
        if _get_tag(node) not in _ARTICLE_TAGS:
            child_positions = (pos for child in node.children for pos in child.places)
            positions -= {
                pos
                for pos in child_positions
                if 2 * slots[pos].link_chars > slots[pos].chars
            }
    return positions


def _find_article_node(page: Node, weights: Sequence[float]) -> Node:
    """Find the article's container by its semantic role, falling back to text weight."""

    def max_by_weight(nodes: Iterable[Node]) -> Node | None:
        return max(nodes, key=lambda node: _subtree_weight(node, weights), default=None)

    def find_by_role(root: Node, role: str) -> Node | None:
        return max_by_weight(node for node in root.walk() if node.label.endswith(role))

    cleaned = _without(page, SUSPECT)
    for role in (ARTICLE, MAIN):
        # Suspected boilerplate can contain the article, e.g. a form that wraps the whole page.
        candidate = find_by_role(page, role)
        if candidate and _subtree_weight(candidate, weights) > _subtree_weight(
            cleaned, weights
        ):
            cleaned = candidate
            break
    if article := find_by_role(cleaned, ARTICLE):
        return article
    main = find_by_role(cleaned, MAIN)
    region, total = main or cleaned, _subtree_weight(main or cleaned, weights)
    while not any(_get_tag(child) == "h1" for child in region.children):
        containers = [
            child for child in region.children if _get_tag(child) not in _ARTICLE_TAGS
        ]
        with_headline = max_by_weight(
            child
            for child in containers
            if {"h1", "p"} <= set(map(_get_tag, child.walk()))
        )
        if (
            with_headline
            and _subtree_weight(with_headline, weights) >= HEADED_SHARE * total
        ):
            region = with_headline
        elif (
            containers
            and not main
            and _subtree_weight(max_by_weight(containers), weights)
            >= ARTICLE_SHARE * total
        ):
            region = max_by_weight(containers)
        else:
            break
    return region


def _without(node: Node, role: str) -> Node:
    """Return ``node`` without descendants that have ``role``, keeping the headline from an article's own header."""
    children = []
    for child in node.children:
        if not child.label.endswith(role):
            children.append(_without(child, role))
        elif _get_tag(child) == "header" and node.label.endswith(ARTICLE):
            children += [
                descendant
                for descendant in child.walk()
                if _get_tag(descendant) == "h1"
            ]
    return node._replace(children=tuple(children))


def _subtree_weight(node: Node, weights: Sequence[float]) -> float:
    return sum(weights[pos] for descendant in node.walk() for pos in descendant.places)


def _get_tag(node: Node) -> str:
    return node.label.partition("@")[0].partition(".")[0]
