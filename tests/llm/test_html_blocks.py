from __future__ import annotations

import pytest

from changelake.llm.html_blocks import MAX_DEPTH, Text, parse_page
from changelake.llm.html_extraction import extract_main_text
from changelake.llm.wrappers import Outline
from tests.llm.support import pages
from tests.support.compare import collect_sorted_values

DEPTHS = [1, *range(MAX_DEPTH - 4, MAX_DEPTH + 12), 3000]
# Placeholder {0} takes nested start tags, and {1} takes the matching end tags.
NESTED_HTML_TEMPLATES = {
    "end_tags": "<div><article><p>One</p>{0}<p>Two</p>{1}<p>Three</p></article></div>",
    "furniture": '<article>{0}<p>One<nav>Menu</nav><p>T<button>Like</button>wo<div class="ad">Buy</div>{1}<p>Three',
    "deep_furniture": '<article>{0}One<nav>{0}Menu{1}</nav>Two<div class="ad">{0}Buy{1}</div>{1}Three',
    "many_roles": "{0}"
    + "<article>" * 10
    + '<p>One<nav>Menu</nav><p>Two<div class="ad">Buy</div><p>Three',
    "framed": '{0}<form>{0}<article><header><h1>One</h1></header>{0}Two<div class="ad">{0}Buy{1}</div>Three',
    "links": "<article>{0}<p>One<p>Two<div><a href=/>A link that is longer than the story</a></div><p>Three",
}


@pytest.mark.parametrize(
    "html", NESTED_HTML_TEMPLATES.values(), ids=NESTED_HTML_TEMPLATES
)
def test_extracted_text_is_independent_of_nesting_depth(spark, html):
    rows = [
        (depth, None, html.format("<div>" * depth, "</div>" * depth))
        for depth in DEPTHS
    ]
    actual = collect_sorted_values(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    )
    assert actual == [(depth, "One\nTwo\nThree") for depth in DEPTHS]


def test_deeply_nested_roles_keep_tree_depth_bounded_and_preserve_text_order():
    def compute_height(node):
        return (
            0 if isinstance(node, Text) else 1 + max(map(compute_height, node.children))
        )

    tags = ["form", "main", "form", "article", "div", "form", "nav"] * 1000
    page = parse_page("".join(f"<{tag}>{i}" for i, tag in enumerate(tags)))
    assert compute_height(page) <= MAX_DEPTH + 15
    assert [block.text for block in Outline.of(page).blocks] == list(
        map(str, range(len(tags)))
    )
