from __future__ import annotations

import random
import re
from functools import reduce
from html import unescape
from itertools import count, product

import pytest

from changelake.llm import html_extraction, lookups, queries
from changelake.llm.html_blocks import TEXT, Text, parse_page
from changelake.llm.html_extraction import extract_main_text, infer_wrappers
from changelake.llm.wrappers import (
    GROUP,
    Node,
    Outline,
    fill_text_nodes,
    generalize,
    prune_wrapper,
)
from tests.llm.support import pages, generate_text, read_parquet_rows
from tests.support.compare import collect_sorted_values
from tests.support.sessions import as_if_large


def induce_wrapper(*htmls):
    outlines = [Outline.of(parse_page(html)) for html in htmls]
    return reduce(
        generalize,
        (
            fill_text_nodes(outline.shape, "slot", iter(outline.slots()))
            for outline in outlines
        ),
    )


def collect_texts(df):
    return [text for _, text in collect_sorted_values(df, "page_id", "text")]


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        (
            "<h1>Shop</h1><p>a</p>",
            "<h1>Shop</h1><p>b</p>",
            "<h1>#constant</h1><p>#text</p>",
        ),
        ("<h1>a</h1><p>b</p>", "<p>c</p>", "(<h1>#constant</h1>)?<p>#text</p>"),
        ("<ul><li>a</ul>", "<ul><li>b<li>c</ul>", "<ul>(<li>#text</li>)+</ul>"),
        (
            "<dt>a<dd>b",
            "<dt>c<dd>d<dt>e<dd>f<dt>g<dd>h",
            "(<dt>#text</dt><dd>#text</dd>)+",
        ),
    ],
    ids=["slot", "optional", "repeated", "repeated_group"],
)
def test_wrapper_induction_resolves_mismatches(first, second, expected):
    assert induce_wrapper(first, second).expression() == f"<body>{expected}</body>"


def test_wrapper_matches_every_training_page():
    rng = random.Random(0)

    def generate_html(depth):
        tags = rng.choices(["div", "ul", "h2", "section"], k=rng.randint(1, 4))
        contents = [
            generate_html(depth - 1) if depth and rng.random() < 0.4 else "x"
            for _ in tags
        ]
        return "".join(
            f"<{tag}>{content}</{tag}>" for tag, content in zip(tags, contents)
        )

    def find_match_ends(node, siblings, starts):
        """Return the possible end positions in ``siblings`` when matching ``node`` from any of ``starts``."""
        if node.label == GROUP:
            ends = find_sequence_ends(node, siblings, starts)
        else:
            ends = {
                start + 1
                for start in starts
                if start < len(siblings) and matches(node, siblings[start])
            }
        if node.repeated and ends - starts:
            ends |= find_match_ends(node, siblings, starts | ends)
        return ends | starts if node.optional else ends

    def find_sequence_ends(node, siblings, starts):
        return reduce(
            lambda positions, child: find_match_ends(child, siblings, positions),
            node.children,
            starts,
        )

    def matches(node, page_node):
        if isinstance(page_node, Text):
            return node.label == TEXT
        return node.label == page_node.label and len(
            page_node.children
        ) in find_sequence_ends(node, page_node.children, {0})

    for _ in range(300):
        htmls = [generate_html(2) for _ in range(rng.randint(2, 5))]
        wrapper = Node.from_json(induce_wrapper(*htmls).to_json())
        assert all(matches(wrapper, parse_page(html)) for html in htmls), htmls


def test_infers_host_template_without_semantic_markup(spark):
    def make_article(page_id):
        return [
            generate_text(5, page_id),
            *(
                generate_text(4 + 20 * (page_id % 4), (page_id, i))
                for i in range(1 + page_id % 4)
            ),
        ]

    def render_page(page_id):
        title, *paragraphs = make_article(page_id)
        return f"""<div><ul><li><a href="/">Home</a><li><a href="/{page_id}">{generate_text(2, -page_id)}</a></ul></div>
            {f"<div>{generate_text(12, [page_id])}</div>" * (page_id % 2)}
            <div><h1>{title}</h1>{"".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)}
            <div>Tell your friends</div><h6>Filed under news</h6></div><center>{generate_text(200, "terms")}</center>"""

    pages_df = pages(
        spark, [(n, f"http://Plain.example/{n}", render_page(n)) for n in range(40)]
    ).repartition(9)
    wrappers_df = infer_wrappers(pages_df, fan_in=2)
    assert collect_sorted_values(wrappers_df, "host") == ["plain.example"]
    assert collect_texts(extract_main_text(pages_df, wrappers_df)) == [
        "\n".join(make_article(page_id)) for page_id in range(40)
    ]
    unseen_df = pages(
        spark,
        [
            (
                0,
                "https://plain.example/new",
                render_page(44).replace("</h1>", "</h1><pre>new part</pre>"),
            )
        ],
    )
    assert collect_texts(extract_main_text(unseen_df, wrappers_df)) == [
        "\nnew part\n".join(make_article(44))
    ]


ARTICLE_CASES = {
    None: "",
    "": "",
    "just  text < 3": "just text < 3",
    "<nav><a href=/>Menu</a></nav><footer>Imprint</footer>": "",
    "<ARTICLE><p>a<b>b</B> &amp;lt; &#233;&eacute;\t\n c<br>d<p> </p><p title='>'>e<!-- <p>f -->": "ab &lt; éé c\nd\ne",
    "<article><p>a<script>x = '</p>'</script>b <button>Like</button> c<style>p {}": "ab c",
    """<body class="has-sidebar"><form><header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div>
       <main><article><header><h1>Title</h1></header><p>Body<div class="ad">Buy</div><p hidden>Unseen<p>More
       <form><label>Mail</label></form><section id="comments"><article>A much longer comment</article></section>
       </article><aside><article>A much longer teaser than all else</article></aside>
       </main></form>""": "Title\nBody\nMore",
    '<div class="with-sidebar"><div><p>One long paragraph<p>Another</div><div class="sidebar">Links</div></div>': (
        "One long paragraph\nAnother"
    ),
    "<main><div><h1>Title</h1><p>The short story</div><div><div>Ann<p>Nice</div><div>Bo<p>I do not agree</div></div>": (
        "Title\nThe short story"
    ),
    "<article><table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul></article>": "a\nb\nc\nd\ne",
    "<div>" * 5000 + "<nav>Menu</nav>deep": "deep",
    "<p>a &#" + "9" * 5000 + "; <a " + 'x="' * 20_000: "a �",
    "<article>"
    + "<h2>Part</h2><p>Words</p>" * 20_000: "\n".join(["Part", "Words"] * 20_000),
}


@pytest.mark.parametrize("url", [None, "http://one.example/", "http://host{}.example/"])
def test_extracts_edge_case_pages_with_null_shared_or_distinct_hosts(spark, url):
    rows = [
        (page_id, url and url.format(page_id), html)
        for page_id, html in enumerate(ARTICLE_CASES)
    ]
    assert collect_texts(extract_main_text(pages(spark, rows))) == list(
        ARTICLE_CASES.values()
    )


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    rows = [
        (
            None,
            "http://a.example",
            f"<div>Visitor {n // 2}</div><article><h1>Title</h1><p>Body",
        )
        for n in range(8)
    ]
    assert collect_texts(extract_main_text(pages(spark, rows))) == ["Title\nBody"] * 8


def test_extracts_text_with_skewed_hosts_when_wrappers_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_VALUES", 0)
    hosts = ["big"] * 60 + ["small"] * 5
    render_page = "<div><h1>{}</h1><p>{}</p></div><center>{}</center>".format
    rows = [
        (
            n,
            f"http://{host}/",
            render_page(
                generate_text(4, n), generate_text(40, n), generate_text(200, host)
            ),
        )
        for n, host in enumerate(hosts)
    ]
    texts = collect_texts(extract_main_text(pages(as_if_large(spark), rows)))
    assert texts == [
        f"{generate_text(4, n)}\n{generate_text(40, n)}" for n in range(len(hosts))
    ]


@pytest.mark.parametrize(("partitions", "per_layout"), [(1, 1), (9, 4)])
def test_wrapper_inference_uses_every_page_of_a_host_with_many_layouts(
    spark, monkeypatch, partitions, per_layout
):
    monkeypatch.setattr(html_extraction, "_HTML_BYTES_PER_BATCH", 2 << 20)
    base_template = '<div class="{0}"><h1>{1}</h1><p>{2}</p></div><center>{3}</center>'
    layouts = [
        ("wide", base_template, "".join(letters))
        for letters in product("qrstuvwxz", repeat=3)
    ] * per_layout
    layouts += [
        (host, f"<section>{base_template}</section>", "last")
        for host in ("wide", "small")
    ] * 5
    rows = [
        (
            n,
            f"http://{host}/",
            template.format(
                css_class,
                generate_text(4, n),
                generate_text(40, n),
                generate_text(200, template),
            ),
        )
        for n, (host, template, css_class) in enumerate(layouts)
    ]
    pages_df = pages(spark, [*rows, (len(rows), None, "<p>No host")]).repartition(
        partitions
    )
    wrappers_df = infer_wrappers(pages_df, fan_in=3)
    articles = [
        f"{generate_text(4, n)}\n{generate_text(40, n)}" for n in range(len(rows))
    ]
    assert collect_texts(extract_main_text(pages_df, wrappers_df)) == [
        *articles,
        "No host",
    ]
    nodes = list(
        Node.from_json(
            dict(collect_sorted_values(wrappers_df, "host", "wrapper"))["wide"]
        ).walk()
    )
    assert len(nodes) > 2000
    assert sum(node.slot.pages for node in nodes if node.slot) == 3 * (
        9**3 * per_layout + 5
    )


def test_wrapper_pruning_preserves_page_slots():
    def get_slots_by_position(wrapper, shape):
        aligned = generalize(wrapper, fill_text_nodes(shape, "places", zip(count())))
        return {
            position: node.slot for node in aligned.walk() for position in node.places
        }

    rng = random.Random(0)
    css_classes = list(map("".join, product("qrstuv", repeat=3)))
    render_section = '<div class="{0}"><h2>{0}</h2><p>x</div>'.format
    htmls = [
        "".join(map(render_section, rng.choices(css_classes, k=5))) + "<center>Terms"
        for _ in range(40)
    ]
    wrapper = induce_wrapper(*htmls)
    for shape in (Outline.of(parse_page(html)).shape for html in htmls):
        pruned = prune_wrapper(wrapper, {node.label for node in shape.walk()})
        assert len(pruned.to_json()) < len(wrapper.to_json()) / 2
        assert get_slots_by_position(pruned, shape) == get_slots_by_position(
            wrapper, shape
        )


def test_infers_template_from_pages_with_thousands_of_nodes(spark):
    terms = "<h5>Clause</h5><h6>Some terms</h6>" * 600
    render_page = "<div><h1>{}</h1><p>{}</p></div><center>{}</center>".format
    rows = [
        (
            n,
            "http://long/",
            render_page(generate_text(4, n), generate_text(40, n), terms),
        )
        for n in range(6)
    ]
    assert collect_texts(extract_main_text(pages(spark, rows))) == [
        f"{generate_text(4, n)}\n{generate_text(40, n)}" for n in range(6)
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).isEmpty()


def test_extracts_articles_from_sample_pages(spark, data_dirs):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(block).split())
                    for block in re.split("<[^>]*>", article)
                ),
            )
        )
        return page["page_id"], page["url"], text, len(text)

    result_df = queries.page_texts(spark, data_dirs["large"])
    assert collect_sorted_values(result_df, *result_df.columns) == sorted(
        map(build_expected_row, read_parquet_rows(data_dirs["large"], "pages"))
    )
