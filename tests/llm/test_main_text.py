"""Main-text extraction. All pages, adverts, notices and comments here are made up for the tests."""

import html
import random
import re
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cutline.execution import create_small_df
from cutline.llm import queries
from cutline.llm.html_blocks import parse_blocks
from cutline.llm.main_text import (
    PRIOR_WEIGHTS,
    LabelingCosts,
    extract_main_text,
    fit_weights,
    fit_weights_from_markup,
    extract_page_blocks,
)
from cutline.llm.min_cut import source_side
from tests.llm.corpora import random_text, read_rows, with_conflicting_columns
from tests.llm.layouts import LAYOUTS, render_page
from tests.support import records

PAGE_SCHEMA = "page_id long, html string"
UNTRAINED = np.array(list(PRIOR_WEIGHTS.values()))
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About"))
    + "</ul>"
)
ONE = f"{random_text(1, 40)}."
TWO = f"{random_text(2, 40)}."


def extract_texts(spark, sources, weights=UNTRAINED, **options) -> list[str]:
    pages_df = create_small_df(spark, enumerate(sources), PAGE_SCHEMA)
    return [
        row.text
        for row in extract_main_text(pages_df, weights, **options)
        .orderBy("page_id")
        .collect()
    ]


@settings(deadline=None, max_examples=300)
@given(st.data())
def test_min_cut_minimizes_cost_then_source_side_size(data):
    terminals = data.draw(st.lists(st.integers(-6, 6), min_size=1, max_size=8))
    node_strategy = st.integers(0, len(terminals) - 1)
    edges = data.draw(
        st.lists(
            st.tuples(node_strategy, node_strategy, st.integers(0, 5)), max_size=16
        )
    )

    def cut_cost(labels):
        cut_capacity = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return cut_capacity - sum(
            terminal for terminal, label in zip(terminals, labels) if label
        ), sum(labels)

    assert tuple(source_side(terminals, edges)) == min(
        product([False, True], repeat=len(terminals)), key=cut_cost
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("<P>a\n\t b&nbsp;c <B>d</B>e<p><b>f<br>g<p>h", ["a b c de", "f", "g", "h"]),
        (
            "&amp;lt; &lt;p&gt; &#233;&#xE9; &copy AT&T &nothing;",
            ["&lt; <p> éé © AT&T ¬hing;"],
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \ufffd"]),
        (
            '\ufeff<!DOCTYPE html><title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ("<p title='a>b' data-x=\"<p>\">1 < 2 <3</p><![if x]><?php y ?>", ["1 < 2 <3"]),
        (
            'a<span hidden>b</span><div style="DISPLAY: none">c<p>d</div>e<button>f</button><svg/>g',
            ["aeg"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><dl><dt>d<dd>e</dl></div></p>f",
            ["a", "b", "c", "d", "e", "f"],
        ),
        (
            "<p>a <span class=ad>b</span><x-date>c</x-date> d</p>e<x-card>f</x-card>g",
            ["a c d", "e", "f", "g"],
        ),
        ("<html hidden><body style='visibility:hidden'>a", ["a"]),
        ("<b><p>a</b>b</p><script src=x />c<script>never closed", ["ab", "c"]),
    ],
)
def test_parse_blocks_handles_edge_case_markup(source, expected):
    assert [block.text for block in parse_blocks(source)[0]] == expected


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<!--", "<div>", "</div>", "<p a='", "<script ", "&#0", "<b>x<p>"],
)
def test_pathological_pages_parse_in_linear_time(piece):
    start = time.process_time()
    parse_blocks(piece * 100_000)
    assert time.process_time() - start < 10


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a|href=x> </a> <li> <td> </div> <div|hidden> <b> </b> <br> x & <".split()
        )
    )
)
def test_malformed_html_yields_normalized_blocks(fragments):
    blocks, _ = parse_blocks(" ".join(fragments).replace("|", " "))
    assert all(
        block.text == " ".join(block.text.split()) != "" and 0 <= block.link_share <= 1
        for block in blocks
    )


def test_removes_boilerplate_and_preserves_full_article(spark):
    long_paragraph = f"<p>{random_text(3, 300)}.</p>"
    article = f"""
        <header><h1><a href="/self">Title</a></h1></header><p>{ONE}</p><div class="adSlot">Buy now.</div><p>Yes.</p>
        <div id="promo-2">Buy more.</div><h2>Part</h2><ul><li>eggs<li>milk</ul><table><tr><td>1<td>2</table>
        <p>{ONE}</p><p><a href="/source">A source</a></p><p>{TWO}</p>{MENU}<footer>Filed under x.</footer>
        <section class="comments"><article>{long_paragraph}</article></section>"""
    page = f"""
        <header><h1>Site</h1>{MENU}</header><div class="cookie-notice">{long_paragraph}</div><div role="navigation">Go.</div>
        <main><article class="post has-comments">{article}</article><aside>{long_paragraph}</aside></main>
        <form><p>Sign up for our letters.</p><input></form><div>All rights reserved.</div><footer>{long_paragraph}</footer>"""
    expected = "\n".join(
        ["Title", ONE, "Yes.", "Part", "eggs", "milk", "1", "2", ONE, "A source", TWO]
    )
    wrapped_page = f'<body class="sidebar"><form id="all"><div class="sidebar-left">{page}</div></form></body>'
    assert extract_texts(spark, [page, wrapped_page]) == [expected] * 2


def test_neighbor_smoothing_overrides_block_classifier(spark):
    source = f"""<div><div>{MENU}<div>{random_text(4, 6)}</div>{MENU}</div></div>
        <div><div><p>{ONE}</p><p><a href="/x">A source</a></p><p>{TWO}</p></div></div>"""
    biased_weights = UNTRAINED + np.eye(len(PRIOR_WEIGHTS))[0] * 2.5
    assert extract_texts(spark, [source], biased_weights) == [f"{ONE}\nA source\n{TWO}"]
    unsmoothed = extract_texts(
        spark, [source], biased_weights, costs=LabelingCosts(adjacency=0, proximity=0)
    )
    assert unsmoothed == [f"{random_text(4, 6)}\n{ONE}\n{TWO}"]


def make_page(seed: int, use_semantic_markup: bool) -> tuple[str, list[str]]:
    """Return a page's HTML and article lines. Without semantic markup, the same sections are plain `div` elements."""
    rng = random.Random(seed)

    def make_sentences(count: int, max_words: int) -> list[str]:
        return [
            f"{random_text(rng.getrandbits(30), rng.randint(2, max_words))}."
            for _ in range(count)
        ]

    def wrap(tag: str, inner_html: str) -> str:
        return (
            f"<{tag}>{inner_html}</{tag.split()[0]}>"
            if use_semantic_markup
            else f"<div>{inner_html}</div>"
        )

    title, *body = [random_text(seed, 5), *make_sentences(rng.randint(3, 12), 90)]
    comments = "".join(
        f"<div><div>reader</div><p>{text}</p></div>"
        for text in make_sentences(rng.randint(0, 4), 25)
    )
    sections = [
        wrap(
            "article", f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in body)
        ),
        wrap("aside", f"<h3>More</h3>{MENU}<div>{make_sentences(1, 15)[0]}</div>"),
        wrap("div class=comments", comments),
    ]
    rng.shuffle(sections)
    return (
        f"{wrap('nav', MENU)}<div>{''.join(sections)}</div>{wrap('footer', make_sentences(1, 12)[0])}",
        [title, *body],
    )


def test_weights_trained_on_semantic_markup_generalize_to_plain_pages(spark):
    train_df = create_small_df(
        spark, [(seed, make_page(seed, True)[0]) for seed in range(100)], PAGE_SCHEMA
    )
    weights = fit_weights_from_markup(train_df, sample_pages=60)
    sources, articles = zip(*(make_page(seed, False) for seed in range(100, 300)))
    result = {
        (i, line)
        for i, text in enumerate(extract_texts(spark, sources, weights))
        for line in text.split("\n")
    }
    expected = {(i, line) for i, lines in enumerate(articles) for line in lines}
    assert len(result & expected) > 0.98 * max(len(result), len(expected))


def test_trained_weights_generalize_to_common_layouts(spark, medium_data):
    weights = fit_weights_from_markup(
        spark.read.parquet(f"{medium_data}/pages.parquet")
    )
    for layout in LAYOUTS:
        sources, articles = zip(
            *(render_page(layout, seed) for seed in range(1000, 1100))
        )
        result = extract_texts(spark, sources, weights)
        assert (
            sum(
                text.split("\n") == lines
                for text, lines in zip(result, articles, strict=True)
            )
            >= 95
        ), layout


def test_fitted_weights_reflect_training_labels(spark):
    blocks_df = extract_page_blocks(
        create_small_df(
            spark, [(seed, make_page(seed, True)[0]) for seed in range(20)], PAGE_SCHEMA
        )
    )
    rows = records(blocks_df)
    x = np.array([row["features"] for row in rows])
    labels = np.array([row["is_content"] for row in rows])
    flipped_weights = fit_weights(
        blocks_df.withColumn("is_content", ~blocks_df.is_content), max_examples=300
    )
    assert (
        np.mean((x @ fit_weights(blocks_df) > 0) == labels) > 0.98
        and np.mean((x @ flipped_weights > 0) == labels) < 0.65
    )
    np.testing.assert_array_equal(fit_weights(blocks_df.limit(0)), UNTRAINED)


def test_extraction_preserves_edge_case_rows_and_input_columns(spark):
    lines = [f"{random_text(seed % 50, 8)} {seed}." for seed in range(30_000)]
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><article></article><footer>{ONE}</footer>": "",
        "Just words.": "Just words.",
        "".join(f"<p>{line}" for line in lines): "\n".join(lines),
    }
    rows = [*enumerate(expected), (3, "Just words."), (None, "Just words.")]
    pages_df = with_conflicting_columns(
        create_small_df(spark, rows, PAGE_SCHEMA)
    ).selectExpr("*", "7 AS text")
    result_df = extract_main_text(pages_df)
    assert result_df.columns == pages_df.columns
    assert [(row.page_id, row.text, row.features) for row in result_df.collect()] == [
        (page_id, expected[source], "extra") for page_id, source in rows
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_query_returns_exact_article_text_for_every_page(spark, large_data):
    def get_article(source: str) -> str:
        parts = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", source)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = read_rows(large_data, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, get_article(source), len(get_article(source)))
        for page_id, url, source in pages
    ]
    assert sorted(queries.main_texts(spark, large_data).collect()) == sorted(expected)
