"""Tests for main text extraction. All HTML pages are synthetic."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tipforge.cluster.bounded import create_local_df
from tipforge.llm.html_blocks import flatten
from tipforge.llm.main_text import MainTextExtractor
from tipforge.llm.page_layouts import generate_labelled_pages

ARTICLE_LINES = [
    "Tide tables",
    generate_text(1, 70),
    "Why?",
    generate_text(2, 45),
    generate_text(3, 90),
]
ARTICLE_HTML = f"<h1>{ARTICLE_LINES[0]}</h1>" + "".join(
    f"<p>{line}</p>" for line in ARTICLE_LINES[1:]
)
NAV_LINKS_HTML = "<ul>" + '<li><a href="/x">Other news</a>' * 5 + "</ul>"
LAYOUTS = [
    f"""<header><h1>Daily Site</h1><nav>{NAV_LINKS_HTML}</nav></header><div id="cookie-bar">{generate_text(4, 30)}
    </div><main><article>{ARTICLE_HTML}<div class="share">Share this</div></article><section id="comments">
    <article><div class="content"><p>{generate_text(5, 400)}</p></div></article></section></main>
    <aside><p>{generate_text(6, 50)}</p></aside><form><p>Sign up</p></form><footer>© 2031</footer>""",
    f"""<body class="sidebar"><form><div class="page sidebar-left"><div class="topbar">Log in</div>
    <div class="entry has-comments">{ARTICLE_HTML}</div><div class="ad-slot">{generate_text(7, 25)}</div>""",
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div>Imprint and terms of use</div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Top</a> of page</table>",
]


@pytest.fixture(scope="module")
def extractor(spark):
    return MainTextExtractor.fit(generate_labelled_pages(spark))


def _extract_texts(spark, extractor, pages) -> list[str]:
    pages_df = create_local_df(spark, enumerate(pages), "page_id long, html string")
    result_df = extractor.extract(
        with_conflicting_columns(pages_df).selectExpr("*", "1 AS Text")
    )
    assert "Exchange" not in get_physical_plan(result_df)
    return [text for _, text in collect_sorted_rows(result_df, "page_id", "text")]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp;amp; b&nbsp;&#x41;&lt;i&gt;\n\t c</p>", ["a &amp; b A<i> c"]),
        ("<P>un<B>broken<p>next</I></div>last", ["unbroken", "next", "last"]),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        (
            '<script>"</p>x"</script><style>p{}</style><!-- <p>no --><title>t</title>yes',
            ["yes"],
        ),
        ('<a title="1 > 0" href=x>link</a> 2 < 3', ["link 2 < 3"]),
        ('<p hidden>a<p style="display: none">b<p><svg/>c<button>d</button>', ["c"]),
        ("\ufeff<!DOCTYPE html><![odd]><?pi?>a<script>never closed", ["a"]),
        ("a &#" + "9" * 5_000 + "; &#00000000000065;<p cut", ["a � A"]),
    ],
)
def test_flattens_html_into_normalized_text_blocks(page, blocks):
    assert [block[0] for block in flatten(page)] == blocks


def test_blocks_include_word_count_link_density_and_context_features():
    page = '<nav><a href="/">a b</a> c d</nav><article><h1>e</h1><p>f g</article>h'
    assert flatten(page) == [
        ("a b c d", 4, 0.5, 0, 1, -1, 0),
        ("e", 1, 0, 4, 0, 1, 1),
        ("f g", 2, 0, 2, 0, 1, 1),
        ("h", 1, 0, 0, 0, -1, 0),
    ]


@given(
    st.lists(
        st.sampled_from(
            [*'<>/=" &#!x', *"</ -- p a td tr h1 nav svg br script".split()]
        )
    )
)
def test_flatten_handles_malformed_html(fragments):
    assert all(
        text == " ".join(text.split()) != "" for text, *_ in flatten("".join(fragments))
    )


@pytest.mark.parametrize(
    "piece", ["<div>x", "</b>", "<!--", '<a b="', "<", "<p ", "<script>", "&"]
)
def test_flatten_runs_in_linear_time_on_adversarial_input(piece):
    start = time.process_time()
    flatten(piece * 50_000)
    assert time.process_time() - start < 5


def test_extracts_article_from_unseen_layouts(spark, extractor):
    assert _extract_texts(spark, extractor, LAYOUTS) == [
        "\n".join(ARTICLE_LINES)
    ] * len(LAYOUTS)


def test_extracts_held_out_pages_with_and_without_semantic_markup(spark, extractor):
    pages = extractor.extract(generate_labelled_pages(spark, 150, seed=1)).toPandas()
    for style, min_jaccard in (
        ("semantic", 0.995),
        ("named", 0.995),
        ("bare", 0.93),
        ("flat", 0.85),
    ):
        style_pages = pages[pages["style"] == style]
        actual, expected = (
            {(n, word) for n, text in texts.items() for word in text.split()}
            for texts in (style_pages.text, style_pages.main_text)
        )
        assert len(actual & expected) / len(actual | expected) > min_jaccard
    assert "n - 1" in extractor.rule and "n + 1" in extractor.rule


def test_handles_empty_duplicate_and_very_long_pages(spark, extractor):
    lines = [generate_text(n, 1 + n % 40) for n in range(9_000)]
    long_page = "<article><p>" + "<p>".join(lines)
    pages = [
        None,
        "",
        f"<nav>{NAV_LINKS_HTML}</nav><div class=ad>Buy</div>",
        long_page,
        long_page,
    ]
    assert (
        _extract_texts(spark, extractor, pages) == ["", "", ""] + ["\n".join(lines)] * 2
    )
    assert _extract_texts(spark, extractor, []) == []


def test_keeps_all_blocks_when_fitted_without_labels(spark):
    unlabelled_df = create_local_df(
        spark, [(None, None)], "html string, main_text string"
    )
    assert _extract_texts(
        spark, MainTextExtractor.fit(unlabelled_df), ["<nav>a</nav>b"]
    ) == ["a\nb"]
