"""Test main text extraction on synthetic sites with known article text."""

import time

import pytest

from lotwise.llm.page_outline import FURNITURE, Outline
from lotwise.llm.style_tree import extract_main_text, build_style_tree
from lotwise.sources.tables import literal_table
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    random_text,
    with_conflicting_columns,
)


def make_pages(spark, rows):
    return literal_table(
        spark, rows, "url string, html string, wanted string"
    ).repartition(3)


def make_non_semantic_page(host, page_id, article=None):
    """Build a page without semantic markup, so only variation across the site identifies its main content."""
    title = random_text(f"title{page_id}", 5)
    body = random_text(page_id, 90) if article is None else article
    html = (
        f"<div class=k1>{random_text(host, 12)}</div><table><tr><td><p>{random_text(page_id % 2, 20)}<td><h2>{title}</h2>"
        f"<p>{body}<p>The end.</table><div class=k2>{random_text('legal', 40)}<div>visit {page_id}</div></div>"
    )
    return f"http://{host}/{page_id}", html, f"{title} {body} The end."


def assert_extracts(spark, rows):
    actual = extract_main_text(
        with_conflicting_columns(make_pages(spark, rows))
    ).collect()
    assert len(actual) == len(rows) and [row.text for row in actual] == [
        row.wanted for row in actual
    ]
    assert_conflicting_columns_preserved(actual)


def test_removes_site_boilerplate_using_only_entropy(spark):
    rows = [
        make_non_semantic_page(host, page_id)
        for host in ("a.test", "b.test")
        for page_id in range(30)
    ]
    cross_site_quote_row = make_non_semantic_page(
        "b.test", 99, article=random_text("a.test", 12)
    )
    assert_extracts(spark, [*rows, *[rows[0]] * 200, cross_site_quote_row])


def test_removes_boilerplate_inside_article_but_keeps_repeated_content(spark):
    rows = []
    for page_id in range(10):
        text = random_text(page_id, 50)
        html = f"<article><h2>Summary</h2><div class=z><p>{text}</div><div class=y>Tell a friend!</div></article>"
        rows.append(("http://c.test/", html, f"Summary {text}"))
        duplicate_article_html = f"<article><div class=z>{random_text(0, 50)}</div><div class=y>Fin</div></article><aside>{text}</aside>"
        rows.append(
            ("http://copies.test/", duplicate_article_html, f"{random_text(0, 50)} Fin")
        )
    assert_extracts(spark, rows)


def test_single_page_site_falls_back_to_markup(spark):
    html = (
        "<html><head><title>Tab</title><style>p{}</style></head><body class='has-sidebar'>"
        "<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div id=cookieNotice>Accept?</div>"
        "<div>Unlabelled teaser</div><main><article class='post tag-social'>"
        "<header><h1>Fish &amp; chips</h1></header><p>One<br>t<b>w</b>o\n\t three"
        "<div class='ad-slot'>Buy</div><ul><li>four<li><a href=x>five</a></ul><form>Name<input></form></article>"
        "<section id=comments><article><p>First!</article></section></main><aside>More</aside><footer>&copy;</footer>"
    )
    nav_links_html = f"<div><a href=1>Home</a> | <a href=2>Contact us</a></div><div>{random_text(1, 30)}</div>"
    attribute_hints_html = "<div id=header><h1>Blog</h1></div><h1>Title</h1><div class='x entry-content'>Body</div><div>Teaser</div>"
    rows = [
        ("http://d.test/", html, "Fish & chips One two three four five"),
        ("http://e.test/", nav_links_html, random_text(1, 30)),
    ]
    assert_extracts(
        spark, [*rows, ("http://f.test/", attribute_hints_html, "Title Body")]
    )


def test_handles_edge_case_pages(spark):
    long_text = random_text(1, 100_000)
    rows = [
        (None, None, ""),
        ("", "", ""),
        ("no host", " <p> </p>", ""),
        (None, "plain text", "plain text"),
    ]
    rows += [
        ("x://long", "<p>" + long_text.replace(" ", "<p>"), long_text),
        ("x://deep", "<div>" * 3_000 + "in", "in"),
    ]
    assert_extracts(spark, rows * 2)
    assert extract_main_text(make_pages(spark, [])).collect() == []


def test_importance_is_normalised_entropy(spark):
    rows = (
        [(1, 0, 5, [7]), (2, 0, 5, [7])] * 2
        + [(1, 1, 5, [8]), (1, 1, 5, [9])]
        + [(3, 0, 5, [7])] * 9
    )
    tree_df = build_style_tree(
        literal_table(
            spark, rows, "key long, style long, chars long, features array<long>"
        )
    )
    assert sorted(tree_df.collect()) == [
        (1, 0.5, pytest.approx(1 - 0.5 / 3)),
        (2, 1, 1),
        (3, 0, 0),
    ]


@pytest.mark.parametrize(
    "html, blocks",
    [
        ('<script>a="</p><p>no"</SCRIPT >yes<!-- <p>no -->', ["yes"]),
        ("<p title='a>b'>1 < 2 &lt;b&gt; &#233;&#x41;&amp;amp;", ["1 < 2 <b> éA&amp;"]),
        ("<P><b>one<br><p>two</i></div>three", ["one", "two", "three"]),
        (
            "a<span class=ad>x<span>y</span>z</span>b<svg/>c<button>no</button>",
            ["a", "bc"],
        ),
        ("<pre>x <span class=comment># note</span></pre><p hidden>no", ["x # note"]),
        ("text<a href='never closed", ["text"]),
        ("&#" + "9" * 5_000 + ";", ["\ufffd"]),
    ],
)
def test_html_parsing_matches_browser_behaviour(html, blocks):
    outline = Outline("host", html)
    assert [
        text.decode()
        for node, text in outline.blocks
        if outline.nodes[node].role != FURNITURE
    ] == blocks


@pytest.mark.parametrize(
    "piece", ["<a ", "<a b='", "<!--", "<script>", "</div>", "<", "<li><ul>"]
)
def test_parses_malformed_html_in_linear_time(piece):
    start = time.process_time()
    Outline("host", piece * 30_000)
    assert time.process_time() - start < 5
