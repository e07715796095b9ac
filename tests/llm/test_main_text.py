"""Tests for HTML parsing, decoding against brute force, and main text extraction on held-out pages.

All pages and texts are synthetic.
"""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.made_up import (
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.dom import DomForest
from tillhouse.llm.dom_features import extract_node_features
from tillhouse.llm.layouts import generate_synthetic_page
from tillhouse.llm.main_text import (
    NUM_SYNTHETIC_PAGES,
    decode,
    fit_extractor,
    extract_main_texts,
    stock_extractor,
    with_main_text,
)
from tillhouse.operators.frames import create_literal_df

A = generate_text(1, 60)
B = generate_text(2, 36)
C = generate_text(3, 48)
OTHER = generate_text(4, 24)
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "About us")
)
LAYOUTS = {
    "semantic": f"""<header><a href=/>The Daily</a><nav><ul>{MENU}</ul></nav></header><main><article><header>
        <h1>Title</h1></header><p>{A}<p>{B}</p><aside class=promo>{OTHER}</aside><p>{C}</article><section id=comments>
        <h2>Comments</h2>{f"<article class=comment><b>Kim</b><p>{generate_text(5, 200)}</p></article>" * 3}</section></main>
        <aside><h3>About</h3><p>{OTHER}</aside><footer><p>© The Daily</footer>""",
    "named boxes": f"""<div id=cookie-bar>{OTHER}<button>OK</button></div><div class="page has-sidebar"><ul class=menu>
        {MENU}</ul><div class=post><h1>Title</h1><div class=entryContent><p>{A}</p><div class=ad-slot>{OTHER}</div>
        <p>{B}</p><p>{C}</p></div></div><div class=sidebar><p>{generate_text(6, 90)}</p></div></div>
        <div id=footer>{OTHER}</div>""",
    "nameless boxes": f"""<div class=k1><ul>{MENU}</ul></div><div class=k2><div class=k3><h1>Title</h1><div>{A}</div>
        <div>{B}</div><div>{C}</div></div><div class=k4><h4>More</h4><ul>{MENU}</ul></div></div><div>{OTHER}</div>""",
    "table in a form": f"""<form><table><tr><td><ul>{MENU}</ul><td><h1>Title</h1>{A}<br><br>{B}<br><br>{C}
        <tr><td colspan=2><a href=/i>Imprint</a> | <a href=/p>Privacy</a></table></form>""",
    "long nameless comments": f"""<div><ul>{MENU}</ul></div><div><h1>Title</h1><p>{A}<p>{B}<p>{C}</div>
        <div><h3>Have your say</h3><ul>{f"<li><b>Kim</b>: {generate_text(7, 72)}" * 10}</ul></div>""",
    "comments beside paragraphs": f"""<nav><ul>{MENU}</ul></nav><div class=col-md-8><h1>Title</h1><p>{A}<p>{B}<p>{C}
        <hr><div class=card><h5>Leave a comment</h5><form><button>Send</button></form></div>
        {f"<div class=media><div class=media-body><h5>Kim</h5>{OTHER}</div></div>" * 3}</div>""",
    "plugs between paragraphs": f"""<article><h1>Title</h1><p>{A}</p><p><b>Read more:</b> <a href=/x>{generate_text(8, 9)}</a>
        <p>{B}</p><div class=q7><span>Advertisement</span> <a href=/y>{generate_text(9, 7)}</a></div><p>{C}</p></article>""",
    "classes that tell a state": f"""<nav><ul>{MENU}</ul></nav><h1>Title</h1>
        <div class="article-body has-ads comments-open"><p>{A}<p>{B}<p>{C}</div><aside>{generate_text(10, 200)}</aside>""",
    "no boxes": f"""<a href=/>Home</a> | <a href=/n>News</a><hr><h1>Title</h1><p>{A}</p><p>{B}</p><p>{C}</p><hr>
        <p><small>Copyright 2003 The Daily. <a href=/c>Contact</a></small></p>""",
    "headline below the site's name": f"""<title>Title</title><div class=header><h1>The Daily</h1><p>{generate_text(11, 12)}
        </div><ul>{MENU}</ul><div><h2>Title</h2><p>{A}<p>{B}<p>{C}</div><div><p>{OTHER}</div>""",
}


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n &amp;&lt;p&gt;&nbsp;&#x1F600;<BR/>d<p>e",
            ["a bc &<p> 😀", "d", "e"],
        ),
        (
            '<title>t</title><style>p{}</style><script>"</p>"</script>a<!-- <p>b -->c<svg/>d',
            ["acd"],
        ),
        ('<p title="a>b">1 < 2 <3</p></div></p>x<a href="', ["1 < 2 <3", "x"]),
        (
            'a<span hidden>b</span>c<div style="display: none"><p>d</div>e<p hidden>f<p>g',
            ["ac", "e", "g"],
        ),
        ("a<script>never closed", ["a"]),
        ("&lt;&#" + "9" * 5_000, ["<&#" + "9" * 5_000]),
    ],
    ids=range(6),
)
def test_parses_visible_text_blocks(html, blocks):
    assert [text for text in DomForest([html]).text if text] == blocks


def test_page_features_are_independent_of_batch():
    pages = [
        None,
        "<title>a &amp; b</title><h1>a & b</h1>",
        *LAYOUTS.values(),
        "",
        f"<p>{A}",
        "<h2>Last",
    ]
    assert np.array_equal(
        extract_node_features(DomForest(pages)),
        np.hstack([extract_node_features(DomForest([page])) for page in pages]),
    )


def test_decode_finds_best_consistent_labelling():
    forest = DomForest(["<div><p>a<br>b</p><p></p></div><ul><li>c<li>d</ul>"])
    children = [
        np.flatnonzero((forest.parent == node) & (forest.depth > 0))
        for node in range(len(forest))
    ]
    elements = [node for node, text in enumerate(forest.text) if not text]
    valid_labellings = [
        labels
        for labels in map(np.array, product([False, True], repeat=len(forest)))
        if all(labels[node] == labels[children[node]].any() for node in elements)
    ]
    for log_odds in np.random.default_rng(7).normal(size=(200, len(forest))):
        assert (
            decode(forest, log_odds)
            == max(valid_labellings, key=log_odds.__matmul__).tolist()
        )


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(name):
    assert extract_main_texts([LAYOUTS[name]], stock_extractor()) == [
        f"Title\n{A}\n{B}\n{C}"
    ]


def test_character_error_rate_is_low_on_held_out_synthetic_pages():
    pages, expected = zip(
        *(generate_synthetic_page(NUM_SYNTHETIC_PAGES + seed) for seed in range(300)),
        strict=True,
    )
    actual = extract_main_texts(pages, stock_extractor())
    misclassified = [
        block
        for a, b in zip(actual, expected, strict=True)
        for block in set(a.split("\n")) ^ set(b.split("\n"))
    ]
    assert len("".join(misclassified)) < 0.03 * len("".join(expected))


def test_extracts_article_from_every_sample_page(spark, test_data):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = collect_sorted_rows(queries.table(spark, str(test_data / "sf0.1"), "pages"))
    expected = [
        (page_id, url, text := extract_article(html), len(text))
        for page_id, url, html in pages
    ]
    assert (
        collect_sorted_rows(queries.page_texts(spark, str(test_data / "sf0.1")))
        == expected
    )


def test_handles_edge_case_pages(spark):
    paragraphs = [generate_text(seed, 30) for seed in range(6_000)]
    expected = [
        *(
            (html, "")
            for html in (None, "", " ", "<html></html>", f"<nav><ul>{MENU}</ul></nav>")
        ),
        *[(f"<article><h1>😀</h1><p>{A}", f"😀\n{A}")] * 2,
        (A, A),
        ("<div>" * 20_000 + f"<article><p>{A}</p></article>", A),
        ("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, (row[:1] for row in expected), "html string"), "text"
    )
    rows = with_main_text(pages_df).collect()
    assert sort_rows((row.html, row.text) for row in rows) == sort_rows(expected)
    assert all(row.n_chars == len(row.text) for row in rows)
    assert_columns_preserved(rows)
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_extractor_learns_main_text_from_labelled_pages(spark):
    def make_labelled_page(seed: int) -> tuple[str, str]:
        return (
            f"<article><p>{generate_text(seed, 50)}</article><aside>note {seed}</aside>",
            f"note {seed}",
        )

    labelled_df = create_literal_df(
        spark,
        [*map(make_labelled_page, range(40)), (None, None)],
        "html string, text string",
    )
    assert extract_main_texts(
        [make_labelled_page(99)[0]], fit_extractor(labelled_df, max_pages=30)
    ) == ["note 99"]
    assert extract_main_texts(
        [make_labelled_page(99)[0]], fit_extractor(labelled_df.limit(0))
    ) == [""]
