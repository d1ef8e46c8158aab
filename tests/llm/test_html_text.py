from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimflow.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    main_text,
)
from tests.llm.helpers import (
    assert_colliding_columns_intact,
    frame,
    prose,
    with_colliding_columns,
)
from tests.llm.page_maker import PageBuilder

# All pages in this module are synthetic.
BLOCKS = [
    "A headline",
    prose(1, 70),
    "Short.",
    "A heading",
    prose(2, 50),
    "One item",
    "Another",
    "The end.",
]
BODY = "<h1>{}</h1><p>{}</p><p>{}<h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><p>{}</p>".format(
    *BLOCKS
)
ARTICLE = "\n\n".join(BLOCKS)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(7))
    + "</ul>"
)
READER_COMMENTS = "".join(
    f"<div><b>Reader {n}</b><p>{prose(n + 10, 90)}</p></div>" for n in range(6)
)
NOTE = prose(3, 25)
TAG_SOUP = "<p> </p> <div> </div> <a> </a> <li> <td> <h1> </h2> <br> <b/> <svg> x & < <article> <nav> <section>".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{NOTE}</header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f'<section id="comments">{READER_COMMENTS}</section></main><aside>{NOTE}</aside><footer>{NOTE}</footer>',
    "named": f'<div id="header"><h1>Site</h1></div><div class="cookieNotice">{NOTE}</div><div class="has-sidebar">'
    f'<div class="post">{BODY}</div><div class="sidebar">{NOTE}</div></div><div class="comment-list">{READER_COMMENTS}</div>',
    "nameless": f"<div>{MENU}</div><div>{NOTE}</div><div>{BODY}</div><div>{READER_COMMENTS}</div><div>{MENU}{NOTE}</div>",
    "flat": f"{MENU}<div>{NOTE}</div>{BODY}<div>{NOTE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{NOTE}<tr><td>Small print</table>",
    "in a form": f"<form><div>{MENU}</div><div>{BODY}</div></form>",
    "teasers": f"<article>{BODY}</article><article><h2><a href=/x>Next</a></h2><p>{NOTE}</p></article>",
    "headline apart": f"<div>{MENU}</div><div><h1>{BLOCKS[0]}</h1></div><div>{BODY.partition('</h1>')[2]}</div>",
    "sections": f"<div>{NOTE}</div><div>{MENU}{BODY.replace('<h2>', '<section><h2>')}</section></div>",
    "in parts": "<div>{}</div><div>{}</div></div><div>{}</div>".format(
        MENU,
        BODY.replace("</h1>", "</h1><div>").replace("<h2>", "</div><div><h2>"),
        READER_COMMENTS,
    ),
    "interrupted": "<article>{}</article>".format(
        BODY.replace(
            "<h2>",
            f'<div class="ad">{NOTE}</div><form><p>{NOTE}<button>Go</button></form>{MENU}<h2>',
        )
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<head><title>Title</title><style>p{}</style><script>var t = "</p>";</script></head>'
    assert (
        main_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("style", "least"),
    [("semantic", 1), ("named", 0.99), ("cryptic", 0.97), ("bare", 0.97)],
)
def test_word_precision_and_recall_across_layouts(style, least):
    scores = []
    for seed in range(1000, 1200):
        html, article = PageBuilder(seed, style).page()
        actual, expected = Counter(main_text(html).split()), Counter(article.split())
        scores.append(
            [
                (actual & expected).total() / max(words.total(), 1)
                for words in (actual, expected)
            ]
        )
    assert np.mean(scores, axis=0).min() >= least


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;lt; b&#233;&#x41;\n\t <b>bo</b>ld <a href=x>link</a><!-- no --></p>",
            "a &lt; béA bold link",
        ),
        ("<p>one<br>two<br> <br>three</p>", "one two\n\nthree"),
        ("no markup", "no markup"),
        ('<p>cut off <a href="/x', "cut off"),
        ("<p>odd<![if x]> <![section</p><p>&#" + "9" * 5000 + ";", "odd\n\n�"),
        (
            '<p>seen<span hidden>not</span><span style="display: none">not</span></p>',
            "seen",
        ),
        (f"<nav>{MENU}</nav><footer>{NOTE}</footer>", ""),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000, "deep"),
    ],
    ids=["inline", "breaks", "plain", "cut off", "odd", "hidden", "no article", "deep"],
)
def test_normalises_text_and_handles_malformed_markup(html, text):
    assert main_text(html) == text


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TAG_SOUP)))
def test_handles_arbitrary_tag_soup(fragments):
    assert "<p>" not in main_text("".join(fragments))


def test_smoothing_raises_short_line_between_dense_lines_above_threshold():
    smoothed = gaussian_smooth(np.array([0, 0, 1, 0, 0, 0, 6, 1, 6, 0, 0.0]), 1.0)
    assert np.flatnonzero(smoothed >= cluster_threshold(smoothed)).tolist() == [
        5,
        6,
        7,
        8,
        9,
    ]


def test_extracts_text_for_every_row(spark):
    schema = pa.schema({"page_id": pa.int64(), "html": pa.string()})
    paragraphs = [prose(seed, 30) for seed in range(4000)]
    rows = [
        (1, None),
        (2, ""),
        (None, BODY),
        (None, BODY),
        (3, "<p>".join(["<article>", *paragraphs])),
    ]
    result = extract_main_text(
        with_colliding_columns(frame(spark, rows, schema), "text")
    ).collect()
    assert [row.text for row in result] == [
        "",
        "",
        ARTICLE,
        ARTICLE,
        "\n\n".join(paragraphs),
    ]
    assert_colliding_columns_intact(result)
    assert extract_main_text(frame(spark, [], schema)).collect() == []
