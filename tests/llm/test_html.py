"""Tests for HTML-to-text rendering against hand-written expected layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerf.llm import queries
from kerf.llm.html_text import extract_text, render
from tests.llm.corpus import with_conflicting_columns
from tests.support import tuples

LAYOUT_CASES = {
    "<h1>Title</h1><p>One\n  <b>bold</b>er <p>Two<br>lines<div>a</div><div>b": (
        "Title\n\nOne bolder\n\nTwo\nlines\n\na\nb"
    ),
    "<!DOCTYPE html><head><title>t</title><style>p{}</style>seen<!-- <p>no --> &amp; &copy; 1 < 2": (
        "seen & © 1 < 2"
    ),
    "<script>if (a<b) write('</p>')</script><a href='x>y' title=\"<i>\">link</a>": "link",
    "<p hidden>no<p>yes<span style='DISPLAY: none !important'>no</span><template><p>no</template>": "yes",
    "<div style='visibility:hidden'>no<b style='visibility:visible'>yes</b></div>": "yes",
    "<details><summary>more</summary>no</details><details open>yes</details><dialog>no</dialog>": "more\nyes",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>after": (
        "* a\n* b\n  9. c\n     d\n  10. e\n* f\n\nafter"
    ),
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote><p>x<p>y": "term\n    meaning\nnext\n\n  x\n\n  y",
    "<pre>\n a  b\n\n<b> c</b></pre>d<br><br>e": " a  b\n\n c\n\nd\n\ne",
    "<table><th>Name<th>Qty<tr><td>Blowtorch<td>2<tr><td>日本<td>10": (
        "Name       Qty\nBlowtorch  2\n日本       10"
    ),
    "<table><tr><td rowspan=2>a<td colspan=2>wide cell<tr><td>b<br>bb<td>c</table>": (
        "a  wide cell\n   b   c\n   bb"
    ),
    "<table>stray<caption>cap<tfoot><td>foot<tbody><tr hidden><td>no<tr><td>body": "stray\ncap\nbody\nfoot",
    "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table></table>": "a  b   c\n   dd  e",
    "<b><p>one</b> still</p>two</p>three<svg><title/><text>!</text></svg>": "one still\n\ntwo\n\nthree!",
}
TAGS = [
    "table",
    "tr",
    "td",
    "tbody",
    "caption",
    "ul",
    "ol",
    "li",
    "p",
    "b",
    "a",
    "pre",
    "h1",
    "dd",
    "br",
    "button",
]


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_renders_expected_layout(html):
    assert render(html) == LAYOUT_CASES[html]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["§", " ", *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/"))]
        ),
        max_size=40,
    )
)
def test_malformed_html_preserves_visible_text(fragments):
    assert render("".join(fragments)).count("§") == fragments.count("§")


@pytest.mark.parametrize(
    "opening",
    [
        "<div>",
        "<b>",
        "<ul><li>",
        "<table><td>",
        "<table><caption>",
        "<table><b>",
        "&#" + "9" * 4500,
    ],
)
def test_deep_nesting_preserves_all_text(opening):
    assert render((opening + "§") * 1500).count("§") == 1500


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, None), (2, ""), (3, "<p>x"), (3, "<p>x"), (None, "<p>word" * 100_000)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            [(*row, "old") for row in rows], "page_id long, html string, text string"
        )
    )
    expected = [None, "", "x", "x", "\n\n".join(["word"] * 100_000)]
    assert [
        row[1:] for row in tuples(extract_text(pages_df), "page_id", "text", "row")
    ] == [(text, "mine") for text in expected]
    assert extract_text(pages_df.limit(0)).collect() == []


def test_query_renders_every_sample_page(spark, data_dir):
    texts = [
        row.text
        for row in queries.page_texts(spark, str(data_dir / "sf0.001")).collect()
    ]
    assert texts and all(text.startswith("* ") and "</" not in text for text in texts)
