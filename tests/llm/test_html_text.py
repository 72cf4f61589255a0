"""Test HTML-to-text rendering. All markup is synthetic, including the malformed cases."""

from __future__ import annotations

from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulyard.llm import jobs
from haulyard.llm.html_text import render_page

TAGS = (
    "a b br button caption dd div h1 li ol option p pre select span table tbody td tfoot tr ul"
).split()


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<h1>A</h1><p> b \n<b>c</b>d<p>e<br>f<div>g</div><div>h",
            "A\n\nb cd\n\ne\nf\n\ng\nh",
        ),
        ("a</p>b</br>c</i></div>d", "a\n\nb\ncd"),
        ("1 < 2 &amp;&nbsp;&#x33;&copy <a title='x>y'>z</a><b", "1 < 2 & 3© z"),
        ("a<pre>\n  x\n\n   y</pre>b", "a\n\n  x\n\n   y\n\nb"),
        ("<blockquote>a<br>b</blockquote>", "  a\n  b"),
        ("<ul><li>a<li>b</ul>c", "* a\n* b\n\nc"),
        (
            "<ul><li>b<ol start=9><li>c<br>d<li>e</ul>f",
            "* b\n  9. c\n     d\n  10. e\n\nf",
        ),
        ("<ol><li>a<li hidden>x<li>b<li value=7>c<li>d", "1. a\n2. b\n7. c\n8. d"),
        ("<dl><dt>a<dd>b<dt>c</dl>", "a\nb\nc"),
        (
            "<table><th>a<th>bb<tr><td>cccc<td>d<br>e</table>",
            "a     bb\ncccc  d\n      e",
        ),
        (
            "<table><tr><td colspan=2>wide one<td>z<tr><td>a<td>b<td>c",
            "wide one  z\na  b      c",
        ),
        ("<table><tr><td rowspan=2>a<td>b<tr><td>c</table>", "a  b\n   c"),
        ("<table><td>漢字<td>a<tr><td>x<td>b", "漢字  a\nx     b"),
        ("<table><caption>c</caption> <tr><td>a</td>stray</tr></table>", "c stray\na"),
        ("<table><td><table><td>a<td>b</table><td>c</table>", "a  b  c"),
        (
            "<title>t</title><style>p{}</style><script>'</p><p>'</script><!-- <p>c -->a",
            "a",
        ),
        (
            "<p hidden>x<p>a<span style='DISPLAY: none !important'><span>x</span>y</span>b",
            "ab",
        ),
        ("<div style=visibility:hidden>x<b style=visibility:visible>a</b>y</div>", "a"),
        ("<table><tr hidden><td>x<tr style=visibility:collapse><td>y<tr><td>a", "a"),
        (
            "<details><summary>a</summary>x</details><details open>b</details><dialog>y",
            "a\nb",
        ),
        (
            "<template><p>x</template><svg/>a<svg><title>y</title></svg><noscript>z</noscript>",
            "a",
        ),
        ("<b hidden><p>x</b>a</p>b", "a\n\nb"),
        ("<a hidden><div>x<span><p>y<a>a</a></p>b</div>c", "a\n\nb\nc"),
        ("<table hidden><tr><td>x</td></tr><table><tr><td>a</table>b", "a\n\nb"),
        (
            "<table><tfoot><td>foot<tbody><td>body<thead><td>head</table>",
            "head\nbody\nfoot",
        ),
        (
            "<table><tr><td rowspan=0>a<td>b<tr><td>c<tbody><td>d<td>e",
            "a  b\n   c\nd  e",
        ),
        ("<ol reversed><li>a<li>b<ul><li>c</ul><li>d</ol>", "3. a\n2. b\n   * c\n1. d"),
        ("<button hidden>x<button>a</button><button>b</button>c<input>d", "a b c d"),
        (
            "<div style=display:table-cell>a</div><div style=display:table-cell>b</div>",
            "a b",
        ),
        ("<i style=display:list-item>a</i><i style=display:table-row>b</i>", "a\nb"),
        ("a<script>never closed", "a"),
        ("a<!-- never closed", "a"),
        ("", ""),
    ],
)
def test_layout_and_visibility(page, text):
    assert render_page(page) == text


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS)), max_size=40)
)
def test_visible_text_appears_exactly_once_for_any_tag_order(tags):
    text = render_page(
        "".join(f"<{slash}{tag}>[{n}]" for n, (slash, tag) in enumerate(tags))
    )
    assert all(text.count(f"[{n}]") == 1 for n in range(len(tags)))


@pytest.mark.parametrize(
    "opening",
    ["<b>", "<div>", "<b><div></b>", "<ul><li>", "<table><td>", "&#" + "9" * 5000],
)
def test_pathological_pages_render_without_truncation(opening):
    assert render_page(f"{opening} word " * 2_000).count("word") == 2_000


def test_table_output_size_is_bounded_with_oversized_cell():
    page = f"<table><td>{'x' * 100_000}<td>y" + "<tr><td>a<td>b" * 1_000
    assert len(render_page(page)) < 400_000


class _VisibleTextParser(HTMLParser):
    text, is_shown = "", True

    def handle_starttag(self, tag, attributes):
        self.is_shown = tag not in ("script", "style", "title")
        self.text += "*" * (tag == "li")

    def handle_data(self, data):
        self.text += data * self.is_shown


def test_job_matches_reference_parser_ignoring_whitespace(spark, sample_dir):
    pages_df = jobs.read_table(spark, sample_dir, "pages").select("page_id", "html")
    rows = jobs.page_texts(spark, sample_dir).join(pages_df, "page_id").collect()
    assert len(rows) == pages_df.count()
    for row in rows:
        parser = _VisibleTextParser()
        parser.feed(row.html)
        parser.close()
        assert "".join(row.text.split()) == "".join(parser.text.split())
