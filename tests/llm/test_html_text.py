"""Rendering of small pages, and all visible words of real ones."""

import html
import re
import time

import pytest

from payledger.llm.html_text import extract_text, nested, visible_text

PAGES = {
    "<p>One<p>Two <b>bold<br>next": "One\n\nTwo bold\nnext",
    "<title>t</title><script>if (a<b) '</p>'</script><div>a</div><div>b</div>": "a\nb",
    "<ul><li>one<li>two<ul><li>deep</ul><li>three</ul>after": "- one\n- two\n  - deep\n- three\n\nafter",
    "<ol start=3><li><p>x</p><li>y<br>z</ol>": "3. x\n\n4. y\n   z",
    "<table><tr><th>Name<th>N<tr><td>long name<td>1<tr><td>b<td>22</table>": "Name       N\nlong name  1\nb          22",
    "<table><td>a<table><td>in<td>ner</table><td>c</table>": "a        c\n\nin  ner",
    "a <span hidden>no</span><i style='display: none'>no</i> b &amp; &eacute;&lt;": "a b & é<",
    "<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b>no<img alt=no></div>z": "yes\nz",
    "<div style='display:none'>no<b style='visibility: visible'>no</b></div>z": "z",
    "<table><tr><th colspan=2>Name<th>Age<tr><td>Ada<td>Lovelace<td>36</table>": "Name           Age\nAda  Lovelace  36",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f<td>g<td>h</table>": "a  b  c\n   d  e\nf  g  h",
    "<table><tr><td colspan=1000 rowspan=999999999>a<td>b<tr><td>c</table>": "a  b\n   c",
    "<pre>  x\n    y\n</pre>z": "  x\n    y\n\nz",
    "<details><summary>s</summary>no<p>no</p></details><details open>yes</details>": "s\nyes",
    "</p></table></li>a < b <!-- no --> c <!-- open": "a < b c",
    "<li>loose<dd>def</dd><td>cell": "- loose\n    def\n  cell",
    "so <math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></semantics></math>, ok": "so x=1, ok",
    "<math display=block><mtable><mtr><mtd>1</mtd><mtd>2</mtd></mtr><mtr><mtd>3</mtd></mtr></mtable></math>z": "1 2\n3\nz",
    "<p>a<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><text>one</text><text>two</text></svg>": "a\none\ntwo",
    "a <svg><defs/><path d='M0'/><text>b</text></svg><svg/> <desc>c</desc>": "a\nb\nc",
    "a <desc>b</desc>": "a b",
    "Note: <textarea>\nx &lt;b>\n  y</textarea>z": "Note:\nx <b>\n  y\nz",
    "<select><option>no<option selected>yes<option>no</select>": "yes",
    "<select><optgroup disabled><option>no<optgroup><option>yes<option>no</select>": "yes",
    "<select multiple><option>one<option>two</select>": "one\ntwo",
    "": "",
    "   \n ": "",
}


@pytest.mark.parametrize("page", PAGES)
def test_layout(page):
    assert visible_text(page) == PAGES[page]


def test_long_cells_keep_columns_aligned():
    long = " ".join(["word"] * 30)
    lines = visible_text(f"<table><tr><td>{long}<td>A<tr><td>b<td>B</table>").split("\n")
    assert lines[0].index("A") == lines[-1].index("B") and " ".join(lines).split().count("word") == 30
    assert visible_text(f"<table><tr><td>b<td>{long}</table>") == f"b  {long}"


@pytest.mark.parametrize("page", ["<div>", "<b>", "<p><table><td><div>", "<li>", "<ul><li>", "<table><tr><td>"])
def test_time_grows_with_the_page(page):
    """Every page is far too large for work that grows with the square of the depth."""
    began = time.process_time()
    assert visible_text(page * (200_000 // len(page)) + "x").strip(" -\n") == "x"
    assert time.process_time() - began < 5


def test_deep_and_odd_nesting():
    assert visible_text("<div><ul><li>" * 3000 + "x" + "</b></div>" * 10).endswith("x")
    assert visible_text("<a b='" + "x" * 100_000) == "<a b='" + "x" * 100_000
    depth = 0
    for kind, _, _ in nested("<table><tr><td><p><table></td></tr><li></table></p></table><p></div>"):
        depth += {"open": 1, "close": -1, "text": 0}[kind]
        assert depth >= 0
    assert depth == 0


def test_tables(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    source = {r.page_id: r.html for r in pages.collect()}
    rows = extract_text(pages).collect()
    assert len(rows) == len(source)
    for r in rows:
        body = re.sub(r"(?s)<!--.*?-->|<(script|style|head)\b.*?</\1>|<[^>]*>", " ", source[r.page_id])
        assert "".join(r.text.split()).replace("-", "") == "".join(html.unescape(body).split()).replace("-", "")
    odd = spark.createDataFrame([(1, None, "old", 5), (None, "<p>x", None, 6)], "page_id long, html string, text string, html2 int")
    assert [tuple(r) for r in extract_text(odd).collect()] == [(1, 5, ""), (None, 6, "x")]
    assert extract_text(odd.limit(0)).count() == 0
