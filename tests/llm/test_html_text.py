from __future__ import annotations

import re
import time
from html import unescape

import pytest

from tallymart.llm.html_text import extract, page_texts, render

#: Invented pages with the text that a reader sees.
CASES = [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<head><title>t</title><style>p{}</style></head><p>One<p>Two<br>lines", "One\n\nTwo\nlines"),
    ("<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>after", "- a\n- b\n  3. c\n  4. d\n\nafter"),
    ("<table><tr><th>Name<th>n<tr><td>long name<td>1<tr><td>x<td>22</table>", "Name       n\nlong name  1\nx          22"),
    ("a<script>var x='</p>';</script> b <span hidden>no</span><i style='display: none'>no</i>c", "a b c"),
    ("<pre>a\n  b</pre>", "a\n  b"), ("<div>a</div><div>b <b>c</b></div>", "a\nb c"), ("</td></table><li>x", "- x"),
    ("<head><meta charset=utf-8><title>t</title><p>One", "One"), ("<html><head>\n<title>t</title>\nplain", "plain"), ("<head><title>t</title><br/>x", "x"),
    ("<p>a <svg/> b <math/> c</p>d", "a b c\n\nd"), ("a <svg><title>t</title><path/><text>b</text><text>c</text></svg> d", "a b c d"),
    ("<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math>", "x=2"), ("<svg><defs><text>no</text></defs><g/><text>b</text></svg>", "b"),
    ("<p>a" + "<i>" * 10 + "b<p>c", "ab\n\nc"), ("<div style='visibility:hidden'>a<b style='visibility: visible'>b</b>c</div>d", "b\nd"),
    ("<pre>\n\na\nb</pre>", "a\nb"), ("x<pre>\na\n</pre>y", "x\n\na\n\ny"),
    ("<table><tr><th colspan=2>Both of them<th>n<tr><td rowspan=2>a<td>b<td>1<tr><td>c<td>2<tr><td>d<td>e<td>3</table>",
     "Both of them  n\na  b          1\n   c          2\nd  e          3"),
    ("<div hidden><p>x<div>y</div></div>z", "z"), ("<div>" * 5000 + "deep", "deep"), ("word " * 50000, ("word " * 50000).strip()),
]


@pytest.mark.parametrize("html, text", CASES, ids=range(len(CASES)))
def test_render(html, text):
    assert render(html) == text


def test_no_visible_word_is_lost(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r["page_id"]: r["text"] for r in page_texts(spark, folder).collect()}
    for r in spark.read.parquet(f"{folder}/pages.parquet").collect():
        body = re.sub(r"(?s)<(script|style|title)\b.*?</\1>|<!--.*?-->", "", r["html"])
        words = unescape(re.sub(r"<[^>]*>", " ", body)).split()
        assert [w for w in texts[r["page_id"]].split() if w != "-"] == words


def test_odd_rows(spark):
    pages = spark.createDataFrame([(None, None, None, "x"), (1, "u", "<p>a", None), (1, "u", "<p>a", None)], "page_id long, url string, html string, text string")
    assert sorted(extract(pages).collect(), key=str) == [(1, "u", "a"), (1, "u", "a"), (None, None, "")]
    assert extract(pages.limit(0)).count() == 0


@pytest.mark.parametrize("html", ["<b>x</b>" * 100_000, "<b>" * 20_000 + "</i>" * 20_000, "<b>" * 20_000 + "</p><p>" * 2_000, "<td>a" * 50_000], ids=range(4))
def test_time_grows_with_the_page(html):
    start = time.process_time()
    render(html)
    assert time.process_time() - start < 5
