"""Tests for HTML text extraction. All pages are synthetic, and many are deliberately malformed."""

import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from spendlens.llm import jobs
from spendlens.llm.html_text import extract_text, render
from tests.support import (
    assert_same_rows,
    collect_column_by_key,
    read_rows,
    collect_rows,
)

TAGS = "a b br caption dd div h1 li ol option p pre table tbody td th tr ul".split()

SPACING_CASES = [
    ("<h1>T</h1><p>a  b\n c<p>d<div>e</div><div>f</div>", "T\n\na b c\n\nd\n\ne\nf"),
    ("un<b>break</b>able <i> and </i> spaced", "unbreakable and spaced"),
    ("a<br>b<br><br>c</br>d<hr>e", "a\nb\n\nc\nd\n\ne"),
    ("<pre>\n a\n\n  <b>b</b>\tc</pre>d", " a\n\n  b\tc\n\nd"),
    ("a<blockquote>b<br>c</blockquote>", "a\n\n  b\n  c"),
    ("&lt;p&gt; &amp;amp; &#x1F600;&nbsp;&nbsp;x 1 < 2", "<p> &amp; 😀  x 1 < 2"),
    (
        "a<span style='display:block'>b</span><div style='display:inline'>c</div>d",
        "a\nb\ncd",
    ),
    ("<div style=white-space:pre-wrap>a  <b>b\n c</b></div>d  e", "a  b\n c\nd e"),
    ("<style>.poem{white-space:pre-line}</style><p class=poem>a  b \n  c", "a b\nc"),
    (
        "<pre>a\n<i style=white-space:normal>b\n c</i><i style=white-space:odd>\nd",
        "a\nb c\nd",
    ),
]
LIST_CASES = [
    (
        "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li>f</ul>",
        "- a\n- b\n  9. c\n     d\n  10. e\n- f",
    ),
    ("<ol><li value=5>a<li hidden>x<li><p>b</ol>", "5. a\n\n6. b"),
    ("<ol><div><li value=5>a</li></div><li>b</ol>", "5. a\n6. b"),
    ("<ol reversed><li>a<li>b<li value=7>c<li>d</ol>", "4. a\n3. b\n7. c\n6. d"),
    (
        "<ol type=a start=26><li>x<li>y<li value=0>z<li type=A>w</ol>",
        "z. x\naa. y\n0. z\nA. w",
    ),
    (
        "<ol type=I start=1994><li>a<li type=i>b<li value=4000>c",
        "MCMXCIV. a\nmcmxcv. b\n4000. c",
    ),
    ("<ul><li></li><li><ul><li>a</ul></ul>b", "- - a\n\nb"),
    ("<dl><dt>term<dd>meaning<dt>next</dl>", "term\n  meaning\nnext"),
]
TABLE_CASES = [
    ("<table><th>name<th>n<tr><td>x<td>100</table>", "name | n\nx    | 100"),
    (
        "<table><tr><td colspan=2>a wide cell<td>z<tr><td>a<td>b<td>c",
        "a wide cell | z\na | b       | c",
    ),
    (
        "<table><tr><td rowspan=2>ab<td>1<tr><td>2<tr><td>c<td>3",
        "ab | 1\n   | 2\nc  | 3",
    ),
    ("<table><td>漢字<td>a<br>b<tr><td>x<td>c", "漢字 | a\n     | b\nx    | c"),
    (
        "<table><tfoot><td>f<thead><td>h</thead>stray<caption>C</table>",
        "stray\nC\nh\nf",
    ),
    ("<table><td>a<td><table><td>b<td>c</table><td>d</table>e", "a | b | c | d\n\ne"),
    ("<table><tr hidden><td>x<tr><td hidden>x<td>a<td><td>b", "a |  | b"),
    ("<td>no <tr>table", "no table"),
]
VISIBILITY_CASES = [
    ("<head><title>x</title><style>x{}</style><script>'</p><!--'</script>a", "a"),
    ("a<!-- <p>x --><!-->b<?x?><template><p>x</template><noscript>x</noscript>", "ab"),
    ("<p hidden>x<p>a<span style='color:red; DISPLAY : none'>x</span>", "a"),
    ("<div style=visibility:hidden>x<b style=visibility:visible>a</b>x</div>", "a"),
    (
        "<p class='a ad'>x<p id=i>x<p class=p>a"
        "<style>.ad,#i{display:none}@media print{.p{display:none}}",
        "a",
    ),
    (
        "<details><summary>a</summary>x</details><details open>b</details><dialog>x</dialog>",
        "a\nb",
    ),
    (
        "<input type=hidden value=x><input type=submit value=a><svg><defs/><text>b</text></svg>",
        "ab",
    ),
]
# Each case is (stylesheet, HTML, expected visible text).
CSS_CASCADE_CASES = [
    (".b{display:block}.a{display:none}", "<p class='a b'>x<p class='b a'>x<p>a", "a"),
    (
        ".tab.on{display:block}.tab{display:none}",
        "<p class=tab>x<p class='on tab'>a",
        "a",
    ),
    (
        "#i{display:block}p.a.b{display:none}",
        "<p id=i class='a b'>a<p class='a b'>x",
        "a",
    ),
    (
        ".a{display:none!important}#i{display:block}",
        "<p id=i class=a style=display:block>x",
        "",
    ),
    ("#i{display:none}", "<p id=i style=display:block>a", "a"),
    ("NAV .m{display:none}", "<nav><p><b class=m>x</b>a</nav><b class=m>b", "a\n\nb"),
    ("div > b{display:none}", "<div><b>x</b><i><b>a", "a"),
    ("b b{display:none}", "<b>a<b>x", "a"),
    ("[data-s='a b'],[x]{display:none}", "<p data-s='a b'>x<p data-s=a>a<p x=1>x", "a"),
    ("body.guest .own{display:none}", "<body class=guest><p class=own>x<p>a", "a"),
    (
        "@media screen{b{display:none}}@media (max-width:9px){i{display:none}}",
        "<b>x</b><i>a",
        "a",
    ),
    ("b:hover,a+b,>b,:is(a,b,c),i{display:none}", "<b>a</b><i>x", "a"),
    (".on{display:block}", "<p hidden class=on>a<script class=on>x</script>", "a"),
    ("body{display:none}", "a", "a"),
]
MALFORMED_HTML_CASES = [
    ('<a title=\'>\' href=">">a</A >b<p class="never closed>x', "ab"),
    ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    ("<b hidden>x<p>x</b>a</p>", "a"),
    ("</div>a</p>b</body></html>c<script>x", "a\n\nbc"),
    ("<h1>a<h2>b</h3>c", "a\n\nb\n\nc"),
    ("&#" + "9" * 5000 + ";", "\ufffd"),
]


@pytest.mark.parametrize(
    "html, text",
    SPACING_CASES + LIST_CASES + TABLE_CASES + VISIBILITY_CASES + MALFORMED_HTML_CASES,
    ids=lambda s: s[:30],
)
def test_renders_html_as_text(html, text):
    assert render(html) == text


@pytest.mark.parametrize("sheet, html, text", CSS_CASCADE_CASES)
def test_applies_css_cascade(sheet, html, text):
    assert render(f"<style>{sheet}</style>{html}") == text


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<p><b>", "<table><td><td>"]
)
def test_renders_deeply_nested_html_without_truncation(opening):
    text = render("<style>nav div b{display:none}</style>" + f"{opening}word " * 5000)
    assert text.count("word") == 5000
    assert len(text) < 100 * 5000


def test_padding_is_bounded_for_tall_cell_in_wide_table():
    text = render("<table>" + "<td>a" * 3000 + "<td>" + "word<br>" * 3000)
    assert text.count("word") == text.count("a") == 3000
    assert len(text) < 600 * 3000


@given(
    st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS)), max_size=25)
)
@settings(max_examples=300, deadline=None, database=None)
def test_malformed_html_renders_each_word_exactly_once(tags):
    html = "".join(f"<{slash}{tag}> w{i} " for i, (slash, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render(html)))) == list(
        range(len(tags))
    )


def test_extracts_text_for_every_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "<p>b"),
        (3, "<p>b"),
        (4, "<br>long" * 20_000),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").withColumn(
        "text", lit(0)
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (4, "\n".join(["long"] * 20_000)),
    ]
    assert_same_rows(collect_rows(extract_text(pages_df)), expected)
    assert collect_rows(extract_text(pages_df.filter("page_id < 0"))) == []


def test_page_texts_extracts_only_body_text(spark, small_sample):
    texts = collect_column_by_key(
        jobs.page_texts(spark, str(small_sample)), "page_id", "text"
    )
    for page in read_rows(small_sample, "pages"):
        body = page["html"].partition("<body>")[2].replace("<li>", " - ")
        assert (
            texts[page["page_id"]].split()
            == unescape(re.sub("<[^>]*>", " ", body)).split()
        )
