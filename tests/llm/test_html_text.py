"""Tests for HTML text extraction. All markup, both valid and malformed, is synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import table, to_multiset, with_conflicting_columns
from tradelake.llm.html_text import extract_text, render

PAGES = {
    "blocks": (
        "<h1>Head</h1><p>One<p>Two</p><div>a</div><div>b</div>c",
        "Head\n\nOne\n\nTwo\n\na\nb\nc",
    ),
    "inline": ("<p> a <b>bo</b>ld\n\t<i> x </i> y </p>", "a bold x y"),
    "breaks": ("a<br>b<br/><br>c</br>d<br><p>e", "a\nb\n\nc\nd\n\ne"),
    "unclosed inline": ("<p><b>a<br><p>b</p></b>c", "a\n\nb\n\nc"),
    "misnested": ("<a hidden><div>no</a>one</div>two", "one\ntwo"),
    "misnested twice": ("<b>a<ul><li>b</b> c<li>d</ul>e", "a\n\n* b c\n* d\n\ne"),
    "misnested in a cell": ("<b hidden><table><td>no</b>no</table></b>yes", "yes"),
    "row groups": (
        "<table><tfoot><tr><td>sum<tbody><tr><td>1<thead><tr><td>n</table>",
        "n\n1\nsum",
    ),
    "stray ends": ("a</div>b</p>c</td></table>d", "ab\n\ncd"),
    "entities": (
        "&copy; a&nbsp;&nbsp;b &amp &lt;p&gt; &#233;&#x41; &am",
        "© a  b & <p> éA &am",
    ),
    "huge entity": (
        "&#" + "9" * 5000 + ";&#000000000065;",
        "\N{REPLACEMENT CHARACTER}A",
    ),
    "bare bracket": ("1 < 2 <3 and 4 > 3", "1 < 2 <3 and 4 > 3"),
    "bracket in attribute": ("<a title='a>b' href=\"c>d\">link</a>", "link"),
    "cut tag": ('text<a href="/cut', "text"),
    "comments": ("a<!-- <p>no</p> -->b<!-->c<?php x ?>d<!-- open", "abcd"),
    "head": (
        '<head><title>T</title><style>p{}</style><script>x="</p>"</script><p>shown',
        "shown",
    ),
    "open script": ("a<script>b<p>c", "a"),
    "template": (
        "<template><p>no<table><td>no</template>yes<noscript><p>no</p></noscript>",
        "yes",
    ),
    "hidden": (
        '<p hidden>no<p>yes<div style="color:red; DISPLAY : none">no<b>no</b></div>',
        "yes",
    ),
    "visibility": (
        '<div style="visibility:hidden">no <b style="visibility:visible">yes</b></div>',
        "yes",
    ),
    "aria": ('<p aria-hidden="true">yes', "yes"),
    "sheet": (
        "<style>/* c */ .ad, #x {display:none} @media print{p{display:none}} nav p{display:none}</style>"
        '<p class="big ad">no<p id=x>no<p class=ad style="display:block">one<p>two',
        "one\n\ntwo",
    ),
    "open tab": (
        "<style>.tab.open{display:block} .tab{display:none}</style><p class=tab>no<p class='tab open'>yes",
        "yes",
    ),
    "later rule": (
        "<style>.a{display:none} .b{display:block}</style><p class='b a'>yes<p class=a>no",
        "yes",
    ),
    "important": (
        "<style>P.a{display:none !important}</style><p class=a style=display:block>no<p>yes",
        "yes",
    ),
    "descendant": (
        "<style>nav b{display:none}</style><nav><p>a <b>no</b></nav><b>b</b>",
        "a\n\nb",
    ),
    "child": (
        "<style>#m>b{display:none}</style><div id=m><b>no</b><i><b>yes</b></i></div>",
        "yes",
    ),
    "attribute": (
        '<style>[data-x],p[role="ad"]{display:none}</style><p data-x>no<p role=ad>no<p role=a>yes',
        "yes",
    ),
    "screen": (
        "<style>@media screen{b{display:none}} @media (width:0){i{display:none}}</style><b>no</b><i>a",
        "a",
    ),
    "other selectors": (
        "<style>a:hover, b + a, > a, a >{display:none}</style><a>yes</a>",
        "yes",
    ),
    "hidden body": ("<style>body{display:none}</style>yes", "yes"),
    "display": (
        'a<span style="display:block">b</span><div style="display:inline">c</div>d',
        "a\nb\ncd",
    ),
    "details": (
        "<details><summary>s</summary>no</details><details open>yes</details><dialog>no</dialog>",
        "s\nyes",
    ),
    "inputs": ("a<input type=hidden value=no><input type=submit value=Go>b", "a Go b"),
    "svg": ("<svg><title>no</title><path/><desc/><text>yes</text></svg>", "yes"),
    "pre": ("a<pre>\n  x  y\n\n z</pre>b", "a\n\n  x  y\n\n z\n\nb"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>",
        "* a\n  9. b\n  10. c\n      d\n* e",
    ),
    "numbering": (
        "<ol><li>a<li hidden>no<li>b<li value=7>c<li>d</ol>",
        "1. a\n2. b\n7. c\n8. d",
    ),
    "letters": (
        "<ol type=a start=26><li>x<li>y<li value=0>z</ol>",
        "z. x\naa. y\n0. z",
    ),
    "numerals": (
        "<ol type=I start=1994><li>x<li type=i value=9>y</ol>",
        "MCMXCIV. x\nix. y",
    ),
    "countdown": ("<ol reversed><li>a<li>b<li>c</ol>", "3. a\n2. b\n1. c"),
    "list style": (
        "<ul style=list-style:none><li>a</ul><ul style=list-style-type:decimal><li>b</ul>",
        "a\n\n1. b",
    ),
    "empty item": ("<ul><li></li></ul>a", "a"),
    "definitions": (
        "<dl><dt>t<dd>d<dt>u</dl><blockquote>q</blockquote>",
        "t\n  d\nu\n\n  q",
    ),
    "table": (
        "a<table><caption>Cap<tr><th>Name<th>N<tr><td>Bananas<td>12<tr><td><td>3</table>b",
        "a\n\nCap\nName     N\nBananas  12\n         3\n\nb",
    ),
    "implied row": ("<table><td>a<td>b<tbody><td>ccc<td>d</table>", "a    b\nccc  d"),
    "tall cell": (
        "<table><tr><td>a<br>long<td>b<tr><td>c<td>d</table>",
        "a     b\nlong\nc     d",
    ),
    "spans": (
        "<table><tr><td rowspan=2>aa<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>fff<td>g</table>",
        "aa  b  c\n    d  e\nfff    g",
    ),
    "aligned cells": (
        "<table><tr><td>12345<td>abcde<td>x<tr><td align=RIGHT>6<td style=text-align:center>f<td>y</table>",
        "12345  abcde  x\n    6    f    y",
    ),
    "wide letters": (
        "<table><tr><td>梦里<td>a<tr><td>x<td>b</table>",
        "梦里  a\nx     b",
    ),
    "nested table": (
        "<table><tr><td><table><td>a<td>b<tr><td>c</table><td>z</table>",
        "a  b  z\nc",
    ),
}


@pytest.mark.parametrize(("markup", "text"), PAGES.values(), ids=PAGES)
def test_renders_expected_layout(markup, text):
    assert render(markup)[1] == text


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>", "<p><button>"],
)
def test_deep_nesting_preserves_text_with_bounded_output_size(opening):
    text = render(f"{opening}x " * 5000)[1]
    assert text.count("x") == 5000
    assert len(text) < 5000 * 50


def test_applies_large_stylesheet_to_deeply_nested_page():
    stylesheet = "".join(f".c{i} div b{{display:none}}" for i in range(5000))
    assert render(
        f"<style>{stylesheet}</style><div class=c7>" + "<div>x<b>no</b>" * 5000
    )[1] == "\n".join("x" * 5000)


def test_oversized_cell_does_not_pad_other_rows():
    text = render(
        f"<table><tr><td>{'w' * 50_000}<td colspan=999999999>end"
        + "<tr><td>a<td>b" * 1000
    )[1]
    assert text == "w" * 50_000 + "  end" + "\na  b" * 1000


TAGS = "p div b a li ul ol dd h1 h2 table tr td th tbody caption colgroup col pre br select option".split()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "", "/")]),
        max_size=25,
    )
)
def test_arbitrary_nesting_does_not_drop_or_duplicate_visible_text(tags):
    text = render("".join(f"{tag}w{i}w" for i, tag in enumerate(tags)))[1]
    assert sorted(map(int, re.findall(r"w(\d+)w", text))) == list(range(len(tags)))


def test_handles_edge_case_rows(spark):
    page = "<title> A &amp;\nB </title>x"
    long_page = "<p>word" * 50_000
    rows = [(1, None), (2, ""), (None, page), (3, page), (3, page), (4, long_page)]
    pages_df = with_conflicting_columns(
        table(spark, rows, "page_id bigint, html string"), "text", "TITLE"
    )
    expected = [
        (1, None, None),
        (2, None, ""),
        (None, "A & B", "x"),
        (3, "A & B", "x"),
        (3, "A & B", "x"),
    ]
    expected.append((4, None, "\n\n".join(["word"] * 50_000)))
    assert to_multiset(
        extract_text(pages_df).select("page_id", "title", "text").collect()
    ) == to_multiset(expected)
    assert extract_text(pages_df.limit(0)).collect() == []
