"""Visible text of small hand-written pages."""

from __future__ import annotations

import time

import pytest

from ledgerflow.llm.html_text import extract_text, visible_text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<title>no</title><h1>A &amp; b</h1><p>one<p>two<br>three", "A & b\n\none\n\ntwo\nthree"),
        ("<ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul>", "- a\n- b\n  3. x\n  4. y"),
        ("<table><tr><th>Name<th>N<tr><td>fig<td>22</table>", "Name  N\nfig   22"),
        ("<div hidden>no</div><div style='display: none'>no</div><p>yes<script>if (a<b) {}</script>", "yes"),
        ("<pre>a  b\n  c</pre>", "a  b\n  c"),
        ("1 < 2 <b>bold</b>word <!-- no -->", "1 < 2 boldword"),
        ("<html><head><title>T</title><h1>A</h1><p>text", "A\n\ntext"),
        ("<head>\n<meta charset=utf-8><style>b {}</style>\n<noscript><p>no</noscript>\nbare <b>text</b>", "bare text"),
        ("<head><title>T</title></head><p>text", "text"),
        ("<div>" * 3000 + "deep", "deep"),
        ("<select><option>one<option selected>two</select><svg><title>no</title><text>drawn</text></svg>", "one\ntwo\ndrawn"),
        ("<p style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no", "yes"),
        ("<table style='visibility:hidden'><tr><td>no<td style='visibility:visible'>yes</table>", "  yes"),
        (
            "<table><tr><th colspan=2>A wide heading<th>C<tr><td>a<td>b<td>c</table>",
            "A wide heading  C\na  b            c",
        ),
        (
            "<table><tr><td rowspan=2>both<td>x<td>1<tr><td>yy<td>2<tr><td>z<td>v<td>3</table>",
            "both  x   1\n      yy  2\nz     v   3",
        ),
        ("<table><tr><td colspan=99999>a<tr><td rowspan=0>b<td>c</table>", "a\nb  c"),
        ("<p title=\"never closed>one</p><p>two", "one\n\ntwo"),
        ("text <!-- no", "text"),
        ("", ""),
        ("<p", "<p"),
    ],
)
def test_visible_text(page, text):
    assert visible_text(page) == text


@pytest.mark.parametrize("part", ["<a ", "<a '\"", "<!", "</i", "<b>x</i>", "<a \">", "<script ", "<td colspan=1000>"])
def test_damaged_pages_take_time_in_proportion(part):
    start = time.monotonic()
    visible_text(part * (1_000_000 // len(part)))
    visible_text("<p>" + part * (1_000_000 // len(part)) + ">")
    assert time.monotonic() - start < 30


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a", "old"), (2, None, None, "old")], "page_id long, url string, html string, text string")
    assert {(r.page_id, r.url, r.text) for r in extract_text(pages).collect()} == {(1, "u", "a"), (2, None, "")}
    assert extract_text(pages.limit(0)).count() == 0
