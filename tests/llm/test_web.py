"""Archives read back, their merged index, and the main text of pages."""

from __future__ import annotations

import hashlib
import random
import re

from brokerlens.llm import labelled_pages, main_text, warc
from conftest import data_dir
from held_out_pages import PAGES as HELD_OUT


def test_archives_give_the_payloads_back(spark, tmp_path):
    big = "x" * 999 + "é"
    pages = [(1, "http://a.example/", big), (2, "http://b.example/x", big), (3, None, None), (4, "", "small"), (5, "http://a.example/", "small"), (9, "not a url", big)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'extra' as archive", "'extra' as payload_digest")
    warc.write_archives(table, str(tmp_path / "a"))
    rows = {r.page_id: r for r in warc.capture_index(spark, str(tmp_path / "a")).collect()}
    for number, _, html in pages:
        payload = (html or "").encode()
        assert (rows[number].payload_bytes, rows[number].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {n: (r.record_type, r.refers_to) for n, r in rows.items()} == {
        1: ("revisit", 9), 2: ("revisit", 9), 3: ("response", None), 4: ("response", None), 5: ("response", None), 9: ("response", None)}
    warc.write_archives(table.limit(0), str(tmp_path / "none"))
    assert warc.capture_index(spark, str(tmp_path / "none")).count() == 0


def test_merged_runs_are_in_order():
    made = random.Random(1)
    runs = [sorted((made.randrange(9), made.randrange(99)) for _ in range(made.randrange(20))) for _ in range(7)]
    assert [*warc.merge_runs(runs)] == sorted(x for run in runs for x in run)
    assert [*warc.merge_runs([])] == []


def test_main_text_of_pages(spark):
    html = """<html><head><title>t</title><style>p {}</style></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>
      <article><h1>The mill &amp; the river</h1><p>The old mill stands where the  river
      bends, and its wheel has not turned for forty years.</p><p>Last spring the town voted to repair it, and the work has now begun in earnest.</p></article>
      <footer><p>Copyright 2024. All rights reserved.</p></footer><script>var a = "<p>no</p>";</script></body></html>"""
    table = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", "<p><b><<>&#0;&bogus;")], "page_id long, url string, html string")
    rows = {r.page_id: r for r in main_text.extract_pages(table.selectExpr("*", "'extra' as text")).collect()}
    assert rows[1].text == ("The mill & the river\n\nThe old mill stands where the river bends, and its wheel has not turned for forty years."
                            "\n\nLast spring the town voted to repair it, and the work has now begun in earnest.")
    assert len(rows) == 4 and rows[2].text == rows[3].text == "" and all(r.n_chars == len(r.text) for r in rows.values())


def test_text_after_a_self_closed_drawing_stays():
    page = """<p>one</p><svg class="a>b" href='#x'/><p>two <svg/> three</p><svg viewBox="0 0 1 1"><text>no</text></svg><p>four</p><svg><path d="M0 0"/><text>no</text></svg>"""
    assert [text for _, text, _ in main_text.text_blocks(page)] == ["one", "two three", "four"]


def test_labelled_pages_are_made_of_blocks():
    assert all([*main_text.text_blocks(page)] for page in labelled_pages.PAGES)


def test_pages_not_trained_on_come_out_right():
    """The first four must be right, and nine tenths of all."""
    field, right = main_text.BlockField(), []
    for page in HELD_OUT:
        wanted = [text for path, text, _ in main_text.text_blocks(page) if next((w for e in reversed(path) for w in e if w[0] == "="), "=0") == "=1"]
        right.append(main_text.main_text(re.sub(' data-main="."', "", page), field) == "\n\n".join(wanted))
    assert all(right[:4]) and sum(right) >= 0.9 * len(right), [i for i, fine in enumerate(right) if not fine]


def test_pages_of_the_tables_lose_their_frames(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/pages.parquet")
    texts = main_text.extract_pages(pages)
    assert texts.count() == pages.count() and texts.where("text rlike '<script|<div'").count() == 0
