"""Boilerplate lines of small made-up sites."""

import random
import time
from collections import Counter

from edupulse.llm import line_dedup as ld


def test_lines_are_judged_within_their_site(spark):
    rows = [(i, "big.example", ["Menu", f"story {i}", "Menu", "shared by few" if i < 2 else "x" * i]) for i in range(10)]
    rows += [(20, "tiny.example", ["Menu", "only page"]), (21, None, ["Menu"]), (22, "big.example", None), (23, "big.example", [])]
    pages = spark.createDataFrame([(*r, 5) for r in rows], "page_id long, host string, lines array<string>, n_lines int")
    got = {r.page_id: r for r in ld.drop_site_boilerplate(pages).collect()}
    assert got[0].lines == ["story 0", "shared by few"] and (got[0].n_lines, got[0].n_dropped) == (4, 2)
    assert got[20].lines == ["Menu", "only page"] and got[21].lines == ["Menu"]
    assert (got[22].lines, got[22].n_lines, got[23].n_dropped) == ([], 0, 0)
    assert len(got) == len(rows) and ld.drop_site_boilerplate(pages.limit(0)).count() == 0


def test_lines_of_a_part_of_the_site_are_dropped(spark):
    rows = [(i, "big.example", [f"story {i}", f"quoted {i // 2}", f"footer {i // 5}"]) for i in range(100)]
    pages = spark.createDataFrame(rows, "page_id long, host string, lines array<string>")
    assert {r.page_id: r.lines for r in ld.drop_site_boilerplate(pages).collect()} == {i: lines[:2] for i, _, lines in rows}


def test_visible_lines_and_hosts(spark):
    html = "<html><style>p{}</style><body><!-- ad\n1 --><p>One &amp; <b>two</b></p><script>var t='</p>';</script><div>  three<br>four</div> "
    row = spark.createDataFrame([(html, "HTTPS://WWW.Example.com:80/a?b")], "html string, url string")
    found = row.select(ld.html_lines("html").alias("lines"), ld.host_of("url").alias("host")).first()
    assert found.lines == ["One & two", "three", "four"] and found.host == "www.example.com"
    empty = spark.createDataFrame([(None, "no url"), ("", None)], "html string, url string")
    assert [tuple(r) for r in empty.select(ld.html_lines("html"), ld.host_of("url")).collect()] == [([], None)] * 2


def test_long_odd_pages_take_seconds_at_most(spark):
    parts = [" ", "<!--", "<script>", "<", "<p", "</script ", "\t\n"]
    pages = spark.createDataFrame([("<p>seen</p>" + part * 200_000,) for part in parts], "html string")
    start = time.monotonic()
    found = [r.lines[0] for r in pages.select(ld.html_lines("html").alias("lines")).collect()]
    assert found == ["seen"] * len(parts) and time.monotonic() - start < 120


def test_random_sites_against_counting_every_line(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), [f"line {int(rng.paretovariate(0.5)) % 400}" for _ in range(rng.randint(0, 12))]) for i in range(400)]
    pages_of, holding = Counter(h for _, h, _ in rows), Counter((h, line) for _, h, lines in rows for line in set(lines))
    stays = lambda h, line: h is None or holding[h, line] < 3 or holding[h, line] <= 0.02 * pages_of[h]
    pages = spark.createDataFrame(rows, "page_id long, host string, lines array<string>")
    assert {r.page_id: r.lines for r in ld.drop_site_boilerplate(pages).collect()} == {i: [x for x in lines if stays(h, x)] for i, h, lines in rows}
