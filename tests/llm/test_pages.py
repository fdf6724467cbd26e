"""Web archives and page texts.  All pages here are made up for the tests."""

import hashlib
import random

from macrolens.llm import warc
from macrolens.llm.main_text import main_text, nearest_by_path, page_lines, unshared_lines
from macrolens.session import fresh_dir

PAGES = "page_id long, url string, html string, text string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], PAGES)


def test_archive_round_trip(spark):
    big = "".join(random.Random(1).choices("abcé\r\n<>", k=120_000))
    rows = [(4, "http://a/1", big), (2, "http://a/2", big), (9, None, big), (1, "u\r\nv", "short"),
            (3, "http://a", "short"), (5, "http://a", None), (6, "", ""),
            (7, "x", "WARC/1.1\r\n\r\n\r\n" * 20), (8, "x", "é" * 50), (10, "y", "é" * 50)]
    found = {r.page_id: r for r in
             warc.archive_round_trip(frame(spark, rows), fresh_dir(spark, "warc")).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        data = (html or "").encode()
        first = min(p for p, _, h in rows if (h or "").encode() == data)
        again = len(data) >= 100 and first != page
        row = found[page]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", first) if again else ("response", None))


def test_pages_that_share_an_id_or_have_none_are_archived_whole(spark):
    rows = [(1, "u", "a" * 90_000), (1, "u", "b" * 90_000), (1, "u", "b" * 90_000),
            (2, "u", "b" * 90_000), (2, "u", "c" * 90_000), (None, "u", "d" * 90_000),
            (None, "u", "e" * 80_000), (None, "u", "e" * 80_000)]
    found = warc.archive_round_trip(frame(spark, rows), fresh_dir(spark, "warc")).collect()
    assert sorted((r.page_id or 0, r.payload_digest, r.payload_bytes) for r in found) == sorted(
        (page or 0, hashlib.sha256(html.encode()).hexdigest(), len(html)) for page, _, html in rows)
    assert [(r.page_id, r.refers_to) for r in found if r.record_type == "revisit"] == [(2, 1)]


def test_incomplete_segments_are_not_returned(spark):
    path = fresh_dir(spark, "warc")
    warc.write_warc(frame(spark, [(1, "u", "z" * 90_000), (2, "u", "y" * 90_000)]), path)
    records = warc.read_records(spark, path)
    assert records.where("record_id like '%:1%'").count() == 3
    lost = records.where("not (record_id like '%:1:%' and number = 2)")
    found = {r.record_id: r.payload for r in warc.reassemble(lost).collect()}
    assert found["<urn:page:1>"] is None and bytes(found["<urn:page:2>"]) == b"y" * 90_000


def test_article_without_what_surrounds_it():
    html = """<html><head><title>T</title><script>var a="</p><article>";</script></head><body>
      <header>Site</header><nav><a>Menu</a></nav><div class="cookie-notice">Cookies</div>
      <article><h1>Head &amp; line</h1><p><b>One<br>two &#233;&nbsp; three<p>Four<ul><li>five</ul>
      <form>Mail</form><div class="comments"><p>Nice!</div><aside>More</aside>last</article>
      <footer>&copy;</footer></body></html>"""
    assert page_lines(html) == (True, ["Head & line", "One two é three", "Four", "five", "last"])
    assert page_lines("") == (False, [])


def test_pages_without_article_are_compared_with_their_neighbour(spark):
    page = lambda text: f"<div>Welcome</div><div>{text}</div><div>Same</div><div>Imprint</div>"
    rows = [(1, "http://h/a/1", page("first")), (2, "http://h/a/2", page("second")),
            (3, "http://other/", page("alone")), (4, None, None), (5, "http://[", "<p>x"),
            (6, "http://h/a/2", "<article>Welcome</article>")]
    found = {r.page_id: r.text for r in main_text(frame(spark, rows)).collect()}
    assert found == {1: "first", 2: "second", 3: "Welcome\nalone\nSame\nImprint", 4: "", 5: "x",
                     6: "Welcome"}
    assert main_text(frame(spark, [])).count() == 0


def test_copies_of_a_page_do_not_delete_its_text(spark):
    page = lambda *text: "".join(f"<div>{t}</div>" for t in ("Welcome", *text, "Imprint"))
    story = [f"line {k}" for k in range(30)]
    rows = [(1, "http://h/a", page(*story)), (2, "http://h/b", page(*story)),
            (3, "http://h/c", page(*story, "Printed today")), (4, "http://h/d", page("other")),
            (5, "http://copies/a", page("twice")), (6, "http://copies/b", page("twice"))]
    found = {r.page_id: r.text.split("\n") for r in main_text(frame(spark, rows)).collect()}
    assert found == {1: story, 2: story, 3: [*story, "Printed today"], 4: ["other"],
                     5: ["Welcome", "twice", "Imprint"], 6: ["Welcome", "twice", "Imprint"]}


def test_articles_that_recur_from_page_to_page_are_template(spark):
    teaser = "<article><h2>Read next</h2><p>Ten hints</p></article>"
    page = lambda *text: (f"<article>{''.join(f'<p>{t}</p>' for t in text)}</article>"
                          f"<p>Outside</p>{teaser}")
    rows = [(1, "http://h/a", page("first", "Summary")), (2, "http://h/b", page("second", "Summary")),
            (3, "http://h/c", page("second", "Summary")), (4, "http://alone/", page("only")),
            (5, "http://h/d", "<article>Ten hints</article>")]
    found = {r.page_id: r.text.split("\n") for r in main_text(frame(spark, rows)).collect()}
    assert found == {1: ["first", "Summary"], 2: ["second", "Summary"], 3: ["second", "Summary"],
                     4: ["only", "Read next", "Ten hints"], 5: ["Ten hints"]}


def test_many_equal_lines_are_compared():
    lines = ["0"] * 20_000
    assert unshared_lines(["a", *lines, "b", *lines, "c"], ["d", *lines, *lines, "e"]) == ["a", "b", "c"]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(300):
        a, b = (rng.choices("abcd", k=rng.randrange(12)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert len(a) - len(unshared_lines(a, b)) == best[-1][-1]


def test_neighbours_of_a_host_spread_over_ranges(spark):
    pages = spark.range(0, 200).selectExpr(
        "id as page_id", "'h' as host", "format_string('/%05d', id) as path")
    found = {r.page_id: r.near_id for r in nearest_by_path(pages).collect()}
    assert found == {i: i - 1 if i else 1 for i in range(200)}
