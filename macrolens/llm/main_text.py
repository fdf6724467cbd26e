"""Main text of web pages, found by comparing pages of one site.

Every page is compared with the page of the same host that is nearest by URL path:
the two lists of text lines are aligned by their longest common subsequence.  The
lines they share are the site's template, the others are the page's own.  Neighbours
that are copies of the page are passed over.  Menus, adverts, forms and the like
are left out of both.

Markup then checks the result.  If it names articles, the page's text is every
article that holds lines of its own, whole, since articles of one site may repeat each
other's lines.  Articles that recur from page to page, such as teasers, are template.
"""

import re
from collections import defaultdict
from html.parser import HTMLParser
from math import isqrt
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.llm.common import map_rows, save
from macrolens.llm.components import connected_components

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split())
# Elements that never hold main text.
APART = frozenset(
    "aside button canvas datalist dialog fieldset footer form head iframe menu nav noscript object "
    "script select style svg template textarea title".split())
# Words in class, id or role that mark an element as no part of the article.
APART_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies disqus footer gdpr masthead menu "
    "modal nav navbar navigation newsletter notice notices overlay popup promo promoted related "
    "replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split())
NAME = re.compile(r"[a-z]+")
# Two pages are copies if they share this part of the lines of both.
COPY_SHARE = 0.9


class PageText(HTMLParser):
    """Collects the text blocks of a page, each with the article around it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool]] = []  # element, and whether it or one around it is apart
        self.text: list[str] = []
        self.lines: list[str] = []
        # The number of the outermost element around each line, from 1; 0 without one.
        self.parts: dict[str, list[int]] = {"article": [], "main": []}
        self.count = {"article": 0, "main": 0}
        self.marked = ""

    def end_block(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text.clear()
        if line:
            names = {tag for tag, _ in self.open}
            self.lines.append(line)
            for tag, parts in self.parts.items():
                parts.append(self.count[tag] if tag in names else 0)

    def is_apart(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in APART or (tag == "header" and not any(t == "article" for t, _ in self.open)):
            return True
        if tag in ("html", "body", "article", "main") and not self.marked:
            return False
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        return bool(named) and not APART_NAMES.isdisjoint(NAME.findall(named.lower()))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.end_block()
            if self.open and self.open[-1][0] == "p":  # a block ends an open paragraph
                self.open.pop()
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            apart = (bool(self.open) and self.open[-1][1]) or self.is_apart(tag, attrs)
            if tag in self.count and not any(t == tag for t, _ in self.open):
                self.count[tag] += 1
            self.open.append((tag, apart))
            if tag in ("article", "main") and not apart and self.marked != "article":
                self.marked = tag

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
            if self.open[at][0] in BLOCKS and tag not in BLOCKS:
                break  # a stray end of an inline element closes no block

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def page_parts(html: str) -> tuple[str, list[str], list[int]]:
    """The element that names the article, the page's text lines, and the part of each.

    Parts are the articles, numbered from 1, and 0 is outside of them.  If no element
    names one, every line is a part of its own.
    """
    page = PageText()
    page.feed(html)
    page.close()
    page.end_block()
    return page.marked, page.lines, page.parts.get(page.marked, [*range(1, len(page.lines) + 1)])


def page_lines(html: str) -> tuple[bool, list[str]]:
    """Whether the markup names the article, and the text lines of it or of the page."""
    marked, lines, parts = page_parts(html)
    return bool(marked), [line for line, part in zip(lines, parts) if part]


def shared_places(lines: list, other: list) -> set[int]:
    """The places in ``lines`` of a longest common subsequence with ``other``.

    A row of bits stands for the first lines: a bit is 0 where the subsequence gets
    longer with the next line of ``other``.  So time hardly depends on how often lines
    repeat.  Few rows are kept, and those between them are made again on the way back.
    """
    start, stop, end = 0, len(lines), len(other)
    while start < min(stop, end) and lines[start] == other[start]:
        start += 1
    while start < min(stop, end) and lines[stop - 1] == other[end - 1]:
        stop, end = stop - 1, end - 1
    shared = {*range(start), *range(stop, len(lines))}
    both = {*lines[start:stop]} & {*other[start:end]}
    places = [at for at in range(start, stop) if lines[at] in both]
    across = [line for line in other[start:end] if line in both]
    full = (1 << len(across)) - 1
    masks: dict = defaultdict(int)
    for at, line in enumerate(across):
        masks[line] |= 1 << at

    def following(row: int, place: int) -> int:
        hits = row & masks[lines[place]]
        return (row + hits | row - hits) & full

    step = isqrt(len(places)) + 1
    kept, row = [], full
    for here, place in enumerate(places):
        if here % step == 0:
            kept.append(row)
        row = following(row, place)
    at = len(across)
    for block in range(len(kept) - 1, -1, -1):
        own = places[block * step:(block + 1) * step]
        rows = [kept[block]]
        for place in own:
            rows.append(following(rows[-1], place))
        here = len(own)
        while here and at:
            if rows[here] >> at - 1 & 1:
                at -= 1
                continue
            here -= 1
            if rows[here] >> at - 1 & 1:
                shared.add(own[here])
                at -= 1
    return shared


def unshared_lines(lines: list, other: list) -> list:
    """``lines`` without a longest common subsequence with ``other``."""
    shared = shared_places(lines, other)
    return [line for at, line in enumerate(lines) if at not in shared]


def are_copies(lines: list, other: list) -> bool:
    """Whether two pages share nearly all lines; pages without lines are no copies."""
    shared = len(shared_places(lines, other))
    return shared > 0 and shared >= COPY_SHARE * max(len(lines), len(other))


def template_parts(marked: str, lines: list, parts: list[int], near: list) -> list[int]:
    """The parts of a page that hold no line of its own, compared with ``near``.

    If that is true of every article that the markup names, none is template.
    """
    shared = shared_places(lines, near)
    own = {part for at, part in enumerate(parts) if part and at not in shared}
    return sorted({*parts} - own - {0}) if own or not marked else []


def nearest_by_path(pages: DataFrame) -> DataFrame:
    """``(page_id, near_id)``: the page before in the order of host and path, or
    the one after for a host's first page.

    The order is cut into ranges, so one host can spread over many tasks; a
    range's first page looks up the last one of the range before.
    """
    order = ["path", "page_id"]
    ranged = save(pages.select("host", *order).repartitionByRange("host", *order)
                  .withColumn("part", F.spark_partition_id()), "paths")
    part = Window.partitionBy("host", "part").orderBy(*order)
    inner = ranged.select("host", "part", "page_id", F.row_number().over(part).alias("place"),
                          F.lag("page_id").over(part).alias("before"),
                          F.lead("page_id").over(part).alias("after"))
    host = Window.partitionBy("host").orderBy("part")  # one row per range of the host
    edges = (ranged.groupBy("host", "part")
             .agg(F.min_by("page_id", F.struct(*order)).alias("first"),
                  F.max_by("page_id", F.struct(*order)).alias("last"))
             .select("host", "part", F.lag("last").over(host).alias("part_before"),
                     F.lead("first").over(host).alias("part_after")))
    return (inner.join(edges, ["host", "part"])
            .select("page_id", F.coalesce("before", F.when(F.col("place") == 1, F.col("part_before")),
                                          "after", "part_after").alias("near_id")))


def nearest_that_differs(pages: DataFrame) -> DataFrame:
    """``(page_id, near_id)``: the nearest page by path that is no copy.

    Takes ``page_id, host, path, lines``.  Copies that follow each other in the
    order of paths are one run, and the runs are neighbours.  If a host has one
    run only, near copies are compared with each other, since a long template
    makes pages look alike; equal pages have no neighbour.
    """
    def make():
        def work(batch):
            lines, near = batch.column("lines").to_pylist(), batch.column("near").to_pylist()
            return [batch.column("page_id"), batch.column("near_id"),
                    [are_copies(a, b) for a, b in zip(lines, near)],
                    [a == b for a, b in zip(lines, near)]]

        return work

    text = pages.select("page_id", "lines")
    pairs = (nearest_by_path(pages).where("near_id is not null").join(text, "page_id")
             .join(text.select(F.col("page_id").alias("near_id"), F.col("lines").alias("near")),
                   "near_id"))
    beside = save(map_rows(pairs.select("page_id", "near_id", "lines", "near"), make,
                           "page_id long, near_id long, copy boolean, equal boolean",
                           pa.schema([("page_id", pa.int64()), ("near_id", pa.int64()),
                                      ("copy", pa.bool_()), ("equal", pa.bool_())])), "beside")
    runs = connected_components(beside.where("copy").select(F.col("page_id").alias("node"),
                                                            F.col("near_id").alias("head")))
    placed = save(pages.select("page_id", "host", "path")
                  .join(runs.withColumnRenamed("node", "page_id"), "page_id", "left")
                  .withColumn("run", F.coalesce("component", "page_id")), "runs")
    apart = (nearest_by_path(placed.where("page_id = run"))
             .select(F.col("page_id").alias("run"), F.col("near_id").alias("apart_id")))
    return (placed.select("page_id", "run").join(apart, "run")
            .join(beside.where("not equal").select("page_id", "near_id"), "page_id", "left")
            .select("page_id", F.coalesce("apart_id", "near_id").alias("near_id")))


def outlines(pages: DataFrame) -> DataFrame:
    """Site, path and hashed text lines of every page, as a written table.

    Pages are compared by these, so that texts need not travel.  ``version`` tells
    rows with one ``page_id`` apart.
    """
    def make():
        def work(batch):
            found = []
            for url, html in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist()):
                marked, lines, parts = page_parts(html or "")
                try:
                    place = urlsplit(url or "")
                except ValueError:
                    place = urlsplit("")
                # Pages that name their article and those that do not have other templates.
                found.append((f"{place.netloc.lower()}#{marked}", place.path, marked, parts,
                              [xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace")) - 2**63
                               for line in lines]))
            return [batch.column("page_id"), batch.column("version"),
                    *([row[i] for row in found] for i in range(5))]

        return work

    schema = pa.schema([("page_id", pa.int64()), ("version", pa.int64()), ("host", pa.string()),
                        ("path", pa.string()), ("marked", pa.string()),
                        ("parts", pa.list_(pa.int32())), ("lines", pa.list_(pa.int64()))])
    return save(map_rows(pages.select("page_id", "version", "url", "html"), make,
                         "page_id long, version long, host string, path string, marked string, "
                         "parts array<int>, lines array<long>", schema), "outlines")


def find_template(pages: DataFrame) -> DataFrame:
    """``page_id, version, template``: the parts that each page shares with its neighbour.

    Takes ``outlines``.  Pages without such parts are left out.
    """
    def make():
        def work(batch):
            columns = [batch.column(c).to_pylist() for c in ("marked", "lines", "parts", "near")]
            return [batch.column("page_id"), batch.column("version"),
                    [template_parts(*row) for row in zip(*columns)]]

        return work

    pages = pages.where("page_id is not null")
    single = pages.dropDuplicates(["page_id"])
    near = (nearest_that_differs(single)
            .join(single.select(F.col("page_id").alias("near_id"), F.col("lines").alias("near")),
                  "near_id"))
    pairs = pages.dropDuplicates(["page_id", "version"]).join(near, "page_id")
    found = map_rows(pairs.select("page_id", "version", "marked", "lines", "parts", "near"), make,
                     "page_id long, version long, template array<int>",
                     pa.schema([("page_id", pa.int64()), ("version", pa.int64()),
                                ("template", pa.list_(pa.int32()))]))
    return save(found.where("size(template) > 0"), "template")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page, from its whole html.

    Character references are decoded, white space inside a block becomes one
    space, and the blocks are joined by line feeds in page order.

    Null and empty html give an empty text.  A page whose markup names no
    article and whose host has no other such page, or only equal ones, keeps all
    its lines.  Null or
    broken URLs count as one host.  Rows repeated with one ``page_id`` get the
    same text.  Other columns are ignored.

    The html is parsed twice: for the comparison and for the text.  It is shuffled
    only if the table of template parts is too large to broadcast.
    """
    def make():
        def work(batch):
            texts = []
            for html, template in zip(batch.column("html").to_pylist(),
                                      batch.column("template").to_pylist()):
                _, lines, parts = page_parts(html or "")
                left_out = {0, *(template or ())}
                texts.append("\n".join(line for line, part in zip(lines, parts)
                                       if part not in left_out))
            return [batch.column("page_id"), batch.column("url"), texts]

        return work

    pages = pages.select("page_id", "url", "html", F.xxhash64("html").alias("version"))
    found = pages.join(find_template(outlines(pages)), ["page_id", "version"], "left")
    return (map_rows(found.select("page_id", "url", "html", "template"), make,
                     "page_id long, url string, text string",
                     pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())]))
            .withColumn("n_chars", F.length("text").cast("long")))
