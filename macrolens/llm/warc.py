"""Web archives: write pages as WARC records and read them back whole.

A response longer than a segment is stored as a first record and continuation
records.  Reading groups those by the record they continue, orders them by
segment number, checks their total length and undoes the chunked transfer
framing of the HTTP body.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm.common import map_rows, number_rows, save

SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024
RECORDS_PER_FILE = 2000
REVISIT_BYTES = 100
END = b"\r\n\r\n"
HTTP = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Transfer-Encoding: chunked\r\n\r\n")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload behind chunked transfer framing; ValueError if it is broken."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        part = body[end + 2:end + 2 + size]
        if len(part) != size or body[end + 2 + size:end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut short")
        parts.append(part)
        at = end + 4 + size


def record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    """One record without the two line ends that close it."""
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b" % (head.encode(), len(block), block)


def response_records(name: str, url: str | None, date: str, payload: bytes,
                     digest: str) -> Iterator[bytes]:
    """The records of a response: one, or a first one and its continuations."""
    block = HTTP + chunked(payload)
    parts = [block[at:at + SEGMENT_BYTES] for at in range(0, len(block), SEGMENT_BYTES)]
    for number, part in enumerate(parts, 1):
        first, last = number == 1, number == len(parts)
        yield record([
            ("WARC-Type", "response" if first else "continuation"),
            ("WARC-Record-ID", f"<{name}>" if first else f"<{name}:{number}>"),
            ("WARC-Date", date), ("WARC-Target-URI", url),
            ("WARC-Payload-Digest", f"sha256:{digest}" if first else None),
            ("WARC-Segment-Origin-ID", None if first else f"<{name}>"),
            ("WARC-Segment-Number", number if len(parts) > 1 else None),
            ("WARC-Segment-Total-Length", len(block) if last and not first else None),
            ("Content-Type", "application/http; msgtype=response" if first else None)], part)


def record_name(page_id: int | None, copy: int | None) -> str:
    """Id of a page's record; ``copy`` sets apart rows that share a ``page_id`` or have none."""
    return f"urn:page:{page_id}" + ("" if copy is None else f"/{copy}")


def plan_records(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(row_id, copy)`` of rows whose ``page_id`` an earlier row has too, and
    ``(row_id, refers_to)`` of rows whose payload a page with a smaller id has too.

    ``refers_to`` holds ``page_id`` and ``copy`` of that page.  Payloads below
    ``REVISIT_BYTES`` are always stored.
    """
    digest = F.when(F.octet_length("html") >= REVISIT_BYTES, F.unhex(F.sha2("html", 256)))
    facts = save(pages.where("page_id is not null")
                 .select("row_id", "page_id", digest.alias("digest")), "payloads")
    repeated = (facts.groupBy("page_id").agg(F.min("row_id").alias("first"), F.max("row_id").alias("last"))
                .where("first < last").drop("last"))
    copies = save(facts.join(repeated, "page_id").where("row_id <> first")
                  .select("row_id", F.col("row_id").alias("copy")), "copies")
    digests = facts.where("digest is not null").join(copies, "row_id", "left")
    first = (digests.groupBy("digest").agg(F.min(F.struct("page_id", "copy")).alias("refers_to"),
                                           F.max("page_id").alias("top"))
             .where("refers_to.page_id < top").drop("top"))
    revisits = (digests.join(first, "digest").where("page_id <> refers_to.page_id")
                .select("row_id", "refers_to"))
    return copies, save(revisits, "revisits")


def write_warc(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` as gzipped archives of bounded size at ``path``.

    Of pages with equal payloads the smallest ``page_id`` is a response and the
    others are revisits of it.  Null html is an empty payload.
    """
    def make():
        def work(batch):
            out = []
            for row in batch.to_pylist():
                name = record_name(row["page_id"], row["copy"])
                payload = (row["html"] or "").encode()
                if row["refers_to"] is None:
                    out += response_records(name, row["url"], date, payload, row["digest"])
                else:
                    out.append(record([
                        ("WARC-Type", "revisit"), ("WARC-Record-ID", f"<{name}>"),
                        ("WARC-Date", date), ("WARC-Target-URI", row["url"]),
                        ("WARC-Refers-To", f"<{record_name(**row['refers_to'])}>"),
                        ("WARC-Payload-Digest", f"sha256:{row['digest']}"),
                        ("WARC-Profile", REVISIT_PROFILE),
                        ("Content-Type", "application/http; msgtype=response")], HTTP))
            return [out]

        return work

    # A line break in a URL would end its header line.
    url = F.regexp_replace("url", r"[\r\n]+", " ").alias("url")
    pages = number_rows(pages.select("page_id", url, "html"))
    # Both are written: Spark then knows their size, and shuffles the pages themselves
    # only if there are too many revisits or copies to send to every executor.
    copies, revisits = plan_records(pages)
    rows = (pages.join(copies, "row_id", "left").join(revisits, "row_id", "left")
            .select("page_id", "url", "html", "refers_to",
                    F.when(F.col("page_id").isNull(), F.col("row_id")).otherwise(F.col("copy"))
                    .alias("copy"),
                    F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest")))
    records = map_rows(rows, make, "value binary", pa.schema([("value", pa.binary())]))
    # Every record ends with two line ends, which is all the text writer adds.
    (records.select(F.col("value").cast("string")).write.option("lineSep", END.decode())
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record in ``data``."""
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.index(END, at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start = end + len(END)
        stop = start + int(fields["content-length"])
        if stop > len(data):
            raise ValueError("an archive ends within a record")
        yield fields, data[start:stop]
        at = data.find(b"WARC/", stop)


def unzip(data: bytes) -> bytes:
    """All members of a gzip file, or the data itself if it is not one."""
    parts = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts) if parts else data


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives at ``path``, as stored."""
    names = {"type": "warc-type", "record_id": "warc-record-id", "url": "warc-target-uri",
             "refers_to": "warc-refers-to", "origin": "warc-segment-origin-id",
             "number": "warc-segment-number", "total": "warc-segment-total-length"}
    schema = pa.schema([*[(n, pa.string()) for n in names], ("block", pa.binary())])

    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for fields, block in parse_records(unzip(content.as_py())):
                    rows.append({n: fields.get(f) for n, f in names.items()} | {"block": block})
                    held += len(block)
                    if held > 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(run, ", ".join(f"{n} string" for n in names) + ", block binary")
            .withColumns({"number": F.col("number").cast("int"), "total": F.col("total").cast("long")}))


def reassemble(records: DataFrame) -> DataFrame:
    """``type, record_id, url, refers_to, payload`` of every response and revisit.

    ``payload`` is the HTTP body without transfer framing.  It is null for a
    revisit and for a response with missing segments, a wrong total length or
    broken framing.
    """
    ends = records.where("type in ('response', 'revisit')")
    single = ends.where("number is null").select("type", "record_id", "url", "refers_to",
                                                   F.array("block").alias("blocks"))
    joined = (records.where("number is not null")
              .groupBy(F.coalesce("origin", "record_id").alias("record_id"))
              .agg(F.max(F.when(F.col("number") == 1, F.col("type"))).alias("type"),
                   F.max("url").alias("url"), F.max("refers_to").alias("refers_to"),
                   F.max("total").alias("total"), F.max("number").alias("last"),
                   F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts")))
    whole = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    complete = (F.size("parts") == F.col("last")) & (whole == F.col("total"))
    joined = joined.select(
        "type", "record_id", "url", "refers_to",
        F.when(complete, F.col("parts.block")).alias("blocks"))

    def make():
        def payload(kind, blocks):
            if kind != "response" or blocks is None:
                return None
            head, _, body = b"".join(blocks).partition(END)
            try:
                return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
            except ValueError:
                return None

        def work(batch):
            kinds, blocks = batch.column("type").to_pylist(), batch.column("blocks").to_pylist()
            return [*[batch.column(n) for n in ("type", "record_id", "url", "refers_to")],
                    [payload(k, b) for k, b in zip(kinds, blocks)]]

        return work

    return map_rows(single.union(joined), make,
                    "type string, record_id string, url string, refers_to string, payload binary",
                    pa.schema([*[(n, pa.string()) for n in ("type", "record_id", "url", "refers_to")],
                               ("payload", pa.binary())]))


def archive_round_trip(pages: DataFrame, path: str) -> DataFrame:
    """Archive the pages at ``path``, read the archives back and list every page.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``;
    a revisit has size and digest of the response it refers to.  Null html is an
    empty payload.  Pages without ``page_id`` are stored but cannot be referred
    to; rows repeated with one ``page_id`` are stored as often.
    """
    write_warc(pages, path)
    number = lambda name: F.regexp_extract(name, r"urn:page:(\d+|-\d+)", 1).try_cast("long")
    read = save(reassemble(read_records(pages.sparkSession, path)).select(
        "record_id", number("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), F.col("type").alias("record_type"),
        number("refers_to").alias("refers_to"), F.col("refers_to").alias("target")), "archived")
    responses = read.where("record_type = 'response'")
    stored = responses.select(F.col("record_id").alias("target"), "payload_bytes", "payload_digest")
    revisits = read.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
    return (responses.unionByName(revisits.join(stored, "target", "left"))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
