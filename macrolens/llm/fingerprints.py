"""Content-defined chunk fingerprints that tell how much of a text another holds.

A rolling gear hash places chunk boundaries by content, so an insertion moves
only the boundaries beside it.  Boundaries are harder to meet before the normal
chunk size than after it, which keeps sizes close together.  A fingerprint is
the set of chunk digests, each with the number of bytes it covers.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.llm.common import runs_by_key

MIN_CHUNK, NORMAL_CHUNK, MAX_CHUNK = 12, 40, 160
_RNG = np.random.default_rng(40_009)
_GEAR = _RNG.integers(0, 1 << 32, 256, dtype=np.uint32)
_BYTE = _RNG.integers(0, 1 << 63, 256, dtype=np.uint64)
_PLACE = _RNG.integers(0, 1 << 63, MAX_CHUNK, dtype=np.uint64) | np.uint64(1)
# One place in 128 ends a chunk below the normal size, one in 16 above it.
_HARD, _EASY = np.uint32(0xFE000000), np.uint32(0xF0000000)
_CHUNK = np.dtype([("digest", ">u8"), ("bytes", ">u4")])


def cut_points(data: np.ndarray) -> list[int]:
    """Start of every chunk of ``data`` (bytes as uint8)."""
    gear = _GEAR[data]
    for width in (1, 2, 4, 8, 16):  # each place ends up with the last 32 bytes
        gear[width:] += gear[:-width] << np.uint32(width)
    easy = np.flatnonzero(gear & _EASY == 0) + 1
    hard = easy[gear[easy - 1] & _HARD == 0].tolist()
    easy = easy.tolist()
    hard.append(len(data))
    easy.append(len(data))
    starts, start = [0], 0
    while start + MIN_CHUNK < len(data):
        cut = hard[bisect_left(hard, start + MIN_CHUNK)]
        if cut > start + NORMAL_CHUNK:
            cut = min(easy[bisect_left(easy, start + NORMAL_CHUNK)], start + MAX_CHUNK)
        if cut >= len(data):
            break
        starts.append(cut)
        start = cut
    return starts


def chunk_set(text: str) -> np.ndarray:
    """The fingerprint of ``text``: its distinct chunks, sorted by digest."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return np.empty(0, _CHUNK)
    starts = np.array(cut_points(data))
    sizes = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    digests = np.add.reduceat(_BYTE[data] * _PLACE[place], starts)
    digests ^= digests >> np.uint64(32)
    found, which = np.unique(digests, return_inverse=True)
    out = np.empty(len(found), _CHUNK)
    out["digest"], out["bytes"] = found, np.bincount(which, sizes)
    return out


def containment(one: np.ndarray, other: np.ndarray) -> float:
    """Share of the smaller text's bytes whose chunks the larger text holds too.

    Two empty texts contain each other; an empty and another text do not.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    _, a, b = np.intersect1d(one["digest"], other["digest"], True, True)
    shared = np.minimum(one["bytes"][a], other["bytes"][b]).sum(dtype=np.int64)
    return float(shared / min(one["bytes"].sum(dtype=np.int64), other["bytes"].sum(dtype=np.int64)))


def as_text(chunks: np.ndarray) -> str:
    return base64.b64encode(chunks.tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), _CHUNK)


def with_neighbours(docs: DataFrame) -> DataFrame:
    """``(part, borrowed, doc_id, text)``: runs of documents in descending id.

    The ids are cut into as many ranges as the session has shuffle partitions.
    Each range also borrows the first document of the following one (the last
    range that of the first), so every document's successor is in its range.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)],
                                          0.1 / parts))) if parts > 1 else []
    bounds = F.array(*[F.lit(int(c)) for c in cuts]) if cuts else F.array().cast("array<long>")
    part = F.size(F.filter(bounds, lambda cut: cut < F.col("doc_id")))
    placed = docs.select(part.alias("part"), "doc_id", "text")
    # One row per range: no more than there are shuffle partitions.
    firsts = [r for r in placed.groupBy("part").agg(F.max("doc_id").alias("doc_id"))
              .orderBy(F.desc("part")).collect() if r["doc_id"] is not None]
    lenders = {first["doc_id"]: firsts[k - 1]["part"] for k, first in enumerate(firsts)}
    places = F.array(F.struct(F.col("part"), F.lit(False).alias("borrowed")))
    if lenders:
        to = F.create_map(*[F.lit(x) for pair in lenders.items() for x in pair])
        places = F.when(F.col("doc_id").isin(list(lenders)), F.array(
            F.struct(F.col("part"), F.lit(False).alias("borrowed")),
            F.struct(F.try_element_at(to, "doc_id").alias("part"),
                     F.lit(True).alias("borrowed")))).otherwise(places)
    return (placed.select(F.explode(places).alias("place"), "doc_id", "text")
            .select("place.part", "place.borrowed", "doc_id", "text"))


def edit_probe(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy, and measure both likenesses.

    In the edited copy the last third of the code points gives way to as many
    from the start of the next document in descending ``doc_id`` (all of it if
    that is shorter); the first document follows the last.  Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``; the last two are ``containment`` with the edited copy and with
    the next document.

    Null texts count as empty.  Rows without ``doc_id`` come after all others.
    Rows repeated with one ``doc_id`` follow one another.  A lone document is
    its own successor.  Other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()),
                        ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                        ("near_next", pa.float64())])

    def probe(doc, text, prints, after, after_prints):
        cut = len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        edited_prints = chunk_set(edited)
        return (doc, len(text), hashlib.sha256(edited.encode("utf-8")).hexdigest(),
                as_text(prints), as_text(edited_prints),
                containment(prints, edited_prints), containment(prints, after_prints))

    def pairs(batches):
        for _, rows in runs_by_key(batches, ["part"]):
            first = last = None
            for row in rows:
                text = row["text"] or ""
                here = (row["doc_id"], text, chunk_set(text))
                if last:
                    yield probe(*last, *here[1:])
                first = first or here
                last = here
                if row["borrowed"]:
                    last = None
                    break
            if last:  # only rows without an id have no range to borrow from
                yield probe(*last, *first[1:])

    def run(batches):
        found, held = [], 0
        for row in pairs(batches):
            found.append(row)
            held += len(row[3]) + len(row[4])
            if held > 1 << 23:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
                found, held = [], 0
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    return (with_neighbours(docs).repartition("part")
            .sortWithinPartitions("part", "borrowed", F.desc_nulls_last("doc_id"))
            .mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                             "edited_fingerprint string, near_edited double, near_next double"))
