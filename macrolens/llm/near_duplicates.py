"""Near-duplicate documents: MinHash bands propose, full shingle sets decide.

1. Every text becomes its set of word shingles.  Many universal hash functions
   give one minimum each; minima taken in bands are the keys under which
   similar sets meet.
2. Texts with equal sets count as one.  Texts that share a band key are chained
   to the smallest of them, so a bucket costs as many rows as it has members.
   The components of those chains are clusters that no link can leave.
3. Inside each cluster the full sets are compared, which returns a spanning forest
   of the links found, never all pairs.  A large cluster is cut into blocks of
   bounded size.  Each block first meets a few representatives of the cluster, which
   connects nearly all members of a group of near copies.  Only what stays outside
   the largest class is then compared with every block.
4. The components of the confirmed links are the classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.llm.common import WordHashes, hash_words, map_rows, runs_by_key, save
from macrolens.llm.components import connected_components

ROWS_PER_BAND = 5
MISS_PROBABILITY = 1e-6
BLOCK_SHINGLES = 1 << 18
REPRESENTATIVES = 16
_SEED = np.random.default_rng(20_011)
_MIX = _SEED.integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def bands_for(percent: int, rows: int = ROWS_PER_BAND,
              miss: float = MISS_PROBABILITY) -> int:
    """Bands needed so that a pair just at the threshold meets in none of them
    with probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** rows))


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, given by their hashes."""
    count = min(size, len(words))
    if not count:
        return words
    span = len(words) - count + 1
    mixed = np.full(span, count, np.uint64)
    for k in range(count):
        mixed += words[k:k + span] * _MIX[k]
    mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    new = np.ones(span, bool)
    np.not_equal(mixed[1:], mixed[:-1], out=new[1:])
    return mixed[new]


def shingle_set(text: str, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``size`` words.

    Words are runs without ASCII white space, A-Z in lower case.  A text with
    fewer words is one shingle; one without words has none.
    """
    return _shingles(hashes.of(text.encode("utf-8", "surrogatepass").lower().split()), size)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingle set of every text, as ``shingle_set`` but with other hashes."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # White space at either end of a text leaves an empty word there.
    full = pc.binary_length(split.values).to_numpy() > 0
    ends = np.append(0, np.cumsum(full))[split.offsets.to_numpy()]
    words = hash_words(split.values)[full]
    return (_shingles(words[a:b], size) for a, b in pairwise(ends))


class MinHasher:
    """Band keys of a shingle set, from ``bands * rows`` universal hash minima."""

    def __init__(self, bands: int, rows: int = ROWS_PER_BAND):
        rng = np.random.default_rng(7)
        self.shape = (bands, rows)
        self.factor = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
        self.shift = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
        self.mix = rng.integers(0, 1 << 63, rows, dtype=np.uint64) | np.uint64(1)
        self.band = rng.integers(0, 1 << 63, bands, dtype=np.uint64)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        low = np.full(len(self.factor), 0xFFFFFFFF, np.uint32)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(short), 512):
            values = short[at:at + 512, None] * self.factor
            values += self.shift
            np.minimum(low, values.min(axis=0), out=low)
        return low

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        minima = self.minima(shingles).reshape(self.shape).astype(np.uint64)
        mixed = (minima * self.mix).sum(axis=1, dtype=np.uint64) + self.band
        mixed ^= mixed >> np.uint64(31)
        return (mixed * self.mix[0]).view(np.int64)


def sketch(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, bands)`` for every document.

    Equal sets have equal ``set_key``; a document without words gets a key of
    its own and no bands.
    """
    bands = bands_for(percent)

    def make():
        hasher = MinHasher(bands)

        def work(batch):
            ids = batch.column("doc_id").to_pylist()
            sizes, keys, found = [], [], []
            for doc, shingles in zip(ids, shingle_sets(batch.column("text"), size)):
                sizes.append(len(shingles))
                content = shingles.tobytes() if len(shingles) else b"no words %d" % (doc or 0)
                keys.append(xxhash.xxh3_128_digest(content))
                found.append(hasher.keys(shingles) if len(shingles) else np.empty(0, np.int64))
            ends = np.cumsum([0] + [len(f) for f in found]).astype(np.int32)
            flat = np.concatenate(found) if found else np.empty(0, np.int64)
            return [ids, sizes, keys, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]

        return work

    return map_rows(docs.select("doc_id", "text"), make,
                    "doc_id long, n_shingles long, set_key binary, bands array<long>",
                    pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()),
                               ("set_key", pa.binary()), ("bands", pa.list_(pa.int64()))]))


def confirmed_links(ids: list[int], sets: list[np.ndarray],
                    percent: int) -> Iterator[tuple[int, int]]:
    """``(id, head)`` for all but one member of each group of linked sets.

    Walks each group from neighbour to neighbour: one set at a time is counted
    against all sets not reached yet, so no link is missed and sets that are
    already connected are not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    own = [codes[e - n:e] for e, n in zip(ends, sizes)]
    left, flat = np.arange(len(ids)), codes
    present = np.zeros(len(values), np.uint8)
    queue: list[int] = []
    head = -1
    while len(left):
        if queue:
            at = queue.pop()
        else:
            at = head = left[0]
            flat, left = flat[sizes[at]:], left[1:]
            if not len(left):
                return
        present[own[at]] = 1
        starts = np.cumsum(sizes[left]) - sizes[left]
        shared = np.add.reduceat(present[flat], starts, dtype=np.int64)
        present[own[at]] = 0
        hit = 100 * shared >= percent * (sizes[at] + sizes[left] - shared)
        if hit.any():
            reached = left[hit]
            queue.extend(reached.tolist())
            yield from ((ids[i], ids[head]) for i in reached)
            flat, left = flat[np.repeat(~hit, sizes[left])], left[~hit]


def _clusters(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One document per distinct set, and the clusters that band keys make."""
    groups = save(sketches.groupBy("set_key").agg(F.min("doc_id").alias("node")), "sets")
    alone = (sketches.where("n_shingles > 0")
             .join(groups.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
             .select(F.col("doc_id").alias("node"), "n_shingles", "bands"))
    keys = save(alone.select("node", F.explode("bands").alias("key")), "bands")
    # Written, so that a key of very many texts can be split over tasks.
    shared = save(keys.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("top"))
                  .where("head < top").drop("top"), "buckets")
    edges = keys.join(shared, "key").select("node", "head")
    return groups, connected_components(edges)


def _compare(texts: DataFrame, tasks: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(node, head)`` among the texts of each task.

    ``tasks (node, component, first, second)`` names tasks by their last three columns.
    """
    keys = ["component", "first", "second"]
    out = pa.schema([("node", pa.int64()), ("head", pa.int64())])

    def compare(batches):
        hashes = WordHashes()
        for _, rows in runs_by_key(batches, keys):
            ids, sets = [], []
            for row in rows:
                ids.append(row["node"])
                sets.append(shingle_set(row["text"] or "", size, hashes))
            links = list(confirmed_links(ids, sets, percent))
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*links)], schema=out)

    return (texts.join(tasks.hint("merge"), "node").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(compare, "node long, head long"))


def _blocks(members: DataFrame, name: str) -> DataFrame:
    """Cut each component's members into blocks, numbered in ``name``."""
    sizes = save(members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias(f"{name}s"),
        F.count("*").alias("members")), "blocks")
    return (members.join(sizes, "component")
            .withColumn(name, F.pmod(F.xxhash64("node"), f"{name}s").cast("int")))


def _numbers(count: str) -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _verify(docs: DataFrame, sketches: DataFrame, clusters: DataFrame, size: int,
            percent: int) -> DataFrame:
    """Spanning links of all pairs in a cluster that are similar enough."""
    members = clusters.join(sketches.select(F.col("doc_id").alias("node"), "n_shingles")
                            .dropDuplicates(["node"]), "node")
    placed = save(_blocks(members, "block"), "members")
    # Texts travel once, and only those of clusters are kept.  Merged at every size, so
    # that the shuffle grows with the input.
    texts = save(docs.select(F.col("doc_id").alias("node"), "text")
                 .join(placed.select("node").hint("merge"), "node"), "texts")
    task = ["node", "component", "first", "second"]
    chosen = F.pmod(F.xxhash64("node", F.lit(1)), "members") < REPRESENTATIVES
    # Each block alone, with the representatives of its cluster.
    own = placed.select("node", "component", F.col("block").alias("first"), F.lit(-1).alias("second"))
    guests = (placed.where((F.col("blocks") > 1) & chosen)
              .select("node", "component", "block", _numbers("blocks").alias("first"))
              .where("first <> block").select("node", "component", "first", F.lit(-1).alias("second")))
    links = save(_compare(texts, own.union(guests), size, percent), "links")
    large = placed.where("blocks > 1").drop("members")
    if large.isEmpty():
        return links

    # Members of the largest class are connected, so only the others are still sought.
    found = connected_components(links).select("node", F.col("component").alias("class"))
    classes = save(large.join(found, "node", "left")
                   .withColumn("class", F.coalesce("class", "node")), "classes")
    largest = save(classes.groupBy("component", "class").count().groupBy("component")
                   .agg(F.max_by("class", F.struct("count", "class")).alias("largest")), "largest")
    others = classes.join(largest, "component").where("class <> largest")
    others = save(_blocks(others.select("node", "component", "n_shingles", "blocks"), "other"),
                  "others")
    counts = save(others.select("component", "others").distinct(), "counts")
    hosts = large.join(counts, "component").select(
        "node", "component", F.col("block").alias("first"), _numbers("others").alias("second"))
    seekers = others.select("node", "component", _numbers("blocks").alias("first"),
                            F.col("other").alias("second"))
    return links.union(_compare(texts, hosts.union(seekers).distinct().select(task), size, percent))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more, tested exactly in whole
    numbers.  ``component_id`` is the smallest ``doc_id`` reachable over links;
    that document is ``kept``.

    Null and blank texts have no shingles and are linked with nothing.  Rows
    repeated with one ``doc_id`` are one document.  A row without ``doc_id``
    belongs to the class of its text.  Other columns are ignored.
    """
    sketches = save(sketch(docs, size, percent), "sketches")
    groups, clusters = _clusters(sketches)
    links = _verify(docs, sketches, clusters, size, percent)
    labels = connected_components(links)
    classes = (groups.join(labels, "node", "left")
               .select("set_key", F.coalesce("component", "node").alias("component_id")))
    return (sketches.join(classes, "set_key")
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
