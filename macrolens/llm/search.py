"""Ranked lexical search without random access (NRA).

The index is kept in segments of documents.  A segment holds one posting list per
term.  A search reads the lists of its terms in parallel from the greatest impact
down and keeps for every document what it has scored so far and what it can still
reach.  It ends when no document with an open score can reach the best ones, so
their members, ties and scores are final.  The best of all segments are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.llm.common import save

# ASCII signs that are neither letters nor digits part terms.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
_CLEAN = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
# In place of a term: the list of a segment's documents with their lengths.
DOCUMENTS = ""
SEGMENT_BYTES = 16 << 20
FIRST_DEPTH = 64


def _clean(text: bytes | None) -> bytes:
    """Terms are runs of letters, digits and non-ASCII signs, A-Z in lower case."""
    return (text or b"").translate(_CLEAN).lower()


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about ``SEGMENT_BYTES``."""
    size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)
    part = np.cumsum(size) // SEGMENT_BYTES
    edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1), len(part)]
    return (batch.slice(a, b - a) for a, b in pairwise(edges) if b > a)


def build_index(docs: DataFrame) -> DataFrame:
    """``(segment, term, places, counts)``: a posting list per segment and term.

    ``places`` are positions in the segment's row of ``DOCUMENTS``, whose own
    ``places`` are doc_ids and whose ``counts`` are lengths in terms.  Documents
    without terms are not indexed.
    """
    schema = pa.schema([("segment", pa.int64()), ("term", pa.string()),
                        ("places", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for segment, batch in zip(count(first), chain.from_iterable(map(_parts, batches))):
            # Every document ends with a sign that no term holds.
            texts = b"".join(_clean(t) + b" . " for t in
                             batch.column("text").cast(pa.binary()).to_pylist())
            found = pc.ascii_split_whitespace(pa.array([texts.strip()], pa.string()))
            coded = found.values.dictionary_encode()
            term = coded.indices.to_numpy()
            bounds = term == coded.dictionary.index(".").as_py()
            place = np.cumsum(bounds)[~bounds]
            lengths = np.bincount(place, minlength=batch.num_rows)
            full = lengths > 0
            if not full.any():
                continue
            key = term[~bounds].astype(np.int64) << 32
            key |= (np.cumsum(full) - 1)[place]
            pairs, counts = np.unique(key, return_counts=True)
            held, starts = np.unique(pairs >> 32, return_index=True)
            starts = np.append(starts, len(pairs))

            def lists(values, own):
                flat = pa.concat_arrays([own, pa.array(values, pa.int64())])
                ends = np.append(0, starts + len(own)).astype(np.int32)
                return pa.ListArray.from_arrays(pa.array(ends), flat)

            ids = batch.column("doc_id").cast(pa.int64()).filter(pa.array(full))
            names = pa.concat_arrays([pa.array([DOCUMENTS]), coded.dictionary.take(pa.array(held))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(names), segment)), names,
                 lists(pairs & 0xFFFFFFFF, ids), lists(counts, pa.array(lengths[full]))],
                schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        run, "segment long, term string, places array<long>, counts array<long>")


def query_terms(items: DataFrame) -> DataFrame:
    """``(term, items)``: the queries that hold each term."""
    schema = pa.schema([("item_id", pa.int64()), ("term", pa.string())])

    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            rows = [(item, term) for item, text in zip(batch.column("item_id").to_pylist(), texts)
                    for term in set(_clean(text).split())]
            if rows:
                ids, terms = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(terms, pa.binary()).cast(pa.string())],
                    schema=schema)

    return (items.select(F.col("item_id").cast("long").alias("item_id"), "text")
            .mapInArrow(run, "item_id long, term string").distinct()
            .groupBy("term").agg(F.collect_list(F.struct("item_id")).alias("items")))


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], order: np.ndarray,
                   top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` documents and their scores, highest first, ties by ``order``.

    A list is ``(places, impacts)``, greatest impact first.  A document's score is
    the sum of its impacts; those of 0 do not rank.
    """
    low = np.zeros(len(order), np.int64)
    seen = np.zeros((len(lists), len(order)), bool)
    depth, done = FIRST_DEPTH, 0
    while True:
        edge = np.zeros(len(lists), np.int64)
        for k, (places, impacts) in enumerate(lists):
            read = places[done:depth]
            low[read] += impacts[done:depth]
            seen[k, read] = True
            if depth < len(impacts):
                edge[k] = impacts[depth]
        reach = np.full(len(order), edge.sum())
        for k in np.flatnonzero(edge):
            reach[seen[k]] -= edge[k]
        bar = np.partition(low, -top)[-top] if top < len(low) else 0
        if not (reach[low + reach >= bar] > 0).any():
            break
        done, depth = depth, 2 * depth
    found = np.flatnonzero((low >= bar) & (low > 0))
    found = found[np.lexsort((order[found], -low[found]))][:top]
    return found, low[found]


def search(index: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of every item.

    A document scores for every different term of the item that it holds::

        w * ((1000000000 * tf) div (1000 * tf + 8 * m))
        w = floor(1000 * ln((2 N + 2) / (2 df + 1)))      m = 10 + (90 n N) div L

    with ``tf`` the term's count in the document, ``df`` the documents that hold it,
    ``N`` all documents with terms, ``L`` their terms and ``n`` the document's.  Equal
    scores rank by ``doc_id``, those without one last.

    Rows of one ``item_id`` are one item.  Items without a term in any document have
    no rows.  Repeated documents rank on their own.  The searches are the bounded
    side: a term carries the ids of its items into every segment.
    """
    wanted = save(query_terms(items), "terms")
    sizes = index.where(F.col("term") == DOCUMENTS).agg(
        F.sum(F.size("places")).alias("N"),
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, x: s + x)).alias("L")).first()
    documents, length = sizes["N"] or 0, sizes["L"] or 1
    held = save(index.join(wanted, "term"), "postings")
    weights = held.groupBy("term").agg(F.sum(F.size("places")).alias("df")).select(
        "term", F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1))).alias("w"))
    empty = F.array().cast("array<struct<item_id: bigint>>")
    lists = held.join(weights, "term").unionByName(
        index.where(F.col("term") == DOCUMENTS).withColumn("items", empty)
        .withColumn("w", F.lit(0).cast("long")))
    schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        rows = zip(*(table.column(c).to_pylist() for c in ("term", "w", "items")),
                   table.column("places").combine_chunks(), table.column("counts").combine_chunks())
        lists_of: dict = {}
        found = []
        for term, w, item_ids, places, counts in rows:
            places, counts = places.values, counts.values.to_numpy()
            if term == DOCUMENTS:
                ids, lengths = places, counts
            else:
                found.append((w, item_ids, places.to_numpy(), counts))
        m = 10 + 90 * lengths * documents // length
        for w, item_ids, places, tf in found:
            impacts = w * (1_000_000_000 * tf // (1000 * tf + 8 * m[places]))
            down = np.argsort(-impacts, kind="stable")
            posting = places[down], impacts[down]
            for item in item_ids:
                lists_of.setdefault(item["item_id"], []).append(posting)
        order = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        out = [[], [], []]
        for item, postings in lists_of.items():
            places, scores = best_documents(postings, order, top)
            out[0] += [item] * len(places)
            out[1] += ids.take(pa.array(places)).to_pylist()
            out[2] += scores.tolist()
        return pa.table([pa.array(c, pa.int64()) for c in out], schema=schema)

    best = lists.groupBy("segment").applyInArrow(run, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """Index ``docs (doc_id, text)`` and ``search`` them for ``items (item_id, text)``.

    Null and blank texts hold no terms.  Other columns are ignored.
    """
    return search(save(build_index(docs), "index"), items, top)
