"""Pack documents into training sequences by conflict-constrained best fit.

Every open sequence carries two bitmaps: the sources and the duplicate clusters
it already holds.  Open sequences are kept in order of the room they have left.
A document goes to the first one with enough room that shares neither bitmap
with it; the search goes on past sequences that conflict, so it ends at the
tightest one that is allowed.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm.bpe import SPLIT, read_vocabulary
from macrolens.llm.common import hash_words, number_rows, runs_by_key, save
from macrolens.llm.near_duplicates import near_duplicates

SEQUENCE_TOKENS = 2048
DOCS_PER_SHARD = 5000
# An empty word, or one with white space at an end.
_UNEVEN = r"\A\z|\A[\t-\r\x1c-\x1f\x{85}\pZ]|[\t-\r\x1c-\x1f\x{85}\pZ]\z"


def best_fit(items: list[tuple], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack ``(tokens, source, cluster)`` items, largest first.

    Returns ``(sequence, place, item, start, end)`` with the span in tokens of
    the item.  An item longer than ``capacity`` fills whole sequences first.
    None as source or cluster conflicts with nothing.
    """
    repeated = {c for c, n in Counter(c for _, _, c in items).items() if n > 1 and c is not None}
    bit_of: dict = {}

    def bit(kind: str, value) -> int:
        return 0 if value is None else 1 << bit_of.setdefault(kind, {}).setdefault(
            value, len(bit_of[kind]))

    out, rest = [], []
    used: list[list[int]] = []  # by sequence: sources, clusters, documents
    for item, (tokens, source, cluster) in enumerate(items):
        start = 0
        while tokens - start > capacity:
            out.append((len(used), 0, item, start, start + capacity))
            used.append([0, 0, 1])
            start += capacity
        rest.append((start - tokens, item, start, tokens, bit("source", source),
                     bit("cluster", cluster) if cluster in repeated else 0))
    rooms: list[tuple[int, int]] = []
    for size, item, start, end, source, cluster in sorted(rest):
        size = -size
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and (used[rooms[at][1]][0] & source
                                   or used[rooms[at][1]][1] & cluster):
            at += 1
        if at < len(rooms):
            room, sequence = rooms.pop(at)
        else:
            room, sequence = capacity, len(used)
            used.append([0, 0, 0])
        held = used[sequence]
        out.append((sequence, held[2], item, start, end))
        held[0] |= source
        held[1] |= cluster
        held[2] += 1
        insort(rooms, (room - size, sequence))
    return out


def pack(items: DataFrame, capacity: int = SEQUENCE_TOKENS,
         docs_per_shard: int = DOCS_PER_SHARD) -> DataFrame:
    """Pack rows of ``doc_id, n_tokens, source, cluster`` into sequences.

    Returns ``sequence_id, place, doc_id, start_token, end_token``, one row per
    document or per piece of one longer than ``capacity``.  A sequence never
    holds two documents of one source or of one duplicate cluster.

    Rows are spread by hash over shards of about ``docs_per_shard`` that are
    packed on their own, whatever their source or cluster; each shard leaves a
    few sequences part-filled.  Empty documents take no room but keep a row.
    Null sources and clusters conflict with nothing, null lengths count as 0.
    """
    items = save(items.select("doc_id", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"),
                              "source", "cluster"), "items")
    shards = -(-items.count() // docs_per_shard) or 1
    # Cluster numbers may differ between runs, so they place only rows without an id.
    spread = F.xxhash64("doc_id", "source", "n_tokens",
                        F.when(F.col("doc_id").isNull(), F.col("cluster")))
    shard = F.pmod(spread, F.lit(shards)).alias("shard")
    schema = pa.schema([("sequence_id", pa.int64()), ("place", pa.int64()), ("doc_id", pa.int64()),
                        ("start_token", pa.int64()), ("end_token", pa.int64())])

    def run(batches):
        for (key,), rows in runs_by_key(batches, ["shard"]):
            rows = list(rows)
            placed = best_fit([(r["n_tokens"], r["source"], r["cluster"]) for r in rows], capacity)
            yield pa.RecordBatch.from_pylist(
                [{"sequence_id": key << 32 | sequence, "place": place,
                  "doc_id": rows[item]["doc_id"], "start_token": start, "end_token": end}
                 for sequence, place, item, start, end in placed], schema=schema)

    return (items.select(shard, "*").repartition("shard")
            .sortWithinPartitions("shard", "doc_id", "n_tokens", "source", "cluster")
            .mapInArrow(run, "sequence_id long, place long, doc_id long, start_token long, "
                             "end_token long"))


class TokenCounter:
    """Counts the tokens of texts, encoding each different word of a batch once.

    A single space between two other signs always starts a piece of the split
    pattern, so words count for themselves, with the space before them.  Texts
    with other white space beside a space are encoded whole.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                        special_tokens={}).encode_ordinary
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def apart(self, words: pa.Array, before: str = "") -> np.ndarray:
        """Tokens of each word with ``before`` in front of it.

        A line feed between two words is a token of its own, so one call encodes all.
        """
        between = "\n" + before
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), between)[0].as_py()
        ids = np.array(self.encode(between + joined), np.int64)
        ends = np.cumsum(pc.binary_length(words).to_numpy() + np.int64(len(between)))
        return np.diff(np.searchsorted(np.cumsum(self.lengths[ids]), ends, "right"), prepend=0) - 1

    def count(self, texts: pa.Array) -> np.ndarray:
        texts = pc.fill_null(texts, "")
        split = pc.split_pattern(texts, " ")
        words, codes = different(split.values)
        even = pc.invert(pc.match_substring_regex(words, _UNEVEN))
        tokens = np.zeros(len(words), np.int64)
        even_words = even.to_numpy(zero_copy_only=False)
        tokens[even_words] = self.apart(words.filter(even), " ")
        offsets = split.offsets.to_numpy()
        counts = np.diff(np.append(0, np.cumsum(tokens[codes]))[offsets])
        whole = np.diff(np.append(0, np.cumsum(~even_words[codes]))[offsets]) > 0
        # The first word of a text has no space before it.
        first = codes[offsets[:-1][~whole]]
        counts[~whole] += self.apart(words.take(pa.array(first))) - tokens[first]
        for i in np.flatnonzero(whole):
            counts[i] = len(self.encode(texts[i].as_py()))
        return counts


def different(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different words, and for each word its place among them."""
    codes = pa.array(hash_words(words)).dictionary_encode().indices.to_numpy()
    one = np.zeros(codes.max(initial=-1) + 1, np.int64)
    one[codes] = np.arange(len(codes))
    found = words.take(pa.array(one))
    if not pc.all(pc.equal(found.take(pa.array(codes)), words), min_count=0).as_py():
        coded = words.dictionary_encode()  # two words share a hash
        return coded.dictionary, coded.indices.to_numpy()
    return found, codes


def token_counter(spark: SparkSession, rank_file: str) -> Callable[[str], Column]:
    """A function from the name of a text column to a column of token counts."""
    ranks = spark.sparkContext.broadcast(read_vocabulary(rank_file).ranks)

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(ranks.value)
        for texts in batches:
            yield pa.array(counter.count(texts), pa.int64())

    return tokens


def pack_documents(docs: DataFrame, rank_file: str, capacity: int = SEQUENCE_TOKENS,
                   distinct: bool = False) -> DataFrame:
    """``pack`` for whole documents: counts their tokens by the vocabulary in
    ``rank_file`` and takes near duplicates, linked by 80 % of their five-word
    shingles, as duplicate clusters.  Blank texts are one cluster.

    ``distinct`` tells that ``docs`` holds no near duplicates, so none are sought.
    """
    tokens = token_counter(docs.sparkSession, rank_file)("text").alias("n_tokens")
    if distinct:
        return pack(docs.select("doc_id", "source", tokens,
                                F.lit(None).cast("long").alias("cluster")), capacity)
    # Ids can be missing or repeated; a row's cluster depends on its text alone.
    rows = number_rows(docs.select("doc_id", "source", "text", tokens))
    clusters = (near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"), 5, 80)
                .select(F.col("doc_id").alias("row_id"),
                        F.when(F.col("n_shingles") == 0, -1).otherwise(F.col("component_id"))
                        .alias("cluster")))
    return pack(rows.drop("text").join(clusters, "row_id"), capacity)
