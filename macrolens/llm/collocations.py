"""Phrase collocations from sorted count streams.

1. Every word starts one window of up to ``max_words`` words that ends with its
   piece.  A task joins equal windows and writes each with its count.
2. The windows are range-partitioned and sorted.  In that prefix order all
   occurrences of a phrase are neighbours, whatever its length, so one pass over
   the stream counts the phrases of every length.  No word is a key of its own,
   so a frequent word spreads over as many tasks as its windows fill.
3. Phrases frequent enough stay.  They are merge-joined with the same counts in
   prefix order for their first part and for extensions to the right, and in
   suffix order (texts reversed) for their last part and extensions to the left.

Counts and products are exact: whole numbers, with decimals where 64 bits are
too few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolens.llm.common import save

# Between words.  No sign sorts before it, so a phrase comes right before its
# extensions.  Where a word itself has one, a line feed, which no word can have,
# stands for it.
GAP = "\0"
PIECE_ENDS = b".,;:!?\n\v\f\r"
_CLEAN = bytes.maketrans(PIECE_ENDS + b"\t", b"." * len(PIECE_ENDS) + b" ")
CHUNK_BYTES = 16 << 20


def _words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Words as places in a sorted vocabulary, counted from 1; 0 ends a piece."""
    joined = b".".join(texts).lower().translate(_CLEAN).replace(b".", b" . ") + b" ."
    found = pc.ascii_split_whitespace(pa.array([joined.strip()], pa.string())).values
    found = found.dictionary_encode()
    names = pc.replace_substring(found.dictionary, GAP, "\n")
    order = pc.sort_indices(names).to_numpy()
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(1, len(order) + 1)
    place[names.index(".").as_py()] = 0
    return place[found.indices.to_numpy()], names.take(pa.array(order))


def _windows(lang: str, texts: list[bytes], max_words: int) -> tuple[pa.Array, np.ndarray]:
    """Distinct windows of the texts in about sorted order, and their counts."""
    words, names = _words(texts)
    padded = np.concatenate([words, np.zeros(max_words, np.int32)])
    columns = [words]
    for k in range(1, max_words):
        columns.append(np.where(columns[-1] == 0, 0, padded[k:k + len(words)]))
    columns = [c[words > 0] for c in columns]
    # Sorted by as many words as fit in 64 bits; the bits left mix in the rest, so
    # that equal windows meet.  One that is split all the same is summed up later.
    bits = int(len(names)).bit_length()
    key, left = np.zeros(len(columns[0]), np.uint64), 64
    for k, column in enumerate(columns):
        if left < bits:
            if left:
                rest = np.zeros(len(key), np.uint64)
                for i, c in enumerate(columns[k:]):
                    rest += c.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * i)
                key = (key << np.uint64(left)) | (rest >> np.uint64(64 - left))
            break
        key = (key << np.uint64(bits)) | column.astype(np.uint64)
        left -= bits
    order = np.argsort(key)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for k, column in enumerate(columns):
        columns[k] = column = column[order]
        new[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(new)
    parts = [names.take(pa.array(c[starts] - 1, mask=c[starts] == 0)) for c in columns]
    return (pc.binary_join_element_wise(pa.scalar(lang), *parts, GAP, null_handling="skip"),
            np.diff(np.append(starts, len(order))))


_COUNTS = pa.schema([("phrase", pa.string()), ("n", pa.int64())])


def count_windows(docs: DataFrame, max_words: int) -> DataFrame:
    """``(phrase, n)`` for every window, its language in front as a word of its own.

    Rows of one phrase may repeat.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}

        def flush(lang: str) -> Iterator[pa.RecordBatch]:
            phrases, counts = _windows(lang, held.pop(lang), max_words)
            size.pop(lang)
            found = pa.RecordBatch.from_arrays([phrases, pa.array(counts, pa.int64())],
                                               schema=_COUNTS)
            return (found.slice(at, 1 << 16) for at in range(0, len(counts), 1 << 16))

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(),
                                  batch.column("text").cast(pa.binary()).to_pylist()):
                if text:
                    held.setdefault(lang, []).append(text)
                    size[lang] = size.get(lang, 0) + len(text)
                    if sum(size.values()) >= CHUNK_BYTES:
                        yield from flush(max(size, key=size.get))
        for lang in list(held):
            yield from flush(lang)

    lang = F.replace(F.coalesce("lang", F.lit("und")), F.lit("\n"), F.lit("\n1"))
    return (docs.select(F.replace(lang, F.lit(GAP), F.lit("\n0")).alias("lang"), "text")
            .mapInArrow(run, "phrase string, n long"))


def count_prefixes(windows: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """``(lang, phrase, a)`` for phrases of all lengths with ``a >= min_count``.

    The empty phrase counts all words of the language.  A phrase is complete if it
    neither starts nor ends a batch of the sorted stream.  Only those at the edges are
    passed on whatever their count, and added up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.column("n").to_numpy()
            split = pc.split_pattern(batch.column("phrase"), GAP)
            words = split.values.dictionary_encode().indices.to_numpy()
            starts = split.offsets.to_numpy()[:-1]
            length = np.diff(split.offsets.to_numpy())
            new = np.zeros(len(n), bool)
            new[0] = True
            for k in range(max_words + 1):
                has = length > k
                word = np.where(has, words[np.minimum(starts + k, len(words) - 1)], -1)
                new[1:] |= word[1:] != word[:-1]
                at = np.flatnonzero(new)
                total = np.add.reduceat(n, at)
                keep = total >= min_count
                keep[[0, -1]] = True
                keep &= has[at]
                if keep.any():
                    parts = pc.list_slice(split.take(pa.array(at[keep])), 0, k + 1)
                    yield pa.RecordBatch.from_arrays(
                        [pc.binary_join(parts, GAP), pa.array(total[keep], pa.int64())],
                        schema=_COUNTS)

    found = (windows.repartitionByRange("phrase").sortWithinPartitions("phrase")
             .mapInArrow(run, "phrase string, n long")
             .groupBy("phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= min_count))
    lang = F.substring_index("phrase", GAP, 1)
    phrase = F.call_function("substring", F.col("phrase"), F.length(lang) + 2)
    return found.select(F.replace(F.replace(lang, F.lit("\n0"), F.lit(GAP)), F.lit("\n1"),
                                  F.lit("\n")).alias("lang"), phrase.alias("phrase"), "a")


def _part(words: Column) -> Column:
    """The first words of a phrase, or the last ones if ``words`` is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(GAP), words)


def score_phrases(counts: DataFrame, totals: DataFrame, cover_percent: int) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of phrases that no longer one covers.

    ``counts`` holds phrases of all lengths and ``totals (lang, n)`` the words.
    """
    phrases = counts.withColumn("words", F.regexp_count("phrase", F.lit(GAP)) + 1)
    longer = phrases.where("words > 1")
    head, tail = _part(F.col("words") - 1), _part(1 - F.col("words"))

    def extended(part):
        return longer.groupBy("lang", part.alias("key")).agg(F.max("a").alias("extended"))

    # A phrase of which a longer one holds enough is also covered by the phrases in
    # between, so extensions by one word decide.
    def uncovered(rows, key, part):
        found = extended(part).where(F.col("extended").isNotNull()).hint("merge")
        return (rows.withColumn("key", key).join(found, ["lang", "key"], "left")
                .where(F.col("extended").isNull()
                       | (100 * F.col("extended") < cover_percent * F.col("a")))
                .drop("key", "extended"))

    candidates = uncovered(uncovered(longer, F.col("phrase"), head),
                           F.reverse("phrase"), F.reverse(tail))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = (cuts.withColumn("first", _part(F.col("k")))
            .withColumn("last", F.reverse(_part(F.col("k") - F.col("words")))))
    by_prefix = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    by_suffix = counts.select("lang", F.reverse("phrase").alias("last"), F.col("a").alias("r"))
    cuts = (cuts.join(by_prefix.hint("merge"), ["lang", "first"])
            .join(by_suffix.hint("merge"), ["lang", "last"]).join(totals, "lang"))
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))) "
                   "div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    return (cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100,
                 cover_percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  ``a`` counts the phrase and
    ``n`` all words of the language.  A phrase is cut in two where the parts, found
    ``l`` and ``r`` times, explain it best; ``score`` is ``1000 a n / (l r)``, rounded
    down.  Phrases inside a longer one that is ``cover_percent`` as frequent are left
    out.  Equal scores rank by ``a``, then by the phrase in byte order.

    Words are runs without blanks inside pieces, which end at ``. , ; : ! ?`` and
    line ends; A-Z count as a-z.  Null ``lang`` is ``und``.  Null and empty texts have
    no words, repeated rows count as often as they occur, other columns are ignored.
    """
    # The windows are not written: ranges are drawn from a first pass over the texts.
    counts = save(count_prefixes(count_windows(docs, max_words), max_words, min_count), "phrases")
    totals = counts.where("phrase = ''").select("lang", F.col("a").alias("n"))
    scored = score_phrases(counts.where("phrase <> ''"), totals, cover_percent).withColumn(
        "phrase", F.replace(F.replace("phrase", F.lit(GAP), F.lit(" ")), F.lit("\n"), F.lit(GAP)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                    "n", "score"))
