"""Mix sources to target weights by Pareto order sampling.

Every document has an expected number of copies.  Its whole copies are certain.  For
the fraction that is left, documents are ranked by random odds divided by inclusion
odds, and the first ones are taken until the source has its words.  So a sample has a
fixed size in words, and documents of different odds keep them.

The rank at which a source is full is found from word totals per band of ranks; only
the band that holds it is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.llm.common import save

BANDS = 1 << 16
WORD = r"[^ \t-\r]+"


def weigh_in_turn(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``(source, weight)`` with ``weights`` dealt out in turn to the sources in
    code point order, null last.  ``sources`` has one row per source."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", F.get(turn, place % len(weights)).alias("weight"))


def fill_levels(rows: DataFrame, key: str) -> DataFrame:
    """``(key, level)`` such that ``sum(least(cap, level * weight))`` is the key's ``total``.

    What a row cannot take beyond its ``cap`` is shared out again by weight.  Rows only
    ever reach their cap, never leave it, so the rounds end once no further one does.
    If all caps together stay below the total, the level is infinite.
    """
    level = rows.select(key).distinct().withColumn("level", F.lit(0.0))
    before = None
    while True:
        full = F.col("cap") <= F.col("level") * F.col("weight")
        open_weight = F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        rest = F.max("total") - F.sum(F.when(full, F.col("cap")).otherwise(0.0))
        found = save(rows.join(level, key).groupBy(key).agg(
            F.count_if(full).alias("full"),
            F.when(open_weight > 0, rest / open_weight).otherwise(float("inf")).alias("level")),
            "levels")
        now = found.agg(F.sum("full")).first()[0]
        level = found.select(key, "level")
        if now == before:
            return level
        before = now


def set_targets(sizes: DataFrame, weights: DataFrame, share: float, repeats: float) -> DataFrame:
    """``(source, source_size, target)``: ``share`` of all words, dealt out by weight, but
    never more than ``repeats`` times a source's own."""
    sources = sizes.join(weights, sizes["source"].eqNullSafe(weights["source"])).select(
        sizes["source"], "source_size", F.col("weight").cast("double").alias("weight"),
        (repeats * F.col("source_size")).alias("cap"), F.lit(0).alias("mix"))
    total = sizes.agg((share * F.sum("source_size")).alias("total"))
    sources = save(sources.join(total.withColumn("mix", F.lit(0)), "mix"), "sources")
    share_of = F.when(F.col("weight") > 0, F.col("level") * F.col("weight")).otherwise(0.0)
    return (sources.join(fill_levels(sources, "mix"), "mix")
            .select("source", "source_size", F.least("cap", share_of).alias("target")))


def _expected_copies(docs: DataFrame, repeats: float) -> DataFrame:
    """Adds ``copies``, in proportion to ``preference`` as far as ``repeats`` allows."""
    words = F.col("preference") * F.col("size")
    rows = docs.where((F.col("size") > 0) & (F.col("preference") > 0)).select(
        "number", words.alias("weight"), (repeats * F.col("size")).alias("cap"),
        F.col("target").alias("total"))
    copies = F.when(F.col("preference") > 0, F.least(F.lit(float(repeats)),
                                                     F.col("level") * F.col("preference")))
    return (docs.join(fill_levels(rows, "number"), "number", "left")
            .withColumn("copies", F.coalesce(copies, F.lit(0.0))).drop("level"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, repeats: int = 2,
                preference: str | None = None, seed: int = 1) -> DataFrame:
    """How many words of each document a mix of ``share`` times all words takes.

    ``weights (source, weight)`` has one row per source; sources without one are left
    out.  Returns ``doc_id, size, source_size, target, taken``: ``size`` counts words,
    ``target`` is what the document's source shall give, ``taken`` what the document
    gives, whole copies only and at most ``repeats``.  The number column ``preference``
    sets how the expected copies of a source's documents relate; without it, they are
    equal.

    The last document of a source is the one whose size comes nearest to the words still
    missing.  The same rows, ``seed`` and weights give the same mix on every run.  Null
    and blank texts have no words, a null source is a source, repeated rows are
    documents of their own.  Other columns are ignored.
    """
    wish = F.lit(1.0) if preference is None else F.greatest(
        F.coalesce(F.col(preference).cast("double"), F.lit(0.0)), F.lit(0.0))
    sized = save(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("long").alias("size"), wish.alias("preference"),
        F.monotonically_increasing_id().alias("row_id")), "sizes")
    sizes = save(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = save(set_targets(sizes, weights, share, repeats)
                   .withColumn("number", F.monotonically_increasing_id()), "targets")
    rows = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
            .drop(sized["source"]).drop(targets["source"]))
    if preference is None:
        rows = rows.withColumn("copies", F.when(
            F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    else:
        rows = _expected_copies(save(rows, "documents"), repeats)

    chance = F.col("copies") - F.col("whole")
    random = (F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    odds = random / (1 - random) / (chance / (1 - chance))
    ranked = save(rows.withColumn("whole", F.floor("copies"))
                  .withColumn("odds", F.when((chance > 0) & (F.col("size") > 0), odds))
                  .withColumn("band", F.floor(F.col("odds") / (1 + F.col("odds")) * BANDS)), "ranked")

    # Words that each source still lacks, and the band in which it gets full.
    room = ranked.groupBy("number").agg(
        (F.max("target") - F.sum(F.col("whole") * F.col("size"))).alias("room"))
    ahead = Window.partitionBy("number").orderBy("band")
    bands = (ranked.where("odds is not null").groupBy("number", "band")
             .agg(F.sum("size").alias("words"))
             .withColumn("upto", F.sum("words").over(ahead)).join(room, "number"))
    full = save(bands.where("upto > room").groupBy("number").agg(
        F.min("band").alias("full_band"), F.min_by(F.col("room") - F.col("upto") + F.col("words"),
                                                   "band").alias("left")), "full-bands")
    place = F.struct("odds", "doc_id", "row_id")
    inside = Window.partitionBy("number").orderBy("odds", "doc_id", "row_id")
    last = (ranked.join(full, "number").where("band = full_band")
            .withColumn("upto", F.sum("size").over(inside)).where("upto <= left")
            .groupBy("number").agg(F.max(place).alias("last")))
    picked = F.col("odds").isNotNull() & (
        F.col("full_band").isNull() | (F.col("band") < F.col("full_band"))
        | F.coalesce((F.col("band") == F.col("full_band")) & (place <= F.col("last")), F.lit(False)))
    # Written, so that a source with very many documents can be split over tasks.
    ends = save(full.drop("left").join(last, "number", "left"), "ends")
    chosen = save(ranked.join(ends, "number", "left")
                  .withColumn("picked", picked)
                  .select("doc_id", "row_id", "number", "size", "source_size", "target", "odds",
                          "picked", (F.col("whole") + picked.cast("long")).alias("taken_copies")),
                  "chosen")

    # One more document, if it brings the source nearer to its target.
    gap = save(chosen.groupBy("number").agg(
        (F.max("target") - F.sum(F.col("taken_copies") * F.col("size"))).alias("gap")), "gaps")
    off = F.abs(F.col("gap") - F.col("size"))
    extra = save(chosen.where("odds is not null and not picked").join(gap, "number")
                 .where(off < F.col("gap")).groupBy("number")
                 .agg(F.min(F.struct(off, "odds", "doc_id", "row_id")).alias("extra"))
                 .select("number", F.col("extra.row_id").alias("extra")), "extra")
    copies = F.col("taken_copies") + F.coalesce(F.col("row_id") == F.col("extra"),
                                                F.lit(False)).cast("long")
    return chosen.join(extra, "number", "left").select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"))
