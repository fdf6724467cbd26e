"""Near-duplicate project names.

Two names are near duplicates when their bags of words (lower-cased runs of
letters) are equal, or become equal after removing at most one word from
each: a word added, dropped, replaced or moved, the usual shape of a
re-registered operation.

Every name is expanded to its deletion neighbourhood: a fingerprint of its
whole bag of words and one per word removed.  A bag's fingerprint is the word
count and two sums of independent 40-bit word hashes, so removing a word is a
subtraction and a name of n words costs O(n), however long it is.  Names
sharing a fingerprint are near duplicates by definition, so no candidate needs
verifying.  The result lists the members of every shared fingerprint instead
of their pairs: it holds every relation and grows linearly with the names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolens.operators.ordered import numbered
from macrolens.sources.sinks import write_scratch

WORD_PATTERN = r"\p{L}+"
_HASH_BITS = 2 ** 40


def _word_hash(w: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(w, F.lit(seed)), F.lit(_HASH_BITS))


def name_keys(projects: DataFrame) -> DataFrame:
    """The projects with one ``key`` for the whole bag of words and one for each
    word removed.  An emptied bag is no key: it would match any single word."""
    words = F.transform(F.regexp_extract_all(F.col("project_name"), F.lit(WORD_PATTERN), 0),
                        lambda w: F.lower(w))
    hashed = F.transform(words, lambda w: F.struct(_word_hash(w, 17).alias("a"),
                                                   _word_hash(w, 31).alias("b")))
    total = lambda part: F.aggregate("_h", F.lit(0).cast("bigint"), lambda acc, x: acc + x[part])
    named = (projects.where(F.col("project_name").isNotNull() & F.col("project_id").isNotNull())
             .withColumn("_h", hashed).where(F.size("_h") > 0)
             .withColumns({"_n": F.size("_h"), "_a": total("a"), "_b": total("b")}))
    whole = F.struct(F.col("_n").alias("n"), F.col("_a").alias("a"), F.col("_b").alias("b"))
    removals = F.transform("_h", lambda x: F.struct((F.col("_n") - 1).alias("n"),
                                                    (F.col("_a") - x["a"]).alias("a"),
                                                    (F.col("_b") - x["b"]).alias("b")))
    keys = F.filter(F.array_distinct(F.concat(F.array(whole), removals)), lambda k: k["n"] > 0)
    return named.select(*projects.columns, F.explode(keys).alias("key"))


def near_duplicate_groups(projects: DataFrame) -> DataFrame:
    """One row per project and fingerprint it shares with another project.

    Two projects are near duplicates exactly when they have a ``group_id`` in
    common.  ``projects`` counts the rows of the group and ``first_project`` is its
    smallest project id.
    """
    # A name has many fingerprints, so they travel with a number instead of the project.
    placed = numbered(projects.distinct(), ["project_id"])
    keys = name_keys(placed).select("position", "key.*")
    ids = [placed.select(F.col("position").alias(at), F.col("project_id").alias(name))
           for at, name in (("_first", "first_project"), ("_last", "_last_project"))]
    # Written, so that a fingerprint of very many projects can be split over tasks.
    groups = write_scratch(
        keys.groupBy("n", "a", "b").agg(F.min("position").alias("_first"), F.max("position").alias("_last"),
                                        F.count("*").alias("projects"))
        .where("_first < _last").join(ids[0], "_first").join(ids[1], "_last")
        .where("first_project < _last_project").drop("_first", "_last", "_last_project"), "groups")
    return (keys.join(groups, ["n", "a", "b"]).join(placed, "position")
            .select(F.concat_ws("-", "n", "a", "b").alias("group_id"), "projects", "first_project",
                    "project_id", "project_name", "country_code"))
