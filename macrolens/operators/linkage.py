"""Projects registered again under a new number, with a learnt probability.

Projects of one country whose names differ by at most a word are candidates.  Each is
paired with an earlier one: the last approved before it under that name, and the last
with its sector, its cost, or both as well.  Of the earlier projects that agree alike,
that is the one nearest in time, so a name used a million times gives at most four
pairs per project and name key, and a project registered many times forms a chain.

How much an agreement says is learnt without labels (Fellegi and Sunter's model fitted
by expectation-maximisation).  How often unrelated projects agree is measured on pairs
of neighbours in a random order.  How often the same project agrees, and how likely
each kind of name match is one, is estimated from the candidates.  Missing values say
nothing either way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolens.operators.ordered import last_before, numbered
from macrolens.operators.similarity import WORD_PATTERN, name_keys
from macrolens.sources.sinks import write_scratch

# Where the estimate of how the same project agrees starts, and what it falls back to
# with few candidates: the share of pairs at each level, the closest agreement first.
EXPECTED = {
    "date": [0.6, 0.3, 0.1],     # approved within one year, within five, further apart
    "sector": [0.9, 0.1],        # the same, another
    "cost": [0.6, 0.3, 0.1],     # within 1 %, within a factor of two, further apart
}
PRIOR_PAIRS = 20
LONG_NAME = 5
BLOCK = ["block_x", "block_y"]


def _levels(*conditions: Column) -> Column:
    """0 for the first condition that holds, 1 for the second; NULL if they are unknown."""
    level = F.when(conditions[0].isNull(), F.lit(None).cast("int"))
    for i, condition in enumerate(conditions):
        level = level.when(condition, i)
    return level.otherwise(len(conditions))


def with_agreement(pairs: DataFrame) -> DataFrame:
    """Add the level of each comparison between the structs ``me`` and ``other``."""
    days = F.abs(F.date_diff("me.approval_date", "other.approval_date"))
    mine, theirs = F.col("me.cost"), F.col("other.cost")
    ratio = F.when((mine > 0) & (theirs > 0), F.greatest(mine, theirs) / F.least(mine, theirs))
    return pairs.withColumns({
        "date": _levels(days <= 366, days <= 5 * 366),
        "sector": _levels(F.col("me.sector") == F.col("other.sector")),
        "cost": _levels(ratio <= 1.01, ratio <= 2.0)})


def _described(projects: DataFrame) -> DataFrame:
    words = F.transform(F.regexp_extract_all("project_name", F.lit(WORD_PATTERN), 0), F.lower)
    return projects.where("project_id is not null").select(
        "project_id", "project_name", "country_code", "approval_date",
        F.struct("project_id", "approval_date", F.upper(F.trim("sector")).alias("sector"),
                 F.col("total_cost_usd").alias("cost"), F.size(words).alias("words"),
                 F.xxhash64(F.array_sort(words)).alias("bag")).alias("me"))


def _short(text: str) -> Column:
    """A number that stands for a text; NULL stays NULL."""
    return F.when(F.col(text).isNotNull(), F.xxhash64(text))


def _block(*values: str | Column) -> list[Column]:
    """128 bits that stand for the values, NULL among them."""
    columns = [F.col(v) if isinstance(v, str) else v for v in values]
    told = [part for c in columns for part in (c.isNull(), c)]
    return [F.xxhash64(F.lit(seed), *told).alias(name) for seed, name in enumerate(BLOCK)]


def candidate_pairs(projects: DataFrame) -> DataFrame:
    """Pairs ``me`` and ``other`` of a project and an earlier one, each pair once.

    Projects without a name or number have none.  Those without an approval date come
    first, in the order of their numbers.
    """
    # A project has many name keys, so they travel with its place in that order only.
    placed = numbered(_described(projects).distinct(), ["approval_date", "project_id"])
    cost = F.round("me.cost").try_cast("bigint")
    keys = name_keys(placed).select("position", _short("me.sector").alias("sector"), cost.alias("cost"),
                                    *_block("country_code", "key.n", "key.a", "key.b"))
    shared = write_scratch(keys.groupBy(*BLOCK).count().where("count > 1").select(*BLOCK), "names")
    anything = F.lit(None).cast("bigint")
    scopes = F.array_distinct(F.array(*[
        F.struct(*_block(*BLOCK, s, c)) for s in (anything, F.col("sector"))
        for c in (anything, F.col("cost"))]))
    blocks = keys.join(shared, BLOCK, "left_semi").select("position", F.inline(scopes))
    found = (last_before(blocks, BLOCK, ["position"], ["position"]).where("last_position is not null")
             .select("position", "last_position").distinct())
    earlier = placed.select(F.col("position").alias("last_position"), F.col("me").alias("other"))
    return (found.join(placed, "position").join(earlier, "last_position")
            .where("me.project_id <> other.project_id").select("country_code", "me", "other"))


def unrelated_levels(projects: DataFrame) -> dict[str, list[float]]:
    """Share of each level among neighbours in a random order of a country's projects."""
    compared = F.struct("me.approval_date", _short("me.sector").alias("sector"), "me.cost")
    mixed = _described(projects).select("country_code", compared.alias("me"),
                                        F.xxhash64("project_id").alias("at"))
    pairs = with_agreement(last_before(mixed, ["country_code"], ["at"], ["me"])
                           .where("last_me is not null").withColumnRenamed("last_me", "other"))
    counts = pairs.agg(*[F.count_if(F.col(c) == i).alias(f"{c}{i}")
                         for c, levels in EXPECTED.items() for i in range(len(levels))]).first()
    shares = {}
    for c, levels in EXPECTED.items():
        seen = [counts[f"{c}{i}"] + 1 for i in range(len(levels))]
        shares[c] = [n / sum(seen) for n in seen]
    return shares


def learn_weights(patterns: list[tuple[dict, int]], unrelated: dict[str, list[float]],
                  rounds: int = 200) -> tuple[dict[str, list[float]], dict[int, float]]:
    """How the same project agrees, and the share of such pairs per kind of name match.

    ``patterns`` holds each combination of levels (``name`` among them) with its number
    of pairs: at most a few hundred, whatever the number of projects.
    """
    related = {c: list(levels) for c, levels in EXPECTED.items()}
    share = {p["name"]: 0.1 for p, _ in patterns}
    for _ in range(rounds):
        weights = [(p, n, n * _probability(p, related, unrelated, share)) for p, n in patterns]
        for name in share:
            mine = [(n, w) for p, n, w in weights if p["name"] == name]
            share[name] = (sum(w for _, w in mine) + 1) / (sum(n for n, _ in mine) + 10)
        for c, levels in EXPECTED.items():
            seen = [sum(w for p, _, w in weights if p[c] == i) + PRIOR_PAIRS * expected
                    for i, expected in enumerate(levels)]
            related[c] = [s / sum(seen) for s in seen]
    return related, share


def _probability(pattern: dict, related: dict, unrelated: dict, share: dict) -> float:
    known = [c for c in EXPECTED if pattern[c] is not None]
    yes = reduce(lambda p, c: p * related[c][pattern[c]], known, share[pattern["name"]])
    no = reduce(lambda p, c: p * unrelated[c][pattern[c]], known, 1 - share[pattern["name"]])
    return yes / (yes + no)


def link_projects(projects: DataFrame) -> DataFrame:
    """Staged projects and the earlier registration that each may repeat.

    One row per pair, likely or not, with the ``probability`` that both are one project.
    """
    same_words = F.col("me.bag") == F.col("other.bag")
    long_name = F.greatest("me.words", "other.words") >= LONG_NAME
    pairs = write_scratch(with_agreement(candidate_pairs(projects)).withColumn(
        "name", F.when(same_words, 0).otherwise(2) + F.when(long_name, 0).otherwise(1)), "pairs")
    levels = ["name", *EXPECTED]
    patterns = [({c: row[c] for c in levels}, row["count"])
                for row in pairs.groupBy(*levels).count().collect()]
    schema = ", ".join(f"_{c} int" for c in levels) + ", probability double"
    unrelated = unrelated_levels(projects) if patterns else {}
    related, share = learn_weights(patterns, unrelated) if patterns else ({}, {})
    learnt = projects.sparkSession.createDataFrame(
        [(*[p[c] for c in levels], _probability(p, related, unrelated, share)) for p, _ in patterns],
        schema)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in levels]
    return pairs.join(F.broadcast(learnt), same).select(
        F.col("me.project_id").alias("project_id"), F.col("other.project_id").alias("earlier_project_id"),
        "country_code", same_words.alias("same_words"),
        F.date_diff("me.approval_date", "other.approval_date").alias("days_apart"),
        (F.col("sector") == 0).alias("same_sector"),
        F.col("me.cost").alias("total_cost_usd"), F.col("other.cost").alias("earlier_cost_usd"),
        "probability")
