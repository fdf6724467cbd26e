"""Propose contract rules that hold in a table without exception.

Candidates grow level by level: two columns are tried only where neither of them does
the job alone.  Equal values of the left columns form groups, and a rule holds if no
group contradicts it.  Two samples refute most candidates: some rows, and all rows of
some groups.  The others are tested on all rows, with one narrow row for each row and
tuple of left columns.  Only groups that contradict something are looked at column by
column, and they are few, since the samples did not meet them.

Values are compared by hashes of their text: 128 bits for the left columns, 64 bits for
the others.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolens.operators.joins import broadcast_if_small
from macrolens.sources.sinks import write_scratch

SAMPLE_ROWS = 5000
SAMPLED_GROUPS = 200  # in large tables, one in so many
GROUP = ["_left", "_x", "_y"]
RULE_SCHEMA = "table_name string, rule string, left_columns string, dependent string"


def _hashed(df: DataFrame) -> DataFrame:
    """Two independent hashes of every column's text, ``x0, y0, x1, ...``; NULL has its own."""
    texts = [F.col(f"`{c}`").cast("string") for c in df.columns]
    return df.select(*[F.xxhash64(F.lit(seed), t.isNull(), t).alias(f"{name}{i}")
                       for i, t in enumerate(texts) for name, seed in (("x", 1), ("y", 2))])


def _grouped(hashed: DataFrame, lefts: list[tuple], others: list[Column] | None = None) -> DataFrame:
    """Every row once for each tuple of left columns, with its group there.

    ``others`` holds one more value for each tuple; without it the row keeps its columns.
    """
    groups = F.array(*[
        F.struct(F.lit(n).alias("_left"), F.xxhash64(*[f"x{i}" for i in left]).alias("_x"),
                 F.xxhash64(*[f"y{i}" for i in left]).alias("_y"),
                 *([others[n].alias("_others")] if others else []))
        for n, left in enumerate(lefts)])
    kept = [] if others else [c for c in hashed.columns if c.startswith("x")]
    return hashed.select(*kept, F.inline(groups))


def _contradicted(grouped: DataFrame, lefts: list[tuple]) -> dict[tuple, tuple[bool, set]]:
    """For each tuple of left columns: whether a group repeats, and which columns vary in one."""
    columns = [c for c in grouped.columns if c.startswith("x")]
    found = (grouped.groupBy(*GROUP)
             .agg((F.count("*") > 1).alias("again"), *[(F.min(c) != F.max(c)).alias(c) for c in columns])
             .groupBy("_left").agg(*[F.bool_or(c).alias(c) for c in ["again", *columns]]))
    against = {left: (False, set()) for left in lefts}
    for row in found.collect():  # one row per tuple
        against[lefts[row["_left"]]] = (row["again"], {int(c[1:]) for c in columns if row[c]})
    return against


def _held(hashed: DataFrame, hopes: dict[tuple, tuple[bool, set]]) -> dict[tuple, tuple[bool, set]]:
    """What holds on all rows of ``hopes``: each tuple's hope to be a key, and the columns it
    may determine."""
    lefts = list(hopes)
    if not lefts:
        return {}
    together = [F.xxhash64(F.lit(0), *[f"x{i}" for i in sorted(hopes[left][1])]) for left in lefts]
    keys = [n for n, left in enumerate(lefts) if hopes[left][0]]
    doubtful = write_scratch(
        _grouped(hashed, lefts, together).groupBy(*GROUP)
        .agg(F.count("*").alias("rows"), F.min("_others").alias("low"), F.max("_others").alias("high"))
        .where((F.col("low") != F.col("high")) | ((F.col("rows") > 1) & F.col("_left").isin(keys)))
        .select(*GROUP), "doubtful")
    against = _contradicted(_grouped(hashed, lefts).join(broadcast_if_small(doubtful), GROUP), lefts)
    return {left: (key and not against[left][0], columns - against[left][1])
            for left, (key, columns) in hopes.items()}


def discover_rules(df: DataFrame, table: str, max_columns: int = 2,
                   sample_rows: int = SAMPLE_ROWS) -> list[tuple]:
    """Minimal rules of ``df`` as ``(table, rule, left columns, dependent)``.

    ``not_null``: never NULL.  ``key``: no two rows agree in all left columns.
    ``determines``: rows that agree in the left columns agree in the dependent one;
    not listed for left columns that hold a key.  Values compare as exact text, NULL
    equals NULL.  In an empty table every rule of one column holds.
    """
    columns = df.columns
    counts = df.agg(F.count("*").alias("rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}")
                                                  for i, c in enumerate(columns)]).first()
    rules = [(table, "not_null", c, None) for i, c in enumerate(columns) if not counts[f"n{i}"]]
    hashed = _hashed(df)
    one_in = min(SAMPLED_GROUPS, counts["rows"] // sample_rows)
    keys: list[set] = []
    determined: list[list[set]] = [[] for _ in columns]
    for size in range(1, max_columns + 1):
        hopes = {left: (True, {i for i in range(len(columns)) if i not in left
                               and not any(d <= set(left) for d in determined[i])})
                 for left in combinations(range(len(columns)), size)
                 if not any(k <= set(left) for k in keys)}

        def refute(grouped):
            against = _contradicted(grouped, lefts)
            left_over = {left: (key and not against[left][0], others - against[left][1])
                         for left, (key, others) in hopes.items()}
            return {left: hope for left, hope in left_over.items() if any(hope)}

        if lefts := list(hopes):
            hopes = refute(_grouped(hashed.limit(sample_rows), lefts))
        if one_in and (lefts := list(hopes)):
            hopes = refute(_grouped(hashed, lefts).where(F.pmod("_x", F.lit(one_in)) == 0))
            hopes = _held(hashed, hopes)
        for left, (is_key, others) in hopes.items():
            names = ",".join(columns[i] for i in left)
            if is_key:
                keys.append(set(left))
                rules.append((table, "key", names, None))
                continue
            for i in sorted(others):
                determined[i].append(set(left))
                rules.append((table, "determines", names, columns[i]))
    return rules
