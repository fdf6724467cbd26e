"""Jobs that keep results between syncs, against rebuilds and plain loops."""

import calendar
import datetime as dt
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from macrolens.operators import discovery
from macrolens.operators.ordered import last_before
from macrolens.plans import syncs
from macrolens.plans.context import Models
from macrolens.sources.raw import LOAD_TIME

FEEDS = ["proyectos_bid", "cpi_indice", "desempleo"]


def rounded(row):
    return tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)


def counted(df):
    return Counter(rounded(r) for r in df.collect())


def until(spark, folder, day):
    m = Models(spark, folder)
    end = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    return Models(spark, folder, tables={"country_crosswalk": m.raw("country_crosswalk"), **{
        t: m.raw(t).where(F.col(LOAD_TIME) < end) for t in FEEDS}})


# --- the maintained risk mart ---------------------------------------------------


# --- earlier rows of a key ------------------------------------------------------

@pytest.mark.parametrize("parts", [1, 7])
def test_rows_before_equal_a_window_over_the_whole_key(spark, parts):
    rng = random.Random(2)
    rows = [(rng.choice(["hot", "hot", "hot", "a", None]), None if k % 90 == 0 else k // 2, k,
             rng.choice([None, None, k])) for k in range(2000)]
    df = spark.createDataFrame(rows, "key string, t int, id int, v int")
    df = df.withColumn("row", F.struct("v"))
    found = last_before(df, ["key"], ["t", "id"], ["v", "row"], parts=parts)
    w = Window.partitionBy("key").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    expected = (df.withColumn("last_v", F.last("v", ignorenulls=True).over(w))
                .withColumn("last_row", F.last("row").over(w)))
    assert sorted(found.collect(), key=str) == sorted(expected.collect(), key=str)


# --- indicators at approval -----------------------------------------------------

def ends(period, year):
    month = re.fullmatch(r"(\d{4})(?:M(\d\d)|-Q(\d))", period or "")
    if not month:
        return dt.date(int(year), 12, 31), 2
    y, m = int(month[1]), int(month[2] or 3 * int(month[3] or 0))
    return dt.date(y, m, calendar.monthrange(y, m)[1]), 0 if month[2] else 1


# --- rules ----------------------------------------------------------------------

def plain_rules(rows, columns):
    def values(row, left):
        return tuple(row[columns.index(c)] for c in left)

    def key(left):
        return len({values(r, left) for r in rows}) == len(rows)

    def determines(left, c):
        return len({values(r, left) for r in rows}) == len({values(r, (*left, c)) for r in rows})

    out = [("not_null", c, None) for i, c in enumerate(columns) if all(r[i] is not None for r in rows)]
    for left in [*combinations(columns, 1), *combinations(columns, 2)]:
        parts = [(c,) for c in left] if len(left) == 2 else []
        if any(map(key, parts)):
            continue
        if key(left):
            out.append(("key", ",".join(left), None))
            continue
        out += [("determines", ",".join(left), c) for c in columns
                if c not in left and determines(left, c) and not any(determines(p, c) for p in parts)]
    return sorted(out, key=str)


@pytest.mark.parametrize("seed, sample", [(1, 5000), (2, 3), (3, 1)])
def test_rules_equal_a_plain_search(spark, seed, sample):
    rng = random.Random(seed)
    rows = []
    for k in range(40):
        a, b = rng.choice("xyz"), rng.choice(["", " ", None])
        rows.append((a, b, f"{a}{b}", {"x": "1", "y": "2"}.get(a), str(k % 20), str(k // 20), "same"))
    columns = ["a", "b", "both", "of a", "low", "high", "fixed"]
    if seed == 3:
        rows.append(rows[0])
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))
    found = discovery.discover_rules(df, "t", sample_rows=sample)
    assert sorted([r[1:] for r in found], key=str) == plain_rules(rows, columns)


def test_rows_grouped_for_rules_hold_no_text(spark):
    df = spark.createDataFrame([("long text " * 1000, None)], "a string, b string")
    for others in (None, [F.lit(0).cast("long")]):
        grouped = discovery._grouped(discovery._hashed(df), [(0, 1)], others)
        assert {kind for _, kind in grouped.dtypes} == {"int", "bigint"}


# --- drift ----------------------------------------------------------------------
