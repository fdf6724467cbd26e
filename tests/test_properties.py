"""Operators that restate a plain SQL shape for scale equal that shape."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from macrolens.operators.countries import any_code_lookup, resolve_country
from macrolens.operators.marts import previous_cpi
from macrolens.plans.context import Models
from macrolens.sources.crosswalk import default_crosswalk
from parity import compare

ROW = st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from(["AAA", "BBB", "CCC"]),
                st.sampled_from(["2019", "2020", "2021", "2023"]),
                st.one_of(st.none(), st.sampled_from([dt.datetime(2020, 12, 31),
                                                      dt.datetime(2020, 6, 30)])),
                st.sampled_from([0.0, 1.5, 100.0, 250.25]))


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_previous_cpi_equals_plain_lag(spark, rows):
    df = spark.createDataFrame(rows, "country_name string, country_code string, year string, "
                                     "record_date timestamp_ntz, cpi_value double")
    w = Window.partitionBy("country_code").orderBy(
        "year", F.col("record_date").asc_nulls_last(), "cpi_value", "country_name")
    want = df.withColumn("cpi_anterior", F.lag("cpi_value").over(w))
    got = previous_cpi(df)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        map(tuple, want.select(*got.columns).collect()), key=str)


def test_exploded_lookup_equals_or_join(spark):
    rng = random.Random(5)
    codes = ["AR", "ARG", " ar ", "ch", "CHL", "XX", None, "", "PER", "pe"]
    df = spark.createDataFrame([(i, rng.choice(codes)) for i in range(200)], "id int, code string")
    mapping = default_crosswalk(spark)
    keyed = df.withColumn("k", F.upper(F.trim("code")))
    got = resolve_country(keyed, "k", any_code_lookup(mapping)).select("id", "_match_iso3")
    m = mapping.select(F.upper(F.trim("bid_code")).alias("b"), F.upper(F.trim("iso3_code")).alias("i"),
                       F.col("iso3_code").alias("_match_iso3"))
    want = keyed.join(m, (keyed.k == m.b) | (keyed.k == m.i), "left").select("id", "_match_iso3")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_repartitioning_changes_nothing(spark, sf001):
    base = Models(spark, sf001)
    shuffled = Models(spark, sf001, tables={
        t: base.raw(t).repartition(7) for t in ["proyectos_bid", "cpi_indice", "desempleo"]})
    for a, b in [(base.risk, shuffled.risk), (base.inflation(), shuffled.inflation())]:
        assert not compare(a.collect(), b.collect())


SPAN = st.lists(st.tuples(st.sampled_from(["d1", "d2"]),
                          st.integers(min_value=0, max_value=400_000),
                          st.sampled_from(["A", "B", None])), min_size=1, max_size=60,
                unique_by=lambda r: (r[0], r[1]))
