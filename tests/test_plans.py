"""Physical plans: equi-joins for the lookups, no Python, early top-k limits."""

import re

from macrolens.plans import models, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_are_broadcast_equi_joins(spark, sf001):
    for job in [models.stg_cpi, models.stg_unemployment, models.stg_bid_projects,
                models.mart_country_financial_risk]:
        text = plan_text(job(spark, sf001))
        assert "BroadcastHashJoin" in text
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_topk_is_limited_before_the_shuffle(spark, sf001):
    text = plan_text(reports.top_projects_by_cost(spark, sf001))
    assert "WindowGroupLimit" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    df = reports.approval_month_seasonality(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "sector_nm" not in text and "oper_nm" not in text


def test_inflation_windows_split_countries_by_year(spark, sf001):
    df = models.mart_annual_inflation(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # The row-level window is partitioned by country and year; only the
    # per-year summary is windowed by country alone.
    row_level = [line for line in text.splitlines() if "AS _prev_in" in line]
    assert row_level and all(re.search(r"windowspecdefinition\(country_code#\d+, year#\d+, ", line)
                             for line in row_level)


def test_lookup_beyond_the_bound_is_not_broadcast(spark):
    from pyspark.sql import functions as F

    from macrolens.operators.joins import broadcast_if_small
    big = spark.range(100).withColumn("k", F.col("id") % 10)
    small = spark.range(10).withColumnRenamed("id", "k")
    joined = big.join(broadcast_if_small(small, max_rows=5), "k")
    hints = joined._jdf.queryExecution().analyzed().toString()
    assert "broadcast" not in hints.lower()
    joined = big.join(broadcast_if_small(small, max_rows=50), "k")
    assert "broadcast" in joined._jdf.queryExecution().analyzed().toString().lower()
