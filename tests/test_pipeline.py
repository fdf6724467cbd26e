"""The end-to-end job: the gate stops bad runs, releases are whole and repeatable."""

import os

import pytest

from golden import PROJECTS, golden_tables
from macrolens.operators import quality
from macrolens.plans import pipeline
from macrolens.sources import sinks


def _counts(models):
    return {name: df.count() for name, df in models.items()}


def test_build_publishes_every_model_and_rerun_is_repeatable(spark, scratch):
    tables = golden_tables(spark)
    first = pipeline.build_models(spark, tables, scratch, as_of="2030-06-30")
    release_1 = sinks.current_release(spark, scratch)
    counts = _counts(first)
    assert counts == {"stg_country_mapping": 26, "stg_bid_projects": 8, "stg_cpi": 6,
                      "stg_unemployment": 5, "dim_countries": 26,
                      "fact_financial_indicators": 9, "mart_annual_inflation": 5,
                      "mart_country_financial_risk": 7}
    assert spark.table("stg_bid_projects").count() == 8
    second = pipeline.build_models(spark, tables, scratch, as_of="2030-06-30")
    assert sinks.current_release(spark, scratch) != release_1
    for name in ["stg_cpi", "fact_financial_indicators", "mart_country_financial_risk"]:
        a = sorted(map(tuple, first[name].collect()), key=str)
        b = sorted(map(tuple, sinks.read_published(spark, scratch, name).collect()), key=str)
        assert a == b == sorted(map(tuple, second[name].collect()), key=str)


def test_failed_gate_writes_nothing(spark, scratch):
    bad = golden_tables(spark, projects=list(PROJECTS) + [(None,) + PROJECTS[1][1:]])
    with pytest.raises(quality.DataQualityError):
        pipeline.build_models(spark, bad, scratch)
    assert not os.path.exists(scratch)
    assert sinks.current_release(spark, scratch) is None


def test_stopped_run_leaves_previous_release_current(spark, scratch):
    tables = golden_tables(spark)
    pipeline.build_models(spark, tables, scratch)
    release = sinks.current_release(spark, scratch)
    strict_fail = golden_tables(spark, cpi=[("Argentina", "ARG", "2020", "12/31/2020", "1", None)])
    with pytest.raises(Exception):
        pipeline.build_models(spark, strict_fail, scratch)
    assert sinks.current_release(spark, scratch) == release


def test_full_job_on_the_change_log_and_exports(spark, sf001, scratch):
    report = pipeline.run_full_job(spark, sf001, out_root=scratch).collect()
    audited = [r for r in report if r["stage"] == "audit"]
    models = [r for r in report if r["stage"] == "model"]
    assert len(audited) == 5
    assert len(models) == (8 if all(r["passed"] for r in audited) else 0)
