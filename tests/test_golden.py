"""Hand-derived results of the small made-up warehouse in ``golden.py``."""

import datetime as dt

import pytest

from golden import CPI, PROJECTS, UNEMPLOYMENT, golden_tables
from macrolens.operators import quality
from macrolens.plans.context import Models
from macrolens.sources.raw import PROJECT_FIELDS

D = dt.datetime


@pytest.fixture(scope="module")
def m(spark):
    return Models(spark, "", tables=golden_tables(spark))


def by(rows, *keys):
    return sorted((tuple(r[k] for k in keys) for r in rows), key=str)


def test_mapping_and_dimension(m):
    assert m.mapping.count() == 26
    dim = {r["country_code"]: r for r in m.dim.collect()}
    assert dim["ARG"]["country_key"] == "10c7e31bf64ba3add5cd9c21c9a964cc"
    assert len(dim) == 26


def test_staged_projects(m):
    rows = {r["project_id"]: r for r in m.stg_projects.collect()}
    assert sorted(rows) == sorted(f"OP-{i}" for i in [1, 2, 3, 4, 6, 7, 9, 10])
    op1 = rows["OP-1"]
    assert (op1["country_code"], op1["country_name"], op1["approval_year"]) == ("ARG", "Argentina", "2020")
    assert op1["approval_date"] == D(2020, 3, 5)
    assert op1["total_cost_usd"] == 1000.5
    assert op1["amount_approved_usd"] is None and op1["local_counterpart_usd"] == 100.5
    assert op1["loaded_at"] == D(2024, 3, 1)
    assert (rows["OP-2"]["country_code"], rows["OP-2"]["country_name"]) == ("ARG", "Argentina")
    assert rows["OP-2"]["approval_year"] == "2020" and rows["OP-2"]["approval_date"] is None
    assert rows["OP-3"]["approval_year"] == "2020 12:00:00 AM"
    assert rows["OP-4"]["country_code"] == "CHL" and rows["OP-4"]["total_cost_usd"] == 1.234
    assert (rows["OP-6"]["country_code"], rows["OP-6"]["country_name"]) == ("BRA", "Brazil")
    assert rows["OP-7"]["country_code"] == "RG"
    assert rows["OP-9"]["country_name"] == "Perú"
    assert rows["OP-10"]["approval_year"] is None


def test_staged_cpi(m):
    got = by(m.stg_cpi.collect(), "country_name", "country_code", "year", "record_date", "cpi_value")
    assert got == by([
        {"country_name": "Argentina", "country_code": "ARG", "year": "2019",
         "record_date": D(2019, 12, 31), "cpi_value": 100.0},
        {"country_name": "Argentina", "country_code": "ARG", "year": "2020",
         "record_date": D(2020, 12, 31, 13), "cpi_value": 142.5},
        {"country_name": "Argentina", "country_code": "ARG", "year": "2022",
         "record_date": D(2022, 12, 31), "cpi_value": 285.0},
        {"country_name": "Chile", "country_code": "CHL", "year": "2020", "record_date": None,
         "cpi_value": 0.0},
        {"country_name": "Chile", "country_code": "CHL", "year": "2021", "record_date": None,
         "cpi_value": 104.0},
        {"country_name": " France ", "country_code": "FRA", "year": "2020",
         "record_date": D(2020, 12, 31), "cpi_value": 105.0},
    ], "country_name", "country_code", "year", "record_date", "cpi_value")


def test_staged_unemployment(m):
    got = by(m.stg_unemployment.collect(), "country_name", "country_code", "year", "record_date",
             "unemployment_rate")
    assert got == by([
        {"country_name": "Argentina", "country_code": "ARG", "year": "2020",
         "record_date": D(2020, 12, 31, 1), "unemployment_rate": 11.5},
        {"country_name": "Chile", "country_code": "CHL", "year": "2021",
         "record_date": D(2021, 3, 31), "unemployment_rate": 10.0},
        {"country_name": "Chile", "country_code": "CHL", "year": "2021",
         "record_date": D(2021, 6, 30), "unemployment_rate": 9.5},
        {"country_name": "Brasil", "country_code": "BRA", "year": "2020", "record_date": None,
         "unemployment_rate": 13.5},
        {"country_name": "Namibia", "country_code": "NA", "year": "2020", "record_date": None,
         "unemployment_rate": 20.0},
    ], "country_name", "country_code", "year", "record_date", "unemployment_rate")


def test_fact_keeps_fanout_and_one_sided_rows(m):
    got = by(m.fact.collect(), "country_code", "year", "unemployment_rate", "cpi_value", "loaded_at")
    jan, feb = D(2024, 1, 1), D(2024, 2, 1)
    assert got == sorted([
        ("ARG", "2019", None, 100.0, feb), ("ARG", "2020", 11.5, 142.5, feb),
        ("ARG", "2022", None, 285.0, feb), ("BRA", "2020", 13.5, None, jan),
        ("CHL", "2020", None, 0.0, feb), ("CHL", "2021", 10.0, 104.0, feb),
        ("CHL", "2021", 9.5, 104.0, feb), ("FRA", "2020", None, 105.0, feb),
        ("NA", "2020", 20.0, None, jan)], key=str)


def test_inflation_mart_order_and_values(m):
    rows = [tuple(r) for r in m.inflation("2030-06-30").collect()]
    assert rows == [
        ("Argentina", "ARG", "2022", 285.0, 142.5, 100.0),
        ("Argentina", "ARG", "2020", 142.5, 100.0, 42.5),
        ("Chile", "CHL", "2021", 104.0, 0.0, None),
        ("Chile", "CHL", "2020", 0.0, None, None),
        (" France ", "FRA", "2020", 105.0, None, None),
    ]


def test_risk_mart(m):
    got = by(m.risk.collect(), "country_code", "year", "unemployment_rate", "cpi_value",
             "total_projects_bid", "total_investment_bid", "avg_project_cost_bid",
             "active_projects", "simple_risk_index")
    want = sorted([
        ("ARG", "2019", None, 100.0, None, None, None, None, 0.6),
        ("ARG", "2020", 11.5, 142.5, 2, 3000.5, 1500.25, 1, 5.455),
        ("ARG", "2022", None, 285.0, None, None, None, None, 1.71),
        ("BRA", "2020", 13.5, None, 1, 700.0, 700.0, 0, 5.4),
        ("CHL", "2020", None, 0.0, None, None, None, None, 0.0),
        ("CHL", "2021", 10.0, 104.0, 1, 1.234, 1.234, 0, 4.624),
        ("CHL", "2021", 9.5, 104.0, 1, 1.234, 1.234, 0, 4.424)], key=str)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:8] == w[:8]
        assert g[8] == pytest.approx(w[8], abs=1e-9)


def test_audit_passes_and_gate_raises_on_failures(spark):
    tables = golden_tables(spark)
    report = quality.audit_sources(tables)
    assert all(r["passed"] for r in report.collect())
    dup = list(PROJECTS) + [PROJECTS[0], PROJECTS[0]]
    nulls = list(PROJECTS) + [(None,) + PROJECTS[1][1:]] * 2
    rows = {r["rule"] + r["column_name"]: r["failures"] for r in
            quality.audit_sources(golden_tables(spark, projects=dup)).collect()}
    assert rows["uniqueoper_num"] == 1
    rows = {r["rule"] + r["column_name"]: r["failures"] for r in
            quality.audit_sources(golden_tables(spark, projects=nulls)).collect()}
    assert rows["not_nulloper_num"] == 2 and rows["uniqueoper_num"] == 0
    with pytest.raises(quality.DataQualityError, match="oper_num not_null"):
        quality.quality_gate(quality.audit_sources(golden_tables(spark, projects=nulls)))


def test_strict_dates_fail_and_relaxed_dates_are_null(spark):
    bad_cpi = CPI[:1] + [("Argentina", "ARG", "2020", "12/31/2020", "1", CPI[0][5])]
    m = Models(spark, "", tables=golden_tables(spark, cpi=bad_cpi))
    with pytest.raises(Exception, match="date does not match"):
        m.stg_cpi.collect()
    relaxed = Models(spark, "", strict=False, tables=golden_tables(spark, cpi=bad_cpi))
    dates = {r["year"]: r["record_date"] for r in relaxed.stg_cpi.collect()}
    assert dates["2020"] is None
    bad_u = [("Chile", "CHL", "2020", "1/1/2020 12:00:00 AM", "5", UNEMPLOYMENT[0][5])]
    with pytest.raises(Exception, match="date does not match"):
        Models(spark, "", tables=golden_tables(spark, unemployment=bad_u)).stg_unemployment.collect()
    ok_u = [("Chile", "CHL", "2020", "1/15/2020 12:00:00 AM", "5", UNEMPLOYMENT[0][5])]
    rows = Models(spark, "", tables=golden_tables(spark, unemployment=ok_u)).stg_unemployment.collect()
    assert rows[0]["record_date"] == D(2020, 1, 15, 12)


def test_unicode_padded_code_still_maps(spark):
    cpi = [("Argentina", " ARG ", "2019", "2019-12-31", "100", CPI[0][5])]
    rows = Models(spark, "", tables=golden_tables(spark, cpi=cpi)).stg_cpi.collect()
    assert rows[0]["country_code"] == "ARG"


def test_empty_sources(spark):
    m = Models(spark, "", tables=golden_tables(spark, projects=[], cpi=[], unemployment=[]))
    assert m.dim.count() == 26 and m.mapping.count() == 26
    assert m.fact.count() == 0 and m.risk.count() == 0 and m.inflation().count() == 0
    assert all(r["passed"] for r in quality.audit_sources(
        {t: m.raw(t) for t in ["proyectos_bid", "cpi_indice", "desempleo"]}).collect())


def test_header_row_fails_uniqueness(spark):
    projects = list(PROJECTS) + [tuple(PROJECT_FIELDS) + (PROJECTS[0][-1],)]
    rows = {r["rule"] + r["column_name"]: r["failures"] for r in
            quality.audit_sources(golden_tables(spark, projects=projects)).collect()}
    assert rows["uniqueoper_num"] == 1


def test_single_rules_and_projection(spark):
    from macrolens.operators.filters import project_rename_cast
    from macrolens.sources.raw import scan_table
    tables = golden_tables(spark)
    nulls = quality.check_not_null(tables["cpi_indice"],
                                   quality.Rule("cpi_indice", "country_name", "not_null"))
    assert nulls.first()["failures"] == 0
    typed = project_rename_cast(tables["cpi_indice"], [("value", "raw_value", None),
                                                      ("period", "year", "int")])
    assert typed.columns == ["raw_value", "year"]
    tables["cpi_indice"].createOrReplaceTempView("cpi_raw_for_test")
    assert scan_table(spark, "cpi_raw_for_test").count() == len(CPI)
