"""Jobs that follow the feeds over time, on made-up rows with known results."""

import datetime as dt
import math

import numpy as np
import pytest

from golden import golden_tables
from macrolens.operators import indicator_values, trends
from macrolens.plans import pipeline, syncs
from macrolens.plans.context import Models
from macrolens.sources import sinks
from macrolens.sources.raw import PROJECT_FIELDS, RAW_SCHEMAS

D = dt.datetime
SYNCS = [D(2026, 3, 2), D(2026, 3, 9), D(2026, 3, 16)]


def write(spark, folder, **tables):
    """A source folder of the made-up warehouse with some tables replaced."""
    frames = golden_tables(spark) | {
        name: spark.createDataFrame(rows, RAW_SCHEMAS[name]) for name, rows in tables.items()}
    for name, df in frames.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


# --- current indicator values -------------------------------------------------

CPI_SYNCS = [
    ("Chile", "CHL", "2020", None, "10", SYNCS[0]),
    ("Chile", " ch ", " 2020", None, "12", SYNCS[1]),
    ("Chile", "CHL", "2020-q3", "12/31/2020", "5", SYNCS[1]),
    ("Chile", "CHL", "2020-Q3", "12/31/2020", "7", SYNCS[1]),
    ("Chile", "CHL", "2021", None, "9", SYNCS[2]),
]


def test_latest_load_wins_and_ties_take_the_greatest_value(spark, scratch):
    folder = write(spark, scratch, cpi_indice=CPI_SYNCS, desempleo=[])
    # " 2020" is no plain year: every digit of it is, so it stages as 2020 too.
    assert rows_of(syncs.upsert_indicators(spark, folder)) == [
        ("cpi", "CHL", "2020", "2020", 12.0, SYNCS[1], SYNCS[0]),
        ("cpi", "CHL", "2020-Q3", "2020", 7.0, SYNCS[1], SYNCS[1]),
        ("cpi", "CHL", "2021", "2021", 9.0, SYNCS[2], SYNCS[2])]


def test_syncs_merge_in_any_order_and_replay_changes_nothing(spark, scratch):
    whole = rows_of(syncs.upsert_indicators(
        spark, write(spark, f"{scratch}/all", cpi_indice=CPI_SYNCS, desempleo=[])))
    parts = {when: write(spark, f"{scratch}/{k}", desempleo=[],
                         cpi_indice=[r for r in CPI_SYNCS if r[-1] == when])
             for k, when in enumerate(SYNCS)}
    for when in [SYNCS[2], SYNCS[0], SYNCS[1], SYNCS[0]]:
        merged = syncs.upsert_indicators(spark, parts[when], f"{scratch}/state")
    assert rows_of(merged) == whole
    assert rows_of(sinks.read_published(spark, f"{scratch}/state", "indicator_values")) == whole


# --- exports against landed tables ----------------------------------------------

def test_export_comparison_covers_every_status(spark):
    schema = "feed string, country_code string, period string, value double"
    side = lambda *rows: spark.createDataFrame([("cpi", *r) for r in rows], schema)
    exported = side(("A", "2020", 1.0), ("A", "2020", 1.0), ("B", "2020", 2.0), ("C", "2020", 3.0))
    landed = side(("A", "2020", 1.0), ("B", "2020", 2.0), ("B", "2020", 2.5), ("D", "2020", 4.0))
    assert rows_of(indicator_values.compare_with_exports(exported, landed)) == [
        ("cpi", "A", "2020", 2, 1, 1, 0, 0, "equal"),
        ("cpi", "B", "2020", 1, 2, 1, 0, 1, "differs"),
        ("cpi", "C", "2020", 1, 0, 0, 1, 0, "not_landed"),
        ("cpi", "D", "2020", 0, 1, 0, 0, 1, "not_exported")]


def test_exports_are_read_like_the_tables(spark, scratch):
    lines = [("cpi_indice/a.csv", 1, "country_name,iso,period,date,value"),
             ("cpi_indice/a.csv", 2, 'Chile,CHL,2020,,"12,50"\r')]
    folder = write(spark, scratch, indicator_csv=lines, desempleo=[],
                   cpi_indice=[("Chile", "CH", "2020", None, "12.5", SYNCS[0])])
    assert rows_of(syncs.reconcile_indicator_exports(spark, folder)) == [
        ("cpi_indice", "CHL", "2020", 1, 1, 1, 0, 0, "equal")]


# --- codes recovered by name -----------------------------------------------------

def test_only_rows_without_a_known_code_are_recovered(spark, scratch):
    def project(oper_num, code, name, cost="5"):
        row = dict.fromkeys(PROJECT_FIELDS) | {"oper_num": oper_num, "cntry_cd": code, "cntry_nm": name,
                                               "totl_cost_orig": cost, "apprvl_dt": "2020-01-01"}
        return (*row.values(), SYNCS[0])
    folder = write(
        spark, scratch,
        proyectos_bid=[project("P1", "NA", " chile "), project("P1", "NA", " chile "),
                       project("P2", "CH", "Chile"), project("P3", "", "Atlantis"),
                       project("P4", None, "Chile", "n/a"), project("P5", None, None)],
        cpi_indice=[("CHILE", "..", "2020", None, "3", SYNCS[0]),
                    ("Chile", "CHL", "2020", None, "4", SYNCS[0])],
        desempleo=[("Chile", None, "2020", None, "6,5", SYNCS[0])])
    assert rows_of(syncs.recover_country_codes(spark, folder)) == [
        ("cpi_indice", None, "..", "CHL", "2020", 3.0, SYNCS[0]),
        ("desempleo", None, None, "CHL", "2020", 6.5, SYNCS[0]),
        ("proyectos_bid", "P1", "NA", "CHL", "2020", 5.0, SYNCS[0]),
        ("proyectos_bid", "P1", "NA", "CHL", "2020", 5.0, SYNCS[0])]


# --- the risk mart before and after later syncs ----------------------------------

def test_risk_changes_equal_the_mart_built_twice(spark, scratch):
    cpi = [("Chile", "CHL", y, None, v, s) for y, v, s in [
        ("2019", "90", SYNCS[0]), ("2020", "100", SYNCS[0]), ("2020", "110", SYNCS[1]),
        ("2021", "120", SYNCS[2])]]
    rates = [("Chile", "CHL", "2020", None, "7", SYNCS[0]), ("Chile", "CHL", "2020", None, "8", SYNCS[0]),
             ("Atlantis", "ATL", "2020", None, "8", SYNCS[2])]
    folder = write(spark, scratch, cpi_indice=cpi, desempleo=rates)
    got = {r["year"]: r for r in syncs.risk_mart_sync_changes(spark, folder).collect()}

    def mart(keep):
        tables = golden_tables(spark, cpi=[r for r in cpi if keep(r)],
                               unemployment=[r for r in rates if keep(r)])
        found = {}
        for r in Models(spark, "", tables=tables).risk.collect():
            found.setdefault(r["year"], []).append(r["simple_risk_index"])
        return found

    before, after = mart(lambda r: r[-1] < SYNCS[1]), mart(lambda r: True)
    assert sorted(got) == ["2020", "2021"]  # 2019 was fed by the first sync only
    for year, row in got.items():
        old = before.get(year, [])
        assert (row["rows_before"], row["rows_after"]) == (len(old), len(after[year]))
        assert row["risk_before"] == (max(old) if old else None)
        assert row["risk_after"] == max(after[year])
    assert (got["2020"]["rows_before"], got["2020"]["rows_after"]) == (2, 4)


# --- the portfolio at month ends -------------------------------------------------

VERSIONS = [
    ("a", D(2025, 1, 10), D(2025, 3, 1), "insert", "open", "10,5"),
    ("a", D(2025, 3, 1), D(2025, 3, 20), "update", "open", "bad"),
    ("a", D(2025, 3, 20), None, "update", "closed", "7"),
    ("b", D(2025, 2, 28), D(2025, 5, 2), "insert", None, "1e30"),
    ("b", D(2025, 5, 2), None, "delete", None, None),
    ("c", D(2025, 4, 1), None, "insert", "open", None),
    ("d", D(2025, 1, 31), D(2025, 4, 30), "insert", "open", "0.1"),
    ("d", D(2025, 4, 30), None, "delete", None, None),
]


def test_portfolio_equals_a_count_month_by_month(spark):
    history = spark.createDataFrame(VERSIONS, "doc_id string, valid_from timestamp_ntz, valid_to "
                                    "timestamp_ntz, op string, publc_sts_nm string, totl_cost_orig string")
    costs = {"10,5": 10.5, "7": 7.0, "1e30": 1e30, "0.1": 0.1}
    expected = {}
    for month in range(1, 6):
        end = D(2025, month + 1, 1)
        for _, start, until, op, status, cost in VERSIONS:
            if start < end and (until is None or until >= end) and op != "delete":
                documents, total = expected.get((dt.date(2025, month, 1), status), (0, None))
                if cost in costs:
                    total = (total or 0) + costs[cost]
                expected[dt.date(2025, month, 1), status] = documents + 1, total
    got = {(r[0], r[1]): (r[2], r[3]) for r in trends.portfolio_status_by_month(history).collect()}
    assert got == {k: (n, pytest.approx(t)) for k, (n, t) in expected.items()}


def test_portfolio_of_no_documents_is_empty(spark):
    history = spark.createDataFrame([], "doc_id string, valid_from timestamp_ntz, valid_to "
                                    "timestamp_ntz, op string, publc_sts_nm string, totl_cost_orig string")
    assert trends.portfolio_status_by_month(history).count() == 0


# --- investment and later indicators ----------------------------------------------

def test_lagged_fit_equals_numpy(spark):
    rng = np.random.default_rng(5)
    invested = {(c, y): float(rng.integers(1, 10 ** 6)) for c in "AB" for y in range(2000, 2010)}
    invested["A", 2003] = 0.0
    rates = {(c, y): float(rng.normal()) for c in "ABC" for y in range(2000, 2012)}
    rollup = spark.createDataFrame([(c, str(y), v) for (c, y), v in invested.items()]
                                   + [("A", "20x1", 5.0)],
                                   "country_code string, approval_year string, total_investment_bid double")
    panel = spark.createDataFrame(
        [(c, str(y), v, 3.0 if c == "A" and y < 2004 else None) for (c, y), v in rates.items()],
        "country_code string, year string, unemployment_rate double, inflation_pct double")
    got = {(r["indicator"], r["lag_years"]): r
           for r in trends.investment_indicator_lags(rollup, panel).collect()}
    assert len(got) == 12
    for lag in range(6):
        x, y = [], []
        for country in "AB":
            pairs = [(math.log(v), rates[c, year + lag]) for (c, year), v in invested.items()
                     if c == country and v > 0 and (c, year + lag) in rates]
            pairs = np.array(pairs) - np.mean(pairs, axis=0)
            x += list(pairs[:, 0])
            y += list(pairs[:, 1])
        row = got["unemployment", lag]
        assert (row["pairs"], row["countries"]) == (len(x), 2)
        assert row["slope"] == pytest.approx(np.dot(x, y) / np.dot(x, x))
        assert row["r"] == pytest.approx(np.corrcoef(x, y)[0, 1])
    flat = got["inflation", 0]  # the indicator never moves: a slope, but no correlation
    assert (flat["pairs"], flat["slope"], flat["r"]) == (3, pytest.approx(0), None)
    assert tuple(got["inflation", 5])[2:] == (0, 0, None, None)


# --- the whole job ------------------------------------------------------------------

def changes(*payloads):
    return [(f"{k:024x}", "insert", p, SYNCS[0], SYNCS[0]) for k, p in enumerate(payloads)]


GOOD = '{"oper_num": "P1", "cntry_cd": "CH", "totl_cost_orig": 5, "apprvl_dt": "2020-01-01"}'


def test_full_job_publishes_models_and_a_failed_rule_keeps_them(spark, scratch):
    lines = [("cpi_indice/a.csv", 2, "Chile,CHL,2020,,100"), ("cpi_indice/a.csv", 3, "Chile,CHL"),
             ("desempleo/a.csv", 2, "Chile,CHL,2020,,7")]
    root = f"{scratch}/out"
    good = write(spark, f"{scratch}/good", indicator_csv=lines,
                 project_documents=changes(GOOD, '{"oper_num": "P2"}', "{broken"))
    report = pipeline.run_full_job(spark, good, root).collect()
    assert [r["stage"] for r in report] == ["audit"] * 5 + ["model"] * 8
    assert all(r["passed"] for r in report)
    assert {"proyectos_bid.oper_num.unique", "mart_country_financial_risk"} <= {r["name"] for r in report}
    for name in ["quarantine_documents", "quarantine_projects", "quarantine_cpi_indice"]:
        assert sinks.read_published(spark, f"{root}/landing", name).count() == 1
    risk = rows_of(sinks.read_published(spark, f"{root}/models", "mart_country_financial_risk"))
    assert len(risk) == 1

    twice = write(spark, f"{scratch}/twice", indicator_csv=lines, project_documents=changes(GOOD, GOOD))
    failed = pipeline.run_full_job(spark, twice, root).collect()
    assert [(r["name"], r["row_count"]) for r in failed if not r["passed"]] == [
        ("proyectos_bid.oper_num.unique", 1)]
    assert len(failed) == 5
    assert rows_of(sinks.read_published(spark, f"{root}/models", "mart_country_financial_risk")) == risk
