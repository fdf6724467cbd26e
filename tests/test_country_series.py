"""Reports on country series and repaired lines, against plain loops."""

import datetime as dt
import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from macrolens.operators import country_series
from macrolens.plans import landing, reports
from macrolens.plans.context import Models


@pytest.fixture(scope="module")
def panel(spark, sf001):
    rows = defaultdict(dict)
    for r in reports.country_year_panel(spark, sf001).collect():
        if r["year"].isdigit():
            rows[r["country_code"]][int(r["year"])] = r
    return rows


def same(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_gaps_are_filled_between_known_years(spark, sf001, panel):
    found = {(r["country_code"], r["year"]): r
             for r in reports.country_risk_without_gaps(spark, sf001).collect()}
    assert set(found) == {(c, y) for c, ys in panel.items() for y in range(min(ys), max(ys) + 1)}
    estimated = 0
    for (country, year), row in found.items():
        for name in ("unemployment_rate", "cpi_value"):
            known = {y: r[name] for y, r in panel[country].items() if r[name] is not None}
            value = known.get(year)
            before, after = [y for y in known if y < year], [y for y in known if y > year]
            if value is None and before and after:
                a, b = max(before), min(after)
                t = (year - a) / (b - a)
                if name == "unemployment_rate":
                    value = known[a] + (known[b] - known[a]) * t
                elif min(known[a], known[b]) > 0:
                    value = known[a] * (known[b] / known[a]) ** t
            assert same(row[name], value)
            flag = row[f"{name.split('_')[0]}_estimated"]
            assert flag == (value is not None and year not in known)
            estimated += flag
        u, c = row["unemployment_rate"], row["cpi_value"]
        assert same(row["simple_risk_index"], None if None in (u, c) else u * 0.4 + c / 100 * 0.6)
    assert estimated


def test_volatility_looks_back_over_calendar_years(spark, sf001, panel):
    total = defaultdict(float)
    for rows in panel.values():
        for year, r in rows.items():
            total[year] += r["total_investment_bid"] or 0
    found = reports.investment_against_volatility(spark, sf001).collect()
    assert len(found) == sum(r["total_investment_bid"] is not None for ys in panel.values() for r in ys.values())
    for row in found:
        rows = panel[row["country_code"]]
        assert same(row["investment_share"], row["total_investment_bid"] / total[row["year"]])
        for name, value in (("inflation_volatility", "inflation_pct"),
                            ("unemployment_volatility", "unemployment_rate")):
            seen = [r[value] for y, r in rows.items() if row["year"] - 10 <= y <= row["year"]
                    and r[value] is not None]
            assert same(row[name], statistics.stdev(seen) if len(seen) > 2 else None)


def test_waiting_cost_counts_every_day_once(spark, sf001, panel):
    runs = {}
    for country, rows in panel.items():
        for year in sorted(rows):
            if (rows[year]["inflation_pct"] or 0) >= 10:
                start = runs.get((country, year - 1), year)
                runs[country, year] = start
    expected = defaultdict(lambda: [0, 0.0, 0.0])
    for p in Models(spark, sf001).stg_projects.where(
            "approval_date is not null and signature_date is not null").collect():
        day, end = p["approval_date"].date(), p["signature_date"].date()
        met = set()
        while day < end:
            start = runs.get((p["country_code"], day.year))
            if start is not None:
                row = expected[p["country_code"], start]
                if start not in met:
                    met.add(start)
                    row[0] += 1
                    row[1] += p["total_cost_usd"]
                row[2] += p["total_cost_usd"]
            day += dt.timedelta(days=1)
    found = reports.cost_waiting_in_high_inflation(spark, sf001).collect()
    assert {(r["country_code"], r["run_start"]) for r in found} == set(expected) and expected
    for r in found:
        want = expected[r["country_code"], r["run_start"]]
        assert r["projects"] == want[0]
        assert math.isclose(r["cost_usd"], want[1]) and math.isclose(r["cost_days"], want[2])
        assert runs[r["country_code"], r["run_end"]] == r["run_start"]


def test_stretches_have_the_least_total_cost():
    rng = np.random.default_rng(4)

    def cost(x, y):
        return ((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum() + 0.25

    def least(x, y):
        if not len(x):
            return 0
        return min((least(x[:k], y[:k]) + cost(x[k:], y[k:]) for k in range(len(x) - 2)), default=math.inf)

    for n in (0, 2, 3, 5, 6, 10, 12):
        x = np.cumsum(rng.integers(1, 3, n)).astype(float)
        y = 0.05 * x + np.where(np.arange(n) > n / 2, -2, 0) + rng.normal(0, 0.1, n)
        found = country_series.best_stretches(x, y)
        assert bool(found) == (n >= 3)
        if found:
            assert [s[0] for s in found[1:]] == [s[1] for s in found[:-1]]
            assert math.isclose(sum(cost(x[a:b], y[a:b]) for a, b, *_ in found), least(x, y), rel_tol=1e-9)


def test_a_rebased_index_is_a_break(spark):
    # Made-up series that grows 5 % a year and is rebased to a hundredth in 2010.
    rows = [("AAA", str(y), 100 * 1.05 ** (y - 2000) / (100 if y >= 2010 else 1)) for y in range(2000, 2020)]
    rows += [("BBB", "2000", 1.0), ("BBB", "2001", 0.0), (None, "2000", 5.0), ("BBB", "x", 3.0)]
    found = country_series.series_breaks(
        spark.createDataFrame(rows, "country_code string, year string, cpi_value double")).collect()
    first, second = sorted(found, key=lambda r: r["start_year"])
    assert (first["end_year"], first["step_pct"], second["start_year"], second["points"]) == (2009, None, 2010, 10)
    assert first["growth_pct"] == pytest.approx(5) and second["step_pct"] == pytest.approx(-99)


def test_every_quarantined_line_is_repaired_or_kept(spark, sf001):
    assert (landing.repair_indicator_lines(spark, sf001).count()
            == landing.indicator_line_quarantine(spark, sf001).count())
