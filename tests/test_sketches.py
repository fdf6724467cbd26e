"""Approximate reports stay within their stated error of the exact answer."""

import math
from collections import defaultdict

from macrolens.plans import models, reports


def test_cost_quantiles_rank_error(spark, sf001):
    costs = defaultdict(list)
    for r in models.stg_bid_projects(spark, sf001).select("country_code", "total_cost_usd").collect():
        costs[r[0]].append(r[1])
    for r in reports.approx_cost_quantiles(spark, sf001).collect():
        values = sorted(costs[r["country_code"]])
        n = len(values)
        assert r["n"] == n
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            below = sum(v < got for v in values)
            upto = sum(v <= got for v in values)
            assert upto > below  # an actual value of the country
            target, slack = q * n, 0.01 * n
            assert below - slack <= target <= upto + slack


def test_distinct_names_within_five_percent(spark, sf001):
    names = defaultdict(set)
    rows = defaultdict(int)
    for r in models.stg_bid_projects(spark, sf001).select("country_code", "project_name").collect():
        if r[1] is not None:
            names[r[0]].add(r[1])
            rows[r[0]] += 1
    for r in reports.approx_distinct_project_names(spark, sf001).collect():
        exact = len(names[r["country_code"]])
        assert r["rows"] == rows[r["country_code"]]
        assert abs(r["distinct_names_est"] - exact) <= math.ceil(0.05 * exact)
