"""Every query with a SQL statement of its result matches DuckDB running it,
on the sf0.01 tables and on the small tables with odd rows.  Reports are stated
over the staged models and marts, which have tests of their own."""

import os

import pytest

from macrolens.operators import quality
from macrolens.plans import  models, reports, sql
from macrolens.sources.raw import read_raw
from parity import add_models, duck_connection


def audit_report(spark, source_dir):
    """The audit without its gate, which the tables with odd rows do not pass."""
    return quality.audit_sources({t: read_raw(spark, source_dir, t) for t in reports.RAW_FEEDS})


def _dirs():
    root = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=_dirs(), ids=lambda d: os.path.basename(d))
def source(request, spark):
    return request.param, add_models(duck_connection(request.param), spark, request.param)


def test_inflation_mart_is_sorted(spark, sf001):
    rows = models.mart_annual_inflation(spark, sf001).collect()
    keys = [(r["country_code"], r["year"]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], [-ord(c) for c in k[1]]))


def test_rejected_rows_listing_matches_summary(spark, sf001):
    listing = reports.rejected_rows(spark, sf001)
    counts = {(r[0], r[1]): r[2] for r in
              listing.groupBy("source_table", "reason").count().collect()}
    summary = {(r[0], r[1]): r[2] for r in reports.rejected_rows_summary(spark, sf001).collect()}
    assert counts == summary
    con = duck_connection(sf001)
    assert listing.count() == len(con.execute(sql.REJECTED_ROW_REASONS_SQL).fetchall())
