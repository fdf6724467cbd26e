"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from macrolens.operators import staging
from macrolens.plans.context import Models

RAW_TABLES = ["proyectos_bid", "cpi_indice", "desempleo", "country_crosswalk",
              "project_documents", "indicator_csv"]


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each raw table of ``source_dir`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def add_models(con: duckdb.DuckDBPyConnection, spark, source_dir: str) -> duckdb.DuckDBPyConnection:
    """Give the statements of reports the models they read."""
    m = Models(spark, source_dir)
    period = {"carry": ["period"]}
    tables = {
        "mapping": m.mapping, "stg_bid_projects": m.stg_projects, "stg_cpi": m.stg_cpi,
        "stg_unemployment": m.stg_unemployment, "dim_countries": m.dim,
        "fact_financial_indicators": m.fact, "project_rollup": m.rollup,
        "mart_country_financial_risk": m.risk, "mart_annual_inflation": m.inflation(),
        "inflation_all": m.inflation(years=10_000),
        "stg_cpi_p": staging.stage_cpi(m.raw("cpi_indice"), m.mapping, **period),
        "stg_unemployment_p": staging.stage_unemployment(m.raw("desempleo"), m.mapping, **period)}
    for name, df in tables.items():
        con.register(f"{name}_rows", df.toArrow())
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_rows")
    for name, table, value in (("f_u", "stg_unemployment", "unemployment_rate"),
                               ("f_c", "stg_cpi", "cpi_value")):
        con.execute(f"CREATE VIEW {name} AS SELECT upper(trim(country_code)) AS cc, "
                    f"upper(trim(year)) AS yr, {value} FROM {table} WHERE country_code IS NOT NULL")
    return con


def _plain(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float) and v == 0:
        return 0.0
    return v


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def compare(spark_rows, duck_rows, rel: float = 1e-9):
    """Multiset equality with float tolerance.  Returns a list of problems."""
    a = sorted((tuple(_plain(v) for v in r) for r in spark_rows), key=lambda r: [str(x) for x in r])
    b = sorted((tuple(_plain(v) for v in r) for r in duck_rows), key=lambda r: [str(x) for x in r])
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} vs sql {len(b)}"]
    # Sort on the exact (non-float) columns first, then floats, so rows that
    # differ only by rounding pair up.
    def key(r):
        return ([str(x) for x in r if not isinstance(x, float)],
                [x for x in r if isinstance(x, float)])
    a, b = sorted(a, key=key), sorted(b, key=key)
    problems = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"spark {x} != sql {y}")
            if len(problems) >= 5:
                break
    return problems
