"""Quality reports on odd made-up values against plain Python rules."""

import datetime as dt
import re

from macrolens.operators import quality
from macrolens.sources.raw import PROJECT_FIELDS, RAW_SCHEMAS

DOUBLE = re.compile(r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?")

# Made-up raw values, most of them deliberately malformed.
AMOUNTS = ["1", " 2.5 ", "-3e2", ".5", "7.", "1,5", "1,234.56", "NA", "N/D", "", "NaN",
           "Infinity", "0x10", "1d", " 1", None]
DATES = ["2020-03-05", "2020-03-05 10:11:12", "2020-02-30", "2020-13-01", "2020-03-05 25:00:00",
         "03/05/2020", "7/4/2020 12:00:00 AM", "sin fecha", "", "2020", "2020-03-05T10:11:12", None]


def is_double(v):
    return DOUBLE.fullmatch(v) is not None


def is_timestamp(v):
    if not TS.fullmatch(v):
        return False
    try:
        dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S" if " " in v else "%Y-%m-%d")
        return True
    except ValueError:
        return False


def test_column_types_match_python_rules(spark):
    n = max(len(AMOUNTS), len(DATES))
    rows = []
    for i in range(n):
        row = dict.fromkeys(PROJECT_FIELDS)
        row["oper_num"] = f"P{i}"
        row["totl_cost_orig"] = AMOUNTS[i % len(AMOUNTS)]
        row["apprvl_dt"] = DATES[i % len(DATES)]
        rows.append(tuple(row[f] for f in PROJECT_FIELDS) + (dt.datetime(2026, 3, 2),))
    projects = spark.createDataFrame(rows, RAW_SCHEMAS["proyectos_bid"])
    empty = {t: spark.createDataFrame([], RAW_SCHEMAS[t]) for t in ["cpi_indice", "desempleo"]}
    report = {(r["table_name"], r["column_name"]): (r["non_null"], r["failures"]) for r in
              quality.check_column_types({"proyectos_bid": projects, **empty}).collect()}
    costs = [r[PROJECT_FIELDS.index("totl_cost_orig")] for r in rows]
    dates = [r[PROJECT_FIELDS.index("apprvl_dt")] for r in rows]
    assert report[("proyectos_bid", "totl_cost_orig")] == (
        sum(v is not None for v in costs), sum(v is not None and not is_double(v) for v in costs))
    assert report[("proyectos_bid", "apprvl_dt")] == (
        sum(v is not None for v in dates), sum(v is not None and not is_timestamp(v) for v in dates))
    assert report[("cpi_indice", "value")] == (0, 0)


def test_freshness_floors_hours(spark):
    base = dt.datetime(2026, 3, 19, 22, 30)
    rows = [("x",) * 5 + (base,), ("x",) * 5 + (base - dt.timedelta(days=7),)]
    cpi = spark.createDataFrame(rows, RAW_SCHEMAS["cpi_indice"])
    late = spark.createDataFrame([("x",) * 5 + (dt.datetime(2026, 3, 20, 0, 30),)],
                                 RAW_SCHEMAS["desempleo"])
    got = {(r["table_name"], str(r["sync_day"])): (r["rows"], r["hours_since_last"]) for r in
           quality.source_freshness({"cpi_indice": cpi, "desempleo": late},
                                    "2026-03-20 00:00:00").collect()}
    assert got[("cpi_indice", "2026-03-19")] == (1, 1)
    assert got[("cpi_indice", "2026-03-12")] == (1, 1)
    assert got[("desempleo", "2026-03-20")] == (1, -1)
