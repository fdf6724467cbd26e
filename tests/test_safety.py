"""Published state survives faults; long fields, clock changes and hot keys do no harm.

All rows are made up for the tests.
"""

import glob
import os

import pytest

from macrolens.functions.dates import parse_timestamp_12h
from macrolens.operators import projects
from macrolens.sources import sinks


def test_broken_pointer_is_an_error_and_not_a_first_run(spark, scratch):
    assert sinks.current_release(spark, scratch) is None
    for release in ("b", "a"):
        sinks.publish_release(spark, scratch, release)
        assert sinks.current_release(spark, scratch) == release
    part = sorted(glob.glob(os.path.join(scratch.removeprefix("file:"), sinks.POINTER, "part-*")))[0]
    with open(part, "w") as broken:
        broken.write("{not a pointer")
    os.remove(os.path.join(os.path.dirname(part), f".{os.path.basename(part)}.crc"))
    with pytest.raises(Exception):
        sinks.current_release(spark, scratch)


def test_dates_do_not_follow_the_session_clock(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("3/10/2019 2:30:00 AM",), ("1/2/bad",), (None,)], "d string")
        read = [str(r[0]) for r in df.select(parse_timestamp_12h("d", strict=False)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert read == ["2019-03-10 02:30:00", "None", "None"]


def test_reports_do_not_pair_the_rows_of_a_hot_country_year(spark):
    rows = spark.range(10_000)
    u = rows.selectExpr("'AAA' as country_code", "'2020' as year", "id / 1000.0D as unemployment_rate")
    c = rows.selectExpr("'AAA' as country_code", "'2020' as year", "id * 1.0D as cpi_value")
    c = c.union(spark.createDataFrame([("BBB", "2021", 5.0)], c.schema))
    dim = spark.createDataFrame([("AAA",), ("BBB",)], "country_code string")
    keys = projects.mapped_keys(projects.indicator_keys(u, c), dim)
    ranked = {r.country_code: r for r in projects.risk_ranking_by_year(keys).collect()}
    assert ranked["AAA"].rows == 100_000_000 and ranked["BBB"].rows == 1
    assert ranked["AAA"].risk == pytest.approx(9.999 * 0.4 + 99.99 * 0.6)
