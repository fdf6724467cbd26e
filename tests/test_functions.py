"""Column rules on odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from macrolens.functions import dates, metrics, text


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,want", [
    (" ar ", "AR"), (" arg　", "ARG"), ("\tAR", "\tAR"), ("", ""), (None, None),
    (" ch ", "CH")])
def test_normalize_key(spark, value, want):
    assert one(spark, text.normalize_key, value) == want


@pytest.mark.parametrize("value,want", [
    ("1.5", 1.5), (" 2 ", 2.0), ("-3e2", -300.0), (".5", 0.5), ("7.", 7.0), ("1,5", None),
    ("NaN", None), ("Infinity", None), ("1d", None), ("0x10", None), ("", None), ("NA", None),
    ("1_000", None), (None, None)])
def test_parse_double(spark, value, want):
    assert one(spark, text.parse_double, value) == want


@pytest.mark.parametrize("value,want", [
    ("1,234", 1.234), ("1,234.56", None), ("100,5", 100.5), ("..", None), ("-", None)])
def test_parse_decimal_comma(spark, value, want):
    assert one(spark, text.parse_decimal_comma, value) == want


def test_parse_decimal_spaced(spark):
    assert one(spark, text.parse_decimal_spaced, " 9, 5") == 9.5
    assert one(spark, text.parse_decimal_spaced, "n.d.") is None


@pytest.mark.parametrize("value,want", [
    ("2020-03-05", dt.datetime(2020, 3, 5)), ("2020-03-05 10:11:12", dt.datetime(2020, 3, 5, 10, 11, 12)),
    ("2020", None), ("2020-03", None), ("2020-02-30", None), ("03/05/2020", None),
    ("2020-03-05T10:11:12", None), ("sin fecha", None), ("", None), (None, None)])
def test_parse_timestamp_safe(spark, value, want):
    assert one(spark, dates.parse_timestamp_safe, value) == want


def test_parse_timestamp_12h_and_24h(spark):
    assert one(spark, dates.parse_timestamp_12h, "12/31/2020 01:00:00 PM") == dt.datetime(2020, 12, 31, 13)
    assert one(spark, dates.parse_timestamp_12h, "12/31/2020 12:00:00 AM") == dt.datetime(2020, 12, 31)
    assert one(spark, dates.parse_timestamp_24h, "12/31/2020 12:00:00 AM") == dt.datetime(2020, 12, 31, 12)
    assert one(spark, dates.parse_timestamp_24h, "unknown") is None
    assert one(spark, lambda c: dates.parse_timestamp_12h(c, strict=False), "12/31/2020") is None
    with pytest.raises(Exception):
        one(spark, dates.parse_timestamp_12h, "unknown")


@pytest.mark.parametrize("period,date,digits,first", [
    ("2020", None, "2020", "2020"), ("2021-Q1", "2021-03-31", "20211", "2021"),
    ("FY2019", None, "2019", "2019"), ("2019M07", None, "201907", "2019"),
    ("anual", None, "", ""), ("FY2021", "12/31/2021 12:00:00 AM", "2021 12:00:00 AM",
                              "2021 12:00:00 AM")])
def test_year_rules(spark, period, date, digits, first):
    df = spark.createDataFrame([(period, date)], "p string, d string")
    row = df.select(dates.year_from_period_digits("p", "d").alias("a"),
                    dates.year_from_period_first("p", "d").alias("b")).first()
    assert (row["a"], row["b"]) == (digits, first)


def test_year_from_approval(spark):
    df = spark.createDataFrame([("07/04/2020",), ("2019-05-01",), ("7/4/2020 12:00:00 AM",),
                                ("sin fecha",)], "d string")
    got = [r[0] for r in df.select(dates.year_from_approval("d", dates.parse_timestamp_safe("d"))).collect()]
    assert got == ["2020", "2019", "2020 12:00:00 AM", None]


def test_metrics(spark):
    df = spark.createDataFrame([(101.005, 100.0), (1.0, 0.0), (5.0, None), (50.0, 100.0)],
                               "c double, p double")
    got = [r[0] for r in df.select(metrics.percent_change("c", "p")).collect()]
    assert got == [1.0, None, None, -50.0]
    df = spark.createDataFrame([(None, None), (10.0, None), (None, 100.0)], "u double, c double")
    got = [r[0] for r in df.select(metrics.risk_index("u", "c")).collect()]
    assert got == pytest.approx([0.0, 4.0, 0.6])
    assert one(spark, metrics.surrogate_key, "ARG") == "10c7e31bf64ba3add5cd9c21c9a964cc"


def test_scale_conf_targets_partition_size():
    from macrolens.session import scale_conf
    conf = scale_conf(100 * 1024 ** 4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert int(scale_conf(10 * 1024 ** 2, 8)["spark.sql.shuffle.partitions"]) == 16
