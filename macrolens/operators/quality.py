"""Data-contract audits and data-quality reports over the raw feeds."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolens.functions.dates import (
    ISO_TIMESTAMP_PATTERN, parse_timestamp_safe, year_from_period_digits,
    year_from_period_first)
from macrolens.functions.text import (
    DOUBLE_PATTERN, normalize_key, parse_decimal_comma, parse_decimal_spaced,
    trim_spaces)
from macrolens.operators.countries import MATCH_BY, MATCH_CODE, any_code_lookup
from macrolens.operators.joins import broadcast_if_small
from macrolens.operators.staging import (
    CPI_HEADER_NAMES, CPI_JUNK_CODES, PROJECT_JUNK_CODES)


@dataclass(frozen=True)
class Rule:
    """One declared contract rule on a raw column: ``not_null`` or ``unique``."""
    table: str
    column: str
    rule: str


# The five rules the raw tables are audited against before any model builds.
SOURCE_RULES = [
    Rule("proyectos_bid", "oper_num", "unique"),
    Rule("proyectos_bid", "oper_num", "not_null"),
    Rule("proyectos_bid", "cntry_cd", "not_null"),
    Rule("desempleo", "country", "not_null"),
    Rule("cpi_indice", "country_name", "not_null"),
]

AUDIT_COLUMNS = ["table_name", "column_name", "rule", "failures", "passed"]


class DataQualityError(RuntimeError):
    """Raised when a contract rule fails; names the failing rules."""


def _report_row(rule: Rule, failures: Column) -> list[Column]:
    return [F.lit(rule.table).alias("table_name"), F.lit(rule.column).alias("column_name"),
            F.lit(rule.rule).alias("rule"), failures.cast("bigint").alias("failures")]


def check_not_null(df: DataFrame, rule: Rule) -> DataFrame:
    """Rows where the column is NULL (empty strings and 'NULL' text pass)."""
    return df.agg(*_report_row(rule, F.count_if(F.col(rule.column).isNull())))


def check_unique(df: DataFrame, rule: Rule) -> DataFrame:
    """Distinct non-NULL values seen in more than one row: one failure per value.

    Partial aggregation counts values before the shuffle, so a value that
    repeats a million times costs one row per task.
    """
    c = F.col(rule.column)
    repeated = (df.where(c.isNotNull()).groupBy(c).count()
                .where(F.col("count") > 1))
    return repeated.agg(*_report_row(rule, F.count(F.lit(1))))


def audit_sources(tables: dict[str, DataFrame], rules=SOURCE_RULES) -> DataFrame:
    """Run the contract rules on raw tables; one report row per rule.

    ``passed`` is ``failures = 0``.  The report is lazy; :func:`quality_gate`
    is the action that enforces it.  All not-NULL rules of one table share a
    single scan.
    """
    parts = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        by_table.setdefault(r.table, []).append(r)
    for table, table_rules in by_table.items():
        df = tables[table]
        nn = [r for r in table_rules if r.rule == "not_null"]
        if nn:
            counts = df.agg(*[F.count_if(F.col(r.column).isNull()).alias(f"_f{i}")
                              for i, r in enumerate(nn)])
            for i, r in enumerate(nn):
                parts.append(counts.select(*_report_row(r, F.col(f"_f{i}"))))
        for r in table_rules:
            if r.rule == "unique":
                parts.append(check_unique(df, r))
            elif r.rule != "not_null":
                raise ValueError(f"unknown rule {r.rule}")
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0).select(*AUDIT_COLUMNS)


def quality_gate(report: DataFrame) -> list:
    """Collect the (one row per rule) report and raise if any rule failed."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        names = ", ".join(f"{r['table_name']}.{r['column_name']} {r['rule']} "
                          f"({r['failures']} failures)" for r in failed)
        raise DataQualityError(f"data contract failed: {names}")
    return rows


# Raw text columns and the type staging reads them as.
TYPED_COLUMNS = [
    ("proyectos_bid", "orig_apprvd_useq_amnt", "double"),
    ("proyectos_bid", "totl_cost_orig", "double"),
    ("proyectos_bid", "loc_cntrprt", "double"),
    ("proyectos_bid", "apprvl_dt", "timestamp"),
    ("proyectos_bid", "sign_dt", "timestamp"),
    ("cpi_indice", "value", "double"),
    ("cpi_indice", "date", "timestamp"),
    ("desempleo", "value", "double"),
    ("desempleo", "date", "timestamp"),
]


def _is_type(c: Column, expected: str) -> Column:
    if expected == "double":
        return c.rlike(DOUBLE_PATTERN)
    if expected == "timestamp":
        return c.rlike(ISO_TIMESTAMP_PATTERN) & parse_timestamp_safe(c).isNotNull()
    raise ValueError(expected)


def check_column_types(tables: dict[str, DataFrame], columns=TYPED_COLUMNS) -> DataFrame:
    """Type drift: non-NULL raw values, as written, that are not the type
    staging expects.  A comma anywhere fails a double; slash dates and words
    fail a timestamp.  One scan per table."""
    parts = []
    by_table: dict[str, list] = {}
    for t, c, ty in columns:
        by_table.setdefault(t, []).append((c, ty))
    for table, cols in by_table.items():
        aggs = []
        for i, (c, ty) in enumerate(cols):
            col = F.col(c)
            aggs += [F.count(col).alias(f"_n{i}"),
                     F.count_if(col.isNotNull() & ~_is_type(col, ty)).alias(f"_f{i}")]
        counts = tables[table].agg(*aggs)
        for i, (c, ty) in enumerate(cols):
            parts.append(counts.select(F.lit(table).alias("table_name"),
                                       F.lit(c).alias("column_name"),
                                       F.lit(ty).alias("expected_type"),
                                       F.col(f"_n{i}").alias("non_null"),
                                       F.col(f"_f{i}").alias("failures")))
    return reduce(DataFrame.unionByName, parts)


def project_reject_reason() -> Column:
    """First failing keep rule of a raw project row, NULL when kept."""
    return (F.when(parse_decimal_comma("totl_cost_orig").isNull(), "bad_cost")
            .when(F.col("cntry_cd").isNull()
                  | normalize_key("cntry_cd").isin(PROJECT_JUNK_CODES), "junk_country"))


def cpi_reject_reason() -> Column:
    """First failing keep rule of a raw CPI row, NULL when kept."""
    year = year_from_period_digits("period", "date")
    name = normalize_key("country_name")
    return (F.when(parse_decimal_comma("value").isNull(), "bad_value")
            .when(F.col("iso").isNull() | normalize_key("iso").isin(CPI_JUNK_CODES), "junk_code")
            .when(name.isNull() | name.isin(CPI_HEADER_NAMES), "header_name")
            .when(year.isNull() | (F.length(year) != 4), "bad_year"))


def unemployment_reject_reason() -> Column:
    """First failing keep rule of a raw unemployment row, NULL when kept."""
    year = year_from_period_first("period", "date")
    return (F.when(F.col("isoalpha3").isNull() | F.col("country").isNull()
                   | (trim_spaces("isoalpha3") == ""), "missing_code")
            .when(year.try_cast("int").isNull() | (F.length(trim_spaces(year)) != 4)
                  | F.length(trim_spaces(year)).isNull(), "bad_year")
            .when(parse_decimal_spaced("value").isNull(), "bad_value"))


REJECT_RULES = {
    "proyectos_bid": project_reject_reason,
    "cpi_indice": cpi_reject_reason,
    "desempleo": unemployment_reject_reason,
}


def rejected_rows(tables: dict[str, DataFrame], table: str) -> DataFrame:
    """The raw rows of one source that staging drops, with their reason."""
    return (tables[table].withColumn("reason", REJECT_RULES[table]())
            .where(F.col("reason").isNotNull()))


def rejected_rows_listing(tables: dict[str, DataFrame]) -> DataFrame:
    """Every dropped raw row of the three feeds in one quarantine listing:
    (source_table, reason, raw_row), the raw row as JSON text."""
    parts = [rejected_rows(tables, t).select(
        F.lit(t).alias("source_table"), "reason",
        F.to_json(F.struct(*tables[t].columns)).alias("raw_row")) for t in REJECT_RULES]
    return reduce(DataFrame.unionByName, parts)


def rejected_rows_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Dropped raw rows per source and first failing reason."""
    parts = [rejected_rows(tables, t).groupBy(F.lit(t).alias("source_table"), "reason")
             .agg(F.count(F.lit(1)).alias("row_count")) for t in REJECT_RULES]
    return reduce(DataFrame.unionByName, parts)


def duplicate_raw_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows per table (NULL equals NULL, text compared exactly)."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.lit(name).alias("table_name"),
            F.sum("_n").cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("_n") > 1).alias("repeated_groups"))
            .withColumn("surplus_rows", F.col("total_rows") - F.col("distinct_rows")))
    return reduce(DataFrame.unionByName, parts)


def source_freshness(tables: dict[str, DataFrame], as_of: str,
                     load_col: str = "_airbyte_extracted_at") -> DataFrame:
    """Rows per sync day and whole hours since each table's latest load."""
    parts = []
    for name, df in tables.items():
        t = F.col(load_col)
        parts.append(df.where(t.isNotNull()).groupBy(
            F.lit(name).alias("table_name"), F.to_date(t).alias("sync_day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min(t).alias("first_loaded_at"),
                 F.max(t).alias("last_loaded_at")))
    days = reduce(DataFrame.unionByName, parts)
    latest = F.max("last_loaded_at").over(Window.partitionBy("table_name"))
    micros = F.timestamp_diff("MICROSECOND", latest,
                             F.lit(as_of).cast("timestamp_ntz"))
    hour = F.lit(3_600_000_000)
    hours = ((micros - F.pmod(micros, hour)) / hour).cast("bigint")
    return days.withColumn("hours_since_last", hours)


def _raw_codes(tables: dict[str, DataFrame]) -> DataFrame:
    sources = [("proyectos_bid", "cntry_cd", "cntry_nm"),
               ("cpi_indice", "iso", "country_name"),
               ("desempleo", "isoalpha3", "country")]
    return reduce(DataFrame.unionByName, [
        tables[t].select(F.lit(t).alias("source_table"), F.col(c).alias("raw_code"),
                         F.col(n).alias("raw_name"))
        for t, c, n in sources])


def code_priority_lookup(mapping: DataFrame) -> DataFrame:
    """One row per alias: a bank-code match wins over an ISO3 match."""
    aliases = any_code_lookup(mapping)
    best = F.min(F.struct(F.col(MATCH_BY).alias("by"), F.col(MATCH_CODE).alias("iso3")))
    return (aliases.groupBy("_alias").agg(best.alias("_best"))
            .select("_alias", F.col("_best.by").alias("matched_by"),
                    F.col("_best.iso3").alias("iso3_code")))


def country_code_resolution(tables: dict[str, DataFrame], mapping: DataFrame) -> DataFrame:
    """How each distinct raw country code of the three feeds resolves."""
    codes = (_raw_codes(tables).groupBy("source_table", "raw_code")
             .agg(F.count(F.lit(1)).alias("row_count"))
             .withColumn("normalized_code", normalize_key("raw_code")))
    lookup = broadcast_if_small(code_priority_lookup(mapping))
    return (codes.join(lookup, codes["normalized_code"] == lookup["_alias"], "left")
            .select("source_table", "raw_code", "row_count", "normalized_code",
                    "matched_by", "iso3_code"))


def country_name_variants(tables: dict[str, DataFrame], mapping: DataFrame) -> DataFrame:
    """Distinct raw names that each resolved country code carries."""
    pairs = (_raw_codes(tables).groupBy("source_table", "raw_code", "raw_name")
             .agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_key", normalize_key("raw_code")))
    lookup = broadcast_if_small(code_priority_lookup(mapping))
    resolved = (pairs.join(lookup, pairs["_key"] == lookup["_alias"], "left")
                .withColumn("resolved_code", F.coalesce("iso3_code", "_key"))
                .where(F.col("resolved_code").isNotNull() & (F.col("resolved_code") != "")))
    return (resolved.groupBy("resolved_code", "raw_name")
            .agg(F.sum("_n").cast("bigint").alias("row_count"),
                 F.count_distinct("source_table").cast("int").alias("sources")))


def _indicator_keys(df: DataFrame) -> DataFrame:
    return (df.where(F.col("country_code").isNotNull())
            .select(normalize_key("country_code").alias("country_code"),
                    normalize_key("year").alias("year")))


def fact_key_fanout(unemployment: DataFrame, cpi: DataFrame) -> DataFrame:
    """Country-years where repeated rows multiply fact rows."""
    u = _indicator_keys(unemployment).groupBy("country_code", "year") \
        .agg(F.count(F.lit(1)).alias("unemployment_rows"))
    c = _indicator_keys(cpi).groupBy("country_code", "year") \
        .agg(F.count(F.lit(1)).alias("cpi_rows"))
    both = u.join(c, ["country_code", "year"], "full").fillna(
        0, ["unemployment_rows", "cpi_rows"])
    fact_rows = F.when((F.col("unemployment_rows") > 0) & (F.col("cpi_rows") > 0),
                       F.col("unemployment_rows") * F.col("cpi_rows")) \
        .otherwise(F.col("unemployment_rows") + F.col("cpi_rows"))
    return (both.where((F.col("unemployment_rows") > 1) | (F.col("cpi_rows") > 1))
            .select("country_code", "year", "unemployment_rows", "cpi_rows",
                    fact_rows.alias("fact_rows")))


def period_format(c: Column | str) -> Column:
    """Shape of a raw period text; first match wins, no trimming."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(c.isNull(), "null")
            .when(c.rlike(r"\A[0-9]{4}\z"), "annual")
            .when(c.rlike(r"\AFY[0-9]{4}\z"), "fiscal")
            .when(c.rlike(r"\A[0-9]{4}-Q[1-4]\z"), "quarterly")
            .when(c.rlike(r"\A[0-9]{4}M(0[1-9]|1[0-2])\z"), "monthly")
            .otherwise("other"))
