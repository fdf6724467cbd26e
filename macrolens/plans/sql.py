"""Results of jobs and reports stated as DuckDB SQL.

Each constant is a single SELECT over views named like the raw tables or, for
reports, like the models they are made from.  The tests run them with DuckDB and
compare with the Spark jobs.  Shared rules are spelled out once here as text
templates.
"""

from __future__ import annotations

from macrolens.functions.text import UNICODE_SPACES

_SP = UNICODE_SPACES.replace("'", "''")
_DOUBLE_RE = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_TS_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"


def norm(x: str) -> str:
    return f"upper(trim(CAST({x} AS VARCHAR), '{_SP}'))"


def trim_sp(x: str) -> str:
    return f"trim(CAST({x} AS VARCHAR), '{_SP}')"


def num(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_DOUBLE_RE}') THEN TRY_CAST({x} AS DOUBLE) END)"


def fix(x: str) -> str:
    return num(f"replace({x}, ',', '.')")


def ts(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_TS_RE}') THEN TRY_CAST({x} AS TIMESTAMP) END)"


ACTIVE = "'Implementación'"


def over_models(select: str) -> str:
    """A SELECT over the staged models and marts, which the caller provides as
    views of their names."""
    select = select.strip()
    return f"WITH {select[1:].strip()}" if select.startswith(",") else select


# --- data quality -------------------------------------------------------------

_AUDIT_ROWS = """
SELECT 'proyectos_bid' AS table_name, 'oper_num' AS column_name, 'unique' AS rule,
       (SELECT count(*) FROM (SELECT oper_num FROM proyectos_bid WHERE oper_num IS NOT NULL
                              GROUP BY oper_num HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'proyectos_bid', 'oper_num', 'not_null', count(*) FILTER (WHERE oper_num IS NULL) FROM proyectos_bid
UNION ALL SELECT 'proyectos_bid', 'cntry_cd', 'not_null', count(*) FILTER (WHERE cntry_cd IS NULL) FROM proyectos_bid
UNION ALL SELECT 'desempleo', 'country', 'not_null', count(*) FILTER (WHERE country IS NULL) FROM desempleo
UNION ALL SELECT 'cpi_indice', 'country_name', 'not_null', count(*) FILTER (WHERE country_name IS NULL) FROM cpi_indice
"""
AUDIT_SOURCES_SQL = f"SELECT *, failures = 0 AS passed FROM ({_AUDIT_ROWS})"


def _type_check(table: str, column: str, kind: str) -> str:
    if kind == "double":
        bad = f"NOT regexp_full_match({column}, '{_DOUBLE_RE}')"
    else:
        bad = f"{ts(column)} IS NULL"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS expected_type, "
            f"count({column}) AS non_null, count(*) FILTER (WHERE {column} IS NOT NULL AND {bad}) "
            f"AS failures FROM {table}")


CHECK_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(_type_check(t, c, k) for t, c, k in [
    ("proyectos_bid", "orig_apprvd_useq_amnt", "double"), ("proyectos_bid", "totl_cost_orig", "double"),
    ("proyectos_bid", "loc_cntrprt", "double"), ("proyectos_bid", "apprvl_dt", "timestamp"),
    ("proyectos_bid", "sign_dt", "timestamp"), ("cpi_indice", "value", "double"),
    ("cpi_indice", "date", "timestamp"), ("desempleo", "value", "double"),
    ("desempleo", "date", "timestamp")])

_CPI_YEAR = ("CASE WHEN regexp_full_match(period, '[0-9]{4}') THEN period "
             "WHEN date LIKE '%/%' THEN split_part(date, '/', 3) "
             "ELSE regexp_replace(period, '[^0-9]', '', 'g') END")
_U_YEAR = ("CASE WHEN regexp_full_match(period, '[0-9]{4}') THEN period "
           "WHEN date LIKE '%/%' THEN split_part(date, '/', 3) "
           "ELSE regexp_extract(period, '([0-9]{4})', 1) END")

REJECTED_ROWS_SUMMARY_SQL = f"""
WITH r AS (
  SELECT 'proyectos_bid' AS source_table,
    CASE WHEN {fix('totl_cost_orig')} IS NULL THEN 'bad_cost'
         WHEN cntry_cd IS NULL OR {norm('cntry_cd')} IN ('NULL', 'NA', '', 'CNTRY_CD') THEN 'junk_country' END AS reason
  FROM proyectos_bid
  UNION ALL
  SELECT 'cpi_indice',
    CASE WHEN {fix('value')} IS NULL THEN 'bad_value'
         WHEN iso IS NULL OR {norm('iso')} IN ('NULL', 'NA', '', 'COUNTRY_CODE', 'ISO') THEN 'junk_code'
         WHEN country_name IS NULL OR {norm('country_name')} IN ('COUNTRY_NAME', 'VALOR', 'NOMBRE_PAIS') THEN 'header_name'
         WHEN ({_CPI_YEAR}) IS NULL OR length({_CPI_YEAR}) <> 4 THEN 'bad_year' END
  FROM cpi_indice
  UNION ALL
  SELECT 'desempleo',
    CASE WHEN isoalpha3 IS NULL OR country IS NULL OR {trim_sp('isoalpha3')} = '' THEN 'missing_code'
         WHEN TRY_CAST(({_U_YEAR}) AS INTEGER) IS NULL OR length({trim_sp(_U_YEAR)}) <> 4 THEN 'bad_year'
         WHEN {num("replace(replace(value, ',', '.'), ' ', '')")} IS NULL THEN 'bad_value' END
  FROM desempleo)
SELECT source_table, reason, count(*) AS row_count FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
"""


def _group_all(table: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return (f"SELECT '{table}' AS table_name, sum(n)::BIGINT AS total_rows, count(*) AS distinct_rows, "
            f"count(*) FILTER (WHERE n > 1) AS repeated_groups, (sum(n) - count(*))::BIGINT AS surplus_rows "
            f"FROM (SELECT count(*) AS n FROM {table} GROUP BY {cols})")


_PROJECT_COLS = ["oper_num", "oper_nm", "apprvl_dt", "sign_dt", "cntry_cd", "cntry_nm",
                 "publc_sts_nm", "sector_nm", "subsector_nm", "opertyp_nm",
                 "orig_apprvd_useq_amnt", "totl_cost_orig", "loc_cntrprt",
                 "envmntl_clssfctn_cd", "sts_cd", "_airbyte_extracted_at"]
DUPLICATE_RAW_ROWS_SQL = "\nUNION ALL\n".join([
    _group_all("proyectos_bid", _PROJECT_COLS),
    _group_all("cpi_indice", ["country_name", "iso", "period", "date", "value", "_airbyte_extracted_at"]),
    _group_all("desempleo", ["country", "isoalpha3", "period", "date", "value", "_airbyte_extracted_at"]),
    _group_all("project_documents", ["doc_id", "op", "payload", "modified_at", "_airbyte_extracted_at"]),
])


def _fresh(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST(_airbyte_extracted_at AS DATE) AS sync_day, "
            f"count(*) AS rows, min(_airbyte_extracted_at) AS first_loaded_at, "
            f"max(_airbyte_extracted_at) AS last_loaded_at FROM {table} "
            f"WHERE _airbyte_extracted_at IS NOT NULL GROUP BY 1, 2")


SOURCE_FRESHNESS_SQL = f"""
WITH d AS ({' UNION ALL '.join(_fresh(t) for t in ['proyectos_bid', 'cpi_indice', 'desempleo', 'project_documents'])})
SELECT *, CAST(floor(date_diff('microsecond', max(last_loaded_at) OVER (PARTITION BY table_name),
                                TIMESTAMP '2026-03-20 00:00:00') / 3600000000.0) AS BIGINT) AS hours_since_last
FROM d
"""

_RAW_CODES = """
  SELECT 'proyectos_bid' AS source_table, cntry_cd AS raw_code, cntry_nm AS raw_name FROM proyectos_bid
  UNION ALL SELECT 'cpi_indice', iso, country_name FROM cpi_indice
  UNION ALL SELECT 'desempleo', isoalpha3, country FROM desempleo"""

_PRIORITY_LOOKUP = f"""
  SELECT alias, min(by_) AS matched_by, arg_min(iso3_code, by_) AS iso3_code FROM (
    SELECT {norm('bid_code')} AS alias, 'bank' AS by_, iso3_code FROM mapping
    UNION ALL SELECT {norm('iso3_code')}, 'iso3', iso3_code FROM mapping) GROUP BY alias"""

COUNTRY_CODE_RESOLUTION_SQL = over_models(f"""
, codes AS (SELECT source_table, raw_code, count(*) AS row_count, {norm('raw_code')} AS normalized_code
            FROM ({_RAW_CODES}) GROUP BY 1, 2),
lk AS ({_PRIORITY_LOOKUP})
SELECT source_table, raw_code, row_count, normalized_code, lk.matched_by, lk.iso3_code
FROM codes LEFT JOIN lk ON codes.normalized_code = lk.alias
""")

COUNTRY_NAME_VARIANTS_SQL = over_models(f"""
, lk AS ({_PRIORITY_LOOKUP}),
r AS (SELECT source_table, raw_name, coalesce(lk.iso3_code, {norm('raw_code')}) AS resolved_code
      FROM ({_RAW_CODES}) c LEFT JOIN lk ON {norm('c.raw_code')} = lk.alias)
SELECT resolved_code, raw_name, count(*) AS row_count, CAST(count(DISTINCT source_table) AS INTEGER) AS sources
FROM r WHERE resolved_code IS NOT NULL AND resolved_code <> '' GROUP BY 1, 2
""")

FACT_KEY_FANOUT_SQL = over_models("""
, u AS (SELECT cc AS country_code, yr AS year, count(*) AS n FROM f_u GROUP BY 1, 2),
c AS (SELECT cc AS country_code, yr AS year, count(*) AS n FROM f_c GROUP BY 1, 2),
j AS (SELECT coalesce(u.country_code, c.country_code) AS country_code, coalesce(u.year, c.year) AS year,
             coalesce(u.n, 0) AS unemployment_rows, coalesce(c.n, 0) AS cpi_rows
      FROM u FULL OUTER JOIN c ON u.country_code = c.country_code AND u.year = c.year)
SELECT country_code, year, unemployment_rows, cpi_rows,
  CASE WHEN unemployment_rows > 0 AND cpi_rows > 0 THEN unemployment_rows * cpi_rows
       ELSE unemployment_rows + cpi_rows END AS fact_rows
FROM j WHERE unemployment_rows > 1 OR cpi_rows > 1
""")

_PERIOD_FORMAT = """CASE WHEN period IS NULL THEN 'null'
  WHEN regexp_full_match(period, '[0-9]{4}') THEN 'annual'
  WHEN regexp_full_match(period, 'FY[0-9]{4}') THEN 'fiscal'
  WHEN regexp_full_match(period, '[0-9]{4}-Q[1-4]') THEN 'quarterly'
  WHEN regexp_full_match(period, '[0-9]{4}M(0[1-9]|1[0-2])') THEN 'monthly'
  ELSE 'other' END"""

INDICATOR_PERIOD_MIX_SQL = over_models(f"""
, raw AS (SELECT 'cpi_indice' AS source_table, {_PERIOD_FORMAT} AS period_format, count(*) AS raw_rows FROM cpi_indice GROUP BY 1, 2
          UNION ALL SELECT 'desempleo', {_PERIOD_FORMAT}, count(*) FROM desempleo GROUP BY 1, 2),
staged AS (SELECT 'cpi_indice' AS source_table, {_PERIOD_FORMAT} AS period_format, count(*) AS staged_rows FROM stg_cpi_p GROUP BY 1, 2
           UNION ALL SELECT 'desempleo', {_PERIOD_FORMAT}, count(*) FROM stg_unemployment_p GROUP BY 1, 2)
SELECT raw.source_table, raw.period_format, raw.raw_rows, coalesce(staged.staged_rows, 0) AS staged_rows
FROM raw LEFT JOIN staged ON raw.source_table = staged.source_table AND raw.period_format = staged.period_format
""")

_IND_ROWS = """
ind AS (SELECT 'cpi' AS indicator, country_code, year, cpi_value AS value, loaded_at FROM stg_cpi
        UNION ALL SELECT 'unemployment', country_code, year, unemployment_rate, loaded_at FROM stg_unemployment)"""

INDICATOR_REVISIONS_SQL = over_models(f"""
, {_IND_ROWS.strip()}
SELECT indicator, country_code, year, count(DISTINCT (loaded_at, value)) AS versions,
  count(DISTINCT value) AS distinct_values, min(loaded_at) AS first_loaded_at,
  max(loaded_at) AS last_loaded_at, arg_max(value, (loaded_at, value)) AS latest_value
FROM ind GROUP BY 1, 2, 3 HAVING count(DISTINCT value) >= 2
""")

INDICATOR_COVERAGE_SQL = over_models(f"""
, {_IND_ROWS.strip()},
k AS (SELECT indicator, country_code, TRY_CAST(year AS INTEGER) AS y FROM ind
      WHERE country_code IS NOT NULL AND TRY_CAST(year AS INTEGER) IS NOT NULL)
SELECT indicator, country_code, min(y) AS first_year, max(y) AS last_year,
  count(DISTINCT y) AS years_present, (max(y) - min(y) + 1 - count(DISTINCT y))::BIGINT AS missing_years,
  count(*) AS rows
FROM k GROUP BY 1, 2
""")

CPI_YEAR_GAPS_SQL = over_models("""
, y AS (SELECT DISTINCT country_code, TRY_CAST(year AS INTEGER) AS y FROM stg_cpi
        WHERE country_code IS NOT NULL AND TRY_CAST(year AS INTEGER) IS NOT NULL),
n AS (SELECT country_code, y, lead(y) OVER (PARTITION BY country_code ORDER BY y) AS nx FROM y)
SELECT country_code, y + 1 AS gap_start, nx - 1 AS gap_end, nx - y - 1 AS missing_years
FROM n WHERE nx - y > 1
""")


# --- projects -----------------------------------------------------------------

APPROVAL_MONTH_SEASONALITY_SQL = over_models(f"""
, m AS (SELECT CAST(month(approval_date) AS INTEGER) AS month, count(*) AS projects,
          count(*) FILTER (WHERE status = {ACTIVE}) AS active, sum(total_cost_usd) AS total_cost_usd
        FROM stg_bid_projects WHERE approval_date IS NOT NULL GROUP BY 1)
SELECT month, projects, active, projects / sum(projects) OVER () AS share, total_cost_usd FROM m
""")

APPROVAL_TO_SIGNATURE_LAG_SQL = over_models("""
, l AS (SELECT country_code, date_diff('day', CAST(approval_date AS DATE), CAST(signature_date AS DATE)) AS d
        FROM stg_bid_projects WHERE approval_date IS NOT NULL AND signature_date IS NOT NULL)
SELECT country_code, count(*) AS signed, avg(d) AS mean_days,
  CAST(quantile_cont(d, 0.5) AS DOUBLE) AS median_days, count(*) FILTER (WHERE d < 0) AS negative_lags
FROM l GROUP BY 1
""")

INVESTMENT_BY_SECTOR_YEAR_SQL = over_models("""
SELECT sector, approval_year, count(*) AS projects, sum(total_cost_usd) AS total_cost_usd,
  count(DISTINCT country_code) AS countries
FROM stg_bid_projects WHERE length(approval_year) = 4 GROUP BY 1, 2
""")

TOP_COUNTRIES_BY_INVESTMENT_SQL = over_models("""
SELECT * FROM (
  SELECT approval_year, country_code, total_investment_bid,
    CAST(rank() OVER (PARTITION BY approval_year ORDER BY total_investment_bid DESC NULLS LAST) AS INTEGER) AS rank
  FROM project_rollup) WHERE rank <= 10
""")

PROJECT_STATUS_BREAKDOWN_SQL = over_models(f"""
, s AS (SELECT country_code, status, count(*) AS projects FROM stg_bid_projects GROUP BY 1, 2)
SELECT country_code, status, projects, coalesce(status = {ACTIVE}, false) AS is_active,
  projects / sum(projects) OVER (PARTITION BY country_code) AS share
FROM s
""")

TOP_PROJECTS_BY_COST_SQL = over_models("""
SELECT * FROM (
  SELECT country_code, project_id, project_name, total_cost_usd,
    CAST(rank() OVER (PARTITION BY country_code ORDER BY total_cost_usd DESC) AS INTEGER) AS rank
  FROM stg_bid_projects) WHERE rank <= 5
""")

SECTOR_CONCENTRATION_SQL = over_models("""
, s AS (SELECT country_code, sector, sum(total_cost_usd) AS cost FROM stg_bid_projects
        WHERE total_cost_usd > 0 GROUP BY 1, 2),
t AS (SELECT *, sum(cost) OVER (PARTITION BY country_code) AS total,
        row_number() OVER (PARTITION BY country_code ORDER BY cost DESC, sector ASC NULLS LAST) AS pos FROM s)
SELECT country_code, count(*) AS sectors, any_value(total) AS total_cost_usd,
  sum((cost / total) * (cost / total)) AS hhi, max(CASE WHEN pos = 1 THEN sector END) AS top_sector
FROM t GROUP BY 1
""")

LOCAL_COUNTERPART_RATIO_SQL = over_models("""
SELECT country_code, operation_type, count(*) AS projects, sum(local_counterpart_usd) AS local_usd,
  sum(total_cost_usd) AS cost_usd, sum(local_counterpart_usd) / sum(total_cost_usd) AS ratio
FROM stg_bid_projects
WHERE local_counterpart_usd IS NOT NULL AND total_cost_usd IS NOT NULL AND total_cost_usd > 0
GROUP BY 1, 2
""")

CUMULATIVE_INVESTMENT_SQL = over_models("""
, y AS (SELECT country_code, TRY_CAST(approval_year AS INTEGER) AS approval_year,
          sum(coalesce(total_investment_bid, 0)) AS year_total, sum(total_projects_bid) AS p
        FROM project_rollup WHERE TRY_CAST(approval_year AS INTEGER) IS NOT NULL GROUP BY 1, 2)
SELECT country_code, approval_year, year_total,
  sum(year_total) OVER (PARTITION BY country_code ORDER BY approval_year ROWS UNBOUNDED PRECEDING) AS cumulative,
  CAST(sum(p) OVER (PARTITION BY country_code ORDER BY approval_year ROWS UNBOUNDED PRECEDING) AS BIGINT) AS projects_to_date
FROM y
""")

INVESTMENT_SHARE_BY_COUNTRY_SQL = over_models("""
SELECT approval_year, country_code, total_investment_bid,
  CASE WHEN sum(total_investment_bid) OVER (PARTITION BY approval_year) <> 0
       THEN total_investment_bid / sum(total_investment_bid) OVER (PARTITION BY approval_year) END AS share
FROM project_rollup WHERE total_investment_bid IS NOT NULL
""")

OPERATION_TYPE_MIX_BY_DECADE_SQL = over_models("""
, k AS (SELECT CAST(floor(TRY_CAST(approval_year AS INTEGER) / 10) * 10 AS INTEGER) AS decade,
          coalesce(operation_type, '(none)') AS operation_type, total_cost_usd
        FROM stg_bid_projects WHERE TRY_CAST(approval_year AS INTEGER) IS NOT NULL)
SELECT decade, operation_type, count(*) AS projects, sum(total_cost_usd) AS total_cost_usd FROM k GROUP BY 1, 2
UNION ALL
SELECT decade, NULL, count(*), sum(total_cost_usd) FROM k GROUP BY 1
""")

PROJECTS_WITHOUT_INDICATORS_SQL = over_models(f"""
SELECT p.country_code, p.approval_year, p.total_projects_bid, p.total_investment_bid,
  p.country_code IN (SELECT {norm('country_code')} FROM dim_countries) AS mapped
FROM project_rollup p
WHERE NOT EXISTS (SELECT 1 FROM fact_financial_indicators f
                  WHERE {norm('f.country_code')} = p.country_code AND {norm('f.year')} = p.approval_year)
""")

INDICATORS_WITHOUT_PROJECTS_SQL = over_models("""
SELECT country_code, year, count(*) AS fact_rows, bool_or(unemployment_rate IS NOT NULL) AS has_unemployment,
  bool_or(cpi_value IS NOT NULL) AS has_cpi
FROM mart_country_financial_risk WHERE total_projects_bid IS NULL GROUP BY 1, 2
""")

RISK_INDEX_COMPONENTS_SQL = over_models("""
SELECT country_code, year, unemployment_rate, cpi_value, simple_risk_index,
  coalesce(unemployment_rate, 0) * 0.4 AS unemployment_part, (coalesce(cpi_value, 0) / 100) * 0.6 AS cpi_part,
  (unemployment_rate IS NULL OR cpi_value IS NULL) AS missing_input, count(*) AS copies
FROM mart_country_financial_risk GROUP BY 1, 2, 3, 4, 5
""")

RISK_RANKING_BY_YEAR_SQL = over_models("""
, r AS (SELECT year, country_code, max(simple_risk_index) AS risk, count(*) AS rows
        FROM mart_country_financial_risk GROUP BY 1, 2)
SELECT year, country_code, risk, rows,
  CAST(dense_rank() OVER (PARTITION BY year ORDER BY risk DESC) AS INTEGER) AS risk_rank,
  count(*) OVER (PARTITION BY year) AS countries_in_year
FROM r
""")

COUNTRY_YEAR_PANEL_SQL = over_models(f"""
, keys AS (SELECT DISTINCT f.country_code, f.year, d.country_name FROM fact_financial_indicators f
           JOIN (SELECT {norm('country_code')} AS cc, country_name FROM dim_countries) d ON f.country_code = d.cc),
u AS (SELECT cc, yr, avg(unemployment_rate) AS r FROM f_u GROUP BY 1, 2),
c AS (SELECT cc, yr, avg(cpi_value) AS v FROM f_c GROUP BY 1, 2),
p AS (SELECT k.country_code, k.year, k.country_name, u.r AS unemployment_rate, c.v AS cpi_value
      FROM keys k LEFT JOIN u ON u.cc = k.country_code AND u.yr = k.year
      LEFT JOIN c ON c.cc = k.country_code AND c.yr = k.year),
q AS (SELECT *, last_value(cpi_value IGNORE NULLS) OVER (PARTITION BY country_code ORDER BY year
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM p)
SELECT q.country_code, q.year, q.country_name, q.unemployment_rate, q.cpi_value,
  CASE WHEN prev > 0 THEN ((cpi_value - prev) / prev) * 100 END AS inflation_pct,
  r.total_projects_bid, r.total_investment_bid, r.active_projects
FROM q LEFT JOIN project_rollup r ON r.country_code = q.country_code AND r.approval_year = q.year
""")

# --- indicators ---------------------------------------------------------------

_ANNUAL = """
cpi_annual AS (SELECT country_code, TRY_CAST(year AS INTEGER) AS year, avg(cpi_value) AS level FROM stg_cpi
               WHERE country_code IS NOT NULL AND TRY_CAST(year AS INTEGER) IS NOT NULL GROUP BY 1, 2),
u_annual AS (SELECT country_code, TRY_CAST(year AS INTEGER) AS year, avg(unemployment_rate) AS rate
             FROM stg_unemployment WHERE country_code IS NOT NULL AND TRY_CAST(year AS INTEGER) IS NOT NULL
             GROUP BY 1, 2)"""

INFLATION_VOLATILITY_SQL = over_models("""
SELECT country_code, count(*) AS observations, avg(inflacion_anual_pct) AS mean_pct,
  stddev_samp(inflacion_anual_pct) AS stddev_pct, min(inflacion_anual_pct) AS min_pct,
  max(inflacion_anual_pct) AS max_pct
FROM mart_annual_inflation WHERE inflacion_anual_pct IS NOT NULL GROUP BY 1
""")

ROLLING_INFLATION_3Y_SQL = over_models("""
, y AS (SELECT country_code, TRY_CAST(year AS INTEGER) AS year, sum(inflacion_anual_pct) AS s,
          count(inflacion_anual_pct) AS c, count(*) AS n
        FROM mart_annual_inflation WHERE TRY_CAST(year AS INTEGER) IS NOT NULL GROUP BY 1, 2)
SELECT country_code, year,
  CASE WHEN sum(c) OVER w > 0 THEN sum(s) OVER w / sum(c) OVER w END AS avg_pct_3y,
  CAST(sum(n) OVER w AS BIGINT) AS rows_in_window
FROM y WINDOW w AS (PARTITION BY country_code ORDER BY year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
""")

UNEMPLOYMENT_CHANGE_SQL = over_models(f"""
, {_ANNUAL.strip()},
l AS (SELECT country_code, year, rate, lag(year) OVER w AS prev_year, lag(rate) OVER w AS prev_rate
      FROM u_annual WINDOW w AS (PARTITION BY country_code ORDER BY year))
SELECT country_code, year, rate, prev_year, prev_rate, rate - prev_rate AS change_pp,
  year - prev_year AS years_between FROM l
""")

CPI_REBASED_SQL = over_models(f"""
, {_ANNUAL.strip()},
b AS (SELECT country_code, level AS base FROM cpi_annual WHERE year = 2015 AND level > 0)
SELECT a.country_code, a.year, a.level AS cpi_level, 100 * a.level / b.base AS cpi_index
FROM cpi_annual a JOIN b ON a.country_code = b.country_code
""")

UNEMPLOYMENT_CPI_CORRELATION_SQL = over_models(f"""
, {_ANNUAL.strip()},
p AS (SELECT u.country_code, u.rate, c.level FROM u_annual u JOIN cpi_annual c
      ON u.country_code = c.country_code AND u.year = c.year)
SELECT country_code, count(*) AS paired_years,
  CASE WHEN count(*) >= 3 AND min(rate) <> max(rate) AND min(level) <> max(level) THEN corr(rate, level) END AS pearson_r
FROM p GROUP BY 1
""")

LATEST_INDICATOR_VALUES_SQL = over_models(f"""
, {_IND_ROWS.strip()},
y AS (SELECT indicator, country_code, TRY_CAST(year AS INTEGER) AS y, avg(value) AS v, count(*) AS n,
        max(loaded_at) AS l FROM ind
      WHERE country_code IS NOT NULL AND TRY_CAST(year AS INTEGER) IS NOT NULL GROUP BY 1, 2, 3)
SELECT indicator, country_code, max(y) AS latest_year, arg_max(v, y) AS value, arg_max(n, y) AS rows,
  arg_max(l, y) AS last_loaded_at
FROM y GROUP BY 1, 2
""")

HIGH_INFLATION_YEARS_SQL = over_models("""
, y AS (SELECT country_code, TRY_CAST(year AS INTEGER) AS year, max(inflacion_anual_pct) AS pct
        FROM inflation_all WHERE TRY_CAST(year AS INTEGER) IS NOT NULL GROUP BY 1, 2
        HAVING max(inflacion_anual_pct) >= 50.0),
g AS (SELECT *, year - row_number() OVER (PARTITION BY country_code ORDER BY year) AS island FROM y)
SELECT country_code, year, pct, min(year) OVER (PARTITION BY country_code, island) AS run_start FROM g
""")

CPI_TREND_FORECAST_SQL = over_models(f"""
, {_ANNUAL.strip()},
k AS (SELECT country_code, CAST(year AS DOUBLE) AS x, ln(level) AS y FROM cpi_annual
      WHERE level > 0 AND year BETWEEN 2011 AND 2025),
f AS (SELECT country_code, count(*) AS years_used, regr_slope(y, x) AS slope, avg(x) AS mx, avg(y) AS my,
        corr(y, x) AS r, min(y) AS y0, max(y) AS y1 FROM k GROUP BY 1)
SELECT country_code, years_used, slope, exp(my + slope * (2026.0 - mx)) AS forecast_2026,
  (exp(slope) - 1) * 100 AS implied_inflation_pct, CASE WHEN y0 <> y1 THEN r * r END AS r2
FROM f WHERE years_used >= 3
""")

PROJECT_NAME_TERMS_SQL = over_models("""
, w0 AS (SELECT row_number() OVER () AS rid, project_name FROM stg_bid_projects WHERE project_name IS NOT NULL),
w AS (SELECT rid, lower(unnest(regexp_extract_all(project_name, '\\p{L}+'))) AS word FROM w0),
t AS (SELECT word, count(*) AS occurrences, count(DISTINCT rid) AS projects FROM w GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY occurrences DESC) AS INTEGER) AS rank FROM t)
SELECT * FROM r WHERE rank <= 20
""")


# --- documents ----------------------------------------------------------------

_FIELDS = _PROJECT_COLS[:-1]
_IS_OBJECT = "CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END"
_VALID = f"(payload IS NULL OR {_IS_OBJECT})"
_FIELD_TEXT = ",\n  ".join(f"json_extract_string(payload, '$.{f}') AS {f}" for f in _FIELDS)

LAND_PROJECT_DOCUMENTS_SQL = f"""
SELECT doc_id, op, modified_at, _airbyte_extracted_at,
  {_FIELD_TEXT}
FROM project_documents WHERE {_VALID}
"""

INVALID_DOCUMENTS_SQL = f"""
SELECT doc_id, op, modified_at, _airbyte_extracted_at, CAST(length(payload) AS INTEGER) AS payload_chars
FROM project_documents WHERE payload IS NOT NULL AND NOT {_IS_OBJECT}
"""

_WINNERS = f"""
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY modified_at DESC, _airbyte_extracted_at DESC,
                                 op DESC, payload DESC NULLS LAST) AS pos
    FROM project_documents WHERE {_VALID}) WHERE pos = 1),
upsert_projects AS (
  SELECT doc_id, modified_at, _airbyte_extracted_at,
    {_FIELD_TEXT}
  FROM winners WHERE op <> 'delete')"""

UPSERT_PROJECTS_SQL = f"WITH {_WINNERS.strip()}\nSELECT * FROM upsert_projects"

_VERSIONS = f"""
versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id, modified_at ORDER BY _airbyte_extracted_at DESC,
                                 op DESC, payload DESC NULLS LAST) AS pos
    FROM project_documents WHERE {_VALID}) WHERE pos = 1),
history AS (
  SELECT doc_id, modified_at AS valid_from,
    lead(modified_at) OVER (PARTITION BY doc_id ORDER BY modified_at) AS valid_to,
    (lead(modified_at) OVER (PARTITION BY doc_id ORDER BY modified_at) IS NULL AND op <> 'delete') AS is_current,
    op, json_extract_string(payload, '$.oper_num') AS oper_num,
    json_extract_string(payload, '$.publc_sts_nm') AS publc_sts_nm,
    json_extract_string(payload, '$.totl_cost_orig') AS totl_cost_orig
  FROM versions)"""

SNAPSHOT_PROJECT_STATUS_SQL = f"WITH {_VERSIONS.strip()}\nSELECT * FROM history"

STATUS_TRANSITIONS_SQL = f"""WITH {_VERSIONS.strip()},
p AS (SELECT doc_id, lag(op) OVER w AS prev_op, op, lag(publc_sts_nm) OVER w AS from_status,
        publc_sts_nm AS to_status FROM history WINDOW w AS (PARTITION BY doc_id ORDER BY valid_from))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT doc_id) AS documents
FROM p WHERE prev_op IS NOT NULL AND prev_op <> 'delete' AND op <> 'delete'
  AND from_status IS DISTINCT FROM to_status
GROUP BY 1, 2
"""

LATE_DOCUMENT_VERSIONS_SQL = """
WITH r AS (SELECT DISTINCT doc_id, modified_at, _airbyte_extracted_at FROM project_documents),
x AS (SELECT a.*, (SELECT max(b.modified_at) FROM r b
                   WHERE b.doc_id = a.doc_id AND b._airbyte_extracted_at < a._airbyte_extracted_at)
                  AS newest_loaded_before FROM r a)
SELECT * FROM x WHERE newest_loaded_before > modified_at
"""


def _coverage(field: str) -> str:
    t = f"json_type(payload, '$.{field}')"
    return (f"SELECT '{field}' AS field_name, count(*) AS documents, "
            f"count(*) FILTER (WHERE {t} IS NULL OR {t} = 'NULL') AS null_or_missing, "
            f"count(*) FILTER (WHERE {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numeric, "
            f"count(*) FILTER (WHERE {t} = 'VARCHAR') AS text, "
            f"count(*) FILTER (WHERE {t} = 'VARCHAR' AND "
            f"{trim_sp(f'json_extract_string(payload, {chr(39)}$.{field}{chr(39)})')} = '') AS blank "
            f"FROM winners WHERE op <> 'delete'")


DOCUMENT_FIELD_COVERAGE_SQL = (f"WITH {_WINNERS.strip()}\n"
                               + "\nUNION ALL\n".join(_coverage(f) for f in _FIELDS))

REJECTED_ROW_REASONS_SQL = REJECTED_ROWS_SUMMARY_SQL.replace(
    "SELECT source_table, reason, count(*) AS row_count FROM r WHERE reason IS NOT NULL GROUP BY 1, 2",
    "SELECT source_table, reason FROM r WHERE reason IS NOT NULL")

COUNTRY_PROFILE_SQL = over_models(f"""
, {_IND_ROWS.strip()},
y AS (SELECT indicator, country_code, TRY_CAST(year AS INTEGER) AS y, avg(value) AS v FROM ind
      WHERE country_code IS NOT NULL AND TRY_CAST(year AS INTEGER) IS NOT NULL GROUP BY 1, 2, 3),
l AS (SELECT indicator, country_code, max(y) AS ly, arg_max(v, y) AS lv FROM y GROUP BY 1, 2),
iy AS (SELECT country_code, TRY_CAST(year AS INTEGER) AS y, max(inflacion_anual_pct) AS pct
       FROM inflation_all WHERE TRY_CAST(year AS INTEGER) IS NOT NULL GROUP BY 1, 2),
il AS (SELECT country_code, arg_max(pct, y) AS latest_inflation_pct FROM iy GROUP BY 1),
pf AS (SELECT country_code, CAST(sum(total_projects_bid) AS BIGINT) AS projects,
         CAST(sum(active_projects) AS BIGINT) AS active_projects,
         sum(total_investment_bid) AS total_investment FROM project_rollup GROUP BY 1)
SELECT d.country_code, d.country_name, c.ly AS latest_cpi_year, c.lv AS latest_cpi,
  il.latest_inflation_pct, u.ly AS latest_unemployment_year, u.lv AS latest_unemployment_rate,
  pf.projects, pf.active_projects, pf.total_investment
FROM (SELECT {norm('country_code')} AS country_code, country_name FROM dim_countries) d
LEFT JOIN (SELECT * FROM l WHERE indicator = 'cpi') c ON c.country_code = d.country_code
LEFT JOIN il ON il.country_code = d.country_code
LEFT JOIN (SELECT * FROM l WHERE indicator = 'unemployment') u ON u.country_code = d.country_code
LEFT JOIN pf ON pf.country_code = d.country_code
""")


def _land_sql(feed: str, fields: list[str]) -> str:
    decode = ("CASE WHEN regexp_full_match(x, '\"(?:[^\"]|\"\")*\"') "
              "THEN replace(x[2:length(x) - 1], '\"\"', '\"') WHEN x = '' THEN NULL ELSE x END")
    cols = ",\n  ".join(f"f[{i + 1}] AS {name}" for i, name in enumerate(fields))
    return f"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM indicator_csv
  WHERE starts_with(file_name, '{feed}/') AND line_no <> 1),
s AS (
  SELECT file_name, line_no,
    list_transform(regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: {decode}) AS f
  FROM l WHERE t <> '')
SELECT file_name, line_no,
  {cols},
  TIMESTAMP '2026-03-02 04:00:00' AS _airbyte_extracted_at
FROM s WHERE len(f) = {len(fields)}
"""


LAND_CPI_FILES_SQL = _land_sql("cpi_indice", ["country_name", "iso", "period", "date", "value"])
LAND_UNEMPLOYMENT_FILES_SQL = _land_sql("desempleo",
                                        ["country", "isoalpha3", "period", "date", "value"])

STREAM_UPSERT_PROJECTS_SQL = UPSERT_PROJECTS_SQL
STREAM_LAND_INDICATOR_FILES_SQL = (
    "SELECT 'cpi_indice' AS feed, file_name, line_no, country_name AS name, iso AS code, period, "
    f"date, value, _airbyte_extracted_at FROM ({LAND_CPI_FILES_SQL})\nUNION ALL\n"
    "SELECT 'desempleo', file_name, line_no, country, isoalpha3, period, date, value, "
    f"_airbyte_extracted_at FROM ({LAND_UNEMPLOYMENT_FILES_SQL})")

COUNTRY_IDENTITY_COMPONENTS_SQL = f"""
WITH RECURSIVE raw AS (
  SELECT {norm('cntry_cd')} AS code, {norm('cntry_nm')} AS name FROM proyectos_bid
  UNION ALL SELECT {norm('iso')}, {norm('country_name')} FROM cpi_indice
  UNION ALL SELECT {norm('isoalpha3')}, {norm('country')} FROM desempleo),
edges AS (
  SELECT DISTINCT code, name FROM raw
  WHERE code IS NOT NULL AND name IS NOT NULL AND code <> '' AND name <> ''
    AND code NOT IN ('NA', 'NULL', 'N/A', 'CNTRY_CD', 'ISO', 'COUNTRY_CODE', 'ISOALPHA3')),
links AS (
  SELECT 'code' AS a_type, code AS a_value, 'name' AS b_type, name AS b_value FROM edges
  UNION ALL SELECT 'name', name, 'code', code FROM edges),
nodes AS (SELECT DISTINCT a_type AS t, a_value AS v FROM links),
reach(st, sv, dt, dv) AS (
  SELECT t, v, t, v FROM nodes
  UNION
  SELECT r.st, r.sv, l.b_type, l.b_value FROM reach r JOIN links l ON r.dt = l.a_type AND r.dv = l.a_value)
SELECT st AS node_type, sv AS node_value, min(dv) FILTER (WHERE dt = 'code') AS component,
  count(*) AS component_size
FROM reach GROUP BY st, sv
"""
