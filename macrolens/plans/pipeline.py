"""The end-to-end jobs: audit, gate, build and publish every model.

Raw tables are audited first; if a contract rule fails nothing is written.
The staged CPI and unemployment tables are written in full before the marts
read them back, which both fixes the strict date checks to the whole table
and cuts the lineage the marts carry.  Tables go to a new release folder
that becomes current only after every model is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.operators import documents as docs
from macrolens.operators import marts, quality, staging
from macrolens.operators.countries import stg_country_mapping
from macrolens.session import stable_dir
from macrolens.sources import sinks
from macrolens.sources.csv_lines import FEEDS, land_feed
from macrolens.sources.raw import LOAD_TIME, read_raw
from macrolens.plans.context import DEFAULT_AS_OF

RAW_FEEDS = ["proyectos_bid", "cpi_indice", "desempleo"]
MODEL_NAMES = ["stg_country_mapping", "stg_bid_projects", "stg_cpi", "stg_unemployment",
               "dim_countries", "fact_financial_indicators", "mart_annual_inflation",
               "mart_country_financial_risk"]


def build_models(spark: SparkSession, tables: dict[str, DataFrame], out_root: str,
                 as_of: str | None = DEFAULT_AS_OF, strict: bool = True,
                 audited: bool = False) -> dict[str, DataFrame]:
    """Audit the raw tables unless they are ``audited``, then build and publish
    the eight models.

    ``tables`` holds the raw ``proyectos_bid``, ``cpi_indice``, ``desempleo``
    and ``country_crosswalk``.  Raises :class:`quality.DataQualityError`
    before writing anything if a rule fails.  The mapping and project staging
    models are published as session views; the other six are written under a
    new release of ``out_root``, made current once all are written.  Returns
    the published models by name.  The raw rows each staging model drops
    are written beside them as ``quarantine_<source>`` with their reason.
    """
    if not audited:
        quality.quality_gate(quality.audit_sources({t: tables[t] for t in RAW_FEEDS}))
    release = sinks.new_release_id()

    def write(df: DataFrame, name: str) -> DataFrame:
        return sinks.write_release_table(df, out_root, release, name)

    # Raw rows staging drops, with their first failing reason, for review.
    for feed in RAW_FEEDS:
        write(quality.rejected_rows(tables, feed), f"quarantine_{feed}")

    mapping = sinks.materialize_view(stg_country_mapping(tables["country_crosswalk"]),
                                     "stg_country_mapping")
    projects = sinks.materialize_view(staging.stage_projects(tables["proyectos_bid"], mapping),
                                      "stg_bid_projects")
    cpi = write(staging.stage_cpi(tables["cpi_indice"], mapping, strict), "stg_cpi")
    unemployment = write(staging.stage_unemployment(tables["desempleo"], mapping, strict),
                         "stg_unemployment")
    dim = write(marts.build_dim_countries(mapping), "dim_countries")
    fact = write(marts.build_fact_indicators(unemployment, cpi), "fact_financial_indicators")
    inflation = write(marts.build_annual_inflation(cpi, as_of), "mart_annual_inflation")
    risk = write(marts.build_country_risk(marts.project_rollup(projects), fact, dim),
                 "mart_country_financial_risk")
    sinks.publish_release(spark, out_root, release)
    return {"stg_country_mapping": mapping, "stg_bid_projects": projects, "stg_cpi": cpi,
            "stg_unemployment": unemployment, "dim_countries": dim,
            "fact_financial_indicators": fact, "mart_annual_inflation": inflation,
            "mart_country_financial_risk": risk}


def model_row_counts(spark: SparkSession, models: dict[str, DataFrame]) -> DataFrame:
    """(model, row_count) of published models; counts run on the written tables."""
    rows = [(name, models[name].count()) for name in MODEL_NAMES if name in models]
    return spark.createDataFrame(rows, "model string, row_count bigint")


def build_all_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit, build and publish all eight models from a source folder; returns
    row counts per model.

    They lie below the shared scratch root in a folder of their own for each
    source folder, where every run replaces the release before.
    """
    tables = {t: read_raw(spark, source_dir, t) for t in RAW_FEEDS + ["country_crosswalk"]}
    out_root = stable_dir(spark, "models", source_dir)
    return model_row_counts(spark, build_models(spark, tables, out_root))


def land_sources(spark: SparkSession, changes: DataFrame, lines: DataFrame,
                 out_root: str) -> dict[str, DataFrame]:
    """Land the document change log and the CSV export lines as raw tables.

    Publishes as one release of ``out_root``: the flat document versions, the
    current projects (as the raw project table), both raw indicator tables and
    the quarantines.  Current documents without a project id or a country code
    are quarantined too.  Returns the landed tables read back.
    """
    versions, bad_versions = docs.land_documents(changes)
    release = sinks.new_release_id()

    def write(df: DataFrame, name: str) -> DataFrame:
        return sinks.write_release_table(df, out_root, release, name)

    current = write(docs.upsert_projects(changes), "current_documents")
    complete = F.col("oper_num").isNotNull() & F.col("cntry_cd").isNotNull()
    out = {"project_documents_flat": write(versions, "project_documents_flat"),
           "quarantine_documents": write(bad_versions, "quarantine_documents"),
           "proyectos_bid": write(docs.as_project_rows(current.where(complete)).drop("doc_id"),
                                  "proyectos_bid"),
           "quarantine_projects": write(current.where(~complete), "quarantine_projects")}
    for feed, fields in FEEDS.items():
        landed, bad = land_feed(lines, feed)
        out[feed] = write(landed.select(*fields, LOAD_TIME), feed)
        out[f"quarantine_{feed}"] = write(bad, f"quarantine_{feed}")
    sinks.publish_release(spark, out_root, release)
    return out


def run_full_job(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Whole job from the change log and CSV exports to published models.

    Lands both sources, audits the landed raw tables, and builds the models
    only if every rule passes; otherwise those published earlier stay.  Returns
    ``stage, name, row_count, passed``: one row per rule with its failures and,
    if all passed, one per model with its rows.
    """
    out_root = out_root or stable_dir(spark, "job", source_dir)
    tables = land_sources(spark, read_raw(spark, source_dir, "project_documents"),
                          read_raw(spark, source_dir, "indicator_csv"), f"{out_root}/landing")
    tables["country_crosswalk"] = read_raw(spark, source_dir, "country_crosswalk")
    report = quality.audit_sources({t: tables[t] for t in RAW_FEEDS}).collect()
    summary = [("audit", f"{r['table_name']}.{r['column_name']}.{r['rule']}", r["failures"],
                r["passed"]) for r in report]
    if all(r["passed"] for r in report):
        models = build_models(spark, tables, f"{out_root}/models", audited=True)
        summary += [("model", name, models[name].count(), True) for name in MODEL_NAMES]
    return spark.createDataFrame(
        summary, "stage string, name string, row_count bigint, passed boolean")
