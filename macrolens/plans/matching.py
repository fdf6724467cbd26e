"""Jobs that link records: country identities and near-duplicate projects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrolens.operators import graph, linkage, similarity
from macrolens.plans.context import Models


def country_identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected groups of raw country codes and names across the three feeds."""
    m = Models(spark, source_dir)
    return graph.country_identity_components(
        {t: m.raw(t) for t in ["proyectos_bid", "cpi_indice", "desempleo"]})


def link_reregistered_projects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged projects that may repeat an earlier one under a new number."""
    return linkage.link_projects(Models(spark, source_dir).stg_projects)


def near_duplicate_project_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw projects in the groups of near-duplicate names they belong to."""
    raw = Models(spark, source_dir).raw("proyectos_bid")
    projects = raw.select(raw["oper_num"].alias("project_id"),
                          raw["oper_nm"].alias("project_name"),
                          raw["cntry_cd"].alias("country_code"))
    return similarity.near_duplicate_groups(projects)
