"""The model graph over one source folder, built lazily and shared by jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from macrolens.operators import marts, projects, staging
from macrolens.operators.countries import stg_country_mapping
from macrolens.operators.joins import BROADCAST_MAX_ROWS
from macrolens.sources.raw import read_raw

# Reference date of the recent-years inflation mart in scheduled runs.
DEFAULT_AS_OF = "2026-06-30"


class Models:
    """Raw tables and every model derived from them.

    Nothing runs until an action: each property is a logical plan, so a job
    that needs only one mart scans only the columns that mart reads.
    """

    def __init__(self, spark: SparkSession, source_dir: str, strict: bool = True,
                 fmt: str = "parquet", tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.strict = strict
        self.fmt = fmt
        self._tables = dict(tables or {})

    def raw(self, name: str) -> DataFrame:
        """A raw table: an injected DataFrame, else a scan of the folder."""
        if name not in self._tables:
            self._tables[name] = read_raw(self.spark, self.source_dir, name, self.fmt)
        return self._tables[name]

    @cached_property
    def mapping(self) -> DataFrame:
        return stg_country_mapping(self.raw("country_crosswalk"))

    @cached_property
    def small_lookup(self) -> bool:
        """Whether the crosswalk (and the lookups derived from it, at most
        twice its rows) may be broadcast; counted once per model graph."""
        limit = BROADCAST_MAX_ROWS // 2
        return self.mapping.limit(limit + 1).count() <= limit

    @cached_property
    def stg_projects(self) -> DataFrame:
        return staging.stage_projects(self.raw("proyectos_bid"), self.mapping,
                                      broadcast=self.small_lookup)

    @cached_property
    def stg_cpi(self) -> DataFrame:
        return staging.stage_cpi(self.raw("cpi_indice"), self.mapping, self.strict,
                                 broadcast=self.small_lookup)

    @cached_property
    def stg_unemployment(self) -> DataFrame:
        return staging.stage_unemployment(self.raw("desempleo"), self.mapping, self.strict,
                                          broadcast=self.small_lookup)

    @cached_property
    def dim(self) -> DataFrame:
        return marts.build_dim_countries(self.mapping)

    @cached_property
    def fact(self) -> DataFrame:
        return marts.build_fact_indicators(self.stg_unemployment, self.stg_cpi)

    @cached_property
    def indicator_keys(self) -> DataFrame:
        return projects.indicator_keys(self.stg_unemployment, self.stg_cpi)

    @cached_property
    def mapped_keys(self) -> DataFrame:
        return projects.mapped_keys(self.indicator_keys, self.dim)

    @cached_property
    def rollup(self) -> DataFrame:
        return marts.project_rollup(self.stg_projects)

    @cached_property
    def risk(self) -> DataFrame:
        return marts.build_country_risk(self.rollup, self.fact, self.dim,
                                        broadcast=self.small_lookup)

    def inflation(self, as_of: str | None = DEFAULT_AS_OF, years: int = 10) -> DataFrame:
        return marts.build_annual_inflation(self.stg_cpi, as_of, years)
