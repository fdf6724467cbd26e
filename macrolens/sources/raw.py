"""Schemas of the raw tables and the scan that reads them.

Every business column of a raw table is nullable text: the feeds arrive
dirty, and staging does all the typing.  Load times are ``timestamp_ntz``.
Reading with an explicit schema keeps the scan free of inference and lets
Catalyst prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from macrolens.session import REPEATED_FIELDS

LOAD_TIME = "_airbyte_extracted_at"

# The fifteen business columns of a landed project record, in order.
PROJECT_FIELDS = [
    "oper_num", "oper_nm", "apprvl_dt", "sign_dt", "cntry_cd", "cntry_nm",
    "publc_sts_nm", "sector_nm", "subsector_nm", "opertyp_nm",
    "orig_apprvd_useq_amnt", "totl_cost_orig", "loc_cntrprt",
    "envmntl_clssfctn_cd", "sts_cd",
]
CPI_FIELDS = ["country_name", "iso", "period", "date", "value"]
UNEMPLOYMENT_FIELDS = ["country", "isoalpha3", "period", "date", "value"]
CROSSWALK_FIELDS = ["bid_code", "iso3_code", "country_name"]


def _text(names):
    return [T.StructField(n, T.StringType(), True) for n in names]


def _loaded():
    return T.StructField(LOAD_TIME, T.TimestampNTZType(), True)


RAW_SCHEMAS: dict[str, T.StructType] = {
    "proyectos_bid": T.StructType(_text(PROJECT_FIELDS) + [_loaded()]),
    "cpi_indice": T.StructType(_text(CPI_FIELDS) + [_loaded()]),
    "desempleo": T.StructType(_text(UNEMPLOYMENT_FIELDS) + [_loaded()]),
    "country_crosswalk": T.StructType(_text(CROSSWALK_FIELDS)),
    "project_documents": T.StructType(
        _text(["doc_id", "op", "payload"])
        + [T.StructField("modified_at", T.TimestampNTZType(), True), _loaded()]),
    "indicator_csv": T.StructType([
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True)]),
}


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a raw table below a source folder (``name.parquet``)."""
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, source_dir: str, name: str,
             fmt: str = "parquet") -> DataFrame:
    """Scan one raw table with its declared schema."""
    if name == "project_documents":
        spark.conf.set(REPEATED_FIELDS, "true")
    return (spark.read.schema(RAW_SCHEMAS[name]).format(fmt)
            .load(table_path(source_dir, name, fmt)))


def scan_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """A catalogued table or view by name, or a Parquet folder by path."""
    if "/" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)
