"""Raw rows whose country code is missing or junk, recovered by country name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.functions.text import normalize_key


def countries_by_name(mapping: DataFrame) -> DataFrame:
    """``_name, _bank, _found``: bank and ISO3 code of each name that belongs to
    one country only."""
    return (mapping.groupBy(normalize_key("country_name").alias("_name"))
            .agg(F.min("bid_code").alias("_bank"), F.min("iso3_code").alias("_found"),
                 F.count_distinct(normalize_key("iso3_code")).alias("_countries"))
            .where("_countries = 1").drop("_countries"))


def with_recovered_codes(raw: DataFrame, code: str, name: str, mapping: DataFrame,
                         broadcast: bool) -> DataFrame:
    """Rows whose ``code`` is in no crosswalk row but whose ``name`` is a country's.

    That country's bank code replaces ``code``; the original stays in
    ``_raw_code``, and the ISO3 code is in ``_found``.
    """
    known = mapping.select(F.explode(F.array(normalize_key("bid_code"), normalize_key("iso3_code")))
                           .alias("_code")).distinct()
    names = countries_by_name(mapping)
    if broadcast:
        known, names = F.broadcast(known), F.broadcast(names)
    keyed = raw.withColumns({"_code": normalize_key(code), "_name": normalize_key(name)})
    return (keyed.join(names, "_name").join(known, "_code", "left_anti")
            .withColumn("_raw_code", F.col(code)).withColumn(code, F.col("_bank"))
            .drop("_code", "_name", "_bank"))
