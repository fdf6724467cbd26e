"""The country crosswalk and the lookups that resolve raw country codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.functions.text import normalize_key
from macrolens.operators.joins import broadcast_if_small

# Columns a resolved row gains from the lookup.
MATCH_CODE = "_match_iso3"
MATCH_NAME = "_match_name"
MATCH_BY = "_match_by"
_ALIAS = "_alias"


def stg_country_mapping(crosswalk: DataFrame) -> DataFrame:
    """The crosswalk as a lookup: bank code, ISO3 code and name, repeats removed.

    Rows count as repeats only when all three columns are exactly equal.
    """
    return crosswalk.select("bid_code", "iso3_code", "country_name").distinct()


def bank_code_lookup(mapping: DataFrame) -> DataFrame:
    """One alias per crosswalk row: its normalised bank code."""
    return mapping.select(
        normalize_key("bid_code").alias(_ALIAS),
        F.col("iso3_code").alias(MATCH_CODE),
        F.col("country_name").alias(MATCH_NAME),
        F.lit("bank").alias(MATCH_BY))


def any_code_lookup(mapping: DataFrame) -> DataFrame:
    """Aliases for matching a code against the bank code *or* the ISO3 code.

    A join on ``key = bank OR key = iso3`` cannot use a hash join and would
    be planned as a nested loop.  Exploding each crosswalk row into its
    distinct aliases turns it into an equi-join with exactly the same
    result: a row still matches each crosswalk row at most once.
    """
    aliases = F.array_distinct(F.array(normalize_key("bid_code"), normalize_key("iso3_code")))
    return (mapping
            .select(F.explode(aliases).alias(_ALIAS),
                    F.col("iso3_code").alias(MATCH_CODE),
                    F.col("country_name").alias(MATCH_NAME),
                    normalize_key("bid_code").alias("_bank"))
            .select(_ALIAS, MATCH_CODE, MATCH_NAME,
                    F.when(F.col(_ALIAS) == F.col("_bank"), F.lit("bank"))
                    .otherwise(F.lit("iso3")).alias(MATCH_BY)))


def resolve_country(df: DataFrame, key_col: str, lookup: DataFrame,
                    broadcast: bool | None = None) -> DataFrame:
    """Left-join ``df`` to a lookup on the already normalised ``key_col``.

    Adds the matched ISO3 code, name and match kind (NULL on a miss).  The
    lookup is broadcast when it is known to be small (``broadcast=True``) or,
    when ``broadcast`` is None, after counting it; the large side then never
    shuffles.  Otherwise both sides shuffle on the key.  NULL keys never match.
    """
    if broadcast is None:
        small = broadcast_if_small(lookup)
    else:
        small = F.broadcast(lookup) if broadcast else lookup
    return (df.join(small, F.col(key_col) == small[_ALIAS], "left")
            .drop(_ALIAS))
