"""The bank's built-in country crosswalk, for runs without a crosswalk table.

The two-letter codes are the bank's own, not ISO 3166 alpha-2: CH is Chile,
ES El Salvador and PR Paraguay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrolens.sources.raw import RAW_SCHEMAS

# Bank code, ISO3 code and Spanish country name of the 26 borrowing members.
BANK_COUNTRIES = [
    ("AR", "ARG", "Argentina"),
    ("BA", "BRB", "Barbados"),
    ("BH", "BHS", "Bahamas"),
    ("BL", "BLZ", "Belice"),
    ("BO", "BOL", "Bolivia"),
    ("BR", "BRA", "Brasil"),
    ("CH", "CHL", "Chile"),
    ("CO", "COL", "Colombia"),
    ("CR", "CRI", "Costa Rica"),
    ("DR", "DOM", "República Dominicana"),
    ("EC", "ECU", "Ecuador"),
    ("ES", "SLV", "El Salvador"),
    ("GU", "GTM", "Guatemala"),
    ("GY", "GUY", "Guyana"),
    ("HA", "HTI", "Haití"),
    ("HO", "HND", "Honduras"),
    ("JA", "JAM", "Jamaica"),
    ("ME", "MEX", "México"),
    ("NI", "NIC", "Nicaragua"),
    ("PN", "PAN", "Panamá"),
    ("PR", "PRY", "Paraguay"),
    ("PE", "PER", "Perú"),
    ("SU", "SUR", "Surinam"),
    ("TT", "TTO", "Trinidad y Tobago"),
    ("UR", "URY", "Uruguay"),
    ("VE", "VEN", "Venezuela"),
]


def inline_table(spark: SparkSession, rows, schema) -> DataFrame:
    """A relation built from literal rows."""
    return spark.createDataFrame(list(rows), schema)


def default_crosswalk(spark: SparkSession) -> DataFrame:
    """The built-in crosswalk with the raw crosswalk table's schema."""
    return inline_table(spark, BANK_COUNTRIES, RAW_SCHEMAS["country_crosswalk"])
