"""macrolens: country development-finance analytics on Spark.

The library lands raw bank-project, consumer-price and unemployment feeds,
audits them against their data contracts, cleans their numbers, dates and
country codes, and builds a country dimension, an indicator fact table, an
annual inflation series and a country risk score.  Every step is a lazy
DataFrame transformation, so Catalyst plans the whole job and it scales with
the cluster.
"""

__all__ = ["session"]
