"""Connected identities of raw country codes and names.

Codes and names that appear together in a row are linked; the connected
components of that graph group every alias of one country across sources.
Components are found by min-label propagation written as DataFrame joins and
aggregations.  Every round also replaces each label by its own label, so the
distance covered doubles and long chains need few rounds.  Each round's labels
are checkpointed to the cluster's checkpoint folder so the lineage stays short.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.functions.text import normalize_key

# Code text that marks a header or a placeholder rather than a country.
NOT_A_CODE = ["NA", "NULL", "N/A", "CNTRY_CD", "ISO", "COUNTRY_CODE", "ISOALPHA3"]
CODE_NAME_COLUMNS = [("proyectos_bid", "cntry_cd", "cntry_nm"),
                     ("cpi_indice", "iso", "country_name"),
                     ("desempleo", "isoalpha3", "country")]


def code_name_edges(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct (code, name) links of the kept rows, both normalised."""
    parts = [tables[t].select(normalize_key(c).alias("code"), normalize_key(n).alias("name"))
             for t, c, n in CODE_NAME_COLUMNS]
    edges = reduce(DataFrame.unionByName, parts)
    return (edges.where(F.col("code").isNotNull() & F.col("name").isNotNull()
                        & (F.col("code") != "") & (F.col("name") != "")
                        & ~F.col("code").isin(NOT_A_CODE))
            .distinct())


def connected_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label every code and name with the smallest code of its component.

    ``edges`` has columns ``code`` and ``name``.  Returns (code labels, name
    labels), each ``(value, component)``.  Every node has an edge, so every
    component holds a code.  Stops when a round changes no label.
    """
    edges = edges.checkpoint()
    code_labels = edges.select("code").distinct().withColumn("component", F.col("code"))
    while True:
        name_labels = (edges.join(code_labels, "code")
                       .groupBy("name").agg(F.min("component").alias("component")))
        near = (edges.join(name_labels, "name")
                .groupBy("code").agg(F.min("component").alias("component")).checkpoint())
        labels = near.select(F.col("code").alias("component"), F.col("component").alias("_next"))
        new_codes = (near.join(labels, "component")
                     .select("code", F.col("_next").alias("component")).checkpoint())
        changed = (new_codes.alias("n").join(code_labels.alias("o"), "code")
                   .where(F.col("n.component") != F.col("o.component")).limit(1).count())
        code_labels = new_codes
        if changed == 0:
            break
    name_labels = (edges.join(code_labels, "code")
                   .groupBy("name").agg(F.min("component").alias("component")))
    return code_labels, name_labels


def country_identity_components(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per code or name node with its component and component size."""
    codes, names = connected_components(code_name_edges(tables))
    nodes = (codes.select(F.lit("code").alias("node_type"), F.col("code").alias("node_value"),
                          "component")
             .unionByName(names.select(F.lit("name").alias("node_type"),
                                       F.col("name").alias("node_value"), "component")))
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(sizes, "component").select("node_type", "node_value", "component",
                                                 "component_size")
