"""Exact duplicates against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A batch of new
documents is reduced to one row per digest, anti-joined with the index and
appended.  Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm.common import save

# Runs of ASCII white space that are not already one space.
UNEVEN_SPACE = r"[\t-\r][ \t-\r]*| [ \t-\r]+"


def text_digest(text: str = "text") -> F.Column:
    """SHA-256 of the text with each run of ASCII white space as one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")),
                                           UNEVEN_SPACE, " "), 256))


def open_index(spark: SparkSession, name: str, path: str, buckets: int = 64) -> str:
    """Create the index table ``name`` at ``path``, or attach the one stored there."""
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
              f"LOCATION '{place}'")
    return name


def _buckets(spark: SparkSession, index: str) -> int:
    facts = spark.sql(f"DESCRIBE FORMATTED {index}").where("col_name = 'Num Buckets'").first()
    return int(facts["data_type"])


def exact_duplicates(docs: DataFrame, index: str) -> DataFrame:
    """Deduplicate ``docs`` against the index and append what is new.

    One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.
    Texts are equal when they are identical after each run of ASCII white space
    became one space; null counts as empty.  ``keep_id`` is the document that
    the index already held for the text, else the smallest ``doc_id`` of the
    batch.  ``group_size`` counts the batch's rows with that text.

    A row without ``doc_id`` stays only if no other row has its text.  Rows
    repeated with one ``doc_id`` are one document and agree in ``kept``.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    digests = save(docs.select("doc_id", text_digest().alias("digest")), "digests")
    batch = save(digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"),
                                               F.count("*").alias("group_size")), "batch")
    known = spark.table(index)
    fresh = batch.join(known.hint("merge"), "digest", "left_anti")
    (fresh.select("digest", F.col("first_id").alias("keep_id"))
     .repartition(_buckets(spark, index), "digest").sortWithinPartitions("digest")
     .write.insertInto(index))
    # Written first, so that both sides of the last join are shuffled and a text
    # with very many copies can be split over tasks.
    classes = save(batch.join(spark.table(index), "digest")
                   .select("digest", "keep_id", "group_size"), "classes")
    return digests.join(classes, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
