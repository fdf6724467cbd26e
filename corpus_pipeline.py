"""From raw documents to packed training sequences.

Every stage takes what the one before it kept, as a written table: documents of
low quality go, then toxic ones, then repeated texts, then near duplicates, and
the rest is packed into sequences.  ``run`` does it all.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm.common import number_rows, save
from macrolens.llm.exact_duplicates import exact_duplicates
from macrolens.llm.near_duplicates import near_duplicates
from macrolens.llm.packing import pack_documents
from macrolens.llm.quality import learn_quality
from macrolens.llm.queries import new_index, rank_file, read
from macrolens.llm.toxicity import learn_toxicity


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.5 or more."""
    score = learn_quality(docs, read(spark, sf_dir, "labels"))
    return docs.where(score("text") >= 0.5)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity tagger scores below 0.5.

    It learns from all documents in ``sf_dir``, also those that an earlier stage dropped.
    """
    tagged = learn_toxicity(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    return docs.where(tagged("text")["score"] < 0.5)


def _one_of_each(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """One row of each class in ``classes (row_id, class)``: that with the smallest
    ``doc_id``.  Rows without a class stay."""
    members = save(rows.select("row_id", "doc_id").join(classes, "row_id"), "members")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")
    # Written, so that a class with very many rows can be split over tasks.
    first = save(members.groupBy("class").agg(F.min(order).alias("first"))
                 .select("class", F.col("first.row_id").alias("first")), "first")
    dropped = members.join(first, "class").where("row_id <> first").select("row_id")
    return rows.join(dropped, "row_id", "left_anti").drop("row_id")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each text, whatever its ``doc_id``."""
    rows = number_rows(docs)
    found = exact_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"), new_index(spark))
    return _one_of_each(rows, found.where("group_size > 1").select(
        F.col("doc_id").alias("row_id"), F.col("keep_id").alias("class")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each class that shares 80 % of five-word shingles."""
    rows = number_rows(docs)
    found = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text"), size=5, percent=80)
    return _one_of_each(rows, found.select(
        F.col("doc_id").alias("row_id"), F.col("component_id").alias("class")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document lies in the training sequences."""
    return pack_documents(docs, rank_file(), distinct=True)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
