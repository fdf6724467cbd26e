"""Labelled documents: which rows may teach a classifier, and a bounded sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, folds: int) -> F.Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int,
                    held_out: int, limit: int) -> tuple[list[str], list[int]]:
    """Texts and labels of up to ``limit`` documents outside the held-out fold.

    The rows come in the order of a hash of their id, so the sample is the same
    on every run and spread over the table.
    """
    # Ids come first, so that only texts of the sample travel.
    chosen = (labels.where((remainder("doc_id", folds) != held_out) & F.col(label).isin(0, 1))
              .join(docs.select("doc_id"), "doc_id", "left_semi")
              .select("doc_id", F.col(label).alias("label")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "label").collect())
    rows.sort(key=lambda row: (row["doc_id"], row["text"] or ""))
    return [row["text"] or "" for row in rows], [int(row["label"]) for row in rows]
