"""Earlier rows within a key and row numbers, without sorting everything in one task.

The rows are range-partitioned by key and order, so a key with many rows covers
several parts.  Every part finds earlier rows on its own; what precedes it comes from
a table with one row per part and key, the boundary that parts exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.sources.sinks import write_scratch

_PART = "_part"


def last_before(df: DataFrame, key: list[str], order: list[str], columns: list[str],
                prefix: str = "last_", parts: int | None = None) -> DataFrame:
    """Add ``prefix + c`` for each column: its last value that is not NULL on the
    earlier rows of the same key, in ascending ``order`` with NULL first.

    ``order`` must be unique within a key, or rows equal in it are taken in any order.
    NULL keys are one key.  For the value of the row before, NULL or not, pass a struct.
    """
    spread = [*key, *order]
    ranged = df.repartitionByRange(parts, *spread) if parts else df.repartitionByRange(*spread)
    # Written, because parts must not move between the two passes over them.
    rows = write_scratch(ranged.withColumn(_PART, F.spark_partition_id()), "ordered")
    known = {c: F.when(F.col(c).isNotNull(), F.struct(*[F.col(o).alias(f"o{i}")
                                                        for i, o in enumerate(order)])) for c in columns}
    edges = rows.groupBy(_PART, *key).agg(
        *[F.max_by(c, known[c]).alias(f"_edge_{c}") for c in columns])
    earlier = Window.partitionBy(*key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = write_scratch(edges.select(_PART, *key, *[
        F.last(f"_edge_{c}", ignorenulls=True).over(earlier).alias(f"_edge_{c}") for c in columns]),
        "edges")
    inside = (Window.partitionBy(_PART, *key).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    for c in columns:
        rows = rows.withColumn(prefix + c, F.last(c, ignorenulls=True).over(inside))
    same = [rows[k].eqNullSafe(carried[k]) for k in (_PART, *key)]
    joined = rows.join(carried, same, "left")
    return joined.select(*[rows[c] for c in df.columns], *[
        F.coalesce(rows[prefix + c], carried[f"_edge_{c}"]).alias(prefix + c) for c in columns])


def numbered(df: DataFrame, order: list[str], after: int = 0, column: str = "position",
             parts: int | None = None) -> DataFrame:
    """Number all rows from ``after + 1`` without gaps, in ascending ``order``, NULL first.

    Rows equal in ``order`` are numbered in any order and may be spread over parts.
    """
    spread = [*order, "_tie"]
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = tied.repartitionByRange(parts, *spread) if parts else tied.repartitionByRange(*spread)
    # Within a task the id counts up by one, from a start that depends on the task.
    rows = write_scratch(ranged.sortWithinPartitions(*spread).drop("_tie").withColumns({
        _PART: F.spark_partition_id(), "_id": F.monotonically_increasing_id()}), "numbered")
    ahead = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(_PART).agg(F.count("*").alias("_rows"), F.min("_id").alias("_first"))
              .select(_PART, "_first", F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_ahead")))
    return (rows.join(F.broadcast(starts), _PART)  # one row per task
            .select((F.col("_id") - F.col("_first") + F.col("_ahead") + after + 1).alias(column),
                    *df.columns))
