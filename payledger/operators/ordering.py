"""Global ordering helpers that stay distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.sources.store import materialize

_INDEX_BITS = 33  # monotonically_increasing_id(): partition id << 33 | row index


def store_in_order(spark: SparkSession, df: DataFrame, order: list[Column]) -> tuple[DataFrame, list[int]]:
    """Write the rows sorted, for ``rows_between``; returns them and the number of rows in each sorted part."""
    stored = materialize(spark, df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id()), "in-order")
    counts = stored.groupBy(F.shiftright("_mono", _INDEX_BITS).alias("part")).count().collect()
    sizes = dict.fromkeys(range(max((r.part for r in counts), default=-1) + 1), 0) | {r.part: r["count"] for r in counts}
    return stored, [sizes[part] for part in sorted(sizes)]


def rows_between(stored: DataFrame, sizes: list[int], first: int, last: int) -> DataFrame:
    """Rows at the 1-based positions ``first`` to ``last``, with their ``position``.

    Only the parts that hold them are read: the scan skips the others by the range of their row ids.
    """
    chosen, position, before = F.lit(False), F.lit(None), 0
    for part, size in enumerate(sizes):
        start, end = max(first, before + 1), min(last, before + size)
        if start <= end:
            base = (part << _INDEX_BITS) - before - 1  # row id less position
            inside = F.col("_mono").between(base + start, base + end)
            chosen, position = chosen | inside, F.when(inside, F.col("_mono") - base).otherwise(position)
        before += size
    return stored.where(chosen).withColumn("position", position.cast("bigint")).drop("_mono")


def assign_positions(spark: SparkSession, df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position in ``order`` without funnelling rows into one task.

    The rows are range-partitioned and sorted, stamped with their partition
    and index inside it, and written once to the shared folder so the stamp
    is stable.  Per-partition counts (one row per partition, a bound set by
    the shuffle settings, not by the data) give each partition's offset,
    which is broadcast back.
    """
    stamped = df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id())
    stamped = materialize(spark, stamped, "positions")
    part = F.shiftright(F.col("_mono"), _INDEX_BITS)
    counts = stamped.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    local = F.col("_mono") - F.shiftleft(F.col("_part"), _INDEX_BITS)
    return (
        stamped.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_mono", "_part", "_offset")
    )


def date_order(date_col: str = "transaction_date") -> list[Column]:
    """Reading order of the ledger: dated rows chronologically, undated first."""
    return [
        F.col(date_col).asc_nulls_first(),
        F.col("source").asc(),
        F.col("upload_id").asc(),
        F.col("line_no").asc(),
    ]
