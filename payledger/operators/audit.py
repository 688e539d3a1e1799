"""Data-quality audits of the stored feed lines.

Audits aggregate in one pass over the lines (no per-column explode), then
reshape the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.functions.parsing import parse_amount, parse_date
from payledger.functions.text import utrim

# Line types the marketplace export is known to produce (trimmed, lower-cased).
KNOWN_TYPES = ["order", "refund", "postage label", "hold", "payment dispute", "claim", "cancellation", "other fee"]


def quarantine_reasons(history: DataFrame) -> DataFrame:
    """Marketplace lines with the reasons they cannot be trusted (alphabetical)."""
    order = utrim("order_number")
    no_order = F.col("order_number").isNull() | order.isin("", "--")
    bad_date = parse_date("transaction_date").isNull()
    bad_net = parse_amount("net_amount").isNull()
    unknown_type = F.coalesce(~F.lower(utrim("type")).isin(KNOWN_TYPES), F.lit(True))
    reasons = F.concat_ws(
        ",",
        F.when(bad_date, F.lit("bad_date")),
        F.when(bad_net, F.lit("bad_net")),
        F.when(no_order, F.lit("no_order")),
        F.when(unknown_type, F.lit("unknown_type")),
    )
    return history.withColumn("reasons", reasons).filter(F.col("reasons") != "")


def amount_audit(history: DataFrame, feed: str, columns: list[str]) -> DataFrame:
    """Per money column: nulls, texts that do not parse, and parsed values."""
    aggs = []
    for c in columns:
        parsed = parse_amount(c)
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"{c}__bad"),
            F.count_if(parsed.isNotNull()).alias(f"{c}__parsed"),
        ]
    wide = history.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__null`, `{c}__bad`, `{c}__parsed`" for c in columns)
    return wide.selectExpr(
        f"stack({len(columns)}, {stack}) as (column_name, null_values, bad_values, parsed_values)"
    ).select(F.lit(feed).alias("feed"), "column_name", "null_values", "bad_values", "parsed_values")


def date_audit(history: DataFrame, feed: str, column: str) -> DataFrame:
    """Per month of the parsed date: parsed count; plus a month-null row with bad and missing."""
    parsed = parse_date(column)
    month = F.date_format(parsed, "yyyy-MM")
    by_month = history.groupBy(month.alias("month")).agg(
        F.count_if(parsed.isNotNull()).alias("parsed"),
        F.count_if(F.col(column).isNotNull() & parsed.isNull()).alias("bad"),
        F.count_if(F.col(column).isNull()).alias("missing"),
    )
    spark = history.sparkSession
    empty_null_row = spark.createDataFrame([(None, 0, 0, 0)], "month string, parsed bigint, bad bigint, missing bigint")
    return (
        by_month.unionByName(empty_null_row)
        .groupBy("month")
        .agg(
            F.sum("parsed").cast("bigint").alias("parsed"),
            F.sum("bad").cast("bigint").alias("bad"),
            F.sum("missing").cast("bigint").alias("missing"),
        )
        .select(F.lit(feed).alias("feed"), "month", "parsed", "bad", "missing")
    )
