"""Audit jobs: feed validation, parse failures, quarantine and per-file audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from payledger.operators import audit, dedup
from payledger.plans import base
from payledger.sources import tables
from payledger.sources.headers import missing_required
from payledger.sources.store import materialize
from payledger.sources.tables import BACKOFFICE_MONEY, MARKETPLACE_MONEY

FEED_TABLES = {
    "marketplace": tables.MARKETPLACE,
    "backoffice": tables.BACKOFFICE,
    "listings": tables.LISTINGS,
}


def _lines_per_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for feed, name in FEED_TABLES.items():
        t = tables.table(spark, data_dir, name)
        pos = "line_no" if "line_no" in t.columns else "listing_id"
        parts.append(
            t.groupBy("upload_id").agg(
                F.count(F.lit(1)).alias("line_count"),
                F.count_distinct(pos).alias("distinct_lines"),
            ).withColumn("feed", F.lit(feed))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: is the file non-empty with every required column of its feed."""
    missing = {
        feed: missing_required(feed, tables.table(spark, data_dir, name).columns)
        for feed, name in FEED_TABLES.items()
    }
    missing_col = F.lit(None).cast(ArrayType(StringType()))
    for feed, lst in missing.items():
        missing_col = F.when(
            F.col("feed") == feed, F.array(*[F.lit(h) for h in lst]).cast(ArrayType(StringType()))
        ).otherwise(missing_col)
    counts = _lines_per_upload(spark, data_dir).select("upload_id", "feed", "line_count")
    up = tables.uploads(spark, data_dir).select("upload_id", "feed")
    return (
        up.join(counts, ["upload_id", "feed"], "left")
        .withColumn("line_count", F.coalesce("line_count", F.lit(0)).cast("bigint"))
        .withColumn("missing", F.coalesce(missing_col, F.array().cast(ArrayType(StringType()))))
        .withColumn("ok", (F.col("line_count") > 0) & (F.size("missing") == 0))
        .select("upload_id", "feed", "ok", "missing", "line_count")
    )


def amount_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and money column: null, unparseable and parsed stored values."""
    market = audit.amount_audit(base.marketplace_history(spark, data_dir), "marketplace", MARKETPLACE_MONEY)
    office = audit.amount_audit(base.backoffice_history(spark, data_dir), "backoffice", BACKOFFICE_MONEY)
    return market.unionByName(office)


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and month: parsed dates, plus unparseable and missing ones."""
    market = audit.date_audit(base.marketplace_history(spark, data_dir), "marketplace", "transaction_date")
    office = audit.date_audit(base.backoffice_history(spark, data_dir), "backoffice", "order_date")
    return market.unionByName(office)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored marketplace lines that cannot be trusted, written to a quarantine table.

    The quarantine is a report beside the ledger: the lines still go to the
    ledger as they are.
    """
    bad = audit.quarantine_reasons(base.marketplace_history(spark, data_dir)).select(
        "upload_id", "line_no", "reasons", "order_number", "type", "transaction_date", "net_amount"
    )
    return materialize(spark, bad, "quarantine")


def upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received file: lines carried, distinct positions, new, skipped and bad lines."""
    lines = _lines_per_upload(spark, data_dir).select("upload_id", "feed", "line_count", "distinct_lines")
    counts = (
        dedup.ingest_counts(tables.marketplace(spark, data_dir))
        .unionByName(dedup.ingest_counts(tables.backoffice(spark, data_dir)))
        .select("upload_id", "new_lines", "skipped_lines")
    )
    bad = (
        audit.quarantine_reasons(base.marketplace_history(spark, data_dir))
        .groupBy("upload_id")
        .agg(F.count_distinct("line_no").alias("bad"))
    )
    up = tables.uploads(spark, data_dir).select("upload_id", "feed", "received_at")
    is_listing = F.col("feed") == "listings"
    return (
        up.join(lines, ["upload_id", "feed"], "left")
        .join(counts, "upload_id", "left")
        .join(bad, "upload_id", "left")
        .select(
            "upload_id",
            "feed",
            "received_at",
            F.coalesce("line_count", F.lit(0)).cast("bigint").alias("actual_lines"),
            F.coalesce("distinct_lines", F.lit(0)).cast("bigint").alias("distinct_lines"),
            F.when(~is_listing, F.coalesce("new_lines", F.lit(0))).cast("bigint").alias("new_lines"),
            F.when(~is_listing, F.coalesce("skipped_lines", F.lit(0))).cast("bigint").alias("skipped_lines"),
            F.when(F.col("feed") == "marketplace", F.coalesce("bad", F.lit(0)))
            .when(F.col("feed") == "backoffice", F.lit(0))
            .cast("bigint")
            .alias("bad_lines"),
        )
    )
