"""Ingest jobs over the received feed lines: fingerprints, dedup, counts.

The received lines of every upload are in the feed tables; each job states
what processing the uploads in arrival order gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.operators import dedup
from payledger.plans.jobs import FEEDS, new_store, validate
from payledger.sources import tables
from payledger.sources.tables import BACKOFFICE_COLUMNS, MARKETPLACE_COLUMNS


def ingest_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Append every received upload of a feed to a fresh append-only history.

    The feed's required columns are checked first; each stored line keeps
    its fingerprint, and the per-upload new/skipped counts go to the ingest
    log.  Uploads are taken together in arrival order, which stores the same
    lines as taking them one at a time.
    """
    lines = tables.table(spark, data_dir, FEEDS[feed])
    problems = validate(feed, lines)
    if problems:
        raise ValueError("; ".join(problems))
    store = new_store(spark, f"{feed}-ingest")
    store.ingest(feed, lines)
    return store.history(feed)


def ingest_marketplace_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated marketplace history after all uploads."""
    cols = [c for c in MARKETPLACE_COLUMNS if c != "received_at"]
    return ingest_feed(spark, data_dir, "marketplace").select(*cols)


def ingest_backoffice_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated back-office history after all uploads."""
    cols = [c for c in BACKOFFICE_COLUMNS if c != "received_at"]
    return ingest_feed(spark, data_dir, "backoffice").select(*cols)


def line_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content fingerprint of every marketplace line (repeated rows included)."""
    return dedup.with_fingerprint(tables.marketplace(spark, data_dir)).select("upload_id", "line_no", "fingerprint")


def dedup_within_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketplace lines without repeats inside their own upload."""
    return dedup.dedup_within_upload(tables.marketplace(spark, data_dir)).select(*MARKETPLACE_COLUMNS)


def unseen_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every upload, its lines no earlier upload carried."""
    return dedup.unseen_in_arrival_order(tables.marketplace(spark, data_dir)).select(
        "upload_id", "line_no", "order_number", "type", "net_amount"
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, skipped and in-file repeated lines per upload of both transaction feeds."""
    market = dedup.ingest_counts(tables.marketplace(spark, data_dir)).withColumn("feed", F.lit("marketplace"))
    office = dedup.ingest_counts(tables.backoffice(spark, data_dir)).withColumn("feed", F.lit("backoffice"))
    return market.unionByName(office).select(
        "upload_id", "feed", "line_count", "new_lines", "skipped_lines", "in_file_repeats"
    )


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketplace lines dropped as duplicates, with the line they repeat."""
    return dedup.duplicate_lines(tables.marketplace(spark, data_dir))
