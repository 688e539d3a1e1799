"""Structured Streaming jobs over the received feed lines.

Every job reads a feed table as a file stream and processes each
micro-batch with ``foreachBatch``: the batch is deduplicated against the
whole stored history (no watermark, so duplicates are never forgotten and
lines of any lateness are accepted, whatever order their files are read in), the
new lines are appended, and the
job's output table is replaced or upserted as a new version.  Checkpoints
and outputs live in the store folder, so a stopped job restarts where it
left off and a replayed micro-batch stores nothing twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.operators import canonical
from payledger.operators import summaries as S
from payledger.plans import base
from payledger.plans.jobs import FEEDS, new_store, refresh_ledger, stored_ledger
from payledger.settings import PayoutSettings
from payledger.sources import tables
from payledger.sources.store import LineStore, materialize


def line_stream(spark: SparkSession, data_dir: str, feed: str, files_per_batch: int | None = None) -> DataFrame:
    """A feed table read as a stream of files, all that have arrived or ``files_per_batch`` at a time."""
    name = FEEDS[feed]
    schema = tables.table(spark, data_dir, name).schema
    stream = spark.readStream.schema(schema)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(f"{data_dir.rstrip('/')}/{name}.parquet*")


def run_stream(
    spark: SparkSession,
    data_dir: str,
    store: LineStore,
    feed: str,
    on_new: Callable[[DataFrame, int], None] | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Consume everything available on a feed stream, ingesting each micro-batch."""

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        _, new = store.ingest_with_new(feed, batch, epoch)
        if on_new is not None:
            on_new(new, epoch)

    query = (
        line_stream(spark, data_dir, feed, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{store.root}/checkpoints/{feed}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def signed_lines(store: LineStore, new: DataFrame) -> DataFrame:
    """New marketplace lines with ``sign`` 1, and lines that they replaced with -1.

    Sums of signed lines stay right when files are read in another order than they arrived in.
    """
    lines = canonical.canonical_marketplace(new).withColumn("sign", F.lit(1))
    if "replaced_line_no" not in new.columns:
        return lines
    gone = canonical.canonical_marketplace(store.withdrawn("marketplace", new))
    return lines.unionByName(gone.withColumn("sign", F.lit(-1)))


def _ledger_refresher(store: LineStore, settings: PayoutSettings, as_of: dt.date, after=None):
    def on_new(new: DataFrame, epoch: int) -> None:
        if not new.isEmpty():
            refresh_ledger(store, settings, as_of)
            # Also when the ledger was current: the run before may have stopped between the two.
            if after is not None:
                after(epoch)

    return on_new


def stream_ledger(
    spark: SparkSession, data_dir: str, store: LineStore, after=None, files_per_batch: int | None = None
) -> LineStore:
    settings = base.settings_in_force(spark, data_dir)
    for feed in FEEDS:
        refresh = _ledger_refresher(store, settings, base.PROCESSING_DAY, after)
        run_stream(spark, data_dir, store, feed, refresh, files_per_batch)
    return store


def stream_ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams both feeds into the store and keeps the ledger current; returns it."""
    store = stream_ledger(spark, data_dir, new_store(spark, "stream-store"))
    return stored_ledger(store).select(
        "source",
        "upload_id",
        "line_no",
        "order_number",
        "owner",
        "transaction_date",
        "net_amount",
        "customer_payout",
        "has_refund",
    )


def upsert(store: LineStore, name: str, fresh: DataFrame, key: list[str]) -> None:
    """Publish ``fresh`` as the new state of a keyed table, rewriting only changed keys.

    Rows whose values are unchanged are carried over from the stored
    version; changed or new keys take the fresh rows; keys no longer
    present are dropped.
    """
    old = store.current(name)
    if old is None:
        store.replace(name, fresh)
        return
    fresh = materialize(store.spark, fresh, f"{name}-fresh")
    changed = fresh.exceptAll(old.select(*fresh.columns)).select(*key)
    unchanged = old.join(fresh.select(*key), key, "left_semi").join(changed, key, "left_anti")
    store.replace(name, unchanged.select(*fresh.columns).unionByName(fresh.join(changed, key, "left_semi")))


def stream_owner_payout_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-owner totals republished after every micro-batch that changed the ledger."""
    return owner_payout_totals(spark, data_dir, new_store(spark, "owner-stream"))


def owner_payout_totals(
    spark: SparkSession, data_dir: str, store: LineStore, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the table of owner totals in ``store`` up to date with the streamed ledger."""

    def totals() -> DataFrame:
        owners = S.owner_summary(S.measures(stored_ledger(store)))
        return owners.select("owner", "net_amount", "vat_amount", "customer_payout")

    def publish(epoch: int) -> None:
        upsert(store, "owner_totals", totals(), ["owner"])

    stream_ledger(spark, data_dir, store, publish, files_per_batch)
    published = store.current("owner_totals")
    return published if published is not None else totals()


def stream_dispute_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per order key, on its first stored dispute-type line."""
    return dispute_alerts(spark, data_dir, new_store(spark, "alert-stream"))


ALERT_LINES = "order_key string, kind string, received_at timestamp_ntz, upload_id bigint, line_no int, sign bigint"


def dispute_alerts(
    spark: SparkSession, data_dir: str, store: LineStore, files_per_batch: int | None = None
) -> DataFrame:
    """Raise dispute alerts from the marketplace stream into ``store``; returns all alerts.

    A micro-batch writes its dispute lines to its own folder, so a replayed batch rewrites the same lines. An
    order has one alert, named after the first of its lines to arrive, however often it is disputed.
    """
    keywords = base.settings_in_force(spark, data_dir).keywords
    line = ("order_key", "kind", "received_at", "upload_id", "line_no")

    def on_new(new: DataFrame, epoch: int) -> None:
        disputes = signed_lines(store, new).where(F.col("kind").isin(keywords) if keywords else F.lit(False))
        store.put_part("alerts", epoch, disputes.select(*line, F.col("sign").cast("bigint").alias("sign")))

    run_stream(spark, data_dir, store, "marketplace", on_new, files_per_batch)
    standing = store.parts("alerts", ALERT_LINES).groupBy(*line).agg(F.sum("sign").alias("n")).where("n > 0")
    first = F.min(F.struct("received_at", "upload_id", "line_no", "kind")).alias("first")
    return standing.groupBy("order_key").agg(first).select(
        "order_key",
        F.col("first.kind").alias("dispute_type"),
        F.col("first.upload_id").alias("alert_upload_id"),
        F.col("first.line_no").alias("alert_line_no"),
        F.col("first.received_at").alias("alerted_at"),
    )


def stream_daily_marketplace_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net marketplace money per transaction day, updated in place as lines arrive."""
    return daily_marketplace_net(spark, data_dir, new_store(spark, "daily-stream"))


def daily_marketplace_net(
    spark: SparkSession, data_dir: str, store: LineStore, files_per_batch: int | None = None
) -> DataFrame:
    """Add each micro-batch's change of every day it touches; the days are the sums of the changes."""

    def on_new(new: DataFrame, epoch: int) -> None:
        sign = F.col("sign")
        change = signed_lines(store, new).groupBy(F.col("txn_date").alias("day")).agg(
            F.sum(sign).alias("lines"),
            F.sum(sign * F.col("net_amount")).cast("decimal(28,4)").alias("net_amount"),
            F.coalesce(F.sum(F.when(F.col("kind") == "refund", sign)), F.lit(0)).alias("refund_lines"),
        )
        store.put_part("daily_net", epoch, change)

    run_stream(spark, data_dir, store, "marketplace", on_new, files_per_batch)
    changes = store.parts("daily_net", "day date, lines bigint, net_amount decimal(28,4), refund_lines bigint")
    return changes.groupBy("day").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.bround(F.sum("net_amount"), 2).cast("decimal(18,2)").alias("net_amount"),
        F.sum("refund_lines").cast("bigint").alias("refund_lines"),
    ).where("lines > 0")


LATE_AFTER_DAYS = 7


def stream_late_line_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload, stored lines that arrived more than a week after their transaction date."""
    return late_lines(spark, data_dir, new_store(spark, "late-stream"))


def late_lines(spark: SparkSession, data_dir: str, store: LineStore, files_per_batch: int | None = None) -> DataFrame:
    """Count late lines per upload and lag, so that a replaced line can be taken out again."""

    def on_new(new: DataFrame, epoch: int) -> None:
        lag = F.datediff(F.to_date("received_at"), F.col("txn_date"))
        late = signed_lines(store, new).withColumn("lag_days", lag).where(F.col("lag_days") > LATE_AFTER_DAYS)
        store.put_part("late_lines", epoch, late.groupBy("upload_id", "received_at", "lag_days").agg(F.sum("sign").alias("lines")))

    run_stream(spark, data_dir, store, "marketplace", on_new, files_per_batch)
    lags = store.parts("late_lines", "upload_id bigint, received_at timestamp_ntz, lag_days int, lines bigint")
    standing = lags.groupBy("upload_id", "received_at", "lag_days").agg(F.sum("lines").alias("lines")).where("lines > 0")
    return standing.groupBy("upload_id", "received_at").agg(
        F.sum("lines").cast("bigint").alias("late_lines"), F.max("lag_days").alias("max_lag_days")
    )
