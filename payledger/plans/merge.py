"""A ledger kept current by merging: late lines restate their orders without old lines being read again.

The store holds each order's facts as mergeable parts, one per order and arrival, and the ledger's rows, both
divided into buckets by order key. A merge adds the parts of the new lines, works out the orders they touch
from their parts, and rewrites only the buckets with such orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.parsing import moment
from payledger.operators import canonical
from payledger.operators import ledger as L
from payledger.operators.versions import ROW_KEY, merge_parts, order_parts
from payledger.plans import base
from payledger.plans.jobs import FEEDS, new_store, uploads_in_order
from payledger.settings import PayoutSettings
from payledger.sources import tables
from payledger.sources.store import LineStore, materialize

#: Parts of the stored ledger; more of them make small merges cheaper and full reads dearer.
BUCKETS = 64


def _bucket(order: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(order), F.lit(buckets)).cast("int").alias("bucket")


def _stored_parts(store: LineStore, touched: list[int]) -> DataFrame:
    return store.spark.read.parquet(f"{store.root}/order_parts").where(F.col("bucket").isin(touched))


def merge_lines(
    store: LineStore,
    number: int,
    lines: dict[str, DataFrame],
    settings: PayoutSettings,
    as_of: dt.date,
    buckets: int = BUCKETS,
) -> None:
    """Store the new ones of ``lines`` (per feed) and merge them into the stored ledger.

    Batches are numbered from 0 in arrival order. A batch that was stopped can be merged again under its
    number: it overwrites what it had written.
    """
    new = {feed: store.ingest_with_new(feed, rows, number)[1] for feed, rows in lines.items()}
    market = canonical.canonical_marketplace(new["marketplace"])
    office = canonical.canonical_backoffice(new["backoffice"])
    parts = order_parts(market, office, settings.keywords).select("*", _bucket("order_key", buckets))
    parts.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{store.root}/order_parts/merge={number}")

    keys = materialize(store.spark, market.select("order_key").union(office.select("order_key")).distinct(), "touched")
    touched = [r.bucket for r in keys.select(_bucket("order_key", buckets)).distinct().collect()]
    if not touched:
        return
    stored = _stored_parts(store, touched).join(keys, "order_key", "left_semi")
    orders = merge_parts(stored, ("merge", "received_at")).where("lines > 0")
    orders = materialize(store.spark, orders, "touched-orders")
    unsold = office.where("not is_manual").join(orders.select("order_key"), "order_key", "left_anti")
    fresh = L.finalize(
        L.marketplace_rows(L.order_charges(L.orders_from_facts(orders), settings))
        .unionByName(L.manual_rows(office, as_of))
        .unionByName(L.backoffice_only_rows(unsold, as_of))
    ).select(*L.LEDGER_COLUMNS, _bucket("order_number", buckets))
    fresh = materialize(store.spark, fresh, "fresh-rows")

    path = f"{store.root}/merged_ledger"
    if number > 0:
        # Sold orders have new marketplace rows, and no back-office rows of their own any more.
        sold = orders.select(F.col("order_key").alias("order_number"), F.explode(F.array(*map(F.lit, ("marketplace", "backoffice_only")))).alias("source"))
        old = store.spark.read.parquet(path).where(F.col("bucket").isin(touched))
        kept = old.join(sold, ["order_number", "source"], "left_anti").join(fresh.select(*ROW_KEY), [*ROW_KEY], "left_anti")
        fresh = materialize(store.spark, kept.unionByName(fresh), "merged-rows")
    fresh = fresh.repartition("bucket")
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def merge_uploads(
    store: LineStore,
    data_dir: str,
    cutoff: dt.datetime,
    settings: PayoutSettings,
    as_of: dt.date,
    uploads_per_merge: int = 32,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merge all uploads: first those received by ``cutoff`` at once, then the later ones, a few at a time.

    A merge reads the fingerprints of all stored lines, and many uploads together touch every bucket. So it takes
    ``uploads_per_merge`` uploads or, if that is more, a quarter of the number merged before: the merges together
    then cost a few times the last one, however many uploads there are. The last merged upload is recorded, so a
    job that was stopped goes on after it.
    """
    spark = store.spark
    uploads = uploads_in_order(spark, data_dir)
    state = store.current("merge_state")
    last = None if state is None else state.first()
    number = 0 if last is None else last.merged + 1
    done = 0 if last is None else next((i for i, u in enumerate(uploads, 1) if u.upload_id == last.upload_id), 0)
    while number == 0 or done < len(uploads):
        if number == 0:
            done = sum(u.received_at <= cutoff for u in uploads)
            chosen = F.col("received_at") <= moment(cutoff)
        else:
            group = uploads[done : done + max(uploads_per_merge, done // 4)]
            done += len(group)
            chosen = F.col("upload_id").isin([u.upload_id for u in group])
        lines = {feed: tables.table(spark, data_dir, name).where(chosen) for feed, name in FEEDS.items()}
        merge_lines(store, number, lines, settings, as_of, buckets)
        merged = uploads[done - 1].upload_id if done else None
        store.replace("merge_state", spark.createDataFrame([(number, merged)], "merged int, upload_id bigint"))
        number += 1
    return spark.read.parquet(f"{store.root}/merged_ledger")


def incremental_ledger_merge(spark: SparkSession, data_dir: str, cutoff: dt.datetime = base.CUTOFF) -> DataFrame:
    """The ledger of the uploads received by ``cutoff``, with every later upload merged in."""
    settings = base.settings_in_force(spark, data_dir)
    return merge_uploads(new_store(spark, "merge-store"), data_dir, cutoff, settings, base.PROCESSING_DAY).select(
        "source",
        "upload_id",
        "line_no",
        "order_number",
        "owner",
        "sku",
        "transaction_date",
        "net_amount",
        "vat_amount",
        "customer_payout",
        "has_refund",
    )
