"""Brute-force replay: rebuild the whole ledger after every upload.

Slow (one ledger build per upload) but obviously right; the one-pass
replay job is checked against it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.parsing import moment
from payledger.operators import ledger as L
from payledger.plans import base
from payledger.plans.timeline import REPLAY_SCHEMA
from payledger.settings import all_versions
from payledger.sources import tables


def replay_by_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    market, office = base.canonical_histories(spark, data_dir)
    versions = all_versions(tables.settings(spark, data_dir))
    steps = (
        tables.uploads(spark, data_dir)
        .filter(F.col("feed").isin("marketplace", "backoffice"))
        .select("upload_id", "received_at")
        .orderBy("received_at", "upload_id")
        .collect()
    )
    rows = []
    for i, up in enumerate(steps, start=1):
        so_far = (F.col("received_at") < moment(up.received_at)) | (
            (F.col("received_at") == moment(up.received_at)) & (F.col("upload_id") <= F.lit(up.upload_id))
        )
        saved = [v for v in versions if v.saved_at is not None and v.saved_at <= up.received_at]
        s = saved[-1] if saved else versions[0]
        ledger = L.build_ledger(market.filter(so_far), office.filter(so_far), s, up.received_at.date())
        t = ledger.agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("net_amount"), F.lit(0)).alias("net"),
            F.coalesce(F.sum("customer_payout"), F.lit(0)).alias("pay"),
            F.coalesce(F.sum("vat_amount"), F.lit(0)).alias("vat"),
            F.count_if("has_refund").alias("ref"),
        ).first()
        rows.append((i, up.upload_id, t.n, t.net, t.pay, t.vat, t.ref))
    return spark.createDataFrame(rows, REPLAY_SCHEMA)
