"""Time-travel jobs: the ledger as it stood at a moment, restatements, replays.

The history as it stood at a moment is the full history restricted to
lines received by then (first arrivals never change afterwards), so these
jobs filter one written history instead of re-deduplicating per moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from payledger.functions.parsing import moment, money
from payledger.operators import ledger as L
from payledger.operators.ordering import assign_positions
from payledger.operators.versions import ledger_versions, payment_runs
from payledger.plans import base
from payledger.settings import all_versions, in_force
from payledger.sources import tables
from payledger.sources.store import materialize


def _received_by(df: DataFrame, at: dt.datetime) -> DataFrame:
    return df.filter(F.col("received_at") <= moment(at))


def ledger_at(spark: SparkSession, data_dir: str, cutoff: dt.datetime, settings=None, as_of: dt.date | None = None) -> DataFrame:
    """Ledger over lines received at or before ``cutoff``."""
    market, office = base.canonical_histories(spark, data_dir)
    s = settings or in_force(tables.settings(spark, data_dir), cutoff)
    return L.build_ledger(_received_by(market, cutoff), _received_by(office, cutoff), s, as_of or cutoff.date())


def ledger_as_of_cutoff(spark: SparkSession, data_dir: str, cutoff: dt.datetime = base.CUTOFF) -> DataFrame:
    """The ledger as it stood at the cutoff, with the settings saved by then."""
    return ledger_at(spark, data_dir, cutoff).select(
        "source",
        "upload_id",
        "line_no",
        "order_number",
        "owner",
        "transaction_date",
        "net_amount",
        "vat_amount",
        "customer_payout",
        "has_refund",
    )


def late_refund_restatements(spark: SparkSession, data_dir: str, cutoff: dt.datetime = base.CUTOFF) -> DataFrame:
    """Marketplace orders whose payout, refund flag or VAT changed after the cutoff."""
    s = base.settings_in_force(spark, data_dir)
    market, office = base.canonical_histories(spark, data_dir)
    before = L.build_ledger(_received_by(market, cutoff), _received_by(office, cutoff), s, base.PROCESSING_DAY)
    after = L.build_ledger(market, office, s, base.PROCESSING_DAY)

    def pick(df: DataFrame, suffix: str) -> DataFrame:
        return df.filter(F.col("source") == "marketplace").select(
            "order_number",
            F.col("owner").alias(f"owner_{suffix}"),
            F.col("customer_payout").alias(f"payout_{suffix}"),
            F.col("has_refund").alias(f"refund_{suffix}"),
            F.col("vat_amount").alias(f"vat_{suffix}"),
        )

    late = (
        market.filter(F.col("received_at") > moment(cutoff))
        .groupBy(F.col("order_key").alias("order_number"))
        .agg(F.count(F.lit(1)).alias("late_lines"))
    )
    changed = (
        ~F.col("payout_before").eqNullSafe(F.col("payout_after"))
        | ~F.col("refund_before").eqNullSafe(F.col("refund_after"))
        | ~F.col("vat_before").eqNullSafe(F.col("vat_after"))
    )
    return (
        pick(before, "before")
        .join(pick(after, "after"), "order_number", "left")
        .filter(changed)
        .join(late, "order_number", "left")
        .select(
            "order_number",
            "owner_after",
            "payout_before",
            "payout_after",
            "refund_before",
            "refund_after",
            "vat_before",
            "vat_after",
            F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"),
        )
    )


REPLAY_SCHEMA = StructType(
    [
        StructField("step", LongType()),
        StructField("upload_id", LongType()),
        StructField("ledger_rows", LongType()),
        StructField("total_net", DecimalType(18, 2)),
        StructField("total_payout", DecimalType(18, 2)),
        StructField("total_vat", DecimalType(18, 2)),
        StructField("refunded_orders", LongType()),
    ]
)


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction uploads numbered 1.. in arrival order (one row per file)."""
    up = tables.uploads(spark, data_dir).filter(F.col("feed").isin("marketplace", "backoffice"))
    up = up.select("upload_id", "received_at")
    return assign_positions(spark, up, [F.col("received_at"), F.col("upload_id")], "step")


def _order_events(market: DataFrame, office: DataFrame, steps: DataFrame) -> DataFrame:
    """Per order key and upload step: what that upload added to the order.

    Marketplace and non-manual back-office lines are pre-aggregated per
    (order, step), so an order has at most one row per upload that touched it.
    """
    zero = F.lit(0).cast("decimal(28,4)")
    m = market.join(steps.select("upload_id", "step"), "upload_id").groupBy("order_key", "step").agg(
        F.count(F.lit(1)).alias("m_lines"),
        F.sum("net_amount").alias("m_net"),
        F.sum("item_subtotal").alias("m_subtotal"),
        F.bool_or(F.col("kind") == "refund").alias("m_refund"),
        F.bool_or(F.col("kind") == "postage label").alias("m_label"),
    )
    only = L.backoffice_only_rows(office.filter(~F.col("is_manual")), dt.date(1970, 1, 1))
    only = L.finalize(only)
    lines = office.filter(~F.col("is_manual")).select(
        "order_key", "upload_id", "line_no", F.coalesce("shipping_cost", zero).alias("ship")
    )
    b = (
        lines.join(only.select("upload_id", "line_no", "net_amount", "customer_payout"), ["upload_id", "line_no"])
        .join(steps.select("upload_id", "step"), "upload_id")
        .groupBy("order_key", "step")
        .agg(
            F.count(F.lit(1)).alias("b_lines"),
            F.sum("ship").alias("b_ship"),
            F.sum("net_amount").alias("b_net"),
            F.sum("customer_payout").alias("b_payout"),
        )
    )
    return m.join(b, ["order_key", "step"], "full")


def _order_state(events: DataFrame, s) -> DataFrame:
    """Each order's contribution to the ledger totals after each step that touched it."""
    upto = Window.partitionBy("order_key").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = events.select(
        "order_key",
        "step",
        F.coalesce(F.sum("m_lines").over(upto), F.lit(0)).alias("m_lines"),
        F.sum("m_net").over(upto).alias("net_amount"),
        F.sum("m_subtotal").over(upto).alias("item_subtotal"),
        F.coalesce(F.max("m_refund").over(upto), F.lit(False)).alias("_refund"),
        F.coalesce(F.max("m_label").over(upto), F.lit(False)).alias("has_postage_label"),
        F.coalesce(F.sum("b_lines").over(upto), F.lit(0)).alias("b_lines"),
        F.sum("b_ship").over(upto).alias("_ship"),
        F.coalesce(F.sum("b_net").over(upto), F.lit(0)).alias("b_net"),
        F.coalesce(F.sum("b_payout").over(upto), F.lit(0)).alias("b_payout"),
    ).withColumns(
        {
            "order_type": F.when(F.col("_refund"), F.lit("refund"))
            .when(F.col("has_postage_label"), F.lit("postage_label"))
            .otherwise(F.lit("order")),
            "shipping_cost": F.when(F.col("b_lines") > 0, F.col("_ship")),
        }
    )
    charged = run.withColumns(L.charge_columns(s))
    market = F.col("m_lines") > 0
    zero = F.lit(0).cast("decimal(18,2)")
    return charged.select(
        "order_key",
        "step",
        F.when(market, F.lit(1)).otherwise(F.col("b_lines")).cast("bigint").alias("rows"),
        F.when(market, money("net_amount")).otherwise(F.col("b_net")).alias("net"),
        F.when(market, money("customer_payout")).otherwise(F.col("b_payout")).alias("payout"),
        F.when(market, money("vat_amount")).otherwise(zero).alias("vat"),
        F.when(market & F.col("has_refund"), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("refunded"),
    )


REPLAY_METRICS = ["rows", "net", "payout", "vat", "refunded"]


def _deltas(state: DataFrame) -> DataFrame:
    """Change of each order's contribution at each step that touched it."""
    w = Window.partitionBy("order_key").orderBy("step")
    return state.select(
        "step", *[(F.col(m) - F.coalesce(F.lag(m).over(w), F.lit(0))).alias(m) for m in REPLAY_METRICS]
    )


def upload_replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger totals after each transaction upload, replayed in arrival order.

    One pass, no per-upload rebuild: every order's contribution to the totals
    is worked out at each upload that touched it (windows per order key over
    at most one pre-aggregated row per upload), its changes are summed per
    step, and a running sum over the steps gives the totals.  Each step uses
    the settings saved at or before its arrival (the earliest if none); each
    settings version is applied to the same written events.
    """
    market, office = base.canonical_histories(spark, data_dir)
    steps = materialize(spark, _steps(spark, data_dir), "replay-steps")
    events = materialize(spark, _order_events(market, office, steps), "replay-events")
    versions = all_versions(tables.settings(spark, data_dir))

    manual = L.finalize(L.manual_rows(office, base.PROCESSING_DAY)).join(steps.select("upload_id", "step"), "upload_id")
    manual = manual.select(
        "step",
        F.lit(1).cast("bigint").alias("rows"),
        F.col("net_amount").alias("net"),
        F.col("customer_payout").alias("payout"),
        F.lit(0).cast("decimal(18,2)").alias("vat"),
        F.lit(0).cast("bigint").alias("refunded"),
    )
    version_at = F.lit(versions[0].settings_id)
    for v in versions:
        if v.saved_at is not None:
            version_at = F.when(F.col("received_at") >= moment(v.saved_at), F.lit(v.settings_id)).otherwise(version_at)
    running = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = []
    for v in versions:
        per_step = (
            _deltas(_order_state(events, v))
            .unionByName(manual)
            .groupBy("step")
            .agg(*[F.sum(m).alias(m) for m in REPLAY_METRICS])
        )
        # one row per upload: the running sum runs over the uploads, not the lines
        totals = steps.join(per_step, "step", "left").select(
            "step", "upload_id", "received_at", *[F.sum(F.coalesce(m, F.lit(0))).over(running).alias(m) for m in REPLAY_METRICS]
        )
        parts.append(totals.filter(version_at == F.lit(v.settings_id)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.col("step").cast("bigint").alias("step"),
        "upload_id",
        F.col("rows").cast("bigint").alias("ledger_rows"),
        F.col("net").cast("decimal(18,2)").alias("total_net"),
        F.col("payout").cast("decimal(18,2)").alias("total_payout"),
        F.col("vat").cast("decimal(18,2)").alias("total_vat"),
        F.col("refunded").cast("bigint").alias("refunded_orders"),
    )


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    market, office = base.canonical_histories(spark, data_dir)
    return ledger_versions(market, office, base.settings_in_force(spark, data_dir), base.PROCESSING_DAY)


def ledger_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every ledger row and when it held, under the settings in force."""
    return _versions(spark, data_dir)


FIRST_RUN, LAST_RUN = dt.date(2024, 2, 1), dt.date(2026, 2, 1)


def owner_payment_runs(
    spark: SparkSession, data_dir: str, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN
) -> DataFrame:
    """What each owner is due at every monthly run, after what earlier runs paid and what late lines changed."""
    return payment_runs(materialize(spark, _versions(spark, data_dir), "ledger-versions"), first, last)
