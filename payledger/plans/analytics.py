"""Analytical jobs over orders and the ledger: refunds, buyers, quantiles, settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.parsing import MONEY, money
from payledger.operators import ledger as L
from payledger.operators import summaries as S
from payledger.plans import base
from payledger.settings import all_versions
from payledger.sources import tables


def refund_rate_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each SKU's marketplace orders that were refunded, with return postage."""
    s = base.settings_in_force(spark, data_dir)
    market, office = base.canonical_histories(spark, data_dir)
    orders = L.order_charges(L.order_rollup(L.marketplace_rollup(market), L.backoffice_order_info(office)), s)
    return (
        orders.groupBy("sku")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if("has_refund").alias("refunded"),
            F.count_if("full_refund").alias("full_refunds"),
            S.total(money("return_postage")).alias("return_postage"),
        )
        .withColumn("refund_rate", F.col("refunded").cast("double") / F.col("orders").cast("double"))
        .select("sku", "orders", "refunded", "full_refunds", "refund_rate", "return_postage")
    )


def refund_lag_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from first sale to first refund, and whether the refund came in a later upload."""
    lines = base.canonical_marketplace(spark, data_dir)
    is_order = F.col("kind") == "order"
    is_refund = F.col("kind") == "refund"
    upload_order = F.struct("received_at", "upload_id")
    g = lines.filter(is_order | is_refund).groupBy("order_key").agg(
        F.min(F.when(is_order, F.col("txn_date"))).alias("sale_date"),
        F.min(F.when(is_refund, F.col("txn_date"))).alias("refund_date"),
        F.min(F.when(is_refund, F.col("received_at"))).alias("refund_received"),
        F.min(F.when(is_refund, upload_order)).alias("_refund_upload"),
        F.min(F.when(is_order, upload_order)).alias("_order_upload"),
    )
    return g.filter(F.col("_refund_upload").isNotNull() & F.col("_order_upload").isNotNull()).select(
        "order_key",
        "sale_date",
        "refund_date",
        F.datediff("refund_date", "sale_date").alias("days_to_refund"),
        "refund_received",
        (F.col("_refund_upload") > F.col("_order_upload")).alias("late"),
    )


def unmatched_marketplace_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketplace orders with no back-office line, from their ledger rows."""
    s = base.settings_in_force(spark, data_dir)
    orders, rest = base.written_orders(spark, data_dir, s)
    return (
        base.ledger_of_written(orders, rest, s, base.PROCESSING_DAY)
        .filter((F.col("source") == "marketplace") & ~F.col("bo_matched"))
        .join(orders.where("lines is not null").select(F.col("order_key").alias("order_number"), "lines"), "order_number")
        .select("order_number", "transaction_date", "sku", "net_amount", "customer_payout", "lines")
    )


BUYER_LG_REGISTERS = 14


def approx_distinct_buyers_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per resolved SKU over sale lines (HyperLogLog sketches).

    Sketches are built map-side per partition and merged after the shuffle,
    so a SKU holding a large share of the lines costs no single task more
    than its partial sketches.  A sketch of 2^14 registers is exact to a buyer or two below a
    thousand buyers and within about 1.5% above.
    """
    market, office = base.canonical_histories(spark, data_dir)
    lines = L.enriched_lines(market.filter((F.col("kind") == "order") & F.col("buyer_ref").isNotNull()),
                             L.backoffice_order_info(office))
    return lines.groupBy(F.col("resolved_sku").alias("sku")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("buyer_ref", BUYER_LG_REGISTERS)).alias("buyers"),
        F.count(F.lit(1)).alias("sale_lines"),
    )


def approx_payout_quantiles_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of payouts per owner (mergeable sketches)."""
    ledger = base.full_ledger(spark, data_dir)
    q = F.percentile_approx("customer_payout", [0.5, 0.95], 10000)
    return ledger.groupBy("owner").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q")).select(
        "owner",
        "row_count",
        F.col("_q")[0].cast(MONEY).alias("p50"),
        F.col("_q")[1].cast(MONEY).alias("p95"),
    )


def settings_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved settings version and owner: payout and VAT against the version in force.

    Orders are rolled up once; each version only re-applies the charge
    rules, so the branches share the rollup's shuffle.
    """
    versions = all_versions(tables.settings(spark, data_dir))
    in_force = base.settings_in_force(spark, data_dir)
    market, office = base.canonical_histories(spark, data_dir)
    orders = L.order_rollup(L.marketplace_rollup(market), L.backoffice_order_info(office))
    orders = base.materialize(spark, orders, "orders")
    keys = market.select("order_key").distinct()
    office_rows = L.manual_rows(office, base.PROCESSING_DAY).unionByName(
        L.backoffice_only_rows(L.backoffice_only_lines(office, keys), base.PROCESSING_DAY)
    )
    office_sums = office_rows.groupBy("owner").agg(
        F.sum(money("customer_payout")).alias("payout"), F.sum(money("vat_amount")).alias("vat")
    )
    parts = []
    for v in versions:
        rows = L.finalize(L.marketplace_rows(L.order_charges(orders, v)))
        sums = rows.groupBy("owner").agg(F.sum("customer_payout").alias("payout"), F.sum("vat_amount").alias("vat"))
        parts.append(sums.unionByName(office_sums).withColumn("settings_id", F.lit(v.settings_id).cast("bigint")))
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    per = allv.groupBy("settings_id", "owner").agg(
        F.coalesce(F.sum("payout"), F.lit(0)).cast(MONEY).alias("payout"),
        F.coalesce(F.sum("vat"), F.lit(0)).cast(MONEY).alias("vat"),
    )
    owners = per.select("owner").distinct()
    cur = per.filter(F.col("settings_id") == in_force.settings_id).select(
        "owner", F.col("payout").alias("payout_in_force")
    )
    # every (version, owner) pair: owners seen under any version, per version
    full = (
        owners.withColumn("settings_id", F.explode(F.array(*[F.lit(v.settings_id).cast("bigint") for v in versions])))
        .join(per, ["settings_id", "owner"], "left")
        .join(cur, "owner", "left")
    )
    zero = F.lit(0).cast(MONEY)
    return full.select(
        "settings_id",
        "owner",
        F.coalesce("payout", zero).alias("payout"),
        F.coalesce("payout_in_force", zero).alias("payout_in_force"),
        (F.coalesce("payout", zero) - F.coalesce("payout_in_force", zero)).cast(MONEY).alias("difference"),
        F.coalesce("vat", zero).alias("vat"),
    )
