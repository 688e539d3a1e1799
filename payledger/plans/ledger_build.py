"""Ledger jobs: canonical lines, order rollups, charges and the ledger itself.

Each function takes a Spark session and the folder holding the feed tables
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.parsing import money
from payledger.operators import ledger as L
from payledger.operators.ordering import assign_positions, date_order
from payledger.plans import base
from payledger.plans.jobs import new_store
from payledger.settings import VAT_METHODS


def canonical_marketplace_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored marketplace lines with cleaned order key, kind, date and amounts."""
    return base.canonical_marketplace(spark, data_dir).select(
        "upload_id",
        "line_no",
        "order_key",
        "kind",
        "txn_date",
        "sku",
        "item_title",
        "net_amount",
        "item_subtotal",
        "postage_packaging",
        "final_value_fee_fixed",
        "final_value_fee_variable",
        "regulatory_fee",
    )


def canonical_backoffice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored back-office lines with cleaned order key and the manual-sale marker."""
    return base.canonical_backoffice(spark, data_dir).select(
        "upload_id",
        "line_no",
        "order_key",
        "is_manual",
        "owner",
        "sku",
        "item_title",
        "shipping_cost",
        "order_price",
        "net_sales",
        "order_date",
    )


def backoffice_order_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner, SKU and total shipping per back-office order."""
    return L.backoffice_order_info(base.canonical_backoffice(spark, data_dir))


def enriched_marketplace_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every marketplace line with back-office owner, shipping and resolved SKU."""
    info = L.backoffice_order_info(base.canonical_backoffice(spark, data_dir))
    return L.enriched_lines(base.canonical_marketplace(spark, data_dir), info).select(
        "upload_id", "line_no", "order_key", "owner", "shipping_cost", "resolved_sku"
    )


def _orders(spark: SparkSession, data_dir: str, keywords: list[str] | None = None) -> DataFrame:
    info = L.backoffice_order_info(base.canonical_backoffice(spark, data_dir))
    rollup = L.marketplace_rollup(base.canonical_marketplace(spark, data_dir), keywords)
    return L.order_rollup(rollup, info)


def marketplace_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per marketplace order: sums, first values and the order type."""
    return _orders(spark, data_dir).select(
        "order_key",
        "upload_id",
        "line_no",
        "txn_date",
        "owner",
        "sku",
        "item_title",
        "shipping_cost",
        "net_amount",
        "item_subtotal",
        "postage_packaging",
        "final_value_fee_fixed",
        "final_value_fee_variable",
        "regulatory_fee",
        "order_type",
        "has_postage_label",
    )


def marketplace_order_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund, return postage, VAT and payout of each marketplace order."""
    s = base.settings_in_force(spark, data_dir)
    charged = L.order_charges(_orders(spark, data_dir), s)
    return charged.select(
        "order_key",
        money("item_subtotal").alias("item_subtotal"),
        money("refund_fee").alias("refund_fee"),
        money("return_postage").alias("return_postage"),
        money("vat_amount").alias("vat_amount"),
        money("customer_payout").alias("customer_payout"),
        "has_refund",
        "vat_applicable",
    )


def vat_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """VAT and payout of each marketplace order under all three VAT methods."""
    s = base.settings_in_force(spark, data_dir)
    cols = L.charge_columns(s, list(VAT_METHODS))
    charged = _orders(spark, data_dir).withColumns(cols)
    names = {
        "Based on Net Sales": "net_sales",
        "Based on Order Value": "order_value",
        "Based on Customer Payout": "customer_payout",
    }
    out = [F.col("order_key"), F.col("vat_applicable")]
    for method, short in names.items():
        out.append(money(F.col(f"`vat_amount_{method}`")).alias(f"vat_{short}"))
        out.append(money(F.col(f"`customer_payout_{method}`")).alias(f"payout_{short}"))
    return charged.select(*out)


def manual_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows of manual back-office sales."""
    rows = L.manual_rows(base.canonical_backoffice(spark, data_dir), base.PROCESSING_DAY)
    return L.finalize(rows).select(
        "source",
        "upload_id",
        "line_no",
        "order_number",
        "owner",
        "sku",
        "item_title",
        "transaction_date",
        "net_amount",
        "shipping_cost",
        "customer_payout",
    )


def backoffice_only_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows of back-office sales that never reached the marketplace."""
    office = base.canonical_backoffice(spark, data_dir)
    keys = base.canonical_marketplace(spark, data_dir).select("order_key").distinct()
    rows = L.backoffice_only_rows(L.backoffice_only_lines(office, keys), base.PROCESSING_DAY)
    return L.finalize(rows).select(
        "source",
        "upload_id",
        "line_no",
        "order_number",
        "owner",
        "sku",
        "item_title",
        "transaction_date",
        "net_amount",
        "shipping_cost",
        "customer_payout",
    )


def build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payout ledger with the settings in force, written to a ledger table.

    The settings are checked (an unknown VAT method is rejected) before any
    work starts; the ledger is written with the settings it was built with
    and read back from the table.
    """
    settings = base.settings_in_force(spark, data_dir)
    store = new_store(spark, "ledger-store")
    store.replace("ledger", base.full_ledger(spark, data_dir, settings))
    store.record_ledger_state({"rules": settings.rule_key(), "keywords": settings.keywords,
                               "settings_id": settings.settings_id, "as_of": str(base.PROCESSING_DAY)})
    return store.current("ledger").select(*L.LEDGER_COLUMNS)


def dispute_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger row with verify_flag: its order has a dispute-type line."""
    return base.full_ledger(spark, data_dir).select("source", "upload_id", "line_no", "order_number", "verify_flag")


def sorted_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger in reading order with 1-based positions."""
    ledger = base.full_ledger(spark, data_dir).select(
        "source", "upload_id", "line_no", "order_number", "transaction_date", "customer_payout"
    )
    return assign_positions(spark, ledger, date_order()).select(
        "position", "source", "upload_id", "line_no", "order_number", "transaction_date", "customer_payout"
    )
