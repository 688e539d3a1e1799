"""Payout summary jobs: measures, periods, totals, stock value and SKU pivots."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.parsing import MONEY
from payledger.functions.periods import percent, pounds
from payledger.operators import summaries as S
from payledger.operators.reports import ReportFilters, apply_filters
from payledger.plans import base
from payledger.session import fresh_dir
from payledger.sources import tables
from payledger.sources.store import materialize


def _measured(spark: SparkSession, data_dir: str, stored: bool = False) -> DataFrame:
    ledger = base.stored_ledger(spark, data_dir) if stored else base.full_ledger(spark, data_dir)
    return S.measures(ledger)


def ledger_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """House earnings and total fees of every ledger row."""
    return _measured(spark, data_dir).select(
        "source", "upload_id", "line_no", "sku", "short_title", "house_earnings", "fees"
    )


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, ISO week and day labels of every ledger row."""
    return S.period_columns(base.full_ledger(spark, data_dir)).select(
        "source", "upload_id", "line_no", "transaction_date", "year", "month", "week", "day", "period_start"
    )


def overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine ledger-wide money totals."""
    return S.overall_totals(_measured(spark, data_dir))


def difference_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtotal-to-net, net-to-payout and subtotal-to-payout ratios."""
    return S.difference_ratios(_measured(spark, data_dir))


def listing_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of listed stock per SKU."""
    return S.stock_value(tables.listings(spark, data_dir))


def sku_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric by SKU and period at every grain, in long form."""
    return S.sku_period_totals(_measured(spark, data_dir))


def sku_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short title of each SKU's first ledger row and its first date."""
    return S.sku_profile(_measured(spark, data_dir))


def owner_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-owner money totals."""
    return S.owner_summary(_measured(spark, data_dir))


def summary_long(
    spark: SparkSession, measured: DataFrame, listings: DataFrame, metric: str = "payout", grain: str = "month"
) -> DataFrame:
    """SKU-by-period cells with margins, title, first date and stock value."""
    cells = S.sku_period_totals(measured, {metric: S.METRICS[metric]}, [grain]).select("sku", "period", "value")
    return S.payout_summary(S.summary_cells(cells), S.sku_profile(measured), S.stock_value(listings))


def payout_summary(spark: SparkSession, data_dir: str, metric: str = "payout", grain: str = "month") -> DataFrame:
    """The payout summary job for one metric and grain; returns the cells in long form.

    The job also works out the overall totals, the ratios and the owner
    summary over the same rows and writes them beside the cells.
    """
    parts = payout_summary_job(spark, data_dir, metric, grain)
    folder = fresh_dir(spark, "payout-summary")
    for name in ("totals", "ratios", "owners"):
        parts[name].write.mode("overwrite").parquet(f"{folder}/{name}")
    return parts["cells"]


def payout_summary_job(
    spark: SparkSession, data_dir: str, metric: str = "payout", grain: str = "month", filters: ReportFilters | None = None
) -> dict:
    """Summary cells plus totals, ratios and owner summary, all over the ledger rows that pass ``filters``."""
    measured = apply_filters(_measured(spark, data_dir, stored=True), filters or ReportFilters())
    return {
        "cells": summary_long(spark, measured, tables.listings(spark, data_dir), metric, grain),
        "totals": S.overall_totals(measured),
        "ratios": S.difference_ratios(measured),
        "owners": S.owner_summary(measured),
    }


def payout_cube(spark: SparkSession, data_dir: str, as_of: dt.date = base.PROCESSING_DAY) -> DataFrame:
    """Ledger sums by owner, SKU and day, written once for the summaries that read them several times.

    ``as_of`` is the processing day, on which manual sales and undated back-office sales are dated.
    """
    ledger = base.full_ledger(spark, data_dir, as_of=as_of)
    return materialize(spark, S.daily_cube(S.measures(ledger)), "payout-cube")


SUMMARY_FILTERS = ReportFilters(
    owners=["Harrowgate Breakers"], start=dt.date(2024, 7, 1), end=dt.date(2025, 6, 30)
)


def filtered_payout_summary(
    spark: SparkSession,
    data_dir: str,
    filters: ReportFilters = SUMMARY_FILTERS,
    as_of: dt.date = dt.date(2025, 3, 31),
    metric: str = "payout",
    grain: str = "month",
) -> DataFrame:
    """The payout summary of the rows that pass filters on owner, SKU and date, for any processing day."""
    rows = apply_filters(payout_cube(spark, data_dir, as_of), filters)
    return S.filtered_summary(rows, S.stock_value(tables.listings(spark, data_dir)), metric, grain)


def owner_payout_by_period_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The owner statement's sums per SKU and year, month, week and day."""
    return S.owner_periods(payout_cube(spark, data_dir))


def sku_period_pivot(spark: SparkSession, data_dir: str, metric: str = "payout", grain: str = "month") -> DataFrame:
    """Wide SKU-by-period table with title, first date, stock value and totals.

    Periods become columns in chronological order (days by date, not by label); they
    are few, so their labels are read first and passed to pivot.
    """
    long = materialize(spark, payout_summary(spark, data_dir, metric, grain), "payout-cells")
    observed = long.where(F.col("period") != S.GRAND_TOTAL_COLUMN).select("period").distinct().collect()
    periods = sorted((r.period for r in observed), key=lambda label: label.split("/")[::-1])
    wide = (
        long.groupBy("sku", "title", "first_date", "stock_value")
        .pivot("period", periods + [S.GRAND_TOTAL_COLUMN])
        .agg(F.first("value"))
        .fillna(0, subset=periods + [S.GRAND_TOTAL_COLUMN])
    )
    return wide.orderBy(F.col("sku") == S.GRAND_TOTAL_ROW, "sku")


def owner_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per owner and month: rows, orders, net, deductions, VAT and payout."""
    m = S.period_columns(_measured(spark, data_dir))
    return m.groupBy("owner", "month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("order_number").alias("orders"),
        *[
            S.total(c).alias(c)
            for c in ["net_amount", "shipping_cost", "refund_fee", "return_postage", "vat_amount", "customer_payout"]
        ],
    )


def owner_sku_payout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payout, net and row count per owner and SKU, with the share of the owner's payout."""
    pairs = _measured(spark, data_dir).groupBy("owner", "sku").agg(
        F.count(F.lit(1)).alias("row_count"),
        S.total("net_amount").alias("net_amount"),
        S.total("customer_payout").alias("customer_payout"),
        S.total("house_earnings").alias("house_earnings"),
    )
    owner_total = pairs.groupBy("owner").agg(F.sum("customer_payout").alias("_owner_total"))
    return pairs.join(owner_total, "owner").select(
        "owner",
        "sku",
        "row_count",
        "net_amount",
        "customer_payout",
        "house_earnings",
        F.when(F.col("_owner_total") == 0, F.lit(None))
        .otherwise(F.col("customer_payout").cast("double") / F.col("_owner_total").cast("double"))
        .alias("share_of_owner"),
    )


def vat_liability_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """VAT owed per month, taxable subtotal and rows under the global scheme."""
    m = S.period_columns(base.full_ledger(spark, data_dir))
    app = F.col("vat_applicable")
    return m.groupBy("month").agg(
        F.count_if(app).alias("vat_orders"),
        S.total("vat_amount").alias("vat_amount"),
        S.total("vat_deductible").alias("vat_deductible"),
        S.total(F.when(app, F.col("item_subtotal"))).alias("taxable_subtotal"),
        F.count_if(F.col("vat_global_scheme") == "Under Global Scheme").alias("global_scheme_rows"),
    )


def marketplace_fees_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketplace fees, postage and refund fees per month with the fee rate."""
    m = S.period_columns(base.full_ledger(spark, data_dir).filter(F.col("source") == "marketplace"))
    cols = [
        "final_value_fee_fixed",
        "final_value_fee_variable",
        "regulatory_fee",
        "refund_fee",
        "postage_packaging",
        "item_subtotal",
    ]
    g = m.groupBy("month").agg(*[S.total(c).alias(c) for c in cols])
    fees = F.col("final_value_fee_fixed") + F.col("final_value_fee_variable") + F.col("regulatory_fee")
    return g.withColumn(
        "fee_rate",
        F.when(F.col("item_subtotal") == 0, F.lit(None)).otherwise(
            -fees.cast("double") / F.col("item_subtotal").cast("double")
        ),
    )


def stock_vs_sales_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed stock value beside sales per SKU, including SKUs that never sold."""
    stock = S.stock_value(tables.listings(spark, data_dir))
    sales = _measured(spark, data_dir).groupBy("sku").agg(
        F.count(F.lit(1)).alias("sold_rows"),
        S.total("net_amount").alias("net_amount"),
        S.total("customer_payout").alias("customer_payout"),
    )
    zero = F.lit(0).cast(MONEY)
    return stock.join(sales, "sku", "full").select(
        "sku",
        F.coalesce("stock_value", F.lit(0).cast(S.STOCK)).alias("stock_value"),
        F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
        F.coalesce("sold_rows", F.lit(0)).cast("bigint").alias("sold_rows"),
        F.coalesce("net_amount", zero).alias("net_amount"),
        F.coalesce("customer_payout", zero).alias("customer_payout"),
    )


def formatted_owner_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner summary with pound text and each owner's share of all payouts."""
    owners = S.owner_summary(_measured(spark, data_dir))
    grand = owners.agg(F.sum("customer_payout")).first()[0]
    share = (
        F.lit(None).cast("string")
        if grand is None or grand == 0
        else percent(F.col("customer_payout") * F.lit(100) / F.lit(grand))
    )
    return owners.select(
        "owner",
        pounds("net_amount").alias("net_amount"),
        pounds("shipping_cost").alias("shipping_cost"),
        pounds("fees").alias("fees"),
        pounds("vat_amount").alias("vat_amount"),
        pounds("customer_payout").alias("customer_payout"),
        share.alias("payout_share"),
    )


PARTS_TOLERANCE = Decimal("0.02")


def ledger_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation checks over one written ledger, one row per check.

    ledger_vs_owner: ledger payout against the owner summary's total.
    ledger_vs_pivot: ledger payout against the monthly SKU payout cells plus
    the payout of undated rows.  payout_parts: rows whose payout misses net
    less shipping, refund fee, return postage and VAT by more than 0.02.
    unique_rows: row count against distinct row keys.
    """
    measured = _measured(spark, data_dir, stored=True)
    payout = S.total("customer_payout")
    ledger_total = measured.agg(payout.alias("v"))
    owner_total = S.owner_summary(measured).agg(S.total("customer_payout").alias("v"))
    cells = S.sku_period_totals(measured, {"payout": S.METRICS["payout"]}, ["month"]).agg(S.total("value").alias("v"))
    undated = measured.filter(F.col("transaction_date").isNull()).agg(payout.alias("v"))
    parts = (
        F.col("net_amount") - F.col("shipping_cost") - F.col("refund_fee") - F.col("return_postage") - F.col("vat_amount")
    )
    off = measured.agg(F.count_if(F.abs(F.col("customer_payout") - parts) > F.lit(PARTS_TOLERANCE)).alias("v"))
    rows = measured.agg(F.count(F.lit(1)).alias("v"))
    keys = measured.select("source", "upload_id", "line_no").distinct().agg(F.count(F.lit(1)).alias("v"))

    pivot_side = cells.unionByName(undated).agg(F.sum("v").alias("v"))
    zero = spark.range(1).select(F.lit(0).alias("v"))
    sides = [
        ("ledger_vs_owner", ledger_total, owner_total),
        ("ledger_vs_pivot", ledger_total, pivot_side),
        ("payout_parts", off, zero),
        ("unique_rows", rows, keys),
    ]
    values = None
    for name, left, right in sides:
        for side, df in (("left", left), ("right", right)):
            part = df.select(F.lit(name).alias("check_name"), F.lit(side).alias("side"), F.col("v").cast(MONEY).alias("v"))
            values = part if values is None else values.unionByName(part)
    # one row per check: its two single-row sides side by side
    return (
        values.groupBy("check_name")
        .agg(
            F.max(F.when(F.col("side") == "left", F.col("v"))).alias("left_value"),
            F.max(F.when(F.col("side") == "right", F.col("v"))).alias("right_value"),
        )
        .withColumn("passed", F.col("left_value") == F.col("right_value"))
    )
