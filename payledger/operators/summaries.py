"""Payout summary operators: measures, periods, totals, stock value, SKU pivots.

The scalable result is the long form (one row per SKU and period).  The wide
pivot is built last from it, with the period values passed explicitly.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from payledger.functions.parsing import MONEY, amount_or_zero
from payledger.functions.periods import GRAINS, period_label, period_start
from payledger.functions.text import short_title, sku_or_unknown, utrim

STOCK = DecimalType(38, 8)

# Summary metrics: name -> ledger measure.
METRICS = {"payout": "customer_payout", "net": "net_amount", "house_earnings": "house_earnings"}

TOTAL_METRICS = [
    "net_amount",
    "shipping_cost",
    "customer_payout",
    "item_subtotal",
    "postage_packaging",
    "fees",
    "return_postage",
    "vat_amount",
    "vat_deductible",
]

OWNER_COLUMNS = [
    "net_amount",
    "shipping_cost",
    "item_subtotal",
    "postage_packaging",
    "return_postage",
    "fees",
    "vat_amount",
    "vat_deductible",
    "customer_payout",
]

GRAND_TOTAL_ROW = "GRAND TOTAL"
GRAND_TOTAL_COLUMN = "Grand Total"


def total(c: str | Column) -> Column:
    """Sum that is 0 over no rows, as pennies."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(Decimal("0.00"))).cast(MONEY)


def measures(ledger: DataFrame) -> DataFrame:
    """House earnings, total fees, named SKU and short title per ledger row."""
    return ledger.withColumns(
        {
            "sku": sku_or_unknown("sku"),
            "house_earnings": (F.col("net_amount") - F.col("customer_payout")).cast(MONEY),
            "fees": (
                F.col("final_value_fee_fixed")
                + F.col("final_value_fee_variable")
                + F.col("regulatory_fee")
                + F.col("refund_fee")
            ).cast(MONEY),
            "short_title": short_title("item_title"),
        }
    )


def period_columns(ledger: DataFrame) -> DataFrame:
    d = F.col("transaction_date")
    return ledger.withColumns(
        {
            "year": period_label(d, "year"),
            "month": period_label(d, "month"),
            "week": period_label(d, "week"),
            "day": period_label(d, "day"),
            "period_start": period_start(d, "month"),
        }
    )


def overall_totals(measured: DataFrame) -> DataFrame:
    """Nine ledger-wide totals as (metric, value) rows."""
    wide = measured.agg(*[total(c).alias(c) for c in TOTAL_METRICS])
    stack = ", ".join(f"'{c}', `{c}`" for c in TOTAL_METRICS)
    return wide.selectExpr(f"stack({len(TOTAL_METRICS)}, {stack}) as (metric, value)")


def difference_ratios(measured: DataFrame) -> DataFrame:
    """Margin ratios; a zero denominator is replaced by 1."""
    t = measured.agg(
        total("item_subtotal").alias("s"), total("net_amount").alias("n"), total("customer_payout").alias("p")
    )

    def ratio(num: Column, den: Column) -> Column:
        den_d = F.when(den == 0, F.lit(1)).otherwise(den).cast("double")
        return (num.cast("double") / den_d).alias("r")

    s, n, p = F.col("s"), F.col("n"), F.col("p")
    return t.select(
        ratio(s - n, s).alias("subtotal_to_net"),
        ratio(n - p, n).alias("net_to_payout"),
        ratio(s - p, s).alias("subtotal_to_payout"),
    )


def stock_value(listings: DataFrame) -> DataFrame:
    """Listed stock value per trimmed SKU (null SKUs left out, not rounded)."""
    q = amount_or_zero("quantity")
    p = amount_or_zero("price")
    return (
        listings.filter(F.col("sku").isNotNull())
        .groupBy(utrim("sku").alias("sku"))
        .agg(
            F.sum(q * p).cast(STOCK).alias("stock_value"),
            F.count(F.lit(1)).alias("listings"),
        )
    )


def daily_cube(measured: DataFrame) -> DataFrame:
    """Sums per owner, SKU and day, and the number of ledger rows behind them.

    The columns keep their names, so every summary that adds up money reads the cube as it reads the ledger,
    and filters on owner, SKU and date apply to both alike.
    """
    return measured.groupBy("owner", "sku", "transaction_date").agg(
        F.count(F.lit(1)).alias("row_count"), *(total(c).alias(c) for c in [*TOTAL_METRICS, "house_earnings"])
    )


def with_periods(rows: DataFrame, grains=GRAINS) -> DataFrame:
    """Each row once per grain, with ``grain``, ``period`` and ``period_start`` of its date."""
    date = "transaction_date"
    periods = [
        F.struct(F.lit(g).alias("grain"), period_label(date, g).alias("period"), period_start(date, g).alias("period_start"))
        for g in grains
    ]
    return rows.select("*", F.inline(F.array(*periods)))


def owner_periods(cube: DataFrame) -> DataFrame:
    """The owner summary's sums per owner, SKU and period, at every grain; undated rows have a null period.

    The cube is divided by owner and SKU first, so that its rows are shuffled once and not once per grain.
    """
    return (
        with_periods(cube.repartition("owner", "sku"))
        .groupBy("grain", "owner", "sku", "period", "period_start")
        .agg(F.sum("row_count").cast("bigint").alias("row_count"), *(total(c).alias(c) for c in OWNER_COLUMNS))
    )


def filtered_summary(cube: DataFrame, stock: DataFrame, metric: str, grain: str) -> DataFrame:
    """Totals, ratios, SKU-by-period cells, stock value and owner payouts in long form, all from the same rows."""
    cells = sku_period_totals(cube, {metric: METRICS[metric]}, [grain]).select("sku", "period", "value")
    per_sku = cells.groupBy("sku").agg(F.lit(GRAND_TOTAL_COLUMN).alias("period"), F.sum("value").alias("value"))
    listed = per_sku.select("sku").join(stock, "sku", "left")
    ratios = difference_ratios(cube)
    names = ", ".join(f"'{c}', `{c}`" for c in ratios.columns)
    none = F.lit(None).cast("string")
    sections = [
        ("total", overall_totals(cube).select("metric", none, "value")),
        ("ratio", ratios.selectExpr(f"stack({len(ratios.columns)}, {names}) as (name, value)").select("name", none, "value")),
        ("cell", cells.unionByName(per_sku)),
        ("stock", listed.select("sku", none, F.coalesce("stock_value", F.lit(0)))),
        ("owner", cube.groupBy("owner").agg(total(METRICS["payout"]).alias("value")).select("owner", none, "value")),
    ]
    parts = [
        rows.toDF("name", "period", "value").select(
            F.lit(section).alias("section"), "name", "period", F.col("value").cast("double").alias("value")
        )
        for section, rows in sections
    ]
    return reduce(DataFrame.unionByName, parts)


def sku_period_totals(measured: DataFrame, metrics: dict[str, str] | None = None, grains=GRAINS) -> DataFrame:
    """Long-form sums per (metric, grain, sku, period) over dated rows.

    Rows are first summed per (sku, day), the finest grain, with partial
    aggregation before the shuffle; that much smaller table is divided by
    SKU, and every grain is derived from it in place.
    """
    metrics = metrics or METRICS
    daily = (
        measured.filter(F.col("transaction_date").isNotNull())
        .groupBy("sku", "transaction_date")
        .agg(*[F.sum(col).alias(name) for name, col in metrics.items()])
    )
    sums = (
        with_periods(daily.repartition("sku"), grains)
        .groupBy("grain", "sku", "period", "period_start")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )
    stack = ", ".join(f"'{name}', `{name}`" for name in metrics)
    out = sums.selectExpr("grain", "sku", "period", "period_start", f"stack({len(metrics)}, {stack}) as (metric, value)")
    return out.select("metric", "grain", "sku", "period", "period_start", F.col("value").cast(MONEY).alias("value"))


def sku_profile(measured: DataFrame) -> DataFrame:
    """Per SKU: short title of its first row in reading order, first date."""
    first_key = F.struct(
        F.col("transaction_date").isNotNull().alias("dated"),
        F.col("transaction_date"),
        F.col("source"),
        F.col("upload_id"),
        F.col("line_no"),
    )
    return measured.groupBy("sku").agg(
        F.min_by("short_title", first_key).alias("short_title"),
        F.min("transaction_date").alias("first_date"),
    )


def owner_summary(measured: DataFrame) -> DataFrame:
    return measured.groupBy("owner").agg(*[total(c).alias(c) for c in OWNER_COLUMNS])


def summary_cells(totals: DataFrame) -> DataFrame:
    """Cells with per-SKU and per-period margins, in long form.

    ``cube(sku, period)`` yields the cells, each SKU's 'Grand Total', each
    period's 'GRAND TOTAL' and the overall total in one aggregation over the
    (already small) per-cell sums.
    """
    c = totals.cube("sku", "period").agg(
        F.sum("value").alias("value"),
        F.grouping("sku").alias("_gs"),
        F.grouping("period").alias("_gp"),
    )
    return c.select(
        F.when(F.col("_gs") == 1, F.lit(GRAND_TOTAL_ROW)).otherwise(F.col("sku")).alias("sku"),
        F.when(F.col("_gp") == 1, F.lit(GRAND_TOTAL_COLUMN)).otherwise(F.col("period")).alias("period"),
        F.col("value").cast(MONEY).alias("value"),
        (F.col("_gs") == 1).alias("is_total_row"),
    )


def payout_summary(cells: DataFrame, profile: DataFrame, stock: DataFrame) -> DataFrame:
    """Attach title, first date and stock value; total rows get the shown SKUs' stock."""
    shown = cells.filter(~F.col("is_total_row")).select("sku").distinct()
    total_stock = shown.join(stock, "sku").agg(F.sum("stock_value")).first()[0] or Decimal(0)
    body = (
        cells.filter(~F.col("is_total_row"))
        .join(profile, "sku", "left")
        .join(stock.select("sku", "stock_value"), "sku", "left")
        .select(
            "sku",
            "period",
            "value",
            F.coalesce("short_title", F.lit("N/A")).alias("title"),
            "first_date",
            F.coalesce("stock_value", F.lit(0)).cast(STOCK).alias("stock_value"),
        )
    )
    totals = cells.filter(F.col("is_total_row")).select(
        "sku",
        "period",
        "value",
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("date").alias("first_date"),
        F.lit(total_stock).cast(STOCK).alias("stock_value"),
    )
    return body.unionByName(totals)
