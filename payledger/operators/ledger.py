"""The payout ledger: marketplace orders, manual sales and back-office-only sales.

Plan shape (one lazy DataFrame):

* marketplace lines are rolled up to one row per order *before* any join,
  so the join with the back office is one-to-one on order keys and hot
  pseudo-orders ('nan', '--') are reduced map-side by partial aggregation;
* back-office lines are rolled up per order for owner, SKU and shipping;
* both rollups are hash-partitioned on the order key, so their join and the
  dispute lookup reuse that partitioning instead of shuffling again;
* manual lines are a projection; back-office-only lines are a left anti
  join against marketplace order keys.

Amounts are exact decimals and every money column is rounded half-even to
pennies on its own at the end, so parts can miss the payout by 0.01.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.functions.parsing import AMOUNT, dec, money
from payledger.functions.text import (
    UNKNOWN_OWNER,
    UNKNOWN_SKU,
    usable_sku,
    utrim,
)
from payledger.operators.dedup import arrival_key
from payledger.settings import CUSTOMER_PAYOUT, NET_SALES, ORDER_VALUE, VAT_METHODS, PayoutSettings
from payledger.sources.tables import MARKETPLACE_MONEY

UNDER_GLOBAL_SCHEME = "Under Global Scheme"

LEDGER_COLUMNS = [
    "source",
    "upload_id",
    "line_no",
    "order_number",
    "owner",
    "sku",
    "transaction_date",
    "item_title",
    "net_amount",
    "shipping_cost",
    "item_subtotal",
    "postage_packaging",
    "final_value_fee_fixed",
    "final_value_fee_variable",
    "regulatory_fee",
    "refund_fee",
    "return_postage",
    "vat_global_scheme",
    "vat_amount",
    "vat_deductible",
    "customer_payout",
    "has_refund",
    "vat_applicable",
]
LEDGER_MONEY = [
    "net_amount",
    "shipping_cost",
    "item_subtotal",
    "postage_packaging",
    "final_value_fee_fixed",
    "final_value_fee_variable",
    "regulatory_fee",
    "refund_fee",
    "return_postage",
    "vat_amount",
    "vat_deductible",
    "customer_payout",
]
# Extra columns kept beside the ledger for reports and checks.
LEDGER_EXTRAS = ["verify_flag", "bo_matched"]


def ledger_schema() -> str:
    """Names and types of the ledger's columns."""
    types = {"upload_id": "bigint", "line_no": "int", "transaction_date": "date"}
    types |= dict.fromkeys(LEDGER_MONEY, "decimal(18,2)")
    types |= dict.fromkeys(["has_refund", "vat_applicable", *LEDGER_EXTRAS], "boolean")
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in [*LEDGER_COLUMNS, *LEDGER_EXTRAS])


def zero() -> Column:
    return F.lit(Decimal("0.0000")).cast(AMOUNT)


def backoffice_order_info(backoffice: DataFrame, by: tuple[str, ...] = ("order_key",)) -> DataFrame:
    """Per non-manual order: first non-null owner and SKU, summed shipping.

    With more grouping columns ``by``, the same facts of each part of an order's lines.
    """
    return backoffice.filter(~F.col("is_manual")).groupBy(*by).agg(*_info_columns())


def _info_columns() -> list[Column]:
    arr = arrival_key()
    return [
        F.min_by("owner", F.when(F.col("owner").isNotNull(), arr)).alias("owner"),
        F.min_by("sku", F.when(F.col("sku").isNotNull(), arr)).alias("sku"),
        F.sum(F.coalesce(F.col("shipping_cost"), zero())).cast(AMOUNT).alias("shipping_cost"),
    ]


def enriched_lines(marketplace: DataFrame, order_info: DataFrame) -> DataFrame:
    """Every marketplace line with its order's back-office owner, shipping and resolved SKU."""
    info = order_info.select(
        "order_key", "owner", "shipping_cost", F.col("sku").alias("_bo_sku")
    )
    return marketplace.join(info, "order_key", "left").withColumn(
        "resolved_sku",
        F.coalesce(usable_sku("_bo_sku"), usable_sku("sku"), F.lit(UNKNOWN_SKU)),
    )


def marketplace_rollup(
    marketplace: DataFrame, keywords: list[str] | None = None, by: tuple[str, ...] = ("order_key",)
) -> DataFrame:
    """One row per marketplace order key, before the back office is attached.

    First values are taken in arrival order skipping nulls; ``line_sku`` is
    the first line's own SKU resolution (a later real SKU does not replace an
    earlier placeholder).  With more grouping columns ``by``, one row per part
    of an order's lines.
    """
    arr = arrival_key()
    title = F.col("item_title")
    title_ok = title.isNotNull() & ~title.isin("", "--")
    kind = F.col("kind")
    disputed = kind.isin(keywords) if keywords else F.lit(False)
    return marketplace.groupBy(*by).agg(
        F.min(arr).alias("_first"),
        F.min_by("txn_date", F.when(F.col("txn_date").isNotNull(), arr)).alias("txn_date"),
        F.min_by(F.coalesce(usable_sku("sku"), F.lit(UNKNOWN_SKU)), arr).alias("line_sku"),
        F.min_by(title, F.when(title_ok, arr)).alias("_title"),
        *[F.sum(c).cast(AMOUNT).alias(c) for c in MARKETPLACE_MONEY],
        F.coalesce(F.bool_or(kind == "refund"), F.lit(False)).alias("_any_refund"),
        F.coalesce(F.bool_or(kind == "postage label"), F.lit(False)).alias("has_postage_label"),
        F.coalesce(F.bool_or(disputed), F.lit(False)).alias("verify_flag"),
        F.count(F.lit(1)).alias("lines"),
    )


def order_rollup(rollup: DataFrame, order_info: DataFrame) -> DataFrame:
    """Attach back-office facts to the per-order rollup (one-to-one join)."""
    return orders_from_facts(rollup.join(prefixed_info(order_info), "order_key", "left"))


def prefixed_info(order_info: DataFrame) -> DataFrame:
    """Back-office facts under names that don't clash with the marketplace's."""
    return order_info.select(
        *(c for c in order_info.columns if c not in ("owner", "sku", "shipping_cost")),
        F.col("owner").alias("_bo_owner"),
        F.col("sku").alias("_bo_sku"),
        "shipping_cost",
        F.lit(True).alias("bo_matched"),
    )


def orders_from_facts(facts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per order from the facts of both feeds side by side; ``keep`` names columns to carry along."""
    return facts.select(
        *keep,
        "order_key",
        F.col("_first.upload_id").alias("upload_id"),
        F.col("_first.line_no").alias("line_no"),
        "txn_date",
        F.coalesce("_bo_owner", F.lit(UNKNOWN_OWNER)).alias("owner"),
        F.coalesce(usable_sku("_bo_sku"), F.col("line_sku")).alias("sku"),
        F.coalesce(utrim("_title"), F.lit("N/A")).alias("item_title"),
        "shipping_cost",
        *MARKETPLACE_MONEY,
        F.when(F.col("_any_refund"), F.lit("refund"))
        .when(F.col("has_postage_label"), F.lit("postage_label"))
        .otherwise(F.lit("order"))
        .alias("order_type"),
        "has_postage_label",
        "verify_flag",
        F.coalesce("bo_matched", F.lit(False)).alias("bo_matched"),
        "lines",
    )


def _vat_base(method: str, net: Column, subtotal: Column, shipping: Column, refund_fee: Column, ret: Column) -> Column:
    if method == NET_SALES:
        return net
    if method == ORDER_VALUE:
        return subtotal
    if method == CUSTOMER_PAYOUT:
        return net - shipping - refund_fee + ret
    raise ValueError(f"unknown VAT method {method!r}; expected one of {VAT_METHODS}")


def charge_columns(s: PayoutSettings, methods: list[str] | None = None) -> dict[str, Column]:
    """Refund, return postage, VAT and payout expressions over an order rollup.

    Returns unrounded expressions keyed by output name.  With several
    ``methods`` the VAT and payout columns are suffixed by method.
    """
    has_refund = F.col("order_type") == "refund"
    full_refund = has_refund & (F.col("item_subtotal") <= 0)
    subtotal = F.when(full_refund, zero()).otherwise(F.col("item_subtotal"))
    refund_fee = F.when(has_refund, dec(s.refund_handling_fee)).otherwise(zero())
    ship = F.col("shipping_cost")
    ship0 = F.coalesce(ship, zero())
    ret = F.when(
        full_refund & ~F.col("has_postage_label"),
        F.when(ship > 0, ship).when(ship <= 0, dec(s.default_return_postage)).otherwise(zero()),
    ).otherwise(zero())
    vat_app = (subtotal >= dec(s.vat_threshold)) & ~has_refund
    rate = dec(s.vat_rate)
    net = F.col("net_amount")
    out = {
        "item_subtotal": subtotal,
        "refund_fee": refund_fee,
        "return_postage": ret,
        "has_refund": has_refund,
        "full_refund": full_refund,
        "vat_applicable": vat_app,
    }
    for method in methods or [s.vat_method]:
        base = _vat_base(method, net, subtotal, ship0, refund_fee, ret)
        vat = F.when(vat_app, base * rate / (F.lit(Decimal(100)) + rate)).otherwise(zero())
        payout = net - ship0 - refund_fee - ret - vat
        suffix = "" if methods is None else "_" + method
        out["vat_amount" + suffix] = vat
        out["customer_payout" + suffix] = payout
    return out


def order_charges(orders: DataFrame, s: PayoutSettings) -> DataFrame:
    """Marketplace orders with refund, return-postage, VAT and payout applied (unrounded)."""
    cols = charge_columns(s)
    return orders.withColumns(cols)


def marketplace_rows(charged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return charged.select(
        *keep,
        F.lit("marketplace").alias("source"),
        "upload_id",
        "line_no",
        F.col("order_key").alias("order_number"),
        "owner",
        "sku",
        F.col("txn_date").alias("transaction_date"),
        "item_title",
        "net_amount",
        F.coalesce("shipping_cost", zero()).alias("shipping_cost"),
        "item_subtotal",
        "postage_packaging",
        "final_value_fee_fixed",
        "final_value_fee_variable",
        "regulatory_fee",
        "refund_fee",
        "return_postage",
        F.when(F.col("vat_applicable"), F.lit("")).otherwise(F.lit(UNDER_GLOBAL_SCHEME)).alias("vat_global_scheme"),
        "vat_amount",
        F.col("vat_amount").alias("vat_deductible"),
        "customer_payout",
        "has_refund",
        "vat_applicable",
        "verify_flag",
        "bo_matched",
    )


def _backoffice_row(
    source: str, lines: DataFrame, net: Column, date: Column, keep: tuple[str, ...] = ()
) -> DataFrame:
    ship = F.coalesce(F.col("shipping_cost"), zero())
    zero_cols = [
        "item_subtotal",
        "postage_packaging",
        "final_value_fee_fixed",
        "final_value_fee_variable",
        "regulatory_fee",
        "refund_fee",
        "return_postage",
        "vat_amount",
        "vat_deductible",
    ]
    return lines.select(
        *keep,
        F.lit(source).alias("source"),
        "upload_id",
        "line_no",
        F.col("order_key").alias("order_number"),
        F.coalesce("owner", F.lit(UNKNOWN_OWNER)).alias("owner"),
        "sku",
        date.alias("transaction_date"),
        "item_title",
        net.alias("net_amount"),
        ship.alias("shipping_cost"),
        (net - ship).alias("customer_payout"),
        *[zero().alias(c) for c in zero_cols],
        F.lit("").alias("vat_global_scheme"),
        F.lit(False).alias("has_refund"),
        F.lit(False).alias("vat_applicable"),
        *([F.col("verify_flag")] if "verify_flag" in lines.columns else [F.lit(False).alias("verify_flag")]),
        F.lit(True).alias("bo_matched"),
    )


def manual_rows(backoffice: DataFrame, as_of: dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Manual sales, one row per line, dated on the processing day."""
    lines = backoffice.filter(F.col("is_manual"))
    net = F.coalesce(F.col("order_price"), zero())
    return _backoffice_row("manual", lines, net, F.lit(as_of), keep)


def backoffice_only_lines(backoffice: DataFrame, marketplace_keys: DataFrame) -> DataFrame:
    """Non-manual back-office lines whose order has no marketplace line."""
    return backoffice.filter(~F.col("is_manual")).join(marketplace_keys, "order_key", "left_anti")


def backoffice_only_rows(lines: DataFrame, as_of: dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sales made elsewhere: net sales when positive, else the order price."""
    net = F.when(F.col("net_sales") > 0, F.col("net_sales")).otherwise(F.coalesce(F.col("order_price"), zero()))
    date = F.coalesce(F.col("order_date"), F.lit(as_of))
    return _backoffice_row("backoffice_only", lines, net, date, keep)


def finalize(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Round each money column on its own and fix the column order."""
    extras = [c for c in LEDGER_EXTRAS if c in rows.columns]
    return rows.select(
        *[money(c).alias(c) if c in LEDGER_MONEY else F.col(c) for c in LEDGER_COLUMNS],
        *extras,
        *keep,
    )


def build_ledger(
    marketplace: DataFrame,
    backoffice: DataFrame,
    s: PayoutSettings,
    as_of: dt.date,
) -> DataFrame:
    """The ledger over canonical deduplicated lines, with ``verify_flag`` and ``bo_matched``."""
    return ledger_of_orders(marketplace_rollup(marketplace, s.keywords), backoffice, s, as_of)


def ledger_of_orders(rollup: DataFrame, backoffice: DataFrame, s: PayoutSettings, as_of: dt.date) -> DataFrame:
    """The ledger from the marketplace rollup, which also tells which orders exist and which are disputed."""
    charged = order_charges(order_rollup(rollup, backoffice_order_info(backoffice)), s)
    market = marketplace_rows(charged)

    disputed = rollup.filter("verify_flag").select("order_key", "verify_flag")
    manual_lines = backoffice.filter(F.col("is_manual")).join(disputed, "order_key", "left")
    manual = manual_rows(manual_lines.withColumn("verify_flag", F.coalesce("verify_flag", F.lit(False))), as_of)
    only = backoffice_only_rows(backoffice_only_lines(backoffice, rollup.select("order_key")), as_of)
    return finalize(market.unionByName(manual).unionByName(only))


#: Columns of a back-office line from which its own ledger row is made.
OFFICE_LINE = ("upload_id", "line_no", "owner", "sku", "item_title", "shipping_cost", "order_price", "net_sales", "order_date")


def orders_with_lines(
    marketplace: DataFrame, backoffice: DataFrame, keywords: list[str] | None, by: tuple[str, ...]
) -> DataFrame:
    """One row per order of either feed: the facts of both, and the back-office lines that get ledger rows.

    ``by`` ends with ``order_key``. If both feeds are already divided by the column before it, no line is moved.
    """
    office = backoffice.groupBy(*by).agg(
        *_info_columns(), F.bool_or("is_manual").alias("is_manual"), F.collect_list(F.struct(*OFFICE_LINE)).alias("office_lines")
    )
    facts = marketplace_rollup(marketplace, keywords, by).join(prefixed_info(office), list(by), "full")
    # Manual sales tell nothing about a marketplace order of the same number.
    known = {c: F.when(~F.col("is_manual"), F.col(c)) for c in ("_bo_owner", "_bo_sku", "shipping_cost", "bo_matched")}
    own_rows = F.when(F.col("is_manual") | F.col("lines").isNull(), F.col("office_lines"))
    return facts.withColumns(known | {"office_lines": own_rows}).drop(*by[:-1])


def ledger_of_facts(facts: DataFrame, s: PayoutSettings, as_of: dt.date) -> DataFrame:
    """The ledger from ``orders_with_lines``; no row needs another order's."""
    market = marketplace_rows(order_charges(orders_from_facts(facts.where("lines is not null")), s))
    lines = facts.where("office_lines is not null").select(
        "order_key", "is_manual", F.coalesce("verify_flag", F.lit(False)).alias("verify_flag"), F.inline("office_lines")
    )
    only = backoffice_only_rows(lines.where("not is_manual"), as_of)
    return finalize(market.unionByName(manual_rows(lines, as_of)).unionByName(only))
