"""The two feeds against each other, and marketplace lines that lost their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.parsing import AMOUNT, parse_amount
from payledger.functions.text import order_key, utrim
from payledger.operators import canonical
from payledger.operators import ledger as L
from payledger.plans import base
from payledger.plans.jobs import new_store
from payledger.sources import tables
from payledger.sources.store import materialize, sorted_in_memory


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order by order: which feed knows it, and whether the prices before refunds agree.

    Each feed is summed per order first, so the join has one row per order and side.
    """
    sale = F.lower("type") == "order"
    subtotal, price = parse_amount("item_subtotal"), F.col("order_price")

    def side(lines: DataFrame, key: Column, amount: Column, counted: Column, lines_name: str, sum_name: str) -> DataFrame:
        return lines.groupBy(key.alias("order_number")).agg(
            F.count(F.lit(1)).alias(lines_name),
            F.sum(F.when(counted, amount)).cast(AMOUNT).alias(sum_name),
            F.coalesce(F.bool_or(counted & amount.isNull()), F.lit(False)).alias(f"_{lines_name}_unreadable"),
        )

    market = side(
        base.marketplace_history(spark, data_dir), order_key("order_number"), subtotal, sale, "market_lines", "market_subtotal"
    )
    office = base.canonical_backoffice(spark, data_dir).where("not is_manual")
    office = side(office, F.col("order_key"), price, F.lit(True), "office_lines", "office_price")
    both = market.join(office, "order_number", "full")
    amounts = {c: F.coalesce(c, F.lit(0)).cast(AMOUNT) for c in ("market_subtotal", "office_price")}
    difference = (amounts["market_subtotal"] - amounts["office_price"]).cast(AMOUNT)
    status = (
        F.when(F.col("market_lines").isNull(), "backoffice_only")
        .when(F.col("office_lines").isNull(), "marketplace_only")
        .when(F.col("_market_lines_unreadable") | F.col("_office_lines_unreadable"), "unreadable")
        .when(difference != 0, "differs")
        .otherwise("agrees")
    )
    return both.select(
        "order_number",
        status.alias("status"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("market_lines", "office_lines")),
        *(value.alias(c) for c, value in amounts.items()),
        difference.alias("difference"),
    )


def _known(column: str) -> Column:
    """The trimmed text, or null where it says nothing."""
    text = utrim(column)
    return F.when(~text.isin("", "--"), text)


def with_orders_found(history: DataFrame) -> DataFrame:
    """Marketplace lines with ``lost`` (no order number), and for lost lines their ``candidates`` and ``found`` order.

    A lost line belongs to an order with a line of the same item and buyer. It has ``found`` it if there is
    just one such order.
    """
    lines = history.select(
        "*", _known("order_number").isNull().alias("lost"), _known("item_id").alias("_item"), _known("buyer_ref").alias("_buyer")
    )
    known = lines.where("not lost and _item is not null and _buyer is not null")
    orders = (
        known.select("_item", "_buyer", order_key("order_number").alias("_order"))
        .distinct()
        .groupBy("_item", "_buyer")
        .agg(F.count(F.lit(1)).alias("candidates"), F.min("_order").alias("_order"))
    )
    found = F.when(F.col("candidates") == 1, F.col("_order")).alias("found")
    lost = lines.where("lost").join(orders, ["_item", "_buyer"], "left").select(*history.columns, "lost", "candidates", found)
    return lines.where("not lost").select(*history.columns, "lost").unionByName(lost, allowMissingColumns=True)


def reattach_orderless_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line without an order number, the order it belongs to, and that order's payout without and with it.

    The ledger in which the lines are back in their orders is written to a store of its own.
    """
    settings = base.settings_in_force(spark, data_dir)
    with sorted_in_memory(spark, tables.marketplace(spark, data_dir)):
        history = materialize(spark, base.marketplace_history(spark, data_dir), "marketplace-history")
        lines = with_orders_found(history)
        lost = materialize(spark, lines.where("lost"), "lines-with-orders")
    office = materialize(spark, base.canonical_backoffice(spark, data_dir), "backoffice-canonical")
    repaired = lines.where("not lost").unionByName(lost).withColumn("order_number", F.coalesce("found", "order_number"))

    store = new_store(spark, "repaired-ledger")
    market = canonical.canonical_marketplace(repaired)
    store.replace("ledger", base.ledger_of_history(spark, market, office, settings, base.PROCESSING_DAY))

    # No order's payout needs another order's lines, so only orders that get lines back are worked out without them.
    found = lost.select(F.col("found").alias("order_key")).distinct()
    market, known = (df.join(found, "order_key", "left_semi") for df in (canonical.canonical_marketplace(history), office))
    before = L.build_ledger(market, known, settings, base.PROCESSING_DAY)

    def payouts(rows: DataFrame, name: str) -> DataFrame:
        orders = rows.where("source = 'marketplace'")
        return orders.select(F.col("order_number").alias("found"), F.col("owner").alias(f"owner_{name}"), F.col("customer_payout").alias(f"payout_{name}"))

    return (
        lost.join(payouts(before, "before"), "found", "left")
        .join(payouts(store.current("ledger"), "after"), "found", "left")
        .select(
            "upload_id",
            "line_no",
            F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
            F.col("found").alias("order_number"),
            F.col("owner_before").alias("owner"),
            "payout_before",
            "payout_after",
        )
    )
