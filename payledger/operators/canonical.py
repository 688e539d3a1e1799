"""Typed canonical lines from stored (text) feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.functions.parsing import amount_or_zero, parse_amount, parse_date
from payledger.functions.text import order_key
from payledger.sources.tables import BACKOFFICE_MONEY, MARKETPLACE_MONEY

MANUAL_PREFIX = "MNL"


def canonical_marketplace(history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned order key, line kind, parsed date and amounts (bad amounts are 0).

    ``kind`` is the type lower-cased but not trimmed, so ' Refund' is not a
    refund: the rules match line types exactly.  ``keep`` names columns to carry along.
    """
    return history.select(
        *keep,
        "upload_id",
        "line_no",
        "received_at",
        order_key("order_number").alias("order_key"),
        F.lower("type").alias("kind"),
        parse_date("transaction_date").alias("txn_date"),
        "sku",
        "item_title",
        "buyer_ref",
        *[amount_or_zero(c).alias(c) for c in MARKETPLACE_MONEY],
    )


def canonical_backoffice(history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned order key, manual marker, parsed amounts (null when unparseable)."""
    key = order_key("order_number")
    return history.select(
        *keep,
        "upload_id",
        "line_no",
        "received_at",
        key.alias("order_key"),
        key.startswith(MANUAL_PREFIX).alias("is_manual"),
        "owner",
        "sku",
        "item_title",
        *[parse_amount(c).alias(c) for c in BACKOFFICE_MONEY],
        parse_date("order_date").alias("order_date"),
    )
