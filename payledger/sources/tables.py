"""Readers for the stored feed tables.

Every table is a Parquet dataset ``<data_dir>/<name>.parquet``.  Reads are
lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.functions.parsing import moment

MARKETPLACE = "marketplace_lines"
BACKOFFICE = "backoffice_lines"
LISTINGS = "listings"
UPLOADS = "uploads"
SETTINGS = "payout_settings"
UPLOAD_FILES = "upload_files"

MARKETPLACE_COLUMNS = [
    "upload_id",
    "line_no",
    "received_at",
    "order_number",
    "type",
    "transaction_date",
    "sku",
    "item_title",
    "item_id",
    "buyer_ref",
    "net_amount",
    "item_subtotal",
    "postage_packaging",
    "final_value_fee_fixed",
    "final_value_fee_variable",
    "regulatory_fee",
]
MARKETPLACE_MONEY = [
    "net_amount",
    "item_subtotal",
    "postage_packaging",
    "final_value_fee_fixed",
    "final_value_fee_variable",
    "regulatory_fee",
]
BACKOFFICE_COLUMNS = [
    "upload_id",
    "line_no",
    "received_at",
    "order_number",
    "owner",
    "sku",
    "shipping_cost",
    "item_title",
    "order_date",
    "order_price",
    "net_sales",
    "location",
]
BACKOFFICE_MONEY = ["shipping_cost", "order_price", "net_sales"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def marketplace(spark: SparkSession, data_dir: str, received_by: dt.datetime | None = None) -> DataFrame:
    df = table(spark, data_dir, MARKETPLACE)
    return received_filter(df, received_by)


def backoffice(spark: SparkSession, data_dir: str, received_by: dt.datetime | None = None) -> DataFrame:
    df = table(spark, data_dir, BACKOFFICE)
    return received_filter(df, received_by)


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, LISTINGS)


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, UPLOADS)


def settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, SETTINGS)


def received_filter(df: DataFrame, received_by: dt.datetime | None) -> DataFrame:
    """Lines received at or before a moment (pushed into the Parquet scan)."""
    if received_by is None:
        return df
    return df.filter(F.col("received_at") <= moment(received_by))
