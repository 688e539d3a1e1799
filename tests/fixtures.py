"""Small hand-made feeds with known results (amounts in GBP).

Rows are in arrival order; each feed is one upload.  Every value is made up
for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from payledger.settings import PayoutSettings
from payledger.sources.tables import BACKOFFICE_COLUMNS, MARKETPLACE_COLUMNS

RECEIVED = dt.datetime(2025, 8, 31, 12, 0, 0)
AS_OF = dt.date(2025, 8, 31)

SETTINGS = PayoutSettings(
    vat_method="Based on Net Sales",
    vat_rate=20.0,
    vat_threshold=500.0,
    refund_handling_fee=5.0,
    default_return_postage=7.5,
    dispute_keywords="hold,payment dispute,claim,cancellation",
)

# order_number, type, transaction_date, sku, item_title, item_subtotal, net_amount
MARKETPLACE = [
    ("E1", "Order", "2024-12-30", "CAR-9", "Wing mirror", "100", "88"),
    ("E2", "Order", "2025-08-02", "--", "Gearbox", "500", "450"),
    ("E3", "Refund", "2025-08-09", "CAR-2", "--", "-100", "-90"),
    ("E3", "Order", "2025-08-03", "CAR-2", "Engine block with all fittings", "600", "540"),
    ("E4", "Order", "2025-08-04", "CAR-2", "Lamp", "80", "70"),
    ("E4", "Refund", "2025-08-10", "CAR-2", "Lamp", "-80", "-70"),
    ("E4", "Postage label", "2025-08-10", "--", "--", "--", "-4"),
    ("E5", "Order", "2025-08-05", "CAR-2", "Hose", "50", "44"),
    ("E5", "Refund", "2025-08-11", "CAR-2", "Hose", "-60", "-44"),
    ("E6", "Order", "2025-08-06", "CAR-1", "Clip", "20", "17"),
    ("E6", "Refund", "2025-08-12", "CAR-1", "Clip", "-20", "-17"),
    ("E7", "Order", "2025-08-07", "CAR-3", "Belt", "30", "26"),
    ("E7", "Refund", "2025-08-13", "CAR-3", "Belt", "-30", "-26"),
    ("E8", "Order", "2025-08-08", "CAR-3", "Axle", "720", "660"),
    ("E9", "Hold", "2025-08-14", "--", "--", "--", "-10"),
    ("E9", "Order", "2025-08-09", "CAR-4", "Seat", "60", "52"),
]

# order_number, owner, sku, shipping_cost, item_title, order_date, order_price, net_sales
BACKOFFICE = [
    ("E1", "North", "CAR-1", "6", None, None, None, None),
    ("E2", None, "CAR-1", "10", None, None, None, None),
    ("E2", "North", "CAR-5", "20", None, None, None, None),
    ("E3", "South", "CAR-2", "20", None, None, None, None),
    ("E4", "South", "CAR-2", "5", None, None, None, None),
    ("E5", "South", "CAR-2", "8", None, None, None, None),
    ("E6", "North", "--", None, None, None, None, None),
    ("E9", "South", "--", "2", None, None, None, None),
    ("MNL-1", "North", "CAR-1", "4", "Badge", "2025-01-01", "40", "35"),
    ("B1", "South", "CAR-2", "10", "Door", "2025-07-15", "100", "90"),
    ("B2", None, "CAR-6", None, "Trim", "unknown", "30", "-5"),
]

# sku, quantity, price
LISTINGS = [("CAR-1", "2", "25"), ("CAR-1", "1", "10.50"), ("CAR-2", "--", "99"), ("CAR-8", "3", "100")]

# order, owner, sku, date, net, shipping, subtotal, refund fee, return postage, vat, payout
EXPECTED = [
    ("E1", "North", "CAR-1", "2024-12-30", "88", "6", "100", "0", "0", "0", "82"),
    ("E2", "North", "CAR-1", "2025-08-02", "450", "30", "500", "0", "0", "75", "345"),
    ("E3", "South", "CAR-2", "2025-08-09", "450", "20", "500", "5", "0", "0", "425"),
    ("E4", "South", "CAR-2", "2025-08-04", "-4", "5", "0", "5", "0", "0", "-14"),
    ("E5", "South", "CAR-2", "2025-08-05", "0", "8", "0", "5", "8", "0", "-21"),
    ("E6", "North", "CAR-1", "2025-08-06", "0", "0", "0", "5", "7.50", "0", "-12.50"),
    ("E7", "Unknown", "CAR-3", "2025-08-07", "0", "0", "0", "5", "0", "0", "-5"),
    ("E8", "Unknown", "CAR-3", "2025-08-08", "660", "0", "720", "0", "0", "110", "550"),
    ("E9", "South", "Unknown SKU", "2025-08-14", "42", "2", "60", "0", "0", "0", "40"),
    ("MNL-1", "North", "CAR-1", "2025-08-31", "40", "4", "0", "0", "0", "0", "36"),
    ("B1", "South", "CAR-2", "2025-07-15", "90", "10", "0", "0", "0", "0", "80"),
    ("B2", "Unknown", "CAR-6", "2025-08-31", "30", "0", "0", "0", "0", "0", "30"),
]


def marketplace_lines(spark: SparkSession, upload_id: int = 1, received: dt.datetime = RECEIVED) -> DataFrame:
    rows = []
    for i, (order, typ, date, sku, title, subtotal, net) in enumerate(MARKETPLACE, start=1):
        full = {c: None for c in MARKETPLACE_COLUMNS}
        full.update(
            upload_id=upload_id,
            line_no=i,
            received_at=received,
            order_number=order,
            type=typ,
            transaction_date=date,
            sku=sku,
            item_title=title,
            item_subtotal=subtotal,
            net_amount=net,
        )
        rows.append(tuple(full[c] for c in MARKETPLACE_COLUMNS))
    return spark.createDataFrame(rows, marketplace_schema())


def backoffice_lines(spark: SparkSession, upload_id: int = 2, received: dt.datetime = RECEIVED) -> DataFrame:
    rows = []
    for i, (order, owner, sku, ship, title, date, price, net) in enumerate(BACKOFFICE, start=1):
        full = {c: None for c in BACKOFFICE_COLUMNS}
        full.update(
            upload_id=upload_id,
            line_no=i,
            received_at=received,
            order_number=order,
            owner=owner,
            sku=sku,
            shipping_cost=ship,
            item_title=title,
            order_date=date,
            order_price=price,
            net_sales=net,
        )
        rows.append(tuple(full[c] for c in BACKOFFICE_COLUMNS))
    return spark.createDataFrame(rows, backoffice_schema())


def _schema(columns: list[str]) -> str:
    types = {"upload_id": "bigint", "line_no": "int", "received_at": "timestamp_ntz"}
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in columns)


def marketplace_schema() -> str:
    return _schema(MARKETPLACE_COLUMNS)


def backoffice_schema() -> str:
    return _schema(BACKOFFICE_COLUMNS)


def listings(spark: SparkSession) -> DataFrame:
    rows = [(f"L{i}", 3, sku, None, q, p) for i, (sku, q, p) in enumerate(LISTINGS, start=1)]
    return spark.createDataFrame(
        rows, "listing_id string, upload_id bigint, sku string, item_title string, quantity string, price string"
    )
