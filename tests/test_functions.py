import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from payledger.functions.fingerprint import fingerprint
from payledger.functions.parsing import parse_amount, parse_date
from payledger.functions.periods import percent, pounds
from payledger.functions.text import order_key, split_keywords, usable_sku, utrim


def _one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_amounts(spark):
    got = _one(spark, parse_amount("v"), ["12.50", " 12.5 ", "-3", "+4.25", "1,234.50", "£5", "--", "", None, "12.", "1e3"])
    assert got == [Decimal("12.5"), Decimal("12.5"), Decimal("-3"), Decimal("4.25")] + [None] * 7


def test_dates(spark):
    values = ["2025-08-03 14:22:05", "2025-08-03", "03 Aug 2025", "3/8/2025 14:22", " 2025-08-03 ", "--", "unknown", None, "31/02/2025"]
    got = _one(spark, parse_date("v"), values)
    d = dt.date(2025, 8, 3)
    assert got == [d, d, d, d, d, None, None, None, None]


def test_text_helpers(spark):
    # made-up order numbers and SKUs with tabs and no-break spaces
    assert _one(spark, utrim("v"), ["\tA-1 ", " x "]) == ["A-1", "x"]
    assert _one(spark, order_key("v"), [None, " E1\t", "mnl-1"]) == ["nan", "E1", "mnl-1"]
    assert _one(spark, usable_sku("v"), [None, "", "-", "--", "Unknown SKU", "nan", " -- ", " CAR-1 "]) == [
        None, None, None, None, None, None, "--", "CAR-1"
    ]
    assert split_keywords(" Hold, payment dispute ,claim,,cancellation") == ["hold", "payment dispute", "claim", "cancellation"]


def test_fingerprint_laws(spark):
    rows = [("E1", "Order"), (" e1 ", "ORDER"), ("E1", None), ("E1", "nan"), ("E1|x", "y"), ("E1", "x|y")]
    df = spark.createDataFrame(rows, "order_number string, type string")
    fps = [r[0] for r in df.select(fingerprint(df.columns)).collect()]
    assert fps[0] == fps[1]
    assert fps[2] != fps[3]
    assert fps[4] != fps[5]
    assert all(len(f) == 32 for f in fps)


def test_money_text(spark):
    df = spark.createDataFrame([(Decimal("1234.5"),), (Decimal("-1234.5"),), (Decimal("0"),)], "v decimal(18,2)")
    assert [r[0] for r in df.select(pounds("v")).collect()] == ["£1,234.50", "£-1,234.50", "£0.00"]
    assert [r[0] for r in df.select(percent(F.lit(12.345))).limit(1).collect()] == ["12.35%"]
