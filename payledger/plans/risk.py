"""Refund risk scores for open marketplace orders.

Orders whose first sale is older than the refund window are 'settled': their
refund outcome is known and they train a logistic regression (Spark ML,
distributed).  Orders sold within the window and not yet refunded are 'open'
and get a refund probability.

Features are per order and use its sale lines only: item value, postage
charged, fee rate, number of sale lines, and the smoothed refund rates of
the order's SKU and owner among settled orders.  A settled order's own fold
is left out of its rates, so no order's outcome is among its features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.operators import ledger as L
from payledger.plans import base

REFUND_WINDOW_DAYS = 60
PRIOR_WEIGHT = 20.0  # settled orders' weight of the overall refund rate in each smoothed rate
FOLDS = 5

FEATURES = [
    "log_value",
    "postage",
    "fee_rate",
    "sale_lines",
    "sku_rate",
    "owner_rate",
]


def order_features(lines: DataFrame, orders: DataFrame, as_of: dt.date, window_days: int = REFUND_WINDOW_DAYS) -> DataFrame:
    """Orders with their status ('settled' or 'open'), outcome and features.

    Features come from the order's sale lines only (what is known when the
    order is placed); the outcome is whether any refund line followed.
    """
    sale = F.col("kind") == "order"
    fees = F.col("final_value_fee_fixed") + F.col("final_value_fee_variable") + F.col("regulatory_fee")
    sales = lines.filter(sale).groupBy("order_key").agg(
        F.min("txn_date").alias("sale_date"),
        F.sum("item_subtotal").cast("double").alias("value"),
        F.sum("postage_packaging").cast("double").alias("postage"),
        F.sum(fees).cast("double").alias("fees"),
        F.count(F.lit(1)).cast("double").alias("sale_lines"),
    )
    cutoff = F.date_sub(F.lit(as_of), window_days)
    refunded = F.col("order_type") == "refund"
    value = F.greatest(F.col("value"), F.lit(0.0))
    return (
        orders.select("order_key", "owner", "sku", "item_subtotal", "order_type")
        .join(sales, "order_key")
        .filter(F.col("sale_date").isNotNull())
        .select(
            "order_key",
            "owner",
            "sku",
            "sale_date",
            "item_subtotal",
            F.when(F.col("sale_date") <= cutoff, F.lit("settled")).when(~refunded, F.lit("open")).alias("status"),
            refunded.cast("double").alias("refunded"),
            F.log1p(value).alias("log_value"),
            "postage",
            F.when(value > 0, -F.col("fees") / value).otherwise(F.lit(0.0)).alias("fee_rate"),
            "sale_lines",
        )
        .filter(F.col("status").isNotNull())
    )


def with_encodings(df: DataFrame, settled: DataFrame) -> DataFrame:
    """Add the smoothed refund rate of each order's SKU and owner among ``settled`` orders of other folds."""
    prior = settled.agg(F.avg("refunded")).first()[0] or 0.0
    fold = F.pmod(F.xxhash64("order_key"), F.lit(FOLDS))
    out = df.withColumn("_fold", F.when(F.col("status") == "settled", fold))
    for key, name in (("sku", "sku_rate"), ("owner", "owner_rate")):
        own = settled.groupBy(key, fold.alias("_fold")).agg(F.sum("refunded").alias("_r"), F.count("*").alias("_n"))
        total = own.groupBy(key).agg(F.sum("_r").alias("_refunds"), F.sum("_n").alias("_orders"))
        out = out.join(total, key, "left").join(own, [key, "_fold"], "left")
        refunds, orders = (
            F.coalesce(everyone, F.lit(0)) - F.coalesce(mine, F.lit(0)) for everyone, mine in (("_refunds", "_r"), ("_orders", "_n"))
        )
        rate = (refunds + F.lit(prior * PRIOR_WEIGHT)) / (orders + F.lit(PRIOR_WEIGHT))
        out = out.withColumn(name, rate).drop("_refunds", "_orders", "_r", "_n")
    return out.drop("_fold")


def fit(settled: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="refunded", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr]).fit(settled)


def score(model, df: DataFrame) -> DataFrame:
    return model.transform(df).withColumn("refund_probability", vector_to_array("probability")[1])


def refund_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund probability of every open marketplace order."""
    market, office = base.canonical_histories(spark, data_dir)
    orders = L.order_rollup(L.marketplace_rollup(market), L.backoffice_order_info(office))
    feats = base.materialize(spark, order_features(market, orders, base.PROCESSING_DAY), "risk-features")
    settled = feats.filter(F.col("status") == "settled")
    encoded = with_encodings(feats, settled)
    model = fit(encoded.filter(F.col("status") == "settled"))
    scored = score(model, encoded.filter(F.col("status") == "open"))
    p = F.col("refund_probability")
    return scored.select(
        "order_key",
        "owner",
        "sku",
        "sale_date",
        F.col("item_subtotal").cast("decimal(18,2)").alias("item_subtotal"),
        p.alias("refund_probability"),
        F.when(p >= 0.5, F.lit("high")).when(p >= 0.2, F.lit("medium")).otherwise(F.lit("low")).alias("risk_band"),
    )
