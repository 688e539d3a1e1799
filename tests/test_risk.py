"""Refund rates used as features never contain an order's own outcome."""

import pytest
from pyspark.sql import functions as F

from payledger.plans import risk


def test_rates_leave_out_the_own_fold(spark):
    rows = [(f"o{i}", f"s{i % 4}", None if i % 7 == 0 else "A", "settled", float(i % 3 == 0)) for i in range(60)]
    rows += [("alone", "once", "B", "settled", 1.0), ("new", "s1", "A", "open", 0.0), ("unseen", "s9", None, "open", 0.0)]
    orders = spark.createDataFrame(rows, "order_key string, sku string, owner string, status string, refunded double")
    orders = orders.withColumn("fold", F.pmod(F.xxhash64("order_key"), F.lit(risk.FOLDS)))
    settled = [r for r in orders.collect() if r.status == "settled"]
    prior = sum(r.refunded for r in settled) / len(settled)

    def rate(row, key):
        seen = [o for o in settled if o[key] is not None and o[key] == row[key] and not (row.status == "settled" and o.fold == row.fold)]
        return (sum(o.refunded for o in seen) + prior * risk.PRIOR_WEIGHT) / (len(seen) + risk.PRIOR_WEIGHT)

    got = risk.with_encodings(orders, orders.filter("status = 'settled'")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.sku_rate == pytest.approx(rate(r, "sku")), r
        assert r.owner_rate == pytest.approx(rate(r, "owner")), r
    assert next(r for r in got if r.order_key == "alone").sku_rate == pytest.approx(prior)
