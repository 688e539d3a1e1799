import pytest
from pyspark.sql import functions as F

from payledger.operators import ledger as L
from payledger.plans import analytics, base


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_buyers_within_bounds(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    market, office = base.canonical_histories(spark, path)
    sale = market.filter((F.col("kind") == "order") & F.col("buyer_ref").isNotNull())
    exact = (
        L.enriched_lines(sale, L.backoffice_order_info(office))
        .groupBy(F.col("resolved_sku").alias("sku"))
        .agg(F.count_distinct("buyer_ref").alias("exact"), F.count(F.lit(1)).alias("lines"))
    )
    got = analytics.approx_distinct_buyers_by_sku(spark, path)
    rows = got.join(exact, "sku", "full").collect()
    for r in rows:
        assert r.sale_lines == r.lines
        if r.exact >= 1000:
            assert abs(r.buyers - r.exact) <= 0.05 * r.exact
        else:
            assert abs(r.buyers - r.exact) <= 10


def test_payout_quantiles_within_rank_error(spark, data_root):
    path = f"{data_root}/sf0.001"
    got = {r.owner: r for r in analytics.approx_payout_quantiles_by_owner(spark, path).collect()}
    ledger = base.full_ledger(spark, path).select("owner", "customer_payout").toPandas()
    for owner, grp in ledger.groupby("owner"):
        values = sorted(grp["customer_payout"])
        n = len(values)
        assert got[owner].row_count == n
        for q, v in ((0.5, got[owner].p50), (0.95, got[owner].p95)):
            allowed = max(1, int(0.01 * n))
            target = max(1, -(-int(q * n * 100) // 100))
            window = values[max(0, target - 1 - allowed): min(n, target + allowed)]
            assert v in window, (owner, q)
