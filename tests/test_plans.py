"""Plan shape checks: no Python in the hot path, no cartesian products."""

import pytest
from pyspark.sql import functions as F

from payledger.operators import summaries
from payledger.plans import analytics, ledger_build, summary


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        ledger_build.build_ledger,
        ledger_build.marketplace_order_rollup,
        summary.owner_summary,
        summary.sku_period_totals,
        analytics.approx_distinct_buyers_by_sku,
    ],
)
def test_no_python_and_no_cartesian(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_cutoff_reaches_the_scan(spark, data_root):
    import datetime as dt

    from payledger.sources import tables

    df = tables.marketplace(spark, f"{data_root}/sf0.001", dt.datetime(2025, 1, 1))
    plan = _plan(df.select("upload_id", "order_number"))
    assert "PushedFilters: [IsNotNull(received_at), LessThanOrEqual(received_at," in plan
    assert "ReadSchema: struct<upload_id:bigint,received_at:timestamp_ntz,order_number:string>" in plan


def test_ledger_reads_marketplace_lines_once(spark, data_root, monkeypatch):
    from payledger.plans import base

    written = {}

    def keep(spark, df, label):
        written[label] = df
        return df.limit(0)

    monkeypatch.setattr(base, "materialize", keep)
    plan = _plan(base.full_ledger(spark, f"{data_root}/sf0.001"))
    assert set(written) == {"marketplace-orders", "backoffice-canonical"}
    assert "buyer_ref" not in written["marketplace-orders"].columns
    assert "order_key" in written["marketplace-orders"].columns and "CartesianProduct" not in plan


def test_ledger_shuffles_each_line_once(spark, data_root, monkeypatch):
    from payledger.plans import base

    plans = {}

    def keep(spark, df, label):
        plans[label] = _plan(df)
        return df.limit(0)

    monkeypatch.setattr(base, "materialize", keep)
    base.full_ledger(spark, f"{data_root}/sf0.001")
    by_order = [line for line in plans["marketplace-orders"].splitlines() if "Exchange hashpartitioning(order#" in line]
    assert len(by_order) == 2 and all("REPARTITION_BY_COL" in line for line in by_order)


@pytest.mark.parametrize(("totals", "keys"), [(summaries.owner_periods, "owner#"), (summaries.sku_period_totals, "sku#")])
def test_grains_are_derived_after_the_shuffle(spark, totals, keys):
    names = {*summaries.OWNER_COLUMNS, *summaries.METRICS.values()}
    cube = spark.createDataFrame([], "owner string, sku string, transaction_date date, row_count bigint, " + ", ".join(f"{c} decimal(18,2)" for c in names))
    plan = _plan(totals(cube))
    assert f"Exchange hashpartitioning({keys}" in plan and "hashpartitioning(grain" not in plan


def test_orders_with_and_without_numbers(spark, tmp_path):
    """The ledger built order by order equals the one over whole histories; all lines are made up for the test."""
    from payledger.operators import canonical, dedup, ledger
    from payledger.plans import base
    import fixtures as fx

    feeds = {"marketplace": fx.marketplace_lines(spark), "backoffice": fx.backoffice_lines(spark)}
    numbers = {"E2": "e1", "E4": None, "E5": " -- ", "E6": "NaN", "E7": "MNL-1", "B1": None, "E3": "E1"}
    number = F.create_map(*(F.lit(x) for pair in numbers.items() for x in pair))
    changed = F.when(F.col("order_number").isin(*numbers), number[F.col("order_number")]).otherwise(F.col("order_number"))
    for feed, lines in feeds.items():
        feeds[feed] = lines.union(lines.withColumn("line_no", F.col("line_no") + 100).withColumn("order_number", F.lower("order_number"))).withColumn("order_number", changed)
        feeds[feed].write.parquet(f"{tmp_path}/{feed}_lines.parquet")
    got = base.full_ledger(spark, str(tmp_path), fx.SETTINGS, fx.AS_OF)
    market = canonical.canonical_marketplace(dedup.first_arrivals(feeds["marketplace"]))
    office = canonical.canonical_backoffice(dedup.first_arrivals(feeds["backoffice"]))
    want = ledger.build_ledger(market, office, fx.SETTINGS, fx.AS_OF)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(got.columns).collect()))


def test_large_ledgers_are_sorted_in_memory(spark, data_root, monkeypatch):
    from payledger.plans import base
    from payledger.sources import store

    key, parts = store.SHUFFLE_PARTITIONS, {}
    before = spark.conf.get(key)

    def keep(spark, df, label):
        parts[label] = int(spark.conf.get(key))
        return df.limit(0)

    monkeypatch.setattr(store, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(base, "materialize", keep)
    folder = f"{data_root}/sf0.001"
    base.full_ledger(spark, folder)
    lines = spark.read.parquet(f"{folder}/marketplace_lines.parquet").count()
    assert min(parts.values()) >= lines / 50 > int(before)
    assert spark.conf.get(key) == before


def test_unmatched_orders_take_their_line_counts_from_the_ledger_build(spark, data_root):
    assert "marketplace_lines" not in _plan(analytics.unmatched_marketplace_orders(spark, f"{data_root}/sf0.001"))
