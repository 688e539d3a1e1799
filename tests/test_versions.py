"""Ledger versions and payment runs against ledgers rebuilt for moments of the past."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payledger.functions.parsing import moment
from payledger.operators import ledger as L
from payledger.plans import base, summary, timeline


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feeds(spark, data_root, request):
    path = f"{data_root}/{request.param}"
    return path, *base.canonical_histories(spark, path)


def rebuilt(spark, feeds, at):
    path, market, office = feeds
    by_then = F.col("received_at") <= moment(at)
    settings = base.settings_in_force(spark, path)
    return L.build_ledger(market.where(by_then), office.where(by_then), settings, base.PROCESSING_DAY)


def test_payment_runs_match_a_ledger_per_run(spark, feeds):
    path = feeds[0]
    runs = defaultdict(dict)
    for r in timeline.owner_payment_runs(spark, path).collect():
        runs[r.run_date][r.owner] = r
    assert max(runs) == timeline.LAST_RUN
    for at in sorted(runs)[:3] + sorted(runs)[-2:]:
        before = (at - dt.timedelta(1)).replace(day=1)
        previous = rebuilt(spark, feeds, dt.datetime.combine(before, dt.time())).collect()
        if before < timeline.FIRST_RUN:
            previous = []
        known = {r.order_number for r in previous}
        paid = defaultdict(Decimal)
        for r in previous:
            paid[r.owner] += r.customer_payout
        total, new = defaultdict(Decimal), defaultdict(Decimal)
        for r in rebuilt(spark, feeds, dt.datetime.combine(at, dt.time())).collect():
            total[r.owner] += r.customer_payout
            new[r.owner] += r.customer_payout if r.order_number not in known else 0
        owners = {*total, *paid}
        assert owners <= set(runs[at])
        for owner, r in runs[at].items():
            due = total[owner] - paid[owner]
            want = (total[owner], paid[owner], due, new[owner], due - new[owner])
            assert (r.payout_to_date, r.paid_before, r.due, r.new_orders, r.restated) == want


def test_dues_add_up_to_the_owner_summary(spark, data_root):
    path = f"{data_root}/sf0.001"
    due = {r.owner: r.d for r in timeline.owner_payment_runs(spark, path).groupBy("owner").agg(F.sum("due").alias("d")).collect()}
    assert due == {r.owner: r.customer_payout for r in summary.owner_summary(spark, path).collect()}
