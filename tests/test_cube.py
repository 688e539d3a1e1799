"""Summaries from the daily cube against plain sums over ledger rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from payledger.operators import summaries as S
from payledger.plans import base, summary

LABELS = {
    "year": lambda d: (f"{d:%Y}", d.replace(month=1, day=1)),
    "month": lambda d: (f"{d:%Y-%m}", d.replace(day=1)),
    "week": lambda d: ("{}-W{:02}".format(*d.isocalendar()[:2]), d - dt.timedelta(d.weekday())),
    "day": lambda d: (f"{d:%d/%m/%Y}", d),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_owner_periods_add_up_ledger_rows(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    want = defaultdict(lambda: [0] + [Decimal(0)] * len(S.OWNER_COLUMNS))
    for r in S.measures(base.full_ledger(spark, path)).collect():
        for grain, label in LABELS.items():
            period = label(r.transaction_date) if r.transaction_date else (None, None)
            sums = want[grain, r.owner, r.sku, *period]
            sums[0] += 1
            for i, c in enumerate(S.OWNER_COLUMNS, 1):
                sums[i] += r[c]
    got = summary.owner_payout_by_period_grain(spark, path).collect()
    assert {tuple(r)[:5]: list(r)[5:] for r in got} == dict(want) and len(got) == len(want)
