"""Feed reconciliation and reattached lines against plain Python over the histories."""

import re
from collections import defaultdict
from decimal import Decimal

import pytest

from payledger.functions.text import WHITE_SPACE
from payledger.plans import base, ledger_build, reconcile


def amount(text):
    text = (text or "").strip(WHITE_SPACE)
    return Decimal(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None


def key(text):
    return "nan" if text is None else text.strip(WHITE_SPACE)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_order_is_compared_once(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    market, office = defaultdict(list), defaultdict(list)
    for r in base.marketplace_history(spark, path).collect():
        market[key(r.order_number)].append(amount(r.item_subtotal) if r.type and r.type.lower() == "order" else Decimal(0))
    for r in base.backoffice_history(spark, path).collect():
        if not key(r.order_number).startswith("MNL"):
            office[key(r.order_number)].append(amount(r.order_price))
    want = {}
    for order in {*market, *office}:
        m, o = market.get(order, []), office.get(order, [])
        sums = [sum((x for x in side if x is not None), Decimal(0)) for side in (m, o)]
        status = (
            "backoffice_only" if not m else "marketplace_only" if not o else "unreadable" if None in m + o
            else "differs" if sums[0] != sums[1] else "agrees"
        )
        want[order] = (order, status, len(m), len(o), *sums, sums[0] - sums[1])
    got = [tuple(r) for r in reconcile.feed_reconciliation(spark, path).collect()]
    assert len(got) == len(want) and set(got) == set(want.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lost_lines_return_to_the_only_order_of_their_item_and_buyer(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    orders, lost = defaultdict(set), {}
    for r in base.marketplace_history(spark, path).collect():
        pair = tuple((x or "").strip(WHITE_SPACE) for x in (r.item_id, r.buyer_ref))
        pair = None if {"", "--"} & {*pair} else pair
        if (r.order_number or "").strip(WHITE_SPACE) in ("", "--"):
            lost[r.upload_id, r.line_no] = (pair, amount(r.net_amount) or Decimal(0))
        elif pair:
            orders[pair].add(key(r.order_number))
    payout = {r.order_number: r for r in ledger_build.build_ledger(spark, path).where("source = 'marketplace'").collect()}
    got = reconcile.reattach_orderless_lines(spark, path).collect()
    assert {(r.upload_id, r.line_no) for r in got} == set(lost) and len(got) == len(lost)
    returned = defaultdict(Decimal)
    for r in got:
        pair, net = lost[r.upload_id, r.line_no]
        found = orders[pair] if pair else set()
        assert r.candidates == len(found)
        assert r.order_number == (next(iter(found)) if len(found) == 1 else None)
        if r.order_number:
            assert (r.owner, r.payout_before) == (payout[r.order_number].owner, payout[r.order_number].customer_payout)
            returned[r.order_number] += net
        else:
            assert (r.owner, r.payout_before, r.payout_after) == (None, None, None)
    plain = [r for r in got if r.order_number and not payout[r.order_number].has_refund and not payout[r.order_number].vat_applicable]
    assert any(abs(r.payout_after - r.payout_before - returned[r.order_number]) <= Decimal("0.01") for r in plain) or not plain


def test_lines_with_an_order_stay_in_place(spark, data_root):
    history = spark.read.parquet(f"{data_root}/sf0.001/marketplace_lines.parquet")
    kept = reconcile.with_orders_found(history).where("not lost")
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()
