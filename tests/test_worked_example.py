from decimal import Decimal

import fixtures as fx
import pytest
from pyspark.sql import functions as F

from payledger.operators import canonical, dedup
from payledger.operators import ledger as L
from payledger.operators import summaries as S
from payledger.settings import CUSTOMER_PAYOUT, ORDER_VALUE, PayoutSettings


def _ledger(spark, settings=fx.SETTINGS):
    market = canonical.canonical_marketplace(dedup.first_arrivals(fx.marketplace_lines(spark)))
    office = canonical.canonical_backoffice(dedup.first_arrivals(fx.backoffice_lines(spark)))
    return L.build_ledger(market, office, settings, fx.AS_OF)


@pytest.fixture(scope="module")
def ledger_rows(spark):
    return {r.order_number: r for r in _ledger(spark).collect()}


def test_every_expected_row(ledger_rows):
    assert sorted(ledger_rows) == sorted(e[0] for e in fx.EXPECTED)
    for order, owner, sku, date, net, ship, sub, fee, ret, vat, pay in fx.EXPECTED:
        r = ledger_rows[order]
        assert (r.owner, r.sku, str(r.transaction_date)) == (owner, sku, date), order
        got = [r.net_amount, r.shipping_cost, r.item_subtotal, r.refund_fee, r.return_postage, r.vat_amount, r.customer_payout]
        assert got == [Decimal(x) for x in (net, ship, sub, fee, ret, vat, pay)], order


def test_sources_and_flags(ledger_rows):
    assert ledger_rows["MNL-1"].source == "manual"
    assert {ledger_rows["B1"].source, ledger_rows["B2"].source} == {"backoffice_only"}
    assert [o for o, r in ledger_rows.items() if r.verify_flag] == ["E9"]
    assert ledger_rows["E2"].vat_applicable and ledger_rows["E2"].vat_global_scheme == ""
    assert ledger_rows["E1"].vat_global_scheme == "Under Global Scheme"
    assert ledger_rows["E3"].has_refund and not ledger_rows["E3"].vat_applicable


def test_owner_totals(spark):
    owners = {r.owner: r.customer_payout for r in S.owner_summary(S.measures(_ledger(spark))).collect()}
    assert owners == {"North": Decimal("450.50"), "South": Decimal("510.00"), "Unknown": Decimal("575.00")}


def test_ledger_totals(spark):
    m = S.measures(_ledger(spark))
    t = {r.metric: r.value for r in S.overall_totals(m).collect()}
    assert t["net_amount"] == Decimal("1846.00")
    assert t["item_subtotal"] == Decimal("1880.00")
    assert t["shipping_cost"] == Decimal("85.00")
    assert t["vat_amount"] == Decimal("185.00")
    assert m.agg(F.sum("house_earnings")).first()[0] == Decimal("310.50")


@pytest.mark.parametrize(
    "method, e2, e8",
    [
        (ORDER_VALUE, ("83.33", "336.67"), ("120.00", "540.00")),
        (CUSTOMER_PAYOUT, ("70.00", "350.00"), ("110.00", "550.00")),
    ],
)
def test_other_vat_methods(spark, method, e2, e8):
    rows = {r.order_number: r for r in _ledger(spark, fx.SETTINGS.with_method(method)).collect()}
    assert (rows["E2"].vat_amount, rows["E2"].customer_payout) == tuple(Decimal(x) for x in e2)
    assert (rows["E8"].vat_amount, rows["E8"].customer_payout) == tuple(Decimal(x) for x in e8)


def test_unknown_vat_method_is_rejected():
    with pytest.raises(ValueError):
        PayoutSettings(vat_method="Based on Something Else")


def test_stock_value(spark):
    got = {r.sku: r.stock_value for r in S.stock_value(fx.listings(spark)).collect()}
    assert got["CAR-1"] == Decimal("60.5") and got["CAR-2"] == 0 and got["CAR-8"] == Decimal("300")


def test_week_label_uses_iso_year(spark):
    from payledger.functions.periods import period_label

    row = spark.createDataFrame([("2024-12-30",)], "d string").select(
        period_label(F.to_date("d"), "week").alias("w")
    ).first()
    assert row.w == "2025-W01"
