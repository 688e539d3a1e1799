"""Jobs whose values are worked out again, from the raw tables or from ledgers rebuilt for the purpose."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payledger.functions.parsing import moment
from payledger.operators import ledger as L
from payledger.plans import audit, base, ingest, ledger_build, summary, timeline
from payledger.settings import VAT_METHODS, in_force
from payledger.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def path(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def ledger(spark, path):
    return base.stored_ledger(spark, path).collect()


def at_cutoff(spark, path, settings, as_of):
    early = [df.where(F.col("received_at") <= moment(base.CUTOFF)) for df in base.canonical_histories(spark, path)]
    return L.build_ledger(*early, settings, as_of)


def test_ledger_as_of_the_cutoff_uses_only_what_was_there(spark, path):
    settings = in_force(tables.settings(spark, path), base.CUTOFF)
    got = timeline.ledger_as_of_cutoff(spark, path)
    want = at_cutoff(spark, path, settings, base.CUTOFF.date()).select(*got.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert {r[0] for r in got.select("upload_id").distinct().collect()} <= {
        r[0] for r in tables.uploads(spark, path).where(F.col("received_at") <= moment(base.CUTOFF)).select("upload_id").collect()
    }


def test_late_refunds_show_old_and_new_payouts(spark, path, ledger):
    settings = base.settings_in_force(spark, path)
    before = {r.order_number: r for r in at_cutoff(spark, path, settings, base.PROCESSING_DAY).where("source = 'marketplace'").collect()}
    late = Counter(r.order_key for r in base.canonical_marketplace(spark, path).where(F.col("received_at") > moment(base.CUTOFF)).collect())
    want = set()
    for new in ledger:
        old = before.get(new.order_number)
        if new.source == "marketplace" and old:
            pairs = [(old[c], new[c]) for c in ("customer_payout", "has_refund", "vat_amount")]
            if any(a != b for a, b in pairs):
                want.add((new.order_number, new.owner, *(x for pair in pairs for x in pair), late[new.order_number]))
    got = timeline.late_refund_restatements(spark, path).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_each_vat_method_gives_its_own_ledger(spark, path):
    settings = base.settings_in_force(spark, path)
    market, office = base.canonical_histories(spark, path)
    got = {r.order_key: r for r in ledger_build.vat_method_comparison(spark, path).collect()}
    for method, name in zip(VAT_METHODS, ("net_sales", "order_value", "customer_payout"), strict=True):
        chosen = settings.__class__(**{**settings.__dict__, "vat_method": method})
        rows = L.build_ledger(market, office, chosen, base.PROCESSING_DAY).where("source = 'marketplace'").collect()
        assert {r.order_number: (r.vat_amount, r.customer_payout) for r in rows} == {
            k: (r[f"vat_{name}"], r[f"payout_{name}"]) for k, r in got.items()
        }


def test_uploads_are_validated_and_repeats_within_one_dropped(spark, path):
    lines = {feed: tables.table(spark, path, f"{feed}_lines") for feed in ("marketplace", "backoffice")} | {"listings": tables.listings(spark, path)}
    counts = {feed: Counter(r[0] for r in df.select("upload_id").collect()) for feed, df in lines.items()}
    want = {(u.upload_id, u.feed, counts[u.feed][u.upload_id] > 0, counts[u.feed][u.upload_id]) for u in tables.uploads(spark, path).collect()}
    got = audit.validate_feed(spark, path).collect()
    assert {(r.upload_id, r.feed, r.ok, r.line_count) for r in got} == want and all(r.missing == [] for r in got)

    first = {}
    for r in sorted(lines["marketplace"].drop("received_at").collect(), key=lambda r: (r.upload_id, r.line_no)):
        content = tuple(None if v is None else str(v).strip().lower() for v in r[2:])
        first.setdefault((r.upload_id, content), r.line_no)
    kept = ingest.dedup_within_upload(spark, path).select("upload_id", "line_no").collect()
    assert sorted(map(tuple, kept)) == sorted((upload, line) for (upload, _), line in first.items())


def test_pivot_and_formatted_statement_show_the_sums(spark, path, ledger):
    sums, days, owners = defaultdict(Decimal), set(), defaultdict(Decimal)
    for r in ledger:
        owners[r.owner] += r.customer_payout
        if r.transaction_date:
            days.add(r.transaction_date)
            sums[r.sku or "Unknown SKU", f"{r.transaction_date:%d/%m/%Y}"] += r.customer_payout
    wide = summary.sku_period_pivot(spark, path, grain="day")
    labels = [c for c in wide.columns if "/" in c]
    assert labels == [f"{d:%d/%m/%Y}" for d in sorted(days)]
    for r in wide.limit(50).collect():
        if r.sku != "GRAND TOTAL":
            assert [r[c] for c in labels] == [sums.get((r.sku, c), 0) for c in labels]
    statement = {r.owner: r.customer_payout for r in summary.formatted_owner_statement(spark, path).collect()}
    assert statement == {o: f"£{v:,.2f}" for o, v in owners.items()}
