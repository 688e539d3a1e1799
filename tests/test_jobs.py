from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F
from payledger.operators import ledger as L
from payledger.plans import analytics, base, export
from payledger.settings import all_versions
from payledger.sources import tables


def test_settings_impact_matches_a_ledger_per_version(spark, data_root):
    path = f"{data_root}/sf0.001"
    got = {(r.settings_id, r.owner): r for r in analytics.settings_change_impact(spark, path).collect()}
    market, office = base.canonical_histories(spark, path)
    versions = all_versions(tables.settings(spark, path))
    sums = {}
    for v in versions:
        ledger = L.build_ledger(market, office, v, base.PROCESSING_DAY)
        for r in ledger.groupBy("owner").agg(F.sum("customer_payout").alias("p"), F.sum("vat_amount").alias("v")).collect():
            sums[(v.settings_id, r.owner)] = (r.p, r.v)
    in_force = base.settings_in_force(spark, path).settings_id
    owners = {o for _, o in sums}
    assert set(got) == {(v.settings_id, o) for v in versions for o in owners}
    for (sid, owner), row in got.items():
        pay, vat = sums.get((sid, owner), (Decimal(0), Decimal(0)))
        assert row.payout == pay and row.vat == vat
        assert row.payout_in_force == sums.get((in_force, owner), (Decimal(0), Decimal(0)))[0]
        assert row.difference == row.payout - row.payout_in_force


def test_export_tells_empty_owners_from_none_and_splits_large_ones(spark, tmp_path):
    rows = [("manual", i, 1, "O", owner, " s ") for i, owner in enumerate(["North"] * 40 + [None, "", " pad "])]
    report = spark.createDataFrame(rows, "source string, upload_id bigint, line_no int, order_number string, owner string, sku string")
    money, flags = ("net_amount", "vat_amount", "customer_payout"), ("has_refund", "vat_applicable", "verify_flag", "negative_payout")
    report = report.withColumns(
        {c: F.lit("1.50").cast("decimal(18,2)") for c in money} | {c: F.lit(True) for c in flags}
        | {"transaction_date": F.lit("2025-08-03").cast("date")}
    )
    export.write_report_rows(report.repartition(6), str(tmp_path), rows_per_file=10)
    back = export.read_report_rows(spark, str(tmp_path))
    assert sorted(map(repr, (r.owner for r in back.collect()))) == sorted(map(repr, (r[4] for r in rows)))
    assert 4 <= len(list((tmp_path / "report" / "owner=North").glob("*.csv"))) <= 8
    assert len(list((tmp_path / "report" / "owner= pad ").glob("*.csv"))) == 1
