import datetime as dt

import fixtures as fx
from pyspark.sql import functions as F

from payledger.operators import dedup
from payledger.session import fresh_dir
from payledger.sources.store import LineStore


def test_repeated_ingest_adds_nothing(spark):
    store = LineStore(spark, fresh_dir(spark, "test-store"))
    lines = fx.marketplace_lines(spark)
    first = store.ingest("marketplace", lines).first()
    assert (first.new_lines, first.skipped_lines, first.in_file_repeats) == (16, 0, 0)
    again = store.ingest("marketplace", lines).first()
    assert (again.new_lines, again.skipped_lines) == (0, 16)
    assert store.history("marketplace").count() == 16


def test_case_and_padding_copies_are_skipped(spark):
    store = LineStore(spark, fresh_dir(spark, "test-store"))
    store.ingest("marketplace", fx.marketplace_lines(spark))
    later = dt.datetime(2025, 9, 1)
    copy = fx.marketplace_lines(spark, upload_id=9, received=later).withColumn("item_title", F.upper("item_title"))
    counts = store.ingest("marketplace", copy).first()
    assert counts.new_lines == 0 and counts.skipped_lines == 16


def test_sequential_ingest_equals_first_arrivals(spark):
    a = fx.marketplace_lines(spark, upload_id=1, received=dt.datetime(2025, 8, 1))
    b = fx.marketplace_lines(spark, upload_id=2, received=dt.datetime(2025, 8, 2)).withColumn(
        "net_amount", F.when(F.col("line_no") % 2 == 0, F.concat(F.col("net_amount"), F.lit(".00"))).otherwise(F.col("net_amount"))
    )
    # made-up whole-row repeat of one line inside the second upload
    b = b.unionByName(b.filter(F.col("line_no") == 3))
    store = LineStore(spark, fresh_dir(spark, "test-store"))
    store.ingest("marketplace", a)
    store.ingest("marketplace", b)
    stored = store.history("marketplace").select("upload_id", "line_no")
    bulk = dedup.first_arrivals(a.unionByName(b)).select("upload_id", "line_no")
    assert sorted(stored.collect()) == sorted(bulk.collect())


def test_ingest_counts_match_store(spark):
    a = fx.marketplace_lines(spark, upload_id=1, received=dt.datetime(2025, 8, 1))
    b = fx.marketplace_lines(spark, upload_id=2, received=dt.datetime(2025, 8, 2))
    b = b.unionByName(b.filter(F.col("line_no") <= 2))
    counts = {r.upload_id: r for r in dedup.ingest_counts(a.unionByName(b)).collect()}
    assert (counts[1].new_lines, counts[1].skipped_lines, counts[1].in_file_repeats) == (16, 0, 0)
    assert (counts[2].line_count, counts[2].new_lines, counts[2].skipped_lines, counts[2].in_file_repeats) == (18, 0, 16, 2)
