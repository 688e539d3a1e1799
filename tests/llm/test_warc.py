"""The audit against a direct comparison of all records, on small made-up archives."""

import random

from payledger.llm import warc


def test_finds_exactly_the_differences(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 100)
    monkeypatch.setattr(warc, "FAN_OUT", 3)
    rng = random.Random(1)
    good = {(a, r): "x" * rng.randint(0, 60) + str(r) for a in range(4) for r in range(120)}
    bad = dict(good)
    bad[0, 7] = bad[0, 7][:-1] + "?"
    bad[2, 119] = "?" * len(bad[2, 119])
    del bad[1, 118]
    bad[1, 400] = "new"
    bad = {k: v for k, v in bad.items() if k[0] != 3}
    left, right = (
        warc.describe(spark.createDataFrame([(*k, v) for k, v in x.items()], "archive long, record_id long, content string")) for x in (good, bad)
    )
    got = {(r.archive, r.record_id): r.state for r in warc.audit(left, right).collect()}
    want = {(0, 7): "changed", (2, 119): "changed", (1, 118): "missing", (1, 119): "moved", (1, 400): "extra"}
    assert got == want | {(3, r): "missing" for r in range(120)}
    assert warc.audit(left, left).count() == 0


def test_repeated_records(spark):
    schema = "archive long, record_id long, content string"
    good = [(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (1, 3, "c"), (1, 3, "c")]
    left, right = (warc.describe(spark.createDataFrame(x, schema)) for x in (good, [(1, 1, "?"), *good[1:-1]]))
    assert sorted((r.record_id, r.state) for r in warc.audit(left, right).collect()) == [(1, "changed"), (3, "missing")]


def test_empty_and_null(spark):
    schema = "archive long, record_id long, content string, size string"
    none = warc.describe(spark.createDataFrame([], schema))
    some = warc.describe(spark.createDataFrame([(1, 1, None, "a"), (1, None, "x", "b"), (None, 2, "y", "c")], schema))
    assert warc.audit(none, none).count() == 0
    assert {(r.record_id, r.state) for r in warc.audit(some, none).collect()} == {(1, "missing"), (None, "missing")}


def test_record_text(spark):
    row = spark.createDataFrame([("http://a.example/", "é")], "url string, html string").select(warc.response_record("url", "html")).first()[0]
    assert row.endswith("Content-Length: 2\r\n\r\né\r\n\r\n")
