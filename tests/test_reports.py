import datetime as dt

import fixtures as fx
from pyspark.sql import functions as F
from payledger.operators.ordering import  rows_between, store_in_order


def test_a_page_is_read_from_its_place(spark):
    ids = spark.range(1000).withColumn("v", F.col("id") * 7 % 1000)
    stored, sizes = store_in_order(spark, ids.repartition(5), [F.col("v")])
    assert sum(sizes) == 1000
    for first, last in ((1, 3), (395, 610), (999, 1200), (1001, 1010)):
        rows = sorted((r.position, r.v) for r in rows_between(stored, sizes, first, last).collect())
        assert rows == [(p, p - 1) for p in range(first, min(last, 1000) + 1)]
    plan = rows_between(stored, sizes, 999, 1000)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "GreaterThanOrEqual(_mono" in plan
