"""Fixity audit of web archive replicas with Merkle trees over byte ranges.

Every record has a digest. Records that begin in the same range of an archive file hash to one node, and
neighbouring nodes hash to a parent until each file has one root. Two replicas agree on a file when their
roots do. Where they don't, only the children of differing nodes are compared, down to the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.sources.store import materialize

RANGE_BYTES = 1 << 20
FAN_OUT = 32


def response_record(url: str, page: str) -> F.Column:
    """A WARC response record of a page as text, from columns that hold its address and source."""
    body = F.coalesce(F.col(page), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(F.col(url), F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head, body, F.lit("\r\n\r\n"))


def describe(records: DataFrame) -> DataFrame:
    """``archive``, ``record_id``, ``copy``, ``offset``, ``size`` and ``digest`` of records with a ``content``.

    Records lie in their archive file in order of record_id. Only sizes and digests are shuffled. A null
    content has no bytes. ``copy`` numbers the records of one id from 1, in order of digest and offset.
    """
    content = F.coalesce(F.col("content").cast("binary"), F.lit(b""))
    thin = records.select("archive", "record_id", F.octet_length(content).cast("bigint").alias("size"), F.sha2(content, 256).alias("digest"))
    before = Window.partitionBy("archive").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    placed = thin.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    return placed.withColumn("copy", F.row_number().over(Window.partitionBy("archive", "record_id").orderBy("digest", "offset")))


def tree(records: DataFrame) -> list[DataFrame]:
    """Nodes of every level (``archive``, ``node``, ``hash``), from the ranges up to one root per archive file."""
    spark = records.sparkSession
    node = F.floor(F.col("offset") / RANGE_BYTES)
    leaf = F.struct("offset", "record_id", "digest")
    level = materialize(spark, _parents(records.select("archive", node.alias("node"), leaf.alias("child"))), "tree")
    levels = [level]
    while (level.agg(F.max("node")).first()[0] or 0) > 0:
        children = level.select("archive", F.floor(F.col("node") / FAN_OUT).alias("node"), F.struct("node", "hash").alias("child"))
        level = materialize(spark, _parents(children), "tree")
        levels.append(level)
    return levels


def _parents(children: DataFrame) -> DataFrame:
    """Hash each node's children in order; a range or a fan-out bounds how many there are."""
    ordered = F.to_json(F.struct(F.array_sort(F.collect_list("child")).alias("c")))
    return children.groupBy("archive", "node").agg(F.sha2(ordered, 256).alias("hash"))


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records on which two replicas differ: where they lie and how.

    Takes the results of ``describe``. ``state`` is ``changed``, ``moved`` (same bytes elsewhere),
    ``missing`` or ``extra``, seen from ``left``. Rows without an archive are left out. Of records with the
    same id, the n-th copy on one side is compared with the n-th on the other.
    """
    spark = left.sparkSession
    left, right = (materialize(spark, x.where("archive is not null"), "records") for x in (left, right))
    sides = [tree(left), tree(right)]
    while len(sides[0]) != len(sides[1]):  # the lower tree gets roots above its roots
        short = min(sides, key=len)
        top = short[-1].select("archive", F.lit(0).cast("bigint").alias("node"), F.struct("node", "hash").alias("child"))
        short.append(materialize(spark, _parents(top), "tree"))
    suspect = None
    for a, b in zip(*map(reversed, sides), strict=True):
        if suspect is not None:
            parent = F.floor(F.col("node") / FAN_OUT)
            a, b = (x.withColumn("above", parent).join(suspect, ["archive", "above"], "left_semi").drop("above") for x in (a, b))
        both = a.join(b.withColumnRenamed("hash", "other"), ["archive", "node"], "full")
        suspect = both.where(~F.col("hash").eqNullSafe(F.col("other"))).select("archive", F.col("node").alias("above"))
        suspect = materialize(spark, suspect, "suspect")
    ranges = F.floor(F.col("offset") / RANGE_BYTES)
    a, b = (x.withColumn("above", ranges).join(suspect, ["archive", "above"], "left_semi").drop("above") for x in (left, right))
    b = b.select("archive", "record_id", "copy", *(F.col(c).alias(f"other_{c}") for c in ("offset", "size", "digest")))
    state = (
        F.when(F.col("other_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra")
        .when(F.col("digest") != F.col("other_digest"), "changed").when(F.col("offset") != F.col("other_offset"), "moved")
    )
    return (
        a.join(b, ["archive", "record_id", "copy"], "full").withColumn("state", state).where("state is not null")
        .select("archive", "record_id", F.coalesce("offset", "other_offset").alias("offset"), F.coalesce("size", "other_size").alias("size"), "state")
    )
