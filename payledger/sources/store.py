"""Tables written to the shared folder: materialised intermediates and the
append-only line store behind the upload jobs.

Layout of a store rooted at ``root``::

    root/marketplace_history/batch=<n>/   lines first stored by ingest batch n (+ fingerprint)
    root/backoffice_history/batch=<n>/
    root/ingest_log/batch=<n>/            one row per upload of batch n: its counts
    root/listings/version=<n>/            listings snapshots, newest wins
    root/ledger/version=<n>/              ledger builds, newest wins
    root/ledger_state/version=<n>/        settings and history size each build used

Every write creates a new numbered folder and nothing is patched in place.
Readers take only committed folders (those holding the commit marker), so a
job stopped half-way leaves no trace and can simply run again: a batch
anti-joins everything already stored, so replaying uploads stores nothing.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from payledger.operators import dedup
from payledger.session import fresh_dir
from payledger.sources.tables import BACKOFFICE_COLUMNS, MARKETPLACE_COLUMNS

COMMIT_MARKER = "_SUCCESS"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
JOIN_BY_ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: Rows that one task gets from a shuffle, about; it sorts and groups them in memory.
ROWS_PER_TASK = 250_000
#: Position of the stored line that a line replaced; null for almost all lines.
REPLACED = ("replaced_upload_id", "replaced_line_no")


def materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder in the shared folder and read it back.

    Cuts the lineage of an intermediate that several branches read, so the
    work behind it runs once and a lost executor does not recompute it.  The
    folder is made by this call and is removed when the session's JVM shuts
    down.  Shuffle files of the work behind it go as soon as it is written.
    """
    path = fresh_dir(spark, label)
    with _shuffles_removed(spark):
        df.write.mode("overwrite").parquet(path)
    fs, p = _fs(spark, path)
    fs.deleteOnExit(p)
    return spark.read.parquet(path)


def _shuffles_removed(spark: SparkSession) -> AbstractContextManager:
    """Let Spark delete the shuffle files of each query in this block when the query ends."""
    return _setting(spark, SHUFFLE_CLEANUP, "true")


def joined_in_place(spark: SparkSession) -> AbstractContextManager:
    """Let joins in this block use tables divided by some of their keys as they are, instead of shuffling them again."""
    return _setting(spark, JOIN_BY_ALL_KEYS, "false")


def sorted_in_memory(spark: SparkSession, *inputs: DataFrame) -> AbstractContextManager:
    """Let shuffles in this block have as many parts as the rows of ``inputs`` need, so that no task sorts on disk.

    The session's own number of parts is kept if it is larger. Spark joins small parts again.
    """
    rows = sum(df.count() for df in inputs)
    return _setting(spark, SHUFFLE_PARTITIONS, str(max(int(spark.conf.get(SHUFFLE_PARTITIONS)), -(-rows // ROWS_PER_TASK))))


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    if before == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders ``prefix=<value>`` that hold a commit marker."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix + "="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), COMMIT_MARKER)
            if fs.exists(marker):
                out.append(name.split("=", 1)[1])
    return out


def partition_dirs(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=<value>`` sub-folders of a partitioned table."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [
        st.getPath().getName().split("=", 1)[1]
        for st in fs.listStatus(p)
        if st.isDirectory() and st.getPath().getName().startswith(column + "=")
    ]


def history_schema(feed: str) -> str:
    """Columns of a feed's stored lines: where and when they came, their content as text, and the fingerprint."""
    types = {"upload_id": "bigint", "line_no": "int", "received_at": "timestamp_ntz"}
    columns = MARKETPLACE_COLUMNS if feed == "marketplace" else BACKOFFICE_COLUMNS
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in [*columns, "fingerprint"])


class LineStore:
    """Append-only histories, the listings snapshot and ledger versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -----------------------------------------------------------
    def history_path(self, feed: str) -> str:
        return f"{self.root}/{feed}_history"

    def _committed(self, path: str) -> list[str]:
        return [f"{path}/batch={b}" for b in sorted(committed_children(self.spark, path, "batch"), key=int)]

    def _next_batch(self, path: str) -> int:
        taken = [int(b) for b in partition_dirs(self.spark, path, "batch")]
        return max(taken) + 1 if taken else 1

    def _read_batches(self, path: str, before: int | None = None) -> DataFrame | None:
        paths = self._committed(path)
        if before is not None:
            paths = [p for p in paths if int(p.rsplit("=", 1)[1]) < before]
        if not paths:
            return None
        return self.spark.read.option("basePath", path).option("mergeSchema", "true").parquet(*paths).drop("batch")

    # -- ingest log ------------------------------------------------------
    LOG_SCHEMA = StructType(
        [
            StructField("upload_id", LongType()),
            StructField("feed", StringType()),
            StructField("received_at", TimestampNTZType()),
            StructField("line_count", LongType()),
            StructField("new_lines", LongType()),
            StructField("skipped_lines", LongType()),
            StructField("in_file_repeats", LongType()),
        ]
    )

    def ingest_log(self) -> DataFrame:
        """Counts of every ingested upload (one row per upload and ingest)."""
        log = self._read_batches(f"{self.root}/ingest_log")
        return log if log is not None else self.spark.createDataFrame([], self.LOG_SCHEMA)

    # -- histories -------------------------------------------------------
    def history(self, feed: str) -> DataFrame:
        """The stored history of a feed; before its first line, an empty table with the feed's columns."""
        stored = self._kept(feed)
        return stored if stored is not None else self.spark.createDataFrame([], history_schema(feed))

    def _kept(self, feed: str, before: int | None = None) -> DataFrame | None:
        """Stored lines without those that a line of the same content, arrived earlier but read later, replaced."""
        lines = self._read_batches(self.history_path(feed), before)
        if lines is None or "replaced_line_no" not in lines.columns:
            return lines
        return lines.join(self._replaced(lines), ["upload_id", "line_no"], "left_anti").drop(*REPLACED)

    @staticmethod
    def _replaced(lines: DataFrame) -> DataFrame:
        ids = lines.where("replaced_line_no is not null")
        return ids.select(*(F.col(c).alias(c.removeprefix("replaced_")) for c in REPLACED))

    def withdrawn(self, feed: str, new: DataFrame) -> DataFrame:
        """Lines stored before that the ``new`` ones replaced."""
        return self._read_batches(self.history_path(feed)).join(self._replaced(new), ["upload_id", "line_no"], "left_semi")

    def ingest(self, feed: str, lines: DataFrame, key: str = "fingerprint") -> DataFrame:
        """Store the new lines of a batch of uploads; returns per-upload counts."""
        return self.ingest_with_new(feed, lines, key=key)[0]

    def ingest_with_new(
        self, feed: str, lines: DataFrame, epoch: int | None = None, key: str = "fingerprint"
    ) -> tuple[DataFrame, DataFrame]:
        """Store the new lines of a batch of uploads.

        Within the batch the first line of each fingerprint in arrival order
        is kept; it is stored unless the history already holds the
        fingerprint from an earlier arrival.  If uploads are read out of order,
        the earlier arrival replaces the stored line, so the history is the
        same in any order.  The new lines land in one new batch folder, so
        nothing stored is ever rewritten.  Returns the per-upload counts and the
        newly stored lines.  Another ``key`` column can tell lines apart instead;
        lines stored before must have it too, and are never replaced.

        A stream passes the ``epoch`` of its micro-batch.  The batch then
        writes to the folder of that number and compares only with earlier
        ones, so a replay after a stop overwrites its own lines and returns
        them as new again.
        """
        batch = dedup.with_fingerprint(lines)
        firsts = dedup.first_arrivals(batch, key)
        path = self.history_path(feed)
        number = self._next_batch(path) if epoch is None else epoch + 1
        stored = self._kept(feed, before=number)
        if stored is None:
            new = firsts
        elif key != "fingerprint":
            new = firsts.join(stored.select(key), key, "left_anti")
        else:
            old = stored.select(key, F.struct(*dedup.ARRIVAL).alias("_old"))
            new = firsts.join(old, key, "left").where(F.col("_old").isNull() | (F.struct(*dedup.ARRIVAL) < F.col("_old")))
            new = new.select("*", *(F.col(f"_old.{c.removeprefix('replaced_')}").alias(c) for c in REPLACED)).drop("_old")
        new.write.mode("overwrite").parquet(f"{path}/batch={number}")
        new = self.spark.read.parquet(f"{path}/batch={number}")
        per_upload = batch.groupBy("upload_id", "received_at").agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct(key).alias("_distinct"),
        )
        stored_now = new.groupBy("upload_id").agg(F.count(F.lit(1)).alias("new_lines"))
        counts = per_upload.join(stored_now, "upload_id", "left").select(
            "upload_id",
            F.lit(feed).alias("feed"),
            "received_at",
            "line_count",
            F.coalesce("new_lines", F.lit(0)).cast("bigint").alias("new_lines"),
            (F.col("_distinct") - F.coalesce("new_lines", F.lit(0))).cast("bigint").alias("skipped_lines"),
            (F.col("line_count") - F.col("_distinct")).cast("bigint").alias("in_file_repeats"),
        )
        log = f"{self.root}/ingest_log"
        # Streams of different feeds share the log: each has its own numbers there.
        log_number = self._next_batch(log) if epoch is None else 2 * number + (feed == "marketplace")
        counts.coalesce(1).write.mode("overwrite").parquet(f"{log}/batch={log_number}")
        return self.spark.read.parquet(f"{log}/batch={log_number}"), new

    def stored_lines(self) -> dict[str, int]:
        """Lines stored per feed so far, from the ingest log (one row per upload)."""
        rows = self.ingest_log().groupBy("feed").agg(F.sum("new_lines").alias("n")).collect()
        return {r.feed: int(r.n or 0) for r in rows}

    # -- files turned away -------------------------------------------------
    REJECTED = (
        "file_id bigint, feed string, file_name string, received_at timestamp_ntz, status string, problem string, "
        "missing array<string>, content binary"
    )

    def rejected_files(self) -> DataFrame:
        """Files that were not stored, with the reason and their content."""
        kept = self._read_batches(f"{self.root}/rejected_files")
        return kept if kept is not None else self.spark.createDataFrame([], self.REJECTED)

    def reject(self, files: DataFrame) -> None:
        """Keep files that can't be stored, each once."""
        new = files.join(self.rejected_files().select("file_id"), "file_id", "left_anti")
        path = f"{self.root}/rejected_files"
        new.write.mode("overwrite").parquet(f"{path}/batch={self._next_batch(path)}")

    # -- parts written by micro-batches ------------------------------------
    def put_part(self, name: str, epoch: int, rows: DataFrame) -> None:
        """Write one micro-batch's part of a table; a replay overwrites it."""
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/epoch={epoch}")

    def parts(self, name: str, schema: str) -> DataFrame:
        """All parts of a table; none before the first micro-batch."""
        if not partition_dirs(self.spark, f"{self.root}/{name}", "epoch"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    # -- versioned tables ------------------------------------------------
    def _versions(self, name: str) -> list[int]:
        return sorted(int(v) for v in committed_children(self.spark, f"{self.root}/{name}", "version"))

    def current(self, name: str) -> DataFrame | None:
        versions = self._versions(name)
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.root}/{name}/version={versions[-1]}")

    def replace(self, name: str, df: DataFrame) -> int:
        """Write a new version of a table; the previous one stays until it lands."""
        versions = self._versions(name)
        nxt = (versions[-1] + 1) if versions else 1
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/version={nxt}")
        return nxt

    def ledger_state(self) -> dict | None:
        state = self.current("ledger_state")
        if state is None:
            return None
        row = state.first()
        return json.loads(row.state) if row else None

    def record_ledger_state(self, state: dict) -> None:
        self.replace(
            "ledger_state",
            self.spark.createDataFrame([(json.dumps(state, sort_keys=True, default=str),)], "state string"),
        )
