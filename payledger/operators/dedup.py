"""Duplicate detection for overlapping export files.

Exports overlap: the same line comes again in the next file, sometimes with
different case or padding, and file chunks are sometimes landed twice.  A
line is identified by its content fingerprint.  Uploads are taken in arrival
order (received_at, upload_id) and lines in file order (line_no); the stored
history keeps, for every fingerprint, the first line to arrive.

Processing uploads one at a time into an initially empty history gives the
same rows as keeping the first arrival per fingerprint over all uploads at
once, so the bulk form below is a single shuffle on the fingerprint.  The
incremental form (one upload against a stored history) is in
``payledger.sources.store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payledger.functions.fingerprint import SEPARATOR, NULL_MARKER, content_columns, fingerprint, value_fingerprint
from payledger.sources.headers import FILE_HEADERS
from payledger.sources.tables import BACKOFFICE_COLUMNS, BACKOFFICE_MONEY, MARKETPLACE_COLUMNS, MARKETPLACE_MONEY

IDENTITY_COLUMNS = {*MARKETPLACE_COLUMNS, *BACKOFFICE_COLUMNS}
ARRIVAL = ("received_at", "upload_id", "line_no")


def arrival_key() -> "F.Column":
    return F.struct(*[F.col(c) for c in ARRIVAL])


def with_fingerprint(lines: DataFrame) -> DataFrame:
    """Add the fingerprint of each line's known columns.

    Columns that later exports add are stored but don't tell lines apart, so a line that comes again
    in a wider export is still the same line.  Tables of neither feed are identified by all columns.
    """
    if "fingerprint" in lines.columns:
        return lines
    known = [c for c in lines.columns if c in IDENTITY_COLUMNS]
    return lines.withColumn("fingerprint", fingerprint(known if "order_number" in known else lines.columns))


def exact_content(columns) -> "F.Column":
    """Digest of the content exactly as given (case and padding kept)."""
    parts = []
    for c in content_columns(columns):
        v = F.col(c).cast("string")
        v = F.replace(v, F.lit("\\"), F.lit("\\\\"))
        v = F.replace(v, F.lit(SEPARATOR), F.lit("\\" + SEPARATOR))
        parts.append(F.coalesce(v, F.lit(NULL_MARKER)))
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def with_value_key(lines: DataFrame, feed: str) -> DataFrame:
    """Add ``value_key``, by which lines from files of any format equal each other and stored lines.

    It covers the columns that the feed's files are read by; amounts and dates count by value.
    """
    columns = FILE_HEADERS[feed].values()
    amounts = {*MARKETPLACE_MONEY, *BACKOFFICE_MONEY}.intersection(columns)
    dates = {"transaction_date", "order_date"}.intersection(columns)
    return lines.withColumn("value_key", value_fingerprint(columns, amounts, dates))


def first_arrivals(lines: DataFrame, key: str | list[str] = "fingerprint") -> DataFrame:
    """The deduplicated history: first line per fingerprint (or other ``key`` columns) in arrival order.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated lines are dropped map-side.
    """
    lines = with_fingerprint(lines)
    w = Window.partitionBy(key).orderBy(*ARRIVAL)
    return lines.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def dedup_within_upload(lines: DataFrame) -> DataFrame:
    """Keep the first line (lowest line_no) per fingerprint inside each upload."""
    lines = with_fingerprint(lines)
    w = Window.partitionBy("upload_id", "fingerprint").orderBy("line_no")
    return lines.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def unseen_in_arrival_order(lines: DataFrame) -> DataFrame:
    """Per upload, its deduplicated lines that no earlier upload carried.

    A line is unseen when its upload is the earliest upload (by received_at,
    upload_id) that holds its fingerprint.
    """
    kept = dedup_within_upload(lines)
    w = Window.partitionBy("fingerprint")
    upload_order = F.struct("received_at", "upload_id")
    return kept.withColumn("_first", F.min(upload_order).over(w)).filter(
        F.col("_first") == upload_order
    ).drop("_first")


def unseen_lines(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Lines of one upload whose fingerprint the stored history lacks."""
    kept = dedup_within_upload(batch)
    return kept.join(history.select("fingerprint").distinct(), "fingerprint", "left_anti")


def ingest_counts(lines: DataFrame) -> DataFrame:
    """Per upload: line count, new fingerprints, already-stored ones and in-file repeats."""
    lines = with_fingerprint(lines)
    per_print = lines.groupBy("upload_id", "received_at", "fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    upload_order = F.struct("received_at", "upload_id")
    per_print = per_print.withColumn(
        "is_new", F.min(upload_order).over(Window.partitionBy("fingerprint")) == upload_order
    )
    return (
        per_print.groupBy("upload_id")
        .agg(
            F.sum("copies").alias("line_count"),
            F.count_if("is_new").alias("new_lines"),
            F.count_if(~F.col("is_new")).alias("skipped_lines"),
        )
        .withColumn("in_file_repeats", F.col("line_count") - F.col("new_lines") - F.col("skipped_lines"))
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line position that is not the kept line of its fingerprint.

    The kept line of each fingerprint comes from a partial aggregation (one
    row per fingerprint and map task before the shuffle), then is joined
    back to the positions; a heavily repeated line never gathers all its
    copies in one window.
    """
    lines = with_fingerprint(lines).withColumn("_exact", exact_content(lines.columns))
    positions = lines.dropDuplicates(["upload_id", "line_no"])
    kept = positions.groupBy("fingerprint").agg(
        F.min(F.struct(*[F.col(c) for c in ARRIVAL], F.col("_exact"))).alias("_kept")
    )
    return (
        positions.join(kept, "fingerprint")
        .filter(
            (F.col("_kept.upload_id") != F.col("upload_id")) | (F.col("_kept.line_no") != F.col("line_no"))
        )
        .select(
            "upload_id",
            "line_no",
            F.col("_kept.upload_id").alias("kept_upload_id"),
            F.col("_kept.line_no").alias("kept_line_no"),
            F.when(F.col("_kept.upload_id") == F.col("upload_id"), F.lit("same_file"))
            .otherwise(F.lit("earlier_file"))
            .alias("kind"),
            (F.col("_kept._exact") == F.col("_exact")).alias("exact_copy"),
        )
    )
