"""Export of report rows, owner summary and SKU-by-period totals as files.

Report rows are written as CSV, one folder per owner, with dates as
dd/mm/yyyy text.  Every export replaces what the folder held before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, LongType, IntegerType, StringType, StructField, StructType

from payledger.operators import summaries as S
from payledger.plans import base
from payledger.plans.report import run_transaction_report
from payledger.session import fresh_dir
from payledger.sources.store import sorted_in_memory

# Values are written and read exactly: Spark's CSV writer trims surrounding
# spaces unless told not to, and a padded SKU or owner is a different one.
# Nulls are written as \N, which keeps them apart from empty texts.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

REPORT_FILE_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("upload_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("order_number", StringType()),
        StructField("sku", StringType()),
        StructField("transaction_date", StringType()),
        StructField("net_amount", DecimalType(18, 2)),
        StructField("vat_amount", DecimalType(18, 2)),
        StructField("customer_payout", DecimalType(18, 2)),
        StructField("has_refund", BooleanType()),
        StructField("vat_applicable", BooleanType()),
        StructField("verify_flag", BooleanType()),
        StructField("negative_payout", BooleanType()),
        StructField("owner_name", StringType()),
    ]
)


#: Rows in one report file, at most; an owner with more gets several files.
ROWS_PER_FILE = 1_000_000


def write_report_rows(rows: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write one folder per owner, in files planned from the owner's number of rows.

    The files hold the owner too, since a folder name can't tell an empty owner from none.
    """
    path = f"{folder.rstrip('/')}/report"
    files = rows.groupBy(F.col("owner").alias("_owner")).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    number = F.pmod(F.xxhash64("source", "upload_id", "line_no"), F.col("_files"))
    with sorted_in_memory(rows.sparkSession, rows):
        (
            rows.join(files, F.col("owner").eqNullSafe(F.col("_owner")))
            .repartition("owner", number)
            .withColumn("transaction_date", F.date_format("transaction_date", "dd/MM/yyyy"))
            .withColumn("owner_name", F.col("owner"))
            .select(*[f.name for f in REPORT_FILE_SCHEMA.fields], "owner")
            .write.mode("overwrite")
            .options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file)
            .partitionBy("owner")
            .csv(path)
        )
    return path


def read_report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.options(**CSV_OPTIONS)
        .schema(REPORT_FILE_SCHEMA)
        .csv(f"{folder.rstrip('/')}/report")
        .drop("owner")
        .withColumnRenamed("owner_name", "owner")
    )


def write_summaries(measured: DataFrame, folder: str) -> None:
    folder = folder.rstrip("/")
    S.owner_summary(measured).write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{folder}/owner_summary")
    S.sku_period_totals(measured).write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{folder}/sku_period_totals")


def export_report(spark: SparkSession, ledger: DataFrame, folder: str) -> DataFrame:
    """Write report rows, owner summary and SKU-by-period totals; read the rows back."""
    run_transaction_report(spark, ledger, folder)
    write_summaries(S.measures(ledger), folder)
    return read_report_rows(spark, folder)


def export_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export job over the whole ledger into a fresh folder; returns the rows read back."""
    ledger = base.stored_ledger(spark, data_dir)
    folder = fresh_dir(spark, "export")
    return export_report(spark, ledger, folder).select(
        "owner", "order_number", "sku", "transaction_date", "net_amount", "customer_payout", "verify_flag"
    )
