"""Fill-in-the-middle training texts: a document cut in three, with its middle moved to the end.

The cut falls between words. One regular expression per document, with counted possessive groups of word
units, captures prefix, middle and suffix in a single match, in built-in Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word with the white space before it, or white space at the end.
UNIT = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"
#: Markers before prefix, suffix and middle. A text that holds one stays plain.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKER = "<[PSM]>"
ADDED = ("n", "form", "prefix_chars", "middle_chars", "output")


def transform(
    documents: DataFrame, seed: int = 42, transformed_percent: int = 50, suffix_first_percent: int = 80
) -> DataFrame:
    """Add ``output``, its ``form``, the number of units ``n`` and the lengths of prefix and middle.

    The digest of the seed and ``doc_id`` decides everything, so a document always gets the same result.
    ``transformed_percent`` of the documents are cut at two random units; of these ``suffix_first_percent``
    read suffix, prefix, middle (form ``spm``), the others prefix, suffix, middle (``psm``). The rest,
    empty texts and texts that hold a marker keep their text (``plain``) and have null lengths. A null text
    counts as empty, a null id as no digits. Other columns stay; those named like an added one are replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    carried = documents.drop(*ADDED)
    cut = carried.select("*", text.alias("output"), F.regexp_count(text, F.lit(UNIT)).cast("bigint").alias("n"))
    first, second = (draw % (F.col("n") + 1) for draw in draws[:2])
    a, b = F.least(first, second), F.greatest(first, second)
    pattern = F.concat(F.lit(rf"(?s)\A({UNIT}{{"), a, F.lit(rf"}}+)({UNIT}{{"), b - a, F.lit(r"}+)(.*)\z"))
    plain = (F.col("output") == "") | F.col("output").rlike(_MARKER) | (draws[2] % 100 >= transformed_percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    parts = F.split(F.regexp_replace("output", pattern, F.lit(f"$1{MIDDLE}$2{MIDDLE}$3")), MIDDLE, -1)
    formed = cut.withColumn("form", form).withColumn("_parts", F.when(F.col("form") != "plain", parts))
    prefix, middle, suffix = (F.col("_parts")[i] for i in range(3))
    return formed.select(
        *(F.col(f"`{c}`") for c in carried.columns),
        "n",
        "form",
        F.length(prefix).cast("bigint").alias("prefix_chars"),
        F.length(middle).cast("bigint").alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("output"))
        .alias("output"),
    )


def restore(output: str, form: str) -> Column:
    """The document's text, rebuilt from the columns named ``output`` and ``form``."""
    parts = F.split(output, _MARKER, -1)
    return (
        F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(output))
    )


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's form and cut, with digests of the output and of the text rebuilt from it."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return transform(documents).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore("output", "form"), 256).alias("restored_sha256"),
    )
