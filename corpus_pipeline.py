"""From raw documents to token ids: quality, line dedup, near-duplicates, decontamination, encoding.

Each stage takes the documents that the stage before it kept. ``run`` writes every stage's result to the
shared folder and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm import decontaminate, line_dedup, near_duplicates, pieces, quality
from payledger.sources.store import materialize


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or that the trees trained on ``labels`` call bad."""
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.score(docs, model).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that an earlier line already says; a document left without words goes."""
    return line_dedup.dedup_lines(docs).where(F.trim("text", F.lit(" \t\r\n\f\v")) != "").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class, and every document without an id."""
    copies = near_duplicates.near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least a twentieth of their words in benchmark passages."""
    found = decontaminate.find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(~decontaminate.is_contaminated()).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every text, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.decode(pieces.encode(docs, model), model)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
