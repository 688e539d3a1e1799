"""Near-duplicate documents: BagMinHash signatures, banding, and a check of the true multiset overlap.

Two documents are linked when the multisets of their five-word shingles have a Jaccard similarity of
0.8 or more, and documents joined by links form a class. Texts with the same words are one node from
the start. In each bucket of a band, members are first compared with the bucket's smallest node only,
then with one more node. Members that end up in different classes are then compared with each other,
unless their similarities to the smallest node are too far apart for a link (the Jaccard distance obeys
the triangle inequality), so that no link is lost and a large group costs a few comparisons per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm import words
from payledger.llm.bag_minhash import band_keys, signatures
from payledger.llm.components import components
from payledger.sources.store import materialize

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 28, 5  # two texts with a similarity of 0.8 share no band in 1 of 70,000 cases


def _describe(batch: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """Per text: a 128-bit key of its words, band keys, and its shingles as sorted 32-bit hashes."""
    found, n = words.Runs(data, bounds, words.WORD, fold_case=True), len(bounds) - 1
    key, at = found.shingles(SHINGLE)
    text = found.text[at]
    short = np.flatnonzero((found.counts() > 0) & (found.counts() < SHINGLE))  # all words are one shingle
    sums = np.zeros((n, 2), np.uint64)
    place = np.arange(len(found)) - found.first[found.text]
    for i in range(2):
        np.add.at(sums[:, i], found.text, words.mix(found.key ^ words.mix((2 * place + i).astype(np.uint64))))
    key, text = np.concatenate([key, sums[short, 0]]), np.concatenate([text, short])

    order = np.lexsort((key, text))
    key, text = key[order], text[order]
    opens = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (text[1:] != text[:-1])])[: len(key)])
    weight = np.diff(np.append(opens, len(key)))
    bands = band_keys(signatures(key[opens], weight, text[opens], n, BANDS * ROWS), ROWS)

    # The k-th repeat of a shingle counts as an item of its own: overlaps of sets are then those of multisets.
    repeat = np.arange(len(key)) - np.repeat(opens, weight)
    item = (words.mix(key + repeat.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
    item = item[np.lexsort((item, text))]
    first = np.searchsorted(text, np.arange(n + 1))
    has_words = found.counts() > 0
    columns = [
        batch.column("doc_id"),
        pa.array([s.tobytes() if h else None for s, h in zip(sums, has_words, strict=True)], pa.binary()),
        pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands.view(np.int64).ravel())),
        pa.array([item[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "node", "bands", "items"])


def _similarity(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``similarity`` to pairs of nodes ``a`` and ``b``, from one row of ``items`` per node."""
    for side in ("a", "b"):
        pairs = pairs.join(items.select(F.col("node").alias(side), F.col("items").alias(f"items_{side}")), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = []
            for x, y in zip(batch.column("items_a"), batch.column("items_b"), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                values.append(common / (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(values, pa.float64())], ["a", "b", "similarity"])

    return pairs.mapInArrow(compare, "a binary, b binary, similarity double")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest doc_id of the document's class, for every row.

    A document of fewer than five words has all its words as its one shingle. A document without words
    (a null text too) is a class of its own. Rows with the same doc_id count as one document. Rows
    without an id get the class of their text, which is null if no document in it has an id.
    """
    spark = documents.sparkSession
    texts = words.map_texts(
        documents.select("doc_id", "text"), "text", _describe,
        f"doc_id {dict(documents.dtypes)['doc_id']}, node binary, bands array<bigint>, items binary",
    )
    texts = materialize(spark, texts, "shingles")
    nodes = texts.where("node is not null").groupBy("node").agg(F.first("bands").alias("bands"))
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    members = materialize(spark, members.join(buckets, "bucket").select("bucket", "node", "first"), "buckets")
    # Most texts share no bucket; the shingles of the others are set aside once for all comparisons.
    items = texts.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("items").alias("items"))
    items = materialize(spark, items, "compared-shingles")

    pairs = members.where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    measured = materialize(spark, _similarity(pairs, items), "pairs")
    links = measured.where(F.col("similarity") >= SIMILARITY).select("a", "b")
    groups = components(links)

    known = _placed(members, measured, groups)
    pairs = _second_comparison(known)
    links = materialize(spark, _similarity(pairs, items), "pairs").where(F.col("similarity") >= SIMILARITY).select("a", "b")
    groups = components(links.union(groups.select("node", "component")))

    rest = _unlinked(_placed(members, measured, groups))
    more = materialize(spark, _similarity(rest, items), "pairs").where(F.col("similarity") >= SIMILARITY).select("a", "b")
    if not more.isEmpty():
        groups = components(more.union(groups.select("node", "component")))

    named = texts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = named.select("doc_id", "component")
    ids = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return named.join(ids, "component", "left").select(
        "doc_id", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id")
    )


def _placed(members: DataFrame, measured: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of each bucket with their similarity to its first node, their group, and the first node's group."""
    known = (
        members.join(measured.select(F.col("a").alias("node"), F.col("b").alias("first"), "similarity"), ["node", "first"])
        .join(groups, "node", "left")
        .select("bucket", "first", "node", "similarity", F.coalesce("component", "node").alias("component"))
    )
    home = groups.select(F.col("node").alias("first"), F.col("component").alias("home"))
    return known.join(home, "first", "left").withColumn("home", F.coalesce("home", "first"))


def _second_comparison(known: DataFrame) -> DataFrame:
    """In buckets that hold several groups, pairs of each member with one drawn by hash.

    The draw differs from bucket to bucket, so a member of a large class whose texts are only just similar
    meets a score of others here and is almost surely linked to one.
    """
    drawn = known.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("node", "bucket"), "node", "component")).alias("other"), F.max(F.expr("component <> home")).alias("torn")
    ).where("torn")
    apart = known.join(drawn, "bucket").where("component <> other.component")
    return apart.select(F.greatest("node", "other.node").alias("a"), F.least("node", "other.node").alias("b")).distinct()


def _unlinked(known: DataFrame) -> DataFrame:
    """Pairs that share a bucket, are in different groups, and may still be similar."""
    stray = known.where("component <> home")
    x, y = stray.alias("x"), known.alias("y")
    possible = F.abs(F.col("x.similarity") - F.col("y.similarity")) <= 1 - SIMILARITY + 1e-9
    apart = (F.col("x.component") != F.col("y.component")) & ((F.col("x.node") < F.col("y.node")) | (F.col("y.component") == F.col("y.home")))
    return x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & apart & possible).select(
        F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")
    ).distinct()


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
