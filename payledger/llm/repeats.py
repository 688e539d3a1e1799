"""Removal of long byte strings that occur more than once in a corpus, found with suffix arrays.

Suffix-sorting a whole corpus is not needed. Every window of ``LENGTH`` bytes has an anchor: the 32-byte
piece in it with the lowest hash. Equal windows have equal anchors at equal places. Neighbouring windows with
one anchor make up a section, and only sections whose anchor occurs again can hold a repeat:

* If all sections with an anchor are the same bytes, all of their windows repeat.
* Else the distinct ones go to shards by anchor. Each shard is sorted by its suffixes, and a window
  repeats if it has ``LENGTH`` bytes in common with a neighbour.
* An anchor with too many distinct sections for one shard has its windows counted by hash instead,
  which Spark can spread over any number of tasks. Windows that differ near their anchor are left out first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm import words
from payledger.llm.suffix_array import permuted_prefixes, suffix_array
from payledger.sources.store import materialize

LENGTH = 400
ANCHOR = 32
SHARD_BYTES = 1 << 20
#: Distinct sections of one anchor that go into one shard at most.
SHARD_SECTIONS = 1500
#: Neighbouring offsets of a crowded anchor that are looked at together.
STEP = 41
RUNS = "array<struct<first:int,last:int>>"


def _anchors(key: np.ndarray, reach: int) -> np.ndarray:
    """The place of the lowest of each ``reach`` neighbouring keys, the first one among equals."""
    n = len(key)
    bits = np.uint64(max(1, n.bit_length()))
    value = np.full(-(-n // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
    value[:n] = (key >> bits << bits) | np.arange(n, dtype=np.uint64)
    rows = value.reshape(-1, reach)
    ahead = np.minimum.accumulate(rows, 1).reshape(-1)
    back = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].reshape(-1)
    return (np.minimum(back[: n - reach + 1], ahead[reach - 1 : n]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _sections(batch: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """Runs of windows with one anchor: their first and last start, the anchor's key and the bytes' 128-bit key."""
    names = ["doc_id", "body", "first", "last", "anchor", "k1", "k2"]
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return pa.RecordBatch.from_arrays([*(c.slice(0, 0) for c in batch.columns[:2]), *[pa.array(none.astype(np.int32))] * 2, *[pa.array(none)] * 3], names)
    one, two = words.prefix_hash(data), words.prefix_hash(data, 1)
    piece = one(np.arange(len(data) - ANCHOR + 1), ANCHOR)
    anchor = _anchors(piece, LENGTH - ANCHOR + 1)
    sizes = np.diff(bounds)
    inside = np.repeat(bounds[1:], sizes)[: len(anchor)] - np.arange(len(anchor)) >= LENGTH
    opens = inside & np.append(True, ~inside[:-1] | (anchor[1:] != anchor[:-1]))
    closes = inside & np.append(~inside[1:] | (anchor[1:] != anchor[:-1]), True)
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    text = np.searchsorted(bounds, first, "right") - 1
    size = last - first + LENGTH
    keys = (piece[anchor[first]], one(first, size), two(first, size))
    rows = pa.array(text)
    places = [pa.array((x - bounds[text]).astype(np.int32)) for x in (first, last)]
    return pa.RecordBatch.from_arrays([*(c.take(rows) for c in batch.columns[:2]), *places, *(pa.array(k.view(np.int64)) for k in keys)], names)


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"first": int(a), "last": int(b) - 1} for a, b in edges.reshape(-1, 2)]


def _sort_shard(sections: list[bytes]) -> list[list[dict[str, int]]]:
    """Per section, the runs of windows that occur again in the shard."""
    text = np.frombuffer(b"".join(s + b"\0" for s in sections), np.uint8).astype(np.int64) + 2
    ends = np.cumsum([len(s) + 1 for s in sections])
    text[ends - 1] = 1
    text = np.append(text, 0)
    order = suffix_array(text)
    again = permuted_prefixes(text, order, LENGTH, LENGTH) >= LENGTH
    before = np.flatnonzero(again[order[1:]])
    again[order[before]] = True
    return [_runs(again[end - len(s) - 1 : end - LENGTH]) for end, s in zip(ends, sections, strict=True)]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collect whole anchors to shards; rows come ordered by anchor."""
    keys, sections, size, anchor = [], [], 0, None

    def result() -> pa.RecordBatch:
        k1, k2 = (pa.array([k[i] for k in keys], pa.int64()) for i in range(2))
        runs = pa.array(_sort_shard(sections), pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))
        return pa.RecordBatch.from_arrays([k1, k2, runs], ["k1", "k2", "runs"])

    for batch in batches:
        for a, k1, k2, section in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if a != anchor and size >= SHARD_BYTES:
                yield result()
                keys, sections, size = [], [], 0
            if a != anchor or not keys or keys[-1] != (k1, k2):  # rows equal in id and text bring a section twice
                keys.append((k1, k2))
                sections.append(section)
                size += len(section)
            anchor = a
    if keys:
        yield result()


def _parts(section: bytes, anchor: int) -> tuple[Callable, np.ndarray, np.ndarray]:
    """A section's hash function, the anchor's offset in each of its windows, and the part each offset is in."""
    data = np.frombuffer(section, np.uint8)
    hashed = words.prefix_hash(data)
    pieces = hashed(np.arange(len(data) - ANCHOR + 1), ANCHOR).view(np.int64)
    offset = np.flatnonzero(pieces == anchor)[0] - np.arange(len(data) - LENGTH + 1)
    return hashed, offset, offset // STEP


def _cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part of a section, the key of the bytes that all windows of the part have in common."""
    for batch in batches:
        rows = [np.zeros((4, 0), np.int64)]
        for anchor, k1, k2, section in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            hashed, offset, parts = _parts(section, anchor)
            part = np.unique(parts)
            core = hashed(offset[0] - part * STEP, LENGTH - STEP + 1).view(np.int64)
            rows.append(np.stack([np.full(len(part), k1), np.full(len(part), k2), part, core]))
        yield pa.RecordBatch.from_arrays([*map(pa.array, np.concatenate(rows, 1))], ["k1", "k2", "part", "core"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of the windows in the wanted parts of each section."""
    for batch in batches:
        rows = [np.zeros((5, 0), np.int64)]
        for anchor, k1, k2, section, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            hashed, _, parts = _parts(section, anchor)
            at = np.flatnonzero(np.isin(parts, wanted))
            other = words.prefix_hash(np.frombuffer(section, np.uint8), 1)
            keys = (h(at, LENGTH).view(np.int64) for h in (hashed, other))
            rows.append(np.stack([np.full(len(at), k1), np.full(len(at), k2), at, *keys]))
        yield pa.RecordBatch.from_arrays([*map(pa.array, np.concatenate(rows, 1))], ["k1", "k2", "at", "w1", "w2"])


def _crowded_repeats(sections: DataFrame) -> DataFrame:
    """``k1``, ``k2`` and ``runs`` for sections of anchors that have too many of them for one shard.

    Equal windows have their anchor at the same offset. Offsets are cut into parts of ``STEP``; the windows of
    a part share all but ``STEP`` - 1 bytes, so only parts whose shared bytes are found in two sections can
    hold a repeat, and only their windows are counted. A section has no window twice, as both would have their
    anchor at one place.
    """
    section = F.struct("k1", "k2")
    several = [F.min(section).alias("a"), F.max(section).alias("b")]
    cores = sections.mapInArrow(_cores, "k1 bigint, k2 bigint, part bigint, core bigint")
    shared = cores.groupBy("core").agg(*several).where("a <> b").select("core")
    parts = cores.join(shared, "core").groupBy("k1", "k2").agg(F.collect_set("part").alias("parts"))
    wanted = sections.join(parts, ["k1", "k2"]).select("anchor", "k1", "k2", "section", "parts")
    windows = wanted.mapInArrow(_windows, "k1 bigint, k2 bigint, at bigint, w1 bigint, w2 bigint")
    again = windows.groupBy("w1", "w2").agg(*several).where("a <> b").select("w1", "w2")
    place = F.col("at").cast("int")
    single = F.array_sort(F.collect_set(F.struct(place.alias("first"), place.alias("last"))))
    return windows.join(again, ["w1", "w2"]).groupBy("k1", "k2").agg(single.alias("runs"))


def _partly_repeated(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """``k1``, ``k2`` and ``runs`` of repeated windows for distinct sections that share an anchor with others."""
    spark = documents.sparkSession
    contents = mixed.groupBy("anchor", "k1", "k2").agg(F.min(F.struct("doc_id", "body", "first", "last")).alias("at"))
    contents = materialize(spark, contents, "sections")
    crowds = contents.groupBy("anchor").count().where(F.col("count") > SHARD_SECTIONS).select("anchor", F.lit(True).alias("crowded"))
    wanted = contents.join(crowds, "anchor", "left").select(
        F.col("at.doc_id").alias("_id"), F.col("at.body").alias("_body"),
        F.struct("anchor", "k1", "k2", F.col("at.first").alias("first"), F.col("at.last").alias("last"), F.coalesce("crowded", F.lit(False)).alias("crowded")).alias("s"),
    )
    wanted = wanted.groupBy("_id", "_body").agg(F.collect_list("s").alias("s"))
    cut = documents.join(wanted, documents.doc_id.eqNullSafe(wanted["_id"]) & (documents.body == wanted["_body"]))
    cut = cut.select(F.encode("text", "utf-8").alias("text"), F.explode("s").alias("s")).select(
        "s.*", F.substring("text", F.col("s.first") + 1, F.col("s.last") - F.col("s.first") + LENGTH).alias("section")
    )
    cut = materialize(spark, cut.select("crowded", "anchor", "k1", "k2", "section"), "section-bytes")
    plain = cut.where("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor", "k1", "k2")
    plain = plain.mapInArrow(_shards, f"k1 bigint, k2 bigint, runs {RUNS}")
    return plain.union(_crowded_repeats(cut.where("crowded").drop("crowded")))


def find_repeats(documents: DataFrame) -> DataFrame:
    """Add ``repeats``: the byte ranges of each text's UTF-8 form covered by a string that starts elsewhere too.

    Ranges are in order and apart, with exclusive ends. A null text has none. An input column named
    ``repeats`` is replaced; all others are kept.
    """
    spark = documents.sparkSession
    words.send_code(spark)
    carried = documents.drop("repeats")
    texts = carried.select("doc_id", F.xxhash64("text").alias("body"), "text")
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, body bigint, first int, last int, anchor bigint, k1 bigint, k2 bigint"
    sections = materialize(spark, words.map_texts(texts, "text", _sections, schema), "windows")
    stats = sections.groupBy("anchor").agg(
        F.count("*").alias("n"), *(f(k).alias(f"{f.__name__}_{k}") for k in ("k1", "k2") for f in (F.min, F.max))
    ).where("n > 1").select("anchor", (F.expr("min_k1 = max_k1 and min_k2 = max_k2")).alias("same"))
    stats = materialize(spark, stats, "shared-anchors")  # a plain table, so that Spark can split a frequent anchor
    shared = materialize(spark, sections.join(stats, "anchor"), "shared-windows")

    copies = shared.where("not same").groupBy("k1", "k2").agg(F.count("*").alias("copies"))
    partly = _partly_repeated(texts, shared.where("not same"))
    known = copies.join(partly, ["k1", "k2"], "left")
    whole = F.array(F.struct(F.lit(0).alias("first"), (F.col("last") - F.col("first")).alias("last")))
    runs = shared.where("same").select("doc_id", "body", "first", whole.alias("runs")).union(
        shared.where("not same").join(known, ["k1", "k2"]).select("doc_id", "body", "first", F.when(F.col("copies") > 1, whole).otherwise(F.col("runs")))
    )
    spans = runs.where("size(runs) > 0").select(
        F.col("doc_id").alias("_id"), F.col("body").alias("_body"),
        F.transform("runs", lambda r: F.struct((F.col("first") + r["first"]).alias("first"), (F.col("first") + r["last"] + LENGTH).alias("end"))).alias("spans"),
    ).groupBy("_id", "_body").agg(F.flatten(F.collect_list("spans")).alias("_spans"))
    spans = spans.mapInArrow(_merge, ", ".join(f"{c} {t}" for c, t in spans.dtypes))
    # The document travels as one column, so that its own column names can't clash with those used here.
    row = F.col("row")
    same = row["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(row["text"]) == F.col("_body"))
    none = F.array().cast(dict(spans.dtypes)["_spans"])
    return carried.select(F.struct("*").alias("row")).join(spans, same, "left").select(
        *(row[c].alias(c) for c in carried.columns), F.coalesce("_spans", none).alias("repeats")
    )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Order the ranges of each text and join those that touch or overlap."""
    for batch in batches:
        merged = []
        for spans in batch.column(2).to_pylist():
            out: list[dict[str, int]] = []
            for span in sorted(spans, key=lambda s: s["first"]):
                if out and span["first"] <= out[-1]["end"]:
                    out[-1]["end"] = max(out[-1]["end"], span["end"])
                else:
                    out.append(span)
            merged.append(out)
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(merged, batch.column(2).type)], batch.schema.names)


def cut_repeats(found: DataFrame) -> DataFrame:
    """Add ``kept``, the bytes of each text outside ``repeats``."""
    names = found.columns
    schema = ", ".join([*(f"`{c}` {t}" for c, t in found.dtypes), "kept binary"])

    def cut(batch: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        kept = []
        spans = batch.column(names.index("repeats")).to_pylist()
        for a, b, gone in zip(bounds, bounds[1:], spans, strict=False):
            edges = [a, *(a + x for s in gone for x in (s["first"], s["end"])), b]
            kept.append(b"".join(data[x:y].tobytes() for x, y in zip(edges[::2], edges[1::2], strict=True)))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(kept, pa.binary())], [*names, "kept"])

    return words.map_texts(found, "text", cut, schema)


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once repeated strings are gone, as a digest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("repeats", F.lit(0).cast("bigint"), lambda total, r: total + r["end"] - r["first"])
    return cut_repeats(find_repeats(documents)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
