"""Benchmark passages in training documents, found with one full-text index per shard of documents.

A passage counts when 13 of its words stand consecutively in a document. Words that no benchmark item
uses can't be part of one, so a shard's index covers only the stretches of benchmark words that are
long enough for the shortest phrase; this drops no occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm import words
from payledger.llm.fm_index import FmIndex

WINDOW = 13
#: Benchmark text that is searched for at once. Larger benchmarks are cut into blocks of about this size.
BLOCK_CHARS = 4_000_000
SPAN = "array<struct<first:int,end:int>>"


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases over numbered words (from 1), aligned right, and the items that hold each."""

    vocabulary: np.ndarray
    phrases: np.ndarray
    lengths: np.ndarray
    item_first: np.ndarray
    items: np.ndarray


def _phrases(ids: list, texts: pa.Array, window: int) -> Phrases:
    data, bounds = words.text_bytes(texts)
    found = words.Runs(data, bounds, words.WORD, fold_case=True)
    vocabulary, number = np.unique(found.key, return_inverse=True)
    rows: dict[tuple, set] = {}
    for item, a, b in zip(ids, found.first, found.first[1:], strict=False):
        for at in range(a, max(b - window, a) + 1) if b > a else ():
            rows.setdefault(tuple(number[at : min(at + window, b)] + 1), set()).add(item)
    matrix = np.zeros((len(rows), window), np.int64)
    for row, phrase in zip(matrix, rows, strict=True):
        row[window - len(phrase) :] = phrase
    sizes = np.array([len(x) for x in rows.values()], np.int64)
    items = np.array([i for x in rows.values() for i in sorted(x)], dtype=object)
    return Phrases(vocabulary, matrix, (matrix > 0).sum(1), np.concatenate([[0], np.cumsum(sizes)]), items)


def _occurrences(found: words.Runs, wanted: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrase numbers and first words (numbered within the shard) of all occurrences."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(wanted.phrases) or not len(found):
        return none
    at = np.minimum(np.searchsorted(wanted.vocabulary, found.key), len(wanted.vocabulary) - 1)
    symbol = np.where(wanted.vocabulary[at] == found.key, at + 1, 0)
    inside = symbol > 0
    opens = inside & ~np.concatenate([[False], inside[:-1] & (found.text[1:] == found.text[:-1])])
    run = np.cumsum(opens) - 1
    long_enough = np.bincount(run[inside], minlength=run[-1] + 1) >= wanted.lengths.min()
    kept = np.flatnonzero(inside & long_enough[run]) if len(long_enough) else none[0]
    if not len(kept):
        return none
    # One separator stands before each stretch.
    place = np.arange(len(kept)) + np.cumsum(opens[kept])
    text, origin = np.zeros(place[-1] + 1, np.int64), np.zeros(place[-1] + 1, np.int64)
    text[place], origin[place] = symbol[kept], kept
    phrase, start = FmIndex(text).find(wanted.phrases, wanted.lengths)
    return phrase, origin[start]


def _lists(values: list[np.ndarray | pa.Array], text: np.ndarray, n: int) -> pa.Array:
    first = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
    arrays = [pa.array(v) for v in values]
    inner = pa.StructArray.from_arrays(arrays, ["first", "end"]) if len(arrays) == 2 else arrays[0]
    return pa.ListArray.from_arrays(pa.array(first), inner)


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``passages`` and ``item_ids`` to every document.

    ``passages`` has the merged word ranges (numbered from 0, end exclusive) covered by a benchmark
    phrase: ``window`` consecutive words of an item, or the whole of a shorter item. ``item_ids`` has
    the sorted, distinct items, as text. Items without an id or without words are ignored; so is the
    null text of a document. Input columns named like an added one are replaced.
    """
    usable = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    size = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    out = documents.withColumns({
        "n_words": F.lit(0).cast("bigint"),
        "passages": F.array().cast(SPAN),
        "item_ids": F.array().cast("array<string>"),
    })
    for block in range(blocks):
        part = usable.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        phrases = _phrases(part["item_id"].to_pylist(), part["text"].combine_chunks(), window)
        out = _search(out, documents.sparkSession.sparkContext.broadcast(phrases))
    return out


def _search(documents: DataFrame, phrases) -> DataFrame:
    """Merge the passages of one block of phrases into those found before."""
    names = documents.columns
    kept = [c for c in names if c not in ("n_words", "passages", "item_ids")]

    def search(batch: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        found, n = words.Runs(data, bounds, words.WORD, fold_case=True), len(bounds) - 1
        wanted = phrases.value
        phrase, start = _occurrences(found, wanted)
        cover = np.zeros(len(found) + 1, np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + wanted.lengths[phrase], -1)
        before = batch.column(names.index("passages"))
        of = np.repeat(np.arange(n), before.value_lengths().to_numpy(zero_copy_only=False))
        for field, sign in (("first", 1), ("end", -1)):
            np.add.at(cover, before.flatten().field(field).to_numpy() + found.first[of], sign)
        hit = np.cumsum(cover)[:-1] > 0
        same = np.concatenate([[False], hit[:-1] & (found.text[1:] == found.text[:-1])]) if len(found) else hit
        begins = np.flatnonzero(hit & ~same)
        ends = np.flatnonzero(hit & ~np.concatenate([same[1:] & hit[1:], [False]])) + 1 if len(found) else begins
        text = found.text[begins]
        spans = [(x - found.first[text]).astype(np.int32) for x in (begins, ends)]

        items = {(t, i) for t, i in zip(of_items(batch), batch.column(names.index("item_ids")).flatten().to_pylist(), strict=True)}
        pairs = np.unique(np.stack([found.text[start], phrase], 1), axis=0)
        for t, p in pairs:
            items.update((int(t), i) for i in wanted.items[wanted.item_first[p] : wanted.item_first[p + 1]])
        ordered = sorted(items)
        columns = {c: batch.column(i) for i, c in enumerate(names)} | {
            "n_words": pa.array(found.counts().astype(np.int64)),
            "passages": _lists(spans, text, n),
            "item_ids": _lists([pa.array([i for _, i in ordered], pa.string())], np.array([t for t, _ in ordered], np.int64), n),
        }
        return pa.RecordBatch.from_arrays([columns[c] for c in [*kept, "n_words", "passages", "item_ids"]], [*kept, "n_words", "passages", "item_ids"])

    def of_items(batch: pa.RecordBatch) -> list[int]:
        sizes = batch.column(names.index("item_ids")).value_lengths().to_numpy(zero_copy_only=False)
        return np.repeat(np.arange(len(batch)), sizes).tolist()

    types = dict(documents.dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in [*kept, "n_words", "passages", "item_ids"])
    return words.map_texts(documents, "text", search, schema)


def hit_words() -> F.Column:
    """Words of a document that lie in its passages."""
    return F.aggregate("passages", F.lit(0).cast("bigint"), lambda total, p: total + p["end"] - p["first"])


def is_contaminated() -> F.Column:
    """At least a twentieth of the words lie in benchmark passages."""
    return (hit_words() > 0) & (hit_words() * 20 >= F.col("n_words"))


def cut_passages(documents: DataFrame) -> DataFrame:
    """Remove the text from the first to the last word of each passage; needs the columns of ``find_passages``."""
    names = documents.columns

    def cut(batch: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        found = words.Runs(data, bounds, words.WORD)
        texts = batch.column(names.index("text")).to_pylist()
        for t, spans in enumerate(batch.column(names.index("passages")).to_pylist()):
            if spans:
                edges = [(found.start[found.first[t] + s["first"]], found.end[found.first[t] + s["end"] - 1]) for s in spans]
                pieces = zip([bounds[t], *(e for _, e in edges)], [*(s for s, _ in edges), bounds[t + 1]], strict=True)
                texts[t] = b"".join(data[a:b].tobytes() for a, b in pieces).decode()
        columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(i) for i, c in enumerate(names)]
        return pa.RecordBatch.from_arrays(columns, names)

    return words.map_texts(documents, "text", cut, ", ".join(f"`{c}` {t}" for c, t in documents.dtypes))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words inside benchmark passages, the items they come from, and the verdict."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "passages",
    )
