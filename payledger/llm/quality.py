"""Document quality: text statistics, two fixed rules, and boosted trees over the statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm import boosting, words

#: Characters that belong to markup and code more than to prose.
SYMBOLS = np.array([chr(b) in "#*$%&|<>" for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_SHOUT = np.array([chr(b) in "!?" for b in range(256)])
_CONTINUES = np.array([128 <= b < 192 for b in range(256)])
_NOT_NEWLINE = np.array([b != 10 for b in range(256)])

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see, and whether quality may only fall (-1) as it rises.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols_per_word": -1, "symbol_word_share": -1, "upper_share": -1,
    "shouts_per_word": -1, "digit_share": 0, "dup_line_share": -1, "repeat_share": -1, "same_next_share": -1,
    "distinct_share": 0,
}
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Labelled documents that the trees are fitted on, at most; which ones depends on the ids alone.
TRAINING_ROWS = 20_000


def _repeats(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per entry, whether its key occurs again in its text, and whether it is not the first with that key."""
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if len(keys):
        both = words.mix(keys ^ words.mix(text.astype(np.uint64)))
        order = np.argsort(both, kind="stable")
        same = both[order[1:]] == both[order[:-1]]
        later[order[1:]] = same
        again[order[1:]] = same
        again[order[:-1]] |= same
    return again, later


def statistics(data: np.ndarray, bounds: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Counts per text, and the matrix of ``FEATURES``; an empty text has zeros everywhere."""
    n = len(bounds) - 1
    found = words.Runs(data, bounds, words.NOT_SPACE)
    n_words = found.counts()

    def within(member: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(member[data], dtype=np.int64)])
        return np.diff(total[bounds])

    def per_text(flags: np.ndarray, text: np.ndarray) -> np.ndarray:
        return np.bincount(text[flags], minlength=n)

    lines = words.Runs(data, bounds, _NOT_NEWLINE)
    has_word = np.searchsorted(found.start, lines.start) < np.searchsorted(found.start, lines.end)
    n_lines = per_text(has_word, lines.text)
    dup = np.zeros(len(lines), bool)
    dup[has_word] = _repeats(lines.key[has_word], lines.text[has_word])[1]

    keys, at = found.shingles(5)
    repeated = at[_repeats(keys, found.text[at])[0]]
    cover = np.zeros(len(found) + 6, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + 5, -1)
    covered = np.cumsum(cover)[: len(found)] > 0

    starts_with_symbol = np.zeros(len(found), bool)
    alone = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
    starts_with_symbol[:] = alone[found.end] > alone[found.start]
    same_next = np.zeros(len(found), bool)
    same_next[1:] = (found.key[1:] == found.key[:-1]) & (found.text[1:] == found.text[:-1])
    later = _repeats(found.key, found.text)[1]

    counts = {
        "n_words": n_words,
        "word_chars": within(words.NOT_SPACE & ~_CONTINUES),
        "n_symbols": within(SYMBOLS),
        "n_dup_lines": per_text(dup, lines.text),
        "n_repeat_words": per_text(covered, found.text),
    }
    some, letters = np.maximum(n_words, 1), np.maximum(within(_LETTER & ~_CONTINUES), 1)
    features = np.stack([
        np.log1p(n_words),
        counts["word_chars"] / some,
        counts["n_symbols"] / some,
        per_text(starts_with_symbol, found.text) / some,
        within(_UPPER) / letters,
        within(_SHOUT) / some,
        within(_DIGIT) / np.maximum(counts["word_chars"], 1),
        counts["n_dup_lines"] / np.maximum(n_lines, 1),
        counts["n_repeat_words"] / some,
        per_text(same_next, found.text) / some,
        1 - per_text(later, found.text) / some,
    ], 1)
    return counts, features


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> boosting.Forest:
    """Fit the trees on at most ``rows`` labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 bad; null is no label). Only the ids of the sample are
    broadcast, and only its statistics come to the driver.
    """
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.min("quality").alias("_quality"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(rows)
    )
    texts = documents.select(F.col("doc_id").alias("_id"), "text").join(F.broadcast(chosen), "_id")

    def measure(batch: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        values = pa.FixedSizeListArray.from_arrays(pa.array(statistics(data, bounds)[1].ravel()), len(FEATURES))
        wide = values.cast(pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_quality"), wide], ["id", "good", "x"])

    schema = f"id {dict(texts.dtypes)['_id']}, good {dict(texts.dtypes)['_quality']}, x array<double>"
    sample = words.map_texts(texts, "text", measure, schema).toPandas().sort_values("id", kind="stable")
    x = np.array(sample["x"].tolist(), float).reshape(-1, len(FEATURES))
    return boosting.fit(x, sample["good"].to_numpy(float), np.array(list(FEATURES.values())))


def score(documents: DataFrame, model: boosting.Forest, least: float = 0.5) -> DataFrame:
    """Add the statistics, ``base_failed``, ``quality`` (0 to 1) and ``kept`` to every document.

    A document fails the fixed rules with under ``MIN_WORDS`` words, or with more than
    ``MAX_REPEAT_PERCENT`` percent of its words in five-word windows that it repeats. The others are
    kept when the trees give them a quality of ``least`` or more. A null text counts as empty and
    fails. Input columns keep their values, except that those named like an added column are replaced.
    """
    added = {f"{c}": "bigint" for c in STATISTICS} | {"base_failed": "boolean", "quality": "double", "kept": "boolean"}
    carried = documents.drop(*added)
    names = carried.columns

    def judge(batch: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        counts, features = statistics(data, bounds)
        n = counts["n_words"]
        failed = (n < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n)
        quality = model.probability(features)
        values = [*(counts[c].astype(np.int64) for c in STATISTICS), failed, quality, ~failed & (quality >= least)]
        return pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, values)], [*names, *added])

    schema = ", ".join(f"`{c}` {t}" for c, t in [*carried.dtypes, *added.items()])
    return words.map_texts(carried, "text", judge, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics, rule results and the verdict for every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(documents, model).select("doc_id", *STATISTICS, "base_failed", "kept", "quality")
