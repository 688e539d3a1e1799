"""Log-probabilities of texts under an n-gram model of the whole corpus, kept as a weighted backoff automaton.

Every n-gram context of the training texts is a state. Reading a word follows its arc, or, where the context
never preceded the word, the failure arc to the state that forgets the oldest word. One pass over a text
carries the state along and adds up the arcs' log-probabilities.

The counts of a large corpus fit neither one machine nor a broadcast. Documents are therefore handled in
blocks: a block sends its distinct n-grams, packed and sorted, to where each n-gram is counted, and gets the
corpus counts of just these back. They are the part of the automaton that its documents can reach. A frequent
word travels once per block, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm import words

#: Words in an n-gram, at most.
ORDER = 2
#: A context seen c times is expected to have preceded NOVELTY * c ** GROWTH different words. That is the weight of
#: its failure arc, in observations. On held-out documents these values gave the best mean log-probability.
NOVELTY, GROWTH = 2.0, 0.9
#: Added to every word's count, so that unknown words have a probability.
ADDED_COUNT = 0.1
#: Tokens in a block of documents, and distinct n-grams counted together, on average.
BLOCK_TOKENS, GROUP_NGRAMS = 1_500_000, 4_000_000
#: The token after the last word of every text.
END = np.uint64(0x6A09E667F3BCC909)
_STEP = 0xD6E8FEB86659FD93
SCORES = {
    "held_out": "boolean", "n_tokens": "bigint", "n_known": "bigint", "train_tokens": "bigint",
    "base_score": "double", "score": "double",
}


@dataclass(frozen=True)
class Corpus:
    """Tokens and distinct tokens of the training texts."""

    tokens: int
    distinct: int

    def log_word(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + ADDED_COUNT) / (self.tokens + ADDED_COUNT * (self.distinct + 1)))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in ten, by the checksum of its id; a null id counts as the empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 10 == 0


def _tokens(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lower-cased words of each text, with ``END`` last, and the n+1 boundaries of the texts."""
    keys, counts = [], []
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        data, bounds = words.text_bytes(chunk)
        for a, b in words.blocks(bounds):
            found = words.Runs(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], words.NOT_SPACE, True)
            keys.append(np.insert(found.key, found.first[1:], END))
            counts.append(found.counts() + 1)
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(keys), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def _ngrams(tokens: np.ndarray, bounds: np.ndarray, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Keys of all n-grams up to ``order``, shortest first, and the token position at which those of each length end."""
    depth = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
    key, keys, ends = tokens, [words.mix(tokens + np.uint64(_STEP))], [np.arange(len(tokens))]
    for n in range(1, order):
        longer = tokens.copy()
        longer[1:] += words.mix(key[:-1]) * np.uint64(_STEP)
        key = longer
        ends.append(np.flatnonzero(depth >= n))
        keys.append(words.mix(key[ends[-1]] + np.uint64(_STEP * (n + 1) % 2**64)))
    return np.concatenate(keys), ends


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit integers with their first bytes together, then their second ones; small numbers then compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(p, np.uint8).reshape(8, -1).T.copy().view(np.uint64)[:, 0] for p in packed]


def measure(documents: DataFrame) -> Corpus:
    """Size of the training part of ``documents``; every word counts."""
    words.send_code(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(_tokens(batch.column(0))[0])
            if sum(map(len, held)) > BLOCK_TOKENS:
                yield distinct(held)
                held = []
        yield distinct(held)

    def distinct(held: list[np.ndarray]) -> pa.RecordBatch:
        key, count = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(count)], ["word", "n"])

    found = documents.where(~is_held_out()).select("text").mapInArrow(run, "word bigint, n bigint")
    total = found.groupBy("word").agg(F.sum("n").alias("n")).agg(F.sum("n"), F.count("n")).first()
    return Corpus(total[0] or 0, total[1])


def _ask(order: int, groups: int):
    """Distinct n-grams of a block of documents with their counts there, in slices for each counting group."""

    def run(table: pa.Table) -> pa.Table:
        keys, counts = np.unique(_ngrams(*_tokens(table["text"]), order)[0], return_counts=True)
        if table["held_out"][0].as_py():
            counts = np.zeros_like(counts)
        starts = [(i << 64) // groups for i in range(groups)]
        cuts = [*np.searchsorted(keys, np.array(starts, np.uint64)).tolist(), len(keys)]
        rows = [
            (g, _pack(np.diff(keys[a:b], prepend=np.uint64(0))), _pack(counts[a:b]))
            for g, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))
            if b > a
        ]
        group, key, count = zip(*rows, strict=True)
        block = pa.array([table["block"][0].as_py()] * len(rows), pa.int64())
        return pa.table([pa.array(group, pa.int64()), block, pa.array(key), pa.array(count)], ["group", "block", "keys", "counts"])

    return run


def _answer(table: pa.Table) -> pa.Table:
    """The corpus counts of the n-grams in every slice of one counting group, in the slice's order."""
    slices = _unpack(table["counts"].to_pylist())
    keys = np.concatenate([np.cumsum(steps) for steps in _unpack(table["keys"].to_pylist())])
    counts = np.concatenate(slices)
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    totals = np.add.reduceat(counts[order], first)
    answers = np.empty_like(keys)
    answers[order] = np.repeat(totals, np.diff([*first, len(keys)]))
    packed = [_pack(part) for part in np.split(answers, np.cumsum([len(s) for s in slices])[:-1])]
    return pa.table([table["block"], table["group"], pa.array(packed)], ["block", "group", "counts"])


class Automaton:
    """The states and arcs that one block of texts can reach, laid out along its tokens.

    At context length ``d`` and token position ``i``, ``arcs[d][i]`` is the log-probability of the token's
    arc, or not a number if the state has none, and ``failures[d][i]`` that of the state's failure arc.
    """

    def __init__(self, corpus: Corpus, counts: list[np.ndarray], ends: list[np.ndarray]):
        word = corpus.log_word(counts[0])
        likely, self.words = 10**word, word
        self._arcs, self._failures = [word], [np.zeros(len(word))]
        before = counts[0]
        for count, at in zip(counts[1:], ends[1:], strict=True):
            here, context = np.zeros(len(word), np.int64), np.zeros(len(word), np.int64)
            here[at], context[1:] = count, before[:-1]
            context[np.setdiff1d(ends[0], at, assume_unique=True)] = 0
            new = NOVELTY * np.maximum(context, 1) ** GROWTH
            likely = (here + new * likely) / (context + new)
            self._arcs.append(np.where(here > 0, np.log10(likely), np.nan))
            self._failures.append(np.log10(new / (context + new)))
            before = here

    def walk(self, start: int, end: int) -> float:
        """Log-probability of the text whose tokens are at ``start`` to ``end``, read once from left to right."""
        arcs = [a[start:end].tolist() for a in self._arcs]
        failures = [f[start:end].tolist() for f in self._failures]
        total, depth, longest = 0.0, 0, len(arcs) - 1
        for i in range(end - start):
            while (arc := arcs[depth][i]) != arc:
                total += failures[depth][i]
                depth -= 1
            total += arc
            if depth < longest:
                depth += 1
        return total


def _score(corpus: Corpus, order: int, names: list[str]):
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, bounds = _tokens(table["text"])
        keys, ends = _ngrams(tokens, bounds, order)
        found = np.concatenate(_unpack(answers.sort_by("group")["counts"].to_pylist())).astype(np.int64)
        counts = found[np.unique(keys, return_inverse=True)[1]]
        counts = np.split(counts, np.cumsum([len(e) for e in ends])[:-1])
        model = Automaton(corpus, counts, ends)
        starts = bounds.tolist()
        scores = {
            "held_out": table["held_out"],
            "n_tokens": pa.array(np.diff(bounds)),
            "n_known": pa.array(np.add.reduceat((counts[0] > 0).astype(np.int64), bounds[:-1])),
            "train_tokens": pa.array(np.full(len(table), corpus.tokens)),
            "base_score": pa.array(np.add.reduceat(model.words, bounds[:-1])),
            "score": pa.array([model.walk(a, b) for a, b in zip(starts, starts[1:], strict=False)]),
        }
        return pa.table([*(table[c] for c in names), *scores.values()], [*names, *scores])

    return run


def score(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """Score every document's text with a model of all documents that are not held out.

    ``score`` is the log10 probability of the text, its end included, with contexts of up to ``order - 1``
    words; ``base_score`` that of the words alone. ``n_known`` tokens occur in the training texts, which have
    ``train_tokens`` in all. Words are told apart by 64-bit hashes. A null text counts as empty and has only
    its end; a repeated row counts each time. Columns other than ``text`` are kept; those named like an added
    one are replaced.
    """
    corpus = measure(documents)
    n_blocks = corpus.tokens // BLOCK_TOKENS + 1
    groups = order * corpus.tokens // GROUP_NGRAMS + 1
    carried = documents.drop(*SCORES, "block")
    names = [c for c in carried.columns if c != "text"]
    spread = F.xxhash64("doc_id", "text")
    blocks = carried.withColumn("held_out", is_held_out()).withColumn(
        "block",
        F.when(F.col("held_out"), -1 - F.pmod(spread, F.lit(n_blocks // 9 + 1))).otherwise(F.pmod(spread, F.lit(n_blocks))),
    )
    asked = blocks.groupBy("block").applyInArrow(_ask(order, groups), "group bigint, block bigint, keys binary, counts binary")
    answers = asked.groupBy("group").applyInArrow(_answer, "block bigint, group bigint, counts binary")
    schema = ", ".join(f"`{c}` {t}" for c, t in [*carried.select(names).dtypes, *SCORES.items()])
    both = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    return both.applyInArrow(_score(corpus, order, names), schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under the corpus model, beside its word-by-word score."""
    return score(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
