"""Model scores against counts in dictionaries, and on documents that the model has not seen."""

import math
import re
import zlib
from collections import Counter

import pytest

from payledger.llm import backoff_model
from payledger.llm.backoff_model import GROWTH, NOVELTY

TEXTS = [
    "the cat sat on the mat", "The cat ate the rat", "a rat sat", None, "", " \n ", "the the the the", "zebra é the cat",
    "the cat sat on the mat", "one\ntwo three the cat sat", "rat " * 300,
]


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def held_out(doc_id):
    return zlib.crc32(str("" if doc_id is None else doc_id).encode()) % 10 == 0


def plain_scores(rows, order):
    counts = Counter()
    for doc_id, text in rows:
        if not held_out(doc_id):
            said = tokens(text)
            counts.update(tuple(said[i : i + n]) for n in range(1, order + 1) for i in range(len(said) - n + 1))
    single = {g: c for g, c in counts.items() if len(g) == 1}
    total = sum(single.values())

    def likely(context, word):
        if not context:
            return (counts[word,] + 0.1) / (total + 0.1 * (len(single) + 1))
        new = NOVELTY * max(counts[context], 1) ** GROWTH
        return (counts[(*context, word)] + new * likely(context[1:], word)) / (counts[context] + new)

    def score(text, longest):
        said = tokens(text)
        return sum(math.log10(likely(tuple(said[max(0, i - longest) : i]), w)) for i, w in enumerate(said))

    return total, counts, likely, score


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_counted_ngrams(spark, monkeypatch, order):
    monkeypatch.setattr(backoff_model, "BLOCK_TOKENS", 100)
    monkeypatch.setattr(backoff_model, "GROUP_NGRAMS", 70)
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(60)] + [(None, "no id")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, block string").repartition(3)
    got = backoff_model.score(docs, order).collect()
    total, counts, _, score = plain_scores(rows, order)
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        said = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out(r.doc_id), len(said), total)
        assert r.n_known == sum(counts[w,] > 0 for w in said)
        assert r.base_score == pytest.approx(score(texts[r.doc_id], 0), abs=1e-6)
        assert r.score == pytest.approx(score(texts[r.doc_id], order - 1), abs=1e-6)


def test_probabilities_after_a_context_sum_to_one():
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    _, counts, likely, _ = plain_scores(rows, 2)
    known = [g[0] for g in counts if len(g) == 1]
    for context in ((), ("the",), ("rat",)):
        assert sum(likely(context, w) for w in [*known, "never seen"]) == pytest.approx(1)


def test_unseen_documents_gain_from_context(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    row = backoff_model.score(documents).where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    assert row[0] > 0.9 * row[1]


def test_no_documents_and_only_held_out_ones(spark):
    docs = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    assert backoff_model.score(docs.limit(0)).count() == 0
    row = backoff_model.score(docs).first()
    assert row.held_out and (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)
