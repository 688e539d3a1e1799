"""Quality statistics against a plain count, and the trees against held-out labels."""

import re
from collections import Counter

import numpy as np
import pytest

from payledger.llm import boosting, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    """The same counts, word by word."""
    text = text or ""
    found = WORD.findall(text)
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines, seen, dup = text.split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    return (
        len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated),
    )


TEXTS = [
    None, "", " \n\t ", "one", "a b c d e a b c d e", "x\nx\n\nx \nx", "é# è ü z <b>", "same " * 40,
    "long " + " ".join(str(i % 700) for i in range(60_000)), "end\n", "\n\nend", "a b c d\ne f",
]


def test_statistics_match_a_plain_count(spark):
    rows = [(i, t, "src", 7) for i, t in enumerate(TEXTS)] + [(None, "no id here", None, None), (3, "one", "src", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality int")
    model = boosting.fit(np.zeros((0, len(quality.FEATURES))), np.zeros(0), np.zeros(len(quality.FEATURES)))
    got = quality.score(docs, model).collect()
    assert len(got) == len(rows)
    for row in got:
        n, *rest = plain(row.text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (n, *rest)
        assert row.base_failed == (n < 10 or 100 * rest[-1] > 20 * n)
        assert not (row.kept and row.base_failed)


def test_trees_respect_the_constraint_and_learn():
    rng = np.random.default_rng(1)
    x = rng.random((2000, 2))
    y = ((x[:, 0] < 0.5) ^ (rng.random(2000) < 0.1)).astype(float)
    model = boosting.fit(x, y, np.array([-1, 0]))
    assert ((model.probability(x) > 0.5) == (x[:, 0] < 0.5)).mean() > 0.95
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.3)], 1)
    assert (np.diff(model.probability(line)) <= 1e-12).all()


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = quality.train(docs, labels.where("doc_id % 4 <> 0"))
    held = quality.score(docs.join(labels.where("doc_id % 4 = 0").select("doc_id", "quality").withColumnRenamed("quality", "label"), "doc_id"), model)
    seen = held.where("not base_failed").selectExpr("label", "int(kept) as kept").toPandas()
    assert (seen.label == seen.kept).mean() > 0.97
    good = seen[seen.label == 1]
    assert good.kept.mean() > 0.99


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score(docs, quality.train(docs, labels)).count() == 0


@pytest.mark.parametrize("values", [np.zeros(5), np.ones(5)])
def test_one_class_only(values):
    model = boosting.fit(np.ones((5, 2)), values, np.zeros(2))
    assert len(model.roots) == 0
