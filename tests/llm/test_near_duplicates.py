"""Signatures against the true weighted similarity, and classes against all pairs."""

import random
import re
from collections import Counter

import numpy as np

from payledger.llm import near_duplicates
from payledger.llm.bag_minhash import signatures
from payledger.llm.components import components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text):
    w = WORD.findall((text or "").lower())
    return Counter([tuple(w)] if 0 < len(w) < 5 else [tuple(w[i : i + 5]) for i in range(len(w) - 4)])


def brute_classes(texts):
    """Classes from all pairs, as the smallest document number."""
    bags, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in enumerate(bags):
        for j, y in enumerate(bags[:i]):
            common = (x & y).total()
            if common and common >= 0.8 * (x.total() + y.total() - common):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(len(texts))]


def test_registers_agree_as_often_as_the_similarity():
    rng = np.random.default_rng(2)
    items = rng.integers(1, 1 << 62, 60).astype(np.uint64)
    x, y = rng.integers(1, 40, 60), rng.integers(1, 40, 60)
    y[:30] = x[:30]
    both = signatures(np.tile(items, 2), np.concatenate([x, y]), np.repeat([0, 1], 60), 3, 20_000)
    true = np.minimum(x, y).sum() / np.maximum(x, y).sum()
    assert abs((both[0] == both[1]).mean() - true) < 0.015
    assert not both[2].any()


def test_signature_does_not_depend_on_neighbours():
    items, weight = np.arange(1, 9, dtype=np.uint64), np.full(8, 3)
    alone = signatures(items, weight, np.zeros(8, int), 1, 64)
    more = signatures(np.tile(items, 2), np.tile(weight, 2), np.repeat([0, 1], 8), 2, 64)
    assert (alone[0] == more[1]).all()


def edited(rng, tokens, edits):
    tokens = list(tokens)
    for _ in range(edits):
        tokens[rng.randrange(len(tokens))] = f"new{rng.random()}"
    return " ".join(tokens)


def test_classes_match_all_pairs(spark):
    rng = random.Random(4)
    texts = [None, "", "...", "one", "One!", "two words", "a a a a a a a a a", "a a a a a a a a a a", "zz " * 3000]
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([60, 150, 400]))]
        texts += [edited(rng, base, rng.choice([0, 1, 2, 4, 8])) for _ in range(12)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bands string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == brute_classes(texts)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "A, b c d e f"), (None, "x y"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(near_duplicates.near_duplicates(docs).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 1), (1, 1), (7, 7), (None, 1), (None, None)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
