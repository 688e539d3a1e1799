"""Suffix arrays against plain sorting, and repeats against counting every window."""

import random
from collections import Counter

import numpy as np
import pytest

from payledger.llm import repeats
from payledger.llm.suffix_array import permuted_prefixes, suffix_array


def test_suffix_array():
    rng = np.random.default_rng(0)
    for n, kinds in ((0, 1), (1, 2), (5, 2), (30, 3), (300, 2), (2000, 4)):
        text = np.append(rng.integers(1, kinds + 1, n), 0)
        text[n // 2 : n // 2 + n // 4] = text[: n // 4]
        order = suffix_array(text).tolist()
        assert order == sorted(range(n + 1), key=lambda i: text[i:].tolist())
        common = permuted_prefixes(text, np.array(order), 2, 50)
        for a, b in zip(order, order[1:], strict=False):
            x, y = text[a:][:50], text[b:][:50]
            same = int(np.cumprod(x[: min(len(x), len(y))] == y[: min(len(x), len(y))]).sum())
            assert common[b] == (same if same >= 2 else 0)


def plain(texts):
    """Per text: merged removed ranges, from a count of all 400-byte strings."""
    raw = [(t or "").encode() for t in texts]
    count = Counter(b[i : i + 400] for b in raw for i in range(len(b) - 399))
    out = []
    for b in raw:
        spans = []
        for i in range(len(b) - 399):
            if count[b[i : i + 400]] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + 400
                else:
                    spans.append([i, i + 400])
        out.append(spans)
    return out


@pytest.mark.parametrize("crowd", [1500, 1])
def test_matches_a_count_of_all_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "SHARD_SECTIONS", crowd)
    rng = random.Random(crowd)

    def prose(n):
        return "".join(rng.choice("abcdeé \n") for _ in range(n))

    passages = [prose(n) for n in (390, 400, 401, 700, 1500)]
    texts = [None, "", "short", "z" * 900, "z" * 399, "ab" * 500, "é" * 350]
    for _ in range(60):
        texts.append("".join(rng.choice([prose(rng.randint(0, 600)), rng.choice(passages), rng.choice(passages)[: rng.randint(300, 900)]]) for _ in range(rng.randint(1, 5))))
    near = prose(3000)
    for _ in range(8):
        at = rng.randrange(3000)
        texts.append(near[:at] + "#" + near[at + 1 :])
    texts += [texts[20], texts[21]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, body string").repartition(7)
    found = repeats.cut_repeats(repeats.find_repeats(docs)).collect()
    want = plain(texts)
    assert len(found) == len(texts)
    for r in found:
        assert [[s["first"], s["end"]] for s in r.repeats] == want[r.doc_id], r.doc_id
        raw, gone = (r.text or "").encode(), {i for a, b in want[r.doc_id] for i in range(a, b)}
        assert bytes(r.kept) == bytes(c for i, c in enumerate(raw) if i not in gone)


def test_repeated_rows_and_missing_ids(spark):
    long = "".join(chr(97 + i * i % 23) for i in range(450)) + "".join(str(i) for i in range(200))
    rows = [(1, long), (1, long), (None, "q" + long[:500]), (None, "other"), (2, None)]
    got = repeats.find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sizes = sorted(sum(s["end"] - s["first"] for s in r.repeats) for r in got)
    assert sizes == [0, 0, 500, len(long), len(long)]
    assert repeats.find_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_columns_named_like_inner_ones_are_kept(spark):
    text = "".join(str(i) for i in range(300))
    docs = spark.createDataFrame([(1, text, 5, "x"), (2, text, None, "y")], "doc_id long, text string, _id int, row string")
    got = sorted(repeats.find_repeats(docs).collect())
    assert [(r.doc_id, r._id, r.row, len(r.repeats)) for r in got] == [(1, 5, "x", 1), (2, None, "y", 1)]
