"""Line removal against a comparison of all pairs of lines."""

import random
import re

from payledger.llm.line_dedup import _distinct_lines, _similar_lines, dedup_lines


def plain(documents):
    """doc_id -> text after removing every line that matches any earlier line."""
    lines = [(d, i, line, set(re.findall(r"[^ \t\r\f\v]+", line.lower()))) for d, t in sorted(documents) for i, line in enumerate(t.split("\n"))]
    out = {d: [] for d, _ in documents}
    for n, (d, _, line, words) in enumerate(lines):
        if not words or not any(len(words & w) * 5 >= len(words | w) * 4 for *_, w in lines[:n] if w):
            out[d].append(line)
    return {d: "\n".join(x) for d, x in out.items()}


def test_matches_all_pairs(spark):
    rng = random.Random(8)
    bases = [[f"w{rng.randrange(60)}" for _ in range(rng.choice([1, 2, 4, 5, 9, 20, 45]))] for _ in range(30)]
    documents = []
    for d in range(40):
        lines = [""] if d % 7 == 0 else []
        for _ in range(rng.randint(1, 8)):
            line = list(rng.choice(bases))
            for _ in range(rng.choice([0, 0, 1, 1, 2, 5])):
                line[rng.randrange(len(line))] = f"w{rng.randrange(90)}"
            lines.append(" ".join(line).upper() if rng.random() < 0.1 else "  ".join(line))
        documents.append((d, "\n".join(lines)))
    documents.append((50, "long " + " ".join(f"x{i}" for i in range(5000)) + "\nend of it"))
    docs = spark.createDataFrame([(d, t, 9, "s") for d, t in documents], "doc_id long, text string, n_lines int, line string")
    rows = dedup_lines(docs).collect()
    assert {r.doc_id: r.text for r in rows} == plain(documents)
    assert all(r.n_lines == t.count("\n") + 1 and r.line == "s" for r in rows for d, t in documents if d == r.doc_id)
    assert sum(r.n_removed for r in rows) > 50


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None), (2, ""), (3, "a b\n\na b"), (3, "a b\n\na b"), (None, "a b\nc d"), (None, "e f"), (9, "c d")]
    got = sorted(map(str, (tuple(r) for r in dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text", "n_removed").collect())))
    want = [(1, None, 0), (2, "", 0), (3, "", 2), (3, "", 2), (None, "a b\nc d", 0), (None, "e f", 0), (9, "", 1)]
    assert got == sorted(map(str, want))


def test_empty_table(spark):
    assert dedup_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_columns_named_like_inner_ones_are_kept(spark):
    rows = [(1, "a b\nc d", "x", 2, "y", "a"), (2, "a b", None, 3, "z", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string, body long, row string, `a.b` string")
    got = sorted(map(tuple, dedup_lines(docs).collect()))
    assert got == [(1, "a b\nc d", "x", 2, "y", "a", 2, 0), (2, "", None, 3, "z", "b", 1, 1)]


def test_long_lines_are_compared_only_with_their_copies(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(2000)]
    documents = []
    for d, size in enumerate([70] * 10 + [150] * 40 + [210] * 10):
        words = rng.sample(vocabulary, size)
        documents += [(d, " ".join(words)), (d + 100, " ".join(rng.sample(words, size * 6 // 7)))]
    lines = _distinct_lines(spark.createDataFrame(documents, "doc_id long, text string")).localCheckpoint()
    doc = {r.id: r.doc for r in lines.collect()}
    pairs = _similar_lines(lines, lines.select("id").limit(0)).distinct().collect()
    assert sorted(sorted((doc[r.a], doc[r.b])) for r in pairs) == [[d, d + 100] for d in range(60)]
