"""The index against plain search, and passages against a word-by-word comparison."""

import re
from hashlib import sha256

import numpy as np

from payledger.llm import decontaminate
from payledger.llm.fm_index import FmIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(text, items, window=13):
    found, hit, seen = split(text), set(), set()
    for item, item_text in items:
        w = split(item_text)
        for i in range(max(len(w) - window, 0) + 1) if w else ():
            phrase = w[i : i + window]
            for at in range(len(found) - len(phrase) + 1):
                if found[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    seen.add(str(item))
    return len(found), len(hit), len(seen), sha256(",".join(sorted(seen)).encode()).hexdigest()


def test_index_finds_all_places():
    rng = np.random.default_rng(3)
    for n, kinds in ((0, 3), (1, 3), (400, 3), (3000, 40)):
        text = rng.integers(0, kinds, n)
        phrases = rng.integers(1, kinds + 2, (60, 4))
        lengths = rng.integers(1, 5, 60)
        for row, length in zip(phrases, lengths, strict=True):
            row[: 4 - length] = 0
        got = sorted(zip(*(x.tolist() for x in FmIndex(text).find(phrases, lengths)), strict=True))
        want = [
            (p, at) for p in range(60) for at in range(n - lengths[p] + 1)
            if (text[at : at + lengths[p]] == phrases[p, 4 - lengths[p] :]).all()
        ]
        assert got == want


def test_matches_plain_search(spark, monkeypatch):
    base = [f"w{i % 17}x{i % 5}" for i in range(90)]
    items = [(1, " ".join(base[:30])), (2, "Ünder The-Sea, 7"), (3, " ".join(base[20:33])), (4, None), (5, "..."), (10, "w0x0 w1x1 W2X2"), (10, "second text of ten"), (None, "under")]
    texts = [
        None, "", "nothing here", " ".join(base), ("ünder the sea 7! " * 3), "Ünder the sea 8", " ".join(base[20:33]),
        " ".join(base[20:32]), "a second TEXT of ten", "pad " * 500 + "w0x0, w1x1; w2x2", "w0x0 w1x1", "w2x2",
    ]
    docs = spark.createDataFrame([(i, t, "old", "x") for i, t in enumerate(texts * 2)], "doc_id long, text string, item_ids string, source string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    usable = [(i, t) for i, t in items if i is not None]
    for block in (4_000_000, 40):
        monkeypatch.setattr(decontaminate, "BLOCK_CHARS", block)
        found = decontaminate.find_passages(docs, bench)
        rows = found.withColumn("hit", decontaminate.hit_words()).collect()
        assert len(rows) == len(texts) * 2
        for r in rows:
            got = (r.n_words, r.hit, len(r.item_ids), sha256(",".join(r.item_ids).encode()).hexdigest())
            assert got == plain(r.text, usable), r.text
    cut = {r.doc_id: r.text for r in decontaminate.cut_passages(found).collect()}
    assert cut[2] == "nothing here" and cut[5] == "Ünder the sea 8" and cut[8] == "a "


def test_real_tables_match_plain_search(spark, data_root):
    folder = f"{data_root}/sf0.001"
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = decontaminate.benchmark_overlap(spark, folder).collect()
    assert len(rows) == len(texts)
    assert any(r.contaminated for r in rows)
    for r in rows:
        if r.n_hit or r.doc_id % 10 == 0:
            assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == plain(texts[r.doc_id], items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert decontaminate.find_passages(docs, bench).count() == 0
    assert decontaminate.find_passages(one, bench).first().passages == []
