"""Shards against the tokenizers library, and the index against its keys."""

import os
import random
import zlib

import numpy as np
import pytest
import tokenizers

from payledger.llm import perfect_hash, token_shards


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 2, 5, 4000])
def test_every_key_has_its_own_slot(n):
    key = np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64)
    slots = perfect_hash.lookup(key, perfect_hash.build(key), n)
    assert sorted(slots) == list(range(n))


def test_keyed_access():
    ids = [np.arange(i, dtype=np.uint16).tobytes() for i in range(50)]
    keys = [None, *range(-5, 43), 42]
    shard = token_shards.Shard(token_shards.pack(keys, ids, np.dtype(np.uint16)))
    assert shard.find(np.arange(-5, 43)).tolist() == list(range(1, 49))
    assert (shard.find(np.arange(1000, 3000)) == -1).all()
    assert shard[7].tolist() == list(range(7))
    assert token_shards.Shard(token_shards.pack([], [], np.dtype(np.uint16))).find(np.array([1])) == [-1]


def check(rows, texts, file):
    library, start = tokenizers.Tokenizer.from_file(file), 0
    assert len(rows) == len(texts)
    for r, (key, text) in zip(sorted(rows, key=lambda r: r.start), texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, r.n_tokens) == (key, start, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_words_with_punctuation(file):
    library, rng = tokenizers.Tokenizer.from_file(file), random.Random(3)
    encoder = token_shards.WordEncoder(library.to_str())
    for _ in range(12000):
        text = "".join(rng.choices([*"abstTHE'éÉßẞÿÀ×\u212a\u212bσΣ9.,!<>|#́ \n\x1c\x1f\x85", "<|endoftext|>", "<|ENDOFTEXT|>"], k=rng.randint(1, 14)))
        assert np.frombuffer(encoder.encode(text), encoder.type).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_added_tokens(file):
    encoder = token_shards.WordEncoder(tokenizers.Tokenizer.from_file(file).to_str())
    assert np.frombuffer(encoder.encode("a <|endoftext|> b"), encoder.type).tolist() == [320, 49407, 321]


def test_odd_rows(spark, file, tmp_path, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD_IDS", 40)
    odd = [None, "", " ", "It's 42 o'clock!", "ÀÉ é́ \x1c x\x1cy", "a<|endoftext|>b", "x" * 4000, "　İstanbul ß Σς", "one two " * 60]
    texts = [(None, "no id"), *((i * 3, t) for i, t in enumerate(odd * 3))]
    docs = spark.createDataFrame(texts[::-1], "doc_id long, text string").repartition(5)
    token_shards.write_shards(docs, file, f"{tmp_path}/t")
    check(token_shards.read_documents(spark, f"{tmp_path}/t").collect(), texts, file)
    token_shards.write_shards(docs.limit(0), file, f"{tmp_path}/none")
    assert token_shards.read_documents(spark, f"{tmp_path}/none").count() == 0


def test_repeated_ids_keep_their_place(spark, file, tmp_path):
    docs = spark.createDataFrame([(5, "same row")] * 3 + [(6, "next")], "doc_id long, text string")
    token_shards.write_shards(docs, file, f"{tmp_path}/t")
    check(token_shards.read_documents(spark, f"{tmp_path}/t").collect(), [(5, "same row")] * 3 + [(6, "next")], file)


def test_whole_table(spark, data_root, file):
    folder = f"{data_root}/sf0.001"
    texts = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect())
    check(token_shards.token_offsets(spark, folder).collect(), texts, file)
