"""The codec against the sentencepiece library."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece

from payledger.llm import pieces


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_file=model)


def odd_texts():
    rng = random.Random(5)
    letters = list("aaeetthhnoi   \n\t.,!'▁éß中日\U0001f600́\x00\r<>0123/sS") + ["  ", "the ", "<s>", "</s>", "<0x41>", " "]
    return ["", " ", "\n", "  two  spaces ", "▁", "tail ", "x" * 3000, *("".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(1500))]


def test_merging_alone_equals_the_library(model, library):
    codec = pieces.PieceCodec(open(model, "rb").read())
    for text in odd_texts():
        ids = [i for c in codec.chunks(library.normalize(text)) for i in codec._chunk(c)] if text else []
        assert ids == library.encode(text), repr(text)


def test_encoding_without_a_difference(model, library, monkeypatch):
    codec = pieces.PieceCodec(open(model, "rb").read())
    texts = odd_texts()
    assert [np.frombuffer(x, np.int32).tolist() for x in codec.encode(texts)] == [library.encode(t, add_eos=True) for t in texts]
    monkeypatch.setattr(codec, "merge", lambda unit: [5])
    with pytest.raises(ValueError, match="other ids"):
        codec.encode(["unheard-of"])


def test_memory_stays_bounded_and_frequent_chunks_are_encoded_once(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    codec, merged = pieces.PieceCodec(open(model, "rb").read()), []
    merge = codec.merge
    monkeypatch.setattr(codec, "merge", lambda unit: merged.append(unit) or merge(unit))
    for i in range(400):
        text = f"often w{i}"
        assert np.frombuffer(codec.encode([text])[0], np.int32).tolist() == library.encode(text, add_eos=True)
        assert len(codec.known) + len(codec.older) + len(codec.units) <= 3 * 53
    assert merged.count("▁often") == 1


def test_decoding_any_ids_equals_the_library(model, library):
    codec, rng = pieces.PieceCodec(open(model, "rb").read()), random.Random(6)
    for _ in range(1500):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(3, 259), 2]) for _ in range(rng.randint(0, 12))]
        assert codec.decode(ids) == library.decode(ids), ids


def test_tables(spark, data_root, model, library):
    texts = [None, *odd_texts()[:200]]
    texts += [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = pieces.decode(pieces.encode(docs, model), model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_eos=True)
        assert list(r.ids) == ids and r.text == library.decode(ids)
    assert pieces.encode(docs.limit(0), model).count() == 0


def test_digests(spark, data_root, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    for r in pieces.piece_round_trip(spark, f"{data_root}/sf0.001").collect():
        ids = library.encode(texts[r.doc_id], add_eos=True)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == sha256(library.decode(ids).encode()).hexdigest()
