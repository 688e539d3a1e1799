"""Token ids in binary shards with keyed access.

A shard is one byte string of a few megabytes, whole documents in order of their id:

    magic "TOKS", then id width, documents, keys (uint32) and ids (uint64)
    seeds         uint32 per bucket   the minimal perfect hash
    fingerprints  uint32 per slot     tells a stored key from any other
    slots         uint32 per slot     the document's place in the shard
    ends          uint64 per document ids up to its end
    ids           uint16 or uint32    raw, one document after another

A lookup hashes the key to its slot, compares the fingerprint and reads two offsets, whatever the size
of the shard. Shards are stored as rows of a Parquet table, so any store that Spark reaches can hold
them and a failed task leaves none behind; ``content`` can also be saved as a file and mapped into memory.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payledger.llm import perfect_hash, words
from payledger.session import fresh_dir

HEADER = struct.Struct("<4sIIIQ")
SHARD_IDS = 1 << 20
END_ID = 1
#: Words whose ids a worker keeps in memory; the store starts anew when it is full.
REMEMBERED = 600_000
# White space by Unicode; no token of a vocabulary that drops white space spans it.
_CHUNKS = re.compile("[^\t-\r \x85\xa0  -     　]+").findall


# A chunk that ends in ASCII punctuation after a Latin letter. An apostrophe may belong to the letters around it.
_ENDING = re.compile(r"(.*[A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~]+)", re.S).fullmatch
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN = re.compile(f"[{_LETTERS}]+").fullmatch


class WordEncoder:
    """Ids of texts under a lower-case vocabulary whose tokens span neither white space nor the end of a word.

    Each distinct word is encoded once. Punctuation behind a word is encoded apart from it, and a word of
    plain letters, of which normalising only changes the case, goes straight to the library's merge model. A word that
    contains an added token such as an end mark, in any case, is left to the library as it stands.
    """

    def __init__(self, definition: str):
        self.library = tokenizers.Tokenizer.from_str(definition)
        added = [re.escape(token.content) for token in self.library.get_added_tokens_decoder().values()]
        self.has_added = re.compile("|".join(added) or "(?!)", re.I).search
        self.type = np.dtype(np.uint16 if self.library.get_vocab_size() <= 1 << 16 else np.uint32)
        to_bytes = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.as_bytes = str.maketrans({c: to_bytes(c)[0][0] for c in _LETTERS})
        self.known: dict[str, bytes] = {}
        self.units: dict[str, bytes] = {}

    def _unit(self, unit: str) -> bytes:
        lower = unit.lower()
        plain = _PLAIN(lower)
        unit = lower if plain or unit.isascii() else unit
        if (ids := self.units.get(unit)) is None:
            if plain:
                found = [token.id for token in self.library.model.tokenize(unit if unit.isascii() else unit.translate(self.as_bytes))]
            else:
                found = self.library.encode(unit, add_special_tokens=False).ids
            ids = self.units[unit] = np.array(found, self.type).tobytes()
        return ids

    def _learn(self, word: str) -> None:
        if self.has_added(word):
            self.known[word] = np.array(self.library.encode(word, add_special_tokens=False).ids, self.type).tobytes()
            return
        parts = _ENDING(word)
        self.known[word] = b"".join(map(self._unit, parts.groups())) if parts else self._unit(word)

    def encode(self, text: str) -> bytes:
        # str.split is faster, but also splits at these four control characters.
        found = _CHUNKS(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        try:
            return b"".join(map(self.known.__getitem__, found))
        except KeyError:
            new = [w for w in set(found) if w not in self.known]
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = list(set(found))
            if len(self.units) > REMEMBERED:
                self.units.clear()
            for word in new:
                self._learn(word)
            return b"".join(map(self.known.__getitem__, found))


def fingerprint(key: np.ndarray) -> np.ndarray:
    return (words.mix(key ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


def pack(keys: list[int | None], ids: list[bytes], kind: np.dtype) -> bytes:
    """Make a shard. Documents without a key are stored but not indexed; of equal keys the first is."""
    usable = np.array([i for i, k in enumerate(keys) if k is not None], np.int64)
    key, first = np.unique(np.array([keys[i] for i in usable], np.int64).view(np.uint64), return_index=True)
    seeds = perfect_hash.build(key)
    slot = perfect_hash.lookup(key, seeds, len(key))
    prints, places = np.zeros(len(key), np.uint32), np.zeros(len(key), np.uint32)
    prints[slot], places[slot] = fingerprint(key), usable[first]
    ends = np.cumsum([len(x) // kind.itemsize for x in ids], dtype=np.uint64)
    head = HEADER.pack(b"TOKS", kind.itemsize, len(ids), len(key), int(ends[-1]) if len(ids) else 0)
    return b"".join([head, *(x.tobytes() for x in (seeds, prints, places, ends)), *ids])


class Shard:
    """Reader of one shard."""

    def __init__(self, content: bytes):
        magic, width, self.documents, self.keys, self.size = HEADER.unpack_from(content)
        if magic != b"TOKS":
            raise ValueError("not a token shard")
        at = HEADER.size
        parts = []
        buckets = -(-self.keys // perfect_hash.PER_BUCKET)
        for kind, n in ((np.uint32, buckets), (np.uint32, self.keys), (np.uint32, self.keys), (np.uint64, self.documents)):
            parts.append(np.frombuffer(content, kind, n, at))
            at += parts[-1].nbytes
        self.seeds, self.prints, self.places, ends = parts
        self.bounds = np.concatenate([[0], ends.astype(np.int64)])
        self.ids = np.frombuffer(content, np.dtype(f"<u{width}"), self.size, at)

    def find(self, key: np.ndarray) -> np.ndarray:
        """The document of each key, or -1."""
        if not self.keys:
            return np.full(len(key), -1)
        key = np.asarray(key, np.int64).view(np.uint64)
        slot = perfect_hash.lookup(key, self.seeds, self.keys)
        return np.where(self.prints[slot] == fingerprint(key), self.places[slot].astype(np.int64), -1)

    def __getitem__(self, document: int) -> np.ndarray:
        return self.ids[self.bounds[document] : self.bounds[document + 1]]


def write_shards(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID) -> None:
    """Encode every text and write the shards to the table at ``path``, in ascending order of doc_id.

    A null text is empty; each document ends with ``end_id``. Rows without an id come first. ``part`` and
    ``part_start`` place a shard: the range partition it belongs to, and the ids before it in there.
    """
    spark = documents.sparkSession
    words.send_code(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        end = np.array([end_id], encoder.type).tobytes()
        keys, ids, size, start = [], [], 0, 0

        def shard() -> pa.RecordBatch:
            row = {"first_id": keys[0], "doc_ids": keys, "part_start": start, "n_ids": size, "content": pack(keys, ids, encoder.type)}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(key)
                ids.append(encoder.encode(text.as_py() or "") + end)
                size += len(ids[-1]) // encoder.type.itemsize
                if size >= SHARD_IDS:
                    yield shard()
                    start, keys, ids, size = start + size, [], [], 0
        if keys:
            yield shard()

    schema = pa.schema([("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("part_start", pa.int64()), ("n_ids", pa.int64()), ("content", pa.binary())])
    ordered = documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(run, "first_id bigint, doc_ids array<bigint>, part_start bigint, n_ids bigint, content binary")
    shards.withColumn("part", F.spark_partition_id()).write.parquet(path)


_LOADED: dict[int, WordEncoder] = {}


def _encoder(definition) -> WordEncoder:
    key = hash(definition.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordEncoder(definition.value)
    return _LOADED[key]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Look up every document of the shards at ``path``: its first id's place in the whole, length and checksum."""
    shards = spark.read.parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))  # a row for each partition of the write
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = shards.join(F.broadcast(starts), "part").select("doc_ids", (F.col("part_start") + F.col("before")).alias("start"), "content")
    words.send_code(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, start, content in zip(*batch.columns, strict=True):
                shard, keys = Shard(content.as_buffer()), keys.as_py()
                place = np.arange(len(keys))
                have = np.array([i for i, k in enumerate(keys) if k is not None and (i == 0 or k != keys[i - 1])], np.int64)
                place[have] = shard.find(np.array([keys[i] for i in have], np.int64))
                sums = [zlib.crc32(shard[i].astype("<u4").tobytes()) for i in place]
                first = shard.bounds[place] + start.as_py()
                columns = [pa.array(keys, pa.int64()), *map(pa.array, (first, shard.bounds[place + 1] - shard.bounds[place], np.array(sums, np.int64)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_offsets(spark: SparkSession, data_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Write all documents as token shards to the shared folder and read each one back through the index."""
    file = os.path.join(tokenizers_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_dir(spark, "tokens") + "/shards"
    write_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), file, path)
    return read_documents(spark, path)
