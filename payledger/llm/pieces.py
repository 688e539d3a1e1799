"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Adjacent symbols are merged in order of piece score, leftmost first, from an agenda of pairs. Two
neighbouring characters that no piece holds side by side can never be merged, so a text falls into
short chunks that are encoded on their own, and each distinct chunk once per worker process. Every new
chunk is also encoded by the sentencepiece library, batch by batch; should the two ever differ, an error
is raised.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payledger.llm import words

MARK = "▁"  # stands for a space inside pieces
#: After this many chunks a worker starts a new store of their ids; from the full one it takes those it meets again.
REMEMBERED = 200_000

codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class PieceCodec:
    """Encoder and decoder made from the bytes of a model file."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.end = library.eos_id()
        pieces = [library.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if library.is_control(i) or library.is_unknown(i) or library.is_byte(i)}
        if any(library.is_unused(i) for i in range(size)):
            raise ValueError("vocabularies with unused pieces are not supported")
        self.ids = {p: i for i, p in enumerate(pieces) if i not in special}
        self.scores = {p: -library.get_score(i) for p, i in self.ids.items()}  # the best come first
        self.bytes = {int(pieces[i][3:5], 16): i for i in range(size) if library.is_byte(i)}
        self.neighbours = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.text = [b"" if i in special else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        for byte, i in self.bytes.items():
            self.text[i] = bytes([byte])
        if library.unk_id() >= 0:
            self.text[library.unk_id()] = " ⁇ ".encode()
        self.control = [i for i in range(size) if library.is_control(i)]
        self.marked = {i for p, i in self.ids.items() if p[0] == MARK}
        # A mark starts a chunk unless it follows one; other places are cut by ``neighbours``.
        self.chunks = re.compile(f"{MARK}+[^{MARK}\n]*|[^{MARK}\n]+|\n").findall
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.units: dict[str, list[int]] = {}  # only parts of chunks that were cut

    def merge(self, unit: str) -> list[int]:
        """Ids of one unit, by repeatedly merging the best-scored pair of neighbours."""
        scores, parts = self.scores, list(unit)
        n = len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(scores[pair], i, pair) for i, pair in enumerate(map(add, unit, unit[1:])) if pair in scores]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if not parts[i] or j >= n or parts[i] + parts[j] != pair:
                continue  # one side has been merged since
            parts[i], parts[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (new := pair + parts[k]) in scores:
                    heapq.heappush(agenda, (scores[new], i, new))
            if (h := before[i]) >= 0 and (new := parts[h] + pair) in scores:
                heapq.heappush(agenda, (scores[new], h, new))
        return [x for part in parts if part for x in self._piece(part)]

    def _piece(self, part: str) -> list[int]:
        if part in self.ids:
            return [self.ids[part]]
        return [self.bytes[b] for b in part.encode()] if self.bytes else [self.library.unk_id()]

    def _chunk(self, chunk: str) -> list[int]:
        cuts = [i for i in range(1, len(chunk)) if chunk[i - 1 : i + 1] not in self.neighbours]
        if not cuts:
            return self.merge(chunk)
        out = []
        for a, b in zip([0, *cuts], [*cuts, len(chunk)], strict=True):
            unit = chunk[a:b]
            if (ids := self.units.get(unit)) is None:
                ids = self.units[unit] = self.merge(unit)
            out += ids
        return out

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks not met before and hold the ids against the library's."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        if len(self.units) > REMEMBERED:
            self.units.clear()
        self.known.update((c, self.older[c]) for c in chunks if c in self.older)
        new = [c for c in chunks if c not in self.known]
        made = [array("i", self._chunk(c)).tobytes() for c in new]
        # The library gets all chunks in one text. No piece joins a line break to its neighbours, and the one at
        # the start keeps the library's leading mark away from the first chunk.
        lead = array("i", self.library.encode("\n")).tobytes()
        line_break = array("i", self.library.encode("\n\n")).tobytes()[len(lead) :]
        joined = array("i", self.library.encode("\n" + "\n".join(new))).tobytes()
        if joined != lead + line_break.join(made):
            raise ValueError(f"merging gives other ids than the sentencepiece library, for one of {new[:20]}")
        self.known.update(zip(new, made, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids per text as 32-bit integers, with the end id last."""
        end, out = np.int32(self.end).tobytes(), []
        for text in texts:
            found = self.chunks(self.library.normalize(text)) if text else []
            try:
                ids = b"".join(map(self.known.__getitem__, found))
            except KeyError:
                self.learn(set(found))
                ids = b"".join(map(self.known.__getitem__, found))
            out.append(ids + end)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are not valid UTF-8 become one replacement character each."""
        cuts = sorted(at for i in self.control for at in _places(ids, i))  # bytes never join across a control id
        runs = [ids[a + 1 : b] for a, b in zip([-1, *cuts], [*cuts, len(ids)], strict=True)]
        text = "".join(b"".join(map(self.text.__getitem__, run)).decode("utf-8", "each_byte") for run in runs)
        first = next((run[0] for run in runs if run), None)
        return text[1:] if first in self.marked else text  # the mark that encoding put before the text


def _places(ids: list[int], wanted: int) -> Iterator[int]:
    at = -1
    for _ in range(ids.count(wanted)):
        at = ids.index(wanted, at + 1)
        yield at


_LOADED: dict[int, PieceCodec] = {}


def _codec(model) -> PieceCodec:
    """The worker process's codec for a broadcast model."""
    if model.value[0] not in _LOADED:
        _LOADED.clear()
        _LOADED[model.value[0]] = PieceCodec(model.value[1])
    return _LOADED[model.value[0]]


def _send(spark: SparkSession, model_file: str):
    with open(model_file, "rb") as f:
        model = f.read()
    return spark.sparkContext.broadcast((hash(model), model))


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """Replace ``text`` by ``ids``, an array of piece ids that ends with the end id; null counts as empty."""
    carried = documents.drop("ids")
    names, model = carried.columns, _send(documents.sparkSession, model_file)
    at = names.index("text")
    words.send_code(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for whole in batches:
            _, bounds = words.text_bytes(whole.column(at))
            for a, b in words.blocks(bounds):
                batch = whole.slice(a, b - a)
                ids = codec.encode(batch.column(at).to_pylist())
                first = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(first), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                columns = [*(c for i, c in enumerate(batch.columns) if i != at), lists]
                yield pa.RecordBatch.from_arrays(columns, [*(c for c in names if c != "text"), "ids"])

    types = [f"`{c}` {t}" for c, t in carried.dtypes if c != "text"]
    return carried.mapInArrow(run, ", ".join([*types, "ids array<int>"]))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``; null ids give the empty text."""
    carried = encoded.drop("text")
    names, model = carried.columns, _send(encoded.sparkSession, model_file)
    at = names.index("ids")
    words.send_code(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for whole in batches:
            sizes = whole.column(at).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            for a, b in words.blocks(bounds, words.BLOCK_BYTES // 4):
                batch = whole.slice(a, b - a)
                ids = batch.column(at).flatten().to_numpy(zero_copy_only=False).tolist()
                first = (bounds[a : b + 1] - bounds[a]).tolist()
                texts = [codec.decode(ids[x:y]) for x, y in zip(first, first[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*names, "text"])

    return carried.mapInArrow(run, ", ".join([*(f"`{c}` {t}" for c, t in carried.dtypes), "text string"]))


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both.

    ``tokenizers`` is the folder with the model file, by default the one that TOKENIZER_DIR names.
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return decode(encode(documents, model), model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
