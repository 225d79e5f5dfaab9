"""SentencePiece encoding and decoding by backtracking over longest matches.

A merge-type vocabulary encodes a text in exactly one way: the sequence of
pieces in which every two neighbours, merged anew from their characters, come
out as the same two pieces.  The encoder finds it from left to right.  An
Aho-Corasick automaton lists the pieces that match at each position; the
longest one compatible with its left neighbour is taken, and a position from
which no piece leads on is marked as failed and left for good.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from shardflow.llm.executors import return_memory, serve_package
from shardflow.llm.words import slices

SPACE = "▁"  # the visible space of SentencePiece
MEMO_SIZE = 150_000
MEMO_LENGTH = 40
MODEL = "piece_bpe_32k.model"


class Memo(dict):
    """A bounded memory of results that keeps what was used of late.

    When it is full it starts anew; entries of the time before come back when
    they are asked for by :meth:`recall`.
    """

    def __init__(self, size: int):
        self.size, self.before = size, {}

    def keep(self, key, value):
        if len(self) >= self.size:
            self.before = dict(self)
            self.clear()
        self[key] = value
        return value

    def recall(self, key):
        value = self.before.get(key)
        return None if value is None else self.keep(key, value)


class PieceCodec:
    """Encoder and decoder of one merge-type SentencePiece model with byte fallback.

    The model must keep texts as they are (no normalisation) and put one space
    before a text, as the common 32,000-piece models do.
    """

    def __init__(self, model: bytes, memo_size: int = MEMO_SIZE):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        self.pieces = [source.id_to_piece(i) for i in range(size)]
        special = [source.is_control(i) or source.is_unknown(i) or source.is_byte(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.scores = [source.get_score(i) for i in range(size)]
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if source.is_byte(i)}
        self.matches = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matches.add_word(piece, (i, len(piece)))
        self.matches.make_automaton()
        self.texts = [b"" if s else p.replace(SPACE, " ").encode() for p, s in zip(self.pieces, special, strict=True)]
        for byte, i in self.byte_ids.items():
            self.texts[i] = bytes([byte])
        self.texts[source.unk_id()] = " ⁇ ".encode()
        # No piece goes on from a letter to a space, so a text may be cut there; nor across characters that only stand alone.
        joined = set(chain.from_iterable(p for p in self.ids if len(p) > 1))
        alone = "".join(c for c in "\n\t\r" if c not in joined)
        cut = self.cut = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.units = re.compile(f"[{alone}]|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" if cut and alone else f"{SPACE}*[^{SPACE}]+|{SPACE}+" if cut else "(?s).+")
        self.compatible = Memo(2 * memo_size)  # by left and right piece
        self.memo = Memo(memo_size)  # packed ids by unit
        self.words = Memo(memo_size)  # the same for units that start with one space, without it

    def merge(self, text: str) -> list[str]:
        """Merge the characters of a short text pair by pair, best piece first, as training did."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                i = self.ids.get(parts[k] + parts[k + 1])
                if i is not None and (best is None or self.scores[i] > best):
                    best, at = self.scores[i], k
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, left: int, right: int, key: int) -> bool:
        """Whether the pieces stay as they are when merged anew; -1 stands for no piece, or one outside the vocabulary."""
        fits = self.compatible.recall(key)
        if fits is None:
            pair = [self.pieces[i] for i in (left, right) if i >= 0]
            text = "".join(pair)
            fits = (len(pair) < 2 or text not in self.ids) and self.merge(text) == pair
            self.compatible.keep(key, fits)
        return fits

    def _search(self, text: str) -> list[int]:
        """Ids of a unit; characters outside the vocabulary become the ids of their bytes."""
        size = len(text)
        options: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for last, (piece, length) in self.matches.iter(text):
            options[last + 1 - length].append((last + 1, piece))  # shorter ones come first
        failed = bytearray(size + 1)
        compatible, at, left = self.compatible, 0, -1
        path: list[tuple[int, int, int]] = []  # position, left neighbour, piece
        while at < size:
            here = options[at]
            if not here and text[at] not in self.ids:
                path.append((at, left, -1))
                at, left = at + 1, -1
                options[at - 1] = [(-1, -1)]  # used up
                continue
            while here:
                end, piece = here.pop()
                if end < 0:
                    continue
                if not failed[end]:
                    key = left << 32 | piece
                    fits = compatible.get(key)
                    if self._fits(left, piece, key) if fits is None else fits:
                        path.append((at, left, piece))
                        at, left = end, piece
                        break
            else:
                failed[at] = 1
                at, left, _ = path.pop()
        out = []
        for start, _, piece in path:
            out += [piece] if piece >= 0 else [self.byte_ids[b] for b in text[start].encode()]
        return out

    def _unit(self, unit: str) -> bytes:
        """Packed ids of a unit, remembered if it is short."""
        ids = self.memo.get(unit) or self.memo.recall(unit)
        if ids is None:
            ids = array("i", self._search(unit)).tobytes()
            if len(unit) <= MEMO_LENGTH:
                self.memo.keep(unit, ids)
        return ids

    def _word(self, word: str) -> bytes:
        """Packed ids of a word after a single space, remembered if it is one short unit."""
        ids = self.words.get(word) or self.words.recall(word)
        if ids is None:
            units = self.units.findall(SPACE + word)
            if len(units) > 1 or len(word) > MEMO_LENGTH:
                return b"".join(map(self._unit, units))
            ids = self.words.keep(word, array("i", self._search(units[0])).tobytes())
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        if not text:
            return np.empty(0, dtype=np.int32)
        if self.cut and not (text[0] == " " or text[-1] == " " or "  " in text or SPACE in text):
            words = text.split(" ")
            found = list(map(self.words.get, words))
            if None in found:
                found = [self._word(w) if x is None else x for w, x in zip(words, found, strict=True)]
        else:
            found = map(self._unit, self.units.findall(SPACE + text.replace(" ", SPACE)))
        return np.frombuffer(b"".join(found), dtype=np.int32)

    def decode(self, ids: list[int]) -> str:
        """Text of a sequence of ids, without the space put before it; bytes that aren't UTF-8 become U+FFFD each."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if ids and text[:1] == " " else text


_codecs: dict[str, PieceCodec] = {}


def codec(name: str, model: bytes) -> PieceCodec:
    """The codec of a model, kept as long as the Python process."""
    if name not in _codecs:
        _codecs[name] = PieceCodec(model)
    return _codecs[name]


def piece_model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def encode_texts(
    docs: DataFrame, model_path: str | None = None, ids: str = "ids", decoded: str | None = None, task_memo: int | None = None
) -> DataFrame:
    """All columns of ``docs`` with the piece ids of the whole ``text``; a null text has no ids.

    ``model_path`` names a SentencePiece model on the machine that plans the
    job, by default the 32,000-piece model in the folder TOKENIZER_DIR; tasks
    get its content.  ``decoded`` names a column for the text decoded from the
    ids in the same pass, to check the round trip.  Existing columns of those
    names are replaced.

    Python workers remember the ids of frequent words from task to task.  Where other
    operators need that memory, ``task_memo`` limits what a task remembers to that many words, and the
    worker forgets them when the task ends; encoding then takes longer.
    """
    serve_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(piece_model(model_path))
    added = [ids] if decoded is None else [ids, decoded]
    kept = [c for c in docs.columns if c not in added]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_path or MODEL, model.value) if task_memo is None else PieceCodec(model.value, task_memo)
        for part in slices(batches, "text"):
            found = [pieces.encode(t or "") for t in part.column("text").to_pylist()]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            columns = [part.column(c) for c in kept] + [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))]
            if decoded is not None:
                columns.append(pa.array([pieces.decode(x.tolist()) for x in found], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [*kept, *added])
        if task_memo is not None:
            del pieces
            return_memory()

    fields = [docs.schema[c] for c in kept] + [StructField(ids, ArrayType(IntegerType()))]
    return docs.mapInArrow(rows, StructType(fields + [StructField(c, StringType()) for c in added[1:]]))


def decode_ids(encoded: DataFrame, model_path: str | None = None, ids: str = "ids", text: str = "text") -> DataFrame:
    """All columns of ``encoded`` with the text of its piece ids; null ids give an empty text."""
    serve_package(encoded.sparkSession)
    model = encoded.sparkSession.sparkContext.broadcast(piece_model(model_path))
    kept = [c for c in encoded.columns if c != text]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_path or MODEL, model.value)
        for batch in batches:
            texts = pa.array([pieces.decode(x or []) for x in batch.column(ids).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), texts], [*kept, text])

    return encoded.mapInArrow(rows, StructType([*(encoded.schema[c] for c in kept), StructField(text, StringType())]))


def piece_round_trip(spark, tables_dir: str) -> DataFrame:
    """Number and digest of every document's piece ids, and digest of the text decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
