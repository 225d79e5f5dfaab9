"""Byte-level BPE encoding and decoding with a two-tier lookup.

A split pattern cuts a text into pre-tokens.  Most of them are whole entries of
the vocabulary: a minimal perfect hash gives each the one entry that it could be,
and comparing the bytes settles it, for all new pre-tokens of a slice of texts at
once.  The others are merged from single bytes: a heap hands out the pair of
lowest rank, leftmost first, and linked positions join the two parts.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from shardflow.llm.executors import serve_package
from shardflow.llm.words import mix, range_hashes, slices

#: The split pattern of the 50,000-token byte-level vocabularies, with the most frequent cases first.
PATTERN = r""" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts of ASCII characters alone, which Python's own module splits faster.
ASCII_PATTERN = r""" ?[A-Za-z]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
SLICE_BYTES = 1 << 21
MEMO_SIZE = 300_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 text and rank per line), in order of their ranks 0, 1, 2, ..."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def newer_letters() -> str:
    """Letters and digits of the ``regex`` module's Unicode version that the one of ``tiktoken`` doesn't know yet."""
    import tiktoken

    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    known = tiktoken.Encoding("letters", pat_str=r"[\p{L}\p{N}]+", mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    found = set(known.decode_bytes(known.encode_ordinary(every)).decode())
    return "".join(c for c in chain.from_iterable(regex.findall(r"[\p{L}\p{N}]+", every)) if c not in found)


class PerfectHash:
    """A minimal perfect hash of distinct byte strings: each has a slot of its own among as many slots as strings.

    Strings are dealt to small buckets.  A bucket keeps the first seed that sends
    all its strings to free slots; a bucket of one string keeps a free slot itself.
    """

    def __init__(self, keys: pa.BinaryArray):
        self.size = len(keys)
        self.seeds = np.zeros(self.size // 3 + 1, dtype=np.int64)
        self.keys = np.zeros(self.size, dtype=np.int64)  # the string of each slot
        hashes = self.hashes(keys)
        buckets = (hashes % np.uint64(len(self.seeds))).astype(np.int64)
        sizes = np.bincount(buckets, minlength=len(self.seeds))
        free = np.ones(self.size, dtype=bool)
        for size in range(sizes.max(initial=0), 1, -1):
            waiting = np.flatnonzero(sizes == size)
            members = np.argsort(buckets, kind="stable")[np.searchsorted(np.sort(buckets), waiting)[:, None] + np.arange(size)]
            seed = 1
            while len(waiting):
                slots = self._slots(hashes[members], seed)
                # A bucket may settle if its slots are free and no other place of this attempt wants them.
                wanted = np.bincount(slots.ravel(), minlength=self.size)
                settled = (free[slots] & (wanted[slots] == 1)).all(axis=1)
                self.seeds[waiting[settled]] = seed
                free[slots[settled]] = False
                self.keys[slots[settled]] = members[settled]
                waiting, members, seed = waiting[~settled], members[~settled], seed + 1
        single = np.flatnonzero(sizes[buckets] == 1)
        slots = np.flatnonzero(free)
        self.seeds[buckets[single]] = -1 - slots
        self.keys[slots] = single

    @staticmethod
    def hashes(keys: pa.BinaryArray) -> np.ndarray:
        offsets = np.frombuffer(keys.buffers()[1], dtype=np.int32)[keys.offset : keys.offset + len(keys) + 1].astype(np.int64)
        data = keys.buffers()[2]
        codes = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, dtype=np.uint8)
        return range_hashes(codes.astype(np.uint64) + np.uint64(1), offsets[:-1] - offsets[0], offsets[1:] - offsets[0])

    def _slots(self, hashes: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
        return (mix(hashes + np.asarray(seeds).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def find(self, keys: pa.BinaryArray) -> np.ndarray:
        """For each byte string, the index of the only key it could be."""
        hashes = self.hashes(keys)
        seeds = self.seeds[hashes % np.uint64(len(self.seeds))]
        return self.keys[np.where(seeds < 0, -1 - seeds, self._slots(hashes, seeds))]


class BytePairCodec:
    """Encoder and decoder of one byte-level vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN, newer: str = ""):
        self.tokens = pa.array(tokens, pa.binary())
        self.whole = PerfectHash(self.tokens)
        self.ranks = {t: i for i, t in enumerate(tokens)}
        self.pattern = pattern
        self.newer = newer
        self.prepare()

    def prepare(self) -> None:
        self._pattern = regex.compile(self.pattern)
        self._ascii = (re.compile(ASCII_PATTERN, re.ASCII) if self.pattern == PATTERN else self._pattern).findall
        self._newer = frozenset(self.newer)
        self._as_symbols = dict.fromkeys(map(ord, self.newer), "§")
        self._memo: dict[str, bytes] = {}  # packed ids of the pre-tokens met of late
        self._memo_before: dict[str, bytes] = {}

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k[0] != "_"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.prepare()

    def split(self, text: str) -> list[str]:
        """Pre-tokens of a text; letters newer than the vocabulary's Unicode version count as symbols."""
        if text.isascii():
            return self._ascii(text)
        if self._newer.isdisjoint(text):
            return self._pattern.findall(text)
        return [text[m.start() : m.end()] for m in self._pattern.finditer(text.translate(self._as_symbols))]

    def merge(self, token: bytes) -> list[int]:
        """Ids of a pre-token, merged from its bytes."""
        ranks, size = self.ranks, len(token)
        bits = size.bit_length()
        low, high = (1 << bits) - 1, 2 * bits
        end = list(range(1, size + 1))  # where the part that starts here ends; 0 once it is merged into another
        before = list(range(-1, size))
        # A pair is one number: its rank, where it starts and where it stops.
        heap = [(ranks[pair] << bits | i) << bits | i + 2 for i in range(size - 1) if (pair := token[i : i + 2]) in ranks]
        heapq.heapify(heap)
        while heap:
            pair = heapq.heappop(heap)
            left, stop = pair >> bits & low, pair & low
            middle = end[left]
            if not middle or middle == size or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[left], end[middle] = stop, 0
            if stop < size:
                before[stop] = left
                rank = ranks.get(token[left : end[stop]])
                if rank is not None:
                    heapq.heappush(heap, rank << high | left << bits | end[stop])
            if left:
                start = before[left]
                rank = ranks.get(token[start:stop])
                if rank is not None:
                    heapq.heappush(heap, rank << high | start << bits | stop)
        out, at = [], 0
        while at < size:
            out.append(ranks[token[at : end[at]]])
            at = end[at]
        return out

    def learn(self, words: set[str]) -> None:
        """Put the ids of pre-tokens into the memo."""
        known = words & self._memo_before.keys()
        self._memo.update((w, self._memo_before[w]) for w in known)
        new = list(words - known)
        keys = pa.array(new, pa.string()).cast(pa.binary())
        ids = self.whole.find(keys)
        whole = pc.equal(self.tokens.take(pa.array(ids)), keys).to_pylist()
        for word, token, is_whole in zip(new, ids.tolist(), whole, strict=True):
            self._memo[word] = array("i", [token] if is_whole else self.merge(word.encode())).tobytes()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Ids of every text."""
        if len(self._memo) > MEMO_SIZE:
            self._memo, self._memo_before = {}, self._memo
        split = [self.split(t) for t in texts]
        self.learn(set(chain.from_iterable(split)).difference(self._memo))
        found = [b"".join(map(self._memo.__getitem__, s)) for s in split]
        ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Bytes of every list of ids, which need not be whole characters; a null list gives none."""
        parts = self.tokens.take(ids.flatten().drop_null())
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        offsets = np.frombuffer(parts.buffers()[1], dtype=np.int32)[np.append(0, np.cumsum(lengths))]
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets.tobytes()), parts.buffers()[2]])


@lru_cache(2)
def codec(path: str) -> BytePairCodec:
    """The codec of a rank file."""
    return BytePairCodec(read_ranks(path), newer=newer_letters())


def _ranks_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def _without(df: DataFrame, names: list[str]) -> list[str]:
    return [c for c in df.columns if c.lower() not in {n.lower() for n in names}]


def encode_texts(docs: DataFrame, ranks_path: str | None = None, ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """All columns of ``docs`` with the token ids of the whole ``text``; a null or empty text has no ids.

    ``ranks_path`` names a rank file on the machine that plans the job, by default
    the 50,000-token vocabulary in the folder TOKENIZER_DIR; tasks get its
    content.  No special tokens are added or recognised.  ``decoded`` names a column
    for the bytes decoded from the ids in the same pass, to check the round trip.
    Existing columns of those names, in any case, are replaced.
    """
    serve_package(docs.sparkSession)
    coder = docs.sparkSession.sparkContext.broadcast(codec(_ranks_path(ranks_path)))
    added = [ids] if decoded is None else [ids, decoded]
    kept = _without(docs, added)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            found = coder.value.encode(pc.fill_null(part.column("text"), "").to_pylist())
            columns = [part.column(c) for c in kept] + [found]
            yield pa.RecordBatch.from_arrays(columns + [coder.value.decode(found)] * (len(added) - 1), [*kept, *added])

    fields = [docs.schema[c] for c in kept] + [StructField(ids, ArrayType(IntegerType()))]
    return docs.mapInArrow(rows, StructType(fields + [StructField(c, BinaryType()) for c in added[1:]]))


def decode_ids(encoded: DataFrame, ranks_path: str | None = None, ids: str = "ids", data: str = "data") -> DataFrame:
    """All columns of ``encoded`` with the bytes of its token ids in ``data``; null ids give no bytes."""
    serve_package(encoded.sparkSession)
    coder = encoded.sparkSession.sparkContext.broadcast(codec(_ranks_path(ranks_path)))
    kept = _without(encoded, [data])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), coder.value.decode(batch.column(ids))], [*kept, data])

    return encoded.mapInArrow(rows, StructType([*(encoded.schema[c] for c in kept), StructField(data, BinaryType())]))


def token_round_trip(spark, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the bytes decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
