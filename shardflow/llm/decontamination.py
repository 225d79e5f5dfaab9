"""Benchmark decontamination: find and remove documents that repeat test items.

The word n-grams of all benchmark items form one hash set that every task
gets.  Tasks hash the word windows of whole documents, look them up in the set
and confirm each hit word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardflow.llm.executors import serve_package
from shardflow.llm.words import as_bytes, find_words, shingle_hashes, slices

#: Longest benchmark text, in bytes, that is sent to every task at once; a larger benchmark is scanned in several blocks.
BLOCK_BYTES = 32 << 20

FOUND = "n_words long, spans array<struct<first:long,last:long>>, items array<string>"


class Windows:
    """Word windows of benchmark items: their hashes by length, and their words."""

    def __init__(self, items: list[tuple[str | None, bytes]], size: int):
        words = find_words([text for _, text in items])
        self.items: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        hashes: dict[int, list[np.ndarray]] = defaultdict(list)
        for k, (item, _) in enumerate(items):
            first, stop = words.first[k], words.first[k + 1]
            length = min(size, stop - first)
            if not length:
                continue
            listed = [words.data[a:b] for a, b in zip(words.start[first:stop], words.end[first:stop], strict=True)]
            for at in range(len(listed) - length + 1):
                self.items[tuple(listed[at : at + length])] |= {item} - {None}
        for length in {len(w) for w in self.items}:
            group = [b" ".join(w) for w in self.items if len(w) == length]
            hashes[length].append(shingle_hashes(find_words(group), length)[1])
        self.hashes = {length: np.unique(np.concatenate(h)) for length, h in hashes.items()}

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """Word count, covered word ranges (inclusive, disjoint) and item ids found, for each text."""
        words = find_words(texts)
        found: dict[int, list[tuple[int, int]]] = defaultdict(list)
        items: dict[int, set[str]] = defaultdict(set)
        for length, known in self.hashes.items():
            at, hashes = shingle_hashes(words, length)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            for i in at[known[place] == hashes].tolist():
                window = tuple(words.data[a:b] for a, b in zip(words.start[i : i + length], words.end[i : i + length], strict=True))
                if window in self.items:
                    text = int(words.text[i])
                    start = i - int(words.first[text])
                    found[text].append((start, start + length - 1))
                    items[text] |= self.items[window]
        for k, count in enumerate(np.diff(words.first).tolist()):
            yield count, merged(found.get(k, [])), items.get(k, set())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same positions as disjoint ranges in order."""
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return [(a, b) for a, b in out]


def _benchmark_blocks(benchmark: DataFrame, size: int, block_bytes: int) -> Iterator[Windows]:
    """Window sets of blocks of items that hold about ``block_bytes`` of text each."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = int(-(-total // block_bytes)) or 1
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block).collect()
        yield Windows([(r.item, r.text.encode()) for r in rows], size)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every row of ``docs`` with ``n_words``, ``spans`` of hit words and ``items`` found.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case.  A window is ``window`` consecutive words of an item, or all
    words of a shorter item; every document word inside an occurrence of a
    window is hit.  ``spans`` holds disjoint ranges of word positions, first
    and last, and ``items`` the sorted ids of the items hit (null ids are left
    out).  Null and empty texts have no words; an empty benchmark hits nothing.

    A task holds ``block_bytes`` of benchmark text at a time.  A larger
    benchmark is scanned in blocks, whose findings are joined per document.
    """
    serve_package(docs.sparkSession)
    docs = docs.drop("n_words", "spans", "items")
    names = docs.columns
    session = docs.sparkSession

    def scan(windows: Windows, source: DataFrame) -> DataFrame:
        shared = session.sparkContext.broadcast(windows)
        columns = source.columns

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            for part in slices(batches, "text"):
                counts, spans, items = zip(*shared.value.search(as_bytes(part.column("text"))), strict=True)
                spans = [[{"first": a, "last": b} for a, b in s] for s in spans]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(counts, pa.int64()), pa.array(spans, span), pa.array(map(sorted, items), pa.list_(pa.string()))],
                    [*columns, "n_words", "spans", "items"],
                )

        kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema]
        return source.mapInArrow(rows, ", ".join([*kinds, FOUND]))

    blocks = list(_benchmark_blocks(benchmark, window, block_bytes)) if block_bytes else []
    if len(blocks) == 1:
        return scan(blocks[0], docs)
    joined = None
    for windows in blocks:
        if joined is None:
            joined = scan(windows, docs)
            continue
        source = joined.withColumnsRenamed({"spans": "spans before", "items": "items before"}).drop("n_words")
        joined = scan(windows, source).select(
            *[F.col(f"`{c}`") for c in names],
            "n_words",
            F.concat("spans before", "spans").alias("spans"),
            F.array_sort(F.array_union("items before", "items")).alias("items"),
        )
    merge = F.udf(merged, "array<struct<first:long,last:long>>")
    return joined.withColumn("spans", merge("spans"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """``find_contamination`` with ``n_hit`` and ``contaminated``: some word is hit, and at least ``share`` of all."""
    found = find_contamination(docs.drop("n_hit", "contaminated"), benchmark, window)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(share).cast("decimal(10,6)"))
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """The documents that aren't contaminated, as they were."""
    return contamination_report(docs.select(F.struct("*").alias("row"), "text"), benchmark, window, share).where(~F.col("contaminated")).select("row.*")


def benchmark_contamination(spark, tables_dir: str) -> DataFrame:
    """Words, hit words and benchmark items found in every document, and whether it is contaminated."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    report = contamination_report(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
