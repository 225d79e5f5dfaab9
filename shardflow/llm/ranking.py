"""Ranked lexical search over length-stratified indexes.

A document's score for a query is a sum over the query's terms of a weight, which
falls with the number of documents that hold the term, times an impact, which
depends only on the term's occurrences (tf) and on a normaliser m of the document's length.
Each task indexes the documents it reads, one bounded segment after another: documents
are grouped by equal m into strata, the postings of a term by stratum and tf.  So an
impact is computed once for all postings that share m and tf, and the highest tf
of every term bounds the scores of a stratum.  A query visits the strata in order of
their bounds and stops where no document can reach its best results any more.

Two passes read the texts, one for the statistics and one for the search.  Only counts
and each segment's best results leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shardflow.llm.executors import serve_package
from shardflow.llm.tables import written
from shardflow.llm.words import as_bytes, find_words, slices

SEGMENT_POSTINGS = 2_000_000
BLOCK_BYTES = 4 << 20  # text of the queries that are searched for together


def _ranges(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    size = stop - start
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def term_counts(texts: list[bytes], known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text, and ``(text, term, occurrences)`` of the sorted ``known`` term hashes."""
    words = find_words(texts)
    term = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
    hit = known[term] == words.hash
    pair, count = np.unique(words.text[hit] * len(known) + term[hit], return_counts=True)
    return np.diff(words.first), pair // len(known), pair % len(known), count


class Queries:
    """Queries as lists of terms, with all their terms in order of their hashes."""

    def __init__(self, texts: list[str | None]):
        words = find_words([(t or "").encode() for t in texts])
        self.terms, term = np.unique(words.hash, return_inverse=True)
        self.weights = np.zeros(len(self.terms), dtype=np.int64)
        self.parts = []
        for first, last in zip(words.first[:-1], words.first[1:], strict=True):
            self.parts.append(np.unique(term[first:last], return_counts=True))  # repeated terms count again

    def weigh(self, documents: int, holding: dict[int, int]) -> None:
        """Set the weights from the number of documents and, by term, of those that hold it."""
        for term in range(len(self.terms)):
            self.weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(term, 0) + 1)))


class Segment:
    """The index of some documents for the terms of some queries."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, terms: int):
        self.ids = ids
        levels, stratum = np.unique(m, return_inverse=True)
        self.strata, self.sizes = len(levels), np.bincount(stratum)
        order = np.lexsort((tf, stratum[doc], term))
        self.doc, term, tf = doc[order], term[order], tf[order]
        level = stratum[self.doc]
        new_group = np.append(True, (np.diff(term) != 0) | (np.diff(level) != 0))[: len(term)]
        new_run = new_group | np.append(True, np.diff(tf) != 0)[: len(term)]
        run = np.flatnonzero(new_run)
        impact = 1_000_000_000 * tf[run] // (1000 * tf[run] + 8 * levels[level[run]])
        self.impact = np.repeat(impact, np.diff(np.append(run, len(term))))
        # A group holds the postings of one term in one stratum; its last posting has the highest impact.
        self.start = np.flatnonzero(new_group)
        self.stop = np.append(self.start[1:], len(term))[: len(self.start)]
        self.level = level[self.start]
        self.highest = self.impact[self.stop - 1]
        self.groups = np.searchsorted(term[self.start], np.arange(terms + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents with a score above 0; equal scores by ascending id."""
        first, last = self.groups[terms], self.groups[terms + 1]
        group = _ranges(first, last)
        weight = np.repeat(weights, last - first)
        bound = np.zeros(self.strata, dtype=np.int64)
        np.add.at(bound, self.level[group], weight * self.highest[group])
        visits = np.argsort(-bound, kind="stable")
        visits = visits[bound[visits] > 0]
        ids, scores = np.empty(0, dtype=self.ids.dtype), np.empty(0, dtype=np.int64)
        documents = np.cumsum(self.sizes[visits])
        at, reach = 0, 50 * k
        while at < len(visits):
            if len(scores) == k and bound[visits[at]] < scores[-1]:
                break
            to = max(at + 1, int(np.searchsorted(documents, reach, "right")))
            chosen = np.zeros(self.strata, dtype=bool)
            chosen[visits[at:to]] = True
            here = chosen[self.level[group]]
            start, stop = self.start[group[here]], self.stop[group[here]]
            posting = _ranges(start, stop)
            score = np.zeros(len(self.ids), dtype=np.int64)
            np.add.at(score, self.doc[posting], self.impact[posting] * np.repeat(weight[here], stop - start))
            found = np.flatnonzero(score >= (scores[-1] if len(scores) == k else 1))
            ids, scores = np.append(ids, self.ids[found]), np.append(scores, score[found])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
            at, reach = to, 4 * reach
        return ids, scores


def _statistics(docs: DataFrame, queries: Queries) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, all their terms, and the documents that hold each term of the queries."""
    known = docs.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = total = 0
        holding = np.zeros(len(known.value), dtype=np.int64)
        for part in slices(batches, "text"):
            sizes, _, term, _ = term_counts(as_bytes(part.column("text")), known.value)
            documents, total = documents + np.count_nonzero(sizes), total + int(sizes.sum())
            holding += np.bincount(term, minlength=len(holding))
        terms = np.append([-2, -1], np.arange(len(holding)))
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(np.append([documents, total], holding))], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {r["term"]: r["n"] for r in rows}
    return found.pop(-2, 0), found.pop(-1, 0), found


def _search(docs: DataFrame, queries: Queries, documents: int, total: int, k: int, segment_postings: int) -> DataFrame:
    """The best results of every query in every segment: ``(query, doc_id, score)``."""
    asked = docs.sparkSession.sparkContext.broadcast(queries)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = asked.value
        ids, lengths, postings, held, count = [], [], [], 0, 0

        def results() -> pa.RecordBatch:
            doc, term, tf = (np.concatenate(c) for c in zip(*postings, strict=True))
            m = 100 - 75 + 75 * np.concatenate(lengths) * documents // total
            segment = Segment(np.concatenate(ids), m, doc, term, tf, len(queries.terms))
            found = [segment.best(terms, queries.weights[terms] * repeats, k) for terms, repeats in queries.parts]
            query = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            columns = [query, *(np.concatenate(c) for c in zip(*found, strict=True))]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "doc_id", "score"])

        for part in slices(batches, "text"):
            sizes, doc, term, tf = term_counts(as_bytes(part.column("text")), queries.terms)
            ids.append(part.column("doc_id").to_numpy(zero_copy_only=False))
            lengths.append(sizes)
            postings.append((doc + held, term, tf))
            held, count = held + len(sizes), count + len(doc)
            if count >= segment_postings:
                yield results()
                ids, lengths, postings, held, count = [], [], [], 0, 0
        if count:
            yield results()

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return rows.mapInArrow(find, "query long, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterator[list]:
    """The rows of ``items`` in blocks of bounded text."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append(row)
        size += len(row["text"] or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, k: int = 10, segment_postings: int = SEGMENT_POSTINGS) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for the ``text`` of every item.

    ``docs`` has an integer ``doc_id`` and a ``text``, ``items`` an ``item_id`` and a ``text``; other
    columns are ignored.  Returns ``(item_id, rank, doc_id, score)``; equal scores rank
    by ascending ``doc_id``.  Null texts have no terms.  Every row of ``docs`` is a document
    of its own, also if it repeats another; rows without a ``doc_id`` count in the
    statistics only.  Repeated items are answered once.  Terms are compared by 64-bit hashes.

    Items are searched for in blocks of some megabytes of text, each in two passes over the
    documents, so any number of them fits into memory.  A segment of the index holds about
    ``segment_postings`` postings of their terms.
    """
    spark = docs.sparkSession
    serve_package(spark)
    items = items.select("item_id", "text").distinct()
    out = spark.createDataFrame([], StructType([items.schema["item_id"], *(StructField(c, LongType()) for c in ("doc_id", "score", "rank"))]))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    for block in _blocks(items):
        queries = Queries([r["text"] for r in block])
        if not len(queries.terms):
            continue
        documents, total, holding = _statistics(docs, queries)
        queries.weigh(documents, holding)
        found = _search(docs, queries, documents, total, k, segment_postings).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(block)], StructType([StructField("query", LongType()), items.schema["item_id"]]))
        out = out.union(written(found.join(names, "query").select("item_id", "doc_id", "score", F.col("rank").cast("long"))))
    return out.select("item_id", F.col("rank").cast("int"), "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
