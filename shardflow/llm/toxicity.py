"""Toxic passages: maximum-scoring segments of word log-odds.

Words, and the beginnings of words, get the log-odds of standing in a toxic
text, shrunk by a Dirichlet prior.  Ordinary words count slightly against.  A
linear scan finds every passage whose sum is highest, extreme-value theory says
how surprising each is in plain text of that length, and a logistic function of
these surprises gives the text's score.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardflow.llm.executors import serve_package
from shardflow.llm.quality import fit_logistic
from shardflow.llm.samples import fold, labelled_texts
from shardflow.llm.words import LETTERS, as_bytes, slices

#: Lengths, in bytes, of the word beginnings that are features beside whole words.
STEMS = (5, 6, 7, 8)
#: What an ordinary word adds to a passage's score.
DRIFT = -0.1
MEMO_WORDS = 300_000


def features(word: bytes) -> list[bytes]:
    """The word and its longer beginnings, marked by a star."""
    return [word, *(word[:n] + b"*" for n in STEMS if len(word) > n)]


def segments(places: list[int], scores: list[float], drift: float = DRIFT) -> list[tuple[float, int, int]]:
    """All maximal scoring segments ``(score, first, last)`` of a sequence that is ``drift`` but for the given places.

    Linear scan by Ruzzo and Tompa; segments are disjoint, and none can be
    lengthened or shortened to score more.
    """
    # Sums before and after, first and last place, and where the last segment with a lower sum before it stands.
    stack: list[tuple[float, float, int, int, int]] = []
    total, at = 0.0, 0
    for place, score in zip(places, scores, strict=True):
        total += drift * (place - at)
        before, total, at, first = total, total + score, place + 1, place
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][0] >= before:
                j = stack[j][4]
            if j < 0 or stack[j][1] >= total:
                stack.append((before, total, first, place, j))
                break
            before, first = stack[j][0], stack[j][2]
            del stack[j:]
    return [(r - l, a, b) for l, r, a, b, _ in stack]


class ToxicityModel(NamedTuple):
    """Log-odds of listed features, extreme-value parameters and logistic weights."""

    terms: dict[bytes, float]
    decay: float
    density: float
    weights: np.ndarray

    def evidence(self, words: list[bytes], memo: dict[bytes, float]) -> tuple[float, float, list[tuple[float, int, int]]]:
        """Surprise of the best passage, that of all significant ones together, and these passages."""
        scores = list(map(memo.get, words))
        if None in scores:
            for k, known in enumerate(scores):
                if known is None:
                    listed = [self.terms[f] for f in features(words[k]) if f in self.terms]
                    if len(memo) >= MEMO_WORDS:
                        memo.clear()
                    scores[k] = memo[words[k]] = max(listed, default=0.0)
        places = [k for k, s in enumerate(scores) if s]
        found = []
        for score, a, b in segments(places, [scores[k] for k in places]):
            # The number of passages this good expected in plain text of this length.
            expected = self.density * len(words) * np.exp(-self.decay * score)
            surprise = -np.log(max(-np.expm1(-expected), 1e-300))
            if surprise > 0.7:
                found.append((float(surprise), a, b))
        return max((s for s, _, _ in found), default=0.0), sum(s for s, _, _ in found), found

    def probability(self, best: np.ndarray, total: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_inputs(best, total) @ self.weights, -30, 30)))


def _inputs(best: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(best), np.log1p(total), np.minimum(best, 10) / 5, np.ones(len(best))])


def _words(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def train_toxicity(
    docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1, max_labelled: int = 20_000, prior_weight: float = 500.0, max_terms: int = 20_000
) -> ToxicityModel | None:
    """Fit the model on at most ``max_labelled`` labelled documents outside the held-out fold.

    Tasks count the words of the sample; the driver gets the ``max_terms``
    features that speak most clearly for toxic text, and two figures per
    document.  A text that occurs several times counts once.  None without both
    toxic and other documents.
    """
    serve_package(docs.sparkSession)
    sample = labelled_texts(docs, labels, "toxic", folds, held_out, max_labelled).groupBy("text").agg(F.max("label").alias("label"), F.min("doc_id").alias("doc_id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 4 << 20):
            toxic, plain = Counter(), Counter()
            for text, label in zip(as_bytes(part.column("text")), part.column("label").to_pylist(), strict=True):
                words = set(_words(text))  # a word repeated in one text says no more than once
                counts = toxic if label else plain
                counts[b""] += len(words)
                for word in words:
                    counts.update(features(word))
            terms = list(toxic | plain)
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.binary()), pa.array([toxic[t] for t in terms], pa.int64()), pa.array([plain[t] for t in terms], pa.int64())], ["term", "toxic", "plain"]
            )

    counts = sample.mapInArrow(count, "term binary, toxic long, plain long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain"))
    size = counts.where(F.octet_length("term") == 0).first()
    if size is None or not size.toxic or not size.plain:
        return None
    everything = size.toxic + size.plain
    # Half an occurrence more keeps a rare word that no plain text has from looking certain.
    prior = (F.col("toxic") + F.col("plain")) * F.lit(prior_weight / everything) + 0.5
    odds = lambda c, n: F.log((F.col(c) + prior) / (F.lit(n + prior_weight) - F.col(c) - prior))
    deviation = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("plain") + prior))
    listed = (
        counts.where("octet_length(term) > 0 and toxic >= 3")
        .withColumn("odds", odds("toxic", size.toxic) - odds("plain", size.plain))
        .withColumn("clear", F.col("odds") / deviation)
        .where("clear > 3 and odds > 1")
        .orderBy(F.desc("clear"), "term")
        .limit(max_terms)
        .toPandas()
    )
    terms = {bytes(t): float(o) for t, o in zip(listed["term"], listed["odds"], strict=True)}
    # In plain text the chance of a score s is p(s); the sum of p(s) exp(decay * s) over all words is 1.
    share = np.array(listed["plain"] + 0.5, dtype=float) / size.plain
    score, rest = np.array(listed["odds"], dtype=float), max(1 - share.sum(), 0.5)
    low, high = 1e-6, 10.0
    for _ in range(60):
        decay = (low + high) / 2
        low, high = (decay, high) if (share * np.exp(np.minimum(decay * score, 50))).sum() + rest * np.exp(decay * DRIFT) < 1 else (low, decay)
    model = ToxicityModel(terms, max(low, 0.05), float(min(max(share.sum(), 1e-6), 1)), np.zeros(4))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[bytes, float] = {}
        for part in slices(batches, "text"):
            found = [model.evidence(_words(t), memo)[:2] for t in as_bytes(part.column("text"))]
            best, total = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), pa.array(best, pa.float64()), pa.array(total, pa.float64())], ["doc_id", "label", "best", "total"])

    rows = sample.select("doc_id", "label", "text").mapInArrow(judge, "doc_id long, label int, best double, total double").toPandas().sort_values("doc_id")
    return model._replace(weights=fit_logistic(_inputs(rows["best"].to_numpy(), rows["total"].to_numpy()), rows["label"].to_numpy(dtype=float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.7) -> DataFrame:
    """All columns of ``docs`` with ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``passages``.

    ``passages`` lists the first and last word of each significant passage and
    its surprise.  Whole texts are read, nulls as empty ones; columns of those
    names are replaced.  Without a model (None) every score is 0.
    """
    serve_package(docs.sparkSession)
    docs = docs.drop("score", "predicted", "passages")
    names = docs.columns
    kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("surprise", pa.float64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[bytes, float] = {}
        for part in slices(batches, "text"):
            found = [model.evidence(_words(t), memo) if model else (0.0, 0.0, []) for t in as_bytes(part.column("text"))]
            best, total, passages = zip(*found, strict=True)
            score = model.probability(np.array(best), np.array(total)) if model else np.zeros(len(found))
            listed = [[{"first": a, "last": b, "surprise": s} for s, a, b in p] for p in passages]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score), pa.array(listed, kind)], [*names, "score", "passages"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    scored = docs.mapInArrow(rows, ", ".join([*kinds, "score double", "passages array<struct<first:long,last:long,surprise:double>>"]))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity score, decision and toxic passages of every document, with its fold marked."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    held_out = (fold(F.col("doc_id"), 3) == 1).alias("held_out")
    return score_toxicity(docs.select("doc_id", "text"), model).select("doc_id", held_out, "score", "predicted", "passages")
