"""Quality classifier learnt from trusted positives and unlabelled text.

A small neural network scores shape features of a text (character classes,
word lengths, repetition).  It is trained by positive-unlabelled learning: the
risk of the unlabelled texts minus the share that positives explain, under an
estimated class prior, held at or above zero so that the network can't overfit
the unlabelled texts.  A logistic calibration on the labelled sample turns its
output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shardflow.llm.executors import serve_package
from shardflow.llm.samples import fold, labelled_texts, plain_texts
from shardflow.llm.words import as_bytes, find_words, slices

#: Character classes whose shares are features: A-Z, digits, marks seldom found in prose, "!" and "?", "|", other punctuation, line breaks, non-ASCII bytes.
CLASSES = (
    bytes(range(65, 91)),
    b"0123456789",
    b"#$%&*@^~<>{}[]\\=+_",
    b"!?",
    b"|",
    b".,;:'\"()-/",
    b"\n\r",
    bytes(range(128, 256)),
)
#: White space separates words here; everything else belongs to them.
_SPACES = bytes(32 if b == 32 or 9 <= b <= 13 else b for b in range(256))


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row of features per text; an empty text has zeros."""
    words = find_words(texts, _SPACES)
    codes = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.float64, count=len(texts))
    kind = np.zeros(256, dtype=np.uint8)
    for k, members in enumerate(CLASSES, 1):
        kind[list(members)] = k
    owner = np.repeat(np.arange(len(texts)), lengths.astype(np.int64) + 1)
    width = len(CLASSES) + 1
    counts = np.bincount(owner * width + kind[codes], minlength=len(texts) * width).reshape(-1, width)
    n_words = np.diff(words.first).astype(np.float64)
    some_words, some_bytes = np.maximum(n_words, 1), np.maximum(lengths, 1)
    again = np.zeros(len(words.hash), dtype=bool)
    if len(again) > 1:
        again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    per_text = lambda x: np.bincount(words.text, x, minlength=len(texts))
    order = np.lexsort((words.hash, words.text))
    h, t = words.hash[order], words.text[order]
    fresh = np.ones(len(h), dtype=np.float64)
    if len(h) > 1:
        fresh[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    distinct = np.bincount(t, fresh, minlength=len(texts))
    long_word = (words.end - words.start > 30).astype(np.float64)
    return np.column_stack(
        [
            counts[:, 1:] / some_bytes[:, None],
            lengths / some_words / 20,
            np.log1p(n_words) / 10,
            per_text(again.astype(np.float64)) / some_words,
            np.log(np.maximum(distinct, 1)) / np.log(some_words + 1),
            per_text(long_word) / some_words,
        ]
    )


class QualityModel(NamedTuple):
    """Feature scaling, network weights and calibration."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    slope: float
    offset: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        x = np.tanh(np.column_stack([x, np.ones(len(x))]) @ self.hidden)
        return np.column_stack([x, np.ones(len(x))]) @ self.output

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(features) + self.offset, -30, 30)))


def adam_step(weights: list[np.ndarray], gradient: list[np.ndarray], first: list[np.ndarray], second: list[np.ndarray], step: int, rate: float) -> None:
    """Step number ``step``, from 1, of Adam, in place; ``first`` and ``second`` hold the running moments, zeros before it."""
    for w, g, a, b in zip(weights, gradient, first, second, strict=True):
        a += 0.1 * (g - a)
        b += 0.001 * (g * g - b)
        w -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)


def _adam(weights: list[np.ndarray], gradient, steps: int, rate: float) -> None:
    """Minimise in place with Adam; ``gradient(weights)`` returns one array per weight."""
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        adam_step(weights, gradient(weights), first, second, step, rate)


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, width: int = 12, steps: int = 600
) -> QualityModel:
    """Fit the network by the non-negative positive-unlabelled risk with sigmoid loss."""
    everything = np.vstack([positive, unlabelled])
    mean, scale = everything.mean(0), everything.std(0) + 1e-3
    ready = lambda x: np.column_stack([np.clip((x - mean) / scale, -8, 8), np.ones(len(x))])
    p, u = ready(positive), ready(unlabelled)
    rng = np.random.default_rng(7)
    weights = [rng.normal(0, 0.3, (p.shape[1], width)), rng.normal(0, 0.3, width + 1)]

    def forward(x, w):
        h = np.tanh(x @ w[0])
        h1 = np.column_stack([h, np.ones(len(h))])
        return h1, 1 / (1 + np.exp(-np.clip(h1 @ w[1], -30, 30)))

    def backward(x, h1, w, g):
        return [x.T @ ((g[:, None] * w[1][:-1]) * (1 - h1[:, :-1] ** 2)), h1.T @ g]

    def gradient(w):
        hp, sp = forward(p, w)
        hu, su = forward(u, w)
        slope_p, slope_u = sp * (1 - sp) / len(p), su * (1 - su) / len(u)
        # The loss of calling x positive is 1 - s(x), of calling it negative s(x).
        negative = su.mean() - prior * sp.mean()
        if negative >= 0:
            gp, gu = -2 * prior * slope_p, slope_u
        else:  # the estimated negative risk fell below zero: step back from the overfitted side
            gp, gu = prior * slope_p, -slope_u
        a, b = backward(p, hp, w, gp), backward(u, hu, w, gu)
        return [x + y + 1e-5 * z for x, y, z in zip(a, b, w, strict=True)]

    _adam(weights, gradient, steps, 0.02)
    return QualityModel(mean, scale, weights[0], weights[1], 1.0, 0.0)


def fit_logistic(inputs: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a slight penalty on their size."""
    weights = [np.zeros(inputs.shape[1])]
    _adam(weights, lambda w: [inputs.T @ (1 / (1 + np.exp(-np.clip(inputs @ w[0], -30, 30))) - label) / len(label) + 1e-4 * w[0]], 1500, 0.05)
    return weights[0]


def calibrated(model: QualityModel, features: np.ndarray, label: np.ndarray) -> QualityModel:
    """The model with a logistic calibration of its output fitted to labelled rows."""
    raw = model.raw(features)
    slope, offset = fit_logistic(np.column_stack([raw, np.ones(len(raw))]), label)
    return model._replace(slope=max(float(slope), 1e-3), offset=float(offset))


def _feature_rows(texts: DataFrame, columns: list[str]) -> tuple[np.ndarray, pd.DataFrame]:
    """Features of a bounded sample, computed by tasks and gathered with ``columns``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            features = text_features(as_bytes(part.column("text")))
            listed = pa.FixedSizeListArray.from_arrays(pa.array(features.ravel()), features.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), listed], [*columns, "features"])

    serve_package(texts.sparkSession)
    kinds = {f.name: f.dataType.simpleString() for f in texts.schema}
    found = texts.select(*columns, "text").mapInArrow(rows, ", ".join([*(f"{c} {kinds[c]}" for c in columns), "features array<double>"])).toPandas()
    found = found.sort_values(columns, kind="stable")
    return np.array(found["features"].tolist(), dtype=np.float64), found


def train_quality(
    docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, max_labelled: int = 20_000, max_unlabelled: int = 20_000
) -> QualityModel | None:
    """Fit the classifier on bounded samples outside the held-out fold.

    At most ``max_labelled`` labelled and ``max_unlabelled`` other documents
    are used; the driver receives only their features.  The class prior is the
    smoothed share of positives among the labelled ones.  Without any labelled
    positive there is nothing to learn and the result is None.
    """
    features, rows = _feature_rows(labelled_texts(docs, labels, "quality", folds, held_out, max_labelled), ["doc_id", "label"])
    label = rows["label"].to_numpy(dtype=np.float64)
    if not (label > 0).any():
        return None
    unlabelled, _ = _feature_rows(plain_texts(docs, folds, held_out, max_unlabelled), ["doc_id"])
    prior = (label.sum() + 1) / (len(label) + 2)
    return calibrated(fit_positive_unlabelled(features[label > 0], unlabelled, prior), features, label)


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = 0.7) -> DataFrame:
    """All columns of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are read, nulls as empty ones.  Columns of those names are
    replaced.  Without a model (None) every score is 0.5.
    """
    serve_package(docs.sparkSession)
    docs = docs.drop("score", "predicted")
    names = docs.columns

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            features = text_features(as_bytes(part.column("text")))
            score = np.full(len(features), 0.5) if model is None else model.score(features)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score)], [*names, "score"])

    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    return docs.mapInArrow(rows, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality score and decision of every document, with its fold marked."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", "predicted"
    )
