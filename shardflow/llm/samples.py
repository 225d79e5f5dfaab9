"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``folds``; null ids fall in fold -1."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(-1))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, limit: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``limit`` labelled documents outside the held-out fold.

    The sample takes the ids with the lowest hashes, so it is the same on
    every run and spread over the whole table.  At most ``limit`` narrow rows
    are broadcast to find their texts.  Null labels take no part; of several
    labels of one id the highest counts.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .where(fold(F.col("doc_id"), folds) != held_out)
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def plain_texts(docs: DataFrame, folds: int, held_out: int, limit: int) -> DataFrame:
    """``(doc_id, text)`` of at most ``limit`` documents outside the held-out fold, whatever their labels."""
    chosen = (
        docs.select("doc_id")
        .where(F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), folds) != held_out))
        .distinct()
        .orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
