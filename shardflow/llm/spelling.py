"""Groups of spelling variants: words one insertion, deletion or replacement apart.

A word is seen as the set of its letters, each with the number of its occurrence
(``banana`` is a1 a2 a3 b1 n1 n2).  A replacement changes two members of this set, an insertion
or deletion one.  The possible members are dealt to a few parts, two more than can
differ, and every choice of two parts gives a signature.  So near words share one with
certainty: an equi-join on signatures finds them all, and an exact comparison removes the rest.

Words of equal length that are one replacement apart also agree in their first or second
half, which goes into their signatures.  That keeps the groups small in which words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardflow.llm.executors import serve_package
from shardflow.llm.tables import written
from shardflow.llm.words import mix, range_hashes

#: Runs of Latin letters; only A-Z are lower-cased.
RUNS = "([a-zÀ-ÿ]+)"


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters in a text, with A-Z in lower case."""
    return F.regexp_extract_all(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(RUNS), F.lit(1))


def word_counts(words: DataFrame, least: int = 3, shortest: int = 5) -> DataFrame:
    """``(word, n)`` of the words of at least ``shortest`` characters that occur at least ``least`` times."""
    long = words.where(F.length("word") >= shortest)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def part_signatures(members: np.ndarray, word: np.ndarray, words: int, distance: int) -> np.ndarray:
    """For each word, hashes of every choice of two among ``distance + 2`` parts of its members."""
    parts = np.zeros((words, distance + 2), dtype=np.uint64)  # the sum of a part's members stands for them
    np.add.at(parts, (word, (members % np.uint64(distance + 2)).astype(np.int64)), mix(members))
    choices = np.array(list(combinations(range(distance + 2), 2)))
    return mix(parts[:, choices].sum(axis=2, dtype=np.uint64) + np.arange(len(choices), dtype=np.uint64))


def signatures(words: list[str]) -> np.ndarray:
    """For each word, hashes of which near words share at least one."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    end = np.cumsum(sizes)
    middle = end - sizes + sizes // 2
    halves = np.stack([range_hashes(letters + 1, end - sizes, middle), ~range_hashes(letters + 1, middle, end)], axis=1)
    word = np.repeat(np.arange(len(words)), sizes)
    order = np.lexsort((letters, word))
    letters, word = letters[order], word[order]
    first = np.append(True, (np.diff(letters) != 0) | (np.diff(word) != 0))[: len(letters)]
    place = np.arange(len(letters))
    number = place - np.maximum.accumulate(np.where(first, place, 0))
    members = mix(letters << np.uint64(32) | number.astype(np.uint64))
    size = mix(sizes.astype(np.uint64))[:, None]
    replaced = part_signatures(members, word, len(words), 2) + size
    inserted = part_signatures(members, word, len(words), 1)
    replaced = (replaced[:, :, None] ^ halves[:, None, :]).reshape(len(words), -1)
    # Of two words of different lengths, both have a signature with the length of the shorter one.
    return mix(np.concatenate([replaced, inserted ^ size, inserted ^ mix(sizes.astype(np.uint64) - np.uint64(1))[:, None]], axis=1))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)``: all pairs of distinct words exactly one edit apart, in both directions."""
    serve_package(words.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = signatures(batch.column("word").to_pylist()).view(np.int64)
            ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], ["word", "n", "signatures"])

    signed = words.select("word", "n").mapInArrow(sign, "word string, n long, signatures array<long>")
    signed = signed.select("word", "n", F.explode("signatures").alias("signature"))
    others = signed.withColumnsRenamed({"word": "near", "n": "near_n"})
    found = signed.join(others.hint("merge"), "signature").where((F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    pairs = found.select("word", "n", "near", "near_n").distinct()
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(F.struct(*pairs.columns), back)))


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """The usual form of every word in ``(word, n)``, and the root that its forms lead to.

    The form of a word is its most frequent near word (of equally frequent ones the
    first in code-point order) if that is at least ``ratio`` times as frequent, else null.  ``root``
    follows forms to the last; a word without a form is its own root.  Returns ``(word, form,
    root, n, n_near, form_n)``.  Words must be distinct and not null; an empty table gives no rows.
    """
    words = written(words)
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = written(
        words.join(best, "word", "left").select(
            "word", F.when(usual, F.col("best.form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n"),
        )
    )
    # Each pass doubles the steps taken; frequencies grow at every step, so the way ends.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        next_step = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = written(roots.join(next_step, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
