"""Passage deduplication: delete runs of lines that repeat earlier text.

Texts are cut into short lines, and every line is hashed.  Winnowing selects
some of the line runs as fingerprints, so that any longer repeated passage
shares at least one.  Around fingerprints that occur more than once, every run of
lines that is just long enough to count is hashed and joined to its first
occurrence, and all later ones are deleted.  So it doesn't matter where parts of
a passage were seen before.  Copies of a whole text are found by its hash and
spared these steps.
"""


from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardflow.llm.executors import serve_package
from shardflow.llm.tables import few_ids, having, stored
from shardflow.llm.words import Words, as_bytes, find_words, mix, range_hashes, slices

_SPACES = bytes(32 if b == 32 or 9 <= b <= 13 else b for b in range(256))
_CLOSING = np.zeros(256, dtype=bool)
_CLOSING[list(b".,;:!?|")] = True


def line_starts(words: Words, raw: np.ndarray) -> np.ndarray:
    """Index of the first word of every line.

    A line ends at a line break, after closing punctuation, and after one word
    in four, chosen by its hash.  So a passage falls into the same lines
    wherever it stands, also in the midst of a sentence.
    """
    if not len(words.hash):
        return np.empty(0, dtype=np.int64)
    breaks = np.cumsum(raw == 10)
    new = np.ones(len(words.hash), dtype=bool)
    new[1:] = (
        (words.text[1:] != words.text[:-1])
        | (breaks[words.start[1:]] != breaks[words.end[:-1] - 1])
        | _CLOSING[raw[words.end[:-1] - 1]]
        | (words.hash[:-1] & np.uint64(3) == 0)
    )
    return np.flatnonzero(new)


def winnow(hashes: np.ndarray, text: np.ndarray, window: int) -> np.ndarray:
    """Indices of the lowest hash of every ``window`` neighbours within one text; all of a shorter text count as one window."""
    count = len(hashes)
    if not count:
        return np.empty(0, dtype=np.int64)
    window = min(window, count)
    best = np.lib.stride_tricks.sliding_window_view(hashes, window).argmin(1) + np.arange(count - window + 1)
    whole = text[: count - window + 1] == text[window - 1 :]
    chosen = [best[whole]]
    first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    size = np.diff(np.append(first, count))
    chosen.append(np.array([a + hashes[a : a + n].argmin() for a, n in zip(first, size, strict=True) if n < window], dtype=np.int64))
    return np.unique(np.concatenate(chosen))


class Lines(NamedTuple):
    """Lines of a list of texts, in order: hash, text index and first word; text k has those from ends[k] to ends[k + 1]."""

    words: Words
    hash: np.ndarray
    text: np.ndarray
    word: np.ndarray
    ends: np.ndarray

    def prints(self, run: int) -> np.ndarray:
        """Hash of the ``run`` lines from each line on."""
        total = np.zeros(max(len(self.hash) - run + 1, 0), dtype=np.uint64)
        for k in range(run):
            total = mix(total + self.hash[k : k + len(total)])
        return total

    def fingerprints(self, run: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Winnowed hashes of ``run`` lines each, the line within its text where each starts, and the ends by text."""
        total = self.prints(run)
        inside = np.flatnonzero(self.text[: len(total)] == self.text[run - 1 :][: len(total)])
        chosen = inside[winnow(total[inside], self.text[inside], window)]
        owner = self.text[chosen]
        return total[chosen].view(np.int64), chosen - self.ends[owner], np.searchsorted(owner, np.arange(len(self.ends)))

    def runs(self, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """First line and the line after the last of the shortest runs of ``min_words`` words from each line on and up to each line.

        Together they cover each line of any longer run.
        """
        edge = np.append(self.word, len(self.words.hash))
        line = np.arange(len(self.hash))
        stop = np.searchsorted(edge, edge[:-1] + min_words)
        ahead = stop <= self.ends[self.text + 1]
        start = np.searchsorted(edge, edge[1:] - min_words, "right") - 1
        back = start >= self.ends[self.text]
        both = np.concatenate([line[ahead] << 32 | stop[ahead], start[back] << 32 | line[back] + 1])
        both = np.unique(both)
        return both >> 32, both & 0xFFFFFFFF

    def may_repeat(self, start: np.ndarray, stop: np.ndarray, marks: np.ndarray, run: int, window: int) -> np.ndarray:
        """Whether each range can be part of a repeated passage, given the lines where repeated fingerprints start.

        Every window within a repeated passage selects a repeated fingerprint.
        A range shorter than a window needs one around it, and in a text shorter
        than that any fingerprint will do.
        """
        count, span = len(self.hash), run + window - 1
        marked = np.zeros(count, dtype=bool)
        marked[marks[marks < count]] = True
        good = np.zeros(count, dtype=bool)
        if count >= span:
            best = np.lib.stride_tricks.sliding_window_view(self.prints(run), window).argmin(1) + np.arange(count - span + 1)
            good[: len(best)] = marked[best] & (self.text[: len(best)] == self.text[span - 1 :])
        upto, seen = (np.append(0, np.cumsum(x)) for x in (good, marked))
        first, last = self.ends[self.text[start]], self.ends[self.text[start] + 1]
        after = np.maximum(stop - span + 1, first)
        within = upto[np.maximum(after, start)] - upto[start] == after - start
        around = upto[start + 1] > upto[np.maximum(stop - span, first)]
        return np.where(last - first < span, seen[last] > seen[first], np.where(stop - start >= span, within, around))


def find_lines(texts: list[bytes]) -> Lines:
    """Cut texts into lines and hash the words of each."""
    words = find_words(texts, _SPACES)
    raw = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    start = line_starts(words, raw)
    place = np.arange(len(words.hash)) - np.repeat(start, np.diff(np.append(start, len(words.hash))))
    mixed = mix(words.hash + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    hashes = mix(np.add.reduceat(mixed, start)) if len(start) else mixed
    owner = words.text[start]
    return Lines(words, hashes, owner, start, np.searchsorted(owner, np.arange(len(texts) + 1)))


def repeated_passages(docs: DataFrame, min_words: int = 36, run: int = 4, window: int = 7) -> DataFrame:
    """Line ranges that repeat earlier text: ``(doc_id, text_hash, cuts)``, one row per document that has some.

    Each cut holds its first line, the line after its last, and ``source``, the
    id of the first document with that text.  Earlier is a lower ``doc_id``, or
    a lower position in the same document.  Cuts have ``min_words`` words or
    little more and overlap; together they cover every repeated passage of at
    least ``min_words`` words and ``run + window - 1`` whole lines.  A copy of a
    whole text has one cut, and its source is the first copy.
    Rows that share a ``doc_id`` are no repeats of each other.  Documents with a
    null id or without words take no part.
    """
    serve_package(docs.sparkSession)
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text"
    )

    def lists(values: np.ndarray, ends: np.ndarray, kind: type) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.astype(kind)))

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            lines = find_lines(as_bytes(part.column("text")))
            prints, line, ends = lines.fingerprints(run, window)
            listed = [pa.array(np.diff(x).astype(np.int32)) for x in (lines.words.first, lines.ends)]
            columns = [*(part.column(c) for c in ("doc_id", "text_hash")), *listed, lists(prints, ends, np.int64), lists(line, ends, np.int32)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_words", "n_lines", "prints", "lines"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            lines = find_lines(as_bytes(part.column("text")))
            start, stop = lines.runs(min_words)
            places = part.column("places")
            marks = np.unique(places.flatten().to_numpy() + np.repeat(lines.ends[:-1], places.value_lengths().to_numpy()))
            near = lines.may_repeat(start, stop, marks, run, window)
            start, stop = start[near], stop[near]
            owner = lines.text[start]
            ends, base = np.searchsorted(owner, np.arange(part.num_rows + 1)), lines.ends[owner]
            hashes, span = range_hashes(lines.hash, start, stop), start - base << 32 | stop - base
            order = np.argsort(hashes, kind="stable")
            again = np.zeros(len(order), dtype=bool)
            again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
            columns = [lists(hashes.view(np.int64), ends, np.int64), lists(span, ends, np.int64), lists(again, ends, bool)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_hash"), *columns], ["doc_id", "text_hash", "run", "span", "again"])

    signed = stored(texts.mapInArrow(fingerprints, "doc_id long, text_hash long, n_words int, n_lines int, prints array<long>, lines array<int>"))
    whole = signed.where(F.col("n_words") >= min_words).select("doc_id", "text_hash", "n_lines")
    same = whole.groupBy("text_hash").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("last > source")
    copies = stored(whole.join(stored(same.select("text_hash", "source")), "text_hash").where("doc_id > source").distinct())

    prints = signed.select("doc_id", "text_hash", F.explode(F.arrays_zip("prints", "lines")).alias("x")).select(
        F.col("x.prints").alias("print"), "doc_id", "text_hash", F.col("x.lines").alias("line")
    )
    # A fingerprint that only copies of one text share, once in each, tells nothing that the copies don't.
    place = F.col("text_hash").bitwiseXOR(F.col("line"))
    repeated = prints.groupBy("print").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low != high").select("print")
    few = few_ids(repeated)
    places = prints.join(repeated if few is None else few, "print").groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("places"))
    places = stored(places.join(copies, ["doc_id", "text_hash"], "left_anti"))
    runs = (
        stored(
            having(texts, "doc_id", places.select("doc_id"))
            .join(places, ["doc_id", "text_hash"])
            .mapInArrow(hashed, "doc_id long, text_hash long, run array<long>, span array<long>, again array<boolean>")
        )
        .select("doc_id", "text_hash", F.explode(F.arrays_zip("run", "span", "again")).alias("x"))
        .select("doc_id", "text_hash", "x.*")
    )
    known = runs.groupBy("run").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"), F.max("again").alias("twice"))
    first = stored(known.where("last > source or twice").select("run", "source"))
    later = runs.join(first, "run").where("doc_id > source or again")
    cut = lambda start, stop, source: F.struct(start.cast("int").alias("from"), stop.cast("int").alias("to"), source.alias("source")).alias("cut")
    span = F.col("span")
    parts = later.select("doc_id", "text_hash", cut(F.shiftright(span, 32), span.bitwiseAND(0xFFFFFFFF), F.col("source")))
    copied = copies.select("doc_id", "text_hash", cut(F.lit(0), F.col("n_lines"), F.col("source")))
    return parts.union(copied).groupBy("doc_id", "text_hash").agg(F.collect_set("cut").alias("cuts"))


def without(texts: list[bytes], owner: np.ndarray, start: np.ndarray, stop: np.ndarray) -> list[bytes]:
    """Each text without its line ranges; range k is cut from text ``owner[k]``, and ranges may overlap."""
    lines = find_lines(texts)
    count = len(lines.hash) + 1
    base = lines.ends[owner]
    open_ = np.cumsum(np.bincount(base + start, minlength=count) - np.bincount(base + stop, minlength=count))
    gone = open_[: len(lines.hash)] > 0
    new = np.append(True, lines.text[1:] != lines.text[:-1])[: len(gone)]
    before, after = np.append(False, gone[:-1])[: len(gone)] & ~new, np.append(gone[1:] & ~new[1:], False)[: len(gone)]
    first, last = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after)
    at = np.append(lines.words.start[lines.word], 0)
    inside = np.append(~new, False)[last + 1]
    kept, done = [[] for _ in texts], [0] * len(texts)
    for k, a, b, more in zip(lines.text[first].tolist(), at[first].tolist(), at[last + 1].tolist(), inside.tolist(), strict=True):
        offset = int(lines.words.offset[k])
        kept[k].append(texts[k][done[k] : a - offset])
        done[k] = b - offset if more else len(texts[k])
    return [b"".join([*parts, text[end:]]) for parts, text, end in zip(kept, texts, done, strict=True)]


def remove_repeats(docs: DataFrame, min_words: int = 36) -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages cut from ``text``.

    A passage counts from ``min_words`` words of whole lines on.  Its
    surroundings may hide a line of a few words at either end, so the default
    finds passages of over 50 words.  ``removed_bytes`` tells how much went (0:
    the text is as it was) and ``repeats_of`` lists the documents that had the
    passages before.  Every passage stays once, in the document with the lowest
    id.  A copied document is left empty.  See :func:`repeated_passages`.
    """
    docs = docs.drop("removed_bytes", "repeats_of")
    cuts = stored(repeated_passages(docs, min_words))
    few = few_ids(cuts.select("doc_id"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    if few is None:
        marked = rows.withColumn("some", F.lit(True))
    else:
        marked = rows.join(few.withColumn("some", F.lit(True)), "doc_id", "left").withColumn("some", F.coalesce("some", F.lit(False)))

    @F.arrow_udf("string")
    def clean(text: pa.Array, cuts: pa.Array) -> pa.Array:
        found = []
        for part in slices([pa.RecordBatch.from_arrays([text, cuts], ["text", "cuts"])], "text"):
            ranges = part.column("cuts")
            owner, listed = np.repeat(np.arange(part.num_rows), ranges.value_lengths().to_numpy()), ranges.flatten()
            found += without(as_bytes(part.column("text")), owner, *(listed.field(c).to_numpy() for c in ("from", "to")))
        return pa.array(found, pa.binary()).cast(pa.string())

    joined = marked.where("some").withColumn("text_hash", F.xxhash64("row.text")).join(cuts, ["doc_id", "text_hash"], "left")
    cut = joined.where("cuts is not null").withColumn("clean", clean("row.text", "cuts"))
    same = joined.where("cuts is null").select("row").union(marked.where("not some").select("row"))
    return cut.select(
        *[F.col("clean" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns],
        (F.octet_length("row.text") - F.octet_length("clean")).alias("removed_bytes"),
        F.array_sort(F.array_distinct("cuts.source")).alias("repeats_of"),
    ).union(same.select("row.*", F.lit(0), F.array().cast("array<long>")))


def deduplicated_passages(spark, tables_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier one holds, how much went, and where it still stands."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
