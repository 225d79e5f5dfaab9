"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

A text is the bag of its runs of five words.  BagMinHash gives it a signature:
each shingle owns a Poisson process over time, signature place and weight, a
shingle that occurs w times shows the points below weight w, and every place
keeps its earliest point.  Two texts agree in a place with a probability equal
to the weighted Jaccard similarity of their bags.  Texts that agree in a whole
band of places are compared exactly, and linked texts form classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardflow.llm.executors import serve_package
from shardflow.llm.tables import components, having, written
from shardflow.llm.words import as_bytes, find_words, mix, shingle_hashes, slices

SHINGLE = 5
BANDS, ROWS = 16, 4
#: Buckets of up to this many different texts are compared pair by pair.
SMALL_BUCKET = 16
#: Texts of a larger bucket with which all its others are compared first.
HUBS = 3
#: Texts and bytes, about, of the blocks in which what these leave apart is compared.
BLOCK, BLOCK_BYTES = 256, 1 << 22
_STEP = np.uint64(0x9E3779B97F4A7C15)


def bags(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bags of shingles: text index, shingle hash and count, in that order; and a 2 x 64-bit digest of each text's words.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = find_words(texts)
    at, hashes = shingle_hashes(words, SHINGLE)
    owner = words.text[at]
    place = np.arange(len(words.hash)) - words.first[words.text]
    first, count = words.first[:-1], np.diff(words.first)
    digest = np.zeros((2, len(texts)), dtype=np.uint64)
    some = count > 0
    for k in (0, 1):
        if some.any():
            digest[k, some] = np.add.reduceat(mix(words.hash + (place + 1 + k * (1 << 40)).astype(np.uint64) * _STEP), first[some])
    short = np.flatnonzero(some & (count < SHINGLE))
    owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, digest[0, short]])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))) if len(owner) else order
    return owner[new], hashes[new], np.diff(np.append(new, len(owner))), digest


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def signatures(owner: np.ndarray, hashes: np.ndarray, weight: np.ndarray, texts: int, places: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures, one row per text; a text without shingles has infinities.

    The weights are split at 1, 2, 4, 8 and so on.  Every part has a Poisson
    process of its own, so a heavy shingle costs the logarithm of its weight.
    Points are drawn up to a time by which all places are very likely taken,
    and further for the texts in which one isn't.
    """
    out = np.full((texts, places), np.inf)
    total = np.bincount(owner, weight, minlength=texts)
    until = places * (np.log(places) + 4) / np.maximum(total, 1)
    levels = [(0.0, 1.0)]
    while len(weight) and levels[-1][1] < weight.max():
        levels.append((levels[-1][1], levels[-1][1] * 2))
    todo = total > 0
    while todo.any():
        for k, (low, high) in enumerate(levels):
            part = np.flatnonzero(todo[owner] & (weight > low))
            seed, time = mix(hashes[part] + np.uint64(k * int(_STEP) % 2**64)), np.zeros(len(part))
            while len(part):
                seed = mix(seed + _STEP)
                time = time - np.log(_uniform(seed)) / (high - low)
                live = time <= until[owner[part]]
                part, seed, time = part[live], seed[live], time[live]
                where = mix(seed ^ _STEP)
                shown = low + _uniform(mix(where)) * (high - low) <= weight[part]
                np.minimum.at(out, (owner[part[shown]], (where[shown] % np.uint64(places)).astype(np.int64)), time[shown])
        todo &= np.isinf(out).any(1)
        out[todo] = np.inf
        until[todo] *= 3
    return out


def band_keys(signature: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key per band of places, different for each band."""
    bits = signature.view(np.uint64).reshape(len(signature), bands, -1)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), bands)).copy()
    for k in range(bits.shape[2]):
        key = mix(key * _STEP + bits[:, :, k])
    return key.view(np.int64)


def similarities(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Weighted Jaccard similarity of the bags of each pair of texts."""
    (a, x, n, _), (b, y, m, _) = bags(left), bags(right)
    x, y = mix(x + a.astype(np.uint64) * _STEP), mix(y + b.astype(np.uint64) * _STEP)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = np.bincount(a[i], np.minimum(n[i], m[j]), minlength=len(left))
    total = np.bincount(a, n, minlength=len(left)) + np.bincount(b, m, minlength=len(left))
    return shared / np.maximum(total - shared, 1)


def overlaps(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]) -> np.ndarray:
    """Weighted Jaccard similarity of every bag on the left with every one on the right.

    Each side holds text index, shingle hash and count, and the number of texts.
    The first, second and further occurrences of a shingle count as different
    members, which turns bags into sets and shared members into a product.
    """
    sides = []
    for owner, hashes, weight, texts in (left, right):
        nth = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
        sides.append((np.repeat(owner, weight), mix(np.repeat(hashes, weight) + nth.astype(np.uint64) * _STEP), texts))
    common = np.intersect1d(sides[0][1], sides[1][1])
    placed, total = [], []
    for owner, member, texts in sides:
        total.append(np.bincount(owner, minlength=texts))
        column = np.searchsorted(common, member)
        known = np.flatnonzero(np.append(common, 0)[column] == member) if len(common) else column[:0]
        known = known[np.argsort(column[known], kind="stable")]
        placed.append((owner[known], column[known], texts))
    shared, wide = np.zeros((left[3], right[3])), 4096
    for at in range(0, len(common), wide):
        dense = []
        for owner, column, texts in placed:
            a, b = np.searchsorted(column, (at, at + wide))
            dense.append(np.zeros((texts, min(wide, len(common) - at)), dtype=np.float32))
            dense[-1][owner[a:b], column[a:b] - at] = 1
        shared += dense[0] @ dense[1].T
    return shared / np.maximum(total[0][:, None] + total[1] - shared, 1)


def spanning_links(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few pairs of ids as connect what the matrix ``near`` connects."""
    none = len(left)
    low = np.arange(none)
    while True:
        across = np.where(near, low[:, None], none).min(0, initial=none)
        lower = np.minimum(low, np.where(near, across, none).min(1, initial=none))
        if (lower == low).all():
            break
        low = lower
    linked = across < none
    return np.concatenate([left[low], left[across[linked]]]), np.concatenate([left, right[linked]])


def _compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``(a, b, similarity)`` of each pair of ids, written once."""
    side = lambda c: texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices([batch], "text_a"):
                found = similarities(as_bytes(part.column("text_a")), as_bytes(part.column("text_b")))
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(found)], ["a", "b", "similarity"])

    pairs = written(pairs.distinct())
    texts = having(texts, "id", pairs.select("a").union(pairs.select("b")))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return written(joined.mapInArrow(rows, "a long, b long, similarity double"))


def _within(buckets: DataFrame) -> DataFrame:
    """All pairs of ids within each bucket."""
    other = buckets.select("band", F.col("id").alias("b"))
    return buckets.select("band", F.col("id").alias("a")).join(other, "band").where("a < b").select("a", "b")


def _between_classes(large: DataFrame, classes: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links ``(a, b)`` between texts that share a bucket but no class yet.

    In each bucket, all texts outside its largest class are compared with all
    texts.  Both sides are dealt out in blocks, and each pair of blocks is a
    group of its own, so no task holds a whole bucket.
    """
    members = written(large.join(classes, "id", "left").select("band", "id", "size", F.coalesce("class", "id").alias("class")))
    tally = members.groupBy("band", "class").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    tally = tally.groupBy("band").agg(F.max(F.struct("n", "class", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))
    blocks = lambda n, size: F.greatest(F.ceil(n / BLOCK), F.ceil(size / BLOCK_BYTES), F.lit(1)).cast("int")
    main = F.col("main")
    open_ = tally.where(F.col("n") > main["n"]).select(
        "band", main["class"].alias("main"), blocks(F.col("n") - main["n"], F.col("size") - main["size"]).alias("rows"), blocks(F.col("n"), F.col("size")).alias("columns")
    )
    members = members.join(open_, "band")
    row, column = F.pmod(F.xxhash64("id"), "rows").cast("int"), F.pmod(F.xxhash64("id", F.lit(1)), "columns").cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = members.where("class != main").select("id", "band", row.alias("row"), every("columns").alias("column"), F.lit(True).alias("left"))
    right = members.select("id", "band", every("rows").alias("row"), column.alias("column"), F.lit(False).alias("left"))
    cells = written(left.union(right))

    def link(cell: pa.Table) -> pa.Table:
        sides, ids = [], []
        for side in (True, False):
            rows = cell.filter(pc.equal(cell["left"], side)).combine_chunks()
            found, texts = [], 0
            for part in slices(rows.to_batches(), "text"):
                owner, hashes, weight, _ = bags(as_bytes(part.column("text")))
                found.append((owner + texts, hashes, weight))
                texts += part.num_rows
            if not found:
                return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
            sides.append((*(np.concatenate(x) for x in zip(*found, strict=True)), texts))
            ids.append(rows["id"].to_numpy())
        a, b = spanning_links(overlaps(*sides) >= threshold, *ids)
        return pa.table({"a": a[a != b], "b": b[a != b]})

    joined = cells.join(having(texts, "id", cells.select("id")), "id")
    return written(joined.groupBy("band", "row", "column").applyInArrow(link, "a long, b long"))


def near_copy_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, class_id)`` of every document that has a copy or near copy.

    Two texts are linked if the weighted Jaccard similarity of their bags of
    five-word shingles is at least ``threshold``; a class holds what is linked
    over any number of texts, and its id is the lowest ``doc_id`` in it.  Words
    are those of :mod:`shardflow.llm.words`, so case and punctuation don't count.
    Null ids and texts without words have no class.

    Copies of the same words are joined to one text first.  Small buckets are
    compared pair by pair.  In a large one every text is first compared with the
    text that shares most buckets with others, as an original does with its
    copies, and with two more that differ from bucket to bucket.  This joins
    most of a large group at a cost in proportion to its size.  Texts of a
    bucket that are still in different classes are then all compared, so each
    pair that shares a bucket is either compared or linked through others.
    """
    serve_package(docs.sparkSession)
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("long").alias("id"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            owner, hashes, weight, digest = bags(as_bytes(part.column("text")))
            some = np.bincount(owner, minlength=part.num_rows) > 0
            keys = band_keys(signatures(owner, hashes, weight, part.num_rows))
            listed = pa.FixedSizeListArray.from_arrays(pa.array(keys[some].ravel()), keys.shape[1]).cast(pa.list_(pa.int64()))
            low, high = (pa.array(d[some].view(np.int64)) for d in digest)
            size = pc.binary_length(part.column("text")).cast(pa.int64())
            columns = [*(c.filter(pa.array(some)) for c in (part.column("id"), size)), low, high, listed]
            yield pa.RecordBatch.from_arrays(columns, ["id", "size", "low", "high", "bands"])

    signed = written(texts.mapInArrow(sign, "id long, size long, low long, high long, bands array<long>"))
    same = signed.groupBy("low", "high").agg(F.min("id").alias("first"), F.first("bands").alias("bands"), F.max("size").alias("size"), F.count("*").alias("n"))
    same = written(same)
    members = same.select(F.col("first").alias("id"), "size", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = written(members.join(shared, "band"))
    small = _compare(_within(members.where(F.col("n") <= SMALL_BUCKET)), texts)
    large = members.where(F.col("n") > SMALL_BUCKET)
    known = large.groupBy("id").agg(F.sum("n").alias("known"))
    large = written(large.select("band", "id", "size").join(known, "id"))
    rank = [F.col("known"), *(F.xxhash64("id", "band", F.lit(k)) for k in range(1, HUBS))]
    hubs = large.groupBy("band").agg(F.array_distinct(F.array(*(F.max(F.struct(r.alias("rank"), "id")).getField("id") for r in rank))).alias("hubs"))
    spokes = large.join(hubs, "band").select("id", F.explode("hubs").alias("hub")).where("id != hub")
    around = _compare(spokes.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")), texts)
    links = small.union(around).where(F.col("similarity") >= threshold).select("a", "b")
    classes = components(links)
    if not large.isEmpty():
        further = _between_classes(large, classes, texts, threshold)
        if not further.isEmpty():
            classes = components(classes.select(F.col("id").alias("a"), F.col("class").alias("b")).union(further))
    grouped = same.join(classes.withColumnRenamed("id", "first"), "first", "left").where("n > 1 or class is not null")
    return signed.join(grouped.select("low", "high", F.coalesce("class", "first").alias("class_id")), ["low", "high"]).select(
        F.col("id").alias("doc_id"), "class_id"
    )


def with_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All rows of ``docs`` with ``class_id``: that of :func:`near_copy_classes`, else the document's own id."""
    classes = near_copy_classes(docs, threshold).distinct()
    names = [c for c in docs.columns if c != "class_id"]
    keyed = docs.select(F.struct(*names).alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    return keyed.join(classes, "doc_id", "left").select("row.*", F.coalesce("class_id", "doc_id").alias("class_id"))


def _told_apart(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, text)`` of the rows of ``docs``: of rows with the same id and text one, and an id of its own for each text.

    Where different texts share an id, all but one get a number above 2**62 made
    from the text's hash, so that the class of one says nothing about another.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    shared = rows.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("text_hash").alias("main"))
    shared = written(shared.where("rows > 1").select("doc_id", "main"))
    if shared.isEmpty():
        return rows.select("row", "doc_id", "row.text")
    marked = rows.join(shared, "doc_id", "left")
    several = marked.where("main is not null").dropDuplicates(["doc_id", "text_hash"])
    other = F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash"), 2).bitwiseOR(F.lit(1 << 62))
    own = several.withColumn("doc_id", F.when(F.col("text_hash") == F.col("main"), F.col("doc_id")).otherwise(other))
    return written(marked.where("main is null").union(own.select(marked.columns)).select("row", "doc_id", "row.text"))


def drop_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of each class, that with the lowest id; all columns as they were.

    Of rows with the same id and text one stays.  Different texts that share an
    id are judged separately.  Rows with a null id stay.
    """
    rows = _told_apart(docs)
    copies = near_copy_classes(rows.select("doc_id", "text"), threshold).where("class_id != doc_id").select("doc_id")
    return rows.select("row", "doc_id").join(copies, "doc_id", "left_anti").select("row.*")


def document_copies(spark, tables_dir: str) -> DataFrame:
    """Class of near copies of every document; a document without copies is a class of its own."""
    return with_classes(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")).select("doc_id", "class_id")
