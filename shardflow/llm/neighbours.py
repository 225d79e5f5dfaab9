"""Exact nearest neighbours by blocks of quantised products.

Vectors are rounded to 8-bit integers, and the rounding error of each is known.
The product of two blocks then gives bounds on every distance.  Only pairs whose
lower bound reaches the nearest few are computed again from the original
vectors, and each task's nearest are merged per query.
"""

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardflow.llm.executors import serve_package

QUERY_BLOCK = 8192
TILE = 1024


class Quantised:
    """Vectors with their 8-bit form, its scale and the length of its rounding error."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        scale = np.maximum(np.abs(vectors).max(1), 1e-300) / 127
        codes = np.rint(vectors / scale[:, None]).astype(np.int8)
        self.codes, self.scale = codes.astype(np.float32), scale
        rounded = codes * scale[:, None]
        self.error = np.sqrt(((vectors - rounded) ** 2).sum(1))
        self.square = (rounded**2).sum(1)

    def __len__(self) -> int:
        return len(self.ids)


def usable(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors by dimension, without null, zero and non-finite ones."""
    out: dict[int, list] = {}
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in set(sizes.tolist()) - {0}:
        at = pa.array(np.flatnonzero(sizes == size))
        values = vectors.take(at).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
        known = ids.take(at)
        good = np.isfinite(values).all(1) & (values != 0).any(1) & known.is_valid().to_numpy(zero_copy_only=False)
        out[size] = known.fill_null(0).to_numpy(zero_copy_only=False)[good], values[good]
    return out


def closest(pairs: Iterable[tuple[float, int]], count: int) -> list[tuple[float, int]]:
    """The ``count`` lowest pairs of distance and id; of a repeated id the nearest counts."""
    best: dict[int, float] = {}
    for distance, near in pairs:
        best[near] = min(distance, best.get(near, distance))
    return heapq.nsmallest(count, ((d, i) for i, d in best.items()))


def nearest_in_tile(queries: Quantised, tile: Quantised, count: int, reach: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Query index, ids and distances of the tile's vectors that may be among the ``count`` nearest.

    ``reach`` is the distance that a query's nearest have kept so far.
    """
    product = (queries.codes @ tile.codes.T).astype(np.float64) * queries.scale[:, None] * tile.scale
    about = np.sqrt(np.maximum(queries.square[:, None] + tile.square - 2 * product, 0))
    slack = (queries.error[:, None] + tile.error) * (1 + 1e-9) + 1e-6 * (about + np.sqrt(queries.square)[:, None])
    own = queries.ids[:, None] == tile.ids
    upper = np.where(own, np.inf, about + slack)
    order = np.argsort(tile.ids, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(tile.ids[order]) != 0))
    if len(first) < len(order):  # repeated rows are one neighbour
        upper = np.minimum.reduceat(upper[:, order], first, axis=1)
    if upper.shape[1] > count:
        reach = np.minimum(reach, np.partition(upper, count - 1, axis=1)[:, count - 1])
    near = (about - slack <= reach[:, None]) & ~own
    for q in np.flatnonzero(near.any(1)):
        at = np.flatnonzero(near[q])
        yield q, tile.ids[at], np.sqrt(((tile.vectors[at] - queries.vectors[q]) ** 2).sum(1))


def nearest(queries: DataFrame, vectors: DataFrame, count: int = 10, block: int = QUERY_BLOCK) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` nearest vectors of each query by Euclidean distance.

    Both tables have ``vec_id`` and ``embedding``.  Equal distances go to the
    smaller id; a query isn't its own neighbour, and of rows with the
    same id the nearest counts.  Vectors that are null, zero or hold null or non-finite components
    take no part, and only vectors of the same dimension are compared.

    Queries go to the tasks in blocks of about ``block`` rows, each against all
    vectors; a task keeps ``count`` candidates per query.
    """
    serve_package(vectors.sparkSession)
    context = vectors.sparkSession.sparkContext
    queries = queries.where("vec_id is not null and embedding is not null").select("vec_id", "embedding")
    blocks = -(-queries.count() // block) or 1
    found = None
    for k in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).dropDuplicates(["vec_id"]).toArrow().combine_chunks()
        by_size = {}
        if rows.num_rows:
            listed = usable(rows["vec_id"].combine_chunks(), rows["embedding"].combine_chunks())
            by_size = {size: Quantised(*x) for size, x in listed.items() if len(x[0])}
        shared = context.broadcast(by_size)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best: dict[int, list[tuple[float, int]]] = {}
            reach = {size: np.full(len(q), np.inf) for size, q in shared.value.items()}
            for batch in batches:
                for size, (ids, values) in usable(batch.column("vec_id"), batch.column("embedding")).items():
                    wanted = shared.value.get(size)
                    for at in range(0, len(ids) if wanted else 0, TILE):
                        tile = Quantised(ids[at : at + TILE], values[at : at + TILE])
                        for part in range(0, len(wanted), TILE):
                            some = Quantised(wanted.ids[part : part + TILE], wanted.vectors[part : part + TILE])
                            for q, near, distance in nearest_in_tile(some, tile, count, reach[size][part : part + TILE]):
                                query = int(some.ids[q])
                                best[query] = closest([*best.get(query, []), *zip(distance.tolist(), near.tolist(), strict=True)], count)
                                if len(best[query]) == count:
                                    reach[size][part + q] = best[query][-1][0]
            flat = [(q, i, d) for q, pairs in best.items() for d, i in pairs]
            columns = zip(*flat, strict=True) if flat else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

        part = vectors.select("vec_id", "embedding").mapInArrow(search, "query_id long, vec_id long, score double")
        found = part if found is None else found.union(part)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = closest(zip(rows["score"], rows["vec_id"], strict=True), count)
        return pd.DataFrame(
            {"query_id": rows["query_id"].iloc[0], "rank": range(1, len(pairs) + 1), "vec_id": [i for _, i in pairs], "score": [d for d, _ in pairs]}
        )

    return found.groupBy("query_id").applyInPandas(merge, "query_id long, rank int, vec_id long, score double")


def nearest_embeddings(spark, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors.where("vec_id % 100 = 0"), vectors)
