"""Order within shards: log order, fetch pages, fair interleaving, key routing.

A shard is the unit of order.  Shards sort by the integer after the first
'-' of their id and records by their sequence number compared as an
unbounded integer (see :mod:`shardflow.functions.keys`).  There is no order
across shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardflow.functions.keys import sequence_key, shard_index
from shardflow.operators.scan import rank_in_many_groups, rank_in_order
from shardflow.sources.tables import RECORD_ID, distinct_records

SHARD = ["stream_name", "shard_id"]


def with_sequence_key(df: DataFrame, column: str = "sequence_number") -> DataFrame:
    return df.withColumn("_key", sequence_key(column))


def rank_within(
    df: DataFrame,
    group: list[str],
    key: str = "_key",
    name: str = "rank",
    ids: list[str] | None = None,
) -> DataFrame:
    """1-based position of each row within ``group`` in ``key`` order.

    The original sequence number breaks ties between numerically equal
    spellings.  Balanced when one group is huge (see
    :func:`shardflow.operators.scan.rank_in_order`); pass ``ids`` for wide
    rows so that only the ordering columns are sliced.
    """
    order = [key] + (["sequence_number"] if "sequence_number" in df.columns else [])
    return rank_in_order(df, group, order, name, ids=ids)


def with_log_order(records: DataFrame) -> DataFrame:
    """Distinct records with ``shard_index`` and ``rank`` within their shard."""
    recs = with_sequence_key(distinct_records(records))
    recs = recs.withColumn("shard_index", shard_index("shard_id"))
    return rank_within(recs, SHARD).select(
        "stream_name", "shard_id", "sequence_number", "shard_index", "rank"
    )


def take_per_shard(records: DataFrame, n: int = 10000) -> DataFrame:
    """The first ``n`` records of each shard in sequence order: one fetch page.

    Only ids are ranked, by a scan that cuts a hot shard into slices; payloads
    are joined to the ids of the page and stay spread over many tasks.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    page = rank_within(with_sequence_key(distinct_records(records)), SHARD).filter(F.col("rank") <= n)
    found = records.join(page.select(*RECORD_ID, "rank"), RECORD_ID)
    return distinct_records(found, "partition_key", "data", "rank").select(
        "stream_name", "shard_id", "sequence_number", "partition_key", "data", "rank"
    )


def fair_take(records: DataFrame, stream_name: str, n: int = 5000) -> DataFrame:
    """The first ``n`` records of a stream, one from each shard in turn.

    Records are ordered by (rank within shard, shard index), so a busy shard
    cannot starve the others.  Only ranks up to ``n`` can be taken, so each
    shard is cut to its first ``n`` records before the global order.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    page = take_per_shard(records.filter(F.col("stream_name") == stream_name), n)
    page = page.withColumn("shard_index", shard_index("shard_id"))
    ordered = page.orderBy("rank", "shard_index", "shard_id").limit(n)
    w = Window.orderBy("rank", "shard_index", "shard_id")
    return ordered.withColumn("turn", F.row_number().over(w).cast("bigint")).select(
        "turn", "shard_id", "sequence_number", "partition_key", "data"
    )


def route_by_key(records: DataFrame, n: int) -> DataFrame:
    """Send all records of a partition key to the same one of ``n`` tasks.

    ``task`` is Spark's hash partition of the key, and the rows are
    repartitioned by it, so task ``i`` is partition ``i``.  Within a task the
    records of one shard keep numeric sequence order.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    recs = with_sequence_key(distinct_records(records, "partition_key"))
    return (
        recs.repartition(n, "partition_key")
        .withColumn("task", F.pmod(F.hash("partition_key"), F.lit(n)).cast("int"))
        .sortWithinPartitions("stream_name", "shard_id", "_key")
        .select("stream_name", "shard_id", "sequence_number", "partition_key", "task")
    )


def key_order(records: DataFrame, generations: DataFrame) -> DataFrame:
    """The place of every distinct record among all records of its partition key, across shards.

    A key moves to other shards when its shard is split or merged.  Records of shards of an
    earlier generation (stream_name, shard_id, generation) come first, so a parent's before its
    children's; then shard index and sequence number decide.  A shard of no known generation counts as
    the first.  Narrow rows are ranked in slices, so a hot key does not end up in one task.
    """
    ids = with_sequence_key(distinct_records(records, "partition_key"))
    known = generations.select(*SHARD, F.col("generation").alias("_generation"))
    ids = ids.join(known, SHARD, "left").withColumns(
        {"_generation": F.coalesce("_generation", F.lit(0)), "_index": shard_index("shard_id")}
    )
    order = ["_generation", "_index", "_key", "shard_id", "sequence_number"]
    return rank_in_many_groups(ids, ["stream_name", "partition_key"], order, "key_order").select(
        *RECORD_ID, "partition_key", "key_order"
    )
