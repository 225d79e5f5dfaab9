"""Volume, skew and lateness statistics over landed records.

All of these are aggregates with map-side combine, so a hot key or shard
is pre-aggregated in every task before the shuffle.  Approximate results
use mergeable sketches (HLL sketches and the Greenwald-Khanna quantile
summary) with the accuracy stated per function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardflow.functions.keys import sequence_key
from shardflow.functions.time import utc_date, utc_hour
from shardflow.operators.scan import before_in_order
from shardflow.sources.tables import distinct_records

SHARD = ["stream_name", "shard_id"]


def hourly_volume(records: DataFrame) -> DataFrame:
    """Records, payload bytes and distinct keys per shard and UTC hour of first landing."""
    recs = distinct_records(records, "partition_key", "data", "landed_at")
    return (
        recs.withColumn("hour", utc_hour("first_landed_at"))
        .groupBy(*SHARD, "hour")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.length("data")).alias("bytes"),
            F.count_distinct("partition_key").alias("keys"),
        )
        .select(
            *SHARD,
            "hour",
            F.col("records").cast("bigint"),
            F.col("bytes").cast("bigint"),
            F.col("keys").cast("bigint"),
        )
    )


def hot_keys(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` partition keys with most distinct records per stream.

    Ties go to the key in ascending UTF-8 byte order (Spark's string order).
    ``shards`` lists the shards that hold the key's records; its size is
    bounded by the shard count, not by the data.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    recs = distinct_records(records, "partition_key")
    per_key = recs.groupBy("stream_name", "partition_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("shard_id")).alias("shards"),
    )
    totals = per_key.groupBy("stream_name").agg(F.sum("records").alias("_total"))
    w = Window.partitionBy("stream_name").orderBy(F.desc("records"), "partition_key")
    top = per_key.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.join(totals, "stream_name").select(
        "stream_name",
        F.col("rank").cast("int"),
        "partition_key",
        F.col("records").cast("bigint"),
        (F.col("records") / F.col("_total")).cast("double").alias("share"),
        "shards",
    )


def approx_distinct_keys(records: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct partition keys per shard and UTC day of landing.

    Repeated landings are included.  Uses mergeable HLL sketches with
    ``2**lg_k`` buckets (relative standard error about ``1.04 / 2**(lg_k/2)``,
    0.8% at the default); a small group keeps its exact hash list, so small
    counts are not blurred by bucket collisions, and a sketch never grows
    beyond a few kilobytes however hot the group.
    """
    return (
        records.groupBy(*SHARD, utc_date("landed_at").alias("day"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("partition_key", lg_k)).alias("keys"))
        .select(*SHARD, "day", F.col("keys").cast("double"))
    )


def payload_size_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 and exact max and count of payload bytes per stream.

    Rank error of each quantile is at most ``1 / accuracy`` of the count.
    """
    recs = distinct_records(records, "data").withColumn("_size", F.length("data"))
    q = F.percentile_approx("_size", [0.5, 0.95, 0.99], accuracy)
    return (
        recs.groupBy("stream_name")
        .agg(
            F.count(F.lit(1)).alias("records"),
            q.alias("_q"),
            F.max("_size").alias("max_bytes"),
        )
        .select(
            "stream_name",
            F.col("records").cast("bigint"),
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p95"),
            F.col("_q")[2].cast("double").alias("p99"),
            F.col("max_bytes").cast("bigint"),
        )
    )


def landing_lateness(records: DataFrame) -> DataFrame:
    """Records first landed after some record that follows them in the shard.

    ``lateness_seconds`` is the record's first landing minus the earliest
    first landing among the records with higher sequence numbers: a
    running minimum in descending sequence order, as a balanced ordered scan.
    """
    recs = distinct_records(records, "landed_at").withColumn(
        "_key", sequence_key("sequence_number")
    )
    recs = before_in_order(
        recs, SHARD, [F.desc("_key"), F.desc("sequence_number")], F.col("first_landed_at"),
        "_min_after", "min",
    )
    late = recs.filter(F.col("_min_after") < F.col("first_landed_at"))
    return late.select(
        *SHARD,
        "sequence_number",
        "first_landed_at",
        (
            (F.unix_micros("first_landed_at") - F.unix_micros("_min_after")) / F.lit(1_000_000.0)
        ).alias("lateness_seconds"),
    )


def shard_key_skew(records: DataFrame) -> DataFrame:
    """Per shard: its share of the stream's records and its hottest key's share.

    Distinct records are counted per (shard, key) with map-side combine; the
    hottest key of a shard is the one with most records (ties: the smaller
    key in byte order).  ``shard_share`` is the shard's records over the
    stream's, ``top_key_share`` the hottest key's records over the shard's.
    """
    recs = distinct_records(records, "partition_key")
    per_key = recs.groupBy(*SHARD, "partition_key").agg(F.count(F.lit(1)).alias("_n"))
    per_shard = per_key.groupBy(*SHARD).agg(
        F.sum("_n").alias("records"),
        F.count(F.lit(1)).alias("keys"),
        F.max("_n").alias("top_key_records"),
    )
    top_key = (
        per_key.join(per_shard.select(*SHARD, "top_key_records"), SHARD)
        .filter(F.col("_n") == F.col("top_key_records"))
        .groupBy(*SHARD)
        .agg(F.min("partition_key").alias("top_key"))
    )
    totals = per_shard.groupBy("stream_name").agg(F.sum("records").alias("_stream_total"))
    return (
        per_shard.join(top_key, SHARD)
        .join(totals, "stream_name")
        .select(
            *SHARD,
            F.col("records").cast("bigint"),
            F.col("keys").cast("bigint"),
            (F.col("records") / F.col("_stream_total")).cast("double").alias("shard_share"),
            "top_key",
            F.col("top_key_records").cast("bigint"),
            (F.col("top_key_records") / F.col("records")).cast("double").alias("top_key_share"),
        )
    )
