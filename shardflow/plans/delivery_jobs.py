"""Jobs over the delivery receipt log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardflow.functions.keys import sequence_key
from shardflow.operators import delivery as dv
from shardflow.operators import sinks
from shardflow.operators.checkpoints import highest_commits
from shardflow.session import checkpointed
from shardflow.sources.tables import distinct_records, read_table
from shardflow.streaming.runner import work_dir


def _status(spark: SparkSession, tables_dir: str, *, timings: bool = False) -> DataFrame:
    receipts = read_table(spark, tables_dir, "delivery_receipts")
    limits = dv.retry_limits(read_table(spark, tables_dir, "consumer_apps"))
    return dv.delivery_status(receipts, limits, timings=timings)


def delivery_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, retry count, first emit and resolving receipt of every record."""
    return _status(spark, tables_dir)


def safe_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safe checkpoint, gap and resolved/unresolved counts per app, stream and shard."""
    return dv.safe_checkpoint(_status(spark, tables_dir))


def retry_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records each consumer must deliver again, with payloads."""
    receipts = read_table(spark, tables_dir, "delivery_receipts")
    records = read_table(spark, tables_dir, "shard_records")
    return dv.retry_backlog(_status(spark, tables_dir), receipts, records)


def redeliver_lost_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records that a consumer's checkpoint passed although they were never acked or skipped.

    They are written with their payloads to ``redeliver``, below ``out_dir`` or a new work folder.
    """
    out_dir = out_dir or work_dir(spark, "redeliver_lost_records")
    positions = highest_commits(read_table(spark, tables_dir, "checkpoint_commits"))
    status = checkpointed(_status(spark, tables_dir).select(*dv.RECORD, "status"))
    lost = dv.lost_records(positions, status, read_table(spark, tables_dir, "shard_records"))
    return sinks.saved(lost, f"{out_dir}/redeliver", ["stream_name"])


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records emitted more than once, as after a crash and restart."""
    receipts = read_table(spark, tables_dir, "delivery_receipts")
    return dv.duplicate_deliveries(receipts, _status(spark, tables_dir))


def ignored_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts that do not affect any record's status, with the reason."""
    receipts = read_table(spark, tables_dir, "delivery_receipts")
    limits = dv.retry_limits(read_table(spark, tables_dir, "consumer_apps"))
    return dv.ignored_receipts(dv.receipt_trace(receipts, limits))


def retry_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per app, stream, status and retry count."""
    return dv.retry_histogram(_status(spark, tables_dir))


def order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First deliveries below an earlier first delivery of the same shard."""
    return dv.order_violations(read_table(spark, tables_dir, "delivery_receipts"))


def approx_ack_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of emit-to-resolution time per consumer."""
    return dv.ack_latency_quantiles(_status(spark, tables_dir, timings=True))


def restart_replay_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """If each consumer restarted now: where each shard resumes and what it re-reads.

    Per app, stream and shard of the receipt log: the safe checkpoint (no
    previous value), the shard's distinct landed records, those after the
    checkpoint, and how many of those were already resolved, which is the
    work a restart repeats.
    """
    # The statuses feed both the checkpoints and the resolved-record join, so
    # their narrow columns are written once.
    status = checkpointed(_status(spark, tables_dir).select(*dv.RECORD, "status"))
    # Every shard of the receipt log gets a row, also one whose receipts all
    # belong to records that were never emitted (no checkpoint, all records after).
    shards = read_table(spark, tables_dir, "delivery_receipts").select(*dv.SHARD).distinct()
    ck = (
        shards.join(dv.safe_checkpoint(status, materialize=False).select(*dv.SHARD, "checkpoint"), dv.SHARD, "left")
        .withColumn("_ck_key", sequence_key("checkpoint"))
    )
    records = distinct_records(read_table(spark, tables_dir, "shard_records")).withColumn(
        "_key", sequence_key("sequence_number")
    )
    resolved = status.filter(dv.is_resolved()).select(*dv.RECORD, F.lit(True).alias("_ok"))
    per_app = (
        ck.select("app_name", "stream_name", "shard_id", "_ck_key")
        .join(records, ["stream_name", "shard_id"])
        .withColumn("_after", F.col("_ck_key").isNull() | (F.col("_key") > F.col("_ck_key")))
        .join(resolved, dv.RECORD, "left")
        .groupBy(*dv.SHARD)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("_after"), 1)).alias("records_after"),
            F.count(F.when(F.col("_after") & F.col("_ok"), 1)).alias("resolved_after"),
        )
    )
    return ck.join(per_app, dv.SHARD, "left").select(
        *dv.SHARD,
        "checkpoint",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("records_after", F.lit(0)).cast("bigint").alias("records_after"),
        F.coalesce("resolved_after", F.lit(0)).cast("bigint").alias("resolved_after"),
    )


def unresolved_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer and shard: unresolved records and how long the oldest has waited."""
    receipts = read_table(spark, tables_dir, "delivery_receipts")
    return dv.unresolved_age(_status(spark, tables_dir, timings=True), receipts)
