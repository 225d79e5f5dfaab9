"""Jobs over the landed record table: scans, schemes, order and statistics."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardflow.functions.keys import sequence_key
from shardflow.functions.text import message_id, message_id_sequence, message_id_shard
from shardflow.functions.time import utc_date
from shardflow.operators import checkpoints, ordering, pulls, schemes, shards, sinks, stats
from shardflow.sources import landing
from shardflow.sources.tables import RECORD_ID, distinct_records, read_or_empty, read_table
from shardflow.streaming.runner import work_dir

DEFAULT_STREAM = "telemetry-ingest"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shard_records")


def shard_scan(
    spark: SparkSession,
    tables_dir: str,
    stream_name: str = DEFAULT_STREAM,
    shard_ids: list[str] | None = None,
) -> DataFrame:
    """Every landed row of a stream's (selected) shards, exactly as stored.

    The stream and shard filters are literal predicates, so they reach the
    Parquet scan (and prune partitions of a table partitioned by them).
    """
    recs = _records(spark, tables_dir).filter(F.col("stream_name") == stream_name)
    if shard_ids is not None:
        recs = recs.filter(F.col("shard_id").isin(list(shard_ids)))
    return recs


def scheme_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record as its partition key and the whole record."""
    return schemes.envelope(_records(spark, tables_dir))


def scheme_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition key, sequence number and raw bytes of each record."""
    return schemes.flat(_records(spark, tables_dir))


def scheme_json_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry payloads as typed rows."""
    return schemes.telemetry_rows(_records(spark, tables_dir))


def scheme_csv_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing CSV lines as typed rows."""
    return schemes.billing_rows(_records(spark, tables_dir))


def decode_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with its payload decoded as strict UTF-8 (null if invalid)."""
    return schemes.decode_payloads(_records(spark, tables_dir)).select(
        "stream_name", "shard_id", "sequence_number", "partition_key", "landed_at", "text"
    )


def payload_quarantine(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Records whose payload fails its stream's format, with the reason.

    The failing records are written to ``quarantine`` and the passing ones to
    ``clean``, below ``out_dir`` or a new work folder.
    """
    out_dir = out_dir or work_dir(spark, "payload_quarantine")
    judged = sinks.saved(schemes.judged_payloads(_records(spark, tables_dir)), f"{out_dir}/judged")
    bad, clean = schemes.split_judged(judged)
    sinks.write_table(clean, f"{out_dir}/clean", ["stream_name"])
    return sinks.saved(bad, f"{out_dir}/quarantine")


def message_id_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids ``shardId:sequenceNumber`` of every record."""
    recs = distinct_records(_records(spark, tables_dir))
    return recs.select(
        "stream_name",
        "shard_id",
        "sequence_number",
        message_id("shard_id", "sequence_number").alias("message_id"),
    )


def message_id_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids of receipts split back and matched to landed records."""
    receipts = read_table(spark, tables_dir, "delivery_receipts")
    ids = (
        receipts.select(
            "app_name", "stream_name", message_id("shard_id", "sequence_number").alias("message_id")
        )
        .distinct()
        .withColumn("shard_id", message_id_shard("message_id"))
        .withColumn("sequence_number", message_id_sequence("message_id"))
    )
    known = distinct_records(_records(spark, tables_dir)).withColumn("known", F.lit(True))
    return ids.join(known, ["stream_name", "shard_id", "sequence_number"], "left").select(
        "app_name",
        "stream_name",
        "message_id",
        "shard_id",
        "sequence_number",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def log_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard index and rank within the shard of every record."""
    return ordering.with_log_order(_records(spark, tables_dir))


def route_by_key(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Every record with the downstream task of its partition key."""
    return ordering.route_by_key(_records(spark, tables_dir), n)


def shard_limit(spark: SparkSession, tables_dir: str, n: int = 10000) -> DataFrame:
    """The first ``n`` records of each shard: one fetch page."""
    return ordering.take_per_shard(_records(spark, tables_dir), n)


def fair_take(
    spark: SparkSession, tables_dir: str, stream_name: str = DEFAULT_STREAM, n: int = 5000
) -> DataFrame:
    """The first ``n`` records of a stream, one shard at a time."""
    return ordering.fair_take(_records(spark, tables_dir), stream_name, n)


def record_log_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One log line per record, written to the text folder ``lines`` below ``out_dir`` or a new work folder.

    The lines are built once, into the table ``records`` beside it, which is returned.
    """
    out_dir = out_dir or work_dir(spark, "record_log_sink")
    lines = sinks.saved(sinks.log_lines(_records(spark, tables_dir)), f"{out_dir}/records")
    sinks.write_lines(lines, f"{out_dir}/lines")
    return lines


def shard_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, bytes and distinct keys per shard and hour."""
    return stats.hourly_volume(_records(spark, tables_dir))


def hot_keys_top(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest partition keys per stream."""
    return stats.hot_keys(_records(spark, tables_dir), k)


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct partition keys per shard and day."""
    return stats.approx_distinct_keys(_records(spark, tables_dir))


def approx_payload_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate payload size quantiles and exact maximum per stream."""
    return stats.payload_size_quantiles(_records(spark, tables_dir))


def landing_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records landed after records that follow them in their shard."""
    return stats.landing_lateness(_records(spark, tables_dir))


def land_and_validate_records(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validated, deduplicated records, written below ``out_dir`` or a new work folder.

    The record table goes to ``records`` (partitioned by stream and shard,
    with ``sequence_key`` stored for range pruning) and rejected rows with
    their reason to ``quarantine``.
    """
    out_dir = out_dir or work_dir(spark, "land_and_validate_records")
    accepted, rejected = landing.validate_landings(_records(spark, tables_dir))
    sinks.write_table(rejected, f"{out_dir}/quarantine")
    landing.write_records(accepted, f"{out_dir}/records")
    return spark.read.schema(accepted.schema).parquet(f"{out_dir}/records").select(*accepted.columns)


def append_landings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The growing record table after landing the arrivals of every UTC day, in order.

    Each record is there once, with the day it first arrived and its number among
    the arrivals of its shard.  The table is kept below ``out_dir`` or a new work folder.
    """
    out_dir = out_dir or work_dir(spark, "append_landings")
    table, arrivals = f"{out_dir}/records", f"{out_dir}/arrivals-{uuid.uuid4().hex}"
    raw = _records(spark, tables_dir).withColumn("day", utc_date("landed_at").cast("string"))
    raw.write.partitionBy("day").parquet(arrivals)  # once, so that each landing reads its day alone
    by_day = spark.read.schema(raw.schema).parquet(arrivals)
    for (day,) in by_day.select("day").distinct().orderBy("day").collect():
        landing.append_landing(by_day.filter(F.col("day").eqNullSafe(F.lit(day))).drop("day"), table, day)
    return landing.landed_records(spark, table).select(
        "stream_name",
        "shard_id",
        "sequence_number",
        "partition_key",
        "data",
        F.col("first_landed_at").alias("landed_at"),
        utc_date("first_landed_at").alias("landing_date"),
        "arrival_no",
    )


def shard_pull(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the records that the remote service returned; where each request reads on.

    The records go to a growing table below ``out_dir`` or a new work folder.
    """
    requests = read_table(spark, tables_dir, "pull_requests")
    pages = read_table(spark, tables_dir, "pull_pages")
    table = f"{out_dir or work_dir(spark, 'shard_pull')}/records"
    landing.append_landing(pulls.pulled_records(requests, pages), table)
    return pulls.next_positions(requests, pages)


def land_pull_rounds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every record that pulls fetched, landed round by round, with the call that brought it first.

    A round is a UTC day of calls.  It lands its new records in ``records`` and then stores each
    request's progress and next position in ``ledger``, below ``out_dir`` or a new work folder.  A run
    goes on from the last round in the ledger, which may have gained calls since; after a
    crash within a round, that round is landed again and adds only what is missing.
    """
    out_dir = out_dir or work_dir(spark, "land_pull_rounds")
    table, ledger = f"{out_dir}/records", f"{out_dir}/ledger"
    requests, pages = read_table(spark, tables_dir, "pull_requests"), read_table(spark, tables_dir, "pull_pages")

    def stored() -> DataFrame:
        return read_or_empty(spark, ledger, f"{pulls.POSITIONS}, batch_id bigint")

    rounds = [r["batch_id"] for r in stored().select("batch_id").distinct().orderBy("batch_id").collect()]
    before = rounds[-2] if len(rounds) > 1 else -1  # the last one is landed again
    left = pages.withColumn("day", utc_date("called_at")).filter(F.date_format("day", "yyyyMMdd").cast("int") > before)
    waiting = f"{out_dir}/calls-{uuid.uuid4().hex}"
    left.write.partitionBy("day").parquet(waiting)  # once, so that each round reads its day alone
    by_day = spark.read.schema(left.schema).parquet(waiting)
    for (day,) in by_day.select("day").distinct().orderBy("day").collect():
        number = int(f"{day:%Y%m%d}")
        calls = by_day.filter(F.col("day") == F.lit(day)).drop("day")
        landing.append_records(pulls.first_fetches(requests, calls), table)
        progress = pulls.joined_progress(stored().filter(F.col("batch_id") == before), pulls.call_progress(calls))
        sinks.write_batch(pulls.positions_after(requests, progress), ledger, number)
        before = number
    found = landing.landed_records(spark, table, "request_id bigint, call_no int")
    return found.select(*RECORD_ID, "partition_key", "data", "request_id", "call_no", utc_date("first_landed_at").alias("landing_date"))


def replay_in_key_order(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All records, each partition key's in order across the splits and merges of its shards.

    The replay is written to ``replay`` below ``out_dir`` or a new work folder: read file by file,
    it gives the records of every key in this order.
    """
    out_dir = out_dir or work_dir(spark, "replay_in_key_order")
    records = _records(spark, tables_dir)
    order = ordering.key_order(records, shards.generations(read_table(spark, tables_dir, "shard_listing")))
    columns = ["stream_name", "partition_key", "key_order", "shard_id", "sequence_number", "data"]
    place = columns[:3]
    replay = order.join(distinct_records(records, "data"), RECORD_ID).select(*columns)
    return sinks.saved(replay.repartitionByRange(*place).sortWithinPartitions(*place), f"{out_dir}/replay")


def trim_landed_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The landed rows that some consumer still needs, exactly as stored.

    They are written to ``records``, and the number of rows deleted per shard to ``deleted``, below ``out_dir``
    or a new work folder.  To trim a growing table in place use :func:`shardflow.sources.landing.trim_landed`.
    """
    out_dir = out_dir or work_dir(spark, "trim_landed_records")
    records = _records(spark, tables_dir)
    limits = checkpoints.passed_by_all(read_table(spark, tables_dir, "checkpoint_commits"))
    marked = records.join(limits, ["stream_name", "shard_id"], "left")
    passed = F.coalesce(sequence_key("sequence_number") <= F.col("limit_key"), F.lit(False))
    deleted = marked.filter(passed).groupBy("stream_name", "shard_id").agg(F.count(F.lit(1)).alias("deleted"))
    sinks.write_table(deleted, f"{out_dir}/deleted")
    return sinks.saved(marked.filter(~passed).select(*records.columns), f"{out_dir}/records")


def shard_key_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shard's share of its stream and the share of its hottest key."""
    return stats.shard_key_skew(_records(spark, tables_dir))
