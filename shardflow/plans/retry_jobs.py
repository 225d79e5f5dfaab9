"""Jobs that process records with retries, set aside dead letters and commit."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardflow.functions.keys import sequence_key
from shardflow.operators import checkpoints as ck
from shardflow.operators import retry, schemes, sinks
from shardflow.sources.tables import distinct_records, read_table
from shardflow.streaming.runner import work_dir

DEFAULT_PREFIX = "stream_consumer_state"
DEFAULT_APP = "alerts-router"


def payload_length(record: dict[str, Any], attempt: int) -> int:
    """Sample processing function: the payload's length in bytes.

    It fails on every attempt when the payload is not strict UTF-8, and on
    the first attempt when the sequence number ends in 7 (a transient
    failure that a retry clears).
    """
    data = bytes(record["data"])
    data.decode("utf-8", errors="strict")
    if attempt == 1 and str(record["sequence_number"]).endswith("7"):
        raise RuntimeError("transient failure on first attempt")
    return len(data)


def outcomes(records: DataFrame, limit: int = retry.DEFAULT_LIMIT) -> DataFrame:
    """Distinct records processed with :func:`payload_length`."""
    recs = distinct_records(records, "partition_key", "data")
    return retry.process_with_retry(recs, payload_length, T.LongType(), limit)


def process_with_retry(spark: SparkSession, tables_dir: str, limit: int = 3) -> DataFrame:
    """Attempts, status, result and error of every record under the sample function."""
    out = outcomes(read_table(spark, tables_dir, "shard_records"), limit)
    return out.select(
        "stream_name", "shard_id", "sequence_number", "attempts", "status", "result", "error"
    )


def dead_letters(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, batch_id: int | None = None
) -> DataFrame:
    """Records that used up their retries, set aside from those that succeeded.

    The outcomes are written once to ``outcomes`` (below ``out_dir`` or a new
    work folder), so the sample function runs once per record; ``ok`` and
    ``dead`` are filled from that table.  With ``batch_id`` each holds the run as that batch, so
    that running it again in the same folder succeeds and changes nothing.
    """
    out_dir = out_dir or work_dir(spark, "dead_letters")
    out = outcomes(read_table(spark, tables_dir, "shard_records"), retry.DEFAULT_LIMIT)
    _, dead = sinks.write_outcomes(out, f"{out_dir}/ok", f"{out_dir}/dead", f"{out_dir}/outcomes", batch_id)
    return dead.select(
        "stream_name", "shard_id", "sequence_number", "partition_key", "data", "attempts", "error"
    )


def parse_error() -> F.Column:
    """Why a payload cannot be parsed for its stream, null when it can.

    Telemetry must be a JSON object with a string ``device_id`` (a leading
    byte-order mark fails); billing must be exactly six comma-separated
    fields outside double quotes; other streams always fail.
    """
    problem = schemes.payload_problem()
    known = F.col("stream_name").isin(schemes.TELEMETRY, schemes.BILLING)
    return (
        F.when(~known, F.concat(F.lit("no parser for stream "), F.col("stream_name")))
        .when(problem.isNotNull(), F.concat(F.lit("cannot parse payload: "), problem))
    )


def process_and_commit(
    spark: SparkSession,
    tables_dir: str,
    prefix: str = DEFAULT_PREFIX,
    app_name: str = DEFAULT_APP,
    out_dir: str | None = None,
) -> DataFrame:
    """Process one consumer's stream with retries and commit its checkpoints.

    The settings row is validated first: any problem is rejected before any
    work.  The parse check fails the same way on every
    attempt, so it runs as column expressions: successes take one attempt,
    failures ``L + 1``.  Every record ends resolved, so each shard's new
    checkpoint is its highest sequence number, merged so that it never moves
    below the stored one.  ``outcomes``, ``ok``, ``dead``, ``checkpoints``
    (merged) and ``changed_nodes`` are written below ``out_dir`` or a new work
    folder.
    """
    out_dir = out_dir or work_dir(spark, "process_and_commit")
    apps = read_table(spark, tables_dir, "consumer_apps").filter(
        (F.col("prefix") == prefix) & (F.col("app_name") == app_name)
    )
    settings = apps.select("stream_name", "retry_limit").limit(2).collect()
    if len(settings) != 1:
        raise ValueError(f"expected one settings row for {prefix}/{app_name}, got {len(settings)}")
    stream, limit = settings[0]["stream_name"], settings[0]["retry_limit"]
    problems = ck.validate_settings(apps).first()["problems"]
    if problems:
        raise ValueError(f"invalid settings of {prefix}/{app_name}: {', '.join(problems)}")
    recs = distinct_records(
        read_table(spark, tables_dir, "shard_records").filter(F.col("stream_name") == stream),
        "partition_key",
        "data",
    )
    out = retry.process_deterministic(schemes.with_decoded_json(recs), parse_error(), limit).drop(
        "_text", "_json", "_json_object"
    )
    sinks.write_outcomes(out, f"{out_dir}/ok", f"{out_dir}/dead", f"{out_dir}/outcomes")
    done = spark.read.schema(out.schema).parquet(f"{out_dir}/outcomes")
    new = (
        done.withColumn("_key", sequence_key("sequence_number"))
        .groupBy("stream_name", "shard_id")
        .agg(F.max_by("sequence_number", "_key").alias("sequence_number"))
        .select(F.lit(prefix).alias("prefix"), F.lit(app_name).alias("app_name"), "*")
    )
    stored = ck.import_checkpoints(read_table(spark, tables_dir, "state_nodes")).filter(
        (F.col("prefix") == prefix) & (F.col("app_name") == app_name) & F.col("valid")
    )
    merged = sinks.saved(ck.merge_checkpoints(stored, new), f"{out_dir}/checkpoints")
    sinks.write_table(ck.position_nodes(merged.filter("changed")), f"{out_dir}/changed_nodes")
    return done.select("stream_name", "shard_id", "sequence_number", "status", "attempts", "error")
