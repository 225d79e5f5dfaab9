"""Sinks: record log lines and idempotent table writes.

A batch job writes to a folder that must not exist yet, so it never replaces
anything; a rerun goes to a new folder.  A streaming batch that is retried
overwrites only its own ``batch_id`` partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardflow.functions.text import strict_utf8
from shardflow.sources.tables import distinct_records


def log_lines(records: DataFrame) -> DataFrame:
    """One log line per record (repeated landings once).

    ``partitionKey=<key>,  sequenceNumber=<seq>, data=<text>`` with two spaces
    before ``sequenceNumber``; the text is the strict UTF-8 decoding of the
    payload, or ``null`` when it is not valid.  Nothing is trimmed.
    """
    recs = distinct_records(records, "partition_key", "data")
    return recs.select("stream_name", "shard_id", "sequence_number", log_line().alias("line"))


def log_line() -> F.Column:
    """The log line of one record row (see :func:`log_lines`)."""
    return F.concat(
        F.lit("partitionKey="),
        F.col("partition_key"),
        F.lit(",  sequenceNumber="),
        F.col("sequence_number"),
        F.lit(", data="),
        F.coalesce(strict_utf8("data"), F.lit("null")),
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column to a new text folder."""
    lines.select("line").write.text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new Parquet table."""
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def saved(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the written rows."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own ``batch_id`` partition, replacing it.

    Writing the same batch again (after a failure between the write and the
    progress commit) replaces that partition only, so the table holds each
    batch once.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def write_records(df: DataFrame, path: str | None, fmt: str = "parquet", checkpoint: str | None = None):
    """Write records as ``text`` (log lines), ``parquet`` or to the ``console``.

    A batch frame is written once, to a new folder.  A streaming frame
    starts a query writing each micro-batch into its own ``batch_id``
    partition (text and parquet) with progress kept in ``checkpoint``; the
    started query is returned.
    """
    if fmt not in ("text", "parquet", "console"):
        raise ValueError(f"unknown format {fmt}")
    if fmt == "text":
        # a stream is written row by row; drop repeated landings upstream
        rows = df.select(log_line().alias("line")) if df.isStreaming else log_lines(df).select("line")
    else:
        rows = df
    if not df.isStreaming:
        if fmt == "console":
            rows.show(truncate=False)
            return None
        if fmt == "text":
            write_lines(rows, path)
        else:
            write_table(rows, path)
        return None
    writer = rows.writeStream
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if fmt == "console":
        return writer.format("console").option("truncate", "false").start()
    if fmt == "text":
        return writer.foreachBatch(
            lambda b, i: b.write.mode("overwrite").text(f"{path}/batch_id={i}")
        ).start()
    return writer.foreachBatch(lambda b, i: write_batch(b, path, i)).start()


def write_outcomes(
    outcomes: DataFrame, ok_path: str, dead_path: str, staging_path: str, batch_id: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write processed records to a success table and a dead-letter table.

    The outcomes are written once to ``staging_path`` and both outputs are
    filled from that copy, so the processing function is not run again for
    the second write.  Without ``batch_id`` each output is a new table; with it
    only that batch's partition is, so writing a batch again changes
    neither output.  Returns the (ok, dead) rows as written.
    """
    if batch_id is None:
        write_table(outcomes, staging_path)
        saved = outcomes.sparkSession.read.parquet(staging_path)
    else:
        write_batch(outcomes, staging_path, batch_id)
        saved = outcomes.sparkSession.read.parquet(staging_path).filter(
            F.col("batch_id") == batch_id
        ).drop("batch_id")
    ok = saved.filter(F.col("status") == "ok")
    dead = saved.filter(F.col("status") == "skipped")
    if batch_id is None:
        write_table(ok, ok_path)
        write_table(dead, dead_path)
    else:
        write_batch(ok, ok_path, batch_id)
        write_batch(dead, dead_path, batch_id)
    return ok, dead
