"""Helpers to place, run and read back streaming queries.

Working folders live under the session's ``spark.checkpoint.dir``, which
on a cluster names shared storage, so progress checkpoints and sink tables
survive the loss of any executor or of the driver host.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shardflow.sources.tables import SCHEMAS, read_or_empty, read_table


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job ``name`` under the checkpoint directory."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "set spark.checkpoint.dir (shared storage) or pass a work folder explicitly"
        )
    return f"{base.rstrip('/')}/shardflow/{name}-{uuid.uuid4().hex}"


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """A table of a folder of Parquet tables read as a file stream, schema declared.

    The table may be one file or a folder of part files.  A batch takes at most
    ``files_per_batch`` files if given, else about ``bytes_per_batch`` bytes.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # A pattern, because a plain stream path must be a folder.
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.[p]arquet")


def in_parts(spark: SparkSession, tables_dir: str, name: str, work: str, order: str) -> str:
    """A folder in which table ``name`` has several part files, so that a stream can take it in batches.

    That is ``tables_dir`` itself, unless the table there is a single file; then it is
    copied once to ``work``, in ``order``.
    """
    table = read_table(spark, tables_dir, name)
    if len(table.inputFiles()) != 1:
        return tables_dir
    table.repartitionByRange(4, order).sortWithinPartitions(order).write.mode("ignore").parquet(f"{work}/parts/{name}.parquet")
    return f"{work}/parts"


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start the query, process everything available, then stop it."""
    query: StreamingQuery = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def run_with_restart(writer: Callable[[], DataStreamWriter], checkpoint: str) -> None:
    """Run a query until its first batch is done, stop it, and let a new one carry on from the saved progress to the end."""
    first = writer().option("checkpointLocation", checkpoint).start()
    while first.isActive and not first.recentProgress:
        time.sleep(0.1)
    first.stop()
    run_to_end(writer(), checkpoint)


def fixed_table(df: DataFrame, path: str) -> DataFrame:
    """The small table ``df`` as it was when first written to ``path``, so that a restarted job finds it unchanged.

    It is written as one file, which is there as a whole or not at all.
    """
    spark = df.sparkSession
    if not read_or_empty(spark, path, df.schema).head():
        df.coalesce(1).write.mode("append").parquet(path)
    return read_or_empty(spark, path, df.schema)


def run_pipeline(
    stream: DataFrame,
    scheme,
    sink: str,
    checkpoint: str,
    trigger_seconds: float | None = 60.0,
) -> StreamingQuery:
    """Run source, scheme and sink as a stream with periodic progress checkpoints.

    ``scheme`` maps the source frame to the rows to keep (for example
    :func:`shardflow.operators.schemes.decode_payloads`).  Each micro-batch is
    written into its own ``batch_id`` partition of ``sink``, which a retried
    batch replaces, and progress is committed to ``checkpoint`` every
    trigger, so after a stop or a crash the query resumes where it
    committed without losing or repeating rows.  Returns the started query.
    """
    from shardflow.operators.sinks import write_batch

    rows = scheme(stream)
    writer = rows.writeStream.foreachBatch(lambda b, i: write_batch(b, sink, i)).option(
        "checkpointLocation", checkpoint
    )
    if trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
