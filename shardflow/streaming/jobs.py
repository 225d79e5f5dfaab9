"""Streaming jobs over the record and receipt tables.

Every job runs a real Structured Streaming query to the end of the
available input and returns its sink, read back as a table.  Sinks are
written per micro-batch into a ``batch_id`` partition that a retried batch
replaces, so a restart never duplicates rows; progress is checkpointed in
the job's work folder, so a stopped or crashed query resumes where it
committed.

Keyed results (per device, per record, per shard) are kept as change logs:
each batch appends the rows it changed under its ``batch_id`` and a reader
takes the newest row of every key (merge on read).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardflow.functions.keys import sequence_key
from shardflow.functions.text import strict_utf8
from shardflow.operators import delivery as dv
from shardflow.operators import retry, schemes, sinks
from shardflow.plans.retry_jobs import payload_length
from shardflow.session import ship_package
from shardflow.sources import landing, shard_source
from shardflow.sources.tables import RECORD_ID, one_per_task, read_table
from shardflow.streaming.runner import in_parts, run_to_end, run_with_restart, table_stream, work_dir


def latest_rows(path: str, spark: SparkSession, keys: list[str], upto: int | None = None) -> DataFrame:
    """Newest row of every key in a change log written by :func:`sinks.write_batch`."""
    log = spark.read.parquet(path)
    if upto is not None:
        log = log.filter(F.col("batch_id") <= upto)
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    return (
        log.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), "batch_id").alias("_row"))
        .select(*keys, "_row.*")
    )


def first_landings(records: DataFrame) -> DataFrame:
    """A record stream with repeated landings dropped; the ids seen are kept in state."""
    ship_package(records.sparkSession)
    return one_per_task(records, RECORD_ID).dropDuplicates(RECORD_ID)


def land(spark: SparkSession, tables_dir: str, work: str) -> str:
    """Land what the record table has gained under ``work``, with arrival numbers, for the shard source; returns its path."""
    path = f"{work}/landed"
    landing.append_landing(read_table(spark, tables_dir, "shard_records"), path)
    return path


def catch_up_cap(spark: SparkSession, landed: str, batches: int = 8, least: int = 10000) -> int:
    """Records per shard and batch with which a stream reads a landed table in about ``batches`` batches.

    A batch has a fixed cost, so a long backlog is taken in larger batches, not in more of them.
    """
    longest = landing.landing_log(spark, landed).agg(F.max("last_no")).first()[0] or 0
    return max(least, -(-longest // batches))


def shard_reader(
    spark: SparkSession, landed: str, work: str, cap: int, initial_position: str = "TRIM_HORIZON"
) -> DataFrame:
    """Stream a landed table with one offset per shard and ``cap`` records per shard per batch."""
    return shard_source.read_stream(
        spark, landed, f"{work}/source_offsets.json", cap, initial_position
    )


def shard_stream(
    spark: SparkSession, tables_dir: str, max_records_per_shard: int = 10000, work: str | None = None
) -> DataFrame:
    """Every record read as a stream of capped per-shard batches, with its batch id.

    The default cap is 10,000 records per shard and batch, a common records
    per fetch.
    """
    work = work or work_dir(spark, "shard_stream")
    landed = land(spark, tables_dir, work)
    stream = shard_reader(spark, landed, work, max_records_per_shard)
    sink = f"{work}/sink"
    run_to_end(
        stream.writeStream.foreachBatch(lambda b, i: sinks.write_batch(b, sink, i)),
        f"{work}/checkpoint",
    )
    return spark.read.parquet(sink).select(
        "stream_name", "shard_id", "sequence_number", "partition_key", "data", "batch_id"
    )


def _decoded(stream: DataFrame) -> DataFrame:
    return stream.select(
        "stream_name",
        "shard_id",
        "sequence_number",
        "partition_key",
        strict_utf8("data").alias("data_text"),
    )


def stream_consume_restart(
    spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, work: str | None = None
) -> DataFrame:
    """Decode the record stream into a sink, stopping once and resuming from progress.

    The landed table itself is the stream; ids seen before are kept in state.
    The first run is stopped after its first batch, maybe in the midst of the
    next; the second resumes from the saved progress and reads the rest.  The
    sink holds every record once.  Every batch writes the state anew, so by default a batch
    takes a quarter of the table's files, however many there are.
    """
    work = work or work_dir(spark, "stream_consume_restart")
    sink = f"{work}/sink"
    source = in_parts(spark, tables_dir, "shard_records", work, "landed_at")
    if files_per_batch is None:
        files_per_batch = -(-len(read_table(spark, source, "shard_records").inputFiles()) // 4) or 1

    def writer():
        stream = first_landings(table_stream(spark, source, "shard_records", files_per_batch))
        return _decoded(stream).writeStream.foreachBatch(lambda b, i: sinks.write_batch(b, sink, i))

    run_with_restart(writer, f"{work}/checkpoint")
    return spark.read.parquet(sink).drop("batch_id")


def stream_dedup_records(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The record stream with repeated landings dropped, seen ids kept in state."""
    work = work or work_dir(spark, "stream_dedup_records")
    stream = first_landings(table_stream(spark, tables_dir, "shard_records"))
    sink = f"{work}/sink"
    run_to_end(
        stream.writeStream.foreachBatch(lambda b, i: sinks.write_batch(b, sink, i)),
        f"{work}/checkpoint",
    )
    return spark.read.parquet(sink).select(
        "stream_name", "shard_id", "sequence_number", "partition_key", "data", "landed_at"
    )


def stream_shard_counts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Running per-shard distinct records, payload bytes and highest sequence number."""
    work = work or work_dir(spark, "stream_shard_counts")
    stream = (
        first_landings(table_stream(spark, tables_dir, "shard_records"))
        .groupBy("stream_name", "shard_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(F.length("data")).alias("bytes"),
            F.max(F.struct(sequence_key("sequence_number").alias("k"), F.col("sequence_number").alias("s"))).alias("_top"),
        )
        .select(
            "stream_name",
            "shard_id",
            F.col("records").cast("bigint"),
            F.col("bytes").cast("bigint"),
            F.col("_top.s").alias("highest_sequence"),
        )
    )
    sink = f"{work}/sink"
    run_to_end(
        stream.writeStream.outputMode("update").foreachBatch(
            lambda b, i: sinks.write_batch(b, sink, i)
        ),
        f"{work}/checkpoint",
    )
    return latest_rows(sink, spark, ["stream_name", "shard_id"])


def newest_readings(records: DataFrame) -> DataFrame:
    """Newest reading of every device in a table or stream of records.

    Payloads without a device or time come out as rows in which that is null.  Spark would move a
    filter for them below the parsing, where it parses each payload many times.
    """
    telemetry = schemes.with_decoded_json(records.filter(F.col("stream_name") == schemes.TELEMETRY))
    parsed = telemetry.select("shard_id", "sequence_number", schemes.telemetry_fields(telemetry).alias("t"))
    # One max keeps the whole reading; its first three fields decide.
    order = ["event_ts", sequence_key("sequence_number").alias("_key"), "shard_id"]
    newest = F.max(F.struct(*order, "temp_c", "rh_pct", "battery_v", "status", "sequence_number"))
    columns = ["event_ts", "temp_c", "rh_pct", "battery_v", "status", "shard_id", "sequence_number"]
    by_device = parsed.select("shard_id", "sequence_number", "t.*").groupBy("device_id").agg(newest.alias("_newest"))
    return by_device.select("device_id", *(f"_newest.{c}" for c in columns))


def stream_latest_reading(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Newest reading of every device, upserted into a keyed table as telemetry streams in.

    The newest reading has the greatest ``event_ts``; ties go to the higher
    sequence number, then the larger shard id, so a late record with an
    older reading never replaces a newer one.
    """
    work = work or work_dir(spark, "stream_latest_reading")
    stream = newest_readings(table_stream(spark, tables_dir, "shard_records"))
    sink = f"{work}/sink"
    run_to_end(
        stream.writeStream.outputMode("update").foreachBatch(
            lambda b, i: sinks.write_batch(b.dropna(subset=["device_id", "event_ts"]), sink, i)
        ),
        f"{work}/checkpoint",
    )
    return latest_rows(sink, spark, ["device_id"])


def stream_retry_dead_letters(
    spark: SparkSession, tables_dir: str, limit: int = retry.DEFAULT_LIMIT, work: str | None = None
) -> DataFrame:
    """Process the record stream with retries into an ``ok`` and a ``dead`` sink.

    Each batch's outcomes are written once to ``outcomes`` (so the function
    runs once per record and batch) and both sinks are filled from that
    copy, each replacing its own ``batch_id`` partition on a retry.
    """
    work = work or work_dir(spark, "stream_retry_dead_letters")
    stream = first_landings(table_stream(spark, tables_dir, "shard_records"))

    def process(batch: DataFrame, batch_id: int) -> None:
        recs = batch.select(*RECORD_ID, "partition_key", "data")
        out = retry.process_with_retry(recs, payload_length, T.LongType(), limit)
        sinks.write_outcomes(out, f"{work}/ok", f"{work}/dead", f"{work}/outcomes", batch_id)

    run_to_end(stream.writeStream.foreachBatch(process), f"{work}/checkpoint")
    # Read with the declared schema: a sink that never got a row is empty.
    schema = (
        "stream_name string, shard_id string, sequence_number string, partition_key string, "
        "data binary, attempts int, status string, result bigint, error string, batch_id bigint"
    )
    sinks_read = [
        spark.read.schema(schema).parquet(f"{work}/{name}").select(
            *RECORD_ID, F.lit(name).alias("sink"), F.col("attempts").cast("int")
        )
        for name in ("ok", "dead")
    ]
    return sinks_read[0].unionByName(sinks_read[1])


def stream_delivery_status(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Each record's delivery status maintained over the receipt stream.

    Statuses are kept per record in the state store (:func:`track_statuses`),
    so a batch costs in proportion to the records it touches.
    """
    work = work or work_dir(spark, "stream_delivery_status")
    track_statuses(spark, tables_dir, work)
    return latest_rows(f"{work}/status", spark, dv.RECORD)


def safe_checkpoint_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Each consumer's safe checkpoint per shard maintained over the receipt stream."""
    work = work or work_dir(spark, "safe_checkpoint_stream")
    track_receipts(spark, tables_dir, work)
    return latest_rows(f"{work}/checkpoints", spark, dv.SHARD)


def status_from_receipts(receipts: Column, limit: Column) -> Column:
    """Status struct of one record from its distinct receipts (array of receipt_no, kind).

    The rules of :func:`shardflow.operators.delivery.delivery_status`, as a
    sequential fold over the receipts in ``receipt_no`` order; null when the
    record was never emitted.
    """
    arr = F.array_sort(receipts)
    emits = F.filter(arr, lambda x: x["kind"] == "emit")
    first = F.when(F.size(emits) > 0, emits[0]["receipt_no"])
    live = F.filter(arr, lambda x: x["receipt_no"] >= first)
    zero = F.struct(
        F.lit(0).alias("retries"),
        F.lit(None).cast("bigint").alias("res_no"),
        F.lit(None).cast("string").alias("res_kind"),
        F.lit(None).cast("string").alias("last"),
    )

    def step(acc: Column, x: Column) -> Column:
        open_ = acc["res_no"].isNull()
        resolving = open_ & (
            (x["kind"] == "ack") | ((x["kind"] == "fail") & (acc["retries"] >= limit))
        )
        return F.struct(
            F.when(open_ & ~resolving & (x["kind"] == "retry"), acc["retries"] + 1)
            .otherwise(acc["retries"])
            .alias("retries"),
            F.when(resolving, x["receipt_no"]).otherwise(acc["res_no"]).alias("res_no"),
            F.when(resolving, x["kind"]).otherwise(acc["res_kind"]).alias("res_kind"),
            F.when(x["kind"].isin("fail", "retry"), x["kind"]).otherwise(acc["last"]).alias("last"),
        )

    fold = F.aggregate(live, zero, step)
    status = (
        F.when(fold["res_kind"] == "ack", "acked")
        .when(fold["res_kind"] == "fail", "skipped")
        .when(fold["last"] == "fail", "retry_due")
        .otherwise("in_flight")
    )
    return F.when(
        first.isNotNull(),
        F.struct(
            status.alias("status"),
            fold["retries"].cast("int").alias("retries"),
            first.alias("first_emit_no"),
            fold["res_no"].alias("resolved_no"),
        ),
    )


def status_stream(spark: SparkSession, tables_dir: str, stream: DataFrame | None = None) -> DataFrame:
    """Record statuses over a receipt stream, kept in the state store.

    A streaming aggregation keeps each record's distinct receipts (numbers
    and kinds, no payloads) in Spark's state store, keyed by record and
    spread over its partitions; a batch touches only the records it has
    receipts for, and a late receipt re-derives its record's status.  Run
    in update mode: each batch yields the records whose status it touched.
    """
    limits = dv.retry_limits(read_table(spark, tables_dir, "consumer_apps"))
    receipts = stream if stream is not None else table_stream(spark, tables_dir, "delivery_receipts")
    per_record = (
        receipts.join(limits.select("app_name", F.col("retry_limit").alias("_limit")), "app_name", "left")
        .groupBy(*dv.RECORD)
        .agg(
            F.collect_set(F.struct("receipt_no", "kind")).alias("_receipts"),
            F.max(F.coalesce("_limit", F.lit(dv.DEFAULT_RETRY_LIMIT))).alias("_limit"),
        )
    )
    return (
        per_record.select(*dv.RECORD, status_from_receipts(F.col("_receipts"), F.col("_limit")).alias("s"))
        .filter(F.col("s").isNotNull())
        .select(*dv.RECORD, "s.*")
    )


def track_statuses(spark: SparkSession, tables_dir: str, work: str, stream: DataFrame | None = None) -> None:
    """Append every batch's changed record statuses to a change log under ``work``."""
    statuses = status_stream(spark, tables_dir, stream)
    run_to_end(
        statuses.writeStream.outputMode("update").foreachBatch(
            lambda b, i: sinks.write_batch(b, f"{work}/status", i)
        ),
        f"{work}/checkpoint",
    )


def track_receipts(spark: SparkSession, tables_dir: str, work: str, stream: DataFrame | None = None) -> None:
    """Maintain record statuses and each shard's safe checkpoint over a receipt stream.

    Per batch: the changed statuses (from :func:`status_stream`) are
    appended to a status log, and the safe checkpoint of every shard they
    belong to is recomputed from the newest statuses of that shard and
    appended to a checkpoint log.  Neither log holds payloads, and the
    results do not depend on how the receipts are cut into batches or how
    late they come.
    """
    status_log = f"{work}/status"
    checkpoint_log = f"{work}/checkpoints"

    def update(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        sinks.write_batch(batch, status_log, batch_id)
        touched = s.read.parquet(status_log).filter(F.col("batch_id") == batch_id).select(*dv.SHARD).distinct()
        current = latest_rows(status_log, s, dv.RECORD, batch_id).join(touched, dv.SHARD, "left_semi")
        sinks.write_batch(dv.safe_checkpoint(current), checkpoint_log, batch_id)

    run_to_end(
        status_stream(spark, tables_dir, stream).writeStream.outputMode("update").foreachBatch(update),
        f"{work}/checkpoint",
    )


