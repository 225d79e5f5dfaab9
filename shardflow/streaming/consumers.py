"""Streams that stand in for record consumers: they start where consumers stopped, commit for them and retry.

Each job keeps all it needs to carry on in its work folder: Spark's progress, the
starting positions as they were at first, and its results per micro-batch.  Run it again with the same
folder, after a stop, a crash or new data, and it goes on from there.
"""

from __future__ import annotations

import datetime as dt
import pickle
from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from shardflow.functions.keys import sequence_key
from shardflow.operators import checkpoints as ck
from shardflow.operators import delivery as dv
from shardflow.operators import positions as pos
from shardflow.operators import retry, sinks
from shardflow.operators.scan import rank_in_order
from shardflow.plans.retry_jobs import payload_length
from shardflow.session import ship_package
from shardflow.sources import shard_source
from shardflow.sources.tables import RECORD_ID, read_or_empty, read_table
from shardflow.streaming.jobs import catch_up_cap, land, latest_rows
from shardflow.streaming.runner import fixed_table, in_parts, run_to_end, run_with_restart, table_stream, work_dir

KEY = ck.KEY
RECORDS_PER_RANGE = 1000


def stream_from_checkpoints(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime | None = None,
    max_records_per_shard: int | None = None,
    work: str | None = None,
) -> DataFrame:
    """The records that migrated consumers still have to read, streamed from their stored checkpoints on.

    All consumers share one stream over the landed records, with an offset per shard by order
    of arrival; each keeps the records numbered above its own start, so late
    records and new shards reach it too.  ``as_of`` fixes the LATEST starts, by default at the newest change of the stored
    state.  Shards with unreadable stored state deliver nothing; they are listed in
    ``unreadable``, and the starts in ``starts``, below ``work``.  Without ``max_records_per_shard``
    the landed records are taken in about eight batches, or fewer.
    """
    work = work or work_dir(spark, "stream_from_checkpoints")
    landed = land(spark, tables_dir, work)
    nodes = read_table(spark, tables_dir, "state_nodes")
    moment = nodes.agg(F.max("modified_at")).scalar() if as_of is None else as_of
    apps, records = read_table(spark, tables_dir, "consumer_apps"), read_table(spark, tables_dir, "shard_records")
    starts = fixed_table(pos.stream_starts(apps, ck.import_checkpoints(nodes), records, moment), f"{work}/starts")
    sinks.write_batch(starts.filter(~F.col("readable")).select(*KEY), f"{work}/unreadable", 0)
    common = pos.common_starts(starts)
    cap = catch_up_cap(spark, landed) if max_records_per_shard is None else max_records_per_shard

    def writer():
        stream = shard_source.read_stream(spark, landed, f"{work}/source_offsets.json", cap, start_after=common)
        rows = pos.records_from_starts(stream.drop("first_landed_at"), starts)
        return rows.writeStream.foreachBatch(lambda b, i: sinks.write_batch(b, f"{work}/sink", i))

    run_with_restart(writer, f"{work}/checkpoint")
    schema = "prefix string, app_name string, stream_name string, shard_id string, sequence_number string, partition_key string, data binary, start_mode string"
    return read_or_empty(spark, f"{work}/sink", schema)


def range_digits(numbers: DataFrame, per_range: int = RECORDS_PER_RANGE, most: int = 60) -> DataFrame:
    """Per stream, how many leading digits cut its shards' numbers into ranges of about ``per_range`` records or fewer.

    Streams differ in where their numbers begin to vary, so this is measured: first in steps of eight digits, then
    one by one within the step found, since every length tried costs time for every number.
    """
    numbers = numbers.select("stream_name", "shard_id", "sequence_number", sequence_key("sequence_number").alias("_key"))

    def ranges(digits: Column) -> Column:
        return F.approx_count_distinct(F.concat("shard_id", F.lit("/"), F.substring("_key", F.lit(1), digits + 3)))

    def first_enough(counts: Column) -> Column:
        found = F.array_position(F.transform(counts, lambda n: n * per_range >= F.col("_all")), True)
        return F.when(found > 0, found).otherwise(F.size(counts)).cast("int")

    steps = range(8, most + 8, 8)
    every = F.approx_count_distinct(F.concat("shard_id", F.lit("/"), "sequence_number")).alias("_all")
    coarse = numbers.groupBy("stream_name").agg(every, F.array(*(ranges(F.lit(d)) for d in steps)).alias("_ranges"))
    coarse = coarse.select("stream_name", "_all", (first_enough(F.col("_ranges")) * 8 - 8).alias("_below"))
    fine = numbers.join(F.broadcast(coarse), "stream_name").groupBy("stream_name", "_all", "_below")
    fine = fine.agg(F.array(*(ranges(F.col("_below") + d) for d in range(1, 9))).alias("_ranges"))
    return fine.select("stream_name", F.least(F.col("_below") + first_enough(F.col("_ranges")), F.lit(most)).alias("digits"))


def receipt_outcome(receipts: set[tuple[int, str]], limit: int) -> bool | None:
    """Whether a record is resolved, by the rules of :mod:`shardflow.operators.delivery`; None if it was never emitted."""
    retries, emitted = 0, False
    for _, kind in sorted(receipts):
        emitted = emitted or kind == "emit"
        if emitted and (kind == "ack" or kind == "fail" and retries >= limit):
            return True
        retries += emitted and kind == "retry"
    return False if emitted else None


RANGE_SUMMARY = "prefix string, app_name string, stream_name string, shard_id string, range string, records long, unresolved long, safe string"


def summarise_range(key: tuple[Any, ...], batches: Iterator[pd.DataFrame], state: Any) -> Iterator[pd.DataFrame]:
    """Add receipts to one range of a shard's numbers and sum it up.

    ``safe`` is the highest resolved number below the range's lowest unresolved one.
    The range without a name holds what the stored checkpoint has passed; of it only counts that there is some.
    """
    held: dict[str, tuple[set[tuple[int, str]], bool | None]] = pickle.loads(state.get[0]) if state.exists else {}
    touched: dict[str, int] = {}
    for rows in batches:
        for number, no, kind, limit in zip(rows["sequence_number"], rows["receipt_no"], rows["kind"], rows["limit"], strict=True):
            if key[-1] == "":
                number, no = "", 0
            held.setdefault(number, (set(), None))[0].add((no, kind))
            touched[number] = limit
    for number, limit in touched.items():
        held[number] = (held[number][0], receipt_outcome(held[number][0], limit))
    state.update((pickle.dumps(held),))
    known = [(int(n) if n.isdigit() else 0, n, done) for n, (_, done) in held.items() if done is not None]
    gap = min((n for n, _, done in known if not done), default=None)
    safe = max(((n, text) for n, text, done in known if done and (gap is None or n < gap)), default=(0, None))[1]
    summary = (len(known), 0, None) if key[-1] == "" else (len(known), sum(not done for *_, done in known), safe)
    yield pd.DataFrame([(*key, *summary)], columns=[*KEY, "range", "records", "unresolved", "safe"])


def safe_positions(ranges: DataFrame, stored: DataFrame) -> DataFrame:
    """Per consumer and shard, the position that its ranges allow, beside the stored one.

    Only the first range with an unresolved record matters, and those before it.
    """
    shards = ranges.groupBy(*KEY).agg(
        F.sum("records").alias("_records"),
        F.sum("unresolved").alias("unresolved"),
        F.min(F.when(F.col("unresolved") > 0, F.col("range"))).alias("_gap"),
    )
    below = ranges.join(shards.select(*KEY, "_gap"), KEY).filter(F.col("_gap").isNull() | (F.col("range") <= F.col("_gap")))
    safe = below.groupBy(*KEY).agg(F.max_by("safe", F.struct(sequence_key("safe"), F.col("safe"))).alias("_safe"))
    out = shards.filter("_records > 0").join(safe, KEY).join(stored.select(*KEY, F.col("sequence_number").alias("stored_sequence_number")), KEY, "left")
    position = F.coalesce("_safe", "stored_sequence_number")
    return out.select(
        *KEY,
        "stored_sequence_number",
        position.alias("sequence_number"),
        "unresolved",
        (~position.eqNullSafe(F.col("stored_sequence_number"))).alias("changed"),
    )


def stream_commit_checkpoints(
    spark: SparkSession, tables_dir: str, work: str | None = None, per_range: int = RECORDS_PER_RANGE
) -> DataFrame:
    """Consumers' stored checkpoints carried forward over the stream of their delivery receipts.

    State has two levels.  The numbers of each shard are cut into ranges of about ``per_range``
    records; a range keeps its records' receipts in the state store, so a
    micro-batch touches only ranges that it has receipts for.  The summaries of the ranges give the shard's position.  After
    each batch the positions that changed are written as state nodes to ``nodes`` below ``work``.
    """
    work = work or work_dir(spark, "stream_commit_checkpoints")
    ship_package(spark)
    apps = read_table(spark, tables_dir, "consumer_apps")
    nodes = ck.import_checkpoints(read_table(spark, tables_dir, "state_nodes"))
    stored = fixed_table(nodes.join(apps, pos.CONSUMER, "left_semi"), f"{work}/stored")
    digits = fixed_table(range_digits(read_table(spark, tables_dir, "delivery_receipts"), per_range), f"{work}/digits")
    consumers = apps.select(*pos.CONSUMER).join(dv.retry_limits(apps), "app_name", "left")
    source = in_parts(spark, tables_dir, "delivery_receipts", work, "logged_at")

    def ranged(receipts: DataFrame) -> DataFrame:
        key = sequence_key("sequence_number")
        known = receipts.join(consumers, ["app_name", "stream_name"]).join(digits, "stream_name", "left")
        known = known.join(stored.select(*KEY, sequence_key("sequence_number").alias("_stored"), "valid"), KEY, "left")
        passed = F.coalesce(key <= F.col("_stored"), F.lit(False))
        return known.filter(F.coalesce("valid", F.lit(True))).select(
            *KEY,
            F.when(passed, "").otherwise(F.substring(key, F.lit(1), 3 + F.coalesce("digits", F.lit(1)))).alias("range"),
            "sequence_number", "receipt_no", "kind", F.coalesce("retry_limit", F.lit(dv.DEFAULT_RETRY_LIMIT)).alias("limit"),
        )

    def commit(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, f"{work}/ranges", batch_id)
        now = safe_positions(latest_rows(f"{work}/ranges", spark, [*KEY, "range"], batch_id), stored).filter("changed")
        before = read_or_empty(spark, f"{work}/nodes", "path string, json string, batch_id long").filter(F.col("batch_id") < batch_id)
        current = before.groupBy("path").agg(F.max_by("json", "batch_id").alias("json"))
        sinks.write_batch(ck.position_nodes(now).join(current, ["path", "json"], "left_anti"), f"{work}/nodes", batch_id)

    def writer():
        receipts = ranged(table_stream(spark, source, "delivery_receipts", None if source == tables_dir else 1))
        summaries = receipts.groupBy(*KEY, "range").applyInPandasWithState(
            summarise_range, RANGE_SUMMARY, "held binary", "update", GroupStateTimeout.NoTimeout
        )
        return summaries.writeStream.outputMode("update").foreachBatch(commit)

    run_with_restart(writer, f"{work}/checkpoint")
    return safe_positions(latest_rows(f"{work}/ranges", spark, [*KEY, "range"]), stored)


CALLS = (
    "stream_name string, shard_id string, sequence_number string, partition_key string, data binary, "
    "attempt int, outcome string, call_no long, batch_id long"
)


def stream_retry_queue(
    spark: SparkSession,
    tables_dir: str,
    limit: int = retry.DEFAULT_LIMIT,
    max_records_per_shard: int | None = None,
    work: str | None = None,
) -> DataFrame:
    """Every call of the sample function on the record stream, with failed records called again before new ones.

    A micro-batch calls each record at most once: first those that failed in the batch before, in the order of
    their failures, then the new ones.  A record that failed ``limit + 1`` times is skipped.  The calls of a batch
    are written to ``calls`` below ``work``; those that failed are the queue from which the next
    batch starts, also after a restart.  Skipped records are set aside in ``dead``.  When the
    stream has no more records, ticks keep it going until none waits.  Without ``max_records_per_shard``
    the landed records are taken in about eight batches, or fewer.
    """
    work = work or work_dir(spark, "stream_retry_queue")
    landed = land(spark, tables_dir, work)
    cap = catch_up_cap(spark, landed) if max_records_per_shard is None else max_records_per_shard
    calls, tips, ticks = f"{work}/calls", f"{work}/tips", f"{work}/ticks"

    def tick() -> None:
        spark.range(1).coalesce(1).write.mode("append").parquet(ticks)

    def waiting(batch_id: int) -> DataFrame:
        return read_or_empty(spark, calls, CALLS).filter((F.col("batch_id") == batch_id) & (F.col("outcome") == "failed"))

    def process(batch: DataFrame, batch_id: int) -> None:
        again = waiting(batch_id - 1).select(*RECORD_ID, "partition_key", "data", (F.col("attempt") + 1).alias("attempt"), F.col("call_no").alias("_failed"))
        new = batch.select(*RECORD_ID, "partition_key", "data", F.lit(1).alias("attempt"), F.lit(None).cast("long").alias("_failed"))
        due = again.unionByName(new).withColumn("_key", sequence_key("sequence_number"))
        made = read_or_empty(spark, tips, "stream_name string, shard_id string, made long, batch_id long").filter(F.col("batch_id") == batch_id - 1)
        # The ranked rows stay in slices ordered by shard and rank, in which they are called.
        ranked = rank_in_order(due, pos.SHARD, [F.col("_failed").asc_nulls_last(), F.col("_key"), F.col("sequence_number")])
        ranked = ranked.join(F.broadcast(made.select(*pos.SHARD, "made")), pos.SHARD, "left")
        ranked = ranked.withColumn("call_no", F.coalesce("made", F.lit(0)) + F.col("rank"))
        called = retry.call_once(ranked.select(*RECORD_ID, "partition_key", "data", "attempt", "call_no"), payload_length)
        outcome = F.when(~F.col("failed"), "ok").when(F.col("attempt") > limit, "skipped").otherwise("failed")
        sinks.write_batch(called.withColumn("outcome", outcome).drop("failed"), calls, batch_id)
        done = read_or_empty(spark, calls, CALLS).filter(F.col("batch_id") == batch_id)
        sinks.write_batch(done.filter("outcome = 'skipped'").drop("batch_id", "outcome"), f"{work}/dead", batch_id)
        highest = made.select(*pos.SHARD, "made").unionByName(done.select(*pos.SHARD, F.col("call_no").alias("made")))
        sinks.write_batch(highest.groupBy(*pos.SHARD).agg(F.max("made").alias("made")), tips, batch_id)

    def writer():
        records = shard_source.read_stream(spark, landed, f"{work}/source_offsets.json", cap)
        wake = spark.readStream.schema("id long").parquet(ticks).filter("id < 0")  # brings batches, but no rows
        rows = records.unionByName(wake.select(F.lit(None).cast("string").alias("stream_name")), True)
        return rows.writeStream.foreachBatch(process)

    tick()
    run_with_restart(writer, f"{work}/checkpoint")
    while waiting(read_or_empty(spark, tips, "batch_id long").agg(F.max("batch_id")).first()[0]).head():
        tick()
        run_to_end(writer(), f"{work}/checkpoint")
    return read_or_empty(spark, calls, CALLS).select(*RECORD_ID, "attempt", "outcome", "batch_id", "call_no")
