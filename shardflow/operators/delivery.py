"""Delivery state computed in bulk from receipts.

Consumers that acknowledge records one by one log ``emit``, ``retry``,
``ack`` and ``fail`` receipts, ordered within an app, stream and shard by
``receipt_no``.  These operators reduce such a log to per-record status,
the per-shard safe checkpoint, the retry backlog and audits of the log.

Status of a record, reading its receipts in ``receipt_no`` order (exact
repeated rows once):

1. Receipts before its first ``emit`` are ignored; a record without an
   ``emit`` does not exist.
2. The first ``ack``, or the first ``fail`` preceded by at least ``L``
   ``retry`` receipts since the first emit, resolves it as ``acked`` or
   ``skipped``; later receipts change nothing.  ``L`` is the app's retry
   limit, so a record gets ``L + 1`` attempts.
3. Otherwise it is ``retry_due`` when the latest of its ``fail`` and
   ``retry`` receipts is a ``fail``, else ``in_flight``.

Plan shape: exact copies are collapsed first by an aggregate with map-side
combine; the distinct receipts then take one shuffle by record id and one
sort by ``receipt_no``, which the window operators and the status aggregate
share.  Records are small groups, so a hot shard or key does not
concentrate work in one task, and a flood of copies is reduced before it
moves.
Per-shard results are plain aggregates with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardflow.functions.keys import sequence_key
from shardflow.operators.scan import before_in_order, rank_in_order
from shardflow.session import checkpointed
from shardflow.sources.tables import distinct_records

DEFAULT_RETRY_LIMIT = 3

RECORD = ["app_name", "stream_name", "shard_id", "sequence_number"]
SHARD = ["app_name", "stream_name", "shard_id"]
RESOLVED = ("acked", "skipped")


def retry_limits(consumer_apps: DataFrame) -> DataFrame:
    """Per app name, the smallest non-negative retry limit of its settings rows."""
    return (
        consumer_apps.filter(F.col("retry_limit") >= 0)
        .groupBy("app_name")
        .agg(F.min("retry_limit").alias("retry_limit"))
    )


def _with_limit(receipts: DataFrame, limits: DataFrame | int | None) -> DataFrame:
    if limits is None:
        limits = DEFAULT_RETRY_LIMIT
    if isinstance(limits, int):
        if limits < 0:
            raise ValueError("retry limit must not be negative")
        return receipts.withColumn("_limit", F.lit(limits))
    # The limits table has one row per app; Spark broadcasts it when its
    # size statistics allow and falls back to a shuffle join otherwise.
    return receipts.join(
        limits.select("app_name", F.col("retry_limit").alias("_limit")), "app_name", "left"
    ).withColumn("_limit", F.coalesce("_limit", F.lit(DEFAULT_RETRY_LIMIT)))


def receipt_trace(receipts: DataFrame, limits: DataFrame | int | None = None) -> DataFrame:
    """Every distinct receipt annotated with the state of its record.

    Columns: the record id, ``receipt_no``, ``kind``, ``logged_at``,
    ``copies`` (identical rows of the receipt), ``first_emit_no`` and
    ``resolved_no`` of the record (null when absent), ``retries_before``
    (retry receipts since the first emit and strictly before this one) and
    ``limit``.
    """
    ordered = Window.partitionBy(*RECORD).orderBy("receipt_no")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Exact copies are collapsed by an aggregate with map-side combine, so
    # even a receipt repeated millions of times is reduced in every task
    # before the shuffle.  The deduplicated rows then take one exchange by
    # record id, which every window (all with the same ordering, so one
    # sort) and the status aggregate share.
    r = (
        receipts.select(*RECORD, "kind", "receipt_no", "logged_at")
        .groupBy(*RECORD, "receipt_no")
        .agg(
            F.any_value("kind").alias("kind"),
            F.any_value("logged_at").alias("logged_at"),
            F.count(F.lit(1)).alias("copies"),
        )
    )
    r = _with_limit(r, limits)
    r = r.withColumn(
        "first_emit_no", F.min(F.when(F.col("kind") == "emit", F.col("receipt_no"))).over(whole)
    )
    live = F.col("receipt_no") >= F.col("first_emit_no")
    r = r.withColumn(
        "retries_before",
        F.count(F.when(live & (F.col("kind") == "retry"), 1)).over(
            ordered.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    resolving = live & (
        (F.col("kind") == "ack")
        | ((F.col("kind") == "fail") & (F.col("retries_before") >= F.col("_limit")))
    )
    r = r.withColumn("resolved_no", F.min(F.when(resolving, F.col("receipt_no"))).over(whole))
    return r.withColumnRenamed("_limit", "limit")


def _status_from_trace(trace: DataFrame) -> DataFrame:
    at_resolution = F.col("receipt_no") == F.col("resolved_no")
    at_first_emit = F.col("receipt_no") == F.col("first_emit_no")
    agg = (
        trace.filter(F.col("receipt_no") >= F.col("first_emit_no"))
        .groupBy(*RECORD)
        .agg(
            F.min("first_emit_no").alias("first_emit_no"),
            F.min("resolved_no").alias("resolved_no"),
            F.max(F.when(at_resolution, F.col("kind"))).alias("_res_kind"),
            F.max(F.when(at_resolution, F.col("retries_before"))).alias("_res_retries"),
            F.count(F.when(F.col("kind") == "retry", 1)).alias("_all_retries"),
            F.max_by(
                "kind", F.when(F.col("kind").isin("fail", "retry"), F.col("receipt_no"))
            ).alias("_last_fail_or_retry"),
            F.max(F.when(at_first_emit, F.col("logged_at"))).alias("first_emit_at"),
            F.max(F.when(at_resolution, F.col("logged_at"))).alias("resolved_at"),
        )
    )
    status = (
        F.when(F.col("_res_kind") == "ack", "acked")
        .when(F.col("_res_kind") == "fail", "skipped")
        .when(F.col("_last_fail_or_retry") == "fail", "retry_due")
        .otherwise("in_flight")
    )
    return agg.select(
        *RECORD,
        status.alias("status"),
        F.coalesce("_res_retries", "_all_retries").cast("int").alias("retries"),
        "first_emit_no",
        "resolved_no",
        "first_emit_at",
        "resolved_at",
    )


def delivery_status(
    receipts: DataFrame, limits: DataFrame | int | None = None, *, timings: bool = False
) -> DataFrame:
    """One status per emitted record: acked, skipped, retry_due or in_flight.

    ``limits`` is a table of (app_name, retry_limit), as from
    :func:`retry_limits`, or one limit for all apps (default 3).  With
    ``timings`` the logged times of the first emit and the resolving
    receipt are kept as ``first_emit_at`` and ``resolved_at``.
    """
    out = _status_from_trace(receipt_trace(receipts, limits))
    if not timings:
        out = out.drop("first_emit_at", "resolved_at")
    return out


def is_resolved(status: Column | str = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.isin(*RESOLVED)


def safe_checkpoint(
    status: DataFrame, previous: DataFrame | None = None, materialize: bool = True
) -> DataFrame:
    """Per app, stream and shard, the end of the unbroken run of resolved records.

    ``gap`` is the numerically lowest unresolved sequence number; the
    checkpoint is the highest resolved number below it, or the highest
    resolved one when there is no gap.  When there is no such record the
    ``previous`` checkpoint (a table of app_name, stream_name, shard_id,
    checkpoint) stands, else null.  Skipped records count as resolved.

    Two aggregates with map-side combine and a join of the small per-shard
    gap table back to the resolved rows; no window over a whole shard, so a
    hot shard does not end up in one task.  The narrow status rows are read
    twice, so they are written once first (``materialize``) instead of
    recomputing the receipt shuffle for the second read.
    """
    s = status.select(*SHARD, "sequence_number", is_resolved().alias("_ok")).withColumn(
        "_key", sequence_key("sequence_number")
    )
    if materialize:
        s = checkpointed(s)
    unresolved_key = F.when(~F.col("_ok"), F.col("_key"))
    per_shard = s.groupBy(*SHARD).agg(
        F.min(unresolved_key).alias("_gap_key"),
        F.min_by("sequence_number", unresolved_key).alias("gap"),
        F.count(F.when(F.col("_ok"), 1)).alias("resolved"),
        F.count(F.when(~F.col("_ok"), 1)).alias("unresolved"),
    )
    below_gap = (
        s.filter("_ok")
        .join(per_shard.select(*SHARD, "_gap_key"), SHARD)
        .filter(F.col("_gap_key").isNull() | (F.col("_key") < F.col("_gap_key")))
        .groupBy(*SHARD)
        .agg(F.max_by("sequence_number", "_key").alias("_ck"))
    )
    out = per_shard.join(below_gap, SHARD, "left")
    if previous is not None:
        out = out.join(
            previous.select(*SHARD, F.col("checkpoint").alias("_prev")), SHARD, "left"
        )
        checkpoint = F.coalesce("_ck", "_prev")
    else:
        checkpoint = F.col("_ck")
    return out.select(
        *SHARD,
        checkpoint.alias("checkpoint"),
        "gap",
        F.col("resolved").cast("bigint"),
        F.col("unresolved").cast("bigint"),
    )


def retry_backlog(status: DataFrame, receipts: DataFrame, records: DataFrame) -> DataFrame:
    """Records due for another delivery, with payloads, oldest failure first.

    One row per ``retry_due`` record.  ``fail_no`` is its latest ``fail``
    receipt, ``position`` the 1-based rank by ``fail_no`` within the app,
    stream and shard.  Payloads come from the landed records (repeated
    landings once) and are null when the record was never landed.

    The rank is a balanced ordered scan, so a stuck consumer with a long
    backlog on one shard does not put it all in one task.
    """
    due = status.filter(F.col("status") == "retry_due").select(*RECORD, "first_emit_no")
    fails = (
        receipts.filter(F.col("kind") == "fail")
        .join(due, RECORD, "left_semi")
        .groupBy(*RECORD)
        .agg(F.max("receipt_no").alias("fail_no"))
    )
    payloads = (
        records.join(
            due.select("stream_name", "shard_id", "sequence_number").distinct(),
            ["stream_name", "shard_id", "sequence_number"],
            "left_semi",
        )
        .groupBy("stream_name", "shard_id", "sequence_number")
        .agg(F.any_value("partition_key").alias("partition_key"), F.any_value("data").alias("data"))
    )
    ranked = rank_in_order(fails, SHARD, ["fail_no", "sequence_number"], "position")
    return ranked.join(payloads, ["stream_name", "shard_id", "sequence_number"], "left").select(
        *RECORD,
        "fail_no",
        F.col("position").cast("bigint"),
        "partition_key",
        "data",
    )


def lost_records(positions: DataFrame, status: DataFrame, records: DataFrame) -> DataFrame:
    """Landed records that a consumer's checkpoint has passed although they were never acked or skipped.

    ``positions`` has ``checkpoint`` per prefix, app, stream and shard.  Each consumer is held to the records from its
    first one with a status on.  ``status`` is the record's, or ``never_emitted``.  Ids
    are compared first, so only the lost records' payloads move.
    """
    first = status.groupBy(*SHARD).agg(F.min(sequence_key("sequence_number")).alias("_first"))
    spans = positions.filter(F.col("checkpoint").isNotNull()).join(first, SHARD).select("prefix", *SHARD, "_first", sequence_key("checkpoint").alias("_last"))
    landed = records.select("stream_name", "shard_id", "sequence_number").distinct()
    passed = landed.join(spans, ["stream_name", "shard_id"]).filter(sequence_key("sequence_number").between(F.col("_first"), F.col("_last")))
    lost = (
        passed.join(status.select(*RECORD, "status"), RECORD, "left")
        .filter(F.col("status").isNull() | ~is_resolved())
        .select("prefix", *RECORD, F.coalesce("status", F.lit("never_emitted")).alias("status"))
    )
    payloads = distinct_records(records, "partition_key", "data")
    return lost.join(payloads, ["stream_name", "shard_id", "sequence_number"]).select("prefix", *RECORD, "status", "partition_key", "data")


def duplicate_deliveries(receipts: DataFrame, status: DataFrame) -> DataFrame:
    """Records emitted more than once (distinct emit receipts), with their status."""
    emits = (
        receipts.filter(F.col("kind") == "emit")
        .select(*RECORD, "receipt_no")
        .groupBy(*RECORD)
        .agg(
            F.count_distinct("receipt_no").alias("emits"),
            F.min("receipt_no").alias("first_emit_no"),
            F.max("receipt_no").alias("last_emit_no"),
        )
        .filter(F.col("emits") >= 2)
    )
    return emits.join(status.select(*RECORD, "status"), RECORD, "left").select(
        *RECORD,
        F.col("emits").cast("bigint"),
        "first_emit_no",
        "last_emit_no",
        "status",
    )


def ignored_receipts(trace: DataFrame) -> DataFrame:
    """Receipts that take no part in any record's status, with the reason.

    Reasons, first that applies: ``never_emitted`` (the record has no emit),
    ``before_emit``, ``after_resolution`` and ``extra_emit`` (an emit after
    the first, while the record is unresolved).  Input is
    :func:`receipt_trace`.
    """
    no = F.col("receipt_no")
    reason = (
        F.when(F.col("first_emit_no").isNull(), "never_emitted")
        .when(no < F.col("first_emit_no"), "before_emit")
        .when(F.col("resolved_no").isNotNull() & (no > F.col("resolved_no")), "after_resolution")
        .when((F.col("kind") == "emit") & (no > F.col("first_emit_no")), "extra_emit")
    )
    return (
        trace.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "app_name",
            "stream_name",
            "shard_id",
            "receipt_no",
            "sequence_number",
            "kind",
            "reason",
            F.col("copies").cast("bigint"),
        )
    )


def retry_histogram(status: DataFrame) -> DataFrame:
    """Records per app, stream, final status and retry count, with their share."""
    groups = status.groupBy("app_name", "stream_name", "status", "retries").agg(
        F.count(F.lit(1)).alias("records")
    )
    totals = groups.groupBy("app_name", "stream_name").agg(F.sum("records").alias("_total"))
    return groups.join(totals, ["app_name", "stream_name"]).select(
        "app_name",
        "stream_name",
        "status",
        F.col("retries").cast("int"),
        F.col("records").cast("bigint"),
        (F.col("records") / F.col("_total")).cast("double").alias("share"),
    )


def order_violations(receipts: DataFrame) -> DataFrame:
    """First deliveries whose sequence number is below an earlier first delivery.

    Per app, stream and shard the first emits are ordered by ``receipt_no``;
    a first emit is a violation when its number is numerically lower than
    the highest of all earlier first emits (``previous_max``).  Equal
    values pass.  The running maximum in receipt order is an ordered scan
    that stays balanced when one shard holds most first emits.
    """
    first = (
        receipts.filter(F.col("kind") == "emit")
        .groupBy(*RECORD)
        .agg(F.min("receipt_no").alias("receipt_no"))
        .withColumn("_key", sequence_key("sequence_number"))
    )
    first = before_in_order(
        first,
        SHARD,
        ["receipt_no"],
        F.struct(F.col("_key"), F.col("sequence_number")),
        "_prev",
        "max",
    )
    return first.filter(F.col("_key") < F.col("_prev._key")).select(
        *RECORD, "receipt_no", F.col("_prev.sequence_number").alias("previous_max")
    )


def ack_latency_quantiles(status: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of first-emit-to-resolution time per app and stream.

    ``status`` must come from :func:`delivery_status` with ``timings=True``.
    Latency is in seconds and may be negative when logging lags.  Quantiles
    use Spark's mergeable sketch (relative rank error ``1 / accuracy``).
    """
    lat = status.filter(is_resolved()).withColumn(
        "_lat",
        (F.unix_micros("resolved_at") - F.unix_micros("first_emit_at")) / F.lit(1_000_000.0),
    )
    q = F.percentile_approx("_lat", [0.5, 0.9, 0.99], accuracy)
    return (
        lat.groupBy("app_name", "stream_name")
        .agg(F.count(F.lit(1)).alias("resolved"), q.alias("_q"))
        .select(
            "app_name",
            "stream_name",
            F.col("resolved").cast("bigint"),
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def unresolved_age(status: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per app, stream and shard: unresolved records and how long the oldest has waited.

    ``status`` must come from :func:`delivery_status` with ``timings=True``.
    ``oldest_sequence`` is the numerically lowest unresolved record (the
    gap that holds the checkpoint back), ``oldest_emit_at`` the earliest
    first-emit time among unresolved records, and ``age_seconds`` the newest
    receipt of the shard minus that time.  Shards with nothing unresolved
    give no row.
    """
    open_ = status.filter(~is_resolved()).withColumn("_key", sequence_key("sequence_number"))
    per_shard = open_.groupBy(*SHARD).agg(
        F.count(F.lit(1)).alias("unresolved"),
        F.min_by("sequence_number", "_key").alias("oldest_sequence"),
        F.min("first_emit_at").alias("oldest_emit_at"),
    )
    newest = receipts.groupBy(*SHARD).agg(F.max("logged_at").alias("_newest"))
    return per_shard.join(newest, SHARD, "left").select(
        *SHARD,
        F.col("unresolved").cast("bigint"),
        "oldest_sequence",
        "oldest_emit_at",
        ((F.unix_micros("_newest") - F.unix_micros("oldest_emit_at")) / F.lit(1_000_000.0)).alias(
            "age_seconds"
        ),
    )
