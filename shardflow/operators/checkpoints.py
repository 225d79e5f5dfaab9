"""Stored consumer state and checkpoint logs.

Stored state is a tree of nodes: ``/{prefix}/{app}/{stream}/{shardId}/state``
holds ``{"checkpoint":"<seq>"}`` (``""`` means none) and
``/{prefix}/{app}/{stream}/shardList`` holds ``{"shardList":[...]}``.  The
prefix is itself a path and may contain ``/``, so paths are parsed from the
right.  These operators convert such a dump to and from tables, merge new
checkpoints into stored ones without moving backwards, and audit both the
commit log and the stored positions against the landed records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardflow.functions.keys import is_digits, sequence_key, shard_index
from shardflow.functions.text import json_document
from shardflow.operators.scan import before_in_order
from shardflow.sources.tables import distinct_records

KEY = ["prefix", "app_name", "stream_name", "shard_id"]
SHARD = ["stream_name", "shard_id"]

_STATE_PATH = r"^/(.+)/([^/]+)/([^/]+)/([^/]+)/state$"
_LIST_PATH = r"^/(.+)/([^/]+)/([^/]+)/shardList$"


def _json_kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def import_checkpoints(nodes: DataFrame) -> DataFrame:
    """Checkpoint table from ``/.../state`` nodes, one row per node.

    ``valid`` is false, with a null ``sequence_number``, when the JSON is not
    an object with a string ``checkpoint``; white space and extra fields do
    not matter.  An empty checkpoint becomes null.
    """
    state = nodes.filter(F.col("path").rlike(_STATE_PATH))
    v = json_document("json")
    valid = F.coalesce(
        F.schema_of_variant(v).startswith("OBJECT") & (_json_kind(v, "$.checkpoint") == "STRING"),
        F.lit(False),
    )
    value = F.try_variant_get(v, "$.checkpoint", "string")
    return state.select(
        F.regexp_extract("path", _STATE_PATH, 1).alias("prefix"),
        F.regexp_extract("path", _STATE_PATH, 2).alias("app_name"),
        F.regexp_extract("path", _STATE_PATH, 3).alias("stream_name"),
        F.regexp_extract("path", _STATE_PATH, 4).alias("shard_id"),
        F.when(valid, F.nullif(value, F.lit(""))).alias("sequence_number"),
        valid.alias("valid"),
    )


def import_shard_lists(nodes: DataFrame) -> DataFrame:
    """One row per element of every readable ``/.../shardList`` node."""
    lists = nodes.filter(F.col("path").rlike(_LIST_PATH))
    v = json_document("json")
    ids = F.when(
        F.schema_of_variant(v).startswith("OBJECT")
        & _json_kind(v, "$.shardList").startswith("ARRAY"),
        F.try_variant_get(v, "$.shardList", "array<string>"),
    )
    return lists.select(
        F.regexp_extract("path", _LIST_PATH, 1).alias("prefix"),
        F.regexp_extract("path", _LIST_PATH, 2).alias("app_name"),
        F.regexp_extract("path", _LIST_PATH, 3).alias("stream_name"),
        F.posexplode(ids).alias("position", "shard_id"),
    ).select("prefix", "app_name", "stream_name", F.col("position").cast("int"), "shard_id")


def highest_commits(commits: DataFrame) -> DataFrame:
    """Per checkpoint key, the numerically highest non-empty committed value.

    Among equal values the one committed last wins.  A key with only empty
    commits gets a null ``checkpoint``.
    """
    c = commits.withColumn(
        "_order",
        F.when(
            F.col("sequence_number") != "",
            F.struct(sequence_key("sequence_number").alias("k"), F.col("committed_at").alias("t")),
        ),
    )
    return c.groupBy(*KEY).agg(F.max_by("sequence_number", "_order").alias("checkpoint"))


def passed_by_all(commits: DataFrame) -> DataFrame:
    """Per stream and shard, the ``limit_key`` up to which every consumer of the stream has read.

    The consumers of a stream are those with any commit for it.  A shard in which one of
    them has no position gives no row.
    """
    positions = highest_commits(commits)
    consumers = positions.select("prefix", "app_name", "stream_name").distinct().groupBy("stream_name").agg(F.count(F.lit(1)).alias("_all"))
    shards = positions.groupBy(*SHARD).agg(F.count("checkpoint").alias("_have"), F.min(sequence_key("checkpoint")).alias("limit_key"))
    return shards.join(consumers, "stream_name").filter("_have = _all").select(*SHARD, "limit_key")


def export_state(commits: DataFrame) -> DataFrame:
    """State nodes (path, json) holding the highest committed position of every shard.

    Adds one ``shardList`` node per prefix, app and stream listing its
    shards in shard-index order.  Importing the export returns the values.
    """
    best = highest_commits(commits)
    state = best.select(
        F.concat_ws("/", F.lit(""), *KEY, F.lit("state")).alias("path"),
        F.to_json(F.struct(F.coalesce("checkpoint", F.lit("")).alias("checkpoint"))).alias("json"),
    )
    ordered = F.array_sort(
        F.collect_list(F.struct(shard_index("shard_id").alias("i"), F.col("shard_id").alias("id")))
    )
    lists = best.groupBy("prefix", "app_name", "stream_name").agg(
        F.transform(ordered, lambda e: e["id"]).alias("shardList")
    )
    shard_lists = lists.select(
        F.concat_ws("/", F.lit(""), "prefix", "app_name", "stream_name", F.lit("shardList")).alias(
            "path"
        ),
        F.to_json(F.struct("shardList")).alias("json"),
    )
    return state.unionByName(shard_lists)


def position_nodes(positions: DataFrame) -> DataFrame:
    """State nodes (path, json) of checkpoint rows; no position is written as empty text."""
    return positions.select(
        F.concat_ws("/", F.lit(""), *KEY, F.lit("state")).alias("path"),
        F.to_json(F.struct(F.coalesce("sequence_number", F.lit("")).alias("checkpoint"))).alias("json"),
    )


def changed_nodes(export: DataFrame, stored_nodes: DataFrame) -> DataFrame:
    """Exported nodes whose value differs from the stored one (or that are new).

    Values are compared, not texts: white space and further fields of a stored
    node are no change.
    """
    v = json_document("json")
    value = F.when(F.col("path").endswith("/state"), F.array(F.try_variant_get(v, "$.checkpoint", "string"))).otherwise(
        F.try_variant_get(v, "$.shardList", "array<string>")
    )
    return export.withColumn("_value", value).join(
        stored_nodes.select("path", value.alias("_value")), ["path", "_value"], "left_anti"
    ).drop("_value")


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per checkpoint key, the last commit by time (ties: numerically higher); "" as null."""
    order = F.struct(
        F.col("committed_at").alias("t"),
        sequence_key(F.nullif("sequence_number", F.lit(""))).alias("k"),
    )
    return commits.groupBy(*KEY).agg(
        F.nullif(F.max_by("sequence_number", order), F.lit("")).alias("sequence_number")
    )


def merge_checkpoints(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` positions into ``stored`` ones, never moving backwards.

    Both inputs are (prefix, app_name, stream_name, shard_id,
    sequence_number) with null meaning none.  ``sequence_number`` is the
    numerically higher of the two (stored's string when equal); ``changed``
    flags rows whose value differs from the stored one, which are the only
    rows to write back.
    """
    s = stored.select(*KEY, F.col("sequence_number").alias("stored_sequence_number"))
    n = new.select(*KEY, F.col("sequence_number").alias("new_sequence_number"))
    m = s.join(n, KEY, "full_outer")
    sk = sequence_key("stored_sequence_number")
    nk = sequence_key("new_sequence_number")
    merged = (
        F.when(F.col("stored_sequence_number").isNull(), F.col("new_sequence_number"))
        .when(F.col("new_sequence_number").isNull(), F.col("stored_sequence_number"))
        .when(nk > sk, F.col("new_sequence_number"))
        .otherwise(F.col("stored_sequence_number"))
    )
    m = m.withColumn("sequence_number", merged)
    return m.select(
        *KEY,
        "stored_sequence_number",
        "new_sequence_number",
        "sequence_number",
        (~F.col("sequence_number").eqNullSafe(F.col("stored_sequence_number"))).alias("changed"),
    )


def checkpoint_regressions(commits: DataFrame) -> DataFrame:
    """Commits that move a shard's position backwards, or reset it to empty.

    Per checkpoint key, ``previous_max`` is the highest non-empty value
    committed strictly earlier (equal times are not earlier).
    """
    c = commits.select(*KEY, "committed_at", "sequence_number").distinct()
    c = c.withColumn(
        "_v",
        F.when(
            F.col("sequence_number") != "",
            F.struct(sequence_key("sequence_number").alias("k"), F.col("sequence_number").alias("s")),
        ),
    )
    # Equal times are not earlier than each other, so scan one row per
    # (key, time) holding the highest value committed at that time; the
    # scan stays balanced when one shard has most of the commits.
    per_time = c.groupBy(*KEY, "committed_at").agg(F.max("_v").alias("_vt"))
    per_time = before_in_order(per_time, KEY, ["committed_at"], F.col("_vt"), "_prev", "max")
    c = c.join(per_time.select(*KEY, "committed_at", "_prev"), [*KEY, "committed_at"])
    kind = (
        F.when(F.col("_prev").isNull(), None)
        .when(F.col("sequence_number") == "", "reset")
        .when(F.col("_v.k") < F.col("_prev.k"), "backwards")
    )
    return (
        c.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .select(
            *KEY,
            "committed_at",
            "sequence_number",
            F.col("_prev.s").alias("previous_max"),
            "kind",
        )
    )


def shard_tips(records: DataFrame) -> DataFrame:
    """Per landed shard: distinct record count and highest sequence number."""
    recs = distinct_records(records).withColumn("_key", sequence_key("sequence_number"))
    return recs.groupBy(*SHARD).agg(
        F.count(F.lit(1)).alias("_records"),
        F.max("_key").alias("_tip_key"),
        F.max_by("sequence_number", "_key").alias("_tip"),
    )


def records_after(positions: DataFrame, records: DataFrame, key_cols: list[str]) -> DataFrame:
    """Distinct records numerically above each position's ``_pos_key``, counted.

    ``positions`` carries stream_name, shard_id, ``_pos_key`` (null counts
    everything) and ``key_cols``.  Returns ``key_cols`` and ``_after``.
    """
    recs = distinct_records(records).withColumn("_key", sequence_key("sequence_number"))
    return (
        positions.select(*key_cols, *[c for c in SHARD if c not in key_cols], "_pos_key")
        .join(recs, SHARD)
        .filter(F.col("_pos_key").isNull() | (F.col("_key") > F.col("_pos_key")))
        .groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("_after"))
    )


def stale_checkpoints(stored: DataFrame, listed: DataFrame, records: DataFrame) -> DataFrame:
    """Stored checkpoints that cannot be resumed from, with the first issue.

    ``stored`` is :func:`import_checkpoints` (invalid nodes included) and
    ``listed`` holds (stream_name, shard_id) of every listed shard.  Issues:
    ``unreadable``, ``unknown_shard``, ``not_numeric``, ``beyond_tip``.
    Empty checkpoints are no problem.
    """
    known = listed.select(*SHARD).distinct().withColumn("_listed", F.lit(True))
    tips = shard_tips(records)
    s = stored.filter(~F.col("valid") | F.col("sequence_number").isNotNull())
    s = s.join(known, SHARD, "left").join(tips, SHARD, "left")
    issue = (
        F.when(~F.col("valid"), "unreadable")
        .when(F.col("_listed").isNull(), "unknown_shard")
        .when(~is_digits("sequence_number"), "not_numeric")
        .when(
            F.col("_tip_key").isNull() | (sequence_key("sequence_number") > F.col("_tip_key")),
            "beyond_tip",
        )
    )
    return (
        s.withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
        .select(*KEY, "sequence_number", "issue")
    )


def drained(commits: DataFrame, closed: DataFrame, records: DataFrame) -> DataFrame:
    """Per checkpoint key: records left after the checkpoint and whether drained.

    ``closed`` holds (stream_name, shard_id, closed) from the newest listing
    that lists each shard.
    """
    ck = highest_commits(commits).withColumn("_pos_key", sequence_key("checkpoint"))
    left = records_after(ck, records, KEY)
    out = ck.join(left, KEY, "left").join(closed, SHARD, "left")
    remaining = F.coalesce("_after", F.lit(0)).cast("bigint")
    is_closed = F.coalesce("closed", F.lit(False))
    return out.select(
        *KEY,
        "checkpoint",
        is_closed.alias("closed"),
        remaining.alias("remaining"),
        (is_closed & (remaining == 0)).alias("drained"),
    )


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """How far each committed checkpoint trails the shard's newest landed record.

    ``behind`` counts distinct records above the checkpoint; ``lag_seconds``
    is the newest first landing in the shard minus the checkpoint record's
    first landing (null when that record was never landed, 0 when nothing
    is behind).
    """
    ck = highest_commits(commits).withColumn("_pos_key", sequence_key("checkpoint"))
    recs = distinct_records(records, "landed_at")
    newest = recs.groupBy(*SHARD).agg(F.max("first_landed_at").alias("_newest"))
    # Only the checkpoint records' landings are needed: a semi join against
    # the small checkpoint keys keeps this side as small as the checkpoints.
    keys = ck.select(*SHARD, F.col("checkpoint").alias("sequence_number")).distinct()
    ck_landed = recs.join(keys, [*SHARD, "sequence_number"], "left_semi").select(
        *SHARD,
        F.col("sequence_number").alias("checkpoint"),
        F.col("first_landed_at").alias("_ck_landed"),
    )
    behind = records_after(ck, records, KEY)
    out = (
        ck.join(behind, KEY, "left")
        .join(newest, SHARD, "left")
        .join(ck_landed, [*SHARD, "checkpoint"], "left")
    )
    n = F.coalesce("_after", F.lit(0)).cast("bigint")
    lag = (F.unix_micros("_newest") - F.unix_micros("_ck_landed")) / F.lit(1_000_000.0)
    return out.select(
        *KEY,
        "checkpoint",
        n.alias("behind"),
        F.when(F.col("_ck_landed").isNull(), F.lit(None).cast("double"))
        .when(n == 0, F.lit(0.0))
        .otherwise(lag)
        .alias("lag_seconds"),
    )


def resume_gap_after_trim(
    stored: DataFrame, membership: DataFrame, records: DataFrame
) -> DataFrame:
    """Valid non-empty checkpoints whose shard left the listing before being drained.

    ``membership`` holds (stream_name, shard_id, in_newest, in_earlier).
    ``unread`` counts landed records above the checkpoint and
    ``last_sequence`` is the shard's highest landed number.
    """
    gone = membership.filter(~F.col("in_newest") & F.col("in_earlier")).select(*SHARD)
    s = (
        stored.filter(F.col("valid") & F.col("sequence_number").isNotNull())
        .join(gone, SHARD, "left_semi")
        .withColumn("_pos_key", sequence_key("sequence_number"))
    )
    unread = records_after(s, records, KEY)
    tips = shard_tips(records)
    out = s.join(unread, KEY, "left").join(tips, SHARD, "left")
    return out.select(
        *KEY,
        "sequence_number",
        F.coalesce("_after", F.lit(0)).cast("bigint").alias("unread"),
        F.col("_tip").alias("last_sequence"),
    )


def refresh_shards(
    apps: DataFrame, stored_lists: DataFrame, current: DataFrame, stored: DataFrame
) -> DataFrame:
    """Label shards kept, added or removed after a reshard, with start positions.

    ``stored_lists`` is :func:`import_shard_lists`, ``current`` holds
    (stream_name, shard_id) of the newest listing of each stream, ``stored``
    is :func:`import_checkpoints`.  Kept and added shards start after their
    stored checkpoint, else at the app's initial position.
    """
    a = apps.select("prefix", "app_name", "stream_name", "initial_position")
    old = stored_lists.select("prefix", "app_name", "stream_name", "shard_id").distinct()
    old = old.join(a.select("prefix", "app_name", "stream_name"), ["prefix", "app_name", "stream_name"], "left_semi")
    new = a.select("prefix", "app_name", "stream_name").join(current.distinct(), "stream_name")
    both = old.withColumn("_old", F.lit(True)).join(
        new.withColumn("_new", F.lit(True)),
        ["prefix", "app_name", "stream_name", "shard_id"],
        "full_outer",
    )
    both = both.join(a, ["prefix", "app_name", "stream_name"], "left").join(
        stored.filter("valid").select(*KEY, F.col("sequence_number").alias("_ck")), KEY, "left"
    )
    status = (
        F.when(F.col("_old").isNotNull() & F.col("_new").isNotNull(), "kept")
        .when(F.col("_new").isNotNull(), "added")
        .otherwise("removed")
    )
    both = both.withColumn("status", status)
    live = F.col("status") != "removed"
    return both.select(
        "prefix",
        "app_name",
        "stream_name",
        "shard_id",
        "status",
        F.when(live & F.col("_ck").isNotNull(), "AFTER_SEQUENCE_NUMBER")
        .when(live, F.upper("initial_position"))
        .alias("start_mode"),
        F.when(live, F.col("_ck")).alias("start_sequence_number"),
    )


def validate_settings(apps: DataFrame) -> DataFrame:
    """Check each consumer settings row against the rules enforced before start."""
    checks = [
        ("checkpoint_interval_ms", ~(F.col("checkpoint_interval_ms") > 0)),
        ("initial_position", ~F.col("initial_position").isin("LATEST", "TRIM_HORIZON")),
        ("max_records_per_call", ~(F.col("max_records_per_call") > 0)),
        ("region", F.col("region").isNull()),
        ("retry_limit", F.col("retry_limit") < 0),
        ("stream_name", F.col("stream_name") == ""),
        ("task_count", ~(F.col("task_count") > 0)),
    ]
    flags = F.array(*[F.when(F.coalesce(c, F.lit(True)), F.lit(n)) for n, c in checks])
    problems = F.array_sort(F.filter(flags, lambda x: x.isNotNull()))
    return apps.select(
        "prefix", "app_name", (F.size(problems) == 0).alias("valid"), problems.alias("problems")
    )
