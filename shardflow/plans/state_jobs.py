"""Jobs over stored state, checkpoint commits, listings and consumer settings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardflow.operators import checkpoints as ck
from shardflow.operators import positions as pos
from shardflow.operators import shards as sh
from shardflow.operators import sinks
from shardflow.sources.tables import read_table
from shardflow.streaming.runner import work_dir

DEFAULT_PREFIX = "stream_consumer_state"
DEFAULT_APP = "usage-rollup"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _now(spark: SparkSession, tables_dir: str) -> F.Column:
    """The moment of the newest landing, as a scalar subquery."""
    newest = _t(spark, tables_dir, "shard_records").agg(F.max("landed_at").alias("t"))
    return newest.select("t").scalar()


def state_import_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored checkpoint nodes as a table."""
    return ck.import_checkpoints(_t(spark, tables_dir, "state_nodes"))


def state_import_shard_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored shard-list nodes as one row per listed shard."""
    return ck.import_shard_lists(_t(spark, tables_dir, "state_nodes"))


def state_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Highest committed positions as state nodes.

    All are written to ``export``, and those whose value differs from the stored
    one to ``changed_nodes``, below ``out_dir`` or a new work folder.
    """
    out_dir = out_dir or work_dir(spark, "state_export")
    export = sinks.saved(ck.export_state(_t(spark, tables_dir, "checkpoint_commits")), f"{out_dir}/export")
    sinks.write_table(ck.changed_nodes(export, _t(spark, tables_dir, "state_nodes")), f"{out_dir}/changed_nodes")
    return export


def checkpoint_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest commits merged into stored checkpoints, never moving backwards.

    The merged table goes to ``merged`` and the changed rows, as state nodes, to
    ``changed_nodes``, below ``out_dir`` or a new work folder.
    """
    out_dir = out_dir or work_dir(spark, "checkpoint_upsert")
    stored = ck.import_checkpoints(_t(spark, tables_dir, "state_nodes")).filter("valid")
    new = ck.latest_commits(_t(spark, tables_dir, "checkpoint_commits"))
    merged = sinks.saved(ck.merge_checkpoints(stored, new), f"{out_dir}/merged")
    sinks.write_table(ck.position_nodes(merged.filter("changed")), f"{out_dir}/changed_nodes")
    return merged


def checkpoint_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that move a shard backwards or reset it."""
    return ck.checkpoint_regressions(_t(spark, tables_dir, "checkpoint_commits"))


def stale_checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored checkpoints that cannot be resumed from."""
    stored = ck.import_checkpoints(_t(spark, tables_dir, "state_nodes"))
    listed = sh.listed_shards(sh.catalog(_t(spark, tables_dir, "shard_listing")))
    return ck.stale_checkpoints(stored, listed, _t(spark, tables_dir, "shard_records"))


def shard_drained(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records left after each committed checkpoint and whether the shard is drained."""
    closed = sh.closed_state(sh.catalog(_t(spark, tables_dir, "shard_listing")))
    return ck.drained(
        _t(spark, tables_dir, "checkpoint_commits"), closed, _t(spark, tables_dir, "shard_records")
    )


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each committed checkpoint trails its shard's newest record."""
    return ck.consumer_lag(
        _t(spark, tables_dir, "checkpoint_commits"), _t(spark, tables_dir, "shard_records")
    )


def resume_gap_after_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored checkpoints whose shard left the listing before it was drained."""
    stored = ck.import_checkpoints(_t(spark, tables_dir, "state_nodes"))
    members = sh.membership(sh.catalog(_t(spark, tables_dir, "shard_listing")))
    return ck.resume_gap_after_trim(stored, members, _t(spark, tables_dir, "shard_records"))


def reshard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shards kept, added or removed against each stored shard list, with start positions.

    The refreshed shard lists are written as state nodes to ``shard_lists`` and
    the removed shards to ``removed``, below ``out_dir`` or a new work folder.
    """
    out_dir = out_dir or work_dir(spark, "reshard_refresh")
    nodes = _t(spark, tables_dir, "state_nodes")
    current = sh.newest_listing(sh.catalog(_t(spark, tables_dir, "shard_listing"))).select(
        "stream_name", "shard_id"
    )
    refreshed = ck.refresh_shards(
        _t(spark, tables_dir, "consumer_apps"),
        ck.import_shard_lists(nodes),
        current,
        ck.import_checkpoints(nodes),
    )
    out = sinks.saved(refreshed, f"{out_dir}/refreshed")
    live = out.filter(F.col("status") != "removed")
    ordered = F.array_sort(
        F.collect_list(F.struct(F.col("shard_id").alias("id")))
    )
    lists = live.groupBy("prefix", "app_name", "stream_name").agg(
        F.transform(ordered, lambda e: e["id"]).alias("shardList")
    )
    sinks.write_table(
        lists.select(
            F.concat_ws("/", F.lit(""), "prefix", "app_name", "stream_name", F.lit("shardList")).alias(
                "path"
            ),
            F.to_json(F.struct("shardList")).alias("json"),
        ),
        f"{out_dir}/shard_lists",
    )
    sinks.write_table(out.filter(F.col("status") == "removed"), f"{out_dir}/removed")
    return out


def config_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of each consumer settings row."""
    return ck.validate_settings(_t(spark, tables_dir, "consumer_apps"))


def resume_from_checkpoint(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Start position and records to read per consumer and shard after a restart.

    ``as_of`` fixes the LATEST tips; by default it is the newest landing.
    """
    moment = _now(spark, tables_dir) if as_of is None else as_of
    return pos.resume_positions(
        _t(spark, tables_dir, "consumer_apps"),
        ck.import_checkpoints(_t(spark, tables_dir, "state_nodes")),
        _t(spark, tables_dir, "shard_records"),
        moment,
    )


def consume_from_positions(
    spark: SparkSession,
    tables_dir: str,
    prefix: str = DEFAULT_PREFIX,
    app_name: str = DEFAULT_APP,
    as_of: dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """One consumer's whole batch read from its stored positions.

    The emitted rows are written to ``emitted``, below ``out_dir`` or a new work folder.
    """
    out_dir = out_dir or work_dir(spark, "consume_from_positions")
    app = _t(spark, tables_dir, "consumer_apps").filter(
        (F.col("prefix") == prefix) & (F.col("app_name") == app_name)
    )
    moment = _now(spark, tables_dir) if as_of is None else as_of
    out = pos.consume_from_positions(
        app,
        ck.import_checkpoints(_t(spark, tables_dir, "state_nodes")),
        _t(spark, tables_dir, "shard_records"),
        moment,
    )
    return sinks.saved(out, f"{out_dir}/emitted", ["stream_name", "shard_id"])


def seek_trim_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records served to each TRIM_HORIZON seek request."""
    return pos.seek_trim_horizon(
        _t(spark, tables_dir, "seek_positions"), _t(spark, tables_dir, "shard_records")
    )


def seek_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records served to each LATEST seek request."""
    return pos.seek_latest(
        _t(spark, tables_dir, "seek_positions"), _t(spark, tables_dir, "shard_records")
    )


def seek_at_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records served to each AT_SEQUENCE_NUMBER seek request."""
    return pos.seek_at_sequence(
        _t(spark, tables_dir, "seek_positions"), _t(spark, tables_dir, "shard_records")
    )


def seek_after_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records served to each AFTER_SEQUENCE_NUMBER seek request."""
    return pos.seek_after_sequence(
        _t(spark, tables_dir, "seek_positions"), _t(spark, tables_dir, "shard_records")
    )


def seek_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each seek request can be served."""
    listed = sh.listed_shards(sh.catalog(_t(spark, tables_dir, "shard_listing")))
    return pos.validate_requests(_t(spark, tables_dir, "seek_positions"), listed)
