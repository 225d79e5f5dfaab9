"""Jobs that write outputs write what they promise, and reruns replace it."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from shardflow.operators import checkpoints, pulls
from shardflow.plans import record_jobs, state_jobs
from shardflow.sources.tables import SCHEMAS


def test_landing_writes_partitioned_table_and_quarantine(spark, sf001, scratch):
    accepted = record_jobs.land_and_validate_records(spark, sf001, out_dir=scratch)
    table = spark.read.parquet(f"{scratch}/records")
    assert table.count() == accepted.count()
    assert "sequence_key" in table.columns
    assert glob.glob(f"{scratch}/records/stream_name=*/shard_id=*/*.parquet")
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 0
    # a literal bound on the stored key reaches the Parquet scan
    probe = table.filter(F.col("sequence_key") > "056")
    assert "sequence_key" in probe._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1][:400]


def test_quarantine_and_log_lines_written(spark, sf001, scratch):
    bad = record_jobs.payload_quarantine(spark, sf001, out_dir=f"{scratch}/q")
    assert spark.read.parquet(f"{scratch}/q/quarantine").count() == bad.count() > 0
    clean = spark.read.parquet(f"{scratch}/q/clean").count()
    total = spark.read.parquet(f"{sf001}/shard_records.parquet").select("stream_name", "shard_id", "sequence_number").distinct().count()
    assert clean + bad.count() == total
    lines = record_jobs.record_log_sink(spark, sf001, out_dir=f"{scratch}/lines")
    text = spark.read.text(f"{scratch}/lines/lines").filter(F.col("value").startswith("partitionKey="))
    assert text.count() == lines.count()


def test_state_writes_only_changes(spark, sf001, scratch):
    state_jobs.state_export(spark, sf001, out_dir=f"{scratch}/export")
    changed = spark.read.parquet(f"{scratch}/export/changed_nodes")
    stored = spark.read.parquet(f"{sf001}/state_nodes.parquet").select("path", "json")
    assert changed.join(stored, ["path", "json"]).count() == 0
    merged = state_jobs.checkpoint_upsert(spark, sf001, out_dir=f"{scratch}/upsert")
    nodes = spark.read.parquet(f"{scratch}/upsert/changed_nodes")
    assert nodes.count() == merged.filter("changed").count()
    refreshed = state_jobs.reshard_refresh(spark, sf001, out_dir=f"{scratch}/refresh")
    removed = spark.read.parquet(f"{scratch}/refresh/removed")
    assert removed.count() == refreshed.filter(F.col("status") == "removed").count()
    lists = spark.read.parquet(f"{scratch}/refresh/shard_lists").collect()
    assert lists and all(r["path"].endswith("/shardList") for r in lists)


def test_consume_writes_emitted_rows_and_rerun_replaces(spark, sf001, scratch):
    out = f"{scratch}/consume"
    first, again = (state_jobs.consume_from_positions(spark, sf001, out_dir=f"{out}/{k}") for k in range(2))
    assert first.count() > 0
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0
    assert os.path.isdir(f"{out}/1/emitted")


def test_changed_nodes_compare_values(spark):
    export = spark.createDataFrame(
        [("/p/a/s/1/state", '{"checkpoint":"5"}'), ("/p/a/s/2/state", '{"checkpoint":"6"}'), ("/p/a/s/shardList", '{"shardList":["1","2"]}')],
        "path string, json string",
    )
    stored = spark.createDataFrame(
        [
            ("/p/a/s/1/state", '{ "checkpoint" : "5", "by": "x" }'),
            ("/p/a/s/2/state", '{"checkpoint":"6"}} rest'),
            ("/p/a/s/shardList", '{"shardList": ["1", "2"]}'),
        ],
        "path string, json string",
    )
    assert [r["path"] for r in checkpoints.changed_nodes(export, stored).collect()] == ["/p/a/s/2/state"]


def test_pull_lands_records_and_returns_next_positions(spark, scratch):
    requests = spark.createDataFrame(
        [(k, "s", f"shardId-{k}", "LATEST", None, None) for k in range(4)], SCHEMAS["pull_requests"]
    )
    page = [("9", "k", b"x"), ("10", "k", b"y")]
    pages = spark.createDataFrame(
        [
            (0, 0, None, "page", page, "c"),
            (0, 0, None, "page", page, "c"),
            (0, 1, None, "expired", None, None),
            (0, 2, None, "page", [], None),
            (1, 0, None, "page", [], "d"),
            (2, 0, None, "error", None, None),
        ],
        SCHEMAS["pull_pages"],
    )
    got = {r[0]: tuple(r[3:]) for r in pulls.next_positions(requests, pages).collect()}
    assert got == {
        0: ("closed", 3, 2, "AFTER_SEQUENCE_NUMBER", "10", None),
        1: ("open", 1, 0, "LATEST", None, "d"),
        2: ("failed", 1, 0, "LATEST", None, None),
        3: ("not_started", 0, 0, "LATEST", None, None),
    }
    assert pulls.pulled_records(requests, pages).select("sequence_number").distinct().count() == 2


def test_daily_landings_number_arrivals(spark, scratch):
    day = lambda n: dt.datetime(2026, 10, n, 12, tzinfo=dt.timezone.utc)
    rows = [("5", day(1)), ("20", day(1)), ("3", day(2)), ("5", day(2)), ("100", day(2))]
    spark.createDataFrame([("s", "shardId-1", n, "k", b"", t) for n, t in rows], SCHEMAS["shard_records"]).write.parquet(f"{scratch}/shard_records.parquet")
    got = record_jobs.append_landings(spark, scratch, f"{scratch}/out").collect()
    assert {r["sequence_number"]: (str(r["landing_date"]), r["arrival_no"]) for r in got} == {
        "5": ("2026-10-01", 1), "20": ("2026-10-01", 2), "3": ("2026-10-02", 3), "100": ("2026-10-02", 4),
    }
