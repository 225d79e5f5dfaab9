"""Streams that stand in for consumers agree with brute force, however they are cut and restarted."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shardflow.operators import checkpoints as ck
from shardflow.plans import delivery_jobs
from shardflow.sources.tables import read_table
from shardflow.streaming import consumers


def _copy(spark, source, target, *names):
    for name in names:
        read_table(spark, source, name).write.parquet(f"{target}/{name}.parquet")


def _stored(spark, tables):
    rows = ck.import_checkpoints(read_table(spark, tables, "state_nodes")).collect()
    return {(r["prefix"], r["app_name"], r["stream_name"], r["shard_id"]): (r["sequence_number"], r["valid"]) for r in rows}


def _expected_reads(spark, tables):
    """Every consumer's records from its starts on, found record by record."""
    stored = _stored(spark, tables)
    as_of = max(r["modified_at"] for r in read_table(spark, tables, "state_nodes").collect())
    records, tips = {}, defaultdict(lambda: -1)
    for r in read_table(spark, tables, "shard_records").collect():
        shard = (r["stream_name"], r["shard_id"])
        records[(*shard, r["sequence_number"])] = (r["partition_key"], bytes(r["data"]))
        if r["landed_at"] <= as_of:
            tips[shard] = max(tips[shard], int(r["sequence_number"]))
    out = set()
    for app in read_table(spark, tables, "consumer_apps").collect():
        for (stream, shard, number), (key, data) in records.items():
            if stream != app["stream_name"]:
                continue
            checkpoint, valid = stored.get((app["prefix"], app["app_name"], stream, shard), (None, True))
            mode = "AFTER_SEQUENCE_NUMBER" if checkpoint else app["initial_position"].upper()
            start = int(checkpoint) if checkpoint else tips[(stream, shard)] if mode == "LATEST" else -1
            if valid and int(number) > start:
                out.add((app["prefix"], app["app_name"], stream, shard, number, key, data, mode))
    return out


@pytest.mark.parametrize("cap", [400, 10000])
def test_streams_start_from_checkpoints(spark, sf001, scratch, cap):
    rows = consumers.stream_from_checkpoints(spark, sf001, max_records_per_shard=cap, work=scratch).collect()
    got = [(*r[:6], bytes(r["data"]), r["start_mode"]) for r in rows]
    assert len(got) == len(set(got))
    assert set(got) == _expected_reads(spark, sf001)
    unreadable = {tuple(r)[:4] for r in spark.read.parquet(f"{scratch}/unreadable").select(*ck.KEY).collect()}
    apps = {(a["prefix"], a["app_name"], a["stream_name"]) for a in read_table(spark, sf001, "consumer_apps").collect()}
    assert unreadable == {k for k, (_, valid) in _stored(spark, sf001).items() if not valid and k[:3] in apps} != set()


def test_streams_from_checkpoints_deliver_what_lands_later(spark, sf001, scratch):
    tables, work = f"{scratch}/in", f"{scratch}/work"
    _copy(spark, sf001, tables, "state_nodes", "consumer_apps")
    raw = read_table(spark, sf001, "shard_records")
    as_of = read_table(spark, sf001, "state_nodes").agg(F.max("modified_at")).first()[0]
    late = (F.col("landed_at") > as_of) & ((F.pmod(F.xxhash64("sequence_number"), F.lit(3)) == 0) | (F.col("shard_id") == "shardId-000000000005"))
    raw.filter(~late).write.parquet(f"{tables}/shard_records.parquet")
    first = consumers.stream_from_checkpoints(spark, tables, work=work).count()
    raw.filter(late).write.mode("append").parquet(f"{tables}/shard_records.parquet")
    rows = consumers.stream_from_checkpoints(spark, tables, work=work).collect()
    got = [(*r[:6], bytes(r["data"]), r["start_mode"]) for r in rows]
    assert first < len(got) == len(set(got))
    assert set(got) == _expected_reads(spark, sf001)


def _expected_commits(spark, tables):
    """Positions from all statuses at once."""
    stored, shards = _stored(spark, tables), defaultdict(list)
    for r in delivery_jobs.delivery_status(spark, tables).collect():
        shards[(r["app_name"], r["stream_name"], r["shard_id"])].append((int(r["sequence_number"]), r["sequence_number"], r["status"] in ("acked", "skipped")))
    out = []
    for app in read_table(spark, tables, "consumer_apps").collect():
        for (name, stream, shard), records in shards.items():
            old, valid = stored.get((app["prefix"], name, stream, shard), (None, True))
            if name != app["app_name"] or stream != app["stream_name"] or not valid:
                continue
            above = [r for r in records if old is None or r[0] > int(old)]
            gap = min((n for n, _, done in above if not done), default=float("inf"))
            new = max(((n, s) for n, s, done in above if done and n < gap), default=(0, old))[1]
            out.append((app["prefix"], name, stream, shard, old, new, sum(not done for *_, done in above), new != old))
    return sorted(out, key=repr)


@pytest.mark.parametrize(("tables", "per_range"), [("sf0.01", 1000), ("sf0.01", 20), ("odd", 50)])
def test_committed_checkpoints_equal_the_batch_result(spark, data_root, scratch, tables, per_range):
    tables = f"{data_root}/{tables}"
    got = consumers.stream_commit_checkpoints(spark, tables, scratch, per_range)
    rows = sorted((tuple(r) for r in got.collect()), key=repr)
    assert rows == _expected_commits(spark, tables)
    assert spark.read.parquet(f"{scratch}/ranges").select("batch_id").distinct().count() > 1
    nodes = spark.read.parquet(f"{scratch}/nodes").groupBy("path").agg(F.max_by("json", "batch_id").alias("json"))
    written = {(r["prefix"], r["app_name"], r["stream_name"], r["shard_id"], r["sequence_number"]) for r in ck.import_checkpoints(nodes).collect()}
    assert written == {(*r[:4], r[5]) for r in rows if r[7]}


def test_failed_records_are_called_again_before_new_ones(spark, sf001, scratch):
    rows = consumers.stream_retry_queue(spark, sf001, limit=2, max_records_per_shard=700, work=scratch).collect()
    data = {(r["stream_name"], r["shard_id"], r["sequence_number"]): bytes(r["data"]) for r in read_table(spark, sf001, "shard_records").collect()}
    calls, shards = defaultdict(list), defaultdict(list)
    for r in rows:
        calls[(r["stream_name"], r["shard_id"], r["sequence_number"])].append((r["attempt"], r["outcome"], r["batch_id"]))
        shards[(r["stream_name"], r["shard_id"])].append((r["call_no"], r["batch_id"], r["attempt"], int(r["sequence_number"]), r["sequence_number"]))
    assert calls.keys() == data.keys()
    for record, made in calls.items():
        made.sort()
        try:
            data[record].decode()
            expected = ["failed", "ok"] if record[2].endswith("7") else ["ok"]
        except UnicodeDecodeError:
            expected = ["failed", "failed", "skipped"]
        assert [(a, o) for a, o, _ in made] == list(enumerate(expected, 1))
        assert [b for *_, b in made] == list(range(made[0][2], made[0][2] + len(made)))
    for made in shards.values():
        made.sort()
        assert [m[0] for m in made] == list(range(1, len(made) + 1))
        last = {}
        order = []
        for no, batch, attempt, value, number in made:
            order.append((batch, attempt == 1, value if attempt == 1 else last[number]))
            last[number] = no
        assert order == sorted(order)
    dead = {tuple(r) for r in spark.read.parquet(f"{scratch}/dead").select("stream_name", "shard_id", "sequence_number").collect()}
    assert dead == {k for k, made in calls.items() if made[-1][1] == "skipped"} != set()
