"""Approximate answers stay within their stated bounds; routing keeps its laws."""

from __future__ import annotations

import bisect

import pytest

from pyspark.sql import functions as F

from shardflow.plans import delivery_jobs, record_jobs
from tests.compare import duck_connection


def _rank_ok(sorted_values, q, value, slack):
    """True when ``value`` is some element whose rank lies within ``slack`` of q's exact rank."""
    n = len(sorted_values)
    exact = q * n
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    return lo < hi and (lo - slack <= exact <= hi + slack)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_keys_within_five_percent(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    con = duck_connection(sf001)
    exact = {
        (s, sh, d.isoformat()): n
        for s, sh, d, n in con.sql(
            "SELECT stream_name, shard_id, CAST(timezone('UTC', landed_at) AS DATE), count(DISTINCT partition_key) "
            "FROM shard_records GROUP BY ALL"
        ).fetchall()
    }
    got = {(r["stream_name"], r["shard_id"], r["day"].isoformat()): r["keys"]
           for r in record_jobs.approx_distinct_keys(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_payload_quantiles_within_one_percent(spark, sf001):
    con = duck_connection(sf001)
    sizes = {}
    for s, n in con.sql(
        "SELECT stream_name, octet_length(any_value(data)) FROM shard_records "
        "GROUP BY stream_name, shard_id, sequence_number"
    ).fetchall():
        sizes.setdefault(s, []).append(n)
    for r in record_jobs.approx_payload_size_quantiles(spark, sf001).collect():
        v = sorted(sizes[r["stream_name"]])
        assert r["records"] == len(v) and r["max_bytes"] == v[-1]
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(v, q, r[name], 0.01 * len(v)), (r["stream_name"], name)


def test_ack_latency_quantiles_within_one_percent(spark, sf001):
    from shardflow.operators import delivery as dv
    from shardflow.sources.tables import read_table

    status = dv.delivery_status(
        read_table(spark, sf001, "delivery_receipts"),
        dv.retry_limits(read_table(spark, sf001, "consumer_apps")),
        timings=True,
    ).filter(dv.is_resolved())
    lat = {}
    for r in status.select(
        "app_name", "stream_name",
        ((F.unix_micros("resolved_at") - F.unix_micros("first_emit_at")) / 1e6).alias("l"),
    ).collect():
        lat.setdefault((r["app_name"], r["stream_name"]), []).append(r["l"])
    for r in delivery_jobs.approx_ack_latency(spark, sf001).collect():
        v = sorted(lat[(r["app_name"], r["stream_name"])])
        assert r["resolved"] == len(v)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(v, q, r[name], 0.01 * len(v)), name


def test_route_by_key_laws(spark, sf001):
    n = 5
    routed = record_jobs.route_by_key(spark, sf001, n)
    assert routed.filter((F.col("task") < 0) | (F.col("task") >= n)).count() == 0
    assert routed.groupBy("partition_key").agg(F.countDistinct("task").alias("t")).filter("t > 1").count() == 0
    # the task is the partition each row is sent to
    assert routed.filter(F.spark_partition_id() != F.col("task")).count() == 0
    total = spark.read.parquet(f"{sf001}/shard_records.parquet").select("stream_name", "shard_id", "sequence_number").distinct().count()
    assert routed.count() == total


def test_state_export_round_trip(spark, sf001):
    from shardflow.operators import checkpoints as ck
    from shardflow.sources.tables import read_table

    commits = read_table(spark, sf001, "checkpoint_commits")
    exported = ck.export_state(commits).select("path", "json")
    back = ck.import_checkpoints(exported.withColumn("version", F.lit(0)).withColumn("modified_at", F.current_timestamp()))
    best = ck.highest_commits(commits)
    got = {tuple(r) for r in back.select(*ck.KEY, "sequence_number").collect()}
    want = {tuple(r) for r in best.select(*ck.KEY, "checkpoint").collect()}
    assert got == want
    assert back.filter(~F.col("valid")).count() == 0
