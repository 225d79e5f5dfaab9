"""Per-record retries, dead letters and the deterministic processing path."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardflow.operators import retry
from shardflow.plans import retry_jobs

RECORDS = "stream_name string, shard_id string, sequence_number string, partition_key string, data binary"


def _records(spark):
    # made-up payloads: valid text, a sequence number ending in 7, invalid bytes
    rows = [
        ("s", "shardId-0", "11", "k", b"hello"),
        ("s", "shardId-0", "17", "k", b"hi"),
        ("s", "shardId-0", "21", "k", b"\xff\xfe"),
        ("s", "shardId-0", "27", "k", b""),
    ]
    return spark.createDataFrame(rows, RECORDS)


def test_attempts_status_and_errors(spark):
    out = retry.process_with_retry(_records(spark), retry_jobs.payload_length, T.LongType(), 3)
    got = {r["sequence_number"]: (r["attempts"], r["status"], r["result"], r["error"] is None) for r in out.collect()}
    assert got == {
        "11": (1, "ok", 5, True),
        "17": (2, "ok", 2, True),
        "21": (4, "skipped", None, False),
        "27": (2, "ok", 0, True),
    }


def test_limit_zero_gives_one_attempt(spark):
    out = retry.process_with_retry(_records(spark), retry_jobs.payload_length, T.LongType(), 0)
    got = {r["sequence_number"]: (r["attempts"], r["status"]) for r in out.collect()}
    assert got == {"11": (1, "ok"), "17": (1, "skipped"), "21": (1, "skipped"), "27": (1, "skipped")}


def test_negative_limit_is_rejected(spark):
    with pytest.raises(ValueError):
        retry.process_with_retry(_records(spark), retry_jobs.payload_length, T.LongType(), -1)


def test_every_record_in_exactly_one_output(spark, sf001, scratch):
    dead = retry_jobs.dead_letters(spark, sf001, out_dir=scratch)
    ok = spark.read.parquet(f"{scratch}/ok")
    dead_written = spark.read.parquet(f"{scratch}/dead")
    key = ["stream_name", "shard_id", "sequence_number"]
    assert ok.join(dead_written, key).count() == 0
    total = spark.read.parquet(f"{sf001}/shard_records.parquet").select(*key).distinct().count()
    assert ok.count() + dead_written.count() == total
    assert dead.count() == dead_written.count()
    assert dead.filter(F.col("attempts") != 4).count() == 0
    # a rerun gives the same outputs, and never replaces those of another run
    retry_jobs.dead_letters(spark, sf001, out_dir=f"{scratch}/again")
    for name, first in (("ok", ok), ("dead", dead_written)):
        again = spark.read.parquet(f"{scratch}/again/{name}")
        assert again.count() == first.count() and again.exceptAll(first).count() == 0
    with pytest.raises(AnalysisException):
        retry_jobs.dead_letters(spark, sf001, out_dir=scratch)


def test_process_and_commit_never_moves_back(spark, sf001, scratch):
    out = retry_jobs.process_and_commit(spark, sf001, out_dir=scratch)
    assert out.filter((F.col("status") == "ok") & (F.col("attempts") != 1)).count() == 0
    assert out.filter((F.col("status") == "skipped") & (F.col("attempts") != 4)).count() == 0
    merged = spark.read.parquet(f"{scratch}/checkpoints")
    from shardflow.functions.keys import sequence_key

    back = merged.filter(
        F.col("stored_sequence_number").isNotNull()
        & (sequence_key("sequence_number") < sequence_key("stored_sequence_number"))
    )
    assert back.count() == 0


def test_process_and_commit_rejects_negative_limit(spark, sf001):
    with pytest.raises(ValueError):
        retry_jobs.process_and_commit(spark, sf001, prefix="stream_consumer_state", app_name="replay-audit")


def test_a_batch_of_dead_letters_can_be_written_again(spark, sf0001, scratch):
    first = retry_jobs.dead_letters(spark, sf0001, scratch, batch_id=4).collect()
    again = retry_jobs.dead_letters(spark, sf0001, scratch, batch_id=4).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again)) != []
    assert spark.read.parquet(f"{scratch}/dead").count() == len(first)


def test_integers_with_nulls_reach_the_function_as_integers(spark):
    rows = spark.createDataFrame([(1, 5), (2, None)], "id long, n long")
    seen = retry.process_with_retry(rows.coalesce(1), lambda r, attempt: type(r["n"]).__name__, T.StringType())
    assert sorted(r["result"] for r in seen.collect()) == ["NoneType", "int"]
