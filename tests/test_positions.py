"""Start positions: stored state wins, unreadable state is never guessed over."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shardflow.plans import state_jobs


def test_unreadable_state_fails_the_consume_job(spark, sf001):
    # the alerts-router state of shard 0 holds truncated JSON in the tables
    with pytest.raises(Exception, match="unreadable stored checkpoint"):
        state_jobs.consume_from_positions(spark, sf001, "stream_consumer_state", "alerts-router").count()


def test_resume_reports_error_instead_of_guessing(spark, sf001):
    out = state_jobs.resume_from_checkpoint(spark, sf001)
    err = out.filter(F.col("start_mode") == "ERROR").collect()
    assert err and all(r["records_to_read"] is None for r in err)
    modes = {r["start_mode"] for r in out.collect()}
    assert {"AFTER_SEQUENCE_NUMBER", "TRIM_HORIZON"} <= modes


def test_consume_reads_after_checkpoint_in_order(spark, sf001):
    out = state_jobs.consume_from_positions(spark, sf001)
    ranks = out.groupBy("stream_name", "shard_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("rank").alias("m"), F.min("rank").alias("lo")
    )
    assert ranks.filter((F.col("n") != F.col("m")) | (F.col("lo") != 1)).count() == 0
