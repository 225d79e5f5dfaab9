"""Sort keys agree with integer order; checkpoints never pass unresolved records."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shardflow.functions.keys import sequence_key, shard_index
from shardflow.plans import delivery_jobs


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**60), min_size=2, max_size=30),
       st.integers(min_value=0, max_value=3))
def test_sequence_key_orders_like_integers(spark, numbers, zeros):
    texts = [("0" * zeros) + str(n) for n in numbers]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    keys = {r["s"]: r["k"] for r in df.select("s", sequence_key("s").alias("k")).collect()}
    for a in texts:
        for b in texts:
            assert (keys[a] < keys[b]) == (int(a) < int(b))


def test_sequence_key_examples(spark):
    df = spark.createDataFrame([("0125",), ("0",), ("000",), (None,)], "s string")
    got = [r["k"] for r in df.select(sequence_key("s").alias("k")).collect()]
    assert got == ["003125", "0010", "0010", None]


def test_shard_index(spark):
    df = spark.createDataFrame([("shardId-000000000010",), ("shardId-9",), ("odd",), ("a-b",)], "s string")
    got = [r["i"] for r in df.select(shard_index("s").alias("i")).collect()]
    assert got == [10, 9, None, None]


def test_no_unresolved_record_at_or_below_checkpoint(spark, sf001):
    status = delivery_jobs.delivery_status(spark, sf001)
    ck = delivery_jobs.safe_checkpoint(spark, sf001).filter(F.col("checkpoint").isNotNull())
    bad = (
        status.filter(~F.col("status").isin("acked", "skipped"))
        .join(ck, ["app_name", "stream_name", "shard_id"])
        .filter(sequence_key("sequence_number") <= sequence_key("checkpoint"))
    )
    assert bad.count() == 0
