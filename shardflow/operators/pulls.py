"""Records fetched from a remote stream service, from its recorded answers.

A request reads one shard from a start position through a chain of calls.
Each answer is a page of records with a cursor to read on with, an expired
cursor (the next call reopens after the last record fetched) or an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardflow.functions.keys import sequence_key


def pulled_records(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Every record of every page as a landing row: a record that several calls returned comes several times."""
    found = pages.filter(F.col("outcome") == "page").select("request_id", "called_at", F.inline("records"))
    return found.join(requests.select("request_id", "stream_name", "shard_id"), "request_id").select(
        "stream_name", "shard_id", "sequence_number", "partition_key", "data", F.col("called_at").alias("landed_at")
    )


def first_fetches(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Each record that the pages hold, once, with the call that brought it first.

    The first call is the earliest, then that of the lowest request, then the lowest call.  Pages of unknown
    requests and records without a sequence number give nothing.
    """
    found = pages.filter(F.col("outcome") == "page").select("request_id", "call_no", "called_at", F.inline("records"))
    call = F.struct(F.col("called_at"), F.col("request_id"), F.col("call_no"))
    return (
        found.filter(F.col("sequence_number").isNotNull())
        .join(requests.select("request_id", "stream_name", "shard_id"), "request_id")
        .groupBy("stream_name", "shard_id", "sequence_number")
        .agg(F.any_value("partition_key").alias("partition_key"), F.any_value("data").alias("data"), F.min(call).alias("_call"))
        .select(
            "stream_name", "shard_id", "sequence_number", "partition_key", "data",
            F.col("_call.called_at").alias("first_landed_at"), "_call.request_id", "_call.call_no",
        )
    )


POSITIONS = (
    "request_id bigint, stream_name string, shard_id string, status string, calls bigint, records bigint, next_mode string, "
    "next_sequence_number string, next_cursor string, top struct<k:string,s:string>, "
    "last struct<call_no:int,outcome:string,next_cursor:string>"
)


def call_progress(pages: DataFrame) -> DataFrame:
    """Per request, its calls, the records they brought, the highest one and the last answer."""
    key = F.transform(
        "records", lambda r: F.struct(sequence_key(r["sequence_number"]).alias("k"), r["sequence_number"].alias("s"))
    )
    calls = pages.select(
        "request_id", "call_no", "outcome", "next_cursor", F.size(F.coalesce("records", F.array())).alias("n"), F.array_max(key).alias("top")
    ).distinct()
    return calls.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("n").alias("records"),
        F.max("top").alias("top"),
        F.max(F.struct("call_no", "outcome", "next_cursor")).alias("last"),
    )


def joined_progress(before: DataFrame, later: DataFrame) -> DataFrame:
    """Progress after further calls; ``before`` may be stored positions."""
    return before.filter("calls > 0").select(later.columns).unionByName(later).groupBy("request_id").agg(
        F.sum("calls").alias("calls"), F.sum("records").alias("records"), F.max("top").alias("top"), F.max("last").alias("last")
    )


def positions_after(requests: DataFrame, progress: DataFrame) -> DataFrame:
    """Per request, where to read on and how far it came.

    ``status`` is ``not_started`` (no calls), ``closed`` (the shard is read to its
    end), ``failed`` (the last call brought no page) or ``open``.  After records
    the next position is behind the highest one; without any it is the request's
    own, and ``next_cursor``, if there is one, continues exactly, also for LATEST.
    ``records`` counts records as fetched, repeated pages included.  ``top`` and ``last`` are the
    progress that further calls are added to.
    """
    read = F.col("top").isNotNull()
    status = (
        F.when(F.col("calls").isNull(), "not_started")
        .when(F.col("last.outcome") != "page", "failed")
        .when(F.col("last.next_cursor").isNull(), "closed")
        .otherwise("open")
    )
    return requests.join(progress, "request_id", "left").select(
        "request_id",
        "stream_name",
        "shard_id",
        status.alias("status"),
        F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.when(read, "AFTER_SEQUENCE_NUMBER").otherwise(F.col("mode")).alias("next_mode"),
        F.when(read, F.col("top.s")).otherwise(F.col("sequence_number")).alias("next_sequence_number"),
        F.col("last.next_cursor").alias("next_cursor"),
        "top",
        "last",
    )


def next_positions(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """:func:`positions_after` all calls in ``pages``."""
    return positions_after(requests, call_progress(pages)).drop("top", "last")
