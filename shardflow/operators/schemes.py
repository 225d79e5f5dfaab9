"""Schemes: turn a record into a row of declared fields.

A scheme maps one record to exactly one row.  The built-in schemes are
column expressions (JVM-side, inside whole-stage code generation); a user
scheme may also be a Python callable, run as a vectorised pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardflow.functions.text import (
    csv_fields,
    json_document,
    message_id,
    message_id_sequence,
    message_id_shard,
    strict_utf8,
    strip_line_end,
)
from shardflow.session import checkpointed, ship_package
from shardflow.sources.tables import distinct_records

TELEMETRY = "telemetry-ingest"
BILLING = "billing-audit"

RECORD_STRUCT = T.StructType(
    [
        T.StructField("partition_key", T.StringType()),
        T.StructField("sequence_number", T.StringType()),
        T.StructField("data", T.BinaryType()),
    ]
)

BOM = "\ufeff"  # byte-order mark as decoded text


def envelope(records: DataFrame) -> DataFrame:
    """The default scheme: partition key and the whole record, unchanged."""
    recs = distinct_records(records, "partition_key", "data")
    return recs.select(
        "stream_name",
        "shard_id",
        F.col("partition_key").alias("partitionKey"),
        F.struct("partition_key", "sequence_number", "data").alias("record"),
    )


def flat(records: DataFrame) -> DataFrame:
    """Partition key, sequence number and raw payload bytes."""
    recs = distinct_records(records, "partition_key", "data")
    return recs.select(
        "stream_name",
        "shard_id",
        F.col("partition_key").alias("partitionKey"),
        F.col("sequence_number").alias("sequenceNumber"),
        F.col("data").alias("recordData"),
    )


def decode_payloads(records: DataFrame) -> DataFrame:
    """Replace ``data`` by ``text``, its strict UTF-8 decoding (null if invalid).

    Works on a table or a stream, row by row; repeated landings stay.
    """
    return records.withColumn("text", strict_utf8("data")).drop("data")


def apply_scheme(
    records: DataFrame,
    scheme: Callable[..., Any],
    schema: T.StructType | None = None,
    keep: tuple[str, ...] = ("stream_name", "shard_id", "sequence_number"),
) -> DataFrame:
    """Apply a user scheme to every record.

    ``scheme`` is either a function of the record DataFrame's columns
    returning a struct :class:`Column` (pass ``schema=None``; this is the
    fast path and stays in the JVM), or a Python function of
    ``(partition_key, sequence_number, data)`` returning a tuple or dict of
    the ``schema`` fields, run as a vectorised pandas UDF over Arrow batches.
    The scheme's fields are added next to the ``keep`` columns.
    """
    if schema is None:
        out = scheme(records)
        if not isinstance(out, Column):
            raise TypeError("a scheme without a schema must return a Column")
        return records.select(*keep, out.alias("_row")).select(*keep, "_row.*")

    ship_package(records.sparkSession)
    names = [f.name for f in schema.fields]

    @F.pandas_udf(schema)
    def _apply(key: pd.Series, seq: pd.Series, data: pd.Series) -> pd.DataFrame:
        rows = []
        for k, s, d in zip(key, seq, data, strict=True):
            r = scheme(k, s, d)
            rows.append([r.get(n) for n in names] if isinstance(r, dict) else list(r))
        return pd.DataFrame(rows, columns=names)

    return records.select(
        *keep, _apply("partition_key", "sequence_number", "data").alias("_row")
    ).select(*keep, "_row.*")


def _iso_timestamp(c: Column) -> Column:
    """ISO-8601 text with a zone designator as a UTC timestamp; null if unreadable."""
    return F.try_to_timestamp(c)


def _json_field(v: Column, path: str, kinds: str, as_type: str) -> Column:
    """Field at ``path`` of a parsed JSON value when its JSON type matches ``kinds``.

    ``kinds`` is a regular expression over Spark's variant type names, so a
    wrongly typed value (a number where text is declared, say) becomes null
    instead of being coerced.
    """
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when(kind.rlike(kinds), F.try_variant_get(v, path, as_type))


_TEXT = "^STRING$"
_INTEGER = "^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def with_decoded_json(records: DataFrame) -> DataFrame:
    """Add ``_text`` (strict UTF-8 of ``data``), ``_json`` (its parse, a VARIANT)
    and ``_json_object`` (the text is one JSON object without a byte-order mark).

    Parsing is the costly step, so it happens once per row in its own
    projection; every typed field is then read from the parsed value (Spark
    does not inline an expensive projection into several consumers).
    """
    return (
        records.withColumn("_text", strict_utf8("data"))
        .withColumn("_json", json_document("_text"))
        .withColumn(
            "_json_object",
            F.coalesce(
                F.schema_of_variant("_json").startswith("OBJECT") & ~F.col("_text").startswith(BOM),
                F.lit(False),
            ),
        )
    )


def _parsed_object() -> tuple[Column, Column]:
    return F.col("_json"), F.col("_json_object")


def telemetry_fields(records: DataFrame) -> Column:
    """Telemetry JSON payload as typed fields, with ``parsed``.

    ``records`` must carry the columns of :func:`with_decoded_json`.
    Invalid UTF-8, a leading byte-order mark, empty or truncated text, or a
    payload that is not one JSON object make ``parsed`` false and every
    field null.  Missing, null or wrongly typed fields are null; unknown
    fields are ignored; text is kept as is.
    """
    v, ok = _parsed_object()

    def field(path: str, kinds: str, as_type: str) -> Column:
        return F.when(ok, _json_field(v, path, kinds, as_type))

    return F.struct(
        ok.alias("parsed"),
        field("$.device_id", _TEXT, "string").alias("device_id"),
        _iso_timestamp(field("$.event_ts", _TEXT, "string")).alias("event_ts"),
        field("$.counter", _INTEGER, "bigint").alias("counter"),
        field("$.metrics.temp_c", _NUMBER, "double").alias("temp_c"),
        field("$.metrics.rh_pct", _NUMBER, "double").alias("rh_pct"),
        field("$.metrics.battery_v", _NUMBER, "double").alias("battery_v"),
        field("$.status", _TEXT, "string").alias("status"),
        field("$.site", _TEXT, "string").alias("site"),
        field("$.fw", _TEXT, "string").alias("fw"),
    )


def billing_fields(records: DataFrame) -> Column:
    """Billing CSV line as typed fields, with ``parsed`` (exactly six fields)."""
    text = strip_line_end(strict_utf8("data"))
    parts = csv_fields(text)
    ok = F.coalesce(F.size(parts) == 6, F.lit(False))

    def part(i: int) -> Column:
        return F.when(ok, parts[i])

    amount = F.regexp_replace(part(2), ",", "")
    amount = F.when(amount.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"), amount)
    return F.struct(
        ok.alias("parsed"),
        part(0).alias("invoice_id"),
        part(1).alias("account_id"),
        amount.try_cast("decimal(12,2)").alias("amount"),
        F.upper(part(3)).alias("currency"),
        _iso_timestamp(part(4)).alias("issued_at"),
        part(5).alias("state"),
    )


def telemetry_rows(records: DataFrame) -> DataFrame:
    """Telemetry records (repeated landings once) through the JSON scheme."""
    recs = distinct_records(
        records.filter(F.col("stream_name") == TELEMETRY), "partition_key", "data"
    )
    return apply_scheme(
        with_decoded_json(recs), telemetry_fields, keep=("shard_id", "sequence_number", "partition_key")
    )


def billing_rows(records: DataFrame) -> DataFrame:
    """Billing records (repeated landings once) through the CSV scheme."""
    recs = distinct_records(
        records.filter(F.col("stream_name") == BILLING), "partition_key", "data"
    )
    return apply_scheme(recs, billing_fields, keep=("shard_id", "sequence_number", "partition_key"))


def payload_problem() -> Column:
    """First format problem of a payload, by its stream; null when it passes.

    ``empty``, ``not_utf8``, ``bom``, then ``not_json`` / ``missing_device``
    for telemetry and ``bad_field_count`` for billing.  The rows must carry
    the columns of :func:`with_decoded_json`.
    """
    text = F.col("_text")
    v, is_object = _parsed_object()
    device_is_string = _json_field(v, "$.device_id", _TEXT, "string").isNotNull()
    fields = F.size(csv_fields(strip_line_end(text)))
    stream = F.col("stream_name")
    return (
        F.when(F.length("data") == 0, "empty")
        .when(text.isNull(), "not_utf8")
        .when(text.startswith(BOM), "bom")
        .when((stream == TELEMETRY) & ~is_object, "not_json")
        .when((stream == TELEMETRY) & ~device_is_string, "missing_device")
        .when((stream == BILLING) & (fields != 6), "bad_field_count")
    )


def judged_payloads(records: DataFrame) -> DataFrame:
    """Distinct records with the ``reason`` that :func:`payload_problem` finds.

    Write them before filtering by ``reason``: Spark moves such a filter below the parsing,
    where it parses each payload many times.
    """
    recs = with_decoded_json(distinct_records(records, "partition_key", "data"))
    return recs.withColumn("reason", payload_problem()).drop("_text", "_json", "_json_object")


def payload_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct records into (quarantined, clean) by :func:`payload_problem`."""
    return split_judged(checkpointed(judged_payloads(records)))


def split_judged(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined, clean) rows of :func:`judged_payloads`."""
    bad = recs.filter(F.col("reason").isNotNull()).select(
        "stream_name",
        "shard_id",
        "sequence_number",
        "reason",
        F.length("data").cast("bigint").alias("size"),
    )
    clean = recs.filter(F.col("reason").isNull()).drop("reason")
    return bad, clean


def with_message_id(df: DataFrame) -> DataFrame:
    """Add ``message_id`` (``shardId:sequenceNumber``) to rows with shard and sequence columns."""
    return df.withColumn("message_id", message_id("shard_id", "sequence_number"))


def split_message_id(df: DataFrame, column: str = "message_id") -> DataFrame:
    """Add ``shard_id`` and ``sequence_number`` split from a message id at its last colon."""
    return df.withColumn("shard_id", message_id_shard(column)).withColumn(
        "sequence_number", message_id_sequence(column)
    )
