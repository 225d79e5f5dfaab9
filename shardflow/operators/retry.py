"""Apply a function to every record, retrying only the failures.

A record gets at most ``limit + 1`` attempts; a record that fails them all
is ``skipped`` and set aside as a dead letter so that the rest continue.

Two forms:

* a Python function ``fn(record: dict, attempt: int)`` that returns a value
  or raises, run over Arrow batches with ``mapInArrow``; each record is
  retried inside its batch, so one failing record never fails or repeats
  the task;
* a deterministic check given as column expressions (an error message
  column, null on success), which fails the same way on every attempt, so
  the outcome is known without calling anything again and the whole job
  stays in the JVM.

Spark may run a task again after an executor loss, which calls a Python
function again for that task's records: calls are at least once.  Sinks
therefore write idempotently per batch (see :mod:`shardflow.operators.sinks`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from shardflow.session import ship_package

DEFAULT_LIMIT = 3

OUTCOME_FIELDS = [
    T.StructField("attempts", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
]


def _check_limit(limit: int) -> None:
    if limit is None or limit < 0:
        raise ValueError("retry limit must be a non-negative integer")


def process_with_retry(
    records: DataFrame,
    fn: Callable[[dict[str, Any], int], Any],
    result_type: T.DataType,
    limit: int = DEFAULT_LIMIT,
    columns: list[str] | None = None,
) -> DataFrame:
    """Call ``fn`` on each record until it succeeds, at most ``limit + 1`` times.

    ``fn`` receives the record's ``columns`` as a dict and the 1-based
    attempt number.  Adds ``attempts`` (calls until the first success, or
    ``limit + 1``), ``status`` (``ok`` or ``skipped``), ``result`` (null when
    skipped, of ``result_type``) and ``error`` (null when ok, else the last
    failure's message).
    """
    _check_limit(limit)
    ship_package(records.sparkSession)
    cols = columns or records.columns
    out_schema = T.StructType(
        [records.schema[c] for c in cols]
        + OUTCOME_FIELDS[:2]
        + [T.StructField("result", result_type), OUTCOME_FIELDS[2]]
    )

    result_arrow = to_arrow_type(result_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            attempts, status, result, error = [], [], [], []
            for rec in batch.to_pylist():
                last_error = None
                for attempt in range(1, limit + 2):
                    try:
                        value = fn(rec, attempt)
                    except Exception as exc:  # the user's function may raise anything
                        last_error = f"{type(exc).__name__}: {exc}" or type(exc).__name__
                        continue
                    attempts.append(attempt)
                    status.append("ok")
                    result.append(value)
                    error.append(None)
                    break
                else:
                    attempts.append(limit + 1)
                    status.append("skipped")
                    result.append(None)
                    error.append(last_error)
            added = [pa.array(attempts, pa.int32()), pa.array(status, pa.string()), pa.array(result, result_arrow), pa.array(error, pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], out_schema.names)

    return records.select(*cols).mapInArrow(run, out_schema)


def call_once(records: DataFrame, fn: Callable[[dict[str, Any], int], Any]) -> DataFrame:
    """Call ``fn`` once on each record, with its ``attempt`` number; adds ``failed``.

    Rows keep their partitions and their order, and are called in it.
    """
    ship_package(records.sparkSession)

    def failed(row: dict[str, Any]) -> bool:
        try:
            fn(row, row["attempt"])
        except Exception:  # the user's function may raise anything
            return True
        return False

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcome = pa.array([failed(row) for row in batch.to_pylist()], pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns, outcome], [*batch.schema.names, "failed"])

    return records.mapInArrow(run, T.StructType([*records.schema.fields, T.StructField("failed", T.BooleanType())]))


def process_deterministic(
    records: DataFrame, error: Column, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Outcomes of a check that fails the same way on every attempt.

    ``error`` is a column with the failure message, null on success.  A
    success takes one attempt; a failure is retried ``limit`` times and
    skipped, so it takes ``limit + 1``.
    """
    _check_limit(limit)
    failed = error.isNotNull()
    return records.withColumn("error", error).select(
        *records.columns,
        F.when(failed, F.lit(limit + 1)).otherwise(F.lit(1)).cast("int").alias("attempts"),
        F.when(failed, "skipped").otherwise("ok").alias("status"),
        "error",
    )


def split_outcomes(outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(successes, dead letters) of a processed table; each record is in exactly one."""
    ok = outcomes.filter(F.col("status") == "ok")
    dead = outcomes.filter(F.col("status") == "skipped")
    return ok, dead
