"""Ordered scans within groups that stay balanced when one group is huge.

A window partitioned by shard puts a whole shard in one task; with a hot
shard holding a large share of the rows that task dominates the job.  These
scans range-partition the rows by (group, order) instead, so a hot group is
cut into many contiguous slices, each handled by its own task, and then add
what the earlier slices of the same group contribute:

* :func:`rank_in_order` numbers rows by their position inside their slice
  plus the number of rows of the group in earlier slices;
* :func:`before_in_order` takes the maximum or minimum of a value over all
  earlier rows of the group: within a slice with a window keyed by (slice,
  group), across slices from a per-slice summary.

The sliced rows are used twice (for the per-slice summary and for the rows
themselves), so they are written once with a reliable checkpoint under the
session's checkpoint directory: range boundaries come from sampling, which
need not give the same slices twice.  Only the narrow ordering columns are
checkpointed; callers join the result back to wide rows by id.

The per-(slice, group) summary has at most ``groups + slices`` rows and is
broadcast; these scans are meant for groups such as shards or seek
requests, whose number is small next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POS_BITS = 33


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _cols(cols: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _sliced(df: DataFrame, group: list[str], order: list[str | Column], partitions: int | None, dealt: bool = False) -> DataFrame:
    """Rows range-partitioned by (group, order), sorted, with slice and position, written once."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError("ordered scans need spark.checkpoint.dir (shared storage)")
    keys = [*_cols(group), *_cols(order)]
    s = (
        (df if dealt else df.repartitionByRange(_partitions(df, partitions), *keys))
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    return s.withColumn("_slice", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.shiftright("_mid", _POS_BITS), _POS_BITS)
    )


def rank_in_order(
    df: DataFrame,
    group: list[str],
    order: list[str | Column],
    name: str = "rank",
    ids: list[str] | None = None,
    partitions: int | None = None,
    dealt: bool = False,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within ``group``.

    ``order`` must make rows unique within a group.  With ``ids`` only the
    group, order and id columns are sliced and the rank is joined back to
    ``df`` on ``group + ids``, so wide rows are not checkpointed.  ``dealt`` says that ``df``
    is range-partitioned by ``group + order`` already and need not move again.
    """
    order_names = [c for c in order if isinstance(c, str)]
    narrow = df.select(*dict.fromkeys([*group, *order_names, *(ids or [])])) if ids else df
    sliced = _sliced(narrow, group, order, partitions, dealt)
    runs = sliced.groupBy("_slice", *group).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    ranked = sliced.join(F.broadcast(runs), ["_slice", *group]).withColumn(
        name, (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("bigint")
    ).drop("_mid", "_slice", "_pos", "_first", "_before")
    if not ids:
        return ranked
    return df.join(ranked.select(*group, *ids, name), [*group, *ids])


def rank_in_many_groups(
    df: DataFrame, group: list[str], order: list[str | Column], name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """As :func:`rank_in_order`, where groups may be as many as rows, such as partition keys.

    Rows are numbered within their slice and group.  Only a group that a slice border cuts needs more, so
    the summary that is broadcast has at most one row per slice.
    """
    sliced = _sliced(df, group, order, partitions)
    runs = sliced.groupBy("_slice", *group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    cut = runs.withColumn("_before", F.sum("_n").over(earlier)).filter(F.col("_before") > 0).drop("_n")
    local = F.row_number().over(Window.partitionBy("_slice", *group).orderBy("_pos"))
    return (
        sliced.withColumn("_local", local)
        .join(F.broadcast(cut), ["_slice", *group], "left")
        .withColumn(name, (F.col("_local") + F.coalesce("_before", F.lit(0))).cast("bigint"))
        .drop("_mid", "_slice", "_pos", "_local", "_before")
    )


def before_in_order(
    df: DataFrame,
    group: list[str],
    order: list[str | Column],
    value: Column,
    name: str,
    how: str = "max",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the max (or min) of ``value`` over the earlier rows of the group.

    Earlier means strictly before in ``order``; null for the first row of a
    group.  ``value`` may be a struct, compared field by field.
    """
    if how not in ("max", "min"):
        raise ValueError("how must be 'max' or 'min'")
    agg = F.max if how == "max" else F.min
    sliced = _sliced(df.withColumn("_v", value), group, order, partitions)
    within = Window.partitionBy("_slice", *group).orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sliced = sliced.withColumn("_local", agg("_v").over(within))
    runs = sliced.groupBy("_slice", *group).agg(agg("_v").alias("_run"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_carry", agg("_run").over(earlier)).drop("_run")
    out = sliced.join(F.broadcast(runs), ["_slice", *group])
    combined = F.greatest("_local", "_carry") if how == "max" else F.least("_local", "_carry")
    return out.withColumn(name, combined).drop("_v", "_mid", "_slice", "_pos", "_local", "_carry")
