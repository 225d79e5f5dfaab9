"""Intermediate tables that survive the loss of executors, and connected components."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; where none is set, as in a local test, a temporary folder is made."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="shardflow-checkpoint-"))
    return context.getCheckpointDir()


def written(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, and read from there."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder; smaller than :func:`written` for wide or nested rows."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def few_ids(ids: DataFrame, most: int = 1_000_000) -> DataFrame | None:
    """The distinct ids, marked for broadcast, if there are at most ``most`` (some 20 MB); else None."""
    ids = written(ids.distinct())
    return F.broadcast(ids) if ids.limit(most + 1).count() <= most else None


def having(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows whose ``column`` is among ``ids``, where that spares them a later shuffle; all rows if the ids are many."""
    found = few_ids(ids.toDF(column))
    return rows if found is None else rows.join(found, column, "left_semi")


def components(links: DataFrame) -> DataFrame:
    """``(id, class)`` of every id in the pairs ``(a, b)``: the lowest id it is linked to, over any number of links.

    Each pass gives an id the lowest class among its neighbours and then the
    class of that class, so long chains shrink by half or more.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct())
    classes = written(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("class")))
    while True:
        near = both.join(classes, both["b"] == classes["id"]).groupBy(F.col("a").alias("id")).agg(F.min("class").alias("near"))
        lower = classes.join(near, "id").select("id", "class", F.least("class", "near").alias("to"))
        jump = classes.select(F.col("id").alias("to"), F.col("class").alias("further"))
        moved = written(lower.join(jump, "to").select("id", F.least("to", "further").alias("class"), (F.least("to", "further") < F.col("class")).alias("moved")))
        classes = moved.select("id", "class")
        if moved.where("moved").isEmpty():
            return classes
