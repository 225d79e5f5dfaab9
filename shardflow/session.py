"""Session helpers: make the package's Python code reach the executors.

Operators that run Python on executors (pandas UDFs, ``mapInPandas``, the
streaming shard source) send functions defined in this package.  When the
package is not installed on the executors (``pip`` or ``--py-files``),
:func:`ship_package` has those functions serialised by value, so a task
needs no import of ``shardflow`` and no file has to be copied.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def ship_package(spark: SparkSession) -> None:
    """Serialise this package's functions by value when Spark sends them to tasks."""
    del spark  # the registration is per process, not per session
    for name, module in list(sys.modules.items()):
        if name == "shardflow" or name.startswith("shardflow."):
            cloudpickle.register_pickle_by_value(module)


def checkpointed(df):
    """Write ``df`` once with a reliable checkpoint and read it back.

    Used where a plan reads the same derived table more than once: the
    second reader gets the written rows instead of recomputing the shuffles
    and windows that produced them.  The checkpoint lives under the
    session's ``spark.checkpoint.dir`` (shared storage on a cluster); when
    none is set the frame is returned unchanged and recomputed.
    """
    if not df.sparkSession.sparkContext.getCheckpointDir():
        return df
    return df.checkpoint(eager=True)
