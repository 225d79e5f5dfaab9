"""Make this package importable in Python tasks."""

from __future__ import annotations

import ctypes
import gc
import shutil
import tempfile
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

import shardflow

_served: set[str] = set()


def serve_package(spark: SparkSession) -> None:
    """Have Spark hand this package to every executor, once per application.

    Tasks then import it like an installed package, so what a module keeps in
    memory (vocabularies, memos) lasts as long as the Python worker.
    """
    application = spark.sparkContext.applicationId
    if application not in _served:
        root = Path(shardflow.__file__).parent
        folder = tempfile.mkdtemp(prefix="shardflow-package-")
        archive = shutil.make_archive(f"{folder}/{root.name}", "zip", root.parent, root.name)
        spark.sparkContext.addPyFile(archive)
        _served.add(application)


def return_memory() -> None:
    """Give freed memory back to the system, which the allocators of a long-lived Python worker would keep."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)
