"""Streaming source over a growing record table: one offset per shard, capped batches.

The table is landed with :func:`shardflow.sources.landing.append_landing`, which
numbers the records of every shard in order of arrival.  The offset of a stream
is, per shard, the number of the last record delivered, so a record that lands
late, with a lower sequence number, still comes after it.  Each micro-batch
takes at most ``max_records_per_shard`` records of every shard, so a hot shard
cannot starve the others.  A task reads a slice of one shard, of at most 10,000 records
however large the batch is.

Planning a batch reads what the table's log has gained since the last one;
records are read by the executors, with the range pushed into the Parquet reader.
A shard may also start after a sequence number (``start_after``): records up to it
are left out wherever they arrive, and files that hold no others are not opened.

Python stream readers are not told where a restarted query stands, so the
end offset of every committed batch is also kept in ``offsets_path``; the
next batch is planned from it.  Shards that appear later start at their
first record.  ``initial_position`` LATEST fixes every shard's tip once, at
the first planning, and reads only records that arrive after it.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SOURCE_NAME = "shardflow_shards"
RECORDS_PER_SLICE = 10000

SCHEMA = (
    "stream_name string, shard_id string, sequence_number string, partition_key string, "
    "data binary, first_landed_at timestamp"
)

def _filesystem(path: str) -> tuple[Any, str]:
    from pyarrow import fs

    if path.startswith("file:") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    if "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(path)


class _ShardSlice(InputPartition):
    """Records of one shard with ``start < arrival_no <= end`` and a sequence key above ``after``."""

    def __init__(self, stream: str, shard: str, files: list[str], start: int, end: int, after: str):
        self.stream = stream
        self.shard = shard
        self.files = files
        self.start = start
        self.end = end
        self.after = after


class _LandedFile(NamedTuple):
    first_no: int
    last_no: int
    high_key: str
    file: str


class ShardStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.cap = int(options.get("max_records_per_shard", "10000"))
        if self.cap <= 0:
            raise ValueError("max_records_per_shard must be positive")
        self.initial = options.get("initial_position", "TRIM_HORIZON").upper()
        if self.initial not in ("TRIM_HORIZON", "LATEST"):
            raise ValueError(f"unknown initial position {self.initial}")
        self.offsets_path = options.get("offsets_path")
        self.start_after: dict[str, str] = json.loads(options.get("start_after", "{}"))
        self._landed: dict[str, list[_LandedFile]] = defaultdict(list)
        self._log_files: set[str] = set()
        self._replaced: set[str] = set()
        self._last_end: dict[str, int] | None = None
        self._initial: dict | None = None

    # -- durable end offset -------------------------------------------------

    def _load_committed(self) -> dict[str, int] | None:
        if not self.offsets_path:
            return None
        filesystem, p = _filesystem(self.offsets_path)
        try:
            with filesystem.open_input_stream(p) as f:
                return json.loads(f.read().decode("utf-8"))["shards"]
        except FileNotFoundError:
            return None

    def _store_committed(self, shards: dict[str, int]) -> None:
        if not self.offsets_path:
            return
        filesystem, p = _filesystem(self.offsets_path)
        parent = p.rsplit("/", 1)[0]
        filesystem.create_dir(parent, recursive=True)
        tmp = p + ".tmp"
        with filesystem.open_output_stream(tmp) as f:
            f.write(json.dumps({"shards": shards}, sort_keys=True).encode("utf-8"))
        filesystem.move(tmp, p)

    def _files(self) -> dict[str, list[_LandedFile]]:
        """The landed files of every ``stream/shard`` that may hold undelivered records."""
        import pyarrow.parquet as pq
        from pyarrow import fs

        filesystem, base = _filesystem(self.path)
        log = filesystem.get_file_info(fs.FileSelector(f"{base}/log", allow_not_found=True))
        for part in log:
            if part.path in self._log_files or not part.base_name.endswith(".parquet") or part.base_name.startswith((".", "_")):
                continue
            self._log_files.add(part.path)
            rows = pq.read_table(part.path, filesystem=filesystem, partitioning=None).to_pylist()
            # Parts of the log come in no order, so a file may be replaced before it is seen to land.
            replaced = {r["file"] for r in rows if r["kind"] == "replaced"}
            self._replaced |= replaced
            if replaced:
                for shard, files in self._landed.items():
                    self._landed[shard] = [f for f in files if f.file not in replaced]
            for r in rows:
                if r["kind"] == "landed" and r["file"] not in self._replaced:
                    self._landed[f"{r['stream_name']}/{r['shard_id']}"].append(
                        _LandedFile(r["first_no"], r["last_no"], r["high_key"], r["file"])
                    )
        return self._landed

    # -- stream reader API --------------------------------------------------

    def initialOffset(self) -> dict:
        if self._initial is None:
            tips: dict[str, int] = {}
            if self.initial == "LATEST":
                tips = {s: max(f.last_no for f in files) for s, files in self._files().items() if files}
            self._initial = {"shards": tips}
        return self._initial

    def latestOffset(self) -> dict:
        # Plan from the end of the last batch Spark actually ran (or the
        # durable copy after a restart), never from an earlier answer of this
        # method: Spark may ask more than once before it runs a batch.
        base = self._last_end
        if base is None:
            base = self._load_committed()
        if base is None:
            base = self.initialOffset()["shards"]
        end = dict(base)
        for shard, files in self._files().items():
            done = base.get(shard, 0)
            end[shard] = max(done, min(done + self.cap, max((f.last_no for f in files), default=done)))
        return {"shards": end}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self._last_end = dict(end["shards"])
        landed = self._files()
        parts: list[InputPartition] = []
        for shard, stop in sorted(end["shards"].items()):
            begin = start.get("shards", {}).get(shard, 0)
            after = self.start_after.get(shard, "")
            for low in range(begin, stop, RECORDS_PER_SLICE):
                high = min(low + RECORDS_PER_SLICE, stop)
                files = [f.file for f in landed[shard] if f.first_no <= high and f.last_no > low and f.high_key > after]
                if files:
                    parts.append(_ShardSlice(*shard.split("/", 1), files, low, high, after))
        return parts

    def read(self, partition: _ShardSlice) -> Iterator[Any]:
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        places = [_filesystem(unquote(f)) for f in partition.files]
        data = ds.dataset([p for _, p in places], format="parquet", filesystem=places[0][0])
        stream, shard = partition.stream, partition.shard
        number = ds.field("arrival_no")
        table = data.to_table(
            columns=["sequence_number", "partition_key", "data", "first_landed_at", "arrival_no"],
            filter=(ds.field("stream_name") == stream)
            & (ds.field("shard_id") == shard)
            & (number > partition.start)
            & (number <= partition.end)
            & (ds.field("sequence_key") > partition.after),
        ).sort_by("arrival_no")
        n = table.num_rows
        landed = table.column("first_landed_at")
        landed = pc.cast(landed, pa.timestamp("us", tz="UTC"))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([stream] * n, pa.string()),
                pa.array([shard] * n, pa.string()),
                table.column("sequence_number").combine_chunks(),
                table.column("partition_key").combine_chunks(),
                table.column("data").combine_chunks(),
                landed.combine_chunks(),
            ],
            names=[
                "stream_name",
                "shard_id",
                "sequence_number",
                "partition_key",
                "data",
                "first_landed_at",
            ],
        )

    def commit(self, end: dict) -> None:
        self._last_end = dict(end["shards"])
        self._store_committed(end["shards"])
        for shard, files in self._landed.items():
            self._landed[shard] = [f for f in files if f.last_no > end["shards"].get(shard, 0)]


class ShardTableSource(DataSource):
    """``spark.readStream.format("shardflow_shards")`` over a growing record table.

    Options: ``path`` (the table), ``max_records_per_shard`` (default
    10000), ``initial_position`` (TRIM_HORIZON or LATEST), ``start_after`` (JSON:
    sequence keys by ``stream/shard``) and ``offsets_path`` (a file next to the
    query's checkpoint).
    """

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema: Any) -> ShardStreamReader:
        return ShardStreamReader(dict(self.options))


def register(spark: Any) -> None:
    """Make the source available to ``spark.readStream.format(SOURCE_NAME)``.

    The source's planning runs in a Python process of its own; the source
    travels there by value, like the functions sent to tasks.
    """
    from shardflow.session import ship_package

    ship_package(spark)
    spark.dataSource.register(ShardTableSource)


def read_stream(
    spark: Any,
    path: str,
    offsets_path: str,
    max_records_per_shard: int = 10000,
    initial_position: str = "TRIM_HORIZON",
    start_after: dict[str, str] | None = None,
) -> Any:
    """Unbounded read of every shard of a growing table, one offset per shard.

    ``offsets_path`` is a file next to the query's checkpoint that keeps the
    last committed end offset across restarts.  ``start_after`` gives, by
    ``stream/shard``, the :func:`~shardflow.functions.keys.sequence_key` that a shard's
    records must exceed; it must stay the same across restarts.
    """
    register(spark)
    return (
        spark.readStream.format(SOURCE_NAME)
        .option("path", path)
        .option("max_records_per_shard", str(max_records_per_shard))
        .option("initial_position", initial_position)
        .option("offsets_path", offsets_path)
        .option("start_after", json.dumps(start_after or {}))
        .load()
    )
