"""A streaming source that lets topic records wait until a batch is worth its while.

A consumer that archives small messages flushes once enough of them wait, or
once some time has passed since the last flush.  Kafka's own source has options
for both rules; this source applies them to a topic folder of Parquet files.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tickvault.session import ship_package
from tickvault.sources.topic import TOPIC_SCHEMA

_COLUMNS = pa.schema([
    ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")),
    ("timestampType", pa.int32()), ("key", pa.binary()), ("value", pa.binary())])


@dataclass
class FileRange(InputPartition):
    """The records of one file and topic partition from offset ``start`` up to ``end``."""

    path: str
    partition: int
    start: int
    end: int


class WaitingTopicReader(DataSourceStreamReader):
    """Positions are the next offset of each topic partition, as in Kafka."""

    def __init__(self, options: dict):
        path = options["path"]
        if path.startswith("file:") or "://" not in path:
            self.fs, self.folder = pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
        else:
            self.fs, self.folder = pafs.FileSystem.from_uri(path)
        self.least, self.delay = int(options["minrecords"]), float(options["maxdelay"])
        self.files: dict[str, dict[int, tuple[int, int, int]]] = {}  # per file and partition, first and last offset and records
        self.offered: dict[str, int] | None = None
        self.last_flush = time.monotonic()

    def initialOffset(self) -> dict:
        self.offered = {}
        return {}

    def _look(self) -> dict[str, int]:
        """Read the offsets of files that are new in the folder; returns the position behind all records."""
        found = self.fs.get_file_info(pafs.FileSelector(self.folder, allow_not_found=True))
        for info in found:
            if info.is_file and info.base_name.endswith(".parquet") and info.path not in self.files:
                offsets = pq.read_table(info.path, columns=["partition", "offset"], filesystem=self.fs)
                ranges = offsets.group_by("partition").aggregate([("offset", "min"), ("offset", "max"), ("offset", "count")])
                self.files[info.path] = {r["partition"]: (r["offset_min"], r["offset_max"], r["offset_count"]) for r in ranges.to_pylist()}
        end: dict[str, int] = {}
        for ranges in self.files.values():
            for partition, (_, last, _) in ranges.items():
                end[str(partition)] = max(last + 1, end.get(str(partition), 0))
        return end

    def _waiting(self) -> int:
        return sum(n for ranges in self.files.values() for p, (first, _, n) in ranges.items() if first >= self.offered.get(str(p), 0))

    def latestOffset(self) -> dict:
        end = self._look()
        late = time.monotonic() - self.last_flush >= self.delay
        # after a restart only Spark knows the position, so what waits is offered at once
        if self.offered is None or self._waiting() >= (1 if late else self.least):
            self.offered, self.last_flush = end, time.monotonic()
        return self.offered

    def partitions(self, start: dict, end: dict) -> list[FileRange]:
        self._look()
        return [FileRange(path, p, start.get(str(p), 0), end[str(p)]) for path, ranges in sorted(self.files.items())
                for p, (first, last, _) in ranges.items() if first < end.get(str(p), 0) and last >= start.get(str(p), 0)]

    def read(self, partition: FileRange) -> Iterator[pa.RecordBatch]:
        with self.fs.open_input_file(partition.path) as file:
            for batch in pq.ParquetFile(file).iter_batches(columns=_COLUMNS.names):
                table = pa.Table.from_batches([batch]).select(_COLUMNS.names).cast(_COLUMNS)
                wanted = (pc.field("partition") == partition.partition) & (pc.field("offset") >= partition.start) & (
                    pc.field("offset") < partition.end)
                yield from table.filter(wanted).to_batches()


class WaitingTopic(DataSource):
    @classmethod
    def name(cls) -> str:
        return "waiting_topic"

    def schema(self) -> str:
        return TOPIC_SCHEMA

    def streamReader(self, schema) -> WaitingTopicReader:
        return WaitingTopicReader(self.options)


def waiting_stream(spark: SparkSession, folder: str, min_records: int = 100, max_delay_seconds: float = 10) -> DataFrame:
    """Stream a topic folder in batches of at least ``min_records`` records.

    Fewer are offered only once ``max_delay_seconds`` have passed since the last
    batch, or when a query restarts.  A batch takes all records that wait.  The
    folder must be one that pyarrow can read (a shared disk, s3:// or gs://), and
    the offsets of a topic partition must rise from file to file.
    """
    ship_package(spark)
    spark.dataSource.register(WaitingTopic)
    return (spark.readStream.format("waiting_topic").option("path", folder).option("minRecords", str(min_records))
            .option("maxDelay", str(max_delay_seconds)).load())
