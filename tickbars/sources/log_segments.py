"""A stored log that a stream can follow by offset, as it would a broker's topic.

Every append is a numbered segment, one folder per topic and partition in it, with rows in
offset order.  After a segment the next offset of every partition is stored; that small
table makes the segment visible, so a failed append leaves nothing that a reader sees and
the next one replaces it.

``follow`` reads a topic through Spark's Python data source interface.  The stream's own
checkpoint holds the next segment and the next offset of every partition.  A batch opens
only the files of segments that are new to it; executors read them in Arrow batches.  The
folder must be one that pyarrow can open (a local or shared path, or s3, gs or hdfs).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pa_fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tickbars.schemas import LOG_RECORD
from tickbars.sources.tables import folder_names, is_written

FORMAT = "stored_log"
SEGMENT = "segment="
NEXT = "topic string, partition int, next_offset long"


def _names(number: int) -> tuple[str, str]:
    """Folders, below the log's, of a segment's rows and of the next offsets after it."""
    return f"rows/{SEGMENT}{number:010d}", f"next/{SEGMENT}{number:010d}"


def segments(spark: SparkSession, path: str) -> int:
    """How many segments the log at ``path`` has."""
    found = folder_names(spark, f"{path}/next", SEGMENT)
    return len(found) - bool(found and not is_written(spark, f"{path}/next/{found[-1]}"))


def append(rows: DataFrame, path: str) -> None:
    """Append log rows, whose offsets follow those already stored, as one segment; one writer at a time."""
    spark, number = rows.sparkSession, segments(rows.sparkSession, path)
    data, after = (f"{path}/{name}" for name in _names(number))
    order = ["topic", "partition", "offset"]
    ordered = rows.select(*LOG_RECORD.fieldNames()).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.write.mode("overwrite").partitionBy("topic", "partition").parquet(data)
    stored = spark.read.schema(LOG_RECORD).parquet(data)
    ends = stored.select("topic", "partition", (F.col("offset") + 1).alias("next_offset"))
    if number:
        ends = ends.unionByName(spark.read.schema(NEXT).parquet(f"{path}/{_names(number - 1)[1]}"))
    ends = ends.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))
    ends.coalesce(1).write.mode("overwrite").parquet(after)


@dataclass
class Stretch(InputPartition):
    """One file of new messages of one partition, from offset ``first`` on."""

    file: str
    partition: int
    first: int


def _store(path: str) -> tuple[pa_fs.FileSystem, str]:
    if path.startswith("file:") and not path.startswith("file://"):
        path = path[len("file:") :]
    return pa_fs.FileSystem.from_uri(path)


def _listed(store: pa_fs.FileSystem, folder: str) -> list[pa_fs.FileInfo]:
    found = store.get_file_info(pa_fs.FileSelector(folder, allow_not_found=True))
    return sorted(found, key=lambda f: f.base_name)


class SegmentReader(DataSourceStreamReader):
    """Positions are {"segment": next segment, partition: its next offset}."""

    def __init__(self, path: str, topic: str):
        self.path, self.topic = path, topic

    def initialOffset(self) -> dict:
        return {"segment": 0}

    def latestOffset(self) -> dict:
        store, root = _store(self.path)
        for folder in reversed(_listed(store, f"{root}/next")):
            files = _listed(store, folder.path)
            if any(f.base_name == "_SUCCESS" for f in files):
                rows = [r for f in files if f.base_name.endswith(".parquet") for r in pq.read_table(f.path, filesystem=store, partitioning=None).to_pylist()]
                mine = {str(r["partition"]): r["next_offset"] for r in rows if r["topic"] == self.topic}
                return {"segment": int(folder.base_name[len(SEGMENT) :]) + 1, **mine}
        return self.initialOffset()

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        store, root = _store(self.path)
        out = []
        for number in range(start["segment"], end["segment"]):
            for topic in _listed(store, f"{root}/{_names(number)[0]}"):
                if unquote(topic.base_name) != f"topic={self.topic}":
                    continue
                for folder in _listed(store, topic.path):
                    partition = folder.base_name.split("=")[1]
                    files = [f.path for f in _listed(store, folder.path) if f.base_name.endswith(".parquet")]
                    out += [Stretch(f, int(partition), start.get(partition, 0)) for f in files]
        return out

    def read(self, stretch: Stretch) -> Iterator[pa.RecordBatch]:
        store, _ = _store(self.path)
        with store.open_input_file(stretch.file) as source:
            for batch in pq.ParquetFile(source).iter_batches(8192, columns=["key", "value", "offset", "timestamp"]):
                batch = batch.filter(pc.greater_equal(batch.column("offset"), stretch.first))
                columns = {
                    "key": batch.column("key"),
                    "value": batch.column("value"),
                    "topic": pa.array([self.topic] * batch.num_rows, pa.string()),
                    "partition": pa.array([stretch.partition] * batch.num_rows, pa.int32()),
                    "offset": batch.column("offset"),
                    "timestamp": batch.column("timestamp").cast(pa.timestamp("us", "UTC")),
                }
                yield pa.RecordBatch.from_pydict(columns)


class SegmentSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return LOG_RECORD

    def streamReader(self, schema) -> SegmentReader:
        return SegmentReader(self.options["path"], self.options["topic"])


def follow(spark: SparkSession, path: str, topic: str = "trades") -> DataFrame:
    """``topic`` of the log at ``path`` as a stream, each partition from its earliest offset on."""
    spark.dataSource.register(SegmentSource)
    return spark.readStream.format(FORMAT).option("topic", topic).load(path)


# Ship this code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
