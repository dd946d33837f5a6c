"""Landed feed frames, read as a batch or as an unbounded stream.

Frames land as Parquet files in one folder.  Both readers declare the frame
schema; nothing is inferred, and a batch read checks that the files carry the
declared columns with the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickbars.schemas import FRAME
from tickbars.sources.tables import is_folder, read_table, table_path


def read_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed frames as a batch DataFrame with the declared frame schema."""
    return read_table(spark, tables_dir, "feed_frames", every_file=True)


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """An unbounded stream of the Parquet files landing in ``folder``.

    ``glob`` restricts the files taken (for a folder holding several tables);
    files are taken oldest first.  A batch takes up to so many files, or bytes of them.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``tables_dir``, one file or a folder of files, as a stream of its files."""
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return stream_parquet(spark, path, schema, max_files_per_trigger=max_files_per_trigger)
    return stream_parquet(spark, tables_dir, schema, glob=path.rsplit("/", 1)[1], max_files_per_trigger=max_files_per_trigger)


def stream_frames(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed frames as a stream over the frame files of ``tables_dir``."""
    return stream_table(spark, tables_dir, "feed_frames", FRAME, max_files_per_trigger)
