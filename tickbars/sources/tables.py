"""Reading the stored tables and finding a shared folder for job output.

Tables are Parquet files named after the table inside one directory.  Readers
declare the schema instead of inferring it; a file whose schema does not match
is rejected rather than silently read with nulls.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickbars.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _same_fields(found: T.StructType, declared: T.StructType) -> bool:
    want = {f.name: f.dataType for f in declared.fields}
    have = {f.name: f.dataType for f in found.fields}
    return all(name in have and have[name] == dtype for name, dtype in want.items())


def _check_files_agree(spark: SparkSession, path: str, one: T.StructType) -> None:
    """Raise a ``ValueError`` if a file has columns or types that the file read first has not.

    Spark reads the footers of all files in one distributed job.
    """
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise ValueError(f"{path}: files hold a column with different types") from error
    other = sorted(set(merged.names) - set(one.names))
    if other:
        raise ValueError(f"{path}: only some files hold the columns {', '.join(other)}")


def read_table(
    spark: SparkSession, tables_dir: str, name: str, check: bool = True, every_file: bool = False
) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema.

    With ``check`` a file footer's schema must hold every declared column with
    the declared type; otherwise a ``ValueError`` names the mismatch.  With
    ``every_file`` the other files must agree with it.
    """
    path = table_path(tables_dir, name)
    declared = TABLE_SCHEMAS.get(name)
    if declared is None:
        return spark.read.parquet(path)
    if check:
        found = spark.read.parquet(path).schema
        if not _same_fields(found, declared):
            raise ValueError(f"{path}: schema {found.simpleString()} does not match {declared.simpleString()}")
        if every_file:
            _check_files_agree(spark, path, found)
    return spark.read.schema(declared).parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    This is the session's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``), which on a cluster points at storage every
    executor can reach.  It is never a machine-local temporary folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError("set spark.checkpoint.dir (a folder shared by the cluster) before running this job")
    return found.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/tickbars/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the same rows even if executors are lost, and Spark knows how large
    the table is, so it broadcasts a small one by its own threshold.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    """The store that holds ``path`` and the path in its terms."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    store, found = _file_system(spark, path)
    return store.exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    store, found = _file_system(spark, path)
    return store.exists(found) and store.getFileStatus(found).isDirectory()


def folder_names(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names in the folder ``path`` that start with ``prefix``, from one listing; none if there is no folder."""
    store, found = _file_system(spark, path)
    if not store.exists(found):
        return []
    return sorted(n for n in (s.getPath().getName() for s in store.listStatus(found)) if n.startswith(prefix))


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether the job that writes the table ``path`` has committed it."""
    return path_exists(spark, f"{path}/_SUCCESS")
