"""Reading the input tables.

Every job reads its inputs by name from one folder of Parquet tables
(``<root>/<name>.parquet``).  Reads are lazy: the jobs select and filter
before any action, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.readwriter import DataStreamReader

from cinegraft.session import is_folder


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The table ``name`` below ``root`` as a file stream.

    A table stored as a folder of part files is streamed from that folder.  A stream can't start from a single
    file, so for such a table the files named ``<name>.parquet`` in ``root`` are taken.  ``files_per_batch`` limits
    a micro-batch; by default it takes all files that are there.
    """
    path = table_path(root, name)
    reader = _stream(spark, spark.read.parquet(path), files_per_batch)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def read_stream_folder(spark: SparkSession, folder: str, like: DataFrame, files_per_batch: int | None = 1) -> DataFrame:
    """Every Parquet file arriving in ``folder`` (schema of ``like``), ``files_per_batch`` per micro-batch."""
    return _stream(spark, like, files_per_batch).parquet(folder)


def _stream(spark: SparkSession, like: DataFrame, files_per_batch: int | None) -> DataStreamReader:
    reader = spark.readStream.schema(like.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader
