"""Intermediate tables: written to the shared checkpoint folder, so they survive lost executors."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegraft.session import remove_folder, scratch_path, ship_package

BROADCAST_BYTES = 32 << 20

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
SHUFFLES_GO = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def prepare_python(spark: SparkSession) -> None:
    """Makes this package importable in Python workers, which get 1,000 rows at a time.

    Spark's default of 10,000 texts takes hundreds of megabytes in every worker; another setting than the default is left as it is.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, "1000")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read again: computed once, with a size that the planner knows.

    What was shuffled for it is of no more use then, and Spark is told to remove it; else it would stay until the Spark driver collects its garbage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(SHUFFLES_GO, "false")
    spark.conf.set(SHUFFLES_GO, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLES_GO, before)
    if (passing := _passing.get()) is not None:
        passing.append(path)
    return spark.read.parquet(path)


def stored_result(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``make`` returns, stored; tables that ``make`` stored on the way are removed then, as nothing else may read them."""
    passing: list[str] = []
    outer = _passing.set(passing)
    try:
        result = make()
    finally:
        _passing.reset(outer)
    result = stored(result, name)
    for path in passing:
        remove_folder(result.sparkSession, path)
    return result


def sized(side: DataFrame, row_bytes: int) -> DataFrame:
    """A stored join side, marked for broadcast if its rows take at most ``BROADCAST_BYTES``.

    A larger side is left as it is, and Spark shuffles both sides of the join.
    """
    return F.broadcast(side) if side.count() * row_bytes <= BROADCAST_BYTES else side
