"""Session-level helpers: the shared checkpoint folder and output locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "cinegraft.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the context (``setCheckpointDir``) or from the
    ``spark.checkpoint.dir`` setting.  Only a single-machine session without
    either gets a private folder; a cluster session must name one, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="cinegraft-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for intermediate tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/cinegraft-{name}-{uuid.uuid4().hex[:12]}"


def _file_status(spark: SparkSession, path: str):
    """What the path's own file system says of it; None if there is nothing."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(place) if files.exists(place) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    return _file_status(spark, path) is not None


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder of :func:`scratch_path` that this run has written and needs no more."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def is_folder(spark: SparkSession, path: str) -> bool:
    status = _file_status(spark, path)
    return status is not None and status.isDirectory()


def _names(spark: SparkSession, path: str) -> list[str]:
    """What is in the folder ``path``, in order; nothing if it isn't there."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(place)) if files.exists(place) else []


def finished_writes(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` that a Spark write completed, in order."""
    return [name for name in _names(spark, path) if path_exists(spark, f"{path}/{name}/_SUCCESS")]


def new_run(spark: SparkSession, path: str) -> str:
    """The folder for a new run of a job that publishes below ``path``.

    Runs are numbered and the last one counts (see :func:`last_run`), so a run takes the place of earlier ones without removing a file.
    """
    last = max((int(name[4:]) for name in _names(spark, path) if name.startswith("run=")), default=0)
    return f"{path}/run={last + 1:06d}"


def last_run(spark: SparkSession, path: str) -> str:
    """The folder of the last run below ``path`` that finished."""
    return f"{path}/{[name for name in finished_writes(spark, path) if name.startswith('run=')][-1]}"


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files in ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(place).getLength()


def output_root(spark: SparkSession) -> str:
    """Where jobs write their published files (CSV tables, archives, reports).

    ``cinegraft.output.dir`` when set, otherwise a folder below the checkpoint root.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark).rstrip('/')}/cinegraft-output"


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's published files, so that no earlier output is overwritten."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the checkpoint root and read again, for results that are used twice."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Operators that run Python on executors (HTML tokenising, LCS scoring) call
    this before building their plan.  The package is zipped on the Spark driver
    and handed to ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="cinegraft-pkg-"), "cinegraft.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _shipped.add(app)
