"""Lake layers: where raw, clean and model tables live, and how lineage is cut.

Every location is a URI given by the caller. Scratch data that a job writes for
itself goes under the session's checkpoint directory, the shared folder a cluster
names in `spark.checkpoint.dir`.
"""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_MADE: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    When none is configured and Spark runs in local mode, a fresh temporary folder
    is set as the checkpoint directory; on a cluster a missing setting is an error,
    because a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tackroom-ckpt-"))
    return sc.getCheckpointDir()


def new_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under the checkpoint directory, for results that stay."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique location under the checkpoint directory for intermediate data.

    The process removes what it wrote there when it ends; `discard` does so earlier.
    """
    path = new_path(spark, name)
    if not _MADE:
        atexit.register(_remove_all, spark)
    _MADE.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a location that `scratch_path` handed out in this process; others stay."""
    if path in _MADE:
        _MADE.remove(path)
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def _remove_all(spark: SparkSession) -> None:
    for path in list(_MADE):
        try:
            discard(spark, path)
        except (Py4JError, OSError):  # the JVM has already gone
            return


class Scratch:
    """The intermediate tables of one job, stored as Parquet and dropped once used.

    Writing a table cuts its lineage: a lost executor only rereads files.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write `df` once and return a frame that reads it back."""
        path = scratch_path(self.spark, name)
        df.write.mode("overwrite").parquet(path)
        self._paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that no lazy frame still reads; without names, all of them."""
        for name in names or list(self._paths):
            discard(self.spark, self._paths.pop(name))


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write `df` once as Parquet under the checkpoint directory and return a frame
    reading it back.

    The result is computed a single time, later readers get columnar scans with
    pruning, and the lineage is cut: a lost executor only rereads files.
    """
    return Scratch(df.sparkSession).store(df, name)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, name) if "://" not in root else f"{root.rstrip('/')}/{name}"


def read_layer(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a layer written as Parquet."""
    return spark.read.parquet(table_path(root, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at `path`, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_layer(df: DataFrame, root: str, name: str) -> str:
    """Overwrite one table of a layer as Parquet and return its location."""
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path
