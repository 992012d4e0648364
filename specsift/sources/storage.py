"""Utilities for any Spark-supported file system, and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which all executors can access and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only a local session falls back to a
    temporary folder, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            not current_dir
            or urlsplit(configured_dir).path.rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if not current_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="specsift-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path in the shared folder."""
    return output_dir or new_shared_path(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to avoid recomputing it on reuse. The result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class ManagedFolder:
    """A uniquely named folder that only this object may delete.

    All deletes in the library go through this class, so it only removes data it has just written.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")

    def release(self) -> None:
        """Delete the folder. Call this only once it is no longer being read."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging path that is hidden from readers of ``parent`` and deleted on exit."""
    folder = ManagedFolder(spark, parent, "_staging")
    try:
        yield folder.path
    finally:
        folder.release()


class ScratchTable(ManagedFolder):
    """An intermediate result, written once as a table in a new subfolder of the shared folder.

    ``rows`` reads the table back. ``totals`` holds the values of the given aggregates, which are
    observed during the write and need no second pass. Upstream shuffle files are cleaned up after
    the write, unless the session is configured otherwise.

    Prefer this to :func:`materialize` in loops. A table has accurate size statistics, whereas a
    checkpoint inherits an estimate that every join multiplies.
    """

    def __init__(self, df: DataFrame, **totals: Column):
        spark = df.sparkSession
        observation = Observation()
        super().__init__(spark, get_shared_folder(spark), "scratch")
        if totals:
            df = df.observe(
                observation, *(total.alias(name) for name, total in totals.items())
            )
        with _shuffle_cleanup_enabled(spark):
            df.write.parquet(self.path)
        self.totals = observation.get if totals else {}
        self.rows = spark.read.schema(df.schema).parquet(self.path)


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to a :class:`ScratchTable` and read it back.

    The table is never released, because the job's result reads from it.
    """
    return ScratchTable(df).rows


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def is_same_filesystem(spark: SparkSession, source: str, target: str) -> bool:
    """Return whether two paths are on the same file system."""
    return (
        _get_filesystem_and_path(spark, source)[0]
        .getUri()
        .equals(_get_filesystem_and_path(spark, target)[0].getUri())
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder to ``target``, which must not exist. Its files all become visible at once."""
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write finishes, not at a later garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    # PySpark has no file system API, so use the Hadoop API that backs its readers and writers.
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
