"""Job output tables, stored as plain Parquet folders that any reader can use.

A table is written to a staging folder and moved into place once complete, so a failed run leaves
the existing table intact. The replaced version is archived under ``_previous``, from where it can
be restored. Concurrent writers are not supported.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from specsift.sources.storage import (
    join_path,
    exists,
    list_names,
    move,
    resolve_output_folder,
    staging_folder,
)

HISTORY_FOLDER = "_previous"


def save_table(
    df: DataFrame,
    output_dir: str | None,
    name: str,
    partition_by: str | None = None,
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Write ``df`` as the table ``name`` in a job's output folder, and read the table back.

    Overwrites the existing table or, with ``keep_other_partitions``, only the partitions present in
    ``df`` (dynamic partition overwrite). The write does not add a shuffle.
    """
    spark = df.sparkSession
    output_dir = resolve_output_folder(spark, output_dir)
    with staging_folder(spark, output_dir) as staged:
        df.write.parquet(staged, partitionBy=partition_by)
        if keep_other_partitions and exists(spark, join_path(output_dir, name)):
            for partition in filter(_is_partition, list_names(spark, staged)):
                promote_staged_files(
                    spark,
                    join_path(staged, partition),
                    output_dir,
                    join_path(name, partition),
                )
        else:
            promote_staged_files(spark, staged, output_dir, name)
    return read_saved(spark, output_dir, name, df.schema).select(*df.columns)


def read_saved(
    spark: SparkSession,
    output_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read the table ``name`` from an output folder."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(join_path(output_dir, name))


def promote_staged_files(
    spark: SparkSession, staged: str, folder: str, name: str
) -> None:
    """Move staged files to ``folder/name``, archiving any output from an earlier run."""
    target = join_path(folder, name)
    if exists(spark, target):
        spark_file_prefixes = ("part-", "_", ".")
        for entry in list_names(spark, target):
            if not (entry.startswith(spark_file_prefixes) or _is_partition(entry)):
                raise FileExistsError(
                    f"{target} holds {entry}, which no job has written"
                )
        archive_previous_version(spark, folder, name)
    move(spark, staged, target)


def archive_previous_version(spark: SparkSession, folder: str, name: str) -> None:
    """Move ``folder/name`` into the history folder, under the current UTC timestamp."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    move(spark, join_path(folder, name), join_path(folder, HISTORY_FOLDER, now, name))


def _is_partition(name: str) -> bool:
    return "=" in name
