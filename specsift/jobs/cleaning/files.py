"""Batch job that cleans an archived dump of the source topic into date-partitioned output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    when,
)

from specsift.functions.times import utc_date
from specsift.plans.cleaner import Cleaner
from specsift.plans.outputs import to_envelopes, select_combined_output
from specsift.sources.archive import read_archive
from specsift.sources.endpoints import write_routes
from specsift.sources.saved_tables import read_saved, save_table, promote_staged_files
from specsift.sources.storage import staging_folder


def clean_archive(
    spark: SparkSession, cleaner: Cleaner, archive_dir: str, output_dir: str
) -> DataFrame:
    """Clean a directory of JSON Lines files and return output counts by day and outcome.

    Writes ``accepted`` and ``rejected``, both partitioned by the UTC date of ``sent_at``, and
    ``bad_lines`` for lines that cannot be parsed as messages. A rerun overwrites all three. The
    archive is read once, and the write path needs no shuffle or cache.
    """
    is_bad_line = isnotnull("bad_line")
    # Represent a malformed line as a rejected record with a null id, keyed by its file name.
    overrides = {
        "record_id": lit(None),
        "listing_key": col("bad_line.file"),
        "raw_payload": col("bad_line.line"),
    }
    output_df = (
        select_combined_output(cleaner.envelopes(read_archive(spark, archive_dir)))
        .withColumns(
            {
                name: when(is_bad_line, v).otherwise(col(name))
                for name, v in overrides.items()
            }
        )
        .withColumn("day", utc_date(col("sent_at")))
        .drop("bad_line")
    )
    route = when(isnull("record_id"), 2).otherwise(
        isnotnull("reject_reason").cast("int")
    )
    with staging_folder(spark, output_dir) as staging_dir:
        accepted_path, rejected_path, bad_lines_path = write_routes(
            output_df, route, 3, staging_dir, "day"
        )
        bad_lines = (
            spark.read.schema(output_df.schema)
            .parquet(bad_lines_path)
            .select("listing_key", "raw_payload")
        )
        save_table(bad_lines.toDF("file", "line"), output_dir, "bad_lines")
        promote_staged_files(spark, accepted_path, output_dir, "accepted")
        promote_staged_files(spark, rejected_path, output_dir, "rejected")
    written = to_envelopes(
        *(
            read_saved(spark, output_dir, name, output_df.schema)
            for name in ("accepted", "rejected")
        )
    )
    return written.groupBy("day", "outcome").agg(
        count("*").alias("messages"),
        count_distinct("listing_key").alias("distinct_keys"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
    )
