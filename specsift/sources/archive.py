"""Topic archives: folders of JSON Lines files with one message per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, isnotnull, isnull, struct, when

from specsift.functions.expressions import pushdown_barrier
from specsift.functions.payloads import STRICT_JSON
from specsift.sources.tables import MESSAGE_SCHEMA

_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_archive(messages: DataFrame, folder: str) -> None:
    """Write messages to a new folder, preserving microsecond precision and null fields."""
    writer = messages.write.options(
        ignoreNullFields=False, timestampNTZFormat=_MICROSECOND_FORMAT
    )
    writer.json(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per non-blank archive line, with the message columns and ``bad_line``.

    A line is malformed if it does not match the message schema or lacks its ID or timestamp.
    ``bad_line`` holds the source ``file`` and raw ``line`` if malformed, and is null otherwise.
    """
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "_misfit"}
    parsed = from_json("value", f"{MESSAGE_SCHEMA}, _misfit string", options)
    source = struct(
        col("_metadata.file_name").alias("file"), col("value").alias("line")
    )
    lines_df = spark.read.text(folder).filter(col("value").rlike(r"\S"))
    is_valid = isnull("_misfit") & isnotnull("record_id") & isnotnull("sent_at")
    return (
        lines_df.select(
            source.alias("bad_line"), pushdown_barrier(parsed).alias("message")
        )
        .select("message.*", "bad_line")
        .withColumn("bad_line", when(~is_valid, col("bad_line")))
        .drop("_misfit")
    )
