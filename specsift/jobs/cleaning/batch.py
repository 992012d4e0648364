"""The end-to-end batch cleaning job. All results are read back from the published outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from specsift.operators.outline import with_member_paths
from specsift.plans import outcomes
from specsift.plans.cleaner import Cleaner
from specsift.plans.listings import load_cleaner
from specsift.plans.outputs import Outputs, select_accepted, select_rejected
from specsift.rules.record_types import DRIVE
from specsift.sources.endpoints import Endpoint, Folder
from specsift.sources.saved_tables import save_table
from specsift.sources.storage import resolve_output_folder
from specsift.sources.tables import read_messages, table_path, repartition_to_cores


def clean_source(
    spark: SparkSession,
    cleaner: Cleaner,
    source: Endpoint,
    outputs: Outputs,
    batch: str = "all",
) -> None:
    """Clean a snapshot of a folder or topic, and publish it to the accepted and rejected outputs.

    For folder outputs, the run overwrites any earlier run with the same ``batch`` name.
    """
    outputs.publish(
        cleaner.envelopes(repartition_to_cores(source.read(spark))), batch, replace=True
    )


def clean_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the monitor and television feed into an accepted and a rejected output.

    Returns one row per message with its outcome, key and cleaned fields.
    """
    cleaner = load_cleaner(spark, data_dir)
    return _clean(spark, cleaner, table_path(data_dir, "raw_listings"), output_dir)


def clean_drive_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the storage drive feed, which has its own checks, expansion and groups.

    Returns one row per message with its outcome, key and cleaned fields.
    """
    cleaner = load_cleaner(spark, data_dir, record_type=DRIVE)
    return _clean(spark, cleaner, table_path(data_dir, "raw_drives"), output_dir)


def sink_accepted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish accepted listings as nested JSON under their hashed key.

    Returns the table ``accepted_listings`` as a consumer reads it, with each payload's member paths.
    """
    cleaner = load_cleaner(spark, data_dir)
    envelopes = cleaner.envelopes(read_messages(spark, data_dir))
    published = save_table(select_accepted(envelopes), output_dir, "accepted_listings")
    return with_member_paths(published.drop("sent_at"), cleaner.rules.groups)


def sink_rejected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write messages rejected by either validation check to one dead-letter output for replay.

    Returns the table ``rejected_listings``, with the failed check and the form of each payload.
    """
    envelopes = load_cleaner(spark, data_dir).envelopes(read_messages(spark, data_dir))
    reason = col("reject_reason")
    is_early_reject = reason.isin(*outcomes.EARLY_REJECTS)
    payload_form = when(is_early_reject, "original").when(
        reason == outcomes.TOO_FEW_FIELDS, "cleaned"
    )
    return save_table(
        select_rejected(envelopes), output_dir, "rejected_listings"
    ).select(
        "record_id",
        when(is_early_reject, "pre").otherwise("post").alias("failed_check"),
        "reject_reason",
        col("listing_key").alias("out_key"),
        payload_form.otherwise("none").alias("payload_form"),
        col("payload").alias("out_payload"),
        "raw_payload",
    )


def _clean(
    spark: SparkSession, cleaner: Cleaner, path: str, output_dir: str | None
) -> DataFrame:
    outputs = Outputs.below(resolve_output_folder(spark, output_dir))
    clean_source(spark, cleaner, Folder(path), outputs)
    published = cleaner.unpack(outputs.read(spark))
    return published.select(
        "record_id", "outcome", "listing_key", *cleaner.record_type.columns
    )
