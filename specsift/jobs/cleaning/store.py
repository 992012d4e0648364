"""Jobs that upsert, republish, audit and reconcile the listing store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    equal_null,
    isnotnull,
    isnull,
    lit,
    md5,
    struct,
    when,
)

from specsift.functions.payloads import nested_json
from specsift.functions.text import snake_case
from specsift.operators.outline import with_member_paths
from specsift.plans.listings import load_current_listings
from specsift.plans.store import (
    STORE_SUMMARY_COLUMNS,
    to_store_rows,
    load_initial_store_rows,
    get_sized_store,
)
from specsift.rules.record_types import CORE_SPECS, DISPLAY, ENOUGH_CORE_SPECS
from specsift.sources.saved_tables import save_table
from specsift.sources.storage import resolve_output_folder
from specsift.sources.tables import (
    STORED_FLAT_FIELDS,
    STORED_GROUPS,
    read_rules,
    read_table,
)

_RECONCILED_COLUMNS = ("brand", "model_number", *CORE_SPECS, "price")


def upsert_listing_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert accepted listings into the store. Late-arriving scrapes never overwrite newer ones.

    The store in ``output_dir`` is initialized from ``stored_listings``, which is never modified.
    Returns each key of the merged table, and whether it was inserted, updated or kept relative to
    ``stored_listings``.
    """
    store = get_sized_store(spark, data_dir, resolve_output_folder(spark, output_dir))
    initial = load_initial_store_rows(spark, data_dir).withColumn(
        "is_initial", lit(True)
    )
    latest = load_current_listings(
        spark, data_dir, *DISPLAY.columns, precedence=store.precedence
    )
    candidates = initial.unionByName(to_store_rows(latest), allowMissingColumns=True)
    merged = store.rebuild(candidates, F.max("is_initial").alias("was_stored"))
    action = when(isnull("was_stored"), "inserted").when(isnull("record_id"), "kept")
    action = action.otherwise("updated").alias("action")
    return merged.select(
        "listing_key", action, *STORE_SUMMARY_COLUMNS, "connectivity.hdmi"
    )


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored listings as JSON messages in the format of the accepted output."""
    payload = nested_json(_stored_values(), STORED_GROUPS, always=DISPLAY.passthrough)
    stored = read_table(spark, data_dir, "stored_listings")
    return with_member_paths(
        stored.select("listing_key", payload.alias("payload")), STORED_GROUPS
    )


def audit_stored_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine stored listings that the current cleaning rules could not have produced.

    A row is valid if its key is the hash of its URL, no field holds a value that its rules cannot
    produce, and enough core specs are present. Rows are written unchanged, with their findings, to
    the ``valid`` and ``quarantine`` partitions of ``audited_listings``. Returns the findings.
    """
    rules = read_rules(spark, data_dir)
    values = _stored_values()

    def violates_rules(name: str) -> Column:
        if name in rules.capture_fields:
            return values[name].eqNullSafe("")
        labels = {rule.label for rule in rules.for_field(name).labels} - {""}
        has_rules = lit(name in rules.ruled_fields)
        return (
            has_rules & values[name].isNotNull() & ~values[name].isin(*sorted(labels))
        )

    bad_fields = concat_ws(
        ",", *(when(violates_rules(name), name) for name in sorted(values))
    )
    findings = {
        "key_ok": col("listing_key") == md5(coalesce("url", lit("null"))),
        "bad_fields": bad_fields,
        "core_specs": ENOUGH_CORE_SPECS.count(
            lambda n: values[n].isNotNull() & ~violates_rules(n)
        ),
    }
    has_enough_specs = ENOUGH_CORE_SPECS.holds(lambda name: values[name].isNotNull())
    audited = (
        read_table(spark, data_dir, "stored_listings")
        .withColumns(findings)
        .withColumn(
            "is_valid", col("key_ok") & (col("bad_fields") == "") & has_enough_specs
        )
        .withColumn("verdict", when(col("is_valid"), "valid").otherwise("quarantine"))
    )
    written = save_table(
        audited, output_dir, "audited_listings", partition_by="verdict"
    )
    return written.select("listing_key", *findings, "is_valid")


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored listings with the current state of the feed, without modifying either.

    Returns every key from either side with its status and the fields that differ.
    """
    feed = load_current_listings(spark, data_dir, *_RECONCILED_COLUMNS)
    stored = read_table(spark, data_dir, "stored_listings")
    joined = feed.select(
        "listing_key", "record_id", struct(*_RECONCILED_COLUMNS).alias("feed")
    ).join(
        stored.select("listing_key", struct(*_RECONCILED_COLUMNS).alias("stored")),
        "listing_key",
        "full",
    )
    diff_fields = concat_ws(
        ",", *(when(_differs(name), name) for name in _RECONCILED_COLUMNS)
    )
    status = (
        when(isnull("stored"), "only_feed")
        .when(isnull("feed"), "only_store")
        .when(diff_fields == "", "same")
        .otherwise("different")
    )
    return joined.select(
        "listing_key",
        status.alias("status"),
        when(isnotnull("feed") & isnotnull("stored"), diff_fields).alias(
            "differing_fields"
        ),
        "record_id",
    )


def _stored_values() -> dict[str, Column]:
    """Map payload field names to the columns and struct fields of a stored listing."""
    values = {name: col(snake_case(name)) for name in STORED_FLAT_FIELDS}
    for group, names in STORED_GROUPS.items():
        values |= {
            name: col(f"{snake_case(group)}.{snake_case(name)}") for name in names
        }
    return values


def _differs(name: str) -> Column:
    return ~equal_null(f"feed.{name}", f"stored.{name}")
