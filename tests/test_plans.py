"""Physical plan checks that guard against performance regressions."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from specsift import jobs
from specsift.functions.times import in_date_range
from specsift.plans.listings import filter_accepted
from specsift.sources.tables import read_messages, read_table
from tests.comparison import get_physical_plan

# Jobs that compute their result from the raw feed in a single query plan.
ONE_PASS_JOBS = [
    "approx_distinct_listings",
    "approx_hot_keys",
    "approx_spec_quantiles",
    "expansion_overwrites",
    "field_coverage",
    "field_coverage_drops",
    "label_conflicts",
    "lost_tokens",
    "outcomes_by_shop_day",
    "resolve_field",
    "spec_consistency",
    "spec_facets",
    "unresolved_values_top",
    "url_variants",
]


def count_json_parses(plan: str) -> int:
    return plan.count("from_json(StructField")


def test_cleaning_has_no_shuffle_or_python_udf(spark, cleaner, odd_dir):
    plan = get_physical_plan(
        cleaner.envelopes(read_table(spark, odd_dir, "raw_listings"))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert count_json_parses(plan) == 1


def test_filters_do_not_duplicate_parsing_or_rule_expressions(spark, cleaner, odd_dir):
    cleaned_df = cleaner.table(read_table(spark, odd_dir, "raw_listings"))
    plan = get_physical_plan(
        filter_accepted(cleaned_df).filter("brand = 'Acer' AND screen_size > '2'")
    )
    assert count_json_parses(plan) == 1 and plan.count("viewsonic") == 1


def test_unselected_fields_are_not_parsed_or_resolved(spark, cleaner, odd_dir):
    plan = get_physical_plan(
        cleaner.table(read_table(spark, odd_dir, "raw_listings"), ["price"])
    )
    assert "StructField(PanelType" not in plan and "viewsonic" not in plan


def test_date_range_filter_is_pushed_down(spark, odd_dir):
    date_filter = in_date_range(col("sent_at"), date(2025, 3, 7), date(2025, 3, 8))
    plan = get_physical_plan(read_messages(spark, odd_dir).filter(date_filter))
    assert "GreaterThanOrEqual(sent_at" in plan.partition("PushedFilters")[2]


@pytest.mark.parametrize(
    "name", ["clean_listings", "route_records", "backfill_rule_change"]
)
def test_outputs_are_partitioned_without_shuffle_or_cache(
    spark, odd_dir, monkeypatch, name
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    getattr(jobs, name)(spark, odd_dir)
    assert len(plans) == (2 if name == "backfill_rule_change" else 1)
    assert not any(
        "hashpartitioning" in plan or "InMemoryRelation" in plan for plan in plans
    )


def test_late_messages_prunes_payload_and_avoids_global_window(spark, odd_dir):
    plan = get_physical_plan(jobs.late_messages(spark, odd_dir))
    assert "payload" not in plan
    assert "windowspecdefinition(record_id" not in plan


@pytest.mark.parametrize("name", ONE_PASS_JOBS)
def test_feed_is_scanned_and_parsed_once(spark, odd_dir, name):
    plan = get_physical_plan(getattr(jobs, name)(spark, odd_dir))
    assert (plan.count("FileScan"), count_json_parses(plan)) == (1, 1)
    assert "Join" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("name", "groups"), [("nest_payloads", 2), ("expand_payloads", 0)]
)
def test_reshaping_parses_input_output_and_each_group_once(
    spark, odd_dir, name, groups
):
    plan = get_physical_plan(getattr(jobs, name)(spark, odd_dir))
    assert plan.count("from_json(") == 2 + groups
    assert "Python" not in plan
