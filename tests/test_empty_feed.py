"""Tests that jobs return empty results instead of failing on an empty feed."""

import pytest

from specsift import jobs

# These jobs report on rules, so they return rows even when there are no messages.
RULE_REPORT_JOBS = {"field_coverage": "absent", "rule_usage": "hits"}

# Jobs that collect a value from the data while building their plan, or read back their own output.
EMPTY_SENSITIVE_JOBS = [
    "approx_hot_keys",
    "backfill_rule_change",
    "clean_listings_restart",
    "daily_brand_prices",
    "late_messages",
    "learn_brand_labels",
    "learn_expected_price",
    "learn_missing_category",
    "learn_product_match",
    "listing_spec_history",
    "price_outliers",
    "product_clusters",
    "replay_dead_letters",
    "route_records",
    "shop_trust_scores",
    "spec_facets",
    "stale_listings",
    "stream_crawl_sessions",
    "stream_price_changes",
    "stream_reject_recovery",
    "suggest_field_renames",
]


@pytest.mark.parametrize("name", EMPTY_SENSITIVE_JOBS)
def test_job_returns_no_rows(spark, empty_dir, name):
    assert getattr(jobs, name)(spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", RULE_REPORT_JOBS)
def test_rules_are_listed_as_unused(spark, empty_dir, name):
    rows = getattr(jobs, name)(spark, empty_dir).collect()
    assert {row[RULE_REPORT_JOBS[name]] for row in rows} == {0}
