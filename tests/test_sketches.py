"""Tests that approximate aggregates match exact results within their error bounds."""

import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from specsift import jobs
from specsift.jobs.quality.sketches import frequent_keys
from specsift.sql_specs import load_sql_specs
from tests.comparison import collect_sorted, run_sql

SPECS = "screen_size response_time refresh_rate brightness pixel_pitch pixel_density display_area"


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def accepted(data_dir):
    return run_sql(data_dir, load_sql_specs()["accepted_listings"]).to_pylist()


def assert_hot_keys(hot_keys, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {key for key in exact_counts if exact_counts[key] > total / 1000} <= {
        row[0] for row in hot_keys
    }
    for key, estimate, total_messages in hot_keys:
        assert total_messages == total
        assert abs(estimate - exact_counts[key]) <= total / 2000 <= exact_counts[key]


def test_approx_distinct_listings_within_error_bounds(spark, data_dir, accepted):
    keys_by_group = defaultdict(list)
    for row in accepted:
        week_start = row["sent_at"].date() - timedelta(days=row["sent_at"].weekday())
        for period in (week_start.isoformat(), "all"):
            keys_by_group[row["shop"], period].append(row["listing_key"])
    rows = collect_sorted(jobs.approx_distinct_listings(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(keys_by_group)
    for shop, period, message_count, estimate in rows:
        assert message_count == len(keys_by_group[shop, period])
        assert estimate == pytest.approx(
            len(set(keys_by_group[shop, period])), rel=0.05, abs=2
        )


def test_approx_quantiles_within_error_bounds(spark, data_dir, accepted):
    values_by_group = defaultdict(list)
    for row in accepted:
        for spec in SPECS.split():
            if re.fullmatch(r"[0-9]+(\.[0-9]+)?", row[spec] or ""):
                values_by_group[row["shop"], spec].append(float(row[spec]))
    rows = collect_sorted(jobs.approx_spec_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(values_by_group)
    for shop, spec, n, *estimates in rows:
        values = values_by_group[shop, spec]
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.01) * n + 1
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.01) * n - 1
            )


def test_approx_hot_keys_within_error_bounds(spark, data_dir, accepted):
    exact_counts = Counter(row["listing_key"] for row in accepted)
    assert_hot_keys(collect_sorted(jobs.approx_hot_keys(spark, data_dir)), exact_counts)


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = (
        "IF(id % 3 = 0, 'hot', IF(id % 661 < 20, 'warm' || id % 661, 'cold' || id))"
    )
    keys_df = spark.range(600_000, numPartitions=6).selectExpr(
        f"{key_expr} AS listing_key"
    )
    exact_counts = Counter(keys_df.toArrow()["listing_key"].to_pylist())
    hot_keys = collect_sorted(frequent_keys(keys_df))
    assert len(hot_keys) == 21
    assert_hot_keys(hot_keys, exact_counts)
