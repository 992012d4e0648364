"""Boundary tests for report thresholds, using small inputs and hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from specsift import jobs
from tests.comparison import collect_sorted
from tests.made_up import ABSENT, make_messages, make_listing_payload, write_tables

HOUR, DAY = 60, 24 * 60


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job, payloads, minutes=None, **tables):
        messages = make_messages(payloads, minutes)
        return job(spark, write_tables(tmp_path, raw_listings=messages, **tables))

    return run_report


def test_message_is_late_after_more_than_one_hour(report):
    late_df = report(
        jobs.late_messages, [None] * 4, [2 * HOUR, HOUR, HOUR - 0.025, 3 * HOUR]
    )
    assert collect_sorted(late_df.select("record_id", "late_seconds")) == [(2, 3_601)]


def test_coverage_drop_requires_volume_baseline_and_decline_thresholds(report):
    # Per shop, for two consecutive weeks: (total messages, messages with a panel type).
    counts_by_shop = {
        "drops": [(20, 10), (20, 4)],
        "halves": [(20, 10), (20, 5)],
        "low-before": [(20, 9), (20, 0)],
        "few-before": [(19, 19), (20, 0)],
        "few-after": [(20, 20), (19, 0)],
    }
    scrapes = [
        (
            make_listing_payload(
                URL=f"http://{shop}", PanelType="ips" if n < populated_count else ABSENT
            ),
            week * 7 * DAY,
        )
        for shop, weekly_counts in counts_by_shop.items()
        for week, (message_count, populated_count) in enumerate(weekly_counts)
        for n in range(message_count)
    ]
    drops_df = report(jobs.field_coverage_drops, *zip(*scrapes)).filter("is_drop")
    assert collect_sorted(drops_df) == [
        ("drops", date(2025, 3, 10), "PanelType", 20, 4, 0.2, 0.5, True)
    ]


def test_alert_requires_20_messages_and_reject_rate_above_25_percent(report):
    daily_counts = [(20, 6), (20, 5), (19, 19)]
    scrapes = [
        ("{" if n < reject_count else make_listing_payload(), day * DAY)
        for day, (message_count, reject_count) in enumerate(daily_counts)
        for n in range(message_count)
    ]
    windows = collect_sorted(report(jobs.stream_outcome_windows, *zip(*scrapes)))
    assert [row[-1] for row in windows] == [True] * 6 + [False] * 12


def test_price_outliers_differ_from_lower_median_by_more_than_5x(report):
    prices = ["$19.99", "$20", "$90", "$100", "$110", "$120", "$500", "$500.01"]
    small_group = [
        make_listing_payload(ModelNumber="M-2", Price=price)
        for price in ("$1", "$1", "$1", "$99")
    ]
    outliers_df = report(
        jobs.price_outliers,
        [make_listing_payload(Price=price) for price in prices] + small_group,
    )
    assert collect_sorted(outliers_df) == [
        (0, "Acer", "M1", Decimal("19.99"), 100, 8, "low"),
        (7, "Acer", "M1", Decimal("500.01"), 100, 8, "high"),
    ]


def test_price_is_forward_filled_through_seventh_day(report):
    scrapes = [
        ("a", "$99", 0),
        ("a", "$10", DAY - 1),
        ("b", "$30", 6 * DAY),
        ("b", "$40", 7 * DAY),
    ]
    payloads = [make_listing_payload(URL=url, Price=price) for url, price, _ in scrapes]
    daily_prices_df = report(
        jobs.daily_brand_prices, payloads, [minute for *_, minute in scrapes]
    )
    assert collect_sorted(daily_prices_df.drop("brand")) == [
        *((date(2025, 3, day), 1, 10, 10, 10.0) for day in range(6, 12)),
        (date(2025, 3, 12), 2, 10, 30, 20.0),
        (date(2025, 3, 13), 1, 40, 40, 40.0),
    ]


def test_best_offers_ranks_top_three_shops_by_lowest_current_price(report):
    scrapes = [
        ("a/1", 1),
        ("a/1", 50),
        ("b/1", 20),
        ("b/2", 10),
        ("c/1", 30),
        ("d/1", 40),
    ]
    payloads = [
        make_listing_payload(URL=f"http://{page}", Price=f"${price}")
        for page, price in scrapes
    ]
    offers_df = report(jobs.best_offers, payloads).select(
        "place", "shop", "amount", "shops"
    )
    assert collect_sorted(offers_df) == [
        (1, "b", 10, 4),
        (2, "c", 30, 4),
        (3, "d", 40, 4),
    ]


def test_pixel_density_is_consistent_within_5_percent(report):
    # A 2,000-pixel diagonal on a 20-inch screen gives 100 ppi.
    screen = {"Resolution": "1600 x 1200", "ScreenSize": '20"'}
    densities = ["94.9", "95", "105", "105.1", "0"]
    payloads = [
        make_listing_payload(URL=ppi, PixelDensity=f"{ppi} ppi", **screen)
        for ppi in densities
    ]
    consistency_df = report(jobs.spec_consistency, payloads).select(
        "record_id", "is_consistent"
    )
    assert collect_sorted(consistency_df) == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_listing_is_stale_after_three_typical_scrape_intervals(report):
    scrape_days = {
        "stale": [0, 2, 4],
        "quiet": [1, 3, 5],
        "rare": [0, 0, 1],
        "live": [10],
    }
    scrapes = [
        (make_listing_payload(URL=f"http://{shop}"), day * DAY)
        for shop in scrape_days
        for day in scrape_days[shop]
    ]
    stale_df = report(jobs.stale_listings, *zip(*scrapes))
    assert collect_sorted(stale_df.select("shop", "usual_gap_days", "silent_days")) == [
        ("stale", 2.0, 6)
    ]


def test_brand_rule_accuracy_counts_correct_mislabeled_and_unresolved(report):
    payloads = [
        make_listing_payload(Brand=text) for text in ("ACER Inc.", "dell", "Aser", None)
    ]
    labels = [
        *((record_id, "Acer") for record_id in (0, 0, 1, 2, 3)),
        (0, None),
        (9, "Gone"),
    ]
    reviews = [
        {"review_id": n, "record_id": r, "brand": b} for n, (r, b) in enumerate(labels)
    ]
    metrics_df = report(jobs.brand_rule_accuracy, payloads, brand_reviews=reviews * 2)
    assert collect_sorted(metrics_df.filter("profile = 'display'").drop("profile")) == [
        ("Acer", 4, 2, 1, 1, 2, 1.0, 0.5),
        ("Dell", 0, 0, 0, 0, 1, 0.0, None),
    ]
