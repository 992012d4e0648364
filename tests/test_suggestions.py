"""Tests for capture rule and field rename suggestions on synthetic feeds."""

import re

from specsift import jobs
from tests.comparison import collect_sorted
from tests.made_up import (
    ABSENT,
    make_messages,
    make_listing_payload,
    make_rule_profiles,
    write_tables,
)


def test_suggested_patterns_are_confirmed_by_other_shops_and_resolve_values(
    spark, tmp_path
):
    def make_offer(shop, size, **fields):
        return make_listing_payload(
            URL=f"https://{shop}.example/{size}", ModelNumber=f"M{size}", **fields
        )

    sizes = range(21, 27)
    payloads = [
        *(
            make_offer("b", n, ScreenSize=f"ca. {n} Zoll", VesaMount=f"{n} * 75")
            for n in sizes
        ),
        *(make_offer("a", n, ScreenSize=f'{n}"', VesaMount=f"{n} x 75") for n in sizes),
        *(
            make_offer("c", n, ScreenSize=f"{n * 2.54:.0f} cm", ResponseTime="4 ms")
            for n in sizes
        ),
        *(make_offer("c", n, ScreenSize="wide", ResponseTime="4 ticks") for n in sizes),
    ]
    messages = make_messages(payloads)
    before_dir = write_tables(tmp_path / "before", raw_listings=messages)
    suggestions = jobs.suggest_capture_rules(spark, before_dir).collect()
    assert sorted(
        (row.field_name, row.messages, row.precision) for row in suggestions
    ) == [
        ("ScreenSize", 6, 1.0),
        ("VesaMount", 6, 1.0),
    ]

    profiles = make_rule_profiles()
    for row in suggestions:
        rule = {"captures": row.pattern, "joiner": row.joiner}
        profiles["display"]["fields"][row.field_name] = rule
    after_dir = write_tables(tmp_path / "after", profiles, raw_listings=messages)
    normalized_df = jobs.normalize_record(spark, after_dir).filter("record_id < 6")
    resolved = collect_sorted(normalized_df.select("screen_size", "vesa_mount"))
    assert resolved == [(f"{n}", f"{n} 75") for n in sizes]


def test_suggested_patterns_capture_their_examples(spark, sample_dir):
    suggestions = jobs.suggest_capture_rules(spark, sample_dir).collect()
    assert any(
        row.field_name == "PixelDensity" and "dpi" in row.pattern for row in suggestions
    )
    for row in suggestions:
        match = re.fullmatch(row.pattern, row.example_text, re.ASCII | re.IGNORECASE)
        assert row.joiner.join(match.groups()) == row.example_value


def test_rename_requires_elevated_missing_rate_and_compatible_value(spark, tmp_path):
    payloads = [
        *[make_listing_payload()] * 3,
        make_listing_payload(VGA="1"),
        make_listing_payload(FoundTime=ABSENT, When="2345"),
        make_listing_payload(FoundTime=ABSENT, When="3456", Stock="3"),
        make_listing_payload(When="4567", Extra=None, Nested={}),
        make_listing_payload(Diagonal='24"', Seller="Someone"),
        "{",
        None,
    ]
    data_dir = write_tables(tmp_path, raw_listings=make_messages(payloads))
    assert collect_sorted(jobs.suggest_field_renames(spark, data_dir)) == [
        ("When", "FoundTime", 3, 2 / 3, 0.25)
    ]


def test_detects_field_renames_in_sample_feed(spark, sample_dir):
    renames = {
        row[0]: row[1]
        for row in collect_sorted(jobs.suggest_field_renames(spark, sample_dir))
    }
    expected = {
        "FoundEpoch": "FoundTime",
        "url": "URL",
        "spec_refreshrate": "RefreshRate",
    }
    assert expected.items() <= renames.items()
    assert not {"Barcode", "Title", "Seller", "Stock", "Spec.Note"} & renames.keys()
