"""Tests that rule profile comparison skips only unaffected data. All payloads are synthetic."""

from copy import deepcopy

import pytest

from specsift import Cleaner, jobs
from specsift.functions.fields import raw
from specsift.sql_specs import load_sql_specs
from tests.comparison import assert_same_result, collect_sorted, run_sql
from tests.made_up import (
    ABSENT,
    make_messages,
    make_listing_payload,
    make_rule_profiles,
    write_tables,
)

SQL = load_sql_specs()["rule_change_impact"]


def make_identical_profiles() -> dict[str, dict]:
    display = make_rule_profiles()["display"]
    return {"display": display, "display_next": deepcopy(display)}


def test_unaffected_messages_and_fields_are_not_resolved(spark, tmp_path, monkeypatch):
    captured_dfs = []
    original_table_of_records = Cleaner.table_of_records

    def spy_table_of_records(cleaner, records, columns):
        captured_dfs.append(
            records.select("record_id", raw("PanelType"), raw("Curvature"))
        )
        return original_table_of_records(cleaner, records, columns)

    monkeypatch.setattr(Cleaner, "table_of_records", spy_table_of_records)
    invalid_payloads = [
        None,
        "",
        "{",
        make_listing_payload(URL=ABSENT),
        make_listing_payload(Offers=[]),
    ]
    messages = make_messages(
        [make_listing_payload(PanelType="va", Curvature="curved"), *invalid_payloads]
    )
    impact_df = jobs.rule_change_impact(
        spark, write_tables(tmp_path, raw_listings=messages)
    )
    assert collect_sorted(impact_df) == [(0, "curvature", "true", None, "lost")]
    old_profile_input, new_profile_input = map(collect_sorted, captured_dfs)
    assert old_profile_input[:1] == new_profile_input == [(0, None, "curved")]


def test_newly_rejected_message_reports_unchanged_fields_as_lost(spark, tmp_path):
    profiles = make_identical_profiles()
    profiles["display_next"]["fields"]["Note"] = {"captures": "(.*)"}
    overrides = [{"Note": None}, {"Note": ""}, {"Brand": None}, {"URL": None}]
    messages = make_messages(
        [
            make_listing_payload(PanelType="va", Price="", **override)
            for override in overrides
        ]
    )
    data_dir = write_tables(tmp_path / "once", profiles, raw_listings=messages)
    expected = collect_sorted(run_sql(data_dir, SQL))
    assert {
        (0, "panel_type", "VA", None, "lost"),
        (0, "price", "", None, "lost"),
    } < set(expected)

    duplicated_dir = write_tables(
        tmp_path / "twice", profiles, raw_listings=messages * 2
    )
    impact_rows = collect_sorted(jobs.rule_change_impact(spark, duplicated_dir))
    assert impact_rows[::2] == impact_rows[1::2] == expected


def test_detects_label_order_joiner_and_expansion_changes(spark, tmp_path):
    profiles = make_identical_profiles()
    old_profile, new_profile = profiles.values()
    old_profile["fields"]["PanelType"] = {"labels": {"VA": "va", "TN": "tn"}}
    new_profile["fields"]["PanelType"] = {"labels": {"TN": "tn", "VA": "va"}}
    new_profile["fields"]["VesaMount"]["joiner"] = "x"
    old_profile["packed"]["Extras"] = {
        "separators": ",",
        "targets": {"Brightness": "cd"},
    }
    new_profile["packed"]["Extras"] = {
        "separators": ",",
        "targets": {"AspectRatio": ":"},
    }
    payload = make_listing_payload(
        PanelType="va or tn",
        VesaMount="100mm x 150mm",
        Brightness="250 cd",
        Extras="16:9,400 cd",
    )
    data_dir = write_tables(tmp_path, profiles, raw_listings=make_messages([payload]))
    expected = run_sql(data_dir, SQL)
    changed_fields = sorted(expected["item"].to_pylist())
    assert changed_fields == ["aspect_ratio", "brightness", "panel_type", "vesa_mount"]
    assert_same_result(jobs.rule_change_impact(spark, data_dir), expected)


@pytest.mark.parametrize(
    "names", [["display"], ["display_next"], ["display", "display_next"]]
)
def test_dirty_data_matches_sql_spec_with_identical_or_missing_profiles(
    spark, odd_tables, tmp_path, names
):
    profiles = {name: make_identical_profiles()[name] for name in names}
    data_dir = write_tables(tmp_path, profiles, **odd_tables)
    assert_same_result(jobs.rule_change_impact(spark, data_dir), run_sql(data_dir, SQL))
