"""Tests for batch job outputs and rerun behavior."""

import json
from datetime import date

import pytest

from specsift import Outputs, jobs, read_saved
from specsift.functions.text import snake_case
from specsift.jobs.cleaning.backfill import clean_days
from specsift.jobs.cleaning.files import clean_archive
from specsift.plans.store import get_listing_store
from specsift.rules.record_types import DISPLAY, IDENTITY_FIELDS
from specsift.sources.archive import write_archive
from specsift.sources.tables import STORED_GROUPS, read_table
from specsift.sql_specs import load_sql_specs
from tests.comparison import collect_sorted, run_sql
from tests.made_up import (
    ABSENT,
    make_messages,
    hash_url,
    make_listing_payload,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture(scope="module")
def cleaned(odd_dir):
    rows = run_sql(odd_dir, load_sql_specs()["clean_listings"]).to_pylist()
    return {row["record_id"]: row for row in rows}


def to_nested_record(flat_row: dict) -> dict:
    """Convert a flat row to the expected nested output record."""
    values = {name: flat_row.get(snake_case(name)) for name in DISPLAY.fields}
    record = {
        n: value
        for n, value in values.items()
        if value is not None or n in IDENTITY_FIELDS
    }
    for group, names in STORED_GROUPS.items():
        record[group] = {name: record.pop(name) for name in names if name in record}
    return record


def assert_payload_equals(row, expected: dict) -> None:
    actual = json.loads(row.payload)
    paths = [
        *expected,
        *(f"{group}.{name}" for group in STORED_GROUPS for name in expected[group]),
    ]
    assert actual == expected
    assert all(list(actual[group]) == list(expected[group]) for group in STORED_GROUPS)
    assert row.member_paths == ",".join(sorted(paths))
    assert row.null_members == sum(value is None for value in expected.values())


def test_accepted_sink_contains_cleaned_values(spark, odd_dir, cleaned):
    rows = jobs.sink_accepted(spark, odd_dir).collect()
    accepted_ids = [
        record_id for record_id, row in cleaned.items() if row["outcome"] == "accepted"
    ]
    assert sorted(row.record_id for row in rows) == sorted(accepted_ids)
    for row in rows:
        assert row.listing_key == cleaned[row.record_id]["listing_key"]
        assert_payload_equals(row, to_nested_record(cleaned[row.record_id]))


def test_rejected_sink_preserves_payloads_for_replay(
    spark, odd_dir, odd_tables, cleaned
):
    raw_payloads = {
        row["record_id"]: row["payload"] for row in odd_tables["raw_listings"]
    }
    rows = jobs.sink_rejected(spark, odd_dir).collect()
    rejected_ids = [
        record_id for record_id, row in cleaned.items() if row["outcome"] != "accepted"
    ]
    assert sorted(row.record_id for row in rows) == sorted(rejected_ids)
    for row in rows:
        expected = cleaned[row.record_id]
        raw_payload = raw_payloads[row.record_id]
        assert (row.reject_reason, row.out_key) == (
            expected["outcome"],
            expected["listing_key"],
        )
        assert row.raw_payload == raw_payload
        metadata = (row.failed_check, row.payload_form)
        if row.reject_reason in ("malformed_json", "missing_required"):
            assert (metadata, row.out_payload) == (("pre", "original"), raw_payload)
        elif row.reject_reason == "too_few_fields":
            assert (metadata, json.loads(row.out_payload)) == (
                ("post", "cleaned"),
                to_nested_record(expected),
            )
        else:
            assert (metadata, row.out_payload) == (("post", "none"), None)


def test_encoding_preserves_stored_listings(spark, odd_dir, odd_tables):
    encoded = {
        row.listing_key: row for row in jobs.encode_records(spark, odd_dir).collect()
    }
    assert len(encoded) == len(odd_tables["stored_listings"])
    for listing in odd_tables["stored_listings"]:
        flat_row = (
            listing | (listing["ergonomics"] or {}) | (listing["connectivity"] or {})
        )
        assert_payload_equals(
            encoded[listing["listing_key"]], to_nested_record(flat_row)
        )


def test_nesting_preserves_raw_values(spark, tmp_path):
    payloads = [
        make_listing_payload(HDMI=" 3 ", VGA=None, Ergonomics="tilt"),
        make_listing_payload(LeftSwivel="-15°"),
        "{",
    ]
    data_dir = write_tables(tmp_path, raw_listings=make_messages(payloads))
    first, second = jobs.nest_fields(spark, data_dir).orderBy("record_id").collect()
    assert first.connectivity == (None, None, " 3 ", None) and set(
        first.ergonomics
    ) == {None}
    assert (second.screen_size, second.ergonomics.left_swivel) == ('27"', "-15°")
    assert "hdmi" not in first


def test_drive_listings_are_nested_by_drive_field_groups(spark, tmp_path):
    payload = make_listing_payload(
        Brand=ABSENT, Capacity="2 TB", Interface="msata", Features="quiet|8 MB cache"
    )
    data_dir = write_tables(tmp_path / "data", raw_drives=make_messages([payload]))
    jobs.clean_drive_listings(spark, data_dir, str(tmp_path))
    record = json.loads(Outputs.below(str(tmp_path)).read(spark).first().payload)
    assert record["Capacity"] == "2 TB"
    assert (record["Performance"], record["Fitting"]) == (
        {"Cache": "8"},
        {"Interface": "mSATA"},
    )


def test_archive_rerun_overwrites_all_date_partitions(spark, cleaner, tmp_path):
    def run_cleaning(run_name, payloads, minutes):
        data_dir = write_tables(
            tmp_path / run_name, raw_listings=make_messages(payloads, minutes)
        )
        write_archive(
            read_table(spark, data_dir, "raw_listings"), f"{data_dir}/archive"
        )
        return collect_sorted(
            clean_archive(spark, cleaner, f"{data_dir}/archive", str(tmp_path / "out"))
        )

    assert run_cleaning(
        "first",
        [make_listing_payload(), make_listing_payload(), "{"],
        [0, MINUTES_PER_DAY - 1, MINUTES_PER_DAY],
    ) == [
        (date(2025, 3, 6), "accepted", 2, 1, 0, 1),
        (date(2025, 3, 7), "malformed_json", 1, 1, 2, 2),
    ]
    assert run_cleaning("second", [make_listing_payload()], [MINUTES_PER_DAY]) == [
        (date(2025, 3, 7), "accepted", 1, 1, 0, 0)
    ]
    tables = ("accepted", "rejected", "bad_lines")
    assert [
        spark.read.parquet(f"{tmp_path}/out/{name}").count() for name in tables
    ] == [1, 0, 0]


def test_malformed_archive_lines_are_quarantined(spark, cleaner, tmp_path):
    # Synthetic corrupt records. The last line has a valid payload but no timestamp.
    lines = [
        "{",
        make_listing_payload(),
        json.dumps({"record_id": 1, "payload": make_listing_payload()}),
    ]
    (tmp_path / "dump.json").write_text("\n".join(lines))
    assert clean_archive(
        spark, cleaner, str(tmp_path / "dump.json"), f"{tmp_path}/out"
    ).isEmpty()
    bad_lines_df = read_saved(spark, f"{tmp_path}/out", "bad_lines")
    assert collect_sorted(bad_lines_df) == [
        ("dump.json", line) for line in sorted(lines)
    ]


def test_backfill_is_idempotent_and_overwrites_only_target_partitions(spark, tmp_path):
    minutes = [
        MINUTES_PER_DAY - 1,
        MINUTES_PER_DAY,
        2 * MINUTES_PER_DAY - 1,
        2 * MINUTES_PER_DAY,
    ]
    messages = make_messages([make_listing_payload(ScreenSize="27 Zoll")] * 4, minutes)
    data_dir = write_tables(tmp_path / "data", raw_listings=messages)
    out_dir = tmp_path / "out"
    clean_days(spark, data_dir, str(out_dir), "display")
    mtimes_before = {
        path: path.stat().st_mtime_ns
        for path in out_dir.glob("cleaned_by_day/*/part-*")
    }
    for _ in range(2):
        cleaned_df = clean_days(
            spark, data_dir, str(out_dir), "display_next", (date(2025, 3, 7),) * 2
        )
        assert collect_sorted(cleaned_df.select("record_id", "profile", "outcome")) == [
            (0, "display", "too_few_fields"),
            (1, "display_next", "accepted"),
            (2, "display_next", "accepted"),
            (3, "display", "too_few_fields"),
        ]
    mtimes_after = {
        path: path.stat().st_mtime_ns
        for path in out_dir.glob("cleaned_by_day/*/part-*")
    }
    assert {
        path.parent.name for path, _ in mtimes_before.items() ^ mtimes_after.items()
    } == {"day=2025-03-07"}
    assert spark.read.parquet(str(out_dir / "cleaned_by_day")).count() == 4


@pytest.mark.parametrize(
    "name, tables",
    [
        ("clean_listings", {"accepted": [0, 1, 2, 4], "rejected": [3]}),
        ("sink_accepted", {"accepted_listings": [0, 1, 2, 4]}),
        ("route_records", {"branches": [0, 1, 2, 3, 4]}),
    ],
)
def test_direct_parquet_read_has_no_duplicates_after_rerun(
    spark, tmp_path, name, tables
):
    for run, payloads in enumerate(
        [
            [make_listing_payload(), "{"],
            [*[make_listing_payload()] * 3, "{", make_listing_payload()],
        ]
    ):
        data_dir = write_tables(
            tmp_path / f"data{run}", raw_listings=make_messages(payloads)
        )
        getattr(jobs, name)(spark, data_dir, str(tmp_path / "out"))
    for table, expected_ids in tables.items():
        output_df = spark.read.parquet(str(tmp_path / "out" / table))
        assert sorted(row.record_id for row in output_df.collect()) == expected_ids


def test_audit_quarantines_stored_rows_that_violate_cleaning_rules(spark, tmp_path):
    def make_stored_row(url, **overrides):
        specs = {"screen_size": "any text", "resolution": "1920x1080"}
        return {
            "listing_key": hash_url(url or "null"),
            "url": url,
            **specs,
            **overrides,
        }

    rows = [
        make_stored_row("a", brand="Acer", price="", connectivity={"hdmi": "2"}),
        make_stored_row(None),
        make_stored_row("b", listing_key=hash_url("b").upper()),
        make_stored_row(
            "c", brand="acer", ergonomics={"vesa_mount": ""}, connectivity={"vga": ""}
        ),
        make_stored_row("d", resolution="1920 x 1080", refresh_rate="60"),
        make_stored_row("e", resolution=None),
    ]
    data_dir = write_tables(tmp_path / "data", stored_listings=rows)
    audit_df = jobs.audit_stored_listings(spark, data_dir, str(tmp_path))
    audit_by_key = {row[0]: row[1:] for row in collect_sorted(audit_df)}
    assert [audit_by_key[row["listing_key"]] for row in rows] == [
        (True, "", 2, True),
        (True, "", 2, True),
        (False, "", 2, False),
        (True, "Brand,VGA,VesaMount", 2, False),
        (True, "Resolution", 2, False),
        (True, "", 1, False),
    ]
    input_df = read_table(spark, data_dir, "stored_listings")
    valid_df = read_saved(
        spark, str(tmp_path), "audited_listings/verdict=valid", input_df.schema
    )
    assert set(valid_df.collect()) == set(
        input_df.filter("url IS NULL OR url = 'a'").collect()
    )


def test_upsert_is_idempotent(spark, odd_dir, tmp_path):
    store = get_listing_store(spark, str(tmp_path))
    jobs.upsert_listing_store(spark, odd_dir, str(tmp_path))
    first_run_rows = store.read().orderBy("listing_key").collect()
    jobs.upsert_listing_store(spark, odd_dir, str(tmp_path))
    assert store.read().orderBy("listing_key").collect() == first_run_rows
    stored_df = read_table(spark, odd_dir, "stored_listings")
    assert store.read().drop("record_id").schema == stored_df.schema


def test_dead_letter_replay_recovers_more_with_new_rules_without_duplicates(
    spark, tmp_path
):
    payloads = [
        make_listing_payload(FoundTime=ABSENT, FoundEpoch="5"),
        make_listing_payload(ScreenSize="27 Zoll"),
        "{",
    ]
    dead_letters = [
        {**row, "letter_id": row["record_id"]} for row in make_messages(payloads)
    ]
    data_dir = write_tables(tmp_path / "data", dead_letters=dead_letters * 2)
    out_dir = str(tmp_path / "out")

    def run_replay(profile):
        replayed_df = jobs.replay_dead_letters(spark, data_dir, out_dir, profile)
        return [
            outcome
            for _, outcome in collect_sorted(replayed_df.select("letter_id", "outcome"))
        ]

    assert run_replay("display") == ["accepted", "too_few_fields", "skipped"]
    rejected_df = read_saved(spark, out_dir, "still_rejected").select(
        "record_id", "raw_payload"
    )
    assert collect_sorted(rejected_df) == [(1, payloads[1]), (2, "{")]
    assert run_replay("display_next") == ["accepted", "accepted", "skipped"]
    assert run_replay("display_next") == ["accepted", "accepted", "skipped"]
