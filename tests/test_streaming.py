"""Tests that streaming results are consistent across batch boundaries, restarts and failures."""

import hashlib
import logging
import os
import random
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, timestamp_millis

from specsift import Folder, Outputs, StreamJob, jobs, start_cleaning
from specsift.plans.listings import load_cleaner
from specsift.plans.store import (
    STORE_SUMMARY_COLUMNS,
    get_listing_store,
    seed_listing_store,
)
from specsift.sources import endpoints
from specsift.sources.keyed_table import KeyedTable
from specsift.sql_specs import load_sql_specs
from specsift.streaming import (
    batch_reports,
    first_seen,
    monitoring,
    price_changes,
    recovery,
)
from specsift.streaming.runner import run_until
from specsift.streaming.store import start_store_updates
from tests.comparison import (
    assert_same_result,
    get_physical_plan,
    collect_sorted,
    run_sql,
)
from tests.made_up import (
    ABSENT,
    make_messages,
    write_feed_file,
    hash_url,
    make_listing_payload,
    write_tables,
)

SQL_SPECS = load_sql_specs()
MINUTES_PER_HOUR = 60


class StreamHarness:
    """Write batches to a feed folder and restart the streaming job for each one."""

    def __init__(self, spark, cleaner, folder: Path):
        self.spark = spark
        self.cleaner = cleaner
        self.folder = folder
        self.job = StreamJob("job", str(folder / "checkpoints"))
        self.output_dir = str(folder / "out")

    def stream(self):
        return Folder(str(self.folder / "feed")).stream(self.spark)

    def feed(self, start_query, *batches):
        for messages in batches:
            write_feed_file(self.folder / "feed", messages)
            self.run(start_query)

    def run(self, start_query):
        self.query = start_query(self.stream(), self.job, self.cleaner, self.output_dir)
        self.query.awaitTermination()

    def repeat_last_batch(self, start_query):
        """Replay the last batch, simulating a crash between its write and its checkpoint commit."""
        commits_dir = self.folder / "checkpoints" / "job" / "commits"
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink()
        self.run(start_query)

    def output(self, name, schema):
        return Folder(f"{self.output_dir}/{name}").read(self.spark, schema)


@pytest.fixture
def rig(spark, odd_dir, tmp_path):
    return StreamHarness(spark, load_cleaner(spark, odd_dir), tmp_path)


@pytest.fixture(scope="module")
def shuffled(odd_tables):
    """Split the dirty messages into three batches, out of order by both ID and timestamp."""
    messages = random.Random(5).sample(
        odd_tables["raw_listings"], len(odd_tables["raw_listings"])
    )
    return messages[:500], messages[500:503], messages[503:]


def start_cleaning_to_dir(messages, job, cleaner, output_dir):
    return start_cleaning(messages, job, cleaner, Outputs.below(output_dir))


def read_published_ids(rig):
    published_df = Outputs.below(rig.output_dir).read(rig.spark)
    return [
        record_id for (record_id,) in collect_sorted(published_df.select("record_id"))
    ]


def test_failure_between_output_writes_preserves_exactly_once_delivery(rig):
    class FailingFolder(Folder):
        def take(self, *_):
            raise OSError("made-up failure")

    def start_failing_query(messages, job, cleaner, output_dir):
        outputs = Outputs(Outputs.below(output_dir).accepted, FailingFolder(output_dir))
        return start_cleaning(messages, job, cleaner, outputs)

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        rig.feed(start_failing_query, make_messages([make_listing_payload(), "{"]))
    assert read_published_ids(rig) == [0]
    rig.feed(start_cleaning_to_dir, make_messages([make_listing_payload()], first_id=2))
    rig.repeat_last_batch(start_cleaning_to_dir)
    assert read_published_ids(rig) == [0, 1, 2]


def test_job_with_new_checkpoint_does_not_collide_with_earlier_batches(
    spark, rig, tmp_path
):
    rig.feed(start_cleaning_to_dir, make_messages([make_listing_payload()]))
    (tmp_path / "other").mkdir()
    other_rig = StreamHarness(spark, rig.cleaner, tmp_path / "other")
    other_rig.output_dir = rig.output_dir
    other_rig.feed(
        start_cleaning_to_dir, make_messages([make_listing_payload()], first_id=1)
    )
    assert read_published_ids(rig) == [0, 1]


def test_graceful_shutdown_finishes_current_batch(rig):
    write_feed_file(rig.folder / "feed", make_messages([make_listing_payload(), None]))
    job = StreamJob(rig.job.name, rig.job.checkpoint_dir, interval="1 second")
    query = start_cleaning_to_dir(rig.stream(), job, rig.cleaner, rig.output_dir)
    has_batch_started = Path(job.checkpoint_dir, job.name, "offsets", "0").exists
    run_until(query, has_batch_started, poll_seconds=0.02)
    assert not query.isActive and query.exception() is None
    assert read_published_ids(rig) == [0, 1]


def test_repeated_replay_processes_only_new_messages(spark, tmp_path):
    messages = make_messages([make_listing_payload()] * 5, first_id=-1)
    for run, size in enumerate([0, 2, 2, 5]):
        data_dir = write_tables(tmp_path / f"data{run}", raw_listings=messages[:size])
        result_df = jobs.clean_listings_restart(spark, data_dir, str(tmp_path / "out"))
        assert collect_sorted(result_df.select("record_id", "copies")) == [
            (n - 1, 1) for n in range(size)
        ]


def test_store_upserts_are_independent_of_batch_order(spark, rig, odd_dir, shuffled):
    store = seed_listing_store(spark, odd_dir, rig.output_dir)
    rig.feed(start_store_updates, *shuffled)
    rig.repeat_last_batch(start_store_updates)
    expected = run_sql(odd_dir, SQL_SPECS["upsert_listing_store_stream"])
    assert_same_result(
        store.read().select("listing_key", *STORE_SUMMARY_COLUMNS), expected
    )


def test_store_keeps_all_columns_and_summary_prunes_unused_ones(
    spark, odd_dir, tmp_path
):
    summary_df = jobs.upsert_listing_store_stream(spark, odd_dir, str(tmp_path))
    assert "panel_type" not in get_physical_plan(summary_df)
    assert_same_result(
        summary_df, run_sql(odd_dir, SQL_SPECS["upsert_listing_store_stream"])
    )
    merged_df = (
        get_listing_store(spark, str(tmp_path)).read().filter("record_id IS NOT NULL")
    )
    assert not merged_df.filter(
        "panel_type IS NOT NULL AND connectivity.hdmi IS NOT NULL"
    ).isEmpty()


def test_late_messages_are_counted_in_their_event_time_windows(
    spark, rig, odd_dir, shuffled
):
    rig.feed(monitoring.start_outcome_windows, *shuffled)
    rig.repeat_last_batch(monitoring.start_outcome_windows)
    windows_df = monitoring.outcome_windows_table(spark, rig.output_dir).read()
    assert_same_result(
        windows_df, run_sql(odd_dir, SQL_SPECS["stream_outcome_windows"])
    )


def test_late_message_merges_two_crawl_sessions(spark, rig):
    activity_table = monitoring.crawl_activity_table(spark, rig.output_dir)

    def get_session_sizes():
        return [
            row[3:]
            for row in collect_sorted(
                monitoring.sessionize_crawl_activity(activity_table.read())
            )
        ]

    rig.feed(
        monitoring.start_crawl_activity,
        make_messages([make_listing_payload()] * 3, [5, 65, 95.001]),
    )
    assert get_session_sizes() == [(1, 1), (1, 1), (1, 1)]
    rig.feed(
        monitoring.start_crawl_activity,
        make_messages([make_listing_payload(Brand=ABSENT)], [35], 3),
    )
    assert get_session_sizes() == [(3, 2), (1, 1)]


def test_recoveries_are_independent_of_batch_order(spark, rig, odd_dir, shuffled):
    rig.feed(recovery.start_reject_recovery, *shuffled, [])
    rig.repeat_last_batch(recovery.start_reject_recovery)
    recoveries_df = recovery.recoveries_table(spark, rig.output_dir).read()
    expected = run_sql(odd_dir, SQL_SPECS["stream_reject_recovery"]).drop_columns(
        "wait_seconds"
    )
    assert_same_result(recoveries_df.select(*expected.schema.names), expected)


def test_recovery_is_strictly_after_reject_and_within_three_days(spark, rig):
    rejects = make_messages(
        [make_listing_payload(Brand=None)] * 3, [-0.001, 0, 72 * MINUTES_PER_HOUR]
    )
    accepted = make_messages(
        [make_listing_payload()] * 2, [72 * MINUTES_PER_HOUR] * 2, first_id=3
    )
    rig.feed(recovery.start_reject_recovery, rejects, accepted)
    recoveries_df = recovery.recoveries_table(spark, rig.output_dir).read()
    pairs = collect_sorted(recoveries_df.select("record_id", "recovery_record_id"))
    assert pairs == [(0, None), (1, 3), (2, None)]


def test_price_state_persists_across_restarts_and_replays(rig):
    scrapes = [
        ("10", "$5"),
        ("20", "$6"),
        ("15", "$1"),
        ("20", "$2"),
        ("30", "$6"),
        ("40", "$4"),
    ]
    messages = make_messages(
        [
            make_listing_payload(FoundTime=found_at, Price=price)
            for found_at, price in scrapes
        ]
    )
    rig.feed(
        price_changes.start_price_changes, messages[:2], messages[2:4], messages[4:]
    )
    rig.repeat_last_batch(price_changes.start_price_changes)
    events_df = rig.output("price_changes", price_changes.CHANGE_SCHEMA).drop(
        "listing_key"
    )
    assert collect_sorted(events_df) == [(1, 0, 5, 6, "up"), (5, 4, 6, 4, "down")]


def test_new_listing_is_announced_once_across_restarts_and_replays(rig, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", stored_listings=[{"listing_key": hash_url("k")}]
    )
    start_query = partial(
        first_seen.start_new_listing_announcements,
        known_path=f"{data_dir}/stored_listings.parquet",
    )
    messages = make_messages(
        [
            make_listing_payload(URL="a", Brand=None),
            *(make_listing_payload(URL=url) for url in "bbaak"),
        ]
    )
    rig.feed(start_query, messages[:2], messages[:1:-1])
    rig.repeat_last_batch(start_query)
    announcements_df = rig.output("new_listings", first_seen.ANNOUNCEMENT_SCHEMA)
    assert collect_sorted(announcements_df.select("record_id", "url")) == [
        (1, "b"),
        (3, "a"),
    ]


def test_deduplication_state_persists_across_restarts_and_replays(rig):
    messages = make_messages(["a", "a", None, "", "a", "b", "", "b", "a "])
    rig.feed(first_seen.start_deduplication, messages[:4], messages[4:6])
    rig.repeat_last_batch(first_seen.start_deduplication)
    rig.feed(first_seen.start_deduplication, messages[6:])
    deduplicated_df = rig.output("passed", first_seen.PASSED_SCHEMA).select(
        "payload", "record_id"
    )
    assert collect_sorted(deduplicated_df) == [("", 3), ("a", 0), ("a ", 8), ("b", 5)]
    assert [state.numRowsTotal for state in rig.query.lastProgress.stateOperators] == [
        4
    ]


def test_deduplication_uses_rocksdb_without_changing_session_config(spark, rig):
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    original_provider = spark.conf.get(conf_key)
    rig.feed(first_seen.start_deduplication, make_messages(["a"]))
    assert (
        "RocksDB"
        in Path(rig.job.checkpoint_dir, rig.job.name, "offsets", "0").read_text()
    )
    assert spark.conf.get(conf_key) == original_provider


def test_deduplication_emits_each_payload_once(spark, odd_dir):
    cleaned_by_id = {
        row["record_id"]: (
            hashlib.md5(row["payload"].encode()).hexdigest(),
            row["outcome"],
        )
        for row in run_sql(odd_dir, SQL_SPECS["cleaned_listings"]).to_pylist()
        if row["payload"] is not None
    }
    deduplicated_rows = collect_sorted(jobs.stream_drop_resent(spark, odd_dir))
    assert [row[0] for row in deduplicated_rows] == sorted(
        {digest for digest, _ in cleaned_by_id.values()}
    )
    assert len(deduplicated_rows) < len(cleaned_by_id)
    assert all(
        cleaned_by_id[record_id] == (digest, outcome)
        for digest, record_id, outcome in deduplicated_rows
    )


def test_backdated_file_is_published_after_restart(rig):
    rig.feed(start_cleaning_to_dir, make_messages([make_listing_payload()] * 2))
    backdated_file = write_feed_file(
        rig.folder / "feed", make_messages([make_listing_payload()] * 3, first_id=2)
    )
    os.utime(backdated_file, (time.time() - 30 * 24 * 3600,) * 2)
    rig.run(start_cleaning_to_dir)
    assert read_published_ids(rig) == [0, 1, 2, 3, 4]


def test_output_folder_can_be_source_for_downstream_job(spark, rig, tmp_path):
    rejects = Outputs.below(rig.output_dir).rejected
    downstream_outputs = Outputs.below(str(tmp_path / "again"))
    job = StreamJob("second", rig.job.checkpoint_dir)
    for first_id in (0, 2):
        rig.feed(
            start_cleaning_to_dir,
            make_messages([make_listing_payload(), "{"], first_id=first_id),
        )
        start_cleaning(
            rejects.stream(spark), job, rig.cleaner, downstream_outputs
        ).awaitTermination()
    assert collect_sorted(downstream_outputs.read(spark).select("record_id")) == [
        (1,),
        (3,),
    ]


def test_backlog_is_processed_in_bounded_batches_with_per_batch_reports(
    rig, monkeypatch, caplog
):
    monkeypatch.setattr(endpoints, "BATCH_BYTES_PER_CORE", 1)
    write_feed_file(
        rig.folder / "feed",
        make_messages([make_listing_payload(), "{", make_listing_payload()]),
    )
    with caplog.at_level(logging.INFO, "specsift"):
        rig.feed(batch_reports.start_reporting, make_messages(["{}"], first_id=3))
    counts_by_level = {record.levelname: record.args[1] for record in caplog.records}
    assert (
        counts_by_level["INFO"]["accepted"],
        counts_by_level["WARNING"]["missing_required"],
    ) == (2, 1)
    rig.repeat_last_batch(batch_reports.start_reporting)
    reports_df = rig.output("batch_reports", batch_reports.REPORT_SCHEMA)
    assert reports_df.count() == 12 and collect_sorted(
        reports_df.filter("messages > 0")
    ) == [
        ("accepted", 2, 0, 2),
        ("malformed_json", 1, 1, 1),
        ("missing_required", 1, 3, 3),
    ]


def test_batch_reports_sum_to_outcome_totals(spark, odd_dir, empty_dir):
    for data_dir, max_batches in ((odd_dir, 2), (empty_dir, 0)):
        totals_df = jobs.stream_batch_reports(spark, data_dir)
        assert_same_result(
            totals_df.drop("batches"), run_sql(data_dir, SQL_SPECS["outcome_totals"])
        )
        assert max(row.batches for row in totals_df.collect()) == max_batches


@pytest.mark.parametrize("name", ["stream_new_listings", "stream_price_changes"])
def test_large_table_is_replayed_in_order(spark, odd_dir, tmp_path, monkeypatch, name):
    table_bytes = Path(odd_dir, "raw_listings.parquet").stat().st_size
    bytes_per_core = table_bytes // (4 * spark.sparkContext.defaultParallelism) + 1
    monkeypatch.setattr(endpoints, "BATCH_BYTES_PER_CORE", bytes_per_core)
    result_df = getattr(jobs, name)(spark, odd_dir, str(tmp_path))
    assert_same_result(result_df, run_sql(odd_dir, SQL_SPECS[name]))
    assert len(list(tmp_path.glob("checkpoints/*/commits/[0-9]*"))) == 4
    assert not list(tmp_path.glob("feeds/**/part-*"))


def test_both_topics_resume_from_checkpoint(spark, tmp_path):
    drive_payload = make_listing_payload(Capacity="2 TB", Interface="sata")
    for run, (display_count, drive_count) in enumerate([(1, 1), (1, 2), (2, 2)]):
        tables = {
            "raw_listings": make_messages([make_listing_payload()] * display_count),
            "raw_drives": make_messages([drive_payload, "{"][:drive_count]),
        }
        data_dir = write_tables(tmp_path / f"data{run}", **tables)
        result_df = jobs.clean_mixed_topics_stream(
            spark, data_dir, str(tmp_path / "out")
        )
    assert collect_sorted(result_df.select("topic", "record_id", "outcome")) == [
        ("display", 0, "accepted"),
        ("display", 1, "accepted"),
        ("drive", 0, "accepted"),
        ("drive", 1, "malformed_json"),
    ]


def test_listing_messages_are_ordered_by_timestamp_across_kafka_partitions(
    rig, monkeypatch
):
    def fake_kafka_stream():
        """Alternate messages between two partitions, with much higher offsets in partition 0."""
        partition = (col("record_id") % 2).cast("int")
        kafka_df = StreamHarness.stream(rig).select(
            partition.alias("partition"),
            (col("record_id") + 1_000 * (1 - partition)).alias("offset"),
            timestamp_millis("record_id").alias("timestamp"),
            lit(None).cast("binary").alias("key"),
            col("payload").cast("binary").alias("value"),
        )
        return endpoints.from_kafka(kafka_df)

    monkeypatch.setattr(rig, "stream", fake_kafka_stream)
    messages = make_messages(
        [make_listing_payload(FoundTime=str(n), Price=f"${n + 5}") for n in range(4)]
    )
    rig.feed(price_changes.start_price_changes, messages)
    events_df = rig.output("price_changes", price_changes.CHANGE_SCHEMA)
    assert collect_sorted(events_df.select("old_amount", "new_amount")) == [
        (5, 6),
        (6, 7),
        (7, 8),
    ]
    rig.job = StreamJob("announcer", rig.job.checkpoint_dir)
    rig.run(first_seen.start_new_listing_announcements)
    assert (
        rig.output("new_listings", first_seen.ANNOUNCEMENT_SCHEMA).first().price == "$5"
    )


def test_single_message_reads_and_writes_small_fraction_of_history(
    spark, rig, monkeypatch
):
    payloads = [
        make_listing_payload(URL=f"page {n % 9}", Brand=None if n % 2 else "acer")
        for n in range(400)
    ]
    history = make_messages(payloads, [n * MINUTES_PER_HOUR for n in range(400)])
    rig.feed(recovery.start_reject_recovery, history)
    table = recovery.recoveries_table(spark, rig.output_dir)
    initial_files = set(table.read().inputFiles())
    scanned_counts = []
    original_stored_near = KeyedTable.stored_near

    def spy_stored_near(log_table, rows):
        scanned_counts.append(original_stored_near(log_table, rows).count())
        return original_stored_near(log_table, rows)

    monkeypatch.setattr(KeyedTable, "stored_near", spy_stored_near)
    new_messages = make_messages(
        [make_listing_payload(URL="page 3")], [400 * MINUTES_PER_HOUR], first_id=400
    )
    rig.feed(recovery.start_reject_recovery, new_messages)
    added_df = spark.read.parquet(*set(table.read().inputFiles()) - initial_files)
    assert collect_sorted(added_df.select("record_id", "recovery_record_id")) == [
        (399, 400)
    ]
    assert 0 < sum(scanned_counts) < len(history) / 6
