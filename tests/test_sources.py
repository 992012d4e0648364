"""Tests for folder and Kafka endpoints, archives, keyed tables and scratch storage."""

import time
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, udf

from specsift import Folder, Topic, endpoint
from specsift.sources.archive import read_archive, write_archive
from specsift.sources.endpoints import publish_by_route, from_kafka, to_kafka
from specsift.sources.keyed_table import KeyedTable
from specsift.sources.saved_tables import read_saved, save_table
from specsift.sources.storage import (
    ScratchTable,
    exists,
    materialize,
    resolve_output_folder,
    get_shared_folder,
)
from specsift.sources.tables import read_table, repartition_to_cores
from tests.comparison import collect_sorted

SCHEMA = "key string, version int"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_failing_column(df):
    return df.withColumn("version", raise_error("made-up failure").cast("int"))


def list_shuffle_files(spark):
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    return {
        path
        for root in block_manager.localDirsString()
        for path in Path(root).rglob("shuffle_*.data")
    }


def list_data_files(folder):
    return {path.name for path in folder.rglob("part-*")}


def test_endpoint_parses_folder_and_kafka_uris():
    assert endpoint("s3a://bucket/feed") == Folder("s3a://bucket/feed")
    topic = endpoint("kafka://a:9092,b:9092/displays?maxOffsetsPerTrigger=500")
    assert topic == Topic("a:9092,b:9092", "displays", {"maxOffsetsPerTrigger": "500"})
    assert topic.read_options["startingOffsets"] == "earliest"
    assert topic.write_options["topic"] == "displays"
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        endpoint("kafka://a:9092")


def test_from_kafka_converts_records_to_messages(spark):
    sent_at = datetime(2025, 3, 9, 2, 30, 0, 7, timezone.utc)
    kafka_df = spark.createDataFrame(
        [(b"k", "é".encode(), 1, 0, sent_at), (None, None, 0, 1, sent_at)],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    naive_ts = sent_at.replace(tzinfo=None)
    assert collect_sorted(from_kafka(kafka_df)) == [
        (1, naive_ts, "k", "é"),
        (65_536, naive_ts, None, None),
    ]


def test_to_kafka_converts_envelopes_to_records(spark):
    df = spark.createDataFrame(
        [(7, "k", None, "null_value")],
        "record_id bigint, listing_key string, payload string, reject_reason string",
    )
    headers = [
        {"key": "record_id", "value": b"7"},
        {"key": "reject_reason", "value": b"null_value"},
    ]
    assert collect_sorted(to_kafka(df)) == [("k", None, headers)]


def test_folder_batch_writes_are_idempotent(spark, tmp_path):
    folder = Folder(str(tmp_path / "out"))
    assert folder.read_written(spark, "id bigint").isEmpty()
    folder.write(spark.range(0, 1), "a")
    folder.write(spark.range(0, 5), "a")
    # Simulate staging files left by a writer that crashed before committing its batch.
    spark.range(1, 2).write.parquet(str(tmp_path / "out" / "_staging-1"))
    assert collect_sorted(folder.read_written(spark, "id bigint")) == [(0,)]
    folder.write(spark.range(7, 9), "b")
    folder.write(spark.range(1, 3), "b", replace=True)
    assert collect_sorted(spark.read.parquet(folder.path)) == [
        (0, "a"),
        (1, "b"),
        (2, "b"),
    ]


def test_publish_by_route_evaluates_rows_once_for_mixed_endpoints(spark, tmp_path):
    received = []
    stub_sink = SimpleNamespace(
        write=lambda batch_df, *_: received.extend(collect_sorted(batch_df))
    )
    folders = [Folder(str(tmp_path / name)) for name in ("even", "unused")]
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: udf_calls.add(1) or value, "bigint")
    df = spark.range(4).select(counting_udf("id").alias("id"))
    publish_by_route(df, (col("id") % 2 * 2).cast("int"), [*folders, stub_sink], "b")
    written = [
        collect_sorted(spark.read.parquet(folder.path).select("id"))
        for folder in folders
    ]
    assert (written, received, udf_calls.value) == ([[(0,), (2,)], []], [(1,), (3,)], 4)


def test_save_table_overwrites_only_on_success_and_backs_up_old_files(spark, tmp_path):
    save_table(spark.range(5), str(tmp_path), "numbers")
    old_files = list_data_files(tmp_path)
    with pytest.raises(PySparkException, match="made-up failure"):
        save_table(with_failing_column(spark.range(1)), str(tmp_path), "numbers")
    assert (
        list_data_files(tmp_path / "numbers") == list_data_files(tmp_path) == old_files
    )
    save_table(spark.range(1), str(tmp_path), "numbers")
    assert pq.read_table(tmp_path / "numbers").to_pylist() == [{"id": 0}]
    assert list_data_files(tmp_path / "_previous") == old_files


def test_save_table_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        save_table(spark.range(1), str(tmp_path), "numbers")
    assert [path.name for path in tmp_path.rglob("*")] == ["numbers", "notes.txt"]


def test_partition_overwrite_keeps_latest_write_per_partition(spark, tmp_path):
    for version, keys in enumerate(["az", "abc", "bc", "cd"]):
        df = spark.createDataFrame([(key, version) for key in keys], SCHEMA)
        save_table(df, str(tmp_path), "table", "key", keep_other_partitions=version > 1)
    saved_df = read_saved(spark, str(tmp_path), "table").select("key", "version")
    assert collect_sorted(saved_df) == [("a", 1), ("b", 2), ("c", 3), ("d", 3)]


def test_archive_round_trips_messages_and_flags_malformed_lines(
    spark, odd_dir, tmp_path
):
    messages_df = read_table(spark, odd_dir, "raw_listings")
    archive_dir = tmp_path / "archive"
    write_archive(messages_df, str(archive_dir))
    # Add a corrupt file to the archive.
    malformed_lines = [
        '{"record_id": "x", "sent_at": "2025-01-01T00:00"}',
        '{"record_id": 1}',
        "[]",
        "{",
    ]
    (archive_dir / "damaged.json").write_text("\n".join([*malformed_lines, " "]))

    lines_df = read_archive(spark, str(archive_dir))
    bad_lines_df = lines_df.filter("bad_line IS NOT NULL").select("bad_line.*")
    assert collect_sorted(
        lines_df.filter("bad_line IS NULL").drop("bad_line")
    ) == collect_sorted(messages_df)
    assert collect_sorted(bad_lines_df) == [
        ("damaged.json", line) for line in sorted(malformed_lines)
    ]


def test_keyed_table_keeps_highest_version_and_compacts_runs(spark, tmp_path):
    def merge(table, *rows):
        table.merge(
            spark.createDataFrame(
                pa.table(list(zip(*rows)), ["key", "version"]), SCHEMA
            )
        )

    previous_writer, table = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], "version") for _ in "12"
    )
    assert table.read().isEmpty()
    merge(previous_writer, ("a", 2), ("a", 1))
    for version in [99, *range(11)]:
        merge(table, ("a", version), ("b", -version))
    assert collect_sorted(table.read()) == [("a", 99), ("b", 0)]
    assert collect_sorted(
        table.read(matching=spark.createDataFrame([("b", 7)], SCHEMA))
    ) == [("b", 0)]
    assert max(len(list(bucket.iterdir())) for bucket in tmp_path.glob("bucket=*")) < 6
    # Of the compacted runs, only the one written by another KeyedTable instance is backed up.
    assert len(list(tmp_path.glob("_previous/*/bucket=*/run-*"))) == 1


def test_keyed_table_column_pruning_selects_same_rows(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), f"{SCHEMA}, text string, note int", ["key"], "version"
    )
    first_batch = [
        ("a", 2, None, 1),
        (None, 1, "old", 2),
        ("", None, "unranked", 3),
        ("b", 1, "x", 4),
    ]
    second_batch = [
        ("a", 1, "late", 5),
        (None, 2, "", 6),
        ("b", 1, "x", 4),
        ("b", 1, "x", 4),
    ]
    columns = ["text", "version"]
    assert table.read(columns=columns).isEmpty()
    for rows in (first_batch, second_batch):
        table.merge(spark.createDataFrame(rows, table.schema))

    expected = [(None, "", 2), ("", None, None), ("a", None, 2), ("b", "x", 1)]
    assert collect_sorted(table.read().select("key", *columns)) == expected
    assert collect_sorted(table.read(columns=columns)) == expected
    assert collect_sorted(table.read(spark.sql("SELECT 'a' AS key"), columns)) == [
        ("a", None, 2)
    ]


def test_small_merges_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], "version")
    table.merge(
        spark.range(20_000).selectExpr("sha1(string(id)) AS key", "1 AS version")
    )
    initial_files = set(table.read().inputFiles())
    update_df = spark.sql("SELECT 'a' AS key, 1 AS version")
    assert len(table.read(matching=update_df).inputFiles()) == 1 < len(initial_files)
    for _ in range(7):
        table.merge(update_df)
    assert (
        initial_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) < 8
    )


def test_failed_write_leaves_keyed_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], "version")
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    table.merge(df)
    with pytest.raises(PySparkException, match="made-up failure"):
        table.rebuild(with_failing_column(df))
    assert collect_sorted(table.read()) == [("a", 1)]
    assert collect_sorted(table.rebuild(spark.createDataFrame([("b", 1)], SCHEMA))) == [
        ("a", 1),
        ("b", 1),
    ]


def test_scratch_table_computes_totals_and_releases_only_its_own_files(spark):
    active_table = ScratchTable(spark.range(2))
    released_table = ScratchTable(spark.range(4), total=F.sum("id"))
    released_table.release()
    assert released_table.totals == {"total": 6} and not exists(
        spark, released_table.path
    )
    assert active_table.rows.count() == 2


def test_scratch_table_cleans_up_shuffle_files_and_restores_config(spark):
    session = spark.newSession()
    initial_files = list_shuffle_files(spark)
    counts = ScratchTable(
        session.range(100).selectExpr("id % 2 AS key").groupBy("key").count()
    )
    # Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert list_shuffle_files(spark) <= initial_files
    assert collect_sorted(counts.rows) == [(0, 50), (1, 50)]
    assert session.conf.get(SHUFFLE_CLEANUP_CONF, None) is None


def test_scratch_table_preserves_explicit_shuffle_cleanup_config(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_CONF, "false")
    ScratchTable(session.range(4).repartition(2))
    assert session.conf.get(SHUFFLE_CLEANUP_CONF) == "false"


def test_shuffle_cleanup_is_safe_during_shuffle_write(spark):
    # The empty side short-circuits the join while the slow side's tasks are still running.
    slow_df = spark.range(2, numPartitions=2).filter(
        "reflect('java.lang.Thread', 'sleep', 1500L) > ''"
    )
    empty_df = spark.range(9, numPartitions=1).filter("hash(id) = 1")
    assert ScratchTable(slow_df.hint("merge").join(empty_df, "id")).rows.count() == 0
    time.sleep(2)
    assert spark.range(9).repartition(2).count() == 9


def test_scratch_output_uses_configured_shared_folder(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_output_folder(spark, None).startswith(checkpoint_dir)
    assert resolve_output_folder(spark, None) != resolve_output_folder(spark, None)


def test_checkpoint_dir_tracks_config_changes(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", tmp_path.as_uri())
    assert materialize(session.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*"))
    get_shared_folder(spark)
    assert str(tmp_path) not in spark.sparkContext.getCheckpointDir()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_repartition_to_cores_only_affects_underpartitioned_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=3 * cores)
    assert repartition_to_cores(partitioned_df) is partitioned_df
    assert (
        repartition_to_cores(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == cores
    )
