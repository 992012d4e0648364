"""Tests for the CLI, run in-process with the test Spark session."""

import pytest

from specsift import Outputs, jobs, read_saved
from specsift.cli import main
from specsift.rules.rule_set import STARTER_DISPLAY_FILE
from specsift.streaming.monitoring import outcome_windows_table
from tests.comparison import collect_sorted
from tests.made_up import (
    make_messages,
    write_feed_file,
    make_listing_payload,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")

MESSAGES = make_messages(
    [make_listing_payload(), make_listing_payload(ScreenSize="27 Zoll")]
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("data"), raw_listings=MESSAGES)


def specsift(*words, **options):
    main([*words, *(f"--{name}={value}" for name, value in options.items())])


def read_outcomes(spark, output_dir):
    published_df = Outputs.below(str(output_dir)).read(spark)
    return [
        outcome
        for _, outcome in collect_sorted(published_df.select("record_id", "outcome"))
    ]


def test_list_describes_every_job(capsys):
    specsift("list")
    assert capsys.readouterr().out.splitlines()[::2] == jobs.__all__


def test_run_saves_report_output(spark, data_dir, tmp_path):
    specsift("run", "require_fields", data=data_dir, output=tmp_path)
    assert read_saved(spark, str(tmp_path), "require_fields").count() == 2


def test_clean_loads_rules_from_file_or_profile(spark, data_dir, tmp_path):
    def run_clean(subdir, **rule_options):
        paths = {name: tmp_path / subdir / name for name in ("accepted", "rejected")}
        specsift(
            "clean", source=f"{data_dir}/raw_listings.parquet", **rule_options, **paths
        )
        return read_outcomes(spark, tmp_path / subdir)

    for _ in range(2):
        assert run_clean("a", rules=STARTER_DISPLAY_FILE) == [
            "accepted",
            "too_few_fields",
        ]
    assert run_clean("a", rules=data_dir, profile="display_next") == [
        "accepted",
        "accepted",
    ]
    with pytest.raises(SystemExit, match="no label or capture rules"):
        run_clean("c", rules=data_dir, profile="mistyped")


def test_stream_resumes_from_checkpoint_by_job_name(spark, data_dir, tmp_path):
    paths = {
        name: tmp_path / name
        for name in ("source", "accepted", "rejected", "checkpoints")
    }
    for message in MESSAGES:
        write_feed_file(paths["source"], [message])
        rate_limit_arg = "--source-option=maxFilesPerTrigger=1"
        specsift(
            "stream", "--once", rate_limit_arg, job="displays", rules=data_dir, **paths
        )
    assert read_outcomes(spark, tmp_path) == ["accepted", "too_few_fields"]


def test_follow_runs_until_stop_file_exists(spark, data_dir, tmp_path):
    paths = {name: tmp_path / name for name in ("source", "output", "checkpoints")}
    write_feed_file(paths["source"], MESSAGES)
    stop_file_arg = f"--stop-file={tmp_path}/checkpoints/rates/commits/0"
    specsift(
        "follow", "outcome-windows", stop_file_arg, job="rates", rules=data_dir, **paths
    )
    windows_df = outcome_windows_table(spark, str(paths["output"])).read()
    assert collect_sorted(windows_df.select("messages", "rejected")) == [(2, 1)] * 6


def test_archives_and_backfills_are_partitioned_by_day(spark, data_dir, tmp_path):
    specsift(
        "archive",
        source=f"{data_dir}/raw_listings.parquet",
        archive=tmp_path / "archive",
    )
    specsift(
        "clean-files", archive=tmp_path / "archive", rules=data_dir, output=tmp_path
    )
    specsift(
        "backfill", "--days", "2025-03-06", "2025-03-07", data=data_dir, output=tmp_path
    )
    tables = sorted(path.parent.name for path in tmp_path.glob("*/day=2025-03-06"))
    assert tables == ["accepted", "cleaned_by_day", "rejected"]
