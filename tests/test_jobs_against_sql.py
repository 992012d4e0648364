"""Tests that each job with a SQL spec returns the same result as its reference query."""

import pytest

from specsift import jobs
from specsift.sql_specs import load_sql_specs
from tests.comparison import assert_same_result, run_sql
from tests.made_up import make_rule_profiles, write_tables

SQL_SPECS = load_sql_specs()
JOBS_WITH_SQL_SPECS = [name for name in jobs.__all__ if name in SQL_SPECS]


@pytest.mark.parametrize("name", JOBS_WITH_SQL_SPECS)
def test_job_matches_sql_on_dirty_skewed_data(spark, odd_dir, tiny_slices, name):
    expected = run_sql(odd_dir, SQL_SPECS[name])
    assert expected.num_rows > 0
    assert_same_result(getattr(jobs, name)(spark, odd_dir), expected)


@pytest.mark.parametrize(
    "name", ["clean_listings", "clean_drive_listings", "rule_change_impact"]
)
def test_cleaning_matches_sql_on_sample_feed(spark, sample_dir, name):
    assert_same_result(
        getattr(jobs, name)(spark, sample_dir), run_sql(sample_dir, SQL_SPECS[name])
    )


def make_edge_case_profiles() -> dict:
    """Build rules covering unusual field names, a passthrough field, a packed core spec and custom groups."""
    display = make_rule_profiles()["display"]
    display["fields"] |= {
        "Spec.Note": {"labels": {"json": "json"}},
        "Größe": {"captures": r"(\d+)"},
        "hdmi": {"captures": "no group"},
        "Price": {"captures": r"\$(\d+)"},
        "ResponseTime": {"labels": {"9": "usb"}},
    }
    display["packed"] = {
        "Connectors": {
            "separators": ",",
            "targets": {"ResponseTime": "usb", "Other": "dvi"},
        }
    }
    display["groups"] = {
        "Offer": ["Price", "Brand"],
        "A.B": ["ScreenSize"],
        "Void": ["Nothing"],
    }
    return {"display": display}


@pytest.mark.parametrize(
    "profiles", [{}, make_edge_case_profiles()], ids=["no rules", "unusual rules"]
)
@pytest.mark.parametrize(
    "name", ["clean_listings", "expand_lines", "field_coverage", "rule_usage"]
)
def test_job_matches_sql_with_empty_or_edge_case_rules(
    spark, odd_tables, tmp_path, profiles, name
):
    data_dir = write_tables(tmp_path, profiles, **odd_tables)
    assert_same_result(
        getattr(jobs, name)(spark, data_dir), run_sql(data_dir, SQL_SPECS[name])
    )
