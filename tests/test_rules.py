"""Tests for rule sets and their label, capture and expansion rules."""

import random
import re
import time

import pytest
from pyspark.sql.functions import col

from specsift import RuleSet, at_least, read_rules, starter_display_rules
from specsift.functions.fields import hashed_key, is_present, raw
from specsift.functions.patterns import group_count
from specsift.functions.resolution import resolve
from specsift.operators.decode import decode
from specsift.operators.expand import expand
from specsift.rules.rule_set import ExpandRule
from specsift.sources import tables
from tests.comparison import evaluate_column_function, collect_sorted
from tests.made_up import make_messages_df, make_listing_payload


@pytest.mark.parametrize(
    ("field", "expected"),
    [
        pytest.param(
            {"labels": {"ab": "a long match", "abc": "a"}},
            {"a long match": "abc", "-": None, None: None},
            id="the longest label wins, not the longest match",
        ),
        pytest.param(
            {"labels": {"zz": "x", "aa": ["y", "x"]}},
            {"x": "zz", "y": "aa"},
            id="the earlier of equally long labels wins",
        ),
        pytest.param(
            {"labels": {"K": "k", "É": "é"}},
            {"K": "K", "\u212a": None, "é": "É", "É": None},
            id="only ASCII case is ignored",
        ),
        pytest.param(
            {"labels": {"word": r"\bva\b", "in": r"\Bn\B"}},
            {
                "éva": "word",
                "va\u0301": "word",
                "mva": None,
                "va_": None,
                "ana": "in",
                "éné": None,
            },
            id="word boundaries know only ASCII",
        ),
        pytest.param(
            {
                "labels": {
                    "slash": r"a\\b",
                    "dash": r"\b-?x",
                    "opt": r"ya?\b",
                    "any": r"\b(?:q|\+)",
                }
            },
            {
                "a\\b": "slash",
                "a-x": "dash",
                "ax": None,
                "y": "opt",
                "a+": "any",
                " +": None,
            },
            id="boundaries next to escapes, options and alternatives",
        ),
        pytest.param(
            {"captures": [r"(\d+)-\d+", r"\d+-(\d+)"]},
            {"1-2": "2"},
            id="the later capture wins",
        ),
        pytest.param(
            {"captures": [r"(\d+)", r"7()"], "labels": {"some": r"\d"}},
            {"8": "8", "7": "some"},
            id="an empty capture hides earlier ones but not labels",
        ),
        pytest.param(
            {"captures": [r"(\d+)", r"\d+"]},
            {"27": "27", "27\n": None, " 27": None},
            id="a capture needs a group and the whole text",
        ),
        pytest.param(
            {"captures": r"([^x]*)x([^x]*)", "joiner": "/"},
            {"\t1.50X2\r\n": "1.50/2", "x": "/", "\xa01x2": "\xa01/2", "1": None},
            id="groups are joined and trimmed",
        ),
    ],
)
def test_field_resolution(spark, field, expected):
    rules = RuleSet.from_dict({"fields": {"Field": field}}).for_field("Field")
    assert (
        evaluate_column_function(spark, lambda text: resolve(text, rules), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("pattern", "groups"),
    [
        (r"a", 0),
        (r"(a)(?:b)()", 2),
        (r"\((a)[(]", 1),
        (r"\\(a)", 1),
        (r"(?<n>a)(?<!b)[\](]", 1),
    ],
)
def test_group_count(pattern, groups):
    assert group_count(pattern) == groups


def test_expansion_assigns_last_matching_token_to_each_target(spark):
    packed_config = {
        "List": {"separators": "^]\\", "targets": {"A": "a", "B": ["b", "c"], "Z": "z"}}
    }
    rules = RuleSet.from_dict({"packed": packed_config})
    messages_df = make_messages_df(
        spark, [make_listing_payload(List="a1^^ C and A \\x]", A="own", B=None, Z=None)]
    )
    expanded_df = expand(
        decode(messages_df, rules.expansion_fields), rules.packed_fields.values()
    )
    assert collect_sorted(
        expanded_df.select(raw("A"), raw("B"), col("null_names"), is_present("List"))
    ) == [(" C and A ", " C and A ", ["Z"], False)]


def test_read_rules_filters_by_profile_and_preserves_declaration_order(
    spark, empty_dir
):
    rules = read_rules(spark, empty_dir, "drive")
    assert set(rules.ruled_fields) == {
        "Brand",
        "Capacity",
        "Interface",
        "FormFactor",
        "Cache",
    }
    assert rules.groups["Fitting"] == ("Interface", "FormFactor")
    assert rules.packed_fields["Features"].targets == {"Cache": ("cache", "buffer")}


def test_profile_exceeding_max_rules_raises(spark, empty_dir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_RULES", 10)
    with pytest.raises(ValueError, match="more than 10 rules"):
        read_rules(spark, empty_dir)


def test_inconsistent_rule_definitions_raise():
    with pytest.raises(ValueError, match="different separators"):
        RuleSet(
            expansions=[
                ExpandRule(1, "L", ",", "a", "A"),
                ExpandRule(2, "L", ";", "b", "B"),
            ]
        )
    with pytest.raises(ValueError, match="3 of 2"):
        at_least(3, "A", "B")


def test_starter_rules_match_across_line_breaks(spark):
    rules = starter_display_rules().for_field("ScreenSize")
    texts = ['27"', '27"\r', '27"\r\n', 'Size:\r\n27"']
    assert set(
        evaluate_column_function(
            spark, lambda text: resolve(text, rules), texts
        ).values()
    ) == {"27"}


def test_long_digit_sequence_resolves_in_linear_time(spark):
    rules = starter_display_rules().for_field("PixelDensity")
    digits = "7" * 200_000
    start_time = time.monotonic()
    resolved = evaluate_column_function(
        spark, lambda text: resolve(text, rules), [digits, f"{digits}, 109 ppi"]
    )
    assert (
        list(resolved.values()) == [None, "109"] and time.monotonic() - start_time < 30
    )


@pytest.mark.parametrize(
    "pattern",
    [
        r".*?(\d+(?:\.\d+)?) ?m.*",
        r"[^m]*?(\d+)1m",
        r".*?(\d+)?m",
        r".*?(\d+)m\1",
        r".*(\d+)m",
    ],
)
def test_numeric_capture_after_wildcard_prefix_matches_python_regex(spark, pattern):
    rng = random.Random(2)
    texts = {"".join(rng.choices("1122. m", k=rng.randrange(8))) for _ in range(2_000)}
    rules = RuleSet.from_dict({"fields": {"F": {"captures": pattern}}}).for_field("F")
    expected = {
        text: (match := re.fullmatch(pattern, text)) and match[1] for text in texts
    }
    assert (
        evaluate_column_function(spark, lambda text: resolve(text, rules), texts)
        == expected
    )


def test_hashed_key_is_stable_for_known_url(spark):
    url = "https://www.newegg.ca/Product/Product.aspx?Item=N82E16824014378"
    keys_df = decode(
        make_messages_df(spark, [make_listing_payload(URL=url)]), ["URL"]
    ).select(hashed_key("URL"))
    assert collect_sorted(keys_df) == [("916972655fc2d994c5837b8479f13f08",)]
