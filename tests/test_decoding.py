"""Tests comparing payload decoding with Python's JSON parser. All malformed input is synthetic."""

import json
import random

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from specsift.functions.fields import is_present, raw
from specsift.operators.decode import decode, explode_members, restore_renamed_fields
from tests.comparison import sort_rows, collect_sorted
from tests.made_up import MALFORMED_PAYLOADS, make_messages_df

NAMES = ["URL", "url", "Url", "a.b", "`", "Größe", "", "_corrupt_record"]


def reference_parse(payload):
    """Parse a JSON object into a dict with non-null scalars as strings, or return None if invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    decoder = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=reject_constant
    )
    try:
        parsed, _ = decoder.raw_decode((payload or "").lstrip(" \t\r\n"))
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return {
        name: json.dumps(v) if isinstance(v, bool) else v for name, v in parsed.items()
    }


def assert_decoding_matches_reference(spark, payloads):
    kind_by_type = {str: "text", type(None): "json_null", dict: "object", list: "array"}
    expected_records = list(enumerate(map(reference_parse, payloads)))
    messages_df = make_messages_df(spark, payloads)

    def string_or_none(value):
        return value if isinstance(value, str) else None

    members_df = explode_members(messages_df).select(
        "record_id", "name", "kind", "text"
    )
    assert collect_sorted(members_df) == sort_rows(
        (record_id, name, kind_by_type[type(value)], string_or_none(value))
        for record_id, record in expected_records
        for name, value in (record or {}).items()
    )
    columns = ["record_id", "readable", "null_names", "nested_names", *map(raw, NAMES)]
    decoded_rows = collect_sorted(decode(messages_df, NAMES).select(*columns))
    for (record_id, record), row in zip(expected_records, decoded_rows, strict=True):
        _, readable, null_names, nested_names, *raw_values = row
        fields = record or {}
        assert readable == (record is not None), payloads[record_id]
        assert sorted(null_names) == sorted(
            name for name in fields if fields[name] is None
        )
        assert sorted(nested_names) == sorted(
            n for n in fields if isinstance(fields[n], dict | list)
        )
        assert raw_values == [
            string_or_none(fields.get(name)) for name in NAMES
        ], payloads[record_id]


def test_malformed_payloads_have_no_fields(spark):
    decoded_df = decode(make_messages_df(spark, MALFORMED_PAYLOADS), ["URL"])
    assert set(collect_sorted(decoded_df.select("readable", is_present("URL")))) == {
        (False, False)
    }


def test_unquoted_scalars_are_preserved_verbatim(spark):
    literals = [
        "1.50",
        "1e3",
        "-0",
        "1E+400",
        "123456789012345678901234567890.0",
        "true",
    ]
    decoded_df = decode(
        make_messages_df(spark, [f'{{"URL": {text}}}' for text in literals]), ["URL"]
    )
    assert [
        text for _, text in collect_sorted(decoded_df.select("record_id", raw("URL")))
    ] == literals


def test_dirty_payloads_match_reference(spark, odd_tables):
    assert_decoding_matches_reference(
        spark, [row["payload"] for row in odd_tables["raw_listings"]]
    )


def test_large_and_deeply_nested_payloads_match_reference(spark):
    payloads = [
        json.dumps({"URL": '\\"' * 200_000, "n": 1}),
        json.dumps({f"name {n}": n for n in range(20_000)})[:-1] + ', "name 7": null}',
        '{"URL": ' + "9" * 5_000 + "}",
        '{"URL": ' + "[" * 900 + "]" * 900 + "}",
        '{"URL": ' + "[" * 5_000,
    ]
    assert_decoding_matches_reference(spark, payloads)


def test_spark_parser_limits_nesting_depth_and_field_name_length(spark):
    def make_nested_payload(depth):
        return '{"a": ' + "[" * depth + "]" * depth + "}"

    def make_long_name_payload(length):
        return json.dumps({"n" * length: "text"})

    payloads = [
        make_nested_payload(999),
        make_nested_payload(1_000),
        make_long_name_payload(50_000),
        make_long_name_payload(50_001),
    ]
    readable = collect_sorted(
        decode(make_messages_df(spark, payloads), ["URL"]).select(
            "record_id", "readable"
        )
    )
    assert readable == [(0, True), (1, False), (2, True), (3, False)]


def test_fuzzed_payloads_match_reference(spark):
    rng = random.Random(3)
    valid_payloads = [
        '{"URL":"a\\"b","x":"\\u00e9","url":"","URL":"c"}',
        '{"URL": null, "x": [1, {"y": "z"}], "url": -1.50e2, "a.b": true}',
    ]
    payloads = []
    for _ in range(6_000):
        text = rng.choice(valid_payloads)
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.randrange(len(text))
            replacement = rng.choice(["", *"{}[]:,'\"\\ \n0-.e/#"])
            text = text[:position] + replacement + text[position + rng.randrange(3) :]
        payloads.append(text)
    assert_decoding_matches_reference(spark, payloads)


_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(),
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(st.text(), inner, max_size=3),
    max_leaves=4,
)
_PAYLOADS = st.builds(
    json.dumps,
    st.dictionaries(st.sampled_from(NAMES) | st.text(), _VALUES, max_size=5),
    ensure_ascii=st.booleans(),
    separators=st.sampled_from([(",", ":"), (", ", ": "), ("\r\n,", "\t:\n")]),
)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(st.lists(_PAYLOADS, min_size=20, max_size=30))
def test_arbitrary_objects_match_reference(spark, payloads):
    assert_decoding_matches_reference(spark, payloads)


def test_falls_back_to_legacy_name_only_when_field_is_absent(spark):
    payloads = [
        '{"Url": "b", "url": "a"}',
        '{"Url": "b"}',
        '{"URL": null, "url": "a"}',
        "{}",
    ]
    decoded_df = decode(make_messages_df(spark, payloads), ["URL", "url", "Url"])
    restored_df = restore_renamed_fields(decoded_df, {"URL": ["url", "Url"]})
    assert collect_sorted(
        restored_df.select("record_id", "repaired", *map(raw, ["URL", "url", "Url"]))
    ) == [
        (0, True, "a", None, "b"),
        (1, True, "b", None, None),
        (2, False, None, "a", None),
        (3, False, None, None, None),
    ]
