"""Tests for payload expansion and nesting, comparing the results as parsed JSON."""

import json
from decimal import Decimal

from specsift import jobs, starter_display_rules
from specsift.operators.expand import expand_payload
from specsift.operators.nest import nest_payload
from specsift.operators.outline import with_member_texts
from specsift.sources.tables import STORED_GROUPS
from specsift.sql_specs import load_sql_specs
from tests.comparison import assert_same_result, collect_sorted, run_sql
from tests.made_up import make_messages_df
from tests.test_decoding import reference_parse


def collect_payloads(messages_df):
    payloads = (
        payload
        for _, payload in collect_sorted(messages_df.select("record_id", "payload"))
    )
    return [
        payload and json.loads(payload, parse_float=Decimal) for payload in payloads
    ]


def test_expansion_populates_targets_and_preserves_unknown_fields(spark):
    payloads = [
        '{"Connectors": "1 x dvi\\n2 x hdmi, usb", "HDMI": null, "Colour": "red", "Stock": 1.50}',
        '{"Ergonomics": "height: 130mm\\nno tilt", "Connectors": null, "a": "x", "a": null}',
        '{"Connectors": ""}',
        '{"Connectors": "vga", "Images": []}',
        "{",
    ]
    packed_fields = starter_display_rules().packed_fields.values()
    assert collect_payloads(
        expand_payload(make_messages_df(spark, payloads), packed_fields)
    ) == [
        {"DVI": "1 x dvi", "HDMI": "2 x hdmi", "Colour": "red", "Stock": "1.50"},
        {
            "HeightAdjustment": "height: 130mm",
            "TiltAdjustment": "no tilt",
            "Connectors": None,
            "a": None,
        },
        {},
        None,
        None,
    ]
    assert collect_payloads(
        expand_payload(make_messages_df(spark, payloads[2:3]), [])
    ) == [{"Connectors": ""}]


def test_expanded_payload_members_match_sql_spec(spark, odd_dir):
    expected = run_sql(odd_dir, load_sql_specs()["expand_payloads_members"])
    assert_same_result(jobs.expand_payloads(spark, odd_dir).drop("payload"), expected)


def test_nesting_stringifies_grouped_fields_and_preserves_ungrouped_fields(spark):
    ungrouped_json = (
        '"n": 0.12345678901234567890123, "s": "#12", "#": "#", "t": "[1]", "q": "a\\"#\\\\", '
        '"o": {"x": [1e400, true, null, "é#"], "": {}}, "z": null'
    )
    grouped_json = '"B": 1.50, "A": null, "C": [], "D": "x", "Empty": 1'
    payloads = [f"{{{grouped_json}, {ungrouped_json}}}", "{}", "[]"]
    nested = collect_payloads(
        nest_payload(make_messages_df(spark, payloads), {"G": "ABCDE", "Empty": "F"})
    )
    expected_group = {"A": "null", "B": "1.50", "C": "", "D": "x"}
    ungrouped = json.loads("{" + ungrouped_json + "}", parse_float=Decimal)
    assert nested == [
        {**ungrouped, "G": expected_group, "Empty": {}},
        {"G": {}, "Empty": {}},
        None,
    ]
    assert list(nested[0]["G"]) == list(expected_group)
    assert collect_payloads(
        nest_payload(make_messages_df(spark, ['{"A": 1}']), {})
    ) == [{"A": 1}]


def test_nesting_preserves_strings_that_resemble_other_json_types(spark):
    texts = [
        "=",
        "=1",
        "==true",
        "1",
        "{}",
        "[1]",
        '"=1"',
        '=1"x',
        ':"=',
        "=\\",
        "é}",
        "",
    ]
    records = [{name: text, "A": text} for name in texts for text in texts]
    records += [{**record, "n": -1, "b": False} for record in records]
    records += [{**record, "o": [record, 2, record["A"]]} for record in records]
    payloads = [json.dumps(record) for record in records]
    payloads += [
        text.replace("=", "\\u003D").replace('"{', '"\\u007b') for text in payloads
    ]
    nested_df = with_member_texts(
        nest_payload(make_messages_df(spark, payloads), {"G": "A"}), ["G"]
    )
    results = collect_sorted(nested_df.select("record_id", "payload", "members"))
    for record, (_, payload, members) in zip(records * 2, results, strict=True):
        ungrouped = {name: value for name, value in record.items() if name != "A"}
        expected = ungrouped | {"G": {"A": record["A"]}}
        assert payload == json.dumps(
            expected, ensure_ascii=False, separators=(",", ":")
        )
        lines = [
            f"{n}={t}" if isinstance(t, str) else n
            for n, t in reference_parse(payload).items()
        ]
        assert members == "\n".join(sorted([*lines, f"G.A={record['A']}"]))


def test_nested_payloads_match_python_reference(spark, odd_dir, odd_tables):
    results = {
        row.record_id: row for row in jobs.nest_payloads(spark, odd_dir).collect()
    }
    for message in odd_tables["raw_listings"]:
        row, fields = results[message["record_id"]], reference_parse(message["payload"])
        if fields is None:
            assert row[1:] == (message["msg_key"], None, None)
            continue
        record, _ = json.JSONDecoder().raw_decode(message["payload"].lstrip())
        strings = {
            n: t if isinstance(t, str) else "null" * (t is None)
            for n, t in fields.items()
        }
        groups = {
            g: {n: strings[n] for n in STORED_GROUPS[g] if n in fields}
            for g in STORED_GROUPS
        }
        ungrouped_names = (
            fields.keys()
            - groups.keys()
            - {name for g in groups.values() for name in g}
        )
        assert (
            json.loads(row.payload)
            == {name: record[name] for name in ungrouped_names} | groups
        )
        lines = [
            f"{n}={fields[n]}" if isinstance(fields[n], str) else n
            for n in ungrouped_names
        ] + [*groups]
        lines += [
            f"{g}.{name}={text}" for g in groups for name, text in groups[g].items()
        ]
        assert row.members == "\n".join(sorted(lines))
