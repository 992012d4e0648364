"""End-to-end tests for the cleaning pipeline, using synthetic listings."""

import json
from dataclasses import replace
from itertools import product

from pyspark.sql.functions import translate, upper

from specsift import DISPLAY, Cleaner, RecordType, RuleSet, all_of, any_of
from specsift.functions.fields import clean, clean_column_name, raw, raw_column_name
from specsift.functions.values import parse_double
from specsift.rules.record_types import PORT_FIELDS, STAND_FIELDS
from tests.comparison import collect_sorted
from tests.made_up import ABSENT, make_messages_df, hash_url, make_listing_payload

# Two (raw, normalized) pairs for each display field that has rules: one simple, one complex.
SPELLINGS = {
    "Brand": [("mimo", "MIMO"), ("geek buying", "Geekbuying")],
    "ScreenSize": [('27"', "27"), ("24.3 inches", "24.3")],
    "Resolution": [("1600 x 1200", "1600x1200"), ("1920 x 1200", "1920x1200")],
    "ResponseTime": [("14ms", "14"), ("4 ms", "4")],
    "RefreshRate": [("144 hertz", "144"), ("80 hz - 144 hz", "144")],
    "PanelType": [("mva", "MVA"), ("va", "VA")],
    "AdaptiveSync": [("AMD Free-Sync", "FreeSync"), ("G sync", "G-Sync")],
    "VGA": [("1", "1")] * 2,
    "DVI": [("yes", "true")] * 2,
    "HDMI": [("3", "3")] * 2,
    "DisplayPort": [("no", "false")] * 2,
    "VesaMount": [("yes", "true"), ("yes 100mm x 150mm", "100 150")],
    "AspectRatio": [("16:9", "16:9"), ("25:9", "25:9")],
    "PixelPitch": [
        ("~0.233mm,0.0233cm,~0.0008ft", "0.233"),
        ("~1.5890mm,0.0233cm,~0.0008ft", "1.5890"),
    ],
    "PixelDensity": [("109ppi,42ppcm", "109")] * 2,
    "Brightness": [("400cd/m2", "400"), ("455.50cd/m2", "455.50")],
    "RemovableStand": [("yes", "true")] * 2,
    "HeightAdjustment": [("no", "false"), ("true ~110mm,200cm,~5m", "110")],
    "PivotAdjustment": [("yes", "true")] * 2,
    "SwivelAdjustment": [("yes", "true")] * 2,
    "LeftSwivel": [("-15 degrees", "15")] * 2,
    "RightSwivel": [("+15 degrees", "15")] * 2,
    "TiltAdjustment": [("no", "false")] * 2,
    "ForwardTilt": [("15*", "15")] * 2,
    "BackwardTilt": [("45deg", "45")] * 2,
    "Curvature": [("curved", "true"), ("340cm", "340")],
    "DisplayArea": [("90.47%", "90.47")] * 2,
}
IDENTITY = {
    "Category": "Display",
    "URL": "https://shop.example/p/1",
    "FoundTime": "1000",
    "ModelNumber": "M-1",
    "Price": "$150.40",
}
LISTING_KEY = hash_url(IDENTITY["URL"])


def publish(spark, cleaner, payloads):
    return (
        cleaner.envelopes(make_messages_df(spark, payloads))
        .orderBy("record_id")
        .collect()
    )


def test_full_records_are_normalized_and_nested(spark, cleaner):
    payloads = [
        json.dumps(IDENTITY | {name: pairs[n][0] for name, pairs in SPELLINGS.items()})
        for n in (0, 1)
    ]
    for n, row in enumerate(publish(spark, cleaner, payloads)):
        flat_fields = IDENTITY | {
            name: pairs[n][1] for name, pairs in SPELLINGS.items()
        }
        stand_fields = {name: flat_fields.pop(name) for name in STAND_FIELDS}
        port_fields = {name: flat_fields.pop(name) for name in PORT_FIELDS}
        record = json.loads(row.payload)
        assert (row.outcome, row.listing_key, row.raw_payload) == (
            "accepted",
            LISTING_KEY,
            None,
        )
        assert record == flat_fields | {
            "Ergonomics": stand_fields,
            "Connectivity": port_fields,
        }
        assert tuple(record["Ergonomics"]) == STAND_FIELDS


def test_packed_lists_are_expanded_before_normalizing(spark, cleaner):
    payload = make_listing_payload(
        HDMI=None,
        VGA="no",
        Connectors="1 x dvi\n1 x displayport 1.2\n2 x d-sub\n3 x hdmi 2.0",
        Ergonomics="height-adjustable stand: 130mm\ntilt\nswivel\npivot",
    )
    record = json.loads(publish(spark, cleaner, [payload])[0].payload)
    assert record["Connectivity"] == {
        "VGA": "2",
        "DVI": "1",
        "HDMI": "3",
        "DisplayPort": "1",
    }
    assert record["Ergonomics"] == {
        "HeightAdjustment": "130",
        "PivotAdjustment": "true",
        "SwivelAdjustment": "true",
        "TiltAdjustment": "true",
    }


def test_sparse_record_keeps_identity_fields_and_empty_groups(spark, cleaner):
    (row,) = publish(
        spark, cleaner, [make_listing_payload(Brand="noname", Seller="someone")]
    )
    assert json.loads(row.payload) == IDENTITY | {
        "Category": None,
        "Price": None,
        "ScreenSize": "27",
        "Resolution": "1920x1080",
        "Ergonomics": {},
        "Connectivity": {},
    }


def test_sets_key_and_payload_for_each_outcome(spark, cleaner):
    incomplete_payloads = [
        make_listing_payload(**{name: ABSENT}) for name in DISPLAY.first_check.names
    ]
    cases = {
        make_listing_payload()[:-1]: ("malformed_json", None),
        **dict.fromkeys(incomplete_payloads, ("missing_required", None)),
        make_listing_payload(Brand=ABSENT, Extra=[]): ("missing_required", None),
        make_listing_payload(Extra={"a": 1}, Brand=None): (
            "non_scalar_value",
            LISTING_KEY,
        ),
        make_listing_payload(URL=["a"]): ("non_scalar_value", hash_url("")),
        make_listing_payload(Brand=None, ScreenSize=ABSENT): (
            "null_value",
            LISTING_KEY,
        ),
        make_listing_payload(ScreenSize="large"): ("too_few_fields", LISTING_KEY),
        make_listing_payload(URL=None): ("accepted", hash_url("null")),
        make_listing_payload(Brand="", Extra='{"a": 1}', Other=None, Connectors=None): (
            "accepted",
            LISTING_KEY,
        ),
        make_listing_payload() + " and more": ("accepted", LISTING_KEY),
    }
    for (payload, (outcome, key)), row in zip(
        cases.items(), publish(spark, cleaner, list(cases))
    ):
        assert (row.outcome, row.listing_key) == (
            outcome,
            key or f"key-{row.record_id}",
        )
        assert row.raw_payload == (None if outcome == "accepted" else payload)
        assert (row.payload == payload) == (key is None)
        assert (row.payload is None) == (outcome in ("non_scalar_value", "null_value"))


def test_requires_at_least_two_core_specs(spark, cleaner):
    core_specs = DISPLAY.last_check.names
    combinations = list(
        product(*([SPELLINGS[name][0][0], ABSENT] for name in core_specs))
    )
    payloads = [
        make_listing_payload(**dict(zip(core_specs, values))) for values in combinations
    ]
    accepted = [row.outcome == "accepted" for row in publish(spark, cleaner, payloads)]
    assert accepted == [values.count(ABSENT) <= 2 for values in combinations]


def test_unpacked_payloads_match_flat_table(spark, cleaner, odd_tables):
    messages_df = make_messages_df(
        spark, [row["payload"] for row in odd_tables["raw_listings"]]
    )
    columns = ["record_id", "outcome", "listing_key", *DISPLAY.columns]
    unpacked_df = cleaner.unpack(cleaner.envelopes(messages_df.repartition(7)))
    assert collect_sorted(unpacked_df.select(*columns)) == collect_sorted(
        cleaner.table(messages_df).select(*columns)
    )


class MaxWeightCheck:
    """Custom check that validates the value of ``Weight``, not just its presence."""

    names = ("Weight",)

    def holds(self, has_field):
        return parse_double(clean("Weight")) < 200


def test_custom_record_type_applies_checks_and_hooks(spark):
    mouse_type = RecordType(
        name="mouse",
        fields=("Sku", "Weight", "Sensor"),
        passthrough=("Sku",),
        key_field="Sku",
        first_check=all_of("Sku", any_of("Weight", "Specs")),
        last_check=MaxWeightCheck(),
    )
    rules = RuleSet.from_dict(
        {
            "fields": {
                "Weight": {"captures": r"([\d.]+) g"},
                "Sensor": {"captures": "(laser)"},
            },
            "packed": {
                "Specs": {
                    "separators": "/",
                    "targets": {"Weight": " g$", "Sensor": "las"},
                }
            },
            "groups": {"Hardware": ["Sensor", "Weight"]},
        }
    )
    mouse_type_with_hooks = replace(
        mouse_type,
        before_normalizing=lambda df: df.withColumn(
            raw_column_name("Weight"), translate(raw("Weight"), ",", ".")
        ),
        after_normalizing=lambda df: df.withColumn(
            clean_column_name("Sensor"), upper(clean("Sensor"))
        ),
    )
    payloads = [
        '{"Sku": "a", "Specs": "laser/80,5 g"}',
        '{"Sku": "b", "Weight": "900 g"}',
        "{}",
    ]

    rows_without_hooks = publish(spark, Cleaner(mouse_type, rules), payloads)
    assert [row.outcome for row in rows_without_hooks] == ["too_few_fields"] * 2 + [
        "missing_required"
    ]
    first_row, *_ = publish(spark, Cleaner(mouse_type_with_hooks, rules), payloads)
    assert (first_row.outcome, first_row.listing_key) == ("accepted", hash_url("a"))
    assert (
        first_row.payload == '{"Sku":"a","Hardware":{"Sensor":"LASER","Weight":"80.5"}}'
    )
