"""Test data generators. All shops, products and malformed payloads are synthetic."""

import hashlib
import json
import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from specsift.functions.text import snake_case
from specsift.rules.rule_set import STARTER_DISPLAY_FILE
from specsift.sources.tables import MESSAGE_SCHEMA, STORED_FLAT_FIELDS, STORED_GROUPS

START_TIME = datetime(2025, 3, 6)
ABSENT = object()

MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    "null",
    "5",
    '""',
    '"timeout"',
    "[]",
    '[{"URL": "a"}]',
    "{'URL': 'a'}",
    '{"URL": "a"',
    '{"URL": "a',
    '{"URL": "a",}',
    '{"URL": NaN}',
    '{"URL": "a", "Deep": [{"x": Infinity}]}',
    '{"URL": 01}',
    '{URL: "a"}',
    '{"URL": "a\nb"}',
    '{"URL": "a", "Note": "\\q"}',
    '\ufeff{"URL": "a"}',
    "<html>Too many requests</html>",
]

_SPELLINGS = {
    "Category": ["Monitor", "Monitor", "Television", "Display", "monitor", ABSENT],
    "Brand": [
        "acer",
        "ACER Inc.",
        "Acer",
        "Dell",
        "dell by acer",
        "acer®",
        "éacer",
        "Del",
        "",
    ],
    "ScreenSize": [
        '27"',
        '27"',
        "24.50 inches",
        '0"',
        "27 Zoll",
        '27"\n',
        "large",
        ABSENT,
    ],
    "Resolution": [
        "1920 x 1080",
        "2560X1440",
        "1920x1080 or 1920x1200",
        "不明",
        ABSENT,
    ],
    "ResponseTime": ["4 ms", "4ms", "1 ms / 5 ms GtG", "fast", "4", ABSENT],
    "RefreshRate": ["60 hertz", "80 hz - 144 hz", "60\xa0Hz", "６０Ｈｚ", ABSENT],
    "PanelType": ["va", "mva", "IPS or MVA", "ıps", "oled", "n/a", ABSENT],
    "AdaptiveSync": ["G sync", "AMD Free-Sync and G-Sync", "no", ABSENT],
    "AspectRatio": ["16:9", "2.39:1", "16:0", "wide", ABSENT],
    "PixelDensity": ["82 ppi", "109ppi,42ppcm", "0 ppi", ABSENT],
    "Curvature": ["curved", "not curved", "340cm", ABSENT],
    "VesaMount": ["yes", "yes 100mm x 150mm", "wall", ABSENT],
    "HeightAdjustment": ["no", "no, fixed at 90mm", "true ~110mm", ABSENT],
    "LeftSwivel": ["-15 degrees", "15°", ABSENT],
    "HDMI": ["2", "0", "no", "12345678901", "✓", ABSENT],
    "Connectors": [
        "1 x dvi\r\n2 x hdmi",
        "1 x hdmi, 3 x HDMI,, USB,usb , ",
        "vga;dvi",
        "",
        ABSENT,
    ],
    "Ergonomics": ["height: 130mm\n\nno tilt\nÉtagère", "swivel, pivot", "\n", ABSENT],
    "Price": ["$150.40"] * 3
    + ["$149", "$1,50", "$15,040.00", "$1.50", "$0.00", "9 €", "$1\n"],
    "Größe": ["27", ABSENT, ABSENT],
    "hdmi": ["1", ABSENT, ABSENT],
    "Spec.Note": ['{"looks": ["like", "json"]}', 'a": null', ABSENT, ABSENT],
}
_DRIVE_SPELLINGS = {
    "Brand": ["Testdisk", "other", ABSENT],
    "Capacity": ["2 TB", "500gb", "big", ABSENT],
    "Interface": ["SATA", "msata", ABSENT],
    "FormFactor": ["2,5 inch", ABSENT],
    "Cache": ["64 MB", None, ABSENT],
    "Features": ["256 MB cache|quiet;; 8 mb buffer", "a,b", ABSENT],
}
_EDGE_CASE_MEMBERS = [
    '"URL": null',
    '"URL": ["a"]',
    '"URL": "no scheme"',
    '"Brand": null',
    '"Price": null',
    '"Price": 12.50',
    '"HDMI": null',
    '"HDMI": true',
    '"Connectors": null',
    '"Connectors": ["hdmi"]',
    '"FoundTime": 1e3',
    '"FoundTime": "yesterday"',
    '"Offers": {"a": 1, "a": [2]}, "Images": []',
    '"Offers": {}, "Offers": "none"',
    '"PanelType": null, "PanelType": "tn"',
    '"PanelType" : null, "Curvature"\t:\nnull',
    '"\\u0055RL": "https:\\/\\/shop0.example\\/p\\/0"',
    '"": ""',
    '"Brightness": "' + 'very \\"bright\\" ' * 3000 + '400 cd", "Stock": 1',
]
_URL_TEMPLATES = [
    "{}",
    "{}",
    "{}",
    "{}",
    "{}/",
    "{}?utm_source=a&&#top",
    "{}?x=1&utm_a=b",
    "{}?x=1",
]


def make_listing_payload(**overrides) -> str:
    """Return a valid listing's JSON payload with overrides applied, omitting ``ABSENT`` fields."""
    fields = {
        "URL": "https://shop.example/p/1",
        "Brand": "acer",
        "ModelNumber": "M-1",
        "FoundTime": "1000",
        "ScreenSize": '27"',
        "Resolution": "1920 x 1080",
    }
    return json.dumps(
        {k: v for k, v in (fields | overrides).items() if v is not ABSENT}
    )


def hash_url(url: str) -> str:
    return hashlib.md5(url.encode()).hexdigest()


def make_messages(payloads, minute_offsets=None, first_id=0) -> list[dict]:
    """Build messages with sequential IDs, sent at minute offsets from ``START_TIME`` (default 0, 1, ...)."""
    return [
        {
            "record_id": record_id,
            "sent_at": START_TIME + timedelta(minutes=offset),
            "msg_key": f"key-{record_id}",
            "payload": payload,
        }
        for record_id, offset, payload in zip(
            count(first_id), minute_offsets or count(), payloads
        )
    ]


def make_dirty_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate dirty data for all non-rule tables, with one hot URL in about a third of the messages."""
    rng = random.Random(seed)
    listings = _make_dirty_messages(rng, 900, _SPELLINGS)
    legacy_payloads = [
        make_listing_payload(FoundTime=ABSENT, FoundEpoch="5"),
        make_listing_payload(FoundTime=None, FoundEpoch="5"),
        make_listing_payload(URL=ABSENT, url=None, Url="b"),
        make_listing_payload(URL=ABSENT, Url="b"),
        make_listing_payload(URL=ABSENT, url=[], Url="b"),
        make_listing_payload(
            URL=ABSENT, url="a", Ergonomics={}, Connectivity={"HDMI": "1"}
        ),
        make_listing_payload(Ergonomics={}, Connectivity=[]),
        make_listing_payload(Ergonomics="{}", Connectivity="{}"),
    ]
    dead_letters = make_messages(legacy_payloads, first_id=-100) + _make_dirty_messages(
        rng, 80, _SPELLINGS
    )
    dead_letters = [
        {**message, "letter_id": message["record_id"]} for message in dead_letters
    ]
    ids = [message["record_id"] for message in listings] + [10**18]
    brand_reviews = [
        {
            "review_id": n,
            "record_id": rng.choice(ids),
            "brand": rng.choice(["Acer", "Dell", None]),
        }
        for n in range(120)
    ]
    match_reviews = [
        {
            "review_id": n,
            "record_id_a": rng.choice(ids[-3:]),
            "record_id_b": rng.choice(ids[-60:]),
            "same_product": rng.choice([True, False, None]),
        }
        for n in range(120)
    ]
    return {
        "raw_listings": listings,
        "raw_drives": _make_dirty_messages(rng, 120, _DRIVE_SPELLINGS),
        "dead_letters": dead_letters + dead_letters[::3],
        "stored_listings": [
            _make_stored_row(rng, page_id) for page_id in range(0, 60, 2)
        ],
        "brand_reviews": brand_reviews + brand_reviews[::9],
        "match_reviews": match_reviews + match_reviews[::9],
    }


def make_rule_profiles() -> dict[str, dict]:
    """Return the starter display profile extended with edge-case rules, plus three other profiles."""
    display = json.loads(STARTER_DISPLAY_FILE.read_text())
    fields = display["fields"]
    for name, extra_pattern in {
        "ResponseTime": r"[^\r\n]*?(\d+)\s*ms\s*\(?gtg[^\r\n]*",
        "HeightAdjustment": r"\s*no\b[^\r\n]*()",
        "AspectRatio": r"wide[^\r\n]*",
    }.items():
        fields[name]["captures"] = [fields[name]["captures"], extra_pattern]
    proposed, presentation = json.loads(json.dumps([display, display]))
    proposed["fields"]["ScreenSize"] = {
        "captures": r'(\d+)(?:\.\d+)?\s*(?:"|inches|zoll)'
    }
    proposed["fields"]["hdmi"] = {"captures": r"(\d)"}
    proposed["packed"]["Connectors"]["separators"] = "\n,;"
    del proposed["fields"]["Curvature"]
    presentation["fields"]["VesaMount"]["joiner"] = "x"
    presentation["fields"]["Price"] = {
        "captures": r"\$(\d+),?(\d*(?:\.\d+)?)",
        "joiner": "",
    }
    drive = {
        "fields": {
            "Brand": {"labels": {"Testdisk": "testdisk"}},
            "Capacity": {"captures": r"(\d+)\s*(tb|gb)"},
            "Interface": {"labels": {"SATA": "sata", "mSATA": "msata"}},
            "FormFactor": {"labels": {"2.5": "2[.,]5"}},
            "Cache": {"captures": r"(\s*\d+)\s*mb[a-z ]*"},
        },
        "packed": {
            "Features": {"separators": ";|", "targets": {"Cache": ["cache", "buffer"]}}
        },
        "groups": {
            "Performance": ["ReadSpeed", "Cache"],
            "Fitting": ["Interface", "FormFactor"],
        },
    }
    return {
        "display": display,
        "display_next": proposed,
        "presentation": presentation,
        "drive": drive,
    }


def write_tables(
    data_dir: Path, profiles: dict | None = None, **tables: list[dict]
) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted data tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    tables |= _make_rule_tables(make_rule_profiles() if profiles is None else profiles)
    for name, schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_messages_df(spark: SparkSession, payloads: list[str | None]) -> DataFrame:
    """Create a DataFrame of messages with record IDs starting at zero."""
    return spark.createDataFrame(
        _make_message_table(make_messages(payloads)), MESSAGE_SCHEMA
    )


def write_feed_file(feed_dir: Path, messages: list[dict]) -> Path:
    """Atomically write messages to a new Parquet file in ``feed_dir`` and return its path."""
    feed_dir.mkdir(exist_ok=True)
    name = f"part-{len(list(feed_dir.iterdir()))}.parquet"
    pq.write_table(_make_message_table(messages), feed_dir / f".{name}")
    return (feed_dir / f".{name}").rename(feed_dir / name)


def _as_list(value) -> list:
    return value if isinstance(value, list) else [value]


def _make_message_table(messages: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(messages, _SCHEMAS["raw_listings"])


def _make_url(page_id: int) -> str:
    return f"https://shop{page_id % 4}.example/p/{page_id}"


def _make_dirty_messages(
    rng: random.Random, min_count: int, spellings: dict[str, list]
) -> list[dict]:
    payloads = list(MALFORMED_PAYLOADS) + ["{}"]
    while len(payloads) < min_count:
        payloads.append(_make_dirty_payload(rng, len(payloads), spellings))
        if rng.random() < 0.05:
            payloads.append(rng.choice(payloads))
    record_id = -5
    timestamp = START_TIME
    messages = []
    for payload in payloads:
        record_id += rng.choice([1, 1, 7, 10**9])
        timestamp += timedelta(
            minutes=rng.choice([0, 10, 30, 30]), microseconds=rng.random() < 0.1
        )
        delay = timedelta(hours=rng.choice([0] * 20 + [1, 2, 200]))
        key = rng.choice([None, "", f"key-{record_id % 50}"])
        messages.append(
            {
                "record_id": record_id,
                "sent_at": timestamp - delay,
                "msg_key": key,
                "payload": payload,
            }
        )
    rng.shuffle(messages)
    return messages


def _make_dirty_payload(
    rng: random.Random, index: int, spellings: dict[str, list]
) -> str:
    page_id = 0 if rng.random() < 1 / 3 else rng.randrange(1, 50)
    url = (
        rng.choice(_URL_TEMPLATES).format(_make_url(page_id))
        if page_id
        else _make_url(page_id)
    )
    fields = {name: rng.choice(choices) for name, choices in spellings.items()}
    fields["URL"] = (
        url.replace("https://shop", "http://SHOP") if rng.random() < 0.05 else url
    )
    fields["ModelNumber"] = rng.choice(
        [f"M-{page_id % 23}"] * 5 + [f" m{page_id % 23}", "—"]
    )
    fields["FoundTime"] = str(index // 3 - rng.choice([0, 0, 0, 5]))
    fields["Barcode"] = rng.choice([f"{rng.randrange(40):013d}", "123", ABSENT, ABSENT])
    if rng.random() < 0.06:
        fields[rng.choice(["URL", "Brand", "ModelNumber", "FoundTime"])] = ABSENT
    payload = make_listing_payload(**fields)
    if rng.random() < 0.2:
        payload = f"{payload[:-1]}, {rng.choice(_EDGE_CASE_MEMBERS)}}}"
    return (
        rng.choice([""] * 9 + [" \t"])
        + payload
        + rng.choice([""] * 9 + [' {"a": 1', ";"])
    )


def _make_stored_row(rng: random.Random, page_id: int) -> dict:
    return {
        "listing_key": hash_url(_make_url(page_id)),
        "url": _make_url(page_id),
        "found_time": rng.choice(
            ["0", "295", "9999999999", "99999999999", "soon", None]
        ),
        "brand": rng.choice(["Acer", "", None]),
        "price": rng.choice(["$150.40", 'say "when"\n', None]),
        "ergonomics": rng.choice(
            [None, {}, {"left_swivel": "15", "vesa_mount": "画面"}]
        ),
        "connectivity": rng.choice([None, {"hdmi": "2"}]),
    }


def _make_rule_tables(profiles: dict[str, dict]) -> dict[str, list[dict]]:
    tables = {name: [] for name in _SCHEMAS if name.endswith("_rules")}

    def add_rule(table_name: str, *values: str) -> None:
        rows = tables[table_name]
        rows.insert(0, dict(zip(_SCHEMAS[table_name].names, (len(rows), *values))))

    for profile, spec in profiles.items():
        for name, field in spec.get("fields", {}).items():
            for label, patterns in field.get("labels", {}).items():
                for pattern in _as_list(patterns):
                    add_rule("label_rules", profile, name, label, pattern)
            for pattern in _as_list(field.get("captures", [])):
                add_rule(
                    "capture_rules", profile, name, pattern, field.get("joiner", " ")
                )
        for name, packed in spec.get("packed", {}).items():
            for target, patterns in packed["targets"].items():
                for pattern in _as_list(patterns):
                    add_rule(
                        "expand_rules",
                        profile,
                        name,
                        packed["separators"],
                        pattern,
                        target,
                    )
        for group, names in spec.get("groups", {}).items():
            for name in names:
                add_rule("group_rules", profile, group, name)
    return tables


def _make_schema(*names: str) -> pa.Schema:
    def infer_type(name: str) -> pa.DataType:
        type_overrides = {"sent_at": pa.timestamp("us"), "same_product": pa.bool_()}
        return pa.int64() if "_id" in name else type_overrides.get(name, pa.string())

    return pa.schema((snake_case(name), infer_type(name)) for name in names)


_SCHEMAS = {
    "raw_listings": _make_schema("record_id", "sent_at", "msg_key", "payload"),
    "raw_drives": _make_schema("record_id", "sent_at", "msg_key", "payload"),
    "dead_letters": _make_schema("letter_id", "sent_at", "msg_key", "payload"),
    "stored_listings": pa.schema(
        [
            *_make_schema("listing_key", *STORED_FLAT_FIELDS),
            *(
                (snake_case(g), pa.struct(_make_schema(*names)))
                for g, names in STORED_GROUPS.items()
            ),
        ]
    ),
    "brand_reviews": _make_schema("review_id", "record_id", "brand"),
    "match_reviews": _make_schema(
        "review_id", "record_id_a", "record_id_b", "same_product"
    ),
    "label_rules": _make_schema("rule_id", "profile", "field_name", "label", "pattern"),
    "capture_rules": _make_schema(
        "rule_id", "profile", "field_name", "pattern", "joiner"
    ),
    "expand_rules": _make_schema(
        "rule_id", "profile", "packed_field", "separators", "pattern", "target_field"
    ),
    "group_rules": _make_schema("rule_id", "profile", "group_name", "field_name"),
}
