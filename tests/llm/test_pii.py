"""Tests for PII detection. All addresses, numbers, names and keys are synthetic."""

import random
import re

import numpy as np
import pytest

from specsift.llm.label_model import estimate_reliabilities
from specsift.llm.pii import detect_pii, label_candidates
from tests.comparison import sort_rows, get_physical_plan
from tests.llm.corpus import make_documents, make_edge_case_rows, make_prose


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card_number(text):
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def collect_pii_matches(spark, texts):
    rows = sorted(detect_pii(make_documents(spark, enumerate(texts))).collect())
    return [
        [(s.kind, text[s.start : s.end]) for s in row.spans]
        for row, text in zip(rows, texts)
    ]


def test_base_spans_match_reference_regexes_on_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = "a@b.c _x @ . - + 0 256 1.2.3.4 0.00255 +49(0)30 4111-1111-1111-1111 😀 é ٣ 555".split()
    texts = [
        "".join(rng.choices([*fragments, " ", "\n"], k=rng.randrange(14)))
        for _ in range(1_500)
    ]
    rows = [
        *enumerate(texts, start=100),
        *make_edge_case_rows(),
        *[(None, "a@b.c a@b.c"), (5, "1.1.1.1")] * 2,
    ]
    result_rows = detect_pii(make_documents(spark, rows)).collect()
    base_spans = (
        (row.doc_id, tuple(span[:3] for span in row.spans if span.is_base))
        for row in result_rows
    )
    expected = sort_rows((doc_id, reference_spans(text)) for doc_id, text in rows)
    assert sort_rows(base_spans) == expected
    assert {span[0] for _, spans in expected for span in spans} == set(
        REFERENCE_DETECTORS
    )


def test_label_model_detects_additional_spans_without_false_positives(spark):
    pii_cases = [
        ("Please ask Dr. {} today", "name", "Maria Lopez"),
        ("Dear {}, thank you", "name", "John Smith"),
        ("my SSN is {}.", "ssn", "123-45-6789"),
        ("call {} now", "telephone", "(202) 555-0143"),
        ("write to {}", "mailbox", "anna [at] mail [dot] org"),
        ("IBAN {} please", "iban", "DE89 3704 0044 0532 0130 00"),
        ('token = "{}"', "secret", "a1b2c3d4e5f6a7b8c9d0e1f2a3b4"),
        ("card {} 1234567890123456", "pan", "4111111111111111"),
        ("we live at {} now", "address", "12 Baker Street"),
        ("phone {}", "phone", "+1 (202) 555-0143"),
    ]
    non_pii_texts = [
        "Kelo Kelo Kelo and the Northern Lights",
        "commit a1b2c3d4e5f6a7b8c9d0e1f2a3b4",
        "order 1234567890123456, part 000-12-3456, version 1.2.3.400",
        *map(make_prose, range(20)),
    ]
    texts = [template.format(value) for template, _, value in pii_cases] + non_pii_texts
    expected = [[(kind, value)] for _, kind, value in pii_cases] + [[]] * len(
        non_pii_texts
    )
    assert collect_pii_matches(spark, texts) == expected


def test_long_character_runs_do_not_hang_or_suppress_later_matches(spark):
    n_repeats = 300_000
    runs = [
        "7" * n_repeats,
        "a" * n_repeats,
        "1 " * n_repeats,
        "+1" + "(" * n_repeats,
        "1." + "0" * n_repeats,
    ]
    matches = collect_pii_matches(
        spark, [f"{run}, a@b.c" for run in runs] + ["a@b" + ".c" * 100_000]
    )
    assert matches == [[("email", "a@b.c")]] * len(runs) + [
        [("email", "a@b" + ".c" * 100_000)]
    ]


def test_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.3
    true_positive_rates = np.array([0.95, 0.8, 0.6, 0.7])
    false_positive_rates = np.array([0.1, 0.02, 0.4, 0.05])
    votes = rng.random((len(true_labels), 4)) < np.where(
        true_labels[:, None], true_positive_rates, false_positive_rates
    )
    patterns, counts = np.unique(votes.astype(int), axis=0, return_counts=True)
    positive_vote_rates = estimate_reliabilities(patterns, counts).reliabilities[
        :, :, -1
    ]
    assert positive_vote_rates == pytest.approx(
        np.column_stack([false_positive_rates, true_positive_rates]), abs=0.02
    )


def test_candidate_labelling_uses_no_python_udfs(spark):
    plan = get_physical_plan(
        label_candidates(spark.range(9).selectExpr("id AS doc_id", "hex(id) AS text"))
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def test_empty_input(spark):
    assert detect_pii(make_documents(spark, [])).collect() == []
