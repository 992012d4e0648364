"""Tests for parsing and normalizing string values and URLs."""

from decimal import Decimal

import pytest

from specsift.functions import urls, values
from tests.comparison import evaluate_column_function

CASES = {
    values.amount: {
        "$1,027.99": Decimal("1027.99"),
        "$999999999": Decimal(999_999_999),
        "$0.01": Decimal("0.01"),
        **dict.fromkeys(
            ["$0.00", "$1.5", "$1\n", " $1", "1", "$1234567890", "$１", "", None]
        ),
    },
    values.parse_double: {
        "24.50": 24.5,
        "007": 7,
        **dict.fromkeys(["1.", "-1", "1e3", "1\n", ""]),
    },
    values.parse_epoch_seconds: {
        "9999999999": 9_999_999_999,
        "0": 0,
        "12345678901": None,
        " 1": None,
    },
    values.model_code: {" qm21-ae9/EU\t": "QM21AE9EU", "ß—": None, None: None},
    values.parse_barcode: {
        "0000000000001": "0000000000001",
        "0000000000001\n": None,
        "1": None,
    },
    urls.extract_host: {
        "https://WWW.Shop.example:81/a://b": "www.shop.example:81",
        "x://É.example?q": "É.example",
        **dict.fromkeys(["shop.example/a", "https:///a", None], ""),
    },
    urls.normalize_url: {
        "http://Shop.example/A//?utm_a=1&&b=2&UTM_c&a#x?y": "shop.example/A?b=2&UTM_c&a",
        "https://shop.example?utm_a=1": "shop.example",
        "https://shop.example/a??b/": "shop.example/a??b/",
    },
}


@pytest.mark.parametrize("function", CASES)
def test_column_function_returns_expected_values(spark, function):
    assert evaluate_column_function(spark, function, CASES[function]) == CASES[function]
