"""Parse cleaned text into typed values. Input is not trimmed, and invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, substr, substring_index, upper, when

from specsift.functions.text import keep_alphanumeric, null_if_empty

AMOUNT_TYPE = "decimal(11,2)"
NUMBER = r"\d+(?:\.\d+)?"


def parse_double(text: Column) -> Column:
    """Parse ASCII digits with an optional fractional part as a double."""
    return when(text.rlike(rf"\A{NUMBER}\z"), text.try_cast("double"))


def parse_int(text: Column) -> Column:
    """Parse one to nine ASCII digits as an int."""
    return when(text.rlike(r"\A\d{1,9}\z"), text.try_cast("int"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse a scrape timestamp of one to ten ASCII digits as a bigint."""
    return when(text.rlike(r"\A\d{1,10}\z"), text.try_cast("bigint"))


def parse_number_pair(
    text: Column, separator: str, number: str = NUMBER, as_type: str = "double"
) -> tuple[Column, Column]:
    """Parse a delimited pair of numbers such as ``16:9`` or ``1920x1080``."""
    is_valid = text.rlike(rf"\A{number}\Q{separator}\E{number}\z")
    first, second = (substring_index(text, separator, side) for side in (1, -1))
    return when(is_valid, first.try_cast(as_type)), when(
        is_valid, second.try_cast(as_type)
    )


def amount(price: Column) -> Column:
    """Parse a positive dollar price such as ``$1,027.99``. Other currencies return null."""
    without_commas = replace(price, lit(","))
    is_valid = without_commas.rlike(r"\A\$(?=.*[1-9])\d{1,9}(?:\.\d\d)?\z")
    return when(is_valid, substr(without_commas, lit(2)).try_cast(AMOUNT_TYPE))


def model_code(model_number: Column) -> Column:
    """Normalize a model number to uppercase ASCII letters and digits, or null if none remain."""
    return null_if_empty(upper(keep_alphanumeric(model_number)))


def parse_barcode(text: Column) -> Column:
    """Return the text if it is a 13-digit barcode, otherwise null."""
    return when(text.rlike(r"\A\d{13}\z"), text)
