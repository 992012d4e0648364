"""Field accessors for decoded records.

A decoded record has one *raw* column per requested payload field and, after normalization, one
*clean* column per field. Both are nullable strings. Two arrays record why a value is null:
``null_names`` lists fields set to JSON null, and ``nested_names`` lists fields holding an object or
array. A null field in neither array is missing from the payload.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, col, isnotnull, md5, when

from specsift.functions.expressions import memoize_expression


def raw_column_name(name: str) -> str:
    """Return the column name for a field's raw scraped text."""
    return f"raw_{_to_identifier(name)}"


def clean_column_name(name: str) -> str:
    """Return the column name for a field's normalized value."""
    return f"clean_{_to_identifier(name)}"


@memoize_expression
def raw(name: str) -> Column:
    """Return a field's raw scraped text, or null if it is missing, JSON null or nested."""
    return col(raw_column_name(name))


@memoize_expression
def clean(name: str) -> Column:
    """Return a field's normalized value, or null if it has none."""
    return col(clean_column_name(name))


def is_json_null(name: str) -> Column:
    """Check whether the field is explicitly set to JSON null."""
    return array_contains("null_names", name)


def is_nested(name: str) -> Column:
    """Check whether the field's value is an object or an array."""
    return array_contains("nested_names", name)


@memoize_expression
def is_present(name: str) -> Column:
    """Check whether the payload has the field, with any value. False for unparseable payloads."""
    return isnotnull(raw(name)) | is_json_null(name) | is_nested(name)


@memoize_expression
def is_resolved(name: str) -> Column:
    """Check whether the field has a normalized value."""
    return isnotnull(clean(name))


@memoize_expression
def hashed_key(name: str) -> Column:
    """Return the MD5 hex digest of a field's raw, unnormalized text as a stable key.

    JSON null is hashed as the string ``null``, and a nested value as the empty string.
    """
    return md5(coalesce(raw(name), when(is_nested(name), "").otherwise("null")))


def _to_identifier(name: str) -> str:
    # Unlike Spark column names, payload keys are case-sensitive and may contain any character.
    # The suffix is a bitmask of uppercase positions, so URL, Url and url do not collide.
    escaped = "".join(
        c if c.isascii() and c.isalnum() else f"_{ord(c):x}_" for c in name
    )
    uppercase_mask = sum(
        1 << position for position, c in enumerate(name) if c.isupper()
    )
    return f"{escaped}_{uppercase_mask:x}"
