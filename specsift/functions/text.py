"""String helpers with ASCII-only semantics, so accented spellings remain distinct."""

import json
import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    from_json,
    lit,
    nullif,
    regexp_replace,
    translate,
)

_SPACE_AND_CONTROL_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def snake_case(name: str) -> str:
    """Convert a payload key to snake case: ``ScreenSize`` to ``screen_size``, ``URL`` to ``url``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])|\W+", "_", name).lower()


def text_array(values: Iterable[str]) -> Column:
    """Build a constant string array, avoiding the per-element JVM calls made by ``lit``."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def strip_blanks(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters."""
    return btrim(text, lit(_SPACE_AND_CONTROL_CHARS))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def keep_alphanumeric(text: Column | str) -> Column:
    """Remove all characters except ASCII letters and digits."""
    return regexp_replace(text, "[^A-Za-z0-9]+", "")
