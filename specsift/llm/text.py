"""Column expressions for document text. All of them treat null as an empty string."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
)

_WORD = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    text = null_to_empty(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # On pure ASCII, lower() gives the same result many times faster.
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace."""
    return regexp_count(null_to_empty(text), lit(_WORD)).cast("bigint")
