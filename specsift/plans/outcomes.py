"""Validation outcomes. A message is rejected with the first reason that applies."""

from pyspark.sql import Column
from pyspark.sql.functions import col

MALFORMED_JSON = "malformed_json"
MISSING_REQUIRED = "missing_required"
NON_SCALAR_VALUE = "non_scalar_value"
NULL_VALUE = "null_value"
TOO_FEW_FIELDS = "too_few_fields"
ACCEPTED = "accepted"

# Rejected at the first check and published with their original key and payload.
EARLY_REJECTS = (MALFORMED_JSON, MISSING_REQUIRED)
# Rejected after passing the first check, so published with their hashed key.
LATE_REJECTS = (NON_SCALAR_VALUE, NULL_VALUE, TOO_FEW_FIELDS)

OUTCOMES = (ACCEPTED, *EARLY_REJECTS, *LATE_REJECTS)


def is_normalized() -> Column:
    """Return whether a row's ``outcome`` indicates that it has normalized values."""
    return col("outcome").isin(TOO_FEW_FIELDS, ACCEPTED)
