"""Validation checks on field presence."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, when

HasField = Callable[[str], Column]


class Check(Protocol):
    """A condition that a record must meet.

    ``has_field(name)`` tests whether the record has a field. Before normalization this means the
    field is present; afterwards, that it has a clean value. A check may also read the values of the
    fields in ``names`` through :mod:`specsift.functions.fields`.
    """

    @property
    def names(self) -> tuple[str, ...]:
        """The fields that the check reads."""

    def holds(self, has_field: HasField) -> Column:
        """Return true for records that pass; false and null both count as failures."""


@dataclass(frozen=True)
class AtLeast:
    """Passes when at least ``k`` terms are satisfied. A term is a field name or a nested check."""

    k: int
    terms: tuple[str | Check, ...]

    def __post_init__(self) -> None:
        if not 0 <= self.k <= len(self.terms):
            raise ValueError(f"cannot require {self.k} of {len(self.terms)} terms")

    @property
    def names(self) -> tuple[str, ...]:
        names_per_term = (
            (term,) if isinstance(term, str) else term.names for term in self.terms
        )
        return tuple(dict.fromkeys(name for names in names_per_term for name in names))

    def count(self, has_field: HasField) -> Column:
        """Count the satisfied terms."""
        results = (
            has_field(term) if isinstance(term, str) else term.holds(has_field)
            for term in self.terms
        )
        return sum((when(result, 1).otherwise(0) for result in results), lit(0))

    def holds(self, has_field: HasField) -> Column:
        return self.count(has_field) >= self.k


def at_least(k: int, *terms: str | Check) -> AtLeast:
    """Require at least ``k`` of the terms."""
    return AtLeast(k, terms)


def all_of(*terms: str | Check) -> AtLeast:
    """Require every term."""
    return AtLeast(len(terms), terms)


def any_of(*terms: str | Check) -> AtLeast:
    """Require at least one of the terms."""
    return AtLeast(1, terms)


def missing_names(check: Check, has_field: HasField) -> Column:
    """Return the check's fields missing from a record, comma-separated in the check's order."""
    return concat_ws(",", *(when(~has_field(name), name) for name in check.names))
