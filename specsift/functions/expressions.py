"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, explode, get, inline, lit, transform, when

Built = TypeVar("Built")


def memoize_expression(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder per active SparkContext.

    Building each expression node takes several JVM calls, and a rule set has thousands of nodes.
    """
    cached_build = lru_cache(maxsize=4096)(lambda context, *args: build(*args))
    return wraps(build)(
        lambda *args: cached_build(SparkContext._active_spark_context, *args)
    )


def first_match(
    cases: Iterable[tuple[Column, Column | str]], otherwise: Column | str
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. Strings are literals."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def null_string() -> Column:
    """Return a null literal of type string."""
    return lit(None).cast("string")


def bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Apply a function to a value, evaluating the value once even if it is referenced repeatedly."""
    return get(transform(array(value), function), 0)


def pushdown_barrier(column: Column) -> Column:
    """Wrap a column to block predicate pushdown without changing its value.

    Catalyst pushes a filter down by inlining the expressions it depends on, which duplicates work
    such as payload parsing or rule evaluation. A single-row generator prevents this.
    """
    return explode(array(column))


def struct_pushdown_barrier(struct_col: Column, names: Iterable[str]) -> Column:
    """Expand a struct into the named columns, blocking pushdown like :func:`pushdown_barrier`."""
    return inline(array(struct_col)).alias(*names)
