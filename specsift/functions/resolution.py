"""Resolve free text to normalized values using per-field rules.

:func:`label` and :func:`capture` each include a lambda deliberately: it makes Spark compile the
rules into many small methods. Without it, codegen produces a single method that is too large for
the JVM's JIT compiler and runs up to three times slower.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    exists,
    get,
    lit,
    regexp_extract,
    struct,
    when,
)

from specsift.functions.expressions import first_match, null_string, memoize_expression
from specsift.functions.patterns import (
    to_search_pattern,
    group_count,
    to_fullmatch_pattern,
)
from specsift.functions.text import strip_blanks
from specsift.rules.rule_set import CaptureRule, FieldRules, RuleSet

RuleFunction = Callable[[Column, FieldRules], Column]


def label(text: Column, rules: FieldRules) -> Column:
    """Return the longest label whose pattern occurs in the text. Ties go to the earlier rule."""
    cases = (
        (text.rlike(to_search_pattern(rule.pattern)), rule.label)
        for rule in rules.labels
    )
    has_text = exists(array(text), lambda value: value.isNotNull())
    return when(has_text, first_match(cases, null_string()))


def capture(text: Column, rules: FieldRules) -> Column:
    """Extract and trim a value using the last capture rule that fully matches the text.

    Returns null if no rule matches or the trimmed value is empty. An empty capture does not fall
    back to an earlier rule, so a later rule can suppress an earlier match.
    """
    guarded_rules, fallback = rules.captures, null_string()
    if guarded_rules and group_count(guarded_rules[-1].pattern) == 1:
        # A failed extraction returns "", so the lowest-priority rule needs no match check.
        guarded_rules, fallback = guarded_rules[:-1], _extract(text, guarded_rules[-1])
    cases = (
        (text.rlike(to_fullmatch_pattern(rule.pattern)), _extract(text, rule))
        for rule in guarded_rules
    )
    extracted = strip_blanks(first_match(cases, fallback))
    return get(F.filter(array(extracted), lambda value: value != ""), 0)


def resolve(text: Column, rules: FieldRules) -> Column:
    """Return the captured value, falling back to the matching label, or null if neither exists."""
    if not rules.captures:
        return label(text, rules)
    captured = capture(text, rules)
    return coalesce(captured, label(text, rules)) if rules.labels else captured


def matching_labels(text: Column, rules: FieldRules) -> Column:
    """Return all matching label rules in priority order as ``array<struct<rule_id, label>>``."""
    matches = (
        when(
            text.rlike(to_search_pattern(rule.pattern)),
            struct(lit(rule.rule_id), lit(rule.label)),
        )
        for rule in rules.labels
    )
    return array_compact(
        array(*matches).cast("array<struct<rule_id:bigint,label:string>>")
    )


def matching_captures(text: Column, rules: FieldRules) -> Column:
    """Return the ids of the capture rules that fully match the text, in priority order."""
    matches = (
        when(text.rlike(to_fullmatch_pattern(rule.pattern)), rule.rule_id)
        for rule in rules.captures
    )
    return array_compact(array(*matches).cast("array<bigint>"))


@memoize_expression
def apply_to_column(function: RuleFunction, column: str, rules: FieldRules) -> Column:
    """Apply a rule function to the named column."""
    return function(col(column), rules)


def apply_by_field(
    function: RuleFunction,
    rules: RuleSet,
    names: Iterable[str],
    column: str = "raw_text",
) -> Column:
    """Apply a rule function to each row using the rules for its ``field_name``."""
    field_name = col("field_name")
    cases = (
        (field_name == name, apply_to_column(function, column, rules.for_field(name)))
        for name in names
    )
    return first_match(cases, apply_to_column(function, column, FieldRules()))


def _extract(text: Column, rule: CaptureRule) -> Column:
    pattern = to_fullmatch_pattern(rule.pattern)
    groups = [
        regexp_extract(text, pattern, i + 1) for i in range(group_count(rule.pattern))
    ]
    return groups[0] if len(groups) == 1 else concat_ws(rule.joiner, *groups)
