"""Expand packed fields, which hold several attributes in one delimited string."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_remove,
    coalesce,
    col,
    inline,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_from_entries,
    size,
    split,
    struct,
    to_json,
    try_element_at,
    when,
)

from specsift.functions import payloads
from specsift.functions.expressions import null_string, memoize_expression, bind_once
from specsift.functions.fields import is_json_null, raw, raw_column_name
from specsift.functions.patterns import character_class, to_search_pattern
from specsift.rules.rule_set import PackedField, RuleSet

_FIELD_TEXTS_TYPE = "array<struct<name:string,text:string>>"
_CANDIDATE_TYPE = "struct<field_name:string,own_text:string,token:string>"


def split_tokens(packed: PackedField, text: Column | None = None) -> Column:
    """Split ``text`` (default: the raw field) on its separators into non-empty, untrimmed tokens."""
    text = raw(packed.name) if text is None else text
    tokens = split(text, character_class(packed.separators))
    return coalesce(array_remove(tokens, ""), array())


def matches_any_pattern(token: Column, patterns: Sequence[str]) -> Column:
    """Return whether the token contains a match for any of the patterns."""
    return reduce(
        or_, (token.rlike(to_search_pattern(pattern)) for pattern in patterns)
    )


def expand(records: DataFrame, packed_fields: Iterable[PackedField]) -> DataFrame:
    """Assign the tokens of packed fields to their target fields and clear the packed fields.

    Each target gets its last matching token in full, overwriting any existing value, including
    JSON null. One token can populate several targets; unmatched tokens are dropped.
    """
    token_columns, updates = _build_expansion_columns(tuple(packed_fields))
    return records.withColumns(token_columns).withColumns(updates).drop(*token_columns)


def expand_payload(
    messages: DataFrame, packed_fields: Iterable[PackedField]
) -> DataFrame:
    """Apply :func:`expand` to the JSON ``payload`` column, preserving fields that have no rules.

    All values are serialized as strings or JSON null. A packed field that is JSON null is kept. The
    payload becomes null if it cannot be parsed or contains a nested object or array.
    """
    packed_fields = list(packed_fields)

    def expand_members(members: Column) -> Column:
        target_tokens = {}
        for packed in packed_fields:
            tokens = split_tokens(
                packed, payloads.find_member(members, packed.name)["text"]
            )
            target_tokens |= {
                name: _last_matching_token(tokens, p)
                for name, p in packed.targets.items()
            }
        candidates = array(
            *(struct(lit(name), token) for name, token in target_tokens.items())
        )
        matches = F.filter(
            candidates.cast(_FIELD_TEXTS_TYPE), lambda entry: entry["text"].isNotNull()
        )
        is_flat = size(payloads.names_of_kind(members, *payloads.NESTED)) == 0
        return when(
            is_flat, bind_once(matches, lambda targets: merge_targets(members, targets))
        )

    def merge_targets(members: Column, targets: Column) -> Column:
        def should_keep(name: Column, text: Column) -> Column:
            is_unpacked = (
                name.isin([packed.name for packed in packed_fields]) & text.isNotNull()
            )
            return ~is_unpacked & ~array_contains(targets["name"], name)

        unchanged = map_filter(
            map_from_arrays(members["name"], members["text"]), should_keep
        )
        return to_json(map_concat(unchanged, map_from_entries(targets)))

    return messages.withColumn(
        "payload", bind_once(payloads.members(col("payload")), expand_members)
    )


def get_expansion_candidates(
    records: DataFrame, rules: RuleSet, names: Iterable[str], *keep_cols: str
) -> DataFrame:
    """Return the candidate values for expansion, one row per record and field name.

    The columns are ``keep_cols``, ``field_name``, the original value ``own_text`` and the ``token``
    that overwrites it.
    """
    token_columns, target_tokens = _build_token_columns(rules.packed_fields.values())
    candidates = (
        struct(lit(name), raw(name), target_tokens.get(name, null_string())).cast(
            _CANDIDATE_TYPE
        )
        for name in names
    )
    exploded = inline(array(*candidates).cast(f"array<{_CANDIDATE_TYPE}>"))
    return records.withColumns(token_columns).select(*keep_cols, exploded)


@memoize_expression
def _build_expansion_columns(
    packed_fields: tuple[PackedField, ...],
) -> tuple[dict[str, Column], ...]:
    """Build the token array columns and the column updates that expansion applies."""
    token_columns, target_tokens = _build_token_columns(packed_fields)
    cleared = {raw_column_name(packed.name): null_string() for packed in packed_fields}
    populated = {
        raw_column_name(name): coalesce(token, raw(name))
        for name, token in target_tokens.items()
    }
    # Tokenize separately here, so a job that reads no target only splits rows with a JSON null.
    overwritten_nulls = (
        when(
            is_json_null(target)
            & _last_matching_token(split_tokens(packed), patterns).isNotNull(),
            target,
        )
        for packed in packed_fields
        for target, patterns in packed.targets.items()
    )
    nulls = col("null_names")
    remaining_nulls = when(
        size(nulls) > 0, array_except(nulls, array(*overwritten_nulls))
    )
    return token_columns, cleared | populated | {
        "null_names": remaining_nulls.otherwise(nulls)
    }


def _build_token_columns(
    packed_fields: Iterable[PackedField],
) -> tuple[dict[str, Column], ...]:
    """Build the token array columns and the expression that selects each target's token."""
    token_columns, target_tokens = {}, {}
    for packed in packed_fields:
        column = f"tokens_of_{raw_column_name(packed.name)}"
        token_columns[column] = split_tokens(packed)
        for target, patterns in packed.targets.items():
            target_tokens[target] = _last_matching_token(col(column), patterns)
    return token_columns, target_tokens


def _last_matching_token(tokens: Column, patterns: Sequence[str]) -> Column:
    matches = F.filter(tokens, lambda token: matches_any_pattern(token, patterns))
    return try_element_at(matches, lit(-1))
