"""Parse and serialize JSON payloads that have no fixed schema."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    map_values,
    parse_json,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from specsift.functions.expressions import null_string, bind_once

# Spark parser options for standard JSON. Two parser limits are not configurable: a payload with
# more than 1,000 nesting levels or a key longer than 50,000 characters cannot be parsed.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
}

TEXT = "text"
JSON_NULL = "json_null"
OBJECT = "object"
ARRAY = "array"
NESTED = (OBJECT, ARRAY)

# Possessive quantifiers prevent a stack overflow in the regex engine on long values.
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_UNQUOTED_SCALAR = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false"
_BRACKET_OR_MARKER = r"(?:[\[{=]|\\u00(?:[57][bB]|3[dD]))"
_NO_MARKER_NEEDED = (
    rf'[^"\dtf-]++|"(?!{_BRACKET_OR_MARKER}){_STRING_CONTENT}"|"{_STRING_CONTENT}"\s*+:'
)
# Matches only well-formed values, never keys, so markers do not affect a payload's validity.
_UP_TO_NEXT_MARKER = rf'\G((?:{_NO_MARKER_NEEDED})*+)(?:"({_STRING_CONTENT})"|({_UNQUOTED_SCALAR})(?!\s*+:))'
_MAY_NEED_MARKER = rf':(?<=["\s]:)\s*+(?:[\[\dtf-]|"{_BRACKET_OR_MARKER})'
_MARKED_VALUE = rf'"=(?<!\\"=)(?:([-+.\w]++)"|({_STRING_CONTENT})("))(?!:)'
_UNQUOTED_VALUE = r':(?!")(?<=["\s]:)\s*+[^"]'


def may_contain_unquoted_value(payload: Column) -> Column:
    """Cheaply pre-check for unquoted values. If false, every value in the payload is a string."""
    return payload.rlike(_UNQUOTED_VALUE)


def members(payload: Column) -> Column:
    """Parse a payload's top-level members into ``array<struct<name, kind, text>>``.

    Returns null unless the payload starts with a complete, strictly valid JSON object. Trailing
    content is ignored, and duplicate keys keep their last value. Unquoted numbers and booleans are
    returned as text in their original format. Strings that look like JSON remain text.
    """
    return transform(map_entries(parse_marked_values(payload)), _entry_to_member)


def parse_marked_values(payload: Column) -> Column:
    """Parse a payload's :func:`members` into a string map, preserving types and number formats.

    Spark reads nested values as JSON text and reformats numbers. To stay lossless in a single
    parse, numbers and booleans at any depth are first rewritten as strings with a leading ``=``
    marker. Strings are marked only if they start with ``{``, ``[`` or ``=``, so most payloads are
    unchanged.
    """
    marked = regexp_replace(payload, _UP_TO_NEXT_MARKER, '$1"=$2$3"')
    preprocessed = when(payload.rlike(_MAY_NEED_MARKER), marked).otherwise(payload)
    return bind_once(
        from_json(preprocessed, "map<string,string>", STRICT_JSON), _deduplicate_keys
    )


def scalar_text(value: Column) -> Column:
    """Return the text of a :func:`parse_marked_values` value, or null if JSON null or nested."""
    return when(value.startswith("="), substr(value, lit(2))).when(
        ~_is_nested(value), value
    )


def strip_markers(json: Column) -> Column:
    """Remove :func:`parse_marked_values` markers from JSON text, restoring the original scalars."""
    return when(
        json.contains('"='), regexp_replace(json, _MARKED_VALUE, "$1$3$2$3")
    ).otherwise(json)


def json_object(values: Column) -> Column:
    """Serialize a map from :func:`parse_marked_values` as a JSON object."""

    def serialize_entry(entry: Column) -> Column:
        value = entry["value"]
        json = when(_is_nested(value), value).otherwise(to_json_string(value))
        return concat(to_json_string(entry["key"]), lit(":"), json)

    # Calling to_json on the whole map is several times faster, but would quote nested values.
    pairs = array_join(transform(map_entries(values), serialize_entry), ",")
    concatenated_json = concat(lit("{"), pairs, lit("}"))
    has_nested = exists(map_values(values), _is_nested)
    return bind_once(
        when(has_nested, concatenated_json).otherwise(to_json(values)), strip_markers
    )


def to_json_string(text: Column) -> Column:
    """Serialize text as a JSON string, and null as JSON null."""
    return btrim(to_json(array(text)), lit("[]"))


def find_member(member_array: Column, name: str) -> Column:
    """Return the member with the given name, or null if there is none."""
    return get(F.filter(member_array, lambda member: member["name"] == name), 0)


def names_of_kind(member_array: Column, *kinds: str) -> Column:
    """Return the names of the :func:`members` of the given kinds. The result is never null."""
    matching = F.filter(member_array, lambda member: member["kind"].isin(*kinds))
    return coalesce(matching["name"], array())


def nested_json(
    values: Mapping[str, Column],
    groups: Mapping[str, Sequence[str]],
    always: Collection[str],
) -> Column:
    """Serialize string columns as a JSON object, nesting each named group one level deep.

    Null fields are omitted unless listed in ``always``, in which case they are written as JSON
    null. A group is written even when empty, and replaces any field with the same name.
    """

    def build_field(name: str) -> Column:
        value = values[name] if name in values else null_string()
        if name in always:
            value = coalesce(value.cast("variant"), parse_json(lit("null")))
        return value.alias(name)

    excluded_names = {*groups, *(name for names in groups.values() for name in names)}
    top_level = [build_field(name) for name in values if name not in excluded_names]
    nested = [
        struct(*map(build_field, names)).alias(group) for group, names in groups.items()
    ]
    return to_json(struct(*top_level, *nested), {"ignoreNullFields": "true"})


def _is_nested(value: Column) -> Column:
    return value.startswith("{") | value.startswith("[")


def _entry_to_member(entry: Column) -> Column:
    value = entry["value"]
    nested_kind = when(value.startswith("{"), OBJECT).when(value.startswith("["), ARRAY)
    kind = nested_kind.when(isnull(value), JSON_NULL).otherwise(TEXT)
    return struct(
        entry["key"].alias("name"), kind.alias("kind"), scalar_text(value).alias("text")
    )


def _deduplicate_keys(values: Column) -> Column:
    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry["name"].eqNullSafe(
                get(sorted_entries, i + 1)["name"]
            ),
        )

    def with_position(member: Column, index: Column) -> Column:
        return struct(
            member["key"].alias("name"), index.alias("at"), member.alias("member")
        )

    last_entries = bind_once(
        sort_array(transform(map_entries(values), with_position)), keep_last_per_key
    )
    has_duplicates = size(array_distinct(map_keys(values))) < size(values)
    return when(has_duplicates, map_from_entries(last_entries["member"])).otherwise(
        values
    )
