"""The cleaning pipeline.

::

    decode -> first check -> key -> expand -> normalize -> last check -> nest -> accepted
                   |                                            |
                   +---------------> rejected <-----------------+

Every step is a built-in row-level expression, so the plan needs no shuffle or Python worker and is
the same for batch and streaming. Only the fields that determine the outcome are normalized before
it is computed, so filtering on the outcome skips normalizing the other fields of discarded rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    lit,
    size,
    struct,
    when,
)

from specsift.functions.expressions import struct_pushdown_barrier, pushdown_barrier
from specsift.functions.fields import clean, hashed_key, is_present, is_resolved, raw
from specsift.functions.payloads import nested_json
from specsift.operators.decode import decode, string_struct
from specsift.operators.expand import expand
from specsift.operators.normalize import (
    has_nested_value,
    normalize,
    null_fields_with_rules,
)
from specsift.plans import outcomes
from specsift.rules.record_types import RecordType
from specsift.rules.rule_set import RuleSet


@dataclass(frozen=True)
class Cleaner:
    """Cleans messages of one record type using a rule set.

    Messages are rows with the string columns ``msg_key`` and ``payload``. Each produces exactly one
    output row, and any other columns are passed through.
    """

    record_type: RecordType
    rules: RuleSet

    def table(
        self,
        messages: DataFrame,
        columns: Iterable[str] | None = None,
        raw_texts: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add ``outcome``, ``listing_key`` and one column per clean field.

        Args:
            messages: A batch or streaming DataFrame of messages.
            columns: The record type's columns to add (default: all). Selecting a subset avoids
                parsing and resolving the rest.
            raw_texts: Extra columns to add, each mapped to the payload field whose raw text it holds
                after expansion. Unlike clean fields, these are populated regardless of the outcome.
        """
        fields, raw_texts = self._fields_of(columns), raw_texts or {}
        records = decode(
            messages, [*self.names_read(fields.values()), *raw_texts.values()]
        )
        raw_columns = (raw(name).alias(column) for column, name in raw_texts.items())
        cleaned = self.table_of_records(records, fields)
        return cleaned.select(
            *messages.columns, "outcome", "listing_key", *fields, *raw_columns
        )

    def table_of_records(self, records: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Like :meth:`table`, but takes decoded records and keeps their intermediate columns."""
        fields = self._fields_of(columns)
        normalized = self._normalize_rest(self.assess(records), fields.values())
        if not fields:
            return normalized
        values = when(outcomes.is_normalized(), struct(*map(clean, fields.values())))
        return normalized.select("*", struct_pushdown_barrier(values, fields))

    def envelopes(self, messages: DataFrame) -> DataFrame:
        """Build output envelopes: ``outcome``, ``listing_key``, ``payload`` and ``raw_payload``.

        ``payload`` is the nested JSON for normalized records, the original payload for early
        rejects, and null otherwise. All rejects keep their original payload in ``raw_payload``.
        """
        carried = [
            column
            for column in messages.columns
            if column not in ("msg_key", "payload")
        ]
        return self.envelopes_of_records(decode(messages, self.names_read()), carried)

    def envelopes_of_records(
        self, records: DataFrame, carried: Sequence[str]
    ) -> DataFrame:
        """Like :meth:`envelopes`, but takes records already decoded with :meth:`names_read`."""
        values = {name: clean(name) for name in self._published_fields}
        nested_payload = nested_json(
            values, self.rules.groups, always=self.record_type.passthrough
        )
        outcome = col("outcome")
        raw_payload = col("payload")
        payload = when(outcomes.is_normalized(), nested_payload).when(
            outcome.isin(*outcomes.EARLY_REJECTS), raw_payload
        )
        return self._normalize_rest(self.assess(records), values).select(
            *carried,
            "outcome",
            "listing_key",
            payload.alias("payload"),
            when(outcome != outcomes.ACCEPTED, raw_payload).alias("raw_payload"),
        )

    def unpack(
        self, envelopes: DataFrame, columns: Iterable[str] | None = None
    ) -> DataFrame:
        """Parse the nested JSON of published envelopes and add the flat columns of :meth:`table`."""
        fields = self._fields_of(columns)
        schema = string_struct(
            name for name in fields.values() if name not in self.rules.groups
        )
        parent_structs = dict.fromkeys(fields.values(), col("_record"))
        for group, members in self.rules.groups.items():
            selected_fields = [name for name in members if name in parent_structs]
            if selected_fields:
                schema.add(group, string_struct(selected_fields))
                parent_structs.update(
                    dict.fromkeys(selected_fields, col("_record")[group])
                )
        parsed = from_json(when(outcomes.is_normalized(), col("payload")), schema)
        return envelopes.withColumn("_record", pushdown_barrier(parsed)).select(
            *envelopes.columns,
            *(
                parent_structs[name][name].alias(column)
                for column, name in fields.items()
            ),
        )

    def assess(self, records: DataFrame) -> DataFrame:
        """Validate and expand decoded records, adding ``outcome`` and ``listing_key``."""
        record_type = self.record_type
        passes_first_check = coalesce(
            record_type.first_check.holds(is_present), lit(False)
        )
        pre_expansion_columns = {
            "_admitted": col("readable") & passes_first_check,
            "_hash": hashed_key(record_type.key_field),
        }
        records = expand(
            records.withColumns(pre_expansion_columns),
            self.rules.packed_fields.values(),
        )
        if record_type.before_normalizing:
            records = records.transform(record_type.before_normalizing)
        records = normalize(
            records, self.rules, self._deciding_fields, record_type.passthrough
        )
        if record_type.after_normalizing:
            records = records.transform(record_type.after_normalizing)

        outcome = (
            when(~col("readable"), outcomes.MALFORMED_JSON)
            .when(~col("_admitted"), outcomes.MISSING_REQUIRED)
            .when(has_nested_value(), outcomes.NON_SCALAR_VALUE)
            .when(size(null_fields_with_rules(self.rules)) > 0, outcomes.NULL_VALUE)
            .when(record_type.last_check.holds(is_resolved), outcomes.ACCEPTED)
            .otherwise(outcomes.TOO_FEW_FIELDS)
        )
        listing_key = expr("IF(_admitted, _hash, msg_key) AS listing_key")
        return records.select(
            "*", listing_key, pushdown_barrier(outcome).alias("outcome")
        )

    def names_read(self, fields: Iterable[str] | None = None) -> list[str]:
        """Return the payload fields needed to validate a message and clean ``fields`` (default: all)."""
        return [
            self.record_type.key_field,
            *self.record_type.first_check.names,
            *self.rules.expansion_fields,
            *self._deciding_fields,
            *(self._published_fields if fields is None else fields),
        ]

    @property
    def known_names(self) -> list[str]:
        """The payload fields that can contribute to the output. All others are silently dropped."""
        rules = self.rules
        return sorted(
            {*rules.ruled_fields, *rules.packed_fields, *self.record_type.passthrough}
        )

    @property
    def _published_fields(self) -> tuple[str, ...]:
        names = (
            *self.record_type.fields,
            *self.record_type.passthrough,
            *self.rules.ruled_fields,
        )
        return tuple(dict.fromkeys(names))

    @property
    def _deciding_fields(self) -> tuple[str, ...]:
        """The fields that can affect the outcome. A record type's hooks may read any field."""
        record_type = self.record_type
        has_hooks = record_type.before_normalizing or record_type.after_normalizing
        return (
            *record_type.last_check.names,
            *(self._published_fields if has_hooks else ()),
        )

    def _fields_of(self, columns: Iterable[str] | None) -> dict[str, str]:
        column_to_field = self.record_type.columns
        return (
            column_to_field
            if columns is None
            else {column: column_to_field[column] for column in columns}
        )

    def _normalize_rest(self, records: DataFrame, fields: Iterable[str]) -> DataFrame:
        remaining_fields = [
            name for name in fields if name not in self._deciding_fields
        ]
        return normalize(
            records, self.rules, remaining_fields, self.record_type.passthrough
        )
