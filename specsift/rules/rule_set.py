"""The rules of one profile: labels, captures, expansions and groups."""

from __future__ import annotations

import dataclasses
import json
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import count
from pathlib import Path
from typing import Any, NamedTuple

from specsift.functions.patterns import group_count

STARTER_DISPLAY_FILE = Path(__file__).with_name("starter_display.json")


class LabelRule(NamedTuple):
    """Makes ``label`` a candidate for any text that contains a match for ``pattern``."""

    rule_id: int
    field_name: str
    label: str
    pattern: str


class CaptureRule(NamedTuple):
    """Extracts the capture groups of ``pattern`` on a full match and joins them with ``joiner``."""

    rule_id: int
    field_name: str
    pattern: str
    joiner: str = " "


class ExpandRule(NamedTuple):
    """Copies a ``packed_field`` token that contains a match for ``pattern`` to ``target_field``."""

    rule_id: int
    packed_field: str
    separators: str
    pattern: str
    target_field: str


class GroupRule(NamedTuple):
    """Nests a field under a named group in the output record."""

    rule_id: int
    group_name: str
    field_name: str


@dataclasses.dataclass(frozen=True)
class FieldRules:
    """The capture and label rules for one field, each in priority order (first match wins)."""

    captures: tuple[CaptureRule, ...] = ()
    labels: tuple[LabelRule, ...] = ()

    @classmethod
    def ranked(
        cls, captures: Iterable[CaptureRule], labels: Iterable[LabelRule]
    ) -> FieldRules:
        """Rank captures by descending rule ID, and labels by descending label length.

        Capture patterns without a capture group have nothing to extract, so they are dropped.
        """
        valid_captures = (rule for rule in captures if group_count(rule.pattern))
        return cls(
            captures=tuple(sorted(valid_captures, key=lambda rule: -rule.rule_id)),
            labels=tuple(
                sorted(labels, key=lambda rule: (-len(rule.label), rule.rule_id))
            ),
        )


@dataclasses.dataclass(frozen=True)
class PackedField:
    """A delimited multi-attribute field, with the patterns that map its tokens to target fields."""

    name: str
    separators: str
    targets: Mapping[str, tuple[str, ...]] = dataclasses.field(hash=False)


class RuleSet:
    """A complete set of rules, indexed by the field they apply to."""

    def __init__(
        self,
        labels: Iterable[LabelRule] = (),
        captures: Iterable[CaptureRule] = (),
        expansions: Iterable[ExpandRule] = (),
        groups: Iterable[GroupRule] = (),
    ) -> None:
        labels_by_field = _group_by_attribute(labels, "field_name")
        captures_by_field = _group_by_attribute(captures, "field_name")
        self.label_fields = tuple(labels_by_field)
        self.capture_fields = tuple(captures_by_field)
        self.ruled_fields = tuple(labels_by_field | captures_by_field)
        self.packed_fields = {
            name: _build_packed_field(name, rules)
            for name, rules in _group_by_attribute(expansions, "packed_field").items()
        }
        self.groups = {
            name: tuple(dict.fromkeys(rule.field_name for rule in rules))
            for name, rules in _group_by_attribute(groups, "group_name").items()
        }
        self._by_field = {
            name: FieldRules.ranked(
                captures_by_field.get(name, ()), labels_by_field.get(name, ())
            )
            for name in self.ruled_fields
        }

    def for_field(self, name: str) -> FieldRules:
        """Return the rules for a field, or an empty ``FieldRules`` if it has none."""
        return self._by_field.get(name, FieldRules())

    @property
    def target_fields(self) -> tuple[str, ...]:
        """Names of the fields that expansion can populate."""
        packed_fields = self.packed_fields.values()
        return tuple(
            dict.fromkeys(name for packed in packed_fields for name in packed.targets)
        )

    @property
    def expansion_fields(self) -> tuple[str, ...]:
        """Names of all fields that expansion reads or writes."""
        return (*self.packed_fields, *self.target_fields)

    @classmethod
    def from_dict(cls, spec: Mapping[str, Any]) -> RuleSet:
        """Build a rule set from a nested mapping structured like ``starter_display.json``.

        Rule IDs are assigned in definition order.
        """
        rule_ids = count(1)
        fields = spec.get("fields", {})
        return cls(
            labels=[
                LabelRule(next(rule_ids), name, label, pattern)
                for name, field in fields.items()
                for label, patterns in field.get("labels", {}).items()
                for pattern in _as_list(patterns)
            ],
            captures=[
                CaptureRule(next(rule_ids), name, pattern, field.get("joiner", " "))
                for name, field in fields.items()
                for pattern in _as_list(field.get("captures", []))
            ],
            expansions=[
                ExpandRule(next(rule_ids), name, packed["separators"], pattern, target)
                for name, packed in spec.get("packed", {}).items()
                for target, patterns in packed["targets"].items()
                for pattern in _as_list(patterns)
            ],
            groups=[
                GroupRule(next(rule_ids), group, name)
                for group, names in spec.get("groups", {}).items()
                for name in _as_list(names)
            ],
        )

    @classmethod
    def from_file(cls, path: str | Path) -> RuleSet:
        """Read a rule set from a JSON file; see :meth:`from_dict`."""
        return cls.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))


def starter_display_rules() -> RuleSet:
    """Load the bundled monitor and television rules, for teams without rule tables yet."""
    return RuleSet.from_file(STARTER_DISPLAY_FILE)


def _group_by_attribute(rules: Iterable[Any], attribute: str) -> dict[str, list[Any]]:
    groups = defaultdict(list)
    for rule in sorted(rules, key=lambda rule: rule.rule_id):
        groups[getattr(rule, attribute)].append(rule)
    return dict(groups)


def _build_packed_field(name: str, rules: list[ExpandRule]) -> PackedField:
    if len({frozenset(rule.separators) for rule in rules}) > 1:
        raise ValueError(f"packed field {name!r} is declared with different separators")
    targets = {
        target: tuple(rule.pattern for rule in target_rules)
        for target, target_rules in _group_by_attribute(rules, "target_field").items()
    }
    return PackedField(name, rules[0].separators, targets)


def _as_list(value: str | list[str]) -> list[str]:
    return [value] if isinstance(value, str) else value
