"""Record types: the definitions that differ between kinds of listing.

A record type defines the validation checks, and its rule profile defines expansion and nesting.
Decoding, key generation and normalization are shared by all record types.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from specsift.functions.text import snake_case
from specsift.rules.checks import Check, all_of, any_of, at_least

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RecordType:
    """The fields, validation checks and custom transforms for one kind of record.

    Attributes:
        name: The name of the record type and of its default rule profile.
        fields: The payload fields that become columns of the flat table, in order.
        passthrough: Fields that are copied verbatim and always published, as null if missing.
        first_check: Validates the raw record. A field counts as present regardless of its value.
        last_check: Validates the normalized record. Only fields with clean values count.
        key_field: The field that is hashed to produce the record key.
        before_normalizing: Optional transform on the raw columns, for logic rules cannot express.
        after_normalizing: Optional transform on the clean columns, applied before ``last_check``.
    """

    name: str
    fields: tuple[str, ...]
    passthrough: tuple[str, ...]
    first_check: Check
    last_check: Check
    key_field: str = "URL"
    before_normalizing: Step | None = None
    after_normalizing: Step | None = None

    @property
    def columns(self) -> dict[str, str]:
        """Mapping from flat table column names to payload field names."""
        return {snake_case(name): name for name in self.fields}


IDENTITY_FIELDS = ("Category", "URL", "FoundTime", "ModelNumber", "Price")
CORE_SPEC_FIELDS = ("ScreenSize", "Resolution", "ResponseTime", "RefreshRate")
CORE_SPECS = tuple(snake_case(name) for name in CORE_SPEC_FIELDS)
ENOUGH_CORE_SPECS = at_least(2, *CORE_SPEC_FIELDS)

# Fields of the two nested groups in a display record, in output order.
STAND_FIELDS = (
    "VesaMount",
    "RemovableStand",
    "HeightAdjustment",
    "PivotAdjustment",
    "SwivelAdjustment",
    "TiltAdjustment",
    "ForwardTilt",
    "BackwardTilt",
    "LeftSwivel",
    "RightSwivel",
)
PORT_FIELDS = ("VGA", "DVI", "HDMI", "DisplayPort")

DISPLAY = RecordType(
    name="display",
    fields=(
        "Category",
        "Brand",
        *CORE_SPEC_FIELDS,
        "PanelType",
        "AdaptiveSync",
        "FoundTime",
        "URL",
        "ModelNumber",
        "AspectRatio",
        "PixelPitch",
        "PixelDensity",
        "Brightness",
        "Curvature",
        "DisplayArea",
        "Price",
        *STAND_FIELDS,
        *PORT_FIELDS,
    ),
    passthrough=IDENTITY_FIELDS,
    first_check=all_of("URL", "Brand", "ModelNumber", "FoundTime"),
    last_check=ENOUGH_CORE_SPECS,
)

# Alternative display profiles: the proposed next version of the rules, and human-readable labels.
NEXT_DISPLAY_PROFILE = "display_next"
PRESENTATION_PROFILE = "presentation"

DRIVE = RecordType(
    name="drive",
    fields=(
        *IDENTITY_FIELDS,
        "Brand",
        "Capacity",
        "Interface",
        "FormFactor",
        "ReadSpeed",
        "WriteSpeed",
        "Cache",
        "Encryption",
    ),
    passthrough=IDENTITY_FIELDS,
    first_check=all_of("URL", "ModelNumber", "FoundTime"),
    last_check=all_of("Capacity", any_of("Interface", "FormFactor")),
)

RECORD_TYPES = {record_type.name: record_type for record_type in (DISPLAY, DRIVE)}
