"""Encode and decode the compact detection format: ``|``-delimited tokens with no escaping."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat_ws,
    greatest,
    least,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)

from floorstream.functions import ColumnOrName, is_true, struct_of
from floorstream.functions.geometry import CORNERS, is_valid_measurement

# The two layouts are distinguished by token count. Positions are formatted as ``x,y``.
SHORT_LAYOUT = "id|tlx|tly|brx|bry|type|#|local|world|confidence".split("|")
FULL_LAYOUT = (
    "event|id|confidence|tlx|tly|brx|bry|direction|orientation|type|#|local|world"
).split("|")

_STRING_FIELDS = ("id", "type", "event")
_ANGLE_FIELDS = ("direction", "orientation")
_POSITION_FIELDS = ("local", "world")
_COORDINATE_FIELDS = ("local_x", "local_y", "world_x", "world_y")
_NUMBER_PATTERN = r"(?:[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?)?"
_INT_LIMIT = 2**31


def encode_detection(detection: Column) -> Column:
    """Encode a detection in the full layout. Missing and invalid values become empty tokens."""
    tokens = {
        "event": detection["event_type"]["type"],
        "id": detection["id"],
        "confidence": lit(""),
        "type": detection["type"],
        "#": lit("#"),
        **{name: detection["bbox"][name].cast("string") for name in CORNERS},
        **{name: _format_decimal(detection[name]) for name in _ANGLE_FIELDS},
        **{
            name: _format_position(detection[f"{name}_coordinates"])
            for name in _POSITION_FIELDS
        },
    }
    ordered_tokens = array(*(tokens[name] for name in FULL_LAYOUT))
    return when(
        detection.isNotNull(), array_join(ordered_tokens, "|", null_replacement="")
    )


def token_count(encoded: ColumnOrName) -> Column:
    """Count the tokens in a compact string."""
    return octet_length(encoded) - octet_length(replace(encoded, lit("|"))) + 1


def decode_detections(encoded: ColumnOrName) -> Column:
    """Decode an array of compact strings into detection structs. Malformed strings become null.

    A valid string matches one of the layouts, with finite decimal numbers and corners that fit in
    32 bits after truncation. Empty tokens and fields missing from the layout become null.
    """
    # Use one transform per step so each string is split, and each number parsed, only once.
    return transform(
        transform(transform(encoded, _extract_tokens), _parse_tokens), _build_detection
    )


def _format_decimal(value: Column) -> Column:
    return when(
        is_valid_measurement(value), value.cast("decimal(18, 6)").cast("string")
    ).otherwise("")


def _format_position(position: Column) -> Column:
    return concat_ws(
        ",", _format_decimal(position["x"]), _format_decimal(position["y"])
    )


def _build_layout_regex(layout: list[str]) -> str:
    """Build a regex matching well-formed strings of a layout, with one capture group per token."""
    patterns = {
        **dict.fromkeys(CORNERS + _ANGLE_FIELDS, _NUMBER_PATTERN),
        **dict.fromkeys(_POSITION_FIELDS, f"{_NUMBER_PATTERN},{_NUMBER_PATTERN}"),
    }
    groups = r"\|".join(f"({patterns.get(name, '[^|]*')})" for name in layout)
    return rf"\A{groups}\z"


def _extract_tokens(text: Column) -> Column:
    """Split a string into tokens in full-layout order, or return null if it is malformed."""
    short_regex = _build_layout_regex(SHORT_LAYOUT)
    full_regex = _build_layout_regex(FULL_LAYOUT)
    group_refs = {name: f"${index}" for index, name in enumerate(SHORT_LAYOUT, start=1)}
    expanded = regexp_replace(
        text, short_regex, "|".join(group_refs.get(name, "") for name in FULL_LAYOUT)
    )
    return split(
        when(text.rlike(full_regex), text).when(text.rlike(short_regex), expanded),
        r"\|",
    )


def _parse_tokens(tokens: Column) -> Column:
    """Parse tokens into a flat struct of strings and doubles."""
    fields = {name: tokens[index] for index, name in enumerate(FULL_LAYOUT)}
    numeric_fields = {name: fields[name] for name in CORNERS + _ANGLE_FIELDS}
    for name in _POSITION_FIELDS:
        numeric_fields[f"{name}_x"] = substring_index(fields[name], ",", 1)
        numeric_fields[f"{name}_y"] = substring_index(fields[name], ",", -1)
    values = struct_of(
        **{name: when(fields[name] != "", fields[name]) for name in _STRING_FIELDS},
        **{
            name: when(text != "", text.try_cast("double"))
            for name, text in numeric_fields.items()
        },
    )
    return when(tokens.isNotNull(), values)


def _build_detection(values: Column) -> Column:
    corners = {name: values[name] for name in CORNERS}
    max_magnitude = greatest(
        *(F.abs(values[name]) for name in _ANGLE_FIELDS + _COORDINATE_FIELDS)
    )
    has_overflow = (
        (greatest(*corners.values()) >= _INT_LIMIT)
        | (least(*corners.values()) <= -_INT_LIMIT - 1)
        | (max_magnitude == float("inf"))
    )
    event = struct_of(id=lit(None).cast("string"), type=values["event"])
    detection = struct_of(
        **{name: values[name] for name in ("id", *_ANGLE_FIELDS, "type")},
        local_coordinates=struct_of(x=values["local_x"], y=values["local_y"]),
        world_coordinates=struct_of(x=values["world_x"], y=values["world_y"]),
        event_type=when(values["event"].isNotNull(), event),
        bbox=struct_of(
            **{name: corner.cast("int") for name, corner in corners.items()}
        ),
    )
    return when(values.isNotNull() & ~is_true(has_overflow), detection)
