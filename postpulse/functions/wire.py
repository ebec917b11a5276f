"""Wire formats for posts, sentiment messages, server-sent events (SSE) and leaderboard payloads."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.basic import ColumnOrName, bind, to_column
from postpulse.settings import WIRE_FORMATS, require_choice

FEED_FIELDS = ("lon", "lat", "polarity", "sentiment")

# Sentiment message template for each wire format.
_FEED_LAYOUTS = {
    "tuple": "([%s, %s], (%s, '%s'))",
    "json": '{"lon":%s,"lat":%s,"polarity":%s,"sentiment":"%s"}',
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = secrets.randbits(63)
_FRAME_START, _FRAME_END = "data:", "\n\n"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def decode_utf8(value: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(to_column(value).cast("string"))


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse `fields` from text that is exactly one JSON object; return null for anything else.

    `from_json` alone ignores content after the first value and reports type mismatches the same
    way as syntax errors. Wrapping the text in an array with a trailing sentinel solves both: the
    sentinel is the second element only if the object is complete and has no trailing content.
    The sentinel value is random, so the input cannot spoof it.
    """

    def unwrap_if_valid(items: Column) -> Column:
        is_valid = (F.size(items) == 2) & (F.get(items, 1)["_end"] == _END_SENTINEL)
        return F.when(is_valid, F.get(items, 0))

    json_array = F.concat(
        F.lit("["), to_column(text), F.lit(f',{{"_end":{_END_SENTINEL}}}]')
    )
    schema = f"ARRAY<STRUCT<{fields}, _end: BIGINT>>"
    return bind(F.from_json(json_array, schema, _STRICT_JSON), unwrap_if_valid)


def decimal_text(number: ColumnOrName) -> Column:
    """Format a number with one to six decimal places and no exponent: `1.0`, `-0.00005`."""
    trimmed = F.regexp_replace(
        F.format_string("%.6f", to_column(number)), "0{1,5}$", ""
    )
    return F.regexp_replace(trimmed, r"^-0\.0$", "0.0")


def parse_number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a DOUBLE; null for anything else, such as `nan`."""
    return F.when(
        to_column(text).rlike(_NUMBER_PATTERN), to_column(text).try_cast("double")
    )


def encode_feed(wire_format: str, rounded: bool = False) -> Column:
    """Serialize the `lon`, `lat`, `polarity` and `sentiment` columns as a sentiment message.

    Numbers round-trip exactly, unless `rounded` is set, which formats them with `decimal_text`.
    """
    require_choice("wire_format", wire_format, WIRE_FORMATS)
    *numeric_fields, label_field = FEED_FIELDS
    formatted = (
        decimal_text(name) if rounded else F.col(name).cast("string")
        for name in numeric_fields
    )
    return F.format_string(_FEED_LAYOUTS[wire_format], *formatted, label_field)


def split_feed(message: ColumnOrName, wire_format: str) -> Column:
    """Split a sentiment message into an array of strings in `FEED_FIELDS` order."""
    require_choice("wire_format", wire_format, WIRE_FORMATS)
    if wire_format == "tuple":
        return F.split(F.regexp_replace(message, r"[()\[\]{}']+", ""), ",")
    fields = parse_json_object(
        message, ", ".join(f"{name}: STRING" for name in FEED_FIELDS)
    )
    return bind(fields, lambda parsed: F.array(*(parsed[name] for name in FEED_FIELDS)))


def encode_sse_frame(text: ColumnOrName) -> Column:
    """Encode a message as one frame of a `text/event-stream` response."""
    return F.concat(F.lit(_FRAME_START), to_column(text), F.lit(_FRAME_END))


def decode_sse_frame(frame: ColumnOrName) -> Column:
    """Extract the message from a frame produced by `encode_sse_frame`."""
    payload_length = F.length(frame) - len(_FRAME_START + _FRAME_END)
    return F.substring(frame, len(_FRAME_START) + 1, payload_length)


def board_payload(labels: ColumnOrName, counts: ColumnOrName) -> Column:
    """Build the JSON for a polling dashboard. Null arrays (no leaderboard yet) become empty."""
    return F.to_json(
        F.struct(
            F.coalesce(labels, F.array()).alias("Label"),
            F.coalesce(counts, F.array()).alias("Count"),
        )
    )
