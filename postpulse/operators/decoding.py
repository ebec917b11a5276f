"""Decoding raw messages into typed posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.geo import exact_point
from postpulse.functions.wire import parse_json_object, decode_utf8
from postpulse.operators.projection import with_columns_no_pushdown
from postpulse.sources.tables import PLACE_TYPE, POINT_TYPE

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"

# Payload schema: the required post fields, and the source field and type of each optional column.
_POST_FIELDS = "text: STRING, user: STRUCT<screen_name: STRING>"
_OPTIONAL_FIELDS = {
    "post_id": ("id", "BIGINT"),
    "ts": ("timestamp_ms", "STRING"),
    "lang": ("lang", "STRING"),
    "full_text": ("extended", "STRUCT<full_text: STRING>"),
    "coordinates": ("coordinates", POINT_TYPE),
    "place": ("place", PLACE_TYPE),
    "limit_notice": ("limit", "STRING"),
}


def decode_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Parse `msg_value` and add `reject_reason`, `screen_name`, `text` and optional `columns`.

    `reject_reason` is `malformed` unless the value is one complete JSON object in UTF-8,
    `missing_field` if the author or text is missing, and null for a valid post. The other columns
    are populated whenever their fields are present, even in rejected messages.

    The optional columns are `post_id`, `ts`, `lang`, `full_text`, `coordinates` and `place`, as in
    the posts table, and `limit_notice`. The parser skips fields that were not requested.
    """
    requested_fields = {name: _OPTIONAL_FIELDS[name] for name in columns}
    schema = ", ".join(
        [
            _POST_FIELDS,
            *(f"{field}: {dtype}" for field, dtype in requested_fields.values()),
        ]
    )
    parsed = with_columns_no_pushdown(
        messages, _post=parse_json_object(decode_utf8("msg_value"), schema)
    )

    post = F.col("_post")
    author = post["user"]["screen_name"]
    is_incomplete = author.isNull() | post["text"].isNull()
    column_exprs = {
        "reject_reason": F.when(post.isNull(), MALFORMED).when(
            is_incomplete, MISSING_FIELD
        ),
        "screen_name": author,
        "text": post["text"],
        **{name: post[field] for name, (field, _) in requested_fields.items()},
    }
    if "ts" in column_exprs:
        column_exprs["ts"] = _parse_event_time(column_exprs["ts"], F.col("msg_ts"))
    if "full_text" in column_exprs:
        column_exprs["full_text"] = column_exprs["full_text"]["full_text"]
    return parsed.withColumns(column_exprs).drop("_post")


def _parse_event_time(timestamp_ms: Column, arrival_ts: Column) -> Column:
    """Parse the event time, capped at the arrival time. Use the arrival time if parsing fails.

    Without the cap, one post dated years ahead would empty every window.
    """
    millis = F.when(timestamp_ms.rlike(r"\A[0-9]+\z"), timestamp_ms.try_cast("long"))
    event_micros = F.try_multiply(millis, F.lit(1000))
    return F.timestamp_micros(F.least(event_micros, F.unix_micros(arrival_ts)))


def is_accepted() -> Column:
    """Return whether a decoded row has no `reject_reason`."""
    return F.col("reject_reason").isNull()


def null_if_rejected(*names: str) -> list[Column]:
    """Return the named columns, set to null in rejected rows."""
    return [F.when(is_accepted(), F.col(name)).alias(name) for name in names]


def typed_posts(messages: DataFrame) -> DataFrame:
    """Return one flat row per message: the post and its exact coordinates, or a reject reason."""
    decoded = decode_messages(messages, "post_id", "ts", "lang", "coordinates")
    with_coordinates = decoded.select("*", *exact_point().named())
    fields = null_if_rejected(
        "post_id", "ts", "screen_name", "lang", "text", "lon", "lat"
    )
    return with_coordinates.select("msg_id", "topic", "reject_reason", *fields)
