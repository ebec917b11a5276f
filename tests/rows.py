"""Helpers for building input rows. All accounts and texts in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

START = datetime(2024, 3, 9, tzinfo=timezone.utc)
HOUR = 3600
DAY = 24 * HOUR

CITY_POINT = [-0.1276, 51.5072]
CITY_RING = [[-0.25, 51.25], [-0.25, 51.75], [0.0, 51.75], [0.0, 51.25]]

_TIMESTAMP = pa.timestamp("us", "UTC")
_ID = pa.int64()
_TEXT = pa.string()
_NUMBERS = pa.list_(pa.float64())
_BOUNDING_BOX = pa.struct({"coordinates": pa.list_(pa.list_(_NUMBERS))})
_TABLE_SCHEMAS = {
    "posts": {
        "post_id": _ID,
        "ts": _TIMESTAMP,
        "received_at": _TIMESTAMP,
        **dict.fromkeys(("screen_name", "lang", "text", "full_text"), _TEXT),
        "coordinates": pa.struct({"coordinates": _NUMBERS}),
        "place": pa.struct(
            {"full_name": _TEXT, "place_type": _TEXT, "bounding_box": _BOUNDING_BOX}
        ),
    },
    "feed_lines": {"line_id": _ID, "received_at": _TIMESTAMP, "payload": _TEXT},
    "topic_messages": {
        "msg_id": _ID,
        "topic": _TEXT,
        **dict.fromkeys(("msg_key", "msg_value"), pa.binary()),
        "msg_ts": _TIMESTAMP,
    },
    "map_messages": {"msg_id": _ID, "msg_value": _TEXT, "msg_ts": _TIMESTAMP},
    "board_pushes": {
        "push_id": _ID,
        "received_at": _TIMESTAMP,
        "endpoint": _TEXT,
        "label_list": pa.list_(_TEXT),
        "count_list": pa.list_(_ID),
    },
    "film_reviews": {"review_id": _ID, "text": _TEXT, "label": _TEXT},
    "lexicon": {"word": _TEXT, "role": _TEXT, "weight": pa.int32()},
    "areas": {
        "area_id": _ID,
        "area_name": _TEXT,
        **dict.fromkeys(("west", "south", "east", "north"), pa.float64()),
        "languages": pa.list_(_TEXT),
    },
}

LEXICON = [
    ("wonderful", "polar", 100),
    ("good", "polar", 60),
    ("fine", "polar", 11),
    ("okay", "polar", 10),
    ("plain", "polar", 0),
    ("dull", "polar", -10),
    ("slow", "polar", -30),
    ("bad", "polar", -60),
    ("awful", "polar", -100),
    ("unweighed", "polar", None),
    ("very", "intensifier", 130),
    ("utterly", "intensifier", None),
    ("not", "negator", None),
    ("isn't", "negator", None),
]


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def make_post(
    post_id: int,
    text: str | None = "",
    ts: float = 0,
    received: float | None = None,
    author: str | None = "ann",
    point: list | None = None,
    ring: list | None = None,
    **overrides: object,
) -> dict:
    """Build a row of the posts table. Times are given in seconds after `START`."""
    return {
        "post_id": post_id,
        "ts": at(ts),
        "received_at": at(ts if received is None else received),
        "screen_name": author,
        "lang": "en",
        "text": text,
        "coordinates": None if point is None else {"coordinates": point},
        "place": None if ring is None else {"bounding_box": {"coordinates": [ring]}},
        **overrides,
    }


def to_json_payload(row: dict, **json_options: object) -> str:
    """Serialize a `make_post` row to the feed's JSON format."""
    fields = {
        "id": row["post_id"],
        "timestamp_ms": str(round(row["ts"].timestamp() * 1000)),
        "user": {"screen_name": row["screen_name"]},
        **{name: row[name] for name in ("lang", "text", "coordinates", "place")},
    }
    if "full_text" in row:
        fields["extended"] = {"full_text": row["full_text"]}
    return json.dumps(fields, **json_options)


def to_topic_message(
    row: dict, topic: str = "posts_all", msg_id: int | None = None
) -> tuple:
    """Convert a `make_post` row to a topic message."""
    msg_id = row["post_id"] if msg_id is None else msg_id
    return msg_id, topic, None, to_json_payload(row).encode(), row["received_at"]


def to_feed_line(row: dict) -> tuple:
    """Convert a `make_post` row to a feed line."""
    return row["post_id"], row["received_at"], to_json_payload(row)


def make_marker_message(
    msg_id: int,
    polarity: object,
    seconds: float = 0,
    point: list = CITY_POINT,
    label="neutral",
) -> tuple:
    """Build a row of the sentiment topic's message log."""
    return msg_id, f"([{point[0]}, {point[1]}], ({polarity}, '{label}'))", at(seconds)


def create_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Create an Arrow input table from dicts or from tuples in column order."""
    columns = _TABLE_SCHEMAS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Return the result of `create_arrow_table` as a DataFrame."""
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for table_name in _TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last.

    Timestamps are converted to seconds after `START`.
    """

    def normalize_value(value: object) -> object:
        return (value - START).total_seconds() if isinstance(value, datetime) else value

    table = (df.select(*columns) if columns else df).toArrow()
    rows = [
        tuple(map(normalize_value, row))
        for row in zip(*(c.to_pylist() for c in table.columns))
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
