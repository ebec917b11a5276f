"""Live leaderboards, computed from the all-posts topic or pushed by an external publisher."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from postpulse.functions import clock
from postpulse.operators.decoding import decode_messages
from postpulse.operators.pushes import (
    validate_pushes,
    get_latest_pushes,
    pushes_to_leaderboards,
)
from postpulse.settings import KINDS, LIVE_LEADERBOARD, BoardSpec, require_choice
from postpulse.sources.folders import Folder
from postpulse.sources.receivers import Receiver, push_board
from postpulse.sources.stores import StateTable
from postpulse.streaming.runner import Runner
from postpulse.streaming.token_window import Leaderboard, TokenWindow

LEADERBOARDS_JOB = "boards"
PUSHES_JOB = "pushes"

_TIME_COLUMNS = {"arrival": "msg_ts", "event": "ts"}
_READER_GRACE = 30


class BoardStore(StateTable):
    """Stores the latest non-empty leaderboard per kind: `window_end`, `labels`, `counts`, `kind`.

    An empty window retains the previous leaderboard; its `window_end` shows how stale it is.
    """

    def __init__(self, folder: Folder) -> None:
        schema = "window_end TIMESTAMP, labels ARRAY<STRING>, counts ARRAY<BIGINT>, kind STRING"
        super().__init__(folder, schema, ("kind",), _READER_GRACE)

    def publish(
        self,
        batch_id: int,
        window_end: int | None,
        leaderboards: Mapping[str, Leaderboard],
    ) -> None:
        """Overwrite the leaderboards of the given kinds."""
        records = [
            {
                "labels": [token for token, _ in entries],
                "counts": [n for _, n in entries],
                "kind": kind,
            }
            for kind, entries in leaderboards.items()
        ]
        leaderboards_df = self.folder.spark.range(1, numPartitions=1).select(
            clock.timestamp_lit(window_end).alias("window_end"),
            F.inline(
                F.from_json(F.lit(json.dumps(records)), ArrayType(self.schema[1:]))
            ),
        )
        self.overwrite_keys(batch_id, leaderboards_df)

    def current(self) -> DataFrame:
        """Return the latest window's leaderboards, excluding any retained from earlier windows."""
        return self.read(self.newest_keys())


def start_leaderboards(
    runner: Runner,
    messages: DataFrame,
    store: BoardStore,
    spec: BoardSpec = LIVE_LEADERBOARD,
    kinds: tuple[str, ...] = KINDS,
    time: str = "arrival",
    receiver: Receiver | None = None,
) -> StreamingQuery:
    """Store, preview and push the full leaderboards after each batch of the all-posts topic.

    `time` is `arrival` or `event` (the post's own timestamp). With event time, a late post counts
    if it falls within the window, and only posts advance the window, so replays are deterministic.
    With arrival time, a live window also advances while the topic is idle.
    """
    require_choice("time", time, tuple(_TIME_COLUMNS))
    window = TokenWindow(runner.state(LEADERBOARDS_JOB), spec, kinds)

    def refresh_leaderboards(posts: DataFrame, batch_id: int) -> None:
        window.advance(batch_id, posts, _TIME_COLUMNS[time])
        leaderboards = window.boards()
        store.publish(batch_id, window.end(), leaderboards)
        runner.show(LEADERBOARDS_JOB, batch_id, store.current())
        if receiver:
            for kind, entries in leaderboards.items():
                push_board(receiver, kind, *map(list, zip(*entries)))

    decoded = decode_messages(messages, "ts").drop("screen_name")
    if time == "arrival":
        decoded = runner.with_heartbeat(decoded, "msg_ts")
    return runner.start_checked(LEADERBOARDS_JOB, decoded, refresh_leaderboards)


def create_pushed_leaderboard_store(folder: Folder) -> StateTable:
    """Create a state table for the latest pushed leaderboard of each kind."""
    schema = (
        "push_id BIGINT, received_at TIMESTAMP, labels ARRAY<STRING>, counts ARRAY<BIGINT>, "
        "kind STRING"
    )
    return StateTable(folder, schema, ("kind",), _READER_GRACE)


def start_push_intake(
    runner: Runner, pushes: DataFrame, store: StateTable
) -> StreamingQuery:
    """Upsert the latest valid push of each kind, even if pushes arrive out of order.

    Invalid pushes are written to the rejects log as JSON, with their endpoint as the topic.
    """
    validated = validate_pushes(pushes).withColumns(
        {
            "topic": F.col("endpoint"),
            "msg_id": F.col("push_id"),
            "msg_value": F.to_json(F.struct("label_list", "count_list")).cast("binary"),
            "msg_ts": F.col("received_at"),
        }
    )

    def upsert_latest(valid_df: DataFrame, batch_id: int) -> None:
        store.overwrite(
            batch_id,
            get_latest_pushes(
                pushes_to_leaderboards(valid_df).unionByName(store.read())
            ),
        )

    return runner.start_checked(PUSHES_JOB, validated, upsert_latest)
