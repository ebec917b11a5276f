"""Live sentiment per map cell: sliding-window aggregates and sentiment change alerts."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions import clock
from postpulse.functions.basic import floor_div
from postpulse.functions.polarity import (
    MILD_THRESHOLD,
    NEGATIVE,
    POSITIVE,
    mean_of_decimals,
)
from postpulse.operators.ordering import (
    with_row_number,
    top_per_group,
    with_preceding_aggregate,
)
from postpulse.settings import HOUR
from postpulse.sources.folders import Folder
from postpulse.sources.scratch import materialize
from postpulse.sources.stores import AppendLog, StateTable
from postpulse.streaming.runner import Runner

WINDOWS_JOB = "cell-windows"
ALERTS_JOB = "mood-alerts"
ROWS_PER_STRETCH = 100_000

_CELL_KEYS = ["cell_x", "cell_y"]


class CellSentimentWindows:
    """Aggregates sentiment per cell over windows of `length` ending at each multiple of `slide`.

    Each batch stores only its partial sums per cell and pane (one slide interval), which are
    combined into windows on read. Windows never close, so late markers are always counted.
    """

    _SUMS = ("n", "total", "n_positive", "n_negative")

    def __init__(
        self,
        folder: Folder,
        length: timedelta = HOUR,
        slide: timedelta = timedelta(minutes=10),
    ) -> None:
        if not timedelta(0) < slide <= length or length % slide:
            raise ValueError(
                "the window length must be a positive multiple of its slide"
            )
        self._slides = length // slide
        self._slide = slide
        schema = (
            "pane BIGINT, cell_x BIGINT, cell_y BIGINT, n BIGINT, total DECIMAL(38,18), "
            "n_positive BIGINT, n_negative BIGINT, utc_day DATE"
        )
        self._table = StateTable(folder, schema, ("utc_day",))

    def start(self, runner: Runner, markers: DataFrame) -> StreamingQuery:
        """Start aggregating a stream of markers."""
        marker_metrics = markers.select(
            *_CELL_KEYS,
            clock.period_index("msg_ts", self._slide).alias("pane"),
            clock.utc_day("msg_ts").alias("utc_day"),
            F.lit(1).alias("n"),
            F.col("exact_polarity").alias("total"),
            F.col("sentiment").endswith(POSITIVE).cast("int").alias("n_positive"),
            F.col("sentiment").endswith(NEGATIVE).cast("int").alias("n_negative"),
        )
        sum_by_pane = partial(self._summed, keys=("pane", "utc_day"))

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.append(batch_id, batch_df, merge=sum_by_pane)

        return runner.start(WINDOWS_JOB, marker_metrics, append_batch)

    def read(self) -> DataFrame:
        """Return the current aggregates for every window and cell."""
        window_ends = F.explode(
            F.sequence(F.col("pane") + 1, F.col("pane") + self._slides)
        )
        return self._summed(
            self._table.read().withColumn("end", window_ends), ("end",)
        ).select(
            clock.period_index_to_timestamp("end", self._slide).alias("window_end"),
            *_CELL_KEYS,
            "n",
            mean_of_decimals("total", "n").alias("mean_polarity"),
            "n_positive",
            "n_negative",
        )

    def _summed(self, rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        return rows.groupBy(*keys, *_CELL_KEYS).agg(
            *(F.sum(name).alias(name) for name in self._SUMS)
        )


class SentimentAlerts:
    """Alerts when a cell's last `depth` markers turn negative, and clears when they turn positive.

    Markers can be heavily skewed towards one location, so this avoids keyed state, which would
    process each cell in a single task. A rolling mean beyond either threshold determines the
    cell's alert state (`verdict`) regardless of its previous state, so an event is simply a
    `verdict` that differs from the preceding one.
    """

    def __init__(
        self, folder: Folder, depth: int = 5, threshold: float = MILD_THRESHOLD
    ) -> None:
        if not 1 <= depth <= ROWS_PER_STRETCH or threshold < 0:
            raise ValueError(
                f"depth must lie in [1, {ROWS_PER_STRETCH}] and threshold from 0 up"
            )
        self._depth = depth
        self._limit = Decimal(str(threshold)) * depth
        self._events = AppendLog(
            folder / "events",
            "msg_id BIGINT, msg_ts TIMESTAMP, cell_x BIGINT, cell_y BIGINT, event STRING, "
            "mean_polarity DOUBLE",
        )
        self._latest = StateTable(
            folder / "latest",
            "cell_x BIGINT, cell_y BIGINT, msg_ts TIMESTAMP, msg_id BIGINT, "
            "exact_polarity DECIMAL(28,18), on_alert BOOLEAN",
        )

    def start(self, runner: Runner, markers: DataFrame) -> StreamingQuery:
        """Process markers in (`msg_ts`, `msg_id`) order, rejecting out-of-order rows."""
        projected = markers.select(*_CELL_KEYS, "msg_ts", "msg_id", "exact_polarity")
        return runner.start_ordered(
            ALERTS_JOB, projected, self._add, "msg_ts", "msg_id"
        )

    def read(self) -> DataFrame:
        """Return all `raised` and `cleared` events with their triggering marker and mean."""
        return self._events.read()

    def _add(self, markers: DataFrame, batch_id: int) -> None:
        """Emit alerts and store each cell's latest markers. Only stored markers have `on_alert`."""
        if self._latest.has(batch_id):
            return
        combined = self._latest.read().unionByName(markers, allowMissingColumns=True)
        numbered = with_row_number(combined, _CELL_KEYS, ["msg_ts", "msg_id"], "seq")
        evaluated = materialize(self._with_verdicts(numbered))
        alert_states = evaluated.filter(F.col("verdict").isNotNull())
        self._events.append(
            batch_id, self._turns(alert_states).select(self._events.columns)
        )

        cell_states = alert_states.groupBy(_CELL_KEYS).agg(
            F.max_by("verdict", "seq").alias("on_alert")
        )
        latest_markers = top_per_group(
            evaluated.drop("on_alert"), _CELL_KEYS, [F.desc("seq")], self._depth
        )
        next_state = latest_markers.join(cell_states, _CELL_KEYS, "left").fillna(
            {"on_alert": False}
        )
        self._latest.overwrite(batch_id, next_state.select(self._latest.columns))

    def _turns(self, alert_states: DataFrame) -> DataFrame:
        """Return the new markers that change a cell's alert state. Cells start with no alert."""
        sequenced_state = F.struct("seq", "verdict")
        return (
            with_preceding_aggregate(
                alert_states, _CELL_KEYS, ["seq"], F.max, sequenced_state, "before"
            )
            .filter(F.col("on_alert").isNull())
            .filter(F.col("verdict") != F.coalesce("before.verdict", F.lit(False)))
            .withColumn(
                "event", F.when(F.col("verdict"), "raised").otherwise("cleared")
            )
            .withColumn("mean_polarity", (F.col("total") / self._depth).cast("double"))
        )

    def _with_verdicts(self, numbered: DataFrame) -> DataFrame:
        """Add the rolling polarity sum `total` and `verdict`: true (alert), false (clear) or null.

        Each cell's rows are split into chunks (`stretch`). The last `depth - 1` rows of a chunk
        are replicated into the next so that the rolling window can span the boundary.
        """
        seq, total = F.col("seq"), F.col("total")
        chunk = floor_div(seq, ROWS_PER_STRETCH)
        overlap_chunk = floor_div(seq + self._depth - 1, ROWS_PER_STRETCH)
        window = (
            Window.partitionBy(*_CELL_KEYS, "stretch")
            .orderBy(seq)
            .rowsBetween(1 - self._depth, 0)
        )
        exceeds_threshold = (seq >= self._depth) & (F.abs(total) > self._limit)
        return (
            numbered.withColumn("stretch", F.explode(F.sequence(chunk, overlap_chunk)))
            .withColumn("total", F.sum("exact_polarity").over(window))
            .filter(F.col("stretch") == chunk)
            .withColumn(
                "verdict", F.coalesce("on_alert", F.when(exceeds_threshold, total < 0))
            )
        )
