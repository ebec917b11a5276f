"""Sentiment per cell of the live map, in all-time, last-day and last-hour layers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions import clock
from postpulse.functions.basic import floor_div
from postpulse.functions.polarity import (
    CLASS_COLUMNS,
    SENTIMENT_CLASSES,
    to_hundredths,
    mean_of_hundredths,
)
from postpulse.settings import DAY, HOUR, TICK
from postpulse.sources.folders import Folder
from postpulse.sources.stores import StateTable
from postpulse.streaming.runner import Runner, advance_window

JOB = "map-layers"

# Lookback period for each layer except the unbounded `all` layer.
LAYERS = {"day": DAY, "hour": HOUR}

_PAST = "past"
_SLOT_MICROS = clock.to_micros(6 * HOUR)
_CELL_KEYS = ("cell_x", "cell_y")
_SUMS = ("n", "total", *CLASS_COLUMNS)


class MapLayers:
    """Builds map layers from sums per cell and tick, independent of marker arrival order.

    Each batch stores only its partial sums. Ticks older than the longest lookback are compacted
    into one row per cell, one six-hour slot at a time. The latest marker sets the window end.
    """

    def __init__(self, folder: Folder, slide: timedelta = TICK) -> None:
        self._slide = slide
        columns = ", ".join(f"{name} BIGINT" for name in (*_CELL_KEYS, "tick", *_SUMS))
        self._table = StateTable(folder, f"{columns}, slot STRING", ("slot",))

    def start(self, runner: Runner, markers: DataFrame) -> StreamingQuery:
        """Start aggregating a stream of markers."""
        projected = markers.select(*_CELL_KEYS, "msg_ts", "polarity", "sentiment")
        return runner.start(JOB, projected, self._add)

    def read(self) -> DataFrame:
        """Return `window_end`, `n`, `mean_polarity` and the class counts per `layer` and cell."""
        window_end = self._table.note().get("end", 0)
        matching_layers = (
            F.when(F.col("tick") >= window_end - clock.to_micros(lookback), name)
            for name, lookback in LAYERS.items()
        )
        layer = F.explode(F.array_compact(F.array(F.lit("all"), *matching_layers)))
        return _summed(self._table.read().withColumn("layer", layer), "layer").select(
            "layer",
            *_CELL_KEYS,
            clock.timestamp_lit(window_end).alias("window_end"),
            "n",
            mean_of_hundredths("total", "n").alias("mean_polarity"),
            *CLASS_COLUMNS,
        )

    def _add(self, markers: DataFrame, batch_id: int) -> None:
        window_end = advance_window(
            markers, "msg_ts", self._slide, self._table.note().get("end")
        )
        if window_end is None:
            return
        min_active_slot = (
            window_end - clock.to_micros(max(LAYERS.values()))
        ) // _SLOT_MICROS
        slots_to_compact = {
            slot for slot in self._table.keys() - {_PAST} if int(slot) < min_active_slot
        }
        if slots_to_compact:
            slots_to_compact.add(_PAST)

        def compact_ticks(df: DataFrame) -> DataFrame:
            slot = floor_div("tick", _SLOT_MICROS)
            grouping_cols = {
                "tick": F.when(slot >= min_active_slot, F.col("tick")),
                "slot": F.when(slot >= min_active_slot, slot.cast("string")).otherwise(
                    _PAST
                ),
            }
            return _summed(df.withColumns(grouping_cols), "tick", "slot")

        marker_metrics = markers.select(
            *_CELL_KEYS,
            F.unix_micros(clock.period_start("msg_ts", self._slide)).alias("tick"),
            F.lit(1).alias("n"),
            to_hundredths().alias("total"),
            *(
                (F.col("sentiment") == name).cast("long").alias(column)
                for name, column in zip(SENTIMENT_CLASSES, CLASS_COLUMNS)
            ),
        )
        combined = self._table.read(slots_to_compact).unionByName(
            marker_metrics, allowMissingColumns=True
        )
        self._table.append(
            batch_id, combined, slots_to_compact, compact_ticks, {"end": window_end}
        )


def _summed(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*_CELL_KEYS, *keys).agg(
        *(F.sum(name).alias(name) for name in _SUMS)
    )
