"""Exact top-K leaderboards over a long window, with a per-batch cost that scales with the delta."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import clock
from postpulse.functions.basic import floor_div
from postpulse.operators.boards import top_tokens
from postpulse.operators.joins import LookupTable
from postpulse.operators.posts import explode_tokens
from postpulse.settings import KINDS, BoardSpec
from postpulse.sources.folders import Folder
from postpulse.sources.stores import StateTable
from postpulse.streaming.runner import advance_window

LEADERS_PER_PLACE = 10

_SLOTS_PER_WINDOW = 8
_COUNT_COLUMNS = ("kind", "token", "leaves", "n")

LeaderboardEntry = tuple[str, int]
Leaderboard = list[LeaderboardEntry]


def _rank_key(entry: LeaderboardEntry) -> tuple[int, str]:
    token, n = entry
    return -n, token


@dataclass(frozen=True)
class _TopKState:
    """Exact counts for the top tokens of one kind, plus an upper bound for untracked tokens.

    No untracked token ranks above the entry (`rival`, `ceiling`). `rival` is empty when `ceiling`
    is only an upper bound rather than an exact count.
    """

    leaders: dict[str, int]
    rival: str = ""
    ceiling: int = 0

    def board(self, size: int) -> Leaderboard:
        return sorted(
            ((token, n) for token, n in self.leaders.items() if n), key=_rank_key
        )[:size]

    def proves_board(self, size: int) -> bool:
        """Return whether the bound guarantees that no untracked token is in the top `size`."""
        bound_key = _rank_key((self.rival, self.ceiling))
        return (
            not self.ceiling
            or sum(_rank_key(entry) < bound_key for entry in self.board(size)) == size
        )

    def raised(self, delta: int) -> _TopKState:
        """Return the state after an untracked token's unknown count increases by `delta`."""
        return _TopKState(self.leaders, "", self.ceiling + delta) if delta > 0 else self

    def challenged(
        self, candidate_counts: dict[str, int], max_tracked: int
    ) -> _TopKState:
        """Return the state after merging in exact counts for the top tokens that increased."""
        ranked = sorted((self.leaders | candidate_counts).items(), key=_rank_key)
        top_untracked = min(
            [(self.rival, self.ceiling), *ranked[max_tracked:]], key=_rank_key
        )
        return _TopKState(dict(ranked[:max_tracked]), *top_untracked)


class TokenWindow:
    """Maintains top-K state from per-batch token counts, which are retained until they expire.

    Each micro-batch stores only its own counts and uses the first of three strategies that
    guarantees exact leaderboards:

    1. Apply new and expired counts to the tracked tokens, and raise the upper bound by the largest
       increase of any untracked token. This reads nothing else, and suffices for longer as the
       window size grows.
    2. If the counts are too close for the bound to decide, look up the totals of the batch's
       tokens. This scans the stored counts, but shuffles only those tokens.
    3. Recompute the whole window.
    """

    def __init__(
        self, folder: Folder, spec: BoardSpec, kinds: tuple[str, ...] = KINDS
    ) -> None:
        self._spec = spec
        self._kinds = kinds
        self._slot_micros = max(1, clock.to_micros(spec.length) // _SLOTS_PER_WINDOW)
        self._counts = StateTable(
            folder,
            "kind STRING, token STRING, leaves BIGINT, n BIGINT, slot BIGINT",
            ("slot",),
        )

    def end(self) -> int | None:
        """Return the window end in microseconds, or None before the first post."""
        return self._counts.note().get("end")

    def boards(self) -> dict[str, Leaderboard]:
        """Return the non-empty leaderboards by kind, each in rank order."""
        leaderboards = {
            kind: state.board(self._spec.size)
            for kind, state in self._standings().items()
        }
        return {
            kind: leaderboard
            for kind, leaderboard in leaderboards.items()
            if leaderboard
        }

    def advance(self, batch_id: int, posts: DataFrame, time: str) -> None:
        """Advance the window to the latest `time` and count the posts that fall within it."""
        if self._counts.has(batch_id):
            return
        previous_end = self.end()
        end = advance_window(posts, time, self._spec.slide, previous_end)
        if end is None:
            return
        new_counts = self._arrivals(posts, time, end)
        standings = (
            None
            if previous_end is None
            else self._moved_on(new_counts, previous_end, end)
        )
        if standings is None:
            standings = self._recounted(new_counts, end)
        self._counts.append(
            batch_id,
            new_counts.withColumn("slot", floor_div("leaves", self._slot_micros)),
            drop={
                slot
                for slot in self._counts.keys()
                if int(slot) < end // self._slot_micros
            },
            merge=_sort_by_expiry,
            note={
                "end": end,
                "standings": {kind: asdict(state) for kind, state in standings.items()},
            },
        )

    def _standings(self) -> dict[str, _TopKState]:
        serialized = self._counts.note().get("standings", {})
        return {kind: _TopKState(**fields) for kind, fields in serialized.items()}

    def _arrivals(self, posts: DataFrame, time: str, end: int) -> DataFrame:
        """Return in-window token occurrences with their expiry (first window end to exclude them)."""
        posts_in_window = posts.filter(
            clock.in_window(time, clock.timestamp_lit(end), self._spec.length)
        )
        expires_at = clock.shift_timestamp(
            clock.next_window_end(time, self._spec.slide), self._spec.length
        )
        tokens = explode_tokens(
            posts_in_window,
            F.unix_micros(expires_at).alias("leaves"),
            kinds=self._kinds,
        )
        return tokens.withColumn("n", F.lit(1).cast("long")).select(*_COUNT_COLUMNS)

    def _moved_on(
        self, new_counts: DataFrame, before: int, end: int
    ) -> dict[str, _TopKState] | None:
        """Return the state updated by strategy 1 or 2, or None if neither is guaranteed exact."""
        deltas = self._gains(new_counts, before, end)
        size = self._spec.size
        updated = {
            kind: replace(
                state,
                leaders={t: n + deltas[kind, t] for t, n in state.leaders.items()},
            )
            for kind, state in self._standings().items()
        }
        standings = {
            kind: state.raised(deltas[kind, None]) for kind, state in updated.items()
        }
        unresolved_kinds = [
            kind for kind, state in standings.items() if not state.proves_board(size)
        ]
        if unresolved_kinds and all(updated[kind].rival for kind in unresolved_kinds):
            tokens = LookupTable.of(new_counts.select("token").distinct())
            stored_counts = tokens.join_to(self._staying(end), ["token"], "semi")
            standings = self._challenged(updated, new_counts.unionByName(stored_counts))
        return (
            standings
            if all(state.proves_board(size) for state in standings.values())
            else None
        )

    def _recounted(self, new_counts: DataFrame, end: int) -> dict[str, _TopKState]:
        empty_states = dict.fromkeys(self._kinds, _TopKState({}))
        return self._challenged(
            empty_states, new_counts.unionByName(self._staying(end))
        )

    def _gains(
        self, new_counts: DataFrame, before: int, end: int
    ) -> Counter[tuple[str, str | None]]:
        """Return tracked count deltas by (kind, token); token None holds the max untracked delta."""
        slots = {
            slot
            for slot in self._counts.keys()
            if int(slot) <= end // self._slot_micros
        }
        expired = self._counts.read(slots).filter(
            F.col("leaves").between(before + 1, end)
        )
        tracked_json = json.dumps(
            [token for state in self._standings().values() for token in state.leaders]
        )
        is_tracked = F.array_contains(
            F.from_json(F.lit(tracked_json), "ARRAY<STRING>"), F.col("token")
        )
        max_deltas = (
            _sum_token_counts(
                new_counts.unionByName(
                    expired.withColumn("n", -F.col("n")).select(*_COUNT_COLUMNS)
                )
            )
            .groupBy("kind", F.when(is_tracked, F.col("token")))
            .max("n")
        )
        return Counter({(kind, token): n for kind, token, n in max_deltas.collect()})

    def _staying(self, end: int) -> DataFrame:
        return self._counts.read().filter(F.col("leaves") > end).select(*_COUNT_COLUMNS)

    def _challenged(
        self, standings: dict[str, _TopKState], counts: DataFrame
    ) -> dict[str, _TopKState]:
        max_tracked = LEADERS_PER_PLACE * self._spec.size
        top_rows = top_tokens(
            _sum_token_counts(counts), ["kind"], max_tracked + 1
        ).collect()
        return {
            kind: state.challenged(
                {row.token: row.n for row in top_rows if row.kind == kind}, max_tracked
            )
            for kind, state in standings.items()
        }


def _sum_token_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("kind", "token").agg(F.sum("n").alias("n"))


def _sort_by_expiry(counts: DataFrame) -> DataFrame:
    """Sum counts and sort by expiry so a batch can skip Parquet pages with no expiring rows."""
    summed = counts.groupBy("kind", "token", "leaves", "slot").agg(
        F.sum("n").alias("n")
    )
    return summed.sortWithinPartitions("slot", "leaves")
