"""Single-window leaderboards and their dashboard output formats."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import clock
from postpulse.functions.text import account_name
from postpulse.functions.wire import board_payload
from postpulse.operators.ordering import with_row_number, top_per_group
from postpulse.operators.posts import explode_tokens
from postpulse.settings import HOUR, KINDS, LIVE_LEADERBOARD, BoardSpec


def leaderboard_order() -> list[Column]:
    """Return the sort order: count descending, with ties broken by token in code-point order."""
    return [F.desc("n"), F.asc("token")]


def filter_to_window(
    posts: DataFrame,
    spec: BoardSpec = LIVE_LEADERBOARD,
    keep: Column | None = None,
    window_end: datetime | None = None,
) -> DataFrame:
    """Filter to posts that match `keep` and whose `ts` falls in one window, adding `window_end`.

    By default the window ends at the first slide boundary after the latest matching post. Its
    bounds are pushed down to the scan as literals, so files and row groups outside it are skipped.
    """
    if window_end is None:
        end = clock.timestamp_lit(_get_latest_tick(posts, spec, keep))
    else:
        end = clock.timestamp_lit(clock.to_micros(window_end))
    window_posts = posts.filter(clock.in_window("ts", end, spec.length)).withColumn(
        "window_end", end
    )
    return window_posts if keep is None else window_posts.filter(keep)


def _get_latest_tick(
    posts: DataFrame, spec: BoardSpec, keep: Column | None
) -> int | None:
    """Return the first slide boundary after the latest post matching `keep`, in microseconds.

    The predicate is evaluated on older posts only if no post in the last hour matches it.
    """

    def get_window_end(df: DataFrame) -> int | None:
        return df.agg(
            F.unix_micros(clock.next_window_end(F.max("ts"), spec.slide))
        ).first()[0]

    end_micros = get_window_end(posts)
    if keep is None or end_micros is None:
        return end_micros
    end_micros = get_window_end(
        posts.filter(
            clock.in_window("ts", clock.timestamp_lit(end_micros), HOUR) & keep
        )
    )
    return get_window_end(posts.filter(keep)) if end_micros is None else end_micros


def count_window_tokens(
    window_posts: DataFrame, kinds: tuple[str, ...] = KINDS
) -> DataFrame:
    """Count occurrences `n` per `window_end`, `kind` and `token` in `filter_to_window` output."""
    tokens = explode_tokens(window_posts, "window_end", kinds=kinds)
    return tokens.groupBy("window_end", "kind", "token").agg(F.count("*").alias("n"))


def top_tokens(counts: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Return the top `size` tokens by `n` for each group of `keys`, with their `rank`."""
    return top_per_group(counts, keys, leaderboard_order(), size)


def build_leaderboard(
    window_posts: DataFrame, kind: str, size: int = LIVE_LEADERBOARD.size
) -> DataFrame:
    """Build the leaderboard for one token kind from `filter_to_window` output.

    Returns the columns `window_end`, `rank`, `token` and `n`.
    """
    leaderboard = top_tokens(count_window_tokens(window_posts, (kind,)), ["kind"], size)
    return leaderboard.select("window_end", "rank", "token", "n")


def rank_all_tokens(window_posts: DataFrame) -> DataFrame:
    """Return `count_window_tokens` output with the `rank` of every token within its kind."""
    return with_row_number(
        count_window_tokens(window_posts), ["kind"], leaderboard_order()
    )


def rank_by_distinct_authors(
    window_posts: DataFrame, size: int = LIVE_LEADERBOARD.size
) -> DataFrame:
    """Build both leaderboards from `filter_to_window` output, ranked by distinct author count."""
    tokens = explode_tokens(
        window_posts, "window_end", account_name("screen_name").alias("author")
    )
    counts = tokens.groupBy("window_end", "kind", "token").agg(
        F.count_distinct("author").alias("n_authors"), F.count("*").alias("n")
    )
    leaderboards = top_per_group(counts, ["kind"], [F.desc("n_authors"), "token"], size)
    return leaderboards.select("window_end", "kind", "rank", "token", "n_authors", "n")


def collect_leaderboards(ranked_tokens: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each leaderboard into parallel `labels` and `counts` arrays, ordered by rank."""
    entries = F.sort_array(F.collect_list(F.struct("rank", "token", "n")))
    return ranked_tokens.groupBy(*keys).agg(
        entries["token"].alias("labels"), entries["n"].alias("counts")
    )


def explode_leaderboards(leaderboards: DataFrame) -> DataFrame:
    """Invert `collect_leaderboards`, returning one row of `rank`, `token` and `n` per entry."""
    entries = leaderboards.select("*", F.posexplode("labels").alias("_pos", "token"))
    return entries.select(
        *leaderboards.drop("labels", "counts").columns,
        (F.col("_pos").cast("long") + 1).alias("rank"),
        "token",
        F.get("counts", F.col("_pos")).alias("n"),
    )


def to_json_payloads(leaderboards: DataFrame) -> DataFrame:
    """Return a JSON `payload` per `kind` for a polling dashboard; missing kinds get empty ones."""
    kinds = leaderboards.sparkSession.range(1).select(
        F.explode(F.lit(list(KINDS))).alias("kind")
    )
    return kinds.join(leaderboards, "kind", "left").select(
        "kind", board_payload("labels", "counts").alias("payload")
    )
