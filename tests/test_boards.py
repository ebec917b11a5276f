"""Test leaderboards and their history against a brute-force recount of every window."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from postpulse.operators import boards, history, sliding
from postpulse.settings import HASHTAG, LIVE_LEADERBOARD, BoardSpec, Box, Settings
from tests.rows import DAY, HOUR, at, create_df, make_post, values

LENGTH, SLIDE, SIZE = 2000, 2, 3
BOARD_SPEC = BoardSpec(timedelta(seconds=LENGTH), timedelta(seconds=SLIDE), SIZE)


@pytest.fixture(scope="module")
def uses():
    """(time, hashtag) pairs with a hot key (a third of rows), many ties and empty windows."""
    rng = Random(5)
    tags = ["#hot"] * 10 + [f"#t{n}" for n in range(20)]
    times = [rng.choice([0, 9000]) + rng.randrange(5000) for _ in range(900)]
    return [(time, rng.choice(tags)) for time in times]


@pytest.fixture
def posts(spark, uses, many_partitions):
    return create_df(
        spark, "posts", [make_post(n, tag, time) for n, (time, tag) in enumerate(uses)]
    )


def compute_expected_rankings(uses, slide=SLIDE):
    """Yield each window end and its ranked token counts, aligned to the epoch, not `START`."""
    first_window_end = slide - int(at(0).timestamp()) % slide
    for window_end in range(first_window_end, max(uses)[0] + slide + 1, slide):
        counts = Counter(
            tag for time, tag in uses if window_end - LENGTH <= time < window_end
        )
        yield window_end, sorted(
            counts.items(), key=lambda entry: (-entry[1], entry[0])
        )


def test_token_total_changes_match_brute_force(posts, uses):
    expected, previous_totals = [], {}
    for window_end, ranking in compute_expected_rankings(uses):
        totals = dict.fromkeys(previous_totals, 0) | dict(ranking)
        expected += [
            (window_end, tag, n)
            for tag, n in totals.items()
            if n != previous_totals.get(tag, 0)
        ]
        previous_totals = totals
    result_df = sliding.token_total_changes(posts, spec=BOARD_SPEC)
    assert values(result_df, "window_end", "token", "n") == sorted(expected)


def test_leaderboard_changes_match_brute_force(posts, uses):
    expected = []
    for window_end, ranking in compute_expected_rankings(uses):
        labels = [tag for tag, _ in ranking[:SIZE]]
        if labels and (not expected or labels != expected[-1][1]):
            expected.append((window_end, labels, [n for _, n in ranking[:SIZE]]))
    result_df = sliding.board_changes(posts, spec=BOARD_SPEC)
    assert values(result_df, "window_end", "labels", "counts") == expected


def test_leaderboard_history_matches_brute_force(posts, uses):
    expected = [
        (window_end, rank, *entry)
        for window_end, ranking in compute_expected_rankings(uses, slide=1000)
        for rank, entry in enumerate(ranking[:SIZE], start=1)
    ]
    result_df = history.build_leaderboard_history(
        posts, BoardSpec(BOARD_SPEC.length, timedelta(seconds=1000), SIZE)
    )
    assert values(result_df, "window_end", "rank", "token", "n") == expected


def test_history_rejects_too_many_overlapping_windows(posts):
    with pytest.raises(ValueError, match="43200 windows"):
        history.build_leaderboard_history(posts, LIVE_LEADERBOARD)


def test_window_includes_start_and_excludes_end(spark):
    rows = [
        make_post(1, "#old", -0.001),
        make_post(2, "#b #a"),
        make_post(3, "#b", DAY - 1),
        make_post(4, "#c", DAY),
    ]
    window_df = boards.filter_to_window(
        create_df(spark, "posts", rows), window_end=at(DAY)
    )
    assert values(boards.build_leaderboard(window_df, HASHTAG)) == [
        (DAY, 1, "#b", 2),
        (DAY, 2, "#a", 1),
    ]


def test_default_window_ends_after_latest_post_matching_filter(spark):
    rows = [
        make_post(1, "#a", 0),
        make_post(2, None, 10),
        make_post(3, "#b", 5 * HOUR, lang="fr"),
    ]
    window_df = boards.filter_to_window(
        create_df(spark, "posts", rows), keep=F.col("lang") == "en"
    )
    assert values(boards.build_leaderboard(window_df, HASHTAG)) == [(12, 1, "#a", 1)]


@pytest.mark.parametrize(
    "make",
    [
        lambda: BoardSpec(size=0),
        lambda: BoardSpec(slide=timedelta(seconds=7)),
        lambda: BoardSpec(slide=timedelta(0)),
        lambda: Box(1, 0, 0, 1),
        lambda: Settings(wire_format="xml"),
        lambda: Settings(starting="middle"),
    ],
)
def test_invalid_settings_raise_value_error(make):
    with pytest.raises(ValueError):
        make()
