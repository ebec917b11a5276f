"""Test each job's documented boundary conditions with small, hand-computed cases."""

from datetime import date

import pytest

from postpulse.plans import catalog
from tests.rows import (
    CITY_POINT,
    DAY,
    HOUR,
    LEXICON,
    at,
    make_marker_message,
    to_topic_message,
    make_post,
    values,
    write_tables,
)

ONE_MICROSECOND = 1e-6
MARCH_9, MARCH_10, MARCH_12 = (date(2024, 3, day) for day in (9, 10, 12))


@pytest.fixture
def check(spark, tmp_path):
    """Assert a job's sorted output for the given input tables. Times are seconds since `START`."""

    def approx_if_float(value):
        return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value

    def assert_job_output(job_name, expected, **tables):
        result_df = catalog.get_jobs()[job_name](
            spark, write_tables(tmp_path, lexicon=LEXICON, **tables)
        )
        assert values(result_df) == [
            tuple(map(approx_if_float, row)) for row in expected
        ]

    return assert_job_output


def make_city_post(post_id, text, ts=0, **kwargs):
    return make_post(post_id, text, ts, point=CITY_POINT, **kwargs)


def test_board_tenure_ends_after_one_hour_gap(check):
    posts = [
        make_post(1, "#a #b #b"),
        make_post(2, "#a", DAY + HOUR - ONE_MICROSECOND),
        make_post(3, "#b", DAY + HOUR),
    ]
    expected = [
        ("hashtag", "#a", HOUR, 26 * HOUR, 26, 1, 1, True),
        ("hashtag", "#b", HOUR, DAY, 24, 1, 2, False),
        ("hashtag", "#b", 26 * HOUR, 26 * HOUR, 1, 2, 1, True),
    ]
    check("board_tenure", expected, posts=posts)


def test_rising_hashtags_use_one_day_lookback_and_require_score_above_one(check):
    posts = [
        make_post(1, "#a #b " * 24),
        make_post(2, "#a #a", DAY),
        make_post(3, "#b #b #c", DAY + HOUR),
    ]
    expected = [
        (0, 1, "#a", 24, 0, 24),
        (0, 2, "#b", 24, 0, 24),
        (DAY + HOUR, 1, "#b", 2, 0, 2),
    ]
    check("rising_hashtags", expected, posts=posts)


def test_token_reach_lowercases_only_ascii_and_does_not_count_null_authors(check):
    rows = [(1, "#a", "Ann"), (1, "#a", "ANN"), (2, "#a #a", "Éa"), (3, "#a", "éa")]
    posts = [
        make_post(n, text, author=author)
        for n, text, author in [*rows, (4, "#a @b", None)]
    ]
    expected = [
        ("hashtag", "#a", 6, 4, 3, "ann", 2 / 6),
        ("mention", "@b", 1, 1, 0, None, None),
    ]
    check("token_reach", expected, posts=posts)


def test_hashtag_pairs_require_two_cooccurrences(check):
    texts = ["#b #a #a", "#a #b #c", "#a", "#d", "no hashtag"]
    posts = [make_post(n, text) for n, text in enumerate(texts)]
    check("hashtag_pairs", [("#a", "#b", 2, 3, 2, 2 * 4 / (3 * 2))], posts=posts)


def test_hashtag_spread_is_attributed_to_latest_strictly_earlier_mention(check):
    posts = [
        make_post(1, "#t @bo @cy", 0, author="ann"),
        make_post(2, "#t @cy @di", 5, author="bo"),
        make_post(3, "#t", 5 + ONE_MICROSECOND, author="cy"),
        make_post(4, "#t @cy", 5, author="di"),
    ]
    expected = [
        ("#t", "ann", 0, None, "ann", 0),
        ("#t", "bo", 5, "ann", "ann", 1),
        ("#t", "cy", 5 + ONE_MICROSECOND, "bo", "ann", 2),
        ("#t", "di", 5, None, "di", 0),
    ]
    check("hashtag_spread", expected, posts=posts)


def test_hashtag_spread_pairs_every_hashtag_with_every_mention_in_long_post(check):
    long_text = " ".join(f"#t{i} @u{i}" for i in range(130))
    adopters = {"#t0": "u129", "#t64": "u63", "#t129": "u0"}
    posts = [make_post(1, long_text, 0, author="ann")]
    posts += [
        make_post(2, token, 5, author=account) for token, account in adopters.items()
    ]
    expected = [(f"#t{i}", "ann", 0, None, "ann", 0) for i in range(130)]
    expected += [
        (token, account, 5, "ann", "ann", 1) for token, account in adopters.items()
    ]
    check("hashtag_spread", sorted(expected), posts=posts)


def test_author_activity_peak_24_hour_window_excludes_end(check):
    posts = [
        make_post(1, "good #a", 7),
        make_post(2, None, DAY + 7),
        make_post(2, "@b @b", DAY + 7, author="ANN"),
    ]
    posts += [
        make_post(3, None, 7, author="bo"),
        make_post(4, None, DAY + 7 - ONE_MICROSECOND, author="bo"),
    ]
    expected = [
        ("ann", 3, 2, 7, DAY + 7, 1, 2, 2, 0.3),
        ("bo", 2, 2, 7, DAY + 7 - ONE_MICROSECOND, 0, 0, 2, None),
    ]
    check("author_activity", expected, posts=posts)


def test_top_tokens_by_authors_includes_window_start(check):
    posts = [
        make_city_post(1, "#loud " * 9, DAY),
        make_city_post(2, "#wide", 2, author="bo"),
        make_city_post(3, "#wide", 9, author="cy"),
        make_city_post(4, "#loud", 2 - ONE_MICROSECOND, author="di"),
    ]
    expected = [
        (DAY + 2, "hashtag", 1, "#wide", 2, 2),
        (DAY + 2, "hashtag", 2, "#loud", 1, 9),
    ]
    check("top_tokens_by_authors", expected, posts=posts)


def test_sentiment_timeline_fills_gaps_and_uses_24_hour_rolling_mean(check):
    posts = [
        make_city_post(1, "good", HOUR - ONE_MICROSECOND),
        make_city_post(2, "awful", 25 * HOUR),
    ]
    empty_hours = [
        (n * HOUR, 0, 0, 0, 0, 0, 0, None, 0.6 if n < 24 else None)
        for n in range(1, 25)
    ]
    expected = [
        (0, 1, 0, 1, 0, 0, 0, 0.6, 0.6),
        *empty_hours,
        (25 * HOUR, 1, 0, 0, 0, 0, 1, -1, -1),
    ]
    check("sentiment_timeline", expected, posts=posts)


def test_token_sentiment_counts_each_post_once_and_treats_threshold_as_neutral(check):
    texts = ["okay #a #a", "fine #a", "dull #a", "slow #a"]
    posts = [
        *(make_post(n, text) for n, text in enumerate(texts)),
        make_post(9, "bad #a", lang="EN"),
    ]
    check("token_sentiment", [("hashtag", "#a", 4, -0.19 / 4, 0.25, 0.25)], posts=posts)


def test_sentiment_drivers_exclude_words_with_zero_net_contribution(check):
    posts = [
        make_post(
            1, "good not good not GOOD very wonderful fine", DAY - ONE_MICROSECOND
        ),
        make_post(2, "not very wonderful", DAY),
    ]
    expected = [
        (MARCH_9, "up", 1, "wonderful", 1, 0, 1.0),
        (MARCH_9, "up", 2, "fine", 1, 0, 0.11),
        (MARCH_10, "down", 1, "wonderful", 1, 1, -0.5),
    ]
    check("sentiment_drivers", expected, posts=posts)


def test_cross_validation_excludes_held_out_fold_from_training(check):
    reviews = [(0, "zesty", "pos"), (6, "good soggy", "neg"), (2, "zesty", "unsure")]
    expected = [
        ("bayes", 0, 0, 0, 0, 1, 0.0),
        ("bayes", 1, 0, 1, 0, 0, 0.0),
        ("lexicon", 0, 0, 0, 0, 1, 0.0),
        ("lexicon", 1, 0, 1, 0, 0, 0.0),
    ]
    check("scorer_validation", expected, film_reviews=reviews)


def test_smiley_agreement_leaves_mixed_smileys_unlabelled_and_counts_ties_as_half(
    check,
):
    texts = ["good :)", "fine 😀", "fine :(", "good :) 😞", "bad"]
    expected = [
        ("bayes", "neutral", 5, 2, 1, 2 / 3, 0.5),
        ("lexicon", "negative", 1, 0, 0, None, 0.75),
        ("lexicon", "positive", 4, 2, 1, 2 / 3, 0.75),
    ]
    check(
        "smiley_agreement",
        expected,
        posts=[make_post(n, text) for n, text in enumerate(texts)],
    )


def test_area_sentiment_assigns_boundary_points_to_northeast_cell(check):
    points = [[-0.13, 51.51], [-0.1300004, 51.5099995], [-0.1300005, 51.5099994]]
    posts = [
        make_post(0, text, point=point)
        for text, point in zip(["good", "okay", "awful"], points)
    ]
    expected = [
        (-14, 5150, 1, -1.0, 0, 0, 0, 0, 1),
        (-13, 5151, 2, 0.35, 0, 1, 1, 0, 0),
    ]
    check("area_sentiment", expected, posts=posts)


def test_area_trending_includes_boundaries_and_filters_by_area_languages(check):
    areas = [
        (1, "a", 0.0, 0.0, 1.0, 1.0, []),
        (2, "a", 1.0, 1.0, 2.0, 2.0, ["fr", "fr"]),
    ]
    touching_ring = [[2.0, 2.0], [2.0, 3.0], [3.0, 3.0], [3.0, 2.0]]
    posts = [
        make_post(1, "#b #a", DAY - ONE_MICROSECOND, point=[1.0, 1.0]),
        make_post(2, "#c", DAY, ring=touching_ring, lang="fr"),
        make_post(3, "#d", point=[2.000001, 2.0], ring=touching_ring, lang="fr"),
    ]
    expected = [
        (1, MARCH_9, 1, "#a", 1),
        (1, MARCH_9, 2, "#b", 1),
        (2, MARCH_10, 1, "#c", 1),
    ]
    check("area_trending", expected, posts=posts, areas=areas)


def test_area_daily_sentiment_takes_previous_mean_from_prior_calendar_day(check):
    areas = [
        (1, "small", 0.0, 0.0, 1.0, 1.0, None),
        (2, "large", 0.0, 0.0, 2.0, 2.0, None),
    ]
    rows = [("good", 0, 1.0), ("bad", DAY, 2.0), ("okay", 3 * DAY, 2.0)]
    expected = [
        (1, MARCH_9, "small", 1, 0.6, None, 1),
        (2, MARCH_9, "large", 1, 0.6, None, 2),
        (2, MARCH_10, "large", 1, -0.6, 0.6, 1),
        (2, MARCH_12, "large", 1, 0.1, None, 1),
    ]
    posts = [make_post(0, text, ts, point=[x, x]) for text, ts, x in rows]
    check("area_daily_sentiment", expected, posts=posts, areas=areas)


def test_place_spread_sentiment_drops_weight_outside_geofence(check):
    four_cell_ring = [[-0.24, 51.41], [-0.24, 51.42], [-0.23, 51.42], [-0.23, 51.41]]
    posts = [
        make_post(1, "wonderful", ring=four_cell_ring),
        make_post(2, "bad", point=[-0.225, 51.415]),
    ]
    expected = [(-23, 5141, 1, 1.25, (0.25 - 0.6) / 1.25), (-23, 5142, 0, 0.25, 1.0)]
    check("place_spread_sentiment", expected, posts=posts)


def test_place_centre_error_rounds_percentile_ranks_up(check):
    # A thousandth of a degree of latitude is 111.195 metres.
    ring = [[-0.002, -0.002], [-0.002, 0.002], [0.002, 0.002], [0.002, -0.002]]
    posts = [make_post(n, point=[0.0, n / 1000], ring=ring) for n in range(1, 22)]
    check(
        "place_centre_error",
        [("unknown", "unknown", 21, 19, 1223, 2224, 2335)],
        posts=posts,
    )


def test_mood_surface_applies_markers_to_grid_nodes_within_200_metres(check):
    # At this latitude, grid spacing is 69.2 m east-west and 111.2 m north-south. A node two steps
    # east and one north is in range (178 m), but a node three steps east is not (208 m).
    messages = [
        make_marker_message(1, 0.5, point=[-0.1, 51.5]),
        make_marker_message(2, -0.2, point=[-0.1, 51.5]),
    ]
    expected = [
        (x, y, 2, 0.15) for x in range(-102, -97) for y in range(51_499, 51_502)
    ]
    check(
        "mood_surface",
        expected,
        map_messages=[*messages, make_marker_message(3, 1, point=[-0.0293, 51.5])],
    )


def test_mood_regions_merge_adjacent_but_not_diagonal_cells(check):
    cells = [
        ("good", 0, 1),
        ("fine", 1, 1),
        ("good", 1, 0),
        ("good", 2, 2),
        ("okay", 2, 1),
    ]
    expected = [
        (0, 1, "positive", 0, 1, 3, 3, 1.31 / 3),
        (1, 0, "positive", 0, 1, 3, 3, 1.31 / 3),
        (1, 1, "positive", 0, 1, 3, 3, 1.31 / 3),
        (2, 1, "neutral", 2, 1, 1, 1, 0.1),
        (2, 2, "positive", 2, 2, 1, 1, 0.6),
    ]
    posts = [make_post(0, text, point=[x / 100, y / 100]) for text, x, y in cells]
    check("mood_regions", expected, posts=posts)


def test_local_hashtags_require_two_authors_and_above_expected_count(check):
    rows = [
        ("ann", 0, "#here #all"),
        ("bo", 0, "#here #all"),
        ("cy", 1, "#all #own #own"),
    ]
    rows += [("CY", 1, "#own"), ("di", 1, "#all #once")]
    posts = [
        make_post(0, text, author=author, point=[x / 100, 0.0])
        for author, x, text in rows
    ]
    check("local_hashtags", [(0, 0, 1, "#here", 2, 4 * 2 / 8)], posts=posts)


def test_local_events_use_inclusive_threshold_and_merge_diagonal_cells(check):
    # Three (hour, cell) buckets of five authors, with no hour or cell in common. Each has exactly
    # three times the expected count: 5 = 3 * 5 * 5 / 15.
    buckets = [(0, 0.0, "good #b #a"), (1, 0.01, "okay"), (3, 0.02, "bad")]
    posts = [
        make_post(0, text, hour * HOUR, author=f"a{n + hour}", point=[x, x])
        for hour, x, text in buckets
        for n in range(5)
    ]
    posts += [make_post(0, "#z " * 9, author="A0", point=[0.0, 0.0])]
    expected = [
        (0, 0, 0, HOUR, 2, 11, 6, 3.5 / 11, "#a"),
        (3 * HOUR, 2, 2, 3 * HOUR, 1, 5, 5, -0.6, None),
    ]
    check("local_events", expected, posts=posts)


def test_feed_health_assigns_each_line_to_first_matching_category(check):
    # The malformed lines are synthetic.
    post_json = '{"id":7,"text":"é","user":{"screen_name":"a"},"limit":1}'
    payloads = [
        " \t",
        "[]",
        '{"a"',
        post_json,
        post_json,
        '{"limit":{}}',
        '{"limit":null}',
    ]
    lines = [
        (n, at(HOUR - ONE_MICROSECOND), text) for n, text in enumerate(payloads)
    ] + [(9, at(HOUR), "")]
    total_bytes = len("".join(payloads).encode())
    expected = [(0, 7, 1, 2, 2, 1, 1, 1, total_bytes), (HOUR, 1, 1, 0, 0, 0, 0, 0, 0)]
    check("feed_health", expected, feed_lines=lines)


def test_feed_pauses_require_900_second_gap_and_count_backlog_under_two_seconds(check):
    times = [0, 900, 902 - ONE_MICROSECOND, 902, 1802 - ONE_MICROSECOND, 2702]
    lines = [
        (n, at(time), '{"limit":1}' if n in (0, 3) else "")
        for n, time in enumerate(times)
    ]
    check(
        "feed_pauses",
        [(0, 900, True, 2), (1802 - ONE_MICROSECOND, 2702, False, 1)],
        feed_lines=lines,
    )


def test_micro_batches_exclude_end_time_and_preview_ten_posts(check):
    posts = [make_post(n, "#a @b", received=2 - ONE_MICROSECOND) for n in range(11)]
    posts += [make_post(99, None, received=0), make_post(5, "#", received=2)]
    check(
        "micro_batches",
        [(2, 12, 22, "99,0,1,2,3,4,5,6,7,8"), (4, 1, 0, "5")],
        posts=posts,
    )


def test_board_refresh_uses_only_valid_pushes_strictly_before_poll(check):
    pushes = [
        (1, at(0), "update_trending", ["#old"], [1]),
        (2, at(0), "update_trending", ['#"é\x1f', None], [3, None]),
        (3, at(1), "update_trending", ["#unequal"], []),
    ]
    empty_payload = '{"Label":[],"Count":[]}'
    expected = [
        (0, "hashtag", None, empty_payload),
        (0, "mention", None, empty_payload),
        (HOUR, "hashtag", 2, '{"Label":["#\\"é\\u001F",null],"Count":[3,null]}'),
        (HOUR, "mention", None, empty_payload),
    ]
    check("board_refresh_payloads", expected, board_pushes=pushes)


def test_stream_area_mood_assigns_each_marker_to_six_sliding_windows(check):
    messages = [
        make_marker_message(1, 0.7, 600 - ONE_MICROSECOND, label="very positive"),
        make_marker_message(2, -0.2, 600),
    ]
    shared_windows = [(600 * n, -13, 5150, 2, 0.25, 1, 0) for n in range(2, 7)]
    expected = [
        (600, -13, 5150, 1, 0.7, 1, 0),
        *shared_windows,
        (4200, -13, 5150, 1, -0.2, 0, 0),
    ]
    check("stream_area_mood", expected, map_messages=messages)


def test_mood_alerts_are_not_raised_or_cleared_at_exact_threshold(check):
    polarities = [-0.1] * 5 + [-0.11] + [0.1] * 5 + [0.11]
    expected = [
        (5, 5, -13, 5150, "raised", -0.102),
        (11, 11, -13, 5150, "cleared", 0.102),
    ]
    messages = [
        make_marker_message(n, polarity, n) for n, polarity in enumerate(polarities)
    ]
    check("stream_mood_alerts", expected, map_messages=messages)


def test_hashtag_waves_allow_30_minute_session_gap_and_one_day_lateness(check):
    posts = [
        make_post(1, "#a #a", 0),
        make_post(2, "#a", 3600),
        make_post(3, "#a", 1800, received=1800 + DAY),
        make_post(4, "#a", 5400 + ONE_MICROSECOND),
        make_post(5, "#a", 4000, received=4000 + DAY + ONE_MICROSECOND),
    ]
    expected = [
        ("#a", 0, 3600, 4),
        ("#a", 5400 + ONE_MICROSECOND, 5400 + ONE_MICROSECOND, 1),
    ]
    check("stream_hashtag_waves", expected, posts=posts)


def test_deduplication_expires_exactly_24_hours_after_post_was_last_emitted(check):
    posts = [
        make_post(1, "x", received=time)
        for time in (0, 0, DAY - ONE_MICROSECOND, DAY, 2 * DAY - ONE_MICROSECOND)
    ]
    check(
        "stream_drop_redeliveries",
        [(1, 0, 0, "ann", "x"), (1, DAY, 0, "ann", "x")],
        posts=posts,
    )


def test_post_is_late_before_previous_window_end_and_expired_before_window_start(check):
    times = [DAY, DAY - ONE_MICROSECOND, 2, 2 - ONE_MICROSECOND]
    posts = [make_post(n, ts=ts, received=DAY + 1) for n, ts in enumerate(times)]
    posts += [make_post(8, ts=DAY), make_post(9, ts=0, received=DAY)]
    statuses = {1: "late", 2: "late", 3: "expired"}
    expected = [
        (n, times[n], DAY + 1, DAY + 2, status) for n, status in statuses.items()
    ]
    check("stream_late_posts", expected, posts=posts)


def test_topic_match_joins_messages_at_most_ten_minutes_apart(check):
    arrivals = [
        ("all", 600),
        ("geo", 0),
        ("geo", 1200),
        ("geo", 1200 + ONE_MICROSECOND),
        ("all", 1801),
    ]
    messages = [
        to_topic_message(
            make_city_post(7, "x", received=time), f"posts_{topic_suffix}", n
        )
        for n, (topic_suffix, time) in enumerate(arrivals)
    ]
    expected = [
        (7, 0, 1, "both", -600_000_000),
        (7, 0, 2, "both", 600_000_000),
        (7, 4, None, "all_only", None),
        (7, None, 3, "geo_only", None),
    ]
    check("stream_topic_match", expected, topic_messages=messages)
