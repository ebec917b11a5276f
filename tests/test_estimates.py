"""Test sketches and sampling against exact counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postpulse.functions import geo, text
from postpulse.operators import markers, sketches
from postpulse.operators.posts import explode_tokens
from postpulse.plans import inputs, maps, monitoring, trends
from tests.rows import DAY, HOUR, START, create_df, make_marker_message, values


@pytest.fixture(params=["week_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_key(rows, num_key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[row[:num_key_columns]].append(row[num_key_columns:])
    return groups


def assert_approx_quantile(estimate, data, probability, rank_error):
    sorted_data = sorted(data)
    min_rank = max(1, math.floor((probability - rank_error) * len(data)))
    assert (
        estimate
        in sorted_data[min_rank - 1 : math.ceil((probability + rank_error) * len(data))]
    )


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    tag = (
        F.when(row_id % 3 == 0, "hot")
        .when(row_id % 600 == 1, "light")
        .when((row_id % 600).isin(2, 4, 5), "borderline")
        .when((row_id % 600).isin(7, 8), "nearly")
        .otherwise(F.hex(row_id))
    )
    posts_df = spark.range(120_000, numPartitions=5).select(
        F.lit(START).alias("ts"), F.concat(F.lit("#"), tag).alias("text")
    )
    actual = values(
        sketches.find_heavy_hitters(posts_df), "token", "n_estimate", "total"
    )
    assert actual == [
        ("#borderline", pytest.approx(600, abs=60), 120_000),
        ("#hot", pytest.approx(40_000, abs=60), 120_000),
    ]


def test_daily_heavy_hitters_are_within_error_bounds(spark, data_dir):
    occurrences = values(
        explode_tokens(inputs.all_posts(spark, data_dir), "ts"), "ts", "kind", "token"
    )
    daily_tokens = group_by_key([(ts // DAY, *rest) for ts, *rest in occurrences], 2)
    result_rows = values(trends.approx_heavy_tokens(spark, data_dir))
    actual = group_by_key(
        [((day - START.date()).days, *rest) for day, *rest in result_rows], 2
    )
    assert actual.keys() <= daily_tokens.keys()
    for key, tokens in daily_tokens.items():
        counts, total = Counter(token for (token,) in tokens), len(tokens)
        heavy_hitters = {token for token, n in counts.items() if 200 * n >= total}
        assert heavy_hitters <= {token for token, _, _ in actual[key]}
        for token, estimate, reported_total in actual[key]:
            assert reported_total == total and 250 * counts[token] >= total
            assert abs(estimate - counts[token]) <= total / 1000


def test_rolling_reach_approximates_distinct_author_counts(spark, data_dir):
    author = text.account_name("screen_name").alias("author")
    tokens_df = explode_tokens(inputs.all_posts(spark, data_dir), "ts", author)
    occurrences = group_by_key(values(tokens_df, "token", "ts", "author"), 1)
    actual = values(trends.approx_rolling_reach(spark, data_dir))
    history_df = trends.leaderboard_history(spark, data_dir)
    assert [row[:4] for row in actual] == values(
        history_df, "window_end", "kind", "token", "n"
    )
    for window_end, _, token, _, estimate in actual:
        authors = {
            name
            for ts, name in occurrences[(token,)]
            if window_end - DAY <= ts < window_end
        } - {None}
        assert estimate == pytest.approx(len(authors), rel=0.03)


def test_cell_profiles_are_within_error_bounds(spark, data_dir):
    points_df = inputs.read_scored_points(spark, data_dir).select(
        *geo.grid_cell_columns(geo.Position.of()),
        text.account_name("screen_name"),
        "polarity",
    )
    points_by_cell = group_by_key(values(points_df), 2)
    actual = values(maps.approx_area_profile(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(points_by_cell)
    for x, y, n, estimate, *quartiles in actual:
        authors, polarities = zip(*points_by_cell[x, y])
        assert n == len(polarities)
        assert estimate == pytest.approx(len(set(authors) - {None}), rel=0.03)
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert_approx_quantile(quartile, polarities, probability, 0.01)


def test_cell_profile_with_high_author_cardinality(spark):
    points_df = spark.range(300_000).selectExpr(
        "0D AS lon",
        "0D AS lat",
        "hex(id % 100000) AS screen_name",
        "id % 100 / 100 AS polarity",
    )
    profile = sketches.cell_profiles(points_df).first()
    assert profile["authors_estimate"] == pytest.approx(100_000, rel=0.03)
    assert profile[-3:] == pytest.approx((0.245, 0.495, 0.745), abs=0.006)


def test_delay_quantiles_are_within_error_bounds(spark, data_dir):
    times = values(inputs.all_posts(spark, data_dir), "received_at", "ts")
    delays_by_hour = group_by_key(
        [
            (received_at // HOUR * HOUR, round((received_at - ts) * 1e6))
            for received_at, ts in times
        ],
        1,
    )
    actual = values(monitoring.approx_delay_quantiles(spark, data_dir))
    assert len(actual) == len(delays_by_hour)
    for hour, n, *quantiles, max_delay in actual:
        delays = [delay for (delay,) in delays_by_hour[(hour,)]]
        assert (n, max_delay) == (len(delays), max(delays))
        for probability, quantile in zip((0.5, 0.95, 0.99), quantiles):
            assert_approx_quantile(quantile, delays, probability, 0.005)


def test_marker_sample_is_stratified_and_weighted_by_cell(spark, data_dir):
    markers_df = inputs.read_stored_markers(spark, data_dir)
    markers_by_cell = group_by_key(
        values(markers_df, "cell_x", "cell_y", "msg_id", "polarity"), 2
    )
    sample_df = maps.map_marker_sample(spark, data_dir).drop("lon", "lat", "sentiment")
    samples_by_cell = group_by_key(values(sample_df), 2)
    assert samples_by_cell.keys() == markers_by_cell.keys()
    for cell, rows in samples_by_cell.items():
        n, sample_size = len(markers_by_cell[cell]), min(20, len(markers_by_cell[cell]))
        assert [row[:3] for row in rows] == [
            (slot + 1, n, n / sample_size) for slot in range(sample_size)
        ]
        assert (
            len({row[3:] for row in rows} & set(markers_by_cell[cell])) == sample_size
        )


def test_marker_sample_is_unbiased_and_deterministic(spark):
    messages = [make_marker_message(n, round(n / 1000 - 1, 2), n) for n in range(2001)]
    markers_df = markers.read_markers(create_df(spark, "map_messages", messages))
    sample = values(markers.sample_per_cell(markers_df, 400), "polarity", "msg_id")
    assert abs(sum(polarity for polarity, _ in sample) / 400) < 0.1
    resampled_df = markers.sample_per_cell(markers_df.repartition(7), 400)
    assert values(resampled_df, "polarity", "msg_id") == sample
