"""Tests for trained models against hand-computed values, synthetic patterns and held-out data."""

import re
from collections import defaultdict
from datetime import timedelta
from itertools import product
from random import Random

import numpy as np
import pytest

from postpulse.models.bayes import BayesModel, BayesScorer, training_reviews
from postpulse.models.clusters import cluster_markers
from postpulse.models.forecast import board_forecasts
from postpulse.models.stories import hashtag_stories
from postpulse.models.topics import daily_topics
from postpulse.models.word_weights import create_lexicon_store
from postpulse.operators.markers import read_markers
from postpulse.operators.scoring import LexiconScorer
from postpulse.plans import learning, trends
from postpulse.settings import CITY_FENCE, BoardSpec
from postpulse.sources.tables import read_table
from tests.rows import DAY, HOUR, create_df, make_marker_message, make_post, values

REVIEWS = [
    (1, "Good good fun", "pos"),
    (2, "bad fun", "neg"),
    (3, "", "pos"),
    (4, "bad", "unsure"),
]


def test_bayes_model_is_persisted_and_overwritten_on_retrain(spark, folder):
    with pytest.raises(FileNotFoundError):
        BayesScorer(BayesModel(folder))
    BayesModel(folder).train(create_df(spark, "film_reviews", [(1, "old", "neg")]))
    BayesModel(folder).train(create_df(spark, "film_reviews", REVIEWS))
    assert values(BayesModel(folder).words()) == [
        ("bad", 0, 1, 1 / 6, 2 / 5, 3 / 5),
        ("fun", 1, 1, 2 / 6, 2 / 5, 3 / 5),
        ("good", 2, 0, 3 / 6, 1 / 5, 3 / 5),
    ]


@pytest.mark.parametrize("large_vocabulary", [False, True])
def test_bayes_scores_texts_of_any_length(spark, folder, request, large_vocabulary):
    if large_vocabulary:
        request.getfixturevalue("nothing_is_small")
    scorer = BayesScorer(
        BayesModel(folder).train(create_df(spark, "film_reviews", REVIEWS))
    )
    texts = ["GOOD unknown", "", "good " * 9000, "bad " * 9000, None]
    scored_df = scorer.score(
        create_df(spark, "posts", [make_post(n, text) for n, text in enumerate(texts)])
    )
    assert [
        row[1:] for row in values(scored_df, "post_id", "p_positive", "polarity")
    ] == [
        (pytest.approx(15 / 19), 0.58),
        (pytest.approx(3 / 5), 0.2),
        (1, 1),
        (0, -1),
        (None, None),
    ]


def test_learned_weights_match_word_class_bias_and_separate_classes(
    spark, week_dir, folder
):
    lexicon_rows = values(learning.learned_lexicon(spark, week_dir, folder.path))
    training_df = training_reviews(read_table(spark, week_dir, "film_reviews"))
    reviews = [
        (
            set(re.findall("[a-z']+", text.encode("ascii", "ignore").decode().lower())),
            is_positive,
        )
        for text, is_positive in values(training_df, "text", "positive")
    ]
    base_rate = np.mean([is_positive for _, is_positive in reviews])
    weights, class_biases = {}, {}
    for word, n, n_pos, _, weight in lexicon_rows:
        matching_labels = [
            is_positive for words, is_positive in reviews if word in words
        ]
        assert (
            (n, n_pos) == (len(matching_labels), sum(matching_labels))
            and n >= 5
            and abs(weight) <= 100
        )
        weights[word], class_biases[word] = weight, n_pos / n - base_rate
        assert weight * class_biases[word] > 0 or abs(class_biases[word]) < 0.01

    def compute_auc(word_weights):
        scores = np.array(
            [sum(word_weights.get(word, 0) for word in words) for words, _ in reviews]
        )
        is_positive = np.array([is_positive for _, is_positive in reviews])
        return (
            np.mean(
                np.sign(np.subtract.outer(scores[is_positive], scores[~is_positive]))
            )
            / 2
            + 0.5
        )

    assert compute_auc(weights) > max(0.85, compute_auc(class_biases) - 0.01)
    scorer = LexiconScorer(create_lexicon_store(folder).read())
    scored_df = scorer.score(create_df(spark, "posts", [make_post(1, "awful")]))
    assert values(scored_df, "polarity") == [(weights["awful"] / 100,)]


@pytest.mark.parametrize("tables", ["week_dir", "odd_dir"])
def test_clustering_assigns_nearest_centroid_converges_and_beats_grid(
    spark, request, tables
):
    clusters_pdf = learning.marker_clusters(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    points = clusters_pdf[["lon", "lat"]] * [0.6225, 1]
    assigned_centroids = clusters_pdf[["centre_lon", "centre_lat"]].to_numpy() * [
        0.6225,
        1,
    ]
    costs = ((points.to_numpy() - assigned_centroids) ** 2).sum(axis=1)
    cost_matrix = (
        (points.to_numpy()[:, None] - np.unique(assigned_centroids, axis=0)) ** 2
    ).sum(axis=2)
    assert sorted(set(clusters_pdf["cluster"])) == list(range(20))
    assert costs == pytest.approx(cost_matrix.min(axis=1))

    def compute_inertia(groups):
        return (
            ((points - points.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    grid_cols = np.digitize(
        clusters_pdf["lon"], np.linspace(CITY_FENCE.west, CITY_FENCE.east, 5)[1:-1]
    )
    grid_rows = np.digitize(
        clusters_pdf["lat"], np.linspace(CITY_FENCE.south, CITY_FENCE.north, 6)[1:-1]
    )
    assert compute_inertia(clusters_pdf["cluster"]) >= 0.99 * costs.sum()
    assert costs.sum() <= compute_inertia([grid_cols, grid_rows])


def test_each_location_gets_own_cluster_when_fewer_locations_than_clusters(spark):
    locations = [[-0.1276, 51.5072], [-0.1277, 51.5072], [-0.2, 51.42]]
    messages = [
        make_marker_message(n, n % 3 / 10, point=locations[n % 3]) for n in range(30)
    ]
    out_of_bounds = make_marker_message(99, 1.0, point=[2.3, 48.8])
    clusters_df = cluster_markers(
        read_markers(create_df(spark, "map_messages", [*messages, out_of_bounds]))
    )
    assert values(
        clusters_df, "msg_id", "centre_lon", "centre_lat", "cluster_polarity"
    ) == [(n, *locations[n % 3], n % 3 / 10) for n in range(30)]


def test_stories_group_cooccurring_hashtags_without_merging_through_hub_tag(spark):
    rng = Random(2)
    themes = {f"#Lead{n}": [f"#side{n}a", f"#side{n}b"] for n in range(5)}
    texts = [
        f"{lead_tag} {rng.choice(related_tags)} {rng.choice(['#everywhere', ''])}"
        for lead_tag, related_tags in list(themes.items()) * 40
    ]
    texts += [
        "#lead0,",
        "#alone",
        "#?!",
        None,
        " ".join(f"#once{n}" for n in range(200)),
    ]
    stories_df = hashtag_stories(
        create_df(spark, "posts", [make_post(n, text) for n, text in enumerate(texts)])
    )
    stories = defaultdict(set)
    for token, _, story, size, total, rank in values(stories_df):
        stories[story, size, total, rank].add(token)
    assert stories["#Lead0", 4, 81, 2] == {"#Lead0", "#lead0,", "#side0a", "#side0b"}
    assert stories["#Lead4", 3, 80, 6] == {"#Lead4", "#side4a", "#side4b"}
    assert {"#everywhere"} in stories.values() and {"#?!"} in stories.values()
    assert sorted(rank for *_, rank in stories) == list(range(1, 5 + 3 + 200 + 1))


def test_topic_model_recovers_synthetic_topics_and_daily_ranks(spark):
    rng = Random(4)
    rail_words = "train delay ticket platform signal carriage tunnel commute".split()
    food_words = "coffee lunch noodles bakery soup menu brunch dessert".split()
    topics_by_day = [
        [rail_words] * 90 + [food_words] * 30,
        [rail_words] * 20 + [food_words] * 60,
    ]
    posts = [
        make_post(
            0,
            f"the {' '.join(rng.sample(topic_words, 4))} @ann https://link.example/x",
            day * DAY,
        )
        for day, topics in enumerate(topics_by_day)
        for topic_words in topics
    ]
    posts += [make_post(0, None), make_post(0, "😀"), make_post(0, "the singular")]
    actual = values(daily_topics(create_df(spark, "posts", posts)))
    assert (
        values(daily_topics(create_df(spark, "posts", posts[::-1]).repartition(7)))
        == actual
    )
    assert [
        (rank, set(words.split()), n, share) for _, rank, _, words, n, share in actual
    ] == [
        (1, set(rail_words), 90, 90 / 122),
        (2, set(food_words), 30, 30 / 122),
        (1, set(food_words), 60, 0.75),
        (2, set(rail_words), 20, 0.25),
    ]


def test_topic_model_detects_topic_without_common_words(spark):
    rng = Random(6)
    vocabulary = ["".join(letters) for letters in product("bcdfghjk", repeat=3)]
    common_words = vocabulary[:300]
    topic_words = vocabulary[300:450]
    # Each of the 300 common words occurs about 400 times, and each topic word about 240 times.
    texts = [" ".join(rng.sample(common_words, 12)) for _ in range(10_000)]
    texts += [" ".join(rng.sample(topic_words, 6)) for _ in range(6000)]
    actual = values(
        daily_topics(create_df(spark, "posts", [make_post(0, text) for text in texts]))
    )
    assert [
        n for _, _, _, words, n, _ in actual if set(words.split()) <= set(topic_words)
    ] == [6000]


def test_final_forecast_is_trained_on_latest_hours(spark):
    # No hashtag repeats in the first 40 hours. After that, each appears in two consecutive hours.
    texts = [
        f"#h{hour} " * 10 + f"#h{hour - 1} " * 10 * (hour > 40) for hour in range(60)
    ]
    posts = [make_post(hour, text, hour * HOUR) for hour, text in enumerate(texts)]
    spec = BoardSpec(slide=timedelta(hours=1), size=30)
    rows = values(board_forecasts(create_df(spark, "posts", posts), spec))
    forecast = {(window_end / HOUR, token): n for window_end, _, token, n, *_ in rows}
    assert forecast[59, "#h57"] == 10 and forecast[60, "#h58"] > 12


def test_forecasts_beat_naive_baseline_on_held_out_hours(spark, week_dir):
    leaderboards_df = trends.leaderboard_history(spark, week_dir).where(
        "kind = 'hashtag'"
    )
    actual = {
        row[:2]: row[2:]
        for row in values(leaderboards_df, "window_end", "token", "n", "rank")
    }
    *forecasts, last_forecast = values(learning.trend_forecast(spark, week_dir))
    assert last_forecast[0] == max(actual)[0] and last_forecast[-2:] == (None, None)

    backtest_rows = [row for row in forecasts if row[0] < last_forecast[0]]
    errors, naive_errors = [], []
    for window_end, _, token, forecast_n, actual_n, actual_rank in backtest_rows:
        assert actual.get((window_end, token), (actual_n, None)) == (
            actual_n,
            actual_rank,
        )
        if (window_end - HOUR, token) in actual:
            errors.append((forecast_n - actual_n) ** 2)
            naive_errors.append((actual[window_end - HOUR, token][0] - actual_n) ** 2)
    assert sum(errors) < sum(naive_errors)
    assert np.mean([row[-1] is not None for row in backtest_rows]) > 0.9


def test_forecast_has_no_leakage_from_target_hour(spark):
    steady_posts = [make_post(hour, "#a #a #b", hour * HOUR) for hour in range(60)]
    spike_post = make_post(99, "#new #b " * 50, 59 * HOUR + 1)
    baseline = values(board_forecasts(create_df(spark, "posts", steady_posts)))
    assert (
        values(board_forecasts(create_df(spark, "posts", [*steady_posts, spike_post])))
        == baseline
    )
    assert baseline[-2][:4] == (60 * HOUR, 1, "#a", pytest.approx(48, abs=0.1))
