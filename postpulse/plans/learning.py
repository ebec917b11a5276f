"""Model training, evaluation and inference jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.models.bayes import BayesModel, BayesScorer
from postpulse.models.clusters import cluster_markers
from postpulse.models.forecast import board_forecasts
from postpulse.models.stories import hashtag_stories
from postpulse.models.topics import daily_topics
from postpulse.models.validation import compare_scorers, compare_with_smileys
from postpulse.models.word_weights import (
    as_lexicon,
    learn_weights,
    create_lexicon_store,
)
from postpulse.plans import inputs
from postpulse.sources.folders import workspace_folder
from postpulse.sources.replay import await_all
from postpulse.sources.scratch import materialize
from postpulse.sources.stores import AppendLog
from postpulse.sources.tables import read_table
from postpulse.sources.topics import FileTopics
from postpulse.streaming.enrichment import start_sentiment_feed
from postpulse.streaming.runner import Runner


def bayes_train(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Train the Naive Bayes model on the labelled reviews, save it and return its vocabulary."""
    return _load_or_train_model(spark, data_dir, workspace, retrain=True).words()


def bayes_polarity(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Score and classify each post with the model trained on the reviews."""
    scorer = BayesScorer(_load_or_train_model(spark, data_dir, workspace))
    scored = scorer.score(inputs.all_posts(spark, data_dir))
    return scored.select("post_id", "p_positive", "polarity", "sentiment")


def bayes_feed_live(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Run the sentiment feed with the saved model, logging the lexicon's label for comparison."""
    bayes_scorer = BayesScorer(_load_or_train_model(spark, data_dir, workspace))
    lexicon_scorer = inputs.load_lexicon_scorer(spark, data_dir)
    runner = Runner.catching_up(spark, workspace)
    comparison_log = AppendLog(
        runner.workspace / "comparison",
        "msg_id BIGINT, lon DOUBLE, lat DOUBLE, polarity DOUBLE, sentiment STRING, "
        "lexicon_sentiment STRING",
    )

    def append_comparison(batch_df: DataFrame, batch_id: int) -> None:
        comparison_df = lexicon_scorer.score(batch_df, prefix="lexicon_")
        comparison_log.append(batch_id, comparison_df.select(comparison_log.columns))

    messages = inputs.recorded_post_topics(spark, data_dir).subscribe(
        inputs.TOPICS.point_posts
    )
    topics = FileTopics(runner.workspace / "topics")
    await_all(
        start_sentiment_feed(
            runner, messages, bayes_scorer, topics, also=append_comparison
        )
    )
    return comparison_log.read()


def _load_or_train_model(
    spark: SparkSession, data_dir: str, workspace: str | None, retrain: bool = False
) -> BayesModel:
    model = BayesModel(workspace_folder(spark, workspace) / "model")
    if retrain or not model.is_trained():
        model.train(read_table(spark, data_dir, "film_reviews"))
    return model


def scorer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the Naive Bayes and lexicon sentiment scorers on held-out reviews."""
    reviews = read_table(spark, data_dir, "film_reviews")
    return compare_scorers(reviews, inputs.load_lexicon_scorer(spark, data_dir))


def smiley_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each scorer agrees with the emoticons in the posts."""
    scorers = {
        "lexicon": inputs.load_lexicon_scorer(spark, data_dir),
        "bayes": BayesScorer(_load_or_train_model(spark, data_dir, None)),
    }
    return compare_with_smileys(inputs.read_english_posts(spark, data_dir), scorers)


def learned_lexicon(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Learn word weights from the reviews and save them using the lexicon schema."""
    reviews, lexicon = (
        read_table(spark, data_dir, name) for name in ("film_reviews", "lexicon")
    )
    weights = materialize(learn_weights(reviews, lexicon))
    store = create_lexicon_store(workspace_folder(spark, workspace))
    store.overwrite(store.next_batch_id(), as_lexicon(weights))
    return weights


def marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the markers into twenty spatial clusters and aggregate sentiment per cluster."""
    return cluster_markers(inputs.read_stored_markers(spark, data_dir))


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and rank communities of co-occurring hashtags."""
    return hashtag_stories(inputs.all_posts(spark, data_dir))


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the text of all posts and rank the topics per day."""
    return daily_topics(inputs.all_posts(spark, data_dir))


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next hour's hashtag leaderboard from past hourly counts, alongside actuals."""
    return board_forecasts(inputs.all_posts(spark, data_dir))
