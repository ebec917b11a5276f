"""Forecasting the next hour's hashtag leaderboard."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import clock
from postpulse.operators.boards import top_tokens
from postpulse.operators.history import count_tokens_by_period
from postpulse.operators.ordering import top_per_group
from postpulse.settings import HASHTAG, HOURLY_LEADERBOARD, BoardSpec
from postpulse.sources.scratch import materialize, materialize_with_metrics

_L2_PENALTY = 1e-4


def board_forecasts(
    posts: DataFrame, spec: BoardSpec = HOURLY_LEADERBOARD, train_fraction: float = 0.6
) -> DataFrame:
    """Train on the earlier hours, then forecast the leaderboard at the end of each later hour.

    Returns one row per `window_end` and forecast `rank`, with `token`, `forecast_n`, `actual_n`
    and `actual_rank` (null if the token missed the leaderboard). The last leaderboard is the live
    forecast, from a model refitted on all complete hours. Its own hour is still in progress, so
    both actual values are null.

    At the start of an hour, only that hour of the next window is unknown. A linear regression
    predicts each hashtag's count for it from the hashtag's lagged counts. To avoid leakage, no
    forecast uses data from its own hour or later, and training hours are never forecast.
    """
    window_hours = spec.length // spec.slide
    # Each feature sums the counts over an inclusive (min_lag, max_lag) range of hours.
    feature_lags = {
        "last_hour": (1, 1),
        "recent": (2, 3),
        "earlier": (4, window_hours - 1),
        "leaving": (window_hours, window_hours),
    }
    counts, metrics = materialize_with_metrics(
        count_tokens_by_period(posts, spec, (HASHTAG,)),
        hours=F.sort_array(F.collect_set("period")),
    )
    active_hours = metrics["hours"] or [0]
    split_hour = active_hours[math.ceil(train_fraction * (len(active_hours) - 1))]
    latest_hour = active_hours[-1]
    hour = F.col("hour")
    lag = F.col("hour") - F.col("period")

    def sum_lagged_counts(min_lag: int, max_lag: int) -> Column:
        return F.sum(F.when(lag.between(min_lag, max_lag), F.col("n")).otherwise(0))

    samples = materialize(
        counts.repartition("token")
        .withColumn(
            "hour", F.explode(F.sequence("period", F.col("period") + window_hours))
        )
        .filter(hour <= latest_hour)
        .groupBy("token", "hour")
        .agg(
            *(
                sum_lagged_counts(*lag_range).alias(name)
                for name, lag_range in feature_lags.items()
            ),
            sum_lagged_counts(1, window_hours - 1).alias("staying"),
            sum_lagged_counts(0, 0).alias("coming"),
        )
    )
    samples_with_history = samples.filter(F.col("staying") + F.col("leaving") > 0)
    backtest_prediction, live_prediction = (
        _fit(samples_with_history.filter(hour < cutoff), list(feature_lags))
        for cutoff in (split_hour, latest_hour)
    )
    prediction = F.when(hour < latest_hour, backtest_prediction).otherwise(
        live_prediction
    )

    forecast_n = F.round(F.col("staying") + prediction, 3)
    forecasts = samples_with_history.filter(hour >= split_hour).withColumn(
        "forecast_n", forecast_n
    )
    leaderboards = top_per_group(
        forecasts, ["hour"], [F.desc("forecast_n"), "token"], spec.size
    )

    is_complete = hour < latest_hour
    actual_n = F.col("staying") + F.col("coming")
    test_samples = samples.filter((hour >= split_hour) & is_complete & (actual_n > 0))
    actual_counts = test_samples.select("hour", "token", actual_n.alias("n"))
    actual_ranks = top_tokens(actual_counts, ["hour"], spec.size).withColumnRenamed(
        "rank", "actual_rank"
    )
    return leaderboards.join(actual_ranks, ["hour", "token"], "left").select(
        clock.period_index_to_timestamp(hour + 1, spec.slide).alias("window_end"),
        "rank",
        "token",
        "forecast_n",
        F.when(is_complete, actual_n).alias("actual_n"),
        "actual_rank",
    )


def _fit(samples: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Regress `coming` on the features and return the prediction as a column expression.

    Most samples are rare hashtags with the same few values, so duplicates become one weighted row.
    """
    weighted_samples, totals = materialize_with_metrics(
        samples.groupBy(*feature_cols, "coming").count(), coming=F.sum("coming")
    )
    if not totals["coming"]:
        return F.lit(0.0)
    train_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(weighted_samples)
    regression = LinearRegression(
        labelCol="coming",
        weightCol="count",
        solver="normal",
        fitIntercept=False,
        regParam=_L2_PENALTY,
    )
    coefficients = regression.fit(train_df).coefficients
    return F.greatest(
        F.lit(0.0),
        sum(
            float(coef) * F.col(name) for coef, name in zip(coefficients, feature_cols)
        ),
    )
