"""Delay and crowding forecasts, trained and evaluated with a time-based train/test split."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    floor,
    hour,
    least,
    lit,
    signum,
    weekday,
)

from stopwise.analytics.fleet import occupancy_reports
from stopwise.analytics.punctuality import RUN_KEY, pair_arrivals
from stopwise.analytics.service import ROUTE_KEY
from stopwise.functions.times import timestamp_literal
from stopwise.operators.additive import AdditiveModel
from stopwise.operators.history import REPORT_KEY
from stopwise.operators.keyed import skew_safe_lookup
from stopwise.schemas import TableProvider
from stopwise.scratch import materialize

# Clip training residuals so that one outlier, such as a breakdown, does not bias a segment.
MAX_RESIDUAL_SECONDS = 90

# Number of buckets used to discretize a vehicle's progress along its trip.
TRIP_PROGRESS_BUCKETS = 8


def _time_of_week_features(timestamp_col: str) -> dict[str, Column]:
    return {"weekend": weekday(timestamp_col) >= 5, "hour": hour(timestamp_col)}


def forecast_delays(
    observed: DataFrame, stop_times: DataFrame, split_date: date, calls_ahead: int = 3
) -> DataFrame:
    """Return each run's predicted and actual delay `calls_ahead` calls ahead, from `split_date` on.

    The model is trained on earlier service dates to predict the change in delay from the time of
    week, route and stop pair. The current delay is the only realtime input from the run itself.
    """
    examples = materialize(
        pair_arrivals(
            observed.filter("delay_seconds IS NOT NULL"), stop_times, calls_ahead
        )
        .withColumns(_time_of_week_features("start.scheduled_at"))
        .selectExpr(
            *RUN_KEY,
            *ROUTE_KEY,
            "weekend",
            "hour",
            "start.stop_sequence AS from_sequence",
            "end.stop_sequence AS to_sequence",
            "start.stop_id AS from_stop_id",
            "end.stop_id AS to_stop_id",
            "start.delay_seconds AS known_delay",
            "end.delay_seconds AS actual_delay",
        )
    )
    is_train = col("service_date") < lit(split_date)
    residual = col("actual_delay") - col("known_delay") - col("score")
    model = AdditiveModel.fit(
        examples.filter(is_train),
        factors=[("weekend", "hour"), ROUTE_KEY, ("from_stop_id", "to_stop_id")],
        pull=signum(residual) * least(F.abs(residual), lit(MAX_RESIDUAL_SECONDS)),
        weight=lit(1),
        prior=5,
    )
    return model.score(examples.filter(~is_train)).selectExpr(
        *RUN_KEY,
        "from_sequence",
        "to_sequence",
        "known_delay",
        "actual_delay",
        "known_delay + score AS predicted_delay",
    )


def delay_forecast_scores(forecast: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the model and of a constant-delay baseline."""
    return (
        forecast.selectExpr(
            "avg(abs(predicted_delay - actual_delay)) AS model_error",
            "avg(abs(known_delay - actual_delay)) AS unchanged_delay_error",
        )
        .first()
        .asDict()
    )


def forecast_crowding(
    history: DataFrame, timetable: TableProvider, split_time: datetime
) -> DataFrame:
    """Predict the probability that the vehicle is crowded for each report from `split_time` on.

    Fits a logistic model on trip progress, time of week, route and stop. Only earlier reports are
    used for training, so later occupancy values cannot leak into the model.
    """
    sequence_bounds = (
        timetable["stop_times"]
        .groupBy("trip_id")
        .agg(
            F.min("stop_sequence").cast("double").alias("first_call"),
            F.max("stop_sequence").cast("double").alias("last_call"),
        )
    )
    progress = expr(
        "(current_stop_sequence - first_call) / (last_call - first_call + 1)"
    )
    factors = [
        ("part",),
        ROUTE_KEY,
        ("weekend", "hour"),
        (*ROUTE_KEY, "direction_id", "stop_id"),
    ]
    examples = materialize(
        skew_safe_lookup(
            occupancy_reports(history, timetable["trips"]), sequence_bounds, ["trip_id"]
        )
        .withColumns(
            {
                "part": floor(progress * TRIP_PROGRESS_BUCKETS),
                **_time_of_week_features("reported_at"),
            }
        )
        .select(
            *REPORT_KEY,
            "trip_id",
            "crowded",
            *{name for factor in factors for name in factor},
        )
    )
    is_train = col("reported_at") < timestamp_literal(split_time)
    probability = 1 / (1 + exp(-col("score")))
    model = AdditiveModel.fit(
        examples.filter(is_train),
        factors,
        pull=col("crowded").cast("double") - probability,
        weight=probability * (1 - probability),
        prior=3,
    )
    return model.score(examples.filter(~is_train)).select(
        *REPORT_KEY, "trip_id", "crowded", probability.alias("probability")
    )


def crowding_forecast_scores(forecast: DataFrame) -> dict[str, float | None]:
    """Return the area under the ROC curve: 0.5 for random guessing and 1 for a perfect ranking."""
    predictions = forecast.selectExpr("probability", "double(crowded) AS label")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    return {
        "area_under_curve": (
            None if predictions.isEmpty() else evaluator.evaluate(predictions)
        )
    }
