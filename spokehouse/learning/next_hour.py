"""Next-hour station forecasts: mean bike count and stockout risk.

A single global model serves all stations. Station-specific behaviour is captured by historical
features, each computed only from hours before the one predicted. New stations therefore need no
retraining, and future data cannot leak into a prediction.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokehouse.analytics import grains
from spokehouse.functions.clock import (
    SECONDS_PER_HOUR,
    hour_of_day,
    hour_start,
    add_seconds,
    utc_date,
)
from spokehouse.sources.hours import HourRange
from spokehouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# Larger hourly changes come from rebalancing trucks or faulty counters and would dominate the
# squared error.
MAX_BASELINE_CHANGE = 10.0

FORECAST_FEATURES = (
    "daily_change",
    "weekly_change",
    "last_trend",
    "pull_to_usual",
    "change_if_wet",
    "change_by_warmth",
)
RISK_FEATURES = (
    "log_closing",
    "closed_empty",
    "log_previous_low",
    "log_expected",
    "weekly_change",
    "usual_empty_share",
    "station_empty_share",
    "wet",
)


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions for the held-out hours, with metrics for the model and a naive baseline."""

    rows: DataFrame
    figures: dict[str, float | None]


def _clip_change(change: Column) -> Column:
    return F.greatest(
        F.least(change, F.lit(MAX_BASELINE_CHANGE)), F.lit(-MAX_BASELINE_CHANGE)
    )


def _preceding_rows_window(*partition_cols: str) -> WindowSpec:
    station_window = Window.partitionBy("station_id", *partition_cols).orderBy(
        "data_hour"
    )
    return station_window.rowsBetween(Window.unboundedPreceding, -1)


def _smoothed_historical_mean(
    value: Column, window: WindowSpec, prior: Column | float
) -> Column:
    """Average earlier values, adding ``prior`` as one observation so the mean is always defined."""
    total = F.coalesce(F.sum(value).over(window), F.lit(0.0))
    return (total + prior) / (F.count("*").over(window) + 1)


def build_examples(
    readings: DataFrame, weather: DataFrame, utc_offset_hours: int = -5
) -> DataFrame:
    """Build features and labels for each station-hour that has data for the previous hour.

    ``closing`` is the last bike count reported in the previous hour, and ``change`` is the current
    hour's mean minus ``closing``, clipped to limit outliers.
    """
    bikes = F.col("bikes_available")
    last_report = F.max(F.struct("reported_at", bikes))
    hourly_df = (
        grains.filter_valid_bike_counts(readings)
        .groupBy("station_id", hour_start("reported_at").alias("data_hour"))
        .agg(
            F.avg(bikes).alias("actual_bikes"),
            F.min(bikes).alias("low"),
            last_report["bikes_available"].cast("double").alias("last_count"),
        )
    )
    station_window = Window.partitionBy("station_id").orderBy("data_hour")
    closing = F.col("closing")
    ran_empty = F.col("ran_empty").cast("double")
    consecutive_df = (
        hourly_df.withColumns(
            {
                "follows": F.lag("data_hour").over(station_window)
                == add_seconds("data_hour", -SECONDS_PER_HOUR),
                "previous_bikes": F.lag("actual_bikes").over(station_window),
                "previous_low": F.lag("low").over(station_window),
                "closing": F.lag("last_count").over(station_window),
            }
        )
        .filter("follows")
        .withColumns(
            {
                "ran_empty": F.col("low") == 0,
                "change": _clip_change(F.col("actual_bikes") - closing),
                "hour_of_day": hour_of_day("data_hour"),
                "weekend": F.weekday(
                    utc_date(
                        add_seconds("data_hour", utc_offset_hours * SECONDS_PER_HOUR)
                    )
                )
                >= 5,
            }
        )
    )
    hour_window = _preceding_rows_window("hour_of_day")
    hour_day_type_window = _preceding_rows_window("hour_of_day", "weekend")
    history_df = consecutive_df.withColumns(
        {
            "daily_change": _smoothed_historical_mean(
                F.col("change"), hour_window, 0.0
            ),
            "weekly_change": _smoothed_historical_mean(
                F.col("change"), hour_day_type_window, 0.0
            ),
            "usual_bikes": _smoothed_historical_mean(
                F.col("actual_bikes"), hour_day_type_window, closing
            ),
            "usual_empty_share": _smoothed_historical_mean(
                ran_empty, hour_day_type_window, 0.1
            ),
            "station_empty_share": _smoothed_historical_mean(
                ran_empty, _preceding_rows_window(), 0.1
            ),
        }
    )

    lagged_weather_df = grains.aggregate_plausible_weather_hours(weather).withColumn(
        "data_hour", add_seconds("data_hour", SECONDS_PER_HOUR)
    )
    wet = F.coalesce(F.col("wet").cast("double"), F.lit(0.0))
    expected_change = F.col("weekly_change")
    return history_df.join(lagged_weather_df, "data_hour", "left").withColumns(
        {
            "wet": wet,
            "last_trend": _clip_change(closing - F.col("previous_bikes")),
            "pull_to_usual": _clip_change(F.col("usual_bikes") - closing),
            "change_if_wet": wet * expected_change,
            "change_by_warmth": F.coalesce("temperature", F.lit(0.0)) * expected_change,
            "log_closing": F.log1p(closing),
            "closed_empty": (closing == 0).cast("double"),
            "log_previous_low": F.log1p("previous_low"),
            "log_expected": F.log1p(F.greatest(closing + expected_change, F.lit(0.0))),
        }
    )


def _split_train_test(
    examples_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    materialized_df = materialize(examples_df, "examples")
    is_before_cutoff = HourRange(end=cutoff).holds_time("data_hour")
    return materialized_df.filter(is_before_cutoff), materialized_df.filter(
        ~is_before_cutoff
    )


def _fit_and_predict(
    train_df: DataFrame, test_df: DataFrame, feature_cols: tuple[str, ...], family: str
) -> tuple[DataFrame, float]:
    """Fit a GLM and return ``test_df`` with a ``prediction`` column, plus the mean training label.

    If ``train_df`` is empty or its label is constant, skip fitting and predict that mean.
    """
    mean_label, label_varies = train_df.agg(
        F.coalesce(F.avg("label"), F.lit(0.0)), F.min("label") < F.max("label")
    ).first()
    if not label_varies:
        return test_df.withColumn("prediction", F.lit(mean_label)), mean_label
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    estimator = GeneralizedLinearRegression(family=family, regParam=1e-5, tol=1e-4)
    model = estimator.fit(assembler.transform(train_df))
    return model.transform(assembler.transform(test_df)), mean_label


def forecast_bikes(
    readings: DataFrame, weather: DataFrame, cutoff: datetime
) -> EvaluationResult:
    """Train on hourly changes before ``cutoff`` and forecast mean bike counts from then on."""
    output_cols = ("station_id", "data_hour", "previous_bikes", "actual_bikes")
    examples_df = build_examples(readings, weather).select(
        *output_cols, "closing", F.col("change").alias("label"), *FORECAST_FEATURES
    )
    scored_df, _ = _fit_and_predict(
        *_split_train_test(examples_df, cutoff), FORECAST_FEATURES, "gaussian"
    )
    predicted_bikes = F.greatest(F.col("closing") + F.col("prediction"), F.lit(0.0))
    forecast_df = scored_df.select(
        *output_cols, predicted_bikes.alias("predicted_bikes")
    )
    metrics = forecast_df.agg(
        F.avg(F.abs(F.col("actual_bikes") - F.col("predicted_bikes"))).alias(
            "model_error"
        ),
        F.avg(F.abs(F.col("actual_bikes") - F.col("previous_bikes"))).alias(
            "previous_hour_error"
        ),
    ).first()
    log.info("Mean absolute error of the forecast: %s", metrics.asDict())
    return EvaluationResult(forecast_df, metrics.asDict())


def stockout_risk(
    readings: DataFrame, weather: DataFrame, cutoff: datetime
) -> EvaluationResult:
    """Train on hours before ``cutoff`` and predict hourly stockout probabilities from then on."""
    output_cols = ("station_id", "data_hour", "ran_empty")
    label = F.col("label")
    examples_df = build_examples(readings, weather).select(
        *output_cols, F.col("ran_empty").cast("double").alias("label"), *RISK_FEATURES
    )
    scored_df, base_rate = _fit_and_predict(
        *_split_train_test(examples_df, cutoff), RISK_FEATURES, "binomial"
    )
    has_both_classes, model_mse, baseline_mse = scored_df.agg(
        F.min(label) < F.max(label),
        F.avg((label - F.col("prediction")) ** 2),
        F.avg((label - base_rate) ** 2),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction")
    metrics = {
        "area_under_roc": evaluator.evaluate(scored_df) if has_both_classes else None,
        "model_squared_error": model_mse,
        "base_rate_squared_error": baseline_mse,
    }
    log.info("Quality of the stockout risk: %s", metrics)
    return EvaluationResult(
        scored_df.select(*output_cols, F.col("prediction").alias("risk")), metrics
    )
