"""Per-station least-squares regression of bike activity on weather.

All stations are fitted in a single aggregation: per-station covariances are merged across tasks,
and the three normal equations are then solved on the resulting row using Cramer's rule.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.analytics.grains import (
    aggregate_plausible_weather_hours,
    aggregate_station_hours,
)
from spokehouse.functions.clock import hour_of_day

PREDICTORS = ("temperature", "wet", "daytime")
TARGET = "swing"

# The determinant of the predictors' correlation matrix is 1 if they are uncorrelated and 0 if they
# are collinear. Values below this tolerance are treated as zero, allowing for floating-point error.
COLLINEARITY_TOLERANCE = 1e-11


def _covariance(col_a: str, col_b: str) -> Column:
    return F.col("cov_" + "_".join(sorted((col_a, col_b))))


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _build_normal_matrix(replaced_col: str | None = None) -> list[list[Column]]:
    """Build the predictor covariance matrix, with the target's covariances in ``replaced_col``."""
    columns = [TARGET if name == replaced_col else name for name in PREDICTORS]
    return [[_covariance(row, column) for column in columns] for row in PREDICTORS]


def fit_per_station(
    readings: DataFrame, weather: DataFrame, min_hours: int = 48
) -> DataFrame:
    """Regress the hourly bike count range on temperature and wet and daytime (12-23 UTC) flags.

    The fit is null for stations with constant or collinear predictors.
    """
    joined_df = aggregate_station_hours(readings).join(
        aggregate_plausible_weather_hours(weather), "data_hour"
    )
    features_df = joined_df.select(
        "station_id",
        "temperature",
        F.col("wet").cast("double"),
        (hour_of_day("data_hour") >= 12).cast("double").alias("daytime"),
        (F.col("high") - F.col("low")).cast("double").alias(TARGET),
    )
    variables = sorted((*PREDICTORS, TARGET))
    moments_df = features_df.groupBy("station_id").agg(
        F.count("*").alias("hours"),
        (F.min("temperature") < F.max("temperature")).alias("temperature_varies"),
        *(F.avg(name).alias(f"mean_{name}") for name in variables),
        *(
            F.covar_pop(col_a, col_b).alias(f"cov_{col_a}_{col_b}")
            for col_a, col_b in combinations_with_replacement(variables, 2)
        ),
    )

    determinant = _determinant(_build_normal_matrix())
    var_temp, var_wet, var_daytime = (_covariance(name, name) for name in PREDICTORS)
    is_full_rank = F.col("temperature_varies") & (
        determinant > COLLINEARITY_TOLERANCE * var_temp * var_wet * var_daytime
    )
    divisor = F.when(is_full_rank, determinant)
    coefficients = {
        f"{name}_coef": _determinant(_build_normal_matrix(name)) / divisor
        for name in PREDICTORS
    }
    mean_effect = sum(
        F.col(f"{name}_coef") * F.col(f"mean_{name}") for name in PREDICTORS
    )
    explained_variance = sum(
        F.col(f"{name}_coef") * _covariance(name, TARGET) for name in PREDICTORS
    )
    return (
        moments_df.filter(F.col("hours") >= min_hours)
        .withColumns(coefficients)
        .select(
            "station_id",
            "hours",
            (F.col(f"mean_{TARGET}") - mean_effect).alias("intercept"),
            *coefficients,
            F.sqrt(F.abs(_covariance(TARGET, TARGET) - explained_variance)).alias(
                "rmse"
            ),
        )
    )
