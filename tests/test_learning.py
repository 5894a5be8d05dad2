"""Tests for the ML models, evaluated on holdout hours or against NumPy."""

import math
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokehouse.learning import next_hour, station_types, weather_response
from spokehouse.queries import predictions
from spokehouse.queries.inputs import history
from tests import building
from tests.building import utc_time, make_weather_row, status
from tests.comparing import to_arrow_table, to_sorted_tuples, assert_same_rows, run_sql

HOLDOUT_CUTOFF = predictions.HOLDOUT_START


@pytest.fixture(scope="module")
def history_dir() -> str:
    """Return the path of a dataset with enough holdout hours for meaningful error metrics."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_forecast_beats_previous_hour_baseline(spark, history_dir):
    scored = next_hour.forecast_bikes(*history(spark, history_dir), HOLDOUT_CUTOFF)
    pdf = to_arrow_table(scored.rows).to_pandas()
    model_mae = (pdf.predicted_bikes - pdf.actual_bikes).abs().mean()
    baseline_mae = (pdf.previous_bikes - pdf.actual_bikes).abs().mean()
    assert len(pdf) >= 1000 and model_mae <= 0.9 * baseline_mae
    assert scored.figures == pytest.approx(
        {"model_error": model_mae, "previous_hour_error": baseline_mae}
    )


def test_stockout_risk_meets_auc_and_brier_score_thresholds(spark, history_dir):
    scored = next_hour.stockout_risk(*history(spark, history_dir), HOLDOUT_CUTOFF)
    pdf = to_arrow_table(scored.rows).to_pandas()
    n_pos = pdf.ran_empty.sum()
    n_neg = (~pdf.ran_empty).sum()
    auc = (pdf.risk.rank()[pdf.ran_empty].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    brier_score = ((pdf.risk - pdf.ran_empty) ** 2).mean()

    assert (
        auc >= 0.88 and brier_score <= 0.85 * scored.figures["base_rate_squared_error"]
    )
    assert scored.figures["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert scored.figures["model_squared_error"] == pytest.approx(brier_score)


@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (predictions.availability_forecast, "predicted_bikes", math.inf),
        (predictions.stockout_risk, "risk", 1),
    ],
)
def test_every_holdout_hour_has_finite_prediction_in_range(
    spark, awkward_dir, query, column, highest
):
    predictions_df = query(spark, awkward_dir)
    examples_df = predictions_df.drop(column)
    expected = run_sql(awkward_dir, "FROM {{next_hour_examples}}")
    assert_same_rows(examples_df, expected.select(examples_df.columns))
    values = to_arrow_table(predictions_df)[column].to_pylist()
    assert all(0 <= value <= highest and math.isfinite(value) for value in values)


@pytest.mark.parametrize("predict", [next_hour.forecast_bikes, next_hour.stockout_risk])
def test_future_data_does_not_leak_into_predictions(spark, sample_dir, predict):
    readings_df, weather_df = history(spark, sample_dir)
    change_time = F.lit(utc_time("02-25 12:00"))
    bikes = F.col("bikes_available")
    modified_df = readings_df.withColumn(
        "bikes_available",
        F.when((F.col("reported_at") >= change_time) & (bikes >= 0), 77).otherwise(
            bikes
        ),
    )

    def select_until_change(scored):
        df = scored.rows.where(F.col("data_hour") <= change_time)
        return df.select("station_id", "data_hour", df.columns[-1])

    assert_same_rows(
        select_until_change(
            predict(
                modified_df,
                weather_df.where(F.col("data_date") < change_time),
                HOLDOUT_CUTOFF,
            )
        ),
        select_until_change(predict(readings_df, weather_df, HOLDOUT_CUTOFF)),
    )


def test_forecast_falls_back_to_last_count_without_history(spark):
    counts = {"02-24 09:10": 2, "02-24 09:50": 6, "02-24 10:00": 9}
    readings_df = building.readings(
        spark, [status("new", *report) for report in counts.items()]
    )
    scored = next_hour.forecast_bikes(
        readings_df, building.weather(spark, []), HOLDOUT_CUTOFF
    )
    assert to_sorted_tuples(scored.rows.drop("station_id", "data_hour")) == [
        (4.0, 9.0, 6.0)
    ]


def test_stockout_risk_handles_separable_labels_and_missing_weather(spark):
    rows = [
        status(station_id, f"02-{day} {hour:02d}:00", bikes)
        for station_id, bikes in (("always empty", 0), ("never empty", 9))
        for day in (21, 22, 23)
        for hour in range(24)
    ]
    readings_df = building.readings(spark, rows)
    weather_df = building.weather(spark, [])
    risk_df = next_hour.stockout_risk(
        readings_df, weather_df, HOLDOUT_CUTOFF
    ).rows.select("ran_empty", "risk")
    assert all(
        abs(risk - ran_empty) < 0.01 for ran_empty, risk in to_sorted_tuples(risk_df)
    )


def test_station_clustering_converges_with_low_inertia(spark, history_dir):
    hourly_pdf = run_sql(history_dir, "FROM {{station_hours}}").to_pandas()
    means = pd.pivot_table(
        hourly_pdf, "avg_bikes", "station_id", hourly_pdf.data_hour.dt.hour
    ).dropna()
    profiles = means.div(means.max(axis=1), axis=0).dropna()
    actual = to_arrow_table(
        predictions.station_usage_clusters(spark, history_dir)
    ).to_pandas()
    actual = actual.set_index("station_id").sort_index()

    assert list(actual.index) == list(profiles.index) and set(actual.cluster) == {
        0,
        1,
        2,
        3,
    }
    centroids = profiles.groupby(actual.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert actual.distance.to_numpy() == pytest.approx(
        distances[range(len(actual)), actual.cluster]
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.98
    assert (actual.distance**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("shapes", [1, 4])
def test_cluster_count_matches_distinct_profile_count(spark, shapes):
    peak_hours = [0] * 30 + list(range(shapes))
    rows = [
        status(f"s{i}", f"02-08 {hour:02d}:00", 101 if hour == peak_hour else 100)
        for i, peak_hour in enumerate(peak_hours)
        for hour in range(24)
    ]
    incomplete_rows = [status("partial", "02-08 09:00")]
    actual = to_sorted_tuples(
        station_types.cluster_stations(building.readings(spark, rows + incomplete_rows))
    )
    assert (
        len(actual) == len(peak_hours)
        and len({cluster for _, cluster, _ in actual}) == shapes
    )


def test_regression_matches_numpy_least_squares(spark, data_dir):
    sql = """
        SELECT station_id, 1.0::DOUBLE AS one, temperature, wet::DOUBLE AS wet,
               (hour(data_hour) >= 12)::DOUBLE AS daytime, (high - low)::DOUBLE AS swing
        FROM {{station_hours}} JOIN {{plausible_weather_hours}} USING (data_hour)
    """
    samples = defaultdict(list)
    for station_id, *values in to_sorted_tuples(run_sql(data_dir, sql)):
        samples[station_id].append(values)
    fits_df = predictions.weather_activity_regression(spark, data_dir)
    actual = {row[0]: row[1:] for row in to_sorted_tuples(fits_df)}

    assert set(actual) == {
        station_id for station_id in samples if len(samples[station_id]) >= 48
    }
    for station_id, fit in actual.items():
        design_matrix, target = np.hsplit(np.array(samples[station_id]), [4])
        coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, target[:, 0])
        rmse = np.sqrt(np.mean((design_matrix @ coefficients - target[:, 0]) ** 2))
        expected = [*coefficients, rmse] if rank == 4 else [None] * 5
        assert list(fit) == pytest.approx([len(target), *expected], abs=1e-7)


@pytest.mark.parametrize(
    ("temperature", "rain"),
    [
        (lambda n: 0.1, lambda n: n % 5),
        (lambda n: n / 7, lambda n: 0),
        (lambda n: n / 7, lambda n: n % 24 >= 12),
        (lambda n: 0.1 + 0.2 * (n % 5 > 0) + 0.7 * (n % 24 >= 12), lambda n: n % 5),
    ],
    ids=["constant", "never wet", "wet by day", "temperature follows the others"],
)
def test_rank_deficient_regression_returns_nulls(spark, temperature, rain):
    times = [f"02-0{8 + n // 24} {n % 24:02d}:00" for n in range(48)]
    status_rows = [
        status("s", time, bikes) for n, time in enumerate(times) for bikes in (0, n % 3)
    ]
    weather_rows = [
        make_weather_row(time, temperature(n), rain={"1h": float(rain(n))})
        for n, time in enumerate(times)
    ]
    fits_df = weather_response.fit_per_station(
        building.readings(spark, status_rows), building.weather(spark, weather_rows)
    )
    assert to_sorted_tuples(fits_df) == [("s", 48, None, None, None, None, None)]
