"""Tests for the ML models, using held-out data and synthetic inputs with known results."""

import math
import random
from datetime import date

import numpy as np
import pytest
from flightloom.definitions import load_sql_definition
from flightloom.errors import MissingData
from flightloom.functions.clock import DAY, HOUR
from flightloom.functions.flight import READING_COLUMNS
from flightloom.learning import queries
from flightloom.learning.altitude import fill_altitudes, train_altitude_model
from flightloom.learning.forecast import forecast_day
from flightloom.learning.outliers import score_outliers, train_outlier_model
from flightloom.learning.regimes import (
    assign_regimes,
    normal_flight_events,
    train_regimes,
)
from flightloom.sources.inputs import read_states
from flightloom.streaming.queries import stream_outlier_scores
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_df,
    run_sql,
    make_state,
    tuples,
)


def test_classifier_scores_all_held_out_events_with_latest_label(spark, data_dir):
    scored = queries.anomaly_classifier(spark, data_dir)
    assert_matches_sql(
        scored.select("event_id", "label"),
        load_sql_definition("held_out_labels"),
        data_dir,
    )
    for confidence, is_anomaly in tuples(scored.select("confidence", "is_anomaly")):
        assert 0 <= confidence <= 1 and is_anomaly == (confidence >= 0.5)


@pytest.mark.parametrize(("sample", "least_area"), [("sf0.01", 0.75), ("sf0.1", 0.85)])
def test_classifier_meets_min_auc_on_held_out_data(spark, samples, sample, least_area):
    scored = (
        queries.anomaly_classifier(spark, str(samples / sample))
        .dropna()
        .toArrow()
        .to_pandas()
    )
    n_pos = scored.label.sum()
    n_neg = (~scored.label).sum()
    auc = (scored.confidence.rank()[scored.label].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= least_area


def test_imputes_only_missing_altitudes(spark, data_dir):
    filled = queries.impute_altitude(spark, data_dir)
    assert_matches_sql(
        filled.drop("estimate", "filled_altitude"),
        load_sql_definition("held_out_altitudes"),
        data_dir,
    )
    for _, altitude, imputed, estimate, filled_altitude in tuples(filled):
        assert math.isfinite(estimate) and filled_altitude == (
            estimate if imputed else altitude
        )


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_altitude_model_beats_geo_altitude_baseline_on_held_out_days(
    spark, samples, sample
):
    sample_dir = str(samples / sample)
    geo_altitudes = (
        read_states(spark, sample_dir).select("event_id", "geo_altitude").distinct()
    )
    pdf = (
        queries.impute_altitude(spark, sample_dir)
        .join(geo_altitudes, "event_id")
        .toArrow()
        .to_pandas()
    )
    median_errors = (
        pdf[["estimate", "geo_altitude"]].sub(pdf.baro_altitude, axis=0).abs().median()
    )
    assert median_errors.estimate <= 0.75 * median_errors.geo_altitude


def test_altitude_model_is_robust_to_outliers(spark, tmp_path):
    history = [
        make_state(
            geo_altitude=height,
            baro_altitude=0.98 * height - 40 + (20_000 if height % 700 == 0 else 0),
        )
        for height in map(float, range(100, 12_000, 100))
    ]
    train_altitude_model(make_df(spark, history), f"{tmp_path}/model")
    missing_df = make_df(
        spark,
        [make_state(geo_altitude=10_000.0, baro_altitude=None, vertical_rate=None)],
    )
    assert fill_altitudes(
        missing_df, f"{tmp_path}/model"
    ).first().filled_altitude == pytest.approx(9760, abs=1)


def test_training_without_usable_examples_raises(spark, tmp_path):
    with pytest.raises(MissingData):
        train_altitude_model(
            make_df(spark, [make_state(on_ground=True)]), f"{tmp_path}/model"
        )


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_regime_clusters_are_compact_and_ordered_by_altitude(spark, samples, sample):
    sample_dir = str(samples / sample)
    result = queries.flight_regime_clusters(spark, sample_dir)
    assert_matches_sql(
        result.drop("regime"),
        load_sql_definition("normal_flight_events"),
        sample_dir,
        tolerance=0,
    )
    pdf = result.toArrow().to_pandas()
    features = pdf[list(READING_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.regime).mean()
    assert (
        list(centroids.index) == list(range(6))
        and centroids.baro_altitude.is_monotonic_increasing
    )
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.regime).mean() >= 0.95
    assert (
        distances[np.arange(len(pdf)), pdf.regime].sum()
        <= 0.25 * (scaled.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize(
    "altitudes", [[500.0] * 3, [500.0, 500.1, 500.2, 500.3, 500.4] + [9000.0] * 50]
)
def test_few_distinct_points_get_one_regime_each(spark, tmp_path, altitudes):
    events = normal_flight_events(
        make_df(spark, [make_state(baro_altitude=altitude) for altitude in altitudes])
    )
    train_regimes(events, f"{tmp_path}/model")
    regimes = (
        assign_regimes(events, f"{tmp_path}/model")
        .select("regime", "baro_altitude")
        .distinct()
    )
    assert_rows(regimes, enumerate(sorted(set(altitudes))))


def test_outlier_scores_are_mahalanobis_distances(spark, data_dir):
    def classify_phase(rate: float) -> str:
        return "CLIMB" if rate > 2.5 else "DESCENT" if rate < -2.5 else "CRUISE"

    history = [
        row[1:]
        for row in tuples(
            run_sql(load_sql_definition("normal_flight_events"), data_dir)
        )
    ]
    models = {}
    for phase in ("CLIMB", "DESCENT", "CRUISE"):
        features = np.array([row for row in history if classify_phase(row[2]) == phase])
        models[phase] = features.mean(axis=0), np.linalg.inv(np.cov(features.T))
    decoded_sql = load_sql_definition("decoded_messages")
    airborne_sql = f"SELECT message_id, {', '.join(READING_COLUMNS)} FROM ({decoded_sql}) WHERE NOT on_ground"
    expected = []
    for message_id, *features in tuples(run_sql(airborne_sql, data_dir).drop_null()):
        mean, precision = models[classify_phase(features[2])]
        score = math.sqrt((features - mean) @ precision @ (features - mean))
        expected.append((message_id, classify_phase(features[2]), score, score > 4))
    assert_rows(stream_outlier_scores(spark, data_dir), expected)


def test_outlier_score_is_null_for_short_constant_or_collinear_history(spark, tmp_path):
    history = [
        make_state(
            vertical_rate=3.0 + n % 4, baro_altitude=n * 99.0, velocity=n * n * 1.0
        )
        for n in range(9)
    ]
    history += [
        make_state(vertical_rate=0.1, baro_altitude=n * 99.0, velocity=n * n * 0.1)
        for n in range(50)
    ]
    history += [
        make_state(vertical_rate=-3.0 - n % 4, baro_altitude=n * 0.3, velocity=n * 0.1)
        for n in range(50)
    ]
    states = make_df(spark, history)
    train_outlier_model(states, f"{tmp_path}/model")
    assert_rows(
        score_outliers(states, f"{tmp_path}/model")
        .select("score", "is_outlier")
        .distinct(),
        [(None, False)],
    )


def squared_errors(spark, folder: str) -> list[float]:
    """Return the sum of squared errors for the model and the previous-day and per-country hourly mean baselines."""
    forecast = (
        queries.forecast_hourly_traffic(spark, folder)
        .drop("actual_count")
        .toArrow()
        .to_pandas()
    )
    pdf = (
        run_sql(load_sql_definition("hourly_traffic_history"), folder)
        .to_pandas()
        .merge(forecast)
    )
    return [
        ((pdf[column] - pdf.actual_count) ** 2).sum()
        for column in ("forecast", "day_before", "flat")
    ]


def test_forecast_beats_previous_day_baseline_on_sparse_traffic(spark, samples):
    model_sse, previous_day_sse, _ = squared_errors(spark, str(samples / "sf0.01"))
    assert model_sse <= previous_day_sse


def test_forecast_beats_both_baselines_on_dense_traffic(spark, samples):
    model_sse, previous_day_sse, hourly_mean_sse = squared_errors(
        spark, str(samples / "sf0.1")
    )
    assert model_sse <= 0.85 * previous_day_sse and model_sse < hourly_mean_sse


def test_forecast_covers_every_known_country_and_hour(spark, data_dir):
    result = queries.forecast_hourly_traffic(spark, data_dir)
    actuals_sql = f"SELECT * EXCLUDE (day_before, flat) FROM ({load_sql_definition('hourly_traffic_history')})"
    assert_matches_sql(result.drop("forecast"), actuals_sql, data_dir)
    assert all(
        math.isfinite(value) and value >= 0
        for (value,) in tuples(result.select("forecast"))
    )


def test_forecast_ignores_outages_and_future_data(spark):
    day_offsets = [-5 * DAY] * 2 + [-DAY] * 2 + [0] * 30 + [DAY] * 9
    forecast = forecast_day(
        make_df(spark, [make_state(offset + 7 * HOUR) for offset in day_offsets]),
        date(2024, 3, 6),
    )
    assert_rows(forecast.where("forecast > 0"), [("Testland", "07", 30, 2.0)])


def make_flight(
    icao24: str,
    arc_degrees: float,
    rng: random.Random,
    westward: bool = False,
    lat_offset: float = 0,
) -> list[dict]:
    """Build states for a 10-degree flight along the equator and across the date line, arcing `arc_degrees` north."""
    num_steps = rng.randrange(20, 40)
    fractions = [step / num_steps for step in range(num_steps + 1)]
    return [
        make_state(
            step * 120,
            icao24=icao24,
            latitude=lat_offset
            + arc_degrees * math.sin(math.pi * fraction)
            + rng.gauss(0, 0.01),
            longitude=(175 + 10 * fraction + 180) % 360 - 180,
        )
        for step, fraction in enumerate(reversed(fractions) if westward else fractions)
    ]
