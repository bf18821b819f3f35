"""Tests for the quality gate as invoked by a scheduler, schema validation, quarantine and drift detection."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from flightloom.analytics.traffic import flight_metrics
from flightloom.errors import QualityCheckError
from flightloom.functions.clock import DAY
from flightloom.quality import queries
from flightloom.quality.checks import quarantine_bad_values
from flightloom.quality.drift import daily_drift
from flightloom.quality.gate import enforce_gate, gate_history
from flightloom.schemas import BATCH_RUN
from tests.support import MIDNIGHT, assert_rows, make_df, make_state, utc

TEST_DATE = date(2024, 3, 6)


def compute_metrics(spark, *states: dict):
    return flight_metrics(make_df(spark, states or [make_state()]))


def test_gate_passes_at_null_and_freshness_thresholds(spark):
    metrics = compute_metrics(
        spark, *[make_state(icao24=None)] * 5, *[make_state(baro_altitude=None)] * 15
    )
    results = enforce_gate(metrics, TEST_DATE, utc(MIDNIGHT + 2 * DAY - 1))
    assert [
        (result.check_name, result.status, result.observed) for result in results
    ] == [
        ("row_count", "passed", 20),
        ("nulls", "passed", 0),
        ("schema", "passed", 0),
        ("freshness", "passed", 1),
    ]


def test_empty_day_fails_row_count_check_first(spark):
    with pytest.raises(
        QualityCheckError, match="row_count failed: No data found for date 2024-03-07"
    ):
        enforce_gate(
            compute_metrics(spark).drop("callsign"),
            date(2024, 3, 7),
            utc(MIDNIGHT + 9 * DAY),
        )


def test_gate_ignores_rows_ingested_after_as_of_time(spark):
    metrics = compute_metrics(spark).withColumn(
        "ingestion_timestamp", F.lit(MIDNIGHT + 10)
    )
    assert enforce_gate(metrics, TEST_DATE, utc(MIDNIGHT + 10))
    with pytest.raises(QualityCheckError, match="No data"):
        enforce_gate(metrics, TEST_DATE, utc(MIDNIGHT + 9.999))


def test_null_check_reports_all_violations(spark):
    metrics = compute_metrics(
        spark, *[make_state(icao24=None, latitude=None, baro_altitude=None)] * 11
    )
    with pytest.raises(QualityCheckError) as exc_info:
        enforce_gate(metrics, TEST_DATE, utc(MIDNIGHT))
    assert str(exc_info.value).endswith(
        "null_icao24: 11 nulls (threshold: 5), null_latitude: 11 nulls (threshold: 10)"
    )


def test_schema_check_reports_all_violations(spark):
    metrics = (
        compute_metrics(spark)
        .withColumnRenamed("longitude", "Longitude")
        .withColumn("speed_kmh", F.lit(1))
    )
    with pytest.raises(QualityCheckError) as exc_info:
        enforce_gate(metrics, TEST_DATE, utc(MIDNIGHT))
    assert str(exc_info.value).endswith(
        "Missing field: longitude, Field speed_kmh has type INTEGER, expected FLOAT"
    )


def test_freshness_check_fails_when_latest_date_is_two_days_old(spark):
    with pytest.raises(QualityCheckError, match="2024-03-06, is 2 days old"):
        enforce_gate(compute_metrics(spark), TEST_DATE, utc(MIDNIGHT + 2 * DAY))


def test_schema_failure_skips_freshness_check(spark):
    metrics = (
        compute_metrics(spark)
        .drop("callsign")
        .withColumn("ingestion_timestamp", F.lit(MIDNIGHT))
    )
    runs = make_df(
        spark,
        [{"run_id": 1, "processing_date": TEST_DATE, "started_at": utc(MIDNIGHT)}],
        BATCH_RUN,
    )
    expected = [
        (1, "passed", 1),
        (2, "passed", 0),
        (3, "failed", 1),
        (4, "skipped", None),
    ]
    assert_rows(
        gate_history(metrics, runs).select("step", "status", "observed"), expected
    )


def test_only_metrics_table_matches_expected_schema(spark, data_dir):
    results = queries.schema_check(spark, data_dir)
    assert results.count() == 24
    assert results.filter(
        "passed != (message IS NULL) OR passed != (expected_type <=> actual_type)"
    ).isEmpty()
    missing = [
        (table, None, f"Missing field: {field}")
        for table in ("flight_states", "staged_flights")
        for field in ("altitude_km", "speed_kmh")
    ]
    type_mismatch = (
        "flight_states",
        "STRING",
        "Field ingestion_date has type STRING, expected DATE",
    )
    assert_rows(
        results.filter("NOT passed").select("table_name", "actual_type", "message"),
        [*missing, type_mismatch],
    )


def test_quarantine_is_idempotent_and_records_invalid_fields(spark, tmp_path):
    rows = [
        make_state(event_id="a", icao24="ABC123", velocity=-1.0),
        make_state(event_id="b", squawk="7780"),
        make_state(icao24=None),
    ]
    for _ in range(2):
        quarantine_bad_values(make_df(spark, rows), str(tmp_path))
    quarantined = spark.read.parquet(str(tmp_path)).select("event_id", "bad_fields")
    assert_rows(quarantined, [("a", ["icao24", "velocity"]), ("b", ["squawk"])])


def test_drift_flags_metres_to_feet_change_as_major_shift(spark):
    scale_by_day = {0: 1.0, 1: 1.0, 3: 3.28}
    rows = [
        make_state(day * DAY, baro_altitude=scale * n * 100)
        for day, scale in scale_by_day.items()
        for n in range(120)
    ]
    shifts = daily_drift(make_df(spark, rows)).filter("is_major_shift")
    expected = [(date(2024, 3, 9), "baro_altitude", date(2024, 3, 7))]
    assert_rows(shifts.select("ingestion_date", "reading", "compared_date"), expected)
