"""Tests for failure handling and reruns in multi-step pipelines."""

from datetime import date
from pathlib import Path

import pytest

from flightloom.analytics.traffic import flight_metrics
from flightloom.cli.batch import AGGREGATE_JOBS
from flightloom.errors import QualityCheckError, QualityGateError, MissingData
from flightloom.functions.clock import DAY
from flightloom.plans import daily, end_to_end
from flightloom.plans.backfill import (
    CheckpointStore,
    backfill,
    backfill_report,
    date_range,
)
from flightloom.plans.daily import (
    MetricsStores,
    derive_daily_metrics,
    metrics_folders,
    refresh_day,
)
from flightloom.quality.gate import enforce_gate
from flightloom.schemas import SNAPSHOT
from flightloom.warehouse.catalog import Warehouse
from flightloom.warehouse.lake import publish_day
from tests.support import (
    MIDNIGHT,
    assert_rows,
    data_file_mtimes,
    make_df,
    make_state,
    utc,
)

DAYS = date_range(date(2024, 3, 6), date(2024, 3, 9))


@pytest.fixture
def stores(spark, tmp_path) -> MetricsStores:
    processed, lake = (
        metrics_folders(spark, f"{tmp_path}/{layer}") for layer in ("processed", "lake")
    )
    return MetricsStores(
        processed, lake, Warehouse(spark, tmp_path.name, f"{tmp_path}/warehouse")
    )


@pytest.fixture
def states(spark):
    """Return two states on the first day, none on the second, and one on each of the next two."""
    return make_df(
        spark,
        [
            make_state(),
            make_state(velocity=999.0),
            make_state(2 * DAY),
            make_state(3 * DAY),
        ],
    )


def test_reprocessing_overwrites_partition_even_with_empty_input(stores, states):
    derive_daily_metrics(states, stores.processed, DAYS)
    derive_daily_metrics(states.filter("velocity < 999"), stores.processed, DAYS[:1])
    derive_daily_metrics(states.filter("false"), stores.processed, DAYS[3:])
    assert_rows(
        stores.processed.read().select("ingestion_date"), [(DAYS[0],), (DAYS[2],)]
    )


def test_processing_time_is_constant_within_run(stores, states):
    derive_daily_metrics(states.repartition(4), stores.processed, DAYS)
    assert stores.processed.read().select("processing_time").distinct().count() == 1


def test_as_of_overrides_processing_time(states):
    assert_rows(
        flight_metrics(states, as_of=utc(7)).select("processing_time").distinct(),
        [(utc(7),)],
    )


def test_view_shows_latest_run_and_table_retains_earlier_days(spark, stores, states):
    reports = [refresh_day(states, stores, day) for day in (DAYS[0], DAYS[2], DAYS[2])]
    assert [report.rows_loaded for report in reports] == [2, 1, 1] and reports[
        0
    ].bytes_loaded > 0
    view = spark.table(stores.warehouse.qualified(daily.SUMMARY_VIEW))
    assert_rows(view, [("Testland", DAYS[2], 1, 1, 9.0, 720.0)])
    assert stores.table.read().count() == 3


def test_empty_day_fails_before_warehouse_write(stores, states):
    with pytest.raises(MissingData):
        refresh_day(states, stores, DAYS[1])
    assert not stores.table.exists()


def test_rerun_on_empty_source_fails_and_preserves_existing_data(
    spark, stores, states, tmp_path
):
    for day in (DAYS[0], DAYS[2]):
        refresh_day(states, stores, day)
    mtimes_before = data_file_mtimes(tmp_path)
    with pytest.raises(MissingData):
        refresh_day(states.filter("false"), stores, DAYS[0])
    assert data_file_mtimes(tmp_path) == mtimes_before
    backfill(
        states.filter("false"),
        stores,
        CheckpointStore(spark, f"{tmp_path}/ledger"),
        DAYS,
    )
    assert (
        stores.processed.read().count()
        == stores.lake.read().count()
        == stores.table.read().count()
        == 3
    )
    assert (
        spark.table(stores.warehouse.qualified(daily.SUMMARY_VIEW)).first().flight_date
        == DAYS[2]
    )


def test_empty_partition_is_not_published(stores, states):
    refresh_day(states, stores, DAYS[0])
    derive_daily_metrics(states.filter("false"), stores.processed, DAYS[:1])
    with pytest.raises(MissingData):
        publish_day(stores.processed, stores.lake, DAYS[0])
    assert stores.lake.read().count() == 2


def test_quality_gate_failure_reports_violations_without_rollback(
    spark, stores, states
):
    assert (
        refresh_day(
            states, stores, DAYS[2], gate_as_of=utc(MIDNIGHT + 3 * DAY)
        ).rows_loaded
        == 1
    )
    with pytest.raises(QualityGateError, match="null_icao24: 6 nulls") as exc_info:
        refresh_day(
            make_df(spark, [make_state(icao24=None)] * 6),
            stores,
            DAYS[0],
            gate_as_of=utc(MIDNIGHT),
        )
    assert (
        exc_info.value.check_name,
        exc_info.value.observed,
        stores.table.read().count(),
    ) == ("nulls", 1, 7)


def test_quality_gate_ignores_future_days_without_ingestion_timestamp(states):
    metrics = flight_metrics(states)
    assert enforce_gate(metrics, DAYS[0], utc(MIDNIGHT + DAY))[-1].observed == 1
    with pytest.raises(QualityGateError, match="No data"):
        enforce_gate(metrics, DAYS[3], utc(MIDNIGHT + DAY))


def test_resumed_backfill_skips_completed_steps(spark, stores, states, tmp_path):
    checkpoints = CheckpointStore(spark, f"{tmp_path}/ledger")
    assert not backfill(
        states,
        stores,
        checkpoints,
        DAYS,
        days_per_pass=1,
        pause_after=(DAYS[2], "publish"),
    )
    statuses = [
        row.status
        for row in backfill_report(stores, DAYS).orderBy("ingestion_date").collect()
    ]
    assert statuses == ["loaded", "empty", "published", "empty"]

    mtimes_before = data_file_mtimes(tmp_path)
    assert backfill(states, stores, CheckpointStore(spark, f"{tmp_path}/ledger"), DAYS)
    assert mtimes_before.items() <= data_file_mtimes(tmp_path).items()
    expected = [
        ("loaded", 2, 2, 1),
        ("empty", 0, 0, 0),
        ("loaded", 1, 1, 0),
        ("loaded", 1, 1, 0),
    ]
    assert_rows(
        backfill_report(stores, DAYS),
        [(day, *row) for day, row in zip(DAYS, expected, strict=True)],
    )


@pytest.mark.parametrize("kind", AGGREGATE_JOBS)
def test_aggregate_rebuild_does_not_duplicate_rows(states, tmp_path, kind):
    first_count, second_count = (
        AGGREGATE_JOBS[kind](states, str(tmp_path)).count() for _ in range(2)
    )
    assert first_count == second_count > 0


def append_snapshot(spark, folder: str, snapshot_id: int, day: int = 0) -> None:
    body = '{"states": [["a", "", "X"], null, [null]]}'
    record = {
        "snapshot_id": snapshot_id,
        "fetched_at": utc(MIDNIGHT + day * DAY),
        "http_status": 200,
        "body": body,
    }
    make_df(spark, [record], SNAPSHOT).write.parquet(folder, "append")


def test_platform_rerun_ingests_only_new_snapshots(spark, stores, tmp_path):
    for poll_count in (1, 2):
        append_snapshot(spark, f"{tmp_path}/snapshots", poll_count)
        summary = end_to_end.run_platform(
            f"{tmp_path}/snapshots", stores, f"{tmp_path}/streams"
        )
        assert_rows(
            summary,
            [
                ("X", DAYS[0], 1, poll_count, None, None),
                (None, DAYS[0], 0, poll_count, None, None),
            ],
        )
    assert stores.table.read().select("event_id").distinct().count() == 4


def test_platform_rerun_does_not_rewrite_completed_days(spark, stores, tmp_path):
    mtimes = []
    for day in (0, 1):
        append_snapshot(spark, f"{tmp_path}/snapshots", day, day)
        assert end_to_end.run_platform(
            f"{tmp_path}/snapshots", stores, f"{tmp_path}/streams"
        ).count() == 2 * (day + 1)
        mtimes.append(data_file_mtimes(tmp_path))
    assert mtimes[0].items() < mtimes[1].items()


def test_platform_rerun_does_not_read_files_from_previous_run(spark, stores, tmp_path):
    append_snapshot(spark, f"{tmp_path}/snapshots", 0)
    end_to_end.run_platform(f"{tmp_path}/snapshots", stores, f"{tmp_path}/streams")
    for folder in ("snapshots", "streams/landing", "processed", "lake"):
        for path in data_file_mtimes(tmp_path / folder):
            Path(path).write_bytes(b"spoiled on purpose")
    append_snapshot(spark, f"{tmp_path}/snapshots", 1, day=1)
    assert (
        end_to_end.run_platform(
            f"{tmp_path}/snapshots", stores, f"{tmp_path}/streams"
        ).count()
        == 4
    )


def test_platform_detects_row_loss_between_stages(spark, stores, tmp_path, monkeypatch):
    original_fn = end_to_end.flight_metrics
    monkeypatch.setattr(
        end_to_end,
        "flight_metrics",
        lambda states: original_fn(states.dropna(subset="icao24")),
    )
    append_snapshot(spark, f"{tmp_path}/snapshots", 1)
    with pytest.raises(QualityCheckError, match="disagree"):
        end_to_end.run_platform(f"{tmp_path}/snapshots", stores, f"{tmp_path}/streams")
