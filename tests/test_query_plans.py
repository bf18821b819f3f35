"""Tests for query plan properties needed at scale: predicate pushdown, column and partition pruning, and few scans."""

import re
from datetime import date

import pytest

from flightloom.analytics import queries as analytics
from flightloom.analytics.traffic import flight_metrics
from flightloom.functions.clock import DAY
from flightloom.operators.frames import filter_by_days
from flightloom.plans import queries as plans
from flightloom.schemas import RAW_FLIGHTS
from flightloom.sources.inputs import read_states
from flightloom.warehouse.catalog import RAW_FLIGHTS_TABLE, create_scratch_warehouse
from flightloom.warehouse.folders import DayPartitionedDataset
from flightloom.warehouse.loads import split_incomplete
from flightloom.warehouse.repair import repair_days
from tests.support import assert_rows, make_df, make_state, tuples


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_country_summary_prunes_unused_columns(spark, awkward_dir, plan_of):
    (columns,) = re.findall(
        "ReadSchema: struct<(.*)>",
        plan_of(analytics.country_summary(spark, awkward_dir)),
    )
    assert re.findall(r"(\w+):", columns) == [
        "icao24",
        "origin_country",
        "baro_altitude",
        "velocity",
        "ingestion_date",
    ]


def test_date_and_required_field_filters_are_pushed_down(spark, awkward_dir, plan_of):
    states = read_states(spark, awkward_dir)
    assert "EqualTo(ingestion_date,2024-03-06)" in plan_of(
        flight_metrics(filter_by_days(states, [date(2024, 3, 6)]))
    )
    assert "Or(IsNull(event_id),IsNull(icao24))" in plan_of(
        split_incomplete(states, ["event_id", "icao24"])[1]
    )


def test_summary_view_uses_partition_pruning(spark, awkward_dir, plan_of):
    assert re.search(
        "PartitionFilters: .*= 2024-03-06",
        plan_of(plans.daily_warehouse_refresh(spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    ("loads", "pairing_scans"),
    [(0, 0), (1, 0), (2, 2)],
    ids=["missed", "equal", "doubled"],
)
def test_repair_scans_each_store_once_for_row_counts(
    spark, tmp_path, plan_of, monkeypatch, loads, pairing_scans
):
    lake = DayPartitionedDataset(spark, str(tmp_path), RAW_FLIGHTS)
    table = create_scratch_warehouse(spark).create_table(RAW_FLIGHTS_TABLE)
    first_day_row = make_state()
    second_day_row = make_state(DAY)
    lake.replace_days(make_df(spark, [first_day_row, second_day_row]))
    table.append(make_df(spark, [first_day_row, *[second_day_row] * loads]))
    df_class = type(table.read())
    original_collect, scans = df_class.collect, []

    def record_scans_and_collect(df):
        scans.extend(
            re.findall(r"\(\d+\) Scan parquet.*?ReadSchema", plan_of(df), re.DOTALL)
        )
        return original_collect(df)

    with monkeypatch.context() as patch:
        patch.setattr(df_class, "collect", record_scans_and_collect)
        repair_days(lake, table)
    second_day_scans = [
        scan for scan in scans if re.search("PartitionFilters: .*= 2024-03-07", scan)
    ]
    assert (len(scans), len(second_day_scans)) == (2 + pairing_scans, pairing_scans)
    assert_rows(table.read(), tuples(lake.read()))
