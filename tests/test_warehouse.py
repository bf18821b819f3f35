"""Tests for the storage jobs: overwrite scope, input validation and failure recovery."""

import csv
import json
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightloom.analytics.traffic import flight_metrics, summarize_countries
from flightloom.errors import (
    QualityCheckError,
    TableDefinitionError,
    LoadRejectedError,
    MissingData,
    UnsupportedFormatError,
)
from flightloom.functions.clock import DAY, HOUR
from flightloom.operators.frames import conform_to_schema
from flightloom.schemas import (
    COUNTRY_SUMMARY,
    DELIVERY,
    FLIGHT,
    LONG,
    MESSAGE,
    RAW_FLIGHTS,
    field_types,
    record,
)
from flightloom.warehouse import exports, housekeeping
from flightloom.warehouse.catalog import RAW_FLIGHTS_TABLE, Table, TableSpec, Warehouse
from flightloom.warehouse.exports import export_table, read_export
from flightloom.warehouse.folders import DayPartitionedDataset
from flightloom.warehouse.lake import copy_tree, folder_totals, list_files, publish_day
from flightloom.warehouse.loads import WriteMode, load_files
from flightloom.warehouse.merge import merge_delivery, refresh_summary
from flightloom.warehouse.repair import repair_days
from flightloom.warehouse.statements import run_statement
from flightloom.warehouse.versions import VersionedDayPartitions
from tests.support import (
    MIDNIGHT,
    assert_rows,
    data_file_mtimes,
    make_df,
    make_state,
    tuples,
    utc,
)

DAYS = [date(2024, 3, 6) + timedelta(days=offset) for offset in range(4)]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path.name, str(tmp_path / "it's a warehouse"))


@pytest.fixture
def three_days(spark):
    return make_df(
        spark,
        [
            make_state(day * DAY, event_id=event_id)
            for day, event_id in enumerate("abc")
        ],
    )


@pytest.fixture
def raw_table(warehouse, three_days) -> Table:
    table = warehouse.create_table(RAW_FLIGHTS_TABLE)
    table.append(three_days)
    return table


@pytest.fixture
def delivery(spark):
    """Build a delivery that moves event a (its partition's only row) to the next day, inserts d and has one invalid row."""
    rows = [
        make_state(0, event_id="a", callsign="EARLY"),
        make_state(DAY, event_id="a", callsign=None),
        make_state(0, event_id="a", icao24=None),
        make_state(3 * DAY, event_id="d"),
    ]
    numbered_rows = [row | {"line_id": line_id} for line_id, row in enumerate(rows)]
    return conform_to_schema(
        make_df(spark, numbered_rows, record(line_id=LONG, **field_types(FLIGHT))),
        DELIVERY,
    )


EXPECTED_MERGED_ROWS = [
    ("a", None, DAYS[1]),
    ("b", "TST1", DAYS[1]),
    ("c", "TST1", DAYS[2]),
    ("d", "TST1", DAYS[3]),
]


def read_events(table: Table):
    return table.read().select("event_id", "callsign", "ingestion_date")


def day_file_mtimes(folder: Path, day: date) -> dict:
    return {
        path: mtime
        for path, mtime in data_file_mtimes(folder).items()
        if str(day) in path
    }


def test_load_quarantines_incomplete_rows_with_reason(spark, warehouse, tmp_path):
    rows = [
        make_state(event_id="a", icao24=""),
        make_state(event_id="b", icao24=None),
        make_state(event_id=None, icao24=None),
    ]
    make_df(spark, rows).write.parquet(f"{tmp_path}/source")
    table = warehouse.create_table(RAW_FLIGHTS_TABLE)
    assert (
        load_files(
            table, f"{tmp_path}/source", f"{tmp_path}/quarantine", source_schema=FLIGHT
        )
        == 1
    )
    assert table.read().schema == RAW_FLIGHTS
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "event_id", "reason"
    )
    assert_rows(
        quarantined_df, [("b", "missing icao24"), (None, "missing event_id, icao24")]
    )


def test_write_modes(raw_table, delivery, tmp_path):
    delivery.write.parquet(f"{tmp_path}/source")

    def load_and_get_event_ids(mode: WriteMode) -> str:
        load_files(raw_table, f"{tmp_path}/source", f"{tmp_path}/quarantine", mode)
        return "".join(sorted(row.event_id for row in raw_table.read().collect()))

    mtimes_before = data_file_mtimes(tmp_path)
    with pytest.raises(LoadRejectedError):
        load_and_get_event_ids(WriteMode.IF_EMPTY)
    assert data_file_mtimes(tmp_path) == mtimes_before
    assert load_and_get_event_ids(WriteMode.APPEND) == "aaabcd"
    assert load_and_get_event_ids(WriteMode.TRUNCATE) == "aad"
    raw_table.drop_days(DAYS)
    assert load_and_get_event_ids(WriteMode.IF_EMPTY) == "aad"


@pytest.mark.parametrize("day_column", ["ingestion_date", None])
def test_failed_overwrite_preserves_existing_data(
    spark, warehouse, three_days, day_column
):
    table = warehouse.create_table(TableSpec("states", RAW_FLIGHTS, day_column))
    table.append(three_days)
    with pytest.raises(PySparkException, match="unreadable"):
        table.replace_all(
            spark.range(3).select(F.raise_error("unreadable").alias("event_id"))
        )
    assert table.read().count() == 3


def test_replace_days_preserves_other_partitions_and_files(spark, three_days, tmp_path):
    (tmp_path / "_notes.txt").write_text("keep")
    dataset = DayPartitionedDataset(spark, str(tmp_path), RAW_FLIGHTS)
    dataset.replace_days(three_days)
    dataset.replace_days(three_days.filter("event_id = 'b'"), DAYS[:2])
    assert_rows(dataset.read().select("event_id"), [("b",), ("c",)])
    assert (tmp_path / "_notes.txt").exists()


def test_raw_table_is_sorted_within_files(spark, warehouse):
    table = warehouse.create_table(RAW_FLIGHTS_TABLE)
    table.append(
        make_df(
            spark,
            [
                make_state(origin_country="CAB"[n % 3], icao24=str(n * 7 % 10))
                for n in range(30)
            ],
        )
    )
    stored_df = spark.table(table.name).select(
        "_metadata.file_name", "_metadata.row_index", "origin_country", "icao24"
    )
    sort_keys = [
        (file, country, icao24)
        for file, _, country, icao24 in sorted(tuples(stored_df))
    ]
    assert sort_keys == sorted(sort_keys)


def test_new_catalog_registers_existing_table_files(spark, raw_table, tmp_path):
    reopened_warehouse = Warehouse(
        spark, f"{tmp_path.name}_again", str(tmp_path / "it's a warehouse")
    )
    table = reopened_warehouse.create_table(
        TableSpec(RAW_FLIGHTS_TABLE.name, FLIGHT, day_column=None)
    )
    assert (
        table.read().count() == 3
        and table.read().schema == RAW_FLIGHTS
        and table.required == raw_table.required
    )


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, raw_table, delivery, tmp_path
):
    unaffected_mtimes = day_file_mtimes(tmp_path, DAYS[2])
    report = merge_delivery(raw_table, delivery, f"{tmp_path}/first")
    assert (report.inserted, report.replaced) == (1, 1) and raw_table.days() == DAYS[1:]
    assert spark.read.parquet(f"{tmp_path}/first/rejected").count() == 1
    assert merge_delivery(raw_table, delivery, f"{tmp_path}/second").inserted == 0
    assert_rows(read_events(raw_table), EXPECTED_MERGED_ROWS)
    assert day_file_mtimes(tmp_path, DAYS[2]) == unaffected_mtimes


def test_merge_recovers_from_interrupted_partition_overwrite(
    raw_table, delivery, tmp_path, monkeypatch
):
    def drop_partitions_and_fail(table, rows, days):
        table.drop_days(days)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "replace_days", drop_partitions_and_fail)
        merge_delivery(raw_table, delivery, f"{tmp_path}/work")
    assert merge_delivery(raw_table, delivery, f"{tmp_path}/work").replaced == 1
    assert_rows(read_events(raw_table), EXPECTED_MERGED_ROWS)


def test_summary_refresh_drops_empty_partitions_and_preserves_others(
    spark, three_days, delivery, tmp_path
):
    summary = DayPartitionedDataset(
        spark, str(tmp_path), COUNTRY_SUMMARY, "flight_date"
    )
    summary.replace_days(summarize_countries(flight_metrics(three_days)))
    unaffected_mtimes = day_file_mtimes(tmp_path, DAYS[2])
    assert refresh_summary(summary, three_days, delivery) == [DAYS[0], DAYS[1], DAYS[3]]
    assert_rows(
        summary.read().select("flight_date", "total_flights"),
        [(DAYS[1], 2), (DAYS[2], 1), (DAYS[3], 1)],
    )
    assert day_file_mtimes(tmp_path, DAYS[2]) == unaffected_mtimes


def test_publish_overwrites_one_partition_and_rejects_missing_day(
    spark, three_days, tmp_path
):
    processed, lake = (
        DayPartitionedDataset(spark, f"{tmp_path}/{zone}", RAW_FLIGHTS)
        for zone in ("processed", "lake")
    )
    lake.replace_days(three_days)
    processed.replace_days(
        make_df(spark, [make_state(event_id="x"), make_state(event_id="y")])
    )
    mtimes_before = data_file_mtimes(tmp_path)
    with pytest.raises(MissingData):
        publish_day(processed, lake, DAYS[1])
    assert data_file_mtimes(tmp_path) == mtimes_before
    assert (
        publish_day(processed, lake, DAYS[0]).path
        == f"{tmp_path}/lake/ingestion_date=2024-03-06"
    )
    assert_rows(lake.read().select("event_id"), [(event_id,) for event_id in "xybc"])
    assert day_file_mtimes(tmp_path, DAYS[1]).items() <= mtimes_before.items()


@pytest.mark.parametrize("file_format", ["Parquet", "cSv", "JSON", "avro"])
def test_exports_round_trip_edge_case_values(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " ",
        '""',
        '"',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "end\\",
        '\\"',
        "\\N",
        "#",
        "007",
        "﻿é",
        "\0",
    ]
    arrays = [None, [], [None], [1, 1]]
    df = make_df(
        spark,
        [
            make_state(
                event_id=text, callsign=text, sensors=arrays[n % 4], velocity=0.1 * n
            )
            for n, text in enumerate(texts)
        ],
    ).withColumn("seen_at", F.lit(utc(MIDNIGHT + 0.000001)))
    export_table(df, f"{tmp_path}/export", file_format)
    assert_rows(
        read_export(spark, f"{tmp_path}/export", df.schema, file_format),
        tuples(df),
        tolerance=0,
    )


def test_exports_can_be_read_without_spark(spark, tmp_path):
    texts = ['say "hi",\n\\ ', "return\ronly"]
    df = (
        make_df(spark, [make_state(callsign=text) for text in texts])
        .select("callsign", "ingestion_hour")
        .coalesce(1)
    )
    for file_format in ("csv", "json", "avro"):
        export_table(df, f"{tmp_path}/{file_format}", file_format)
    with next(tmp_path.glob("csv/*.csv")).open(newline="") as file:
        assert list(csv.reader(file)) == [df.columns, *([text, "00"] for text in texts)]
    with next(tmp_path.glob("json/*.json")).open() as file:
        assert [json.loads(line)["callsign"] for line in file] == texts
    avro_bytes = next(tmp_path.glob("avro/*.avro")).read_bytes()
    assert avro_bytes.startswith(b"Obj\x01") and b'"name":"callsign"' in avro_bytes


@pytest.mark.parametrize("file_format", ["xml", "avro"])
def test_export_writes_nothing_for_unknown_or_unavailable_format(
    three_days, tmp_path, monkeypatch, file_format
):
    monkeypatch.setattr(exports, "AVRO_SOURCE", "not.installed")
    with pytest.raises(UnsupportedFormatError):
        export_table(three_days, f"{tmp_path}/export", file_format)
    assert not (tmp_path / "export").exists()


def test_copy_preserves_partition_paths_and_never_overwrites(spark, tmp_path):
    source = tmp_path / "a+b 100%"
    target = tmp_path / "copy"
    df = make_df(
        spark,
        [
            make_state(7 * HOUR, origin_country=country)
            for country in ("A/B: é", None, "x")
        ],
    )
    df.write.partitionBy("origin_country", "ingestion_hour").parquet(str(source))
    mtimes_before = data_file_mtimes(source)
    copy_tree(spark, str(source), str(target))
    partition_dirs = [
        {Path(path).parent.relative_to(root) for path in data_file_mtimes(root)}
        for root in (source, target)
    ]
    assert (
        partition_dirs[0] == partition_dirs[1]
        and data_file_mtimes(source) == mtimes_before
    )
    with pytest.raises(AnalysisException):
        copy_tree(spark, str(source), str(target))


def test_manifest_lists_data_files_under_prefix(spark, three_days, tmp_path):
    root = tmp_path / "the lake"
    for folder in ("flights/a b", "flights_old", "staging"):
        three_days.repartition(2).write.parquet(f"{root}/{folder}")
    expected = [
        (str(path.relative_to(root)), path.stat().st_size)
        for path in root.glob("flights/*/*.parquet")
    ]
    assert_rows(
        list_files(spark, str(root), "flights/").select("path", "size"), expected
    )
    assert_rows(
        folder_totals(spark, str(root), "fli").select("folder", "row_count"),
        [("flights/a b", 3), ("flights_old", 3)],
    )
    assert (
        list_files(spark, str(root), "nothing/here").isEmpty()
        and folder_totals(spark, str(root), "x").isEmpty()
    )


def test_compaction_splits_skewed_key_and_commits_only_after_validation(
    spark, tmp_path, monkeypatch
):
    rows = [make_state(event_id="same")] * 300 + [
        make_state(DAY, origin_country=country) for country in ("b", None, "B", "é")
    ]
    make_df(spark, rows).repartition(10).write.parquet(f"{tmp_path}/landing")
    landing_df = spark.read.parquet(f"{tmp_path}/landing")
    target = VersionedDayPartitions(spark, f"{tmp_path}/compacted")
    with monkeypatch.context() as patch, pytest.raises(QualityCheckError):
        patch.setattr(housekeeping, "first_count_mismatch", lambda *_: "a lost row")
        housekeeping.compact(landing_df, target)
    assert target.read(FLIGHT).isEmpty()

    housekeeping.compact(landing_df, target, target_file_bytes=20_000)
    assert_rows(target.read(FLIGHT).select(FLIGHT.names), tuples(landing_df))
    skewed, other = sorted(
        housekeeping.compaction_report(landing_df, target.read(FLIGHT)).collect()
    )
    assert (skewed.row_count, skewed.event_count, skewed.files_before) == (
        300,
        1,
        10,
    ) and 1 < skewed.files_after < 10
    assert skewed.clustered and other.clustered


def test_compaction_report_detects_unsorted_file(spark, tmp_path):
    make_df(
        spark, [make_state(origin_country="b"), make_state(origin_country=None)]
    ).coalesce(1).write.parquet(f"{tmp_path}/files")
    unsorted_df = spark.read.parquet(f"{tmp_path}/files")
    assert (
        not housekeeping.compaction_report(unsorted_df, unsorted_df).first().clustered
    )


def test_expiry_retains_message_at_cutoff_and_skips_later_partitions(
    spark, warehouse, tmp_path
):
    cutoff = MIDNIGHT + 12 * HOUR
    time_deltas = [-DAY, -0.000001, 0, DAY]
    records = [
        {"message_id": n, "topic_partition": 0, "broker_time": utc(cutoff + delta)}
        for n, delta in enumerate(time_deltas)
    ]
    archive = housekeeping.archive_messages(warehouse, make_df(spark, records, MESSAGE))
    unaffected_mtimes = day_file_mtimes(tmp_path, DAYS[1])
    assert_rows(housekeeping.expire(archive, utc(cutoff + 168 * HOUR)), [(0, 2)])
    assert_rows(archive.read().select("message_id"), [(2,), (3,)])
    mtimes_after = data_file_mtimes(tmp_path)
    assert (
        unaffected_mtimes.items() <= mtimes_after.items()
        and spark.read.parquet(*mtimes_after).count() == 2
    )
    assert (
        housekeeping.expire(archive, utc(cutoff + 168 * HOUR)).isEmpty()
        and data_file_mtimes(tmp_path) == mtimes_after
    )


def test_deduplication_quarantines_rows_with_null_keys(spark, tmp_path):
    target = DayPartitionedDataset(spark, f"{tmp_path}/kept", housekeeping.DEDUPLICATED)
    rows = [
        make_state(event_id="a", delay=DAY),
        make_state(event_id="b"),
        make_state(last_contact=None),
        make_state(icao24=None),
    ]
    housekeeping.deduplicate(make_df(spark, rows), target, f"{tmp_path}/quarantine")
    assert_rows(target.read().select("event_id", "copy_count"), [("b", 2)])
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 2


def test_sql_parameters_are_bound_as_literals(spark):
    # Synthetic SQL injection attempt.
    injection_payload = "x' OR '1' = '1"
    result = run_statement(
        spark,
        "SELECT :text AS text FROM range(3) WHERE 'x' != :text",
        {"text": injection_payload},
    )
    assert result.row_count == 3 and result.rows.first().text == injection_payload
    with pytest.raises(ParseException):
        run_statement(spark, "SELEC 1")


def make_delivery_line(spark, second: int = 0, **fields):
    return conform_to_schema(
        make_df(spark, [make_state(second, **fields)]).withColumn("line_id", F.lit(1)),
        DELIVERY,
    )


def test_summary_refresh_accumulates_corrections_across_deliveries(spark, tmp_path):
    landing_df = make_df(spark, [make_state(event_id="a")])
    summary = DayPartitionedDataset(
        spark, str(tmp_path), COUNTRY_SUMMARY, "flight_date"
    )
    summary.replace_days(summarize_countries(flight_metrics(landing_df)))
    for event_id, day, expected in [
        ("b", 0, {0: 2}),
        ("c", 0, {0: 3}),
        ("a", 1, {0: 2, 1: 1}),
        ("a", 2, {0: 2, 2: 1}),
    ]:
        refresh_summary(
            summary, landing_df, make_delivery_line(spark, day * DAY, event_id=event_id)
        )
        assert_rows(
            summary.read().select("flight_date", "total_flights"),
            [(DAYS[d], n) for d, n in expected.items()],
        )


def test_merge_rejects_work_folder_reuse_for_different_delivery(
    spark, raw_table, tmp_path
):
    merge_delivery(
        raw_table, make_delivery_line(spark, event_id="x"), f"{tmp_path}/work"
    )
    with pytest.raises(LoadRejectedError, match="another delivery"):
        merge_delivery(
            raw_table, make_delivery_line(spark, event_id="y"), f"{tmp_path}/work"
        )
    assert (
        merge_delivery(
            raw_table, make_delivery_line(spark, event_id="x"), f"{tmp_path}/work"
        ).inserted
        == 1
    )
    assert raw_table.read().count() == 4


def test_retried_load_quarantines_each_row_once(spark, raw_table, tmp_path):
    for source in ("first", "first", "second"):
        make_df(spark, [make_state(event_id=source, icao24=None)]).write.parquet(
            f"{tmp_path}/{source}", mode="ignore"
        )
        load_files(
            raw_table,
            f"{tmp_path}/{source}",
            f"{tmp_path}/quarantine",
            source_schema=FLIGHT,
        )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("event_id"),
        [("first",), ("second",)],
    )


def test_compaction_rewrites_only_partitions_with_new_files(
    spark, three_days, tmp_path
):
    target = VersionedDayPartitions(spark, f"{tmp_path}/compacted")

    def append_and_compact(df) -> list[str]:
        df.write.parquet(f"{tmp_path}/landing", mode="append")
        return housekeeping.compact(spark.read.parquet(f"{tmp_path}/landing"), target)

    assert append_and_compact(three_days) == [str(day) for day in DAYS[:3]]
    mtimes_before = data_file_mtimes(tmp_path / "compacted")
    assert (
        append_and_compact(make_df(spark, [])) == []
        and data_file_mtimes(tmp_path / "compacted") == mtimes_before
    )
    assert append_and_compact(make_df(spark, [make_state(DAY, event_id="d")])) == [
        str(DAYS[1])
    ]
    assert all(
        str(DAYS[1]) in path
        for path in data_file_mtimes(tmp_path / "compacted").keys()
        - mtimes_before.keys()
    )
    assert_rows(
        target.read(FLIGHT).select("event_id"), [(event_id,) for event_id in "abcd"]
    )


SIGHTING_SCHEMA = "`a,token` STRING, seen_at TIMESTAMP, tags ARRAY<INT>"


def test_table_is_partitioned_by_utc_date_of_timestamp(spark, warehouse):
    schema = StructType.fromDDL(SIGHTING_SCHEMA)
    spec = TableSpec("sightings", schema, "seen_at", required=("a,token",))
    warehouse.create_table(spec)
    table = warehouse.table("sightings")
    timestamps = [utc(MIDNIGHT - 1), utc(MIDNIGHT), None]
    df = make_df(
        spark,
        [{"a,token": "x", "seen_at": timestamp} for timestamp in timestamps],
        schema,
    )
    table.append(df)
    assert table.spec == spec and table.days() == [
        DAYS[0] - timedelta(days=1),
        DAYS[0],
        None,
    ]
    assert_rows(table.read(), tuples(df))
    for subset_df in (df.filter("seen_at IS NULL"), df.filter("seen_at IS NOT NULL")):
        table.replace_all(subset_df)
        assert_rows(table.read(), tuples(subset_df))


@pytest.mark.parametrize(
    "flaw",
    [
        {"day_column": "day"},
        {"day_column": "tags"},
        {"cluster_by": ("tags",)},
        {"required": ("id",)},
        {"name": "../x"},
    ],
    ids=str,
)
def test_rejects_invalid_table_spec(spark, flaw):
    with pytest.raises(TableDefinitionError):
        TableSpec(
            **{
                "name": "sightings",
                "schema": StructType.fromDDL(SIGHTING_SCHEMA),
                "day_column": None,
            }
            | flaw
        )


def test_repair_overwrites_only_mismatched_partitions(spark, raw_table, tmp_path):
    lake = DayPartitionedDataset(spark, f"{tmp_path}/lake", RAW_FLIGHTS)
    lake_row = make_state(3 * DAY, event_id="d", callsign="X", origin_country=None)
    lake.replace_days(
        make_df(
            spark,
            [
                make_state(DAY, event_id="b"),
                *[make_state(2 * DAY, event_id="c")] * 3,
                lake_row,
            ],
        )
    )
    raw_table.append(
        make_df(spark, [lake_row | {"callsign": None, "origin_country": "X"}])
    )
    unaffected_mtimes = (
        day_file_mtimes(tmp_path, DAYS[0])
        | day_file_mtimes(tmp_path, DAYS[1])
        | data_file_mtimes(tmp_path / "lake")
    )
    expected_stats = [
        ("not_in_lake", 0, 1, 0, 1, 1),
        ("equal", 1, 1, 0, 0, 1),
        ("repaired", 3, 1, 2, 0, 3),
    ]
    expected_stats.append(("repaired", 1, 1, 1, 1, 1))
    assert_rows(
        repair_days(lake, raw_table),
        [(day, *stats) for day, stats in zip(DAYS, expected_stats, strict=True)],
    )
    assert unaffected_mtimes.items() <= data_file_mtimes(tmp_path).items()
    assert repair_days(lake, raw_table).filter("status = 'repaired'").isEmpty()


def test_repair_counts_duplicates_and_all_null_rows(spark, warehouse, tmp_path):
    lake = DayPartitionedDataset(spark, f"{tmp_path}/lake", RAW_FLIGHTS)
    table = warehouse.create_table(RAW_FLIGHTS_TABLE)
    missing, duplicated, changed, unchanged = (
        {"ingestion_date": str(day)} for day in DAYS
    )
    same_id_rows = [
        make_state(event_id="a"),
        make_state(event_id="a"),
        make_state(event_id="a", callsign=""),
    ]
    lake.replace_days(
        make_df(
            spark,
            [
                *same_id_rows,
                missing,
                duplicated,
                changed,
                changed,
                unchanged,
                unchanged,
            ],
        )
    )
    table.append(
        make_df(
            spark,
            [
                duplicated,
                duplicated,
                changed,
                changed | {"callsign": ""},
                unchanged,
                unchanged,
            ],
        )
    )
    expected_stats = [
        ("repaired", 4, 0, 4, 0, 4),
        ("repaired", 1, 2, 0, 1, 1),
        ("repaired", 2, 2, 1, 1, 2),
    ]
    expected_stats.append(("equal", 2, 2, 0, 0, 2))
    assert_rows(
        repair_days(lake, table),
        [(day, *stats) for day, stats in zip(DAYS, expected_stats, strict=True)],
    )
    assert_rows(table.read(), tuples(lake.read()))


@pytest.mark.parametrize("stored", [0, 1])
def test_repair_counts_null_partition_rows_without_modifying_them(
    spark, warehouse, tmp_path, stored
):
    lake = DayPartitionedDataset(spark, f"{tmp_path}/lake", RAW_FLIGHTS)
    table = warehouse.create_table(RAW_FLIGHTS_TABLE)
    null_date_row = make_state(ingestion_date=None)
    lake.replace_days(make_df(spark, [make_state(), null_date_row, null_date_row]))
    table.append(make_df(spark, [null_date_row] * stored))
    expected = [
        (DAYS[0], "repaired", 1, 0, 1, 0, 1),
        (None, "equal", 2, stored, 0, 0, stored),
    ]
    assert_rows(repair_days(lake, table), expected)
    assert table.read().count() == 1 + stored


def test_repair_handles_empty_lake_and_empty_table(
    spark, warehouse, three_days, tmp_path
):
    empty_lake, populated_lake = (
        DayPartitionedDataset(spark, f"{tmp_path}/{name}", RAW_FLIGHTS)
        for name in ("empty", "filled")
    )
    populated_lake.replace_days(three_days)
    table = warehouse.create_table(RAW_FLIGHTS_TABLE)
    assert_rows(repair_days(empty_lake, table), [])
    assert_rows(
        repair_days(populated_lake, table),
        [(day, "repaired", 1, 0, 1, 0, 1) for day in DAYS[:3]],
    )
    assert_rows(
        repair_days(empty_lake, table),
        [(day, "not_in_lake", 0, 1, 0, 1, 1) for day in DAYS[:3]],
    )


def test_repair_reports_written_row_count_after_concurrent_publish(
    spark, raw_table, tmp_path, monkeypatch
):
    lake = DayPartitionedDataset(spark, f"{tmp_path}/lake", RAW_FLIGHTS)
    original_read_days = DayPartitionedDataset.read_days
    lake.replace_days(make_df(spark, [make_state()]))

    def publish_and_read(dataset, days):
        dataset.replace_days(make_df(spark, [make_state(), make_state(), make_state()]))
        return original_read_days(dataset, days)

    monkeypatch.setattr(DayPartitionedDataset, "read_days", publish_and_read)
    report_df = repair_days(lake, raw_table)
    assert_rows(
        report_df.select("ingestion_date", "rows_after"),
        [(DAYS[0], 3), (DAYS[1], 1), (DAYS[2], 1)],
    )
