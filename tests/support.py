"""Helpers for building small test inputs and comparing results regardless of row order."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightloom.operators.frames import local_frame
from flightloom.schemas import FLIGHT

MIDNIGHT = int(datetime(2024, 3, 6, tzinfo=UTC).timestamp())
_event_counter = count()


def utc(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


def arrival_fields(epoch_seconds: int) -> dict:
    ingested_at = utc(epoch_seconds)
    return {
        "ingestion_timestamp": epoch_seconds,
        "ingestion_date": f"{ingested_at:%F}",
        "ingestion_hour": f"{ingested_at:%H}",
    }


def make_state(second: int = 0, delay: int = 0, **fields) -> dict:
    """Build a default airborne state with last contact at `MIDNIGHT + second`, ingested `delay` seconds later."""
    last_contact = MIDNIGHT + second
    return {
        "event_id": f"e{next(_event_counter):09d}",
        "icao24": "abc123",
        "callsign": "TST1",
        "origin_country": "Testland",
        "time_position": last_contact,
        "last_contact": last_contact,
        "longitude": 10.0,
        "latitude": 50.0,
        "baro_altitude": 9000.0,
        "on_ground": False,
        "velocity": 200.0,
        "true_track": 90.0,
        "vertical_rate": 0.0,
        "geo_altitude": 9100.0,
        **arrival_fields(last_contact + delay),
        **fields,
    }


def make_df(
    spark: SparkSession, records: Iterable[dict], schema: StructType = FLIGHT
) -> DataFrame:
    return local_frame(
        spark,
        ([record.get(name) for name in schema.names] for record in records),
        schema,
    )


def submit_queries_concurrently(
    request: pytest.FixtureRequest,
    test_func: Callable,
    spark: SparkSession,
    data_dir: str,
) -> Iterator[dict[Callable, Future]]:
    """Submit the `query` of each selected test case in its own Spark session and yield the futures by query.

    Intended as a fixture body. Jobs on small inputs are mostly idle, so concurrency greatly speeds up the suite.
    """
    selected_queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.function is test_func
    )
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        query: pool.submit(query, spark.newSession(), data_dir)
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to timezone-aware UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the result has exactly the expected rows in any order, comparing floats within `tolerance`."""
    actual = sorted(tuples(result), key=_order)
    expected = sorted(expected, key=_order)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame, statement: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match the SQL statement's output, which must be non-empty."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert expected.num_rows, "the data folder does not exercise this query"
    assert _layout(actual) == _layout(
        expected
    ), f"{_layout(actual)} != {_layout(expected)}"
    assert_rows(actual, tuples(expected), tolerance)


def data_file_mtimes(folder) -> dict[str, int]:
    """Map each Parquet file under `folder` to its modification time, for detecting rewrites."""
    return {str(path): path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def _layout(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _order(row: tuple) -> tuple:
    string_keys = [
        str(value.timestamp()) if isinstance(value, datetime) else repr(value)
        for value in row
    ]
    float_keys = [round(value, 6) for value in row if isinstance(value, float)]
    return [
        "" if isinstance(value, float) else key
        for value, key in zip(row, string_keys, strict=True)
    ], float_keys


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
