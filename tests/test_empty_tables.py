"""Test that queries handle empty input tables."""

import pytest

from flightloom.cli.reports import QUERIES
from flightloom.errors import MissingData
from tests.support import submit_queries_concurrently

# These queries require data and raise MissingData on empty input.
QUERIES_REQUIRING_DATA = {
    "daily_warehouse_refresh",
    "anomaly_classifier",
    "impute_altitude",
}
# These queries report on tables, loads or dates, so they return rows even on empty input.
EXPECTED_ROW_COUNTS = {
    "schema_check": 24,
    "load_day_append": 3,
    "backfill_with_resume": 9,
    "create_declared_tables": 47,
}


@pytest.fixture(scope="module")
def jobs(request, spark, empty_dir):
    yield from submit_queries_concurrently(
        request, test_query_on_empty_tables, spark, empty_dir
    )


@pytest.mark.parametrize("query", QUERIES.values(), ids=list(QUERIES))
def test_query_on_empty_tables(jobs, query):
    if query.__name__ in QUERIES_REQUIRING_DATA:
        with pytest.raises(MissingData):
            jobs[query].result()
    else:
        assert len(jobs[query].result().collect()) == EXPECTED_ROW_COUNTS.get(
            query.__name__, 0
        )
