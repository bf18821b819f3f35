"""Test analytics that have no exact SQL definition against brute-force results or error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

from flightloom.analytics import queries
from flightloom.analytics.airspace import link_tracks
from flightloom.analytics.identities import find_callsign_conflicts
from flightloom.analytics.sketches import frequent_callsigns
from flightloom.definitions import load_sql_definition
from flightloom.sources.inputs import read_states
from tests import brute_force
from tests.support import (
    MIDNIGHT,
    assert_rows,
    make_df,
    run_sql,
    make_state,
    tuples,
    utc,
)

VALID_POSITION_FILTER = "abs(latitude) <= 90 AND abs(longitude) <= 180"
TRACK_POINT_FILTER = (
    f"{VALID_POSITION_FILTER} AND icao24 IS NOT NULL AND time_position IS NOT NULL"
)


def test_tracks_are_connected_components_of_plausible_moves(spark, data_dir):
    statement = f"""SELECT DISTINCT time_position, event_id, icao24, callsign, latitude, longitude
                    FROM flight_states WHERE {TRACK_POINT_FILTER} ORDER BY time_position"""
    histories = defaultdict(list)
    address_by_event = {}
    edges = []
    for time, event_id, address, callsign, *position in tuples(
        run_sql(statement, data_dir)
    ):
        for prev_time, prev_event_id, prev_position in reversed(
            histories[address, callsign]
        ):
            if time - prev_time > 300:
                break
            if brute_force.great_circle_km(position, prev_position) <= 3 + 0.4 * (
                time - prev_time
            ):
                edges.append((event_id, prev_event_id))
        histories[address, callsign].append((time, event_id, position))
        address_by_event[event_id] = address
    tracks = [
        (track, min(track)) for track in brute_force.components(address_by_event, edges)
    ]
    expected = [
        (event_id, address_by_event[event_id], track_id, len(track))
        for track, track_id in tracks
        for event_id in track
    ]
    assert_rows(queries.split_shared_addresses(spark, data_dir), expected)
    assert_rows(link_tracks(read_states(spark, data_dir), points_per_tile=5), expected)


def test_repeated_position_reports_form_one_track(spark):
    rows = [make_state(event_id=f"{index:03d}") for index in range(900)] + [
        make_state(100, event_id="next")
    ]
    tracks_df = link_tracks(
        make_df(spark, [*rows, make_state(event_id="far", latitude=0.0)]),
        points_per_tile=10,
    )
    expected = [("far", "far", 1), *((row["event_id"], "000", 901) for row in rows)]
    assert_rows(tracks_df.drop("icao24"), expected)


def test_sites_are_connected_components_of_adjacent_cells(spark, data_dir):
    statement = f"""SELECT floor(latitude * 128)::INT, floor(if(longitude = 180, -180, longitude) * 128)::INT,
                           count(DISTINCT event_id)
                    FROM flight_states WHERE on_ground AND {VALID_POSITION_FILTER} GROUP BY ALL"""
    state_counts = {
        (lat, lon): count for lat, lon, count in tuples(run_sql(statement, data_dir))
    }
    edges = [
        ((lat, lon), neighbour)
        for (lat, lon), lat_offset, lon_offset in product(
            state_counts, (-1, 0, 1), (-1, 0, 1)
        )
        if (neighbour := (lat + lat_offset, (lon + lon_offset + 23040) % 46080 - 23040))
        in state_counts
    ]
    expected = []
    for site in brute_force.components(state_counts, edges):
        site_summary = (*min(site), len(site), sum(state_counts[cell] for cell in site))
        expected += [(*cell, state_counts[cell], *site_summary) for cell in site]
    assert_rows(queries.ground_site_clusters(spark, data_dir), expected)


def test_movements_are_attributed_to_ground_report_site(spark, data_dir):
    site_by_cell = {
        row[:2]: row[3:5]
        for row in tuples(queries.ground_site_clusters(spark, data_dir))
    }
    statement = f"""SELECT last_contact, is_landing, floor(ground.latitude * 128)::INT,
                           floor(if(ground.longitude = 180, -180, ground.longitude) * 128)::INT
                    FROM ({load_sql_definition("located_movements")})"""
    movements_by_site_day = defaultdict(list)
    for last_contact, is_landing, *cell in tuples(run_sql(statement, data_dir)):
        movements_by_site_day[
            *site_by_cell[tuple(cell)], utc(last_contact).date()
        ].append((is_landing, utc(last_contact).hour))
    expected = []
    for key, movements in movements_by_site_day.items():
        type_counts, hourly_counts = map(Counter, zip(*movements, strict=True))
        expected.append(
            (*key, type_counts[False], type_counts[True], max(hourly_counts.values()))
        )
    assert_rows(queries.airfield_movements(spark, data_dir), expected)


def test_hub_scores_match_brute_force_pagerank(spark, data_dir):
    trips = [
        (row[1:3], row[3:5])
        for row in tuples(run_sql(load_sql_definition("ground_trips"), data_dir))
    ]
    departures, arrivals = (
        Counter(locations) for locations in zip(*trips, strict=True)
    )
    scores = brute_force.page_rank(trips)
    expected = [
        (*location, departures[location], arrivals[location], score)
        for location, score in scores.items()
    ]
    assert_rows(queries.route_hub_rank(spark, data_dir), expected)


def test_approx_unique_aircraft_is_within_tolerance_at_every_grain(spark, data_dir):
    statement = """SELECT ['day_country', 'day', 'country', 'total'][grouping(ingestion_date, origin_country) + 1],
                          ingestion_date::DATE, origin_country, count(DISTINCT icao24)
                   FROM flight_states WHERE icao24 IS NOT NULL GROUP BY CUBE (ingestion_date, origin_country)"""
    exact_counts = {row[:3]: row[3] for row in tuples(run_sql(statement, data_dir))}
    estimates = tuples(queries.approx_unique_aircraft(spark, data_dir))
    assert Counter(row[:3] for row in estimates) == Counter(exact_counts.keys())
    for *group, estimate in estimates:
        assert abs(estimate - exact_counts[tuple(group)]) <= max(
            2, 0.05 * exact_counts[tuple(group)]
        )


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    statement = """SELECT origin_country, measure, list(value ORDER BY value)
                   FROM flight_states UNPIVOT (value FOR measure IN (baro_altitude, velocity))
                   WHERE NOT on_ground GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in tuples(run_sql(statement, data_dir))}
    estimates = tuples(queries.approx_altitude_speed_quantiles(spark, data_dir))
    assert len({row[:3] for row in estimates}) == len(estimates) == 5 * len(groups)
    for country, measure, percentile, count, estimate in estimates:
        values = groups[country, measure]
        assert count == len(values) and estimate in values
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.005) * count - 1
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.005) * count + 1


def assert_frequent_callsigns(result, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    rows = tuples(result)
    assert {
        callsign for callsign, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[0] for row in rows}
    for callsign, estimate, total_count in rows:
        assert total_count == total and exact_counts[callsign] >= 0.001 * total
        assert abs(estimate - exact_counts[callsign]) <= 0.001 * total


def test_finds_frequent_callsigns(spark, data_dir):
    statement = """SELECT translate(regexp_replace(callsign, '^ +| +\\z', '', 'g'),
                                    'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS cleaned, count(*)
                   FROM flight_states WHERE cleaned <> '' GROUP BY ALL"""
    exact_counts = dict(tuples(run_sql(statement, data_dir)))
    assert_frequent_callsigns(
        queries.approx_frequent_callsigns(spark, data_dir), exact_counts
    )


def test_finds_frequent_callsigns_in_high_cardinality_input(spark):
    callsign_expr = "CASE WHEN id % 2 = 0 THEN concat('F', id % 498) ELSE concat('R', id) END AS callsign"
    states_df = spark.range(400_000, numPartitions=5).selectExpr(callsign_expr)
    assert_frequent_callsigns(
        frequent_callsigns(states_df), Counter(row[0] for row in tuples(states_df))
    )


def test_callsigns_conflict_only_while_both_aircraft_are_airborne(spark):
    across_bucket_boundary = [
        make_state(299, icao24="a", callsign="ONE"),
        make_state(301, icao24="b", callsign="one "),
    ]
    non_overlapping = [
        make_state(0, icao24="c", callsign="TWO"),
        make_state(10, icao24="c", callsign="TWO", on_ground=True),
    ]
    non_overlapping += [make_state(299, icao24="d", callsign="TWO")]
    two_conflicts = [
        make_state(second, icao24=f"x{second}", callsign="THREE")
        for second in (0, 50, 100, 1000, 1299, 1599)
    ]
    expected = [("ONE", 301, 599, 2), ("THREE", 50, 350, 3), ("THREE", 1299, 1300, 2)]
    assert_rows(
        find_callsign_conflicts(
            make_df(spark, across_bucket_boundary + non_overlapping + two_conflicts)
        ),
        [
            (callsign, utc(MIDNIGHT + start), utc(MIDNIGHT + end), peak_count)
            for callsign, start, end, peak_count in expected
        ],
    )
