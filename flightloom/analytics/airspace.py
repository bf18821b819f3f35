"""Spatial analytics: close encounters, track linking for shared addresses and coverage gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.analytics.tracks import LEG_GAP_SECONDS
from flightloom.functions.flight import has_unique_address, is_airborne
from flightloom.functions.geo import (
    earth_centred_km,
    great_circle_km,
    grid_cell,
    has_valid_position,
    wrap_longitude,
)
from flightloom.operators.dedupe import distinct_events, track_points
from flightloom.operators.linking import POINTS_PER_TILE, LinkRule, cluster_points
from flightloom.operators.proximity import Axis, nearby_pairs
from flightloom.operators.sequences import Timeline
from flightloom.operators.totals import salt
from flightloom.workspace import materialize

# Standard separation is five nautical miles or 300 metres vertically. Low-altitude traffic near airfields is exempt.
SEPARATION_M = 9260
VERTICAL_SEPARATION_M = 300
MIN_ENCOUNTER_ALTITUDE = 1000
SIMULTANEOUS_SECONDS = 10

DEFAULT_LINK_RULE = LinkRule(max_seconds=300, slack_km=3.0, km_per_second=0.4)

DROPOUT_SECONDS = 300


def find_encounters(states: DataFrame) -> DataFrame:
    """Return pairs of reports from different airborne aircraft that were closer than standard separation."""
    is_eligible = (
        is_airborne()
        & (F.col("baro_altitude") >= MIN_ENCOUNTER_ALTITUDE)
        & has_valid_position()
    )
    points = track_points(
        states.filter(is_eligible),
        "time_position",
        "latitude",
        "longitude",
        "baro_altitude",
    )
    axis_limits = [
        *(
            (axis, SEPARATION_M / 1000)
            for axis in earth_centred_km(F.col("latitude"), F.col("longitude"))
        ),
        (F.col("baro_altitude"), VERTICAL_SEPARATION_M),
        (F.col("time_position"), SIMULTANEOUS_SECONDS),
    ]
    vertical_m = F.abs(F.col("a.baro_altitude") - F.col("b.baro_altitude"))
    distance_m = 1000 * great_circle_km(
        *map(F.col, ("a.latitude", "a.longitude", "b.latitude", "b.longitude"))
    )
    is_close = (
        (F.col("a.icao24") < F.col("b.icao24"))
        & (
            F.abs(F.col("a.time_position") - F.col("b.time_position"))
            <= SIMULTANEOUS_SECONDS
        )
        & (vertical_m < VERTICAL_SEPARATION_M)
        & (distance_m < SEPARATION_M)
    )
    axes = [Axis(axis, limit, cell_size=4 * limit) for axis, limit in axis_limits]
    return nearby_pairs(points, points, axes, is_close).select(
        F.col("a.icao24").alias("icao24_a"),
        F.col("a.time_position").alias("time_a"),
        F.col("b.icao24").alias("icao24_b"),
        F.col("b.time_position").alias("time_b"),
        F.round(distance_m).cast("long").alias("distance_m"),
        vertical_m.alias("vertical_m"),
    )


def link_tracks(
    states: DataFrame,
    rule: LinkRule = DEFAULT_LINK_RULE,
    points_per_tile: int = POINTS_PER_TILE,
) -> DataFrame:
    """Assign each event with a valid position to a track by linking plausible moves per address and callsign.

    Aircraft that share an address are split into separate tracks. The track id is the track's minimum event id.
    `points_per_tile` controls the size of each unit of work and does not affect the result.
    """
    point_columns = ("time_position", "icao24", "callsign", "latitude", "longitude")
    valid_states = states.filter(
        F.col("icao24").isNotNull()
        & F.col("time_position").isNotNull()
        & has_valid_position()
    )
    # A point may be duplicated under any number of event ids; collapse duplicates to one node per salt bucket.
    node_window = Window.partitionBy(*point_columns, salt("event_id"))
    events = materialize(
        distinct_events(valid_states, *point_columns).withColumns(
            {
                "node": F.min("event_id").over(node_window),
                "weight": F.count("*").over(node_window),
            }
        )
    )
    is_node = F.col("node") == F.col("event_id")
    points = events.filter(is_node).drop("event_id")
    nodes = cluster_points(
        points,
        ["icao24", "callsign"],
        "time_position",
        rule,
        points_per_tile,
        keep=["icao24"],
    )
    duplicates = (
        events.filter(~is_node)
        .select("event_id", "node")
        .join(nodes.filter(F.col("weight") > 1), "node")
    )
    return (
        nodes.withColumn("event_id", F.col("node"))
        .unionByName(duplicates)
        .select(
            "event_id",
            "icao24",
            F.col("cluster").alias("track_id"),
            F.col("cluster_weight").alias("track_size"),
        )
    )


def find_dropouts(states: DataFrame, cells_per_degree: int = 1) -> DataFrame:
    """Return grid cells with in-flight signal dropouts, which indicate missing receiver coverage.

    A dropout is a reporting gap of over five minutes within a flight leg. It is attributed to the cell of the
    preceding report. `dropout_rate` is relative to the cell's airborne reports that have a successor in their leg.
    """
    cell = F.struct(
        grid_cell(F.col("latitude"), cells_per_degree).alias("lat_cell"),
        grid_cell(wrap_longitude(F.col("longitude")), cells_per_degree).alias(
            "lon_cell"
        ),
    )
    airborne_cell = F.when(is_airborne() & has_valid_position(), cell)
    points = track_points(
        states.filter(has_unique_address()),
        "last_contact",
        airborne_cell.alias("place"),
    )
    timeline = Timeline(
        points, ["icao24"], "last_contact", behind=0, ahead=LEG_GAP_SECONDS
    )
    gap_seconds = F.col("silence")
    is_dropout = gap_seconds > DROPOUT_SECONDS
    return (
        timeline.annotate(silence=timeline.gap_after())
        .filter(F.col("place").isNotNull() & (gap_seconds <= LEG_GAP_SECONDS))
        .groupBy("place.lat_cell", "place.lon_cell")
        .agg(
            F.count("*").alias("report_count"),
            F.count_if(is_dropout).alias("dropout_count"),
            F.count_distinct(F.when(is_dropout, F.col("icao24"))).alias(
                "aircraft_affected"
            ),
            F.sum(F.when(is_dropout, gap_seconds)).alias("silent_seconds"),
        )
        .filter(F.col("dropout_count") > 0)
        .withColumn("dropout_rate", F.col("dropout_count") / F.col("report_count"))
    )
