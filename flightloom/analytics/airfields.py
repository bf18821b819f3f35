"""Ground analytics: airfield detection, movement counts and turnaround times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.analytics.tracks import TRACK_GAP_SECONDS
from flightloom.functions.clock import DAY, HOUR, floor_to, utc_date
from flightloom.functions.flight import has_unique_address
from flightloom.functions.geo import (
    MapGrid,
    great_circle_km,
    has_valid_position,
    wrap_longitude,
)
from flightloom.operators.components import connected_components
from flightloom.operators.dedupe import distinct_events, track_points
from flightloom.operators.sequences import Timeline, adjacent_pairs
from flightloom.operators.totals import Measure, with_group_totals
from flightloom.workspace import materialize

SITE_GRID = MapGrid(cells_per_degree=128)
# A take-off further than this from the previous landing implies an unobserved flight in between.
SAME_AIRFIELD_MAX_KM = 10

_CELL = ["lat_cell", "lon_cell"]
_SITE = ["site_lat_cell", "site_lon_cell"]


def find_ground_sites(states: DataFrame, grid: MapGrid = SITE_GRID) -> DataFrame:
    """Assign each grid cell with ground reports to a site (airfield), a connected component of adjacent cells."""
    cell = F.col("node")
    cells = materialize(
        distinct_events(
            states.filter(F.col("on_ground") & has_valid_position()),
            _position_cell(grid).alias("node"),
        )
        .groupBy(cell)
        .agg(F.count("*").alias("state_count"))
    )
    # Half of the neighbourhood covers every adjacent pair. The self-loop keeps isolated cells in the graph.
    neighbours = F.array(
        [
            grid.shifted(cell, north, east)
            for north, east in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
        ]
    )
    edges = cells.select(
        cell.alias("source"), F.explode(neighbours).alias("target")
    ).join(cells.select(cell.alias("target")), "target", "left_semi")
    source = F.col("source")
    tile = F.struct(
        F.shiftright(grid.lat_cell(source), 8), F.shiftright(grid.lon_cell(source), 8)
    )
    site_measures = {
        "site": Measure(F.min, cell),
        "site_cells": Measure(F.sum, F.lit(1)),
        "site_states": Measure(F.sum, "state_count"),
    }
    clustered_cells = cells.join(connected_components(edges, tile), "node")
    return with_group_totals(
        clustered_cells, "component", "node", site_measures
    ).select(
        grid.lat_cell(cell).alias("lat_cell"),
        grid.lon_cell(cell).alias("lon_cell"),
        "state_count",
        grid.lat_cell(F.col("site")).alias("site_lat_cell"),
        grid.lon_cell(F.col("site")).alias("site_lon_cell"),
        "site_cells",
        "site_states",
    )


def find_movements(states: DataFrame, max_gap: int = TRACK_GAP_SECONDS) -> DataFrame:
    """Return take-offs and landings, with `is_landing` and the callsign and position from the ground report."""
    report_columns = ("callsign", "latitude", "longitude")
    valid_states = states.filter(
        has_unique_address() & F.col("on_ground").isNotNull() & has_valid_position()
    )
    points = track_points(valid_states, "last_contact", "on_ground", *report_columns)
    timeline = Timeline(points, ["icao24"], "last_contact", behind=max_gap)
    on_ground = F.col("on_ground")
    report = F.struct(*report_columns)
    return (
        timeline.annotate(
            changed=(timeline.previous(on_ground) != on_ground)
            & (timeline.gap_before() <= max_gap),
            ground=F.when(on_ground, report).otherwise(timeline.previous(report)),
        )
        .filter("changed")
        .select("icao24", "last_contact", on_ground.alias("is_landing"), "ground.*")
    )


def find_turnarounds(movements: DataFrame) -> DataFrame:
    """Pair each landing with the aircraft's next take-off from the same airfield and compute the ground time."""
    landing = F.col("previous")
    contact = F.col("last_contact")
    distance_km = great_circle_km(
        landing.latitude, landing.longitude, F.col("latitude"), F.col("longitude")
    )
    is_turnaround = (
        landing.is_landing
        & ~F.col("is_landing")
        & (distance_km <= SAME_AIRFIELD_MAX_KM)
    )
    return adjacent_pairs(
        movements, ["icao24"], ["last_contact"], floor_to(contact, DAY), is_turnaround
    ).select(
        "icao24",
        landing.last_contact.alias("landed_contact"),
        contact.alias("takeoff_contact"),
        (contact - landing.last_contact).alias("ground_seconds"),
        landing.callsign.alias("arriving_callsign"),
        F.col("callsign").alias("departing_callsign"),
        "previous.latitude",
        "previous.longitude",
    )


def count_site_movements(
    movements: DataFrame, sites: DataFrame, grid: MapGrid = SITE_GRID
) -> DataFrame:
    """Count take-offs, landings and peak-hour movements per UTC day and site from `find_ground_sites`.

    Movements are pre-aggregated by cell and hour before the join to sites, so hubs do not become hot keys.
    """
    cell = _position_cell(grid)
    hour = floor_to(F.col("last_contact"), HOUR)
    totals = [F.sum(name).alias(name) for name in ("takeoffs", "landings")]
    return (
        movements.withColumns(
            {
                "lat_cell": grid.lat_cell(cell),
                "lon_cell": grid.lon_cell(cell),
                "hour": hour,
            }
        )
        .groupBy(*_CELL, "hour")
        .agg(
            F.count_if(~F.col("is_landing")).alias("takeoffs"),
            F.count_if("is_landing").alias("landings"),
        )
        .join(sites, _CELL)
        .groupBy(*_SITE, "hour")
        .agg(*totals)
        .groupBy(*_SITE, utc_date(F.col("hour")).alias("flight_date"))
        .agg(
            *totals,
            F.max(F.col("takeoffs") + F.col("landings")).alias("peak_hour_movements")
        )
    )


def _position_cell(grid: MapGrid) -> Column:
    return grid.cell_at(F.col("latitude"), wrap_longitude(F.col("longitude")))
