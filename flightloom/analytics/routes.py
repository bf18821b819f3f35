"""Route network analytics over trips between places, where a place is a one-degree grid cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.functions.clock import DAY, floor_to
from flightloom.functions.flight import has_unique_address
from flightloom.functions.geo import MapGrid, has_valid_position
from flightloom.operators.dedupe import track_points
from flightloom.operators.graphs import hop_counts, page_rank
from flightloom.operators.percentiles import exact_percentiles
from flightloom.operators.sequences import adjacent_pairs
from flightloom.workspace import materialize

PLACE_GRID = MapGrid(cells_per_degree=1)
_ROUTE_KEYS = ["source", "target"]


def find_trips(states: DataFrame) -> DataFrame:
    """Return `icao24`, `source`, `target` and `seconds` for consecutive ground reports in different places."""
    ground_states = states.filter(
        F.col("on_ground") & has_valid_position() & has_unique_address()
    )
    place = PLACE_GRID.cell_at(F.col("latitude"), F.col("longitude"))
    points = track_points(ground_states, "last_contact", place.alias("place"))
    has_moved = F.col("previous.place") != F.col("place")
    return adjacent_pairs(
        points,
        ["icao24"],
        ["last_contact"],
        floor_to(F.col("last_contact"), DAY),
        has_moved,
    ).select(
        "icao24",
        F.col("previous.place").alias("source"),
        F.col("place").alias("target"),
        (F.col("last_contact") - F.col("previous.last_contact")).alias("seconds"),
    )


def count_routes(trips: DataFrame) -> DataFrame:
    """Compute trip count, distinct aircraft and exact (lower) median duration per origin-destination pair."""
    trips = materialize(trips)
    totals = trips.groupBy(_ROUTE_KEYS).agg(
        F.count("*").alias("trip_count"),
        F.count_distinct("icao24").alias("unique_aircraft"),
    )
    medians = exact_percentiles(trips, _ROUTE_KEYS, "seconds", {"median_seconds": 50})
    return totals.join(medians, _ROUTE_KEYS).select(
        *_coordinates("source", "from"),
        *_coordinates("target", "to"),
        "trip_count",
        "unique_aircraft",
        "median_seconds",
    )


def rank_hubs(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals and PageRank for every place with at least one trip."""
    routes = materialize(trips.groupBy(_ROUTE_KEYS).agg(F.count("*").alias("weight")))
    movements = (
        routes.unpivot("weight", _ROUTE_KEYS, "end", "node")
        .groupBy("node")
        .agg(
            F.sum(F.when(F.col("end") == "source", F.col("weight")).otherwise(0)).alias(
                "departures"
            ),
            F.sum(F.when(F.col("end") == "target", F.col("weight")).otherwise(0)).alias(
                "arrivals"
            ),
        )
    )
    ranked = movements.join(page_rank(routes), "node")
    return ranked.select(
        *_coordinates("node", "place"), "departures", "arrivals", "score"
    )


def shortest_path_lengths(trips: DataFrame) -> DataFrame:
    """Return the shortest path length, in trips, from each place to every other reachable place."""
    return hop_counts(trips.select(_ROUTE_KEYS).distinct()).select(
        *_coordinates("source", "from"),
        *_coordinates("target", "to"),
        F.col("hops").alias("min_trips"),
    )


def _coordinates(cell_column: str, prefix: str) -> tuple[Column, Column]:
    cell = F.col(cell_column)
    return PLACE_GRID.lat_cell(cell).alias(f"{prefix}_lat"), PLACE_GRID.lon_cell(
        cell
    ).alias(f"{prefix}_lon")
