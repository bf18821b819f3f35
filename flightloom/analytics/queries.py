"""Analytics queries over the landed states in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flightloom.analytics import (
    airfields,
    airspace,
    anomalies,
    identities,
    routes,
    sketches,
    traffic,
)
from flightloom.plans import aggregates
from flightloom.sources.inputs import read_states
from flightloom.warehouse.catalog import create_scratch_warehouse
from flightloom.workspace import create_scratch_folder


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct aircraft, report count, mean altitude and mean speed per country and day."""
    return traffic.summarize_countries(
        traffic.flight_metrics(read_states(spark, data_dir))
    )


def hourly_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset of hourly country aggregates by event time, including late-arriving states."""
    return aggregates.store_hourly(
        read_states(spark, data_dir), create_scratch_folder(spark, "aggregates")
    )


def country_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset of daily country aggregates with rolling 7-day distinct aircraft counts."""
    return aggregates.store_countries(
        read_states(spark, data_dir), create_scratch_folder(spark, "aggregates")
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the traffic cube over day, country and flight phase to a table for dashboards."""
    return aggregates.store_cube(
        read_states(spark, data_dir), create_scratch_warehouse(spark)
    )


def top_countries_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries per day by distinct aircraft."""
    return traffic.top_countries(read_states(spark, data_dir))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily heat map of airborne traffic."""
    return traffic.density_grid(read_states(spark, data_dir))


def peak_airborne(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently airborne aircraft per hour."""
    return traffic.hourly_peaks(read_states(spark, data_dir))


def receiver_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily coverage per receiver, including states that no other receiver reported."""
    return traffic.receiver_totals(read_states(spark, data_dir))


def anomaly_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all anomalies in the landed history by day and return the daily anomaly rates."""
    states = read_states(spark, data_dir)
    aggregates.store_anomalies(states, create_scratch_folder(spark, "aggregates"))
    return anomalies.daily_anomaly_rates(states)


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each aircraft's repeated anomalies into episodes."""
    return anomalies.group_episodes(read_states(spark, data_dir))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft pairs within five nautical miles horizontally and 300 metres vertically."""
    return airspace.find_encounters(read_states(spark, data_dir))


def split_shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event with a valid position to a physically plausible track."""
    return airspace.link_tracks(read_states(spark, data_dir))


def ground_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airfields by clustering adjacent grid cells with ground reports."""
    return airfields.find_ground_sites(read_states(spark, data_dir))


def airfield_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily take-offs and landings per detected airfield."""
    states = read_states(spark, data_dir)
    return airfields.count_site_movements(
        airfields.find_movements(states), airfields.find_ground_sites(states)
    )


def ground_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's ground time between consecutive flights."""
    return airfields.find_turnarounds(
        airfields.find_movements(read_states(spark, data_dir))
    )


def coverage_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells where flights drop out of receiver coverage."""
    return airspace.find_dropouts(read_states(spark, data_dir))


def aircraft_registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries reported by each address, with their validity periods."""
    return identities.registration_history(read_states(spark, data_dir))


def callsign_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when multiple airborne aircraft used the same callsign."""
    return identities.find_callsign_conflicts(read_states(spark, data_dir))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip statistics per origin-destination pair."""
    return routes.count_routes(routes.find_trips(read_states(spark, data_dir)))


def route_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score places by their PageRank in the route network."""
    return routes.rank_hubs(routes.find_trips(read_states(spark, data_dir)))


def route_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of trips from each place to every other reachable place."""
    return routes.shortest_path_lengths(routes.find_trips(read_states(spark, data_dir)))


def approx_unique_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write aircraft sketches per day and country, then use them to estimate distinct aircraft at every grain."""
    stored = aggregates.store_sketches(
        read_states(spark, data_dir), create_scratch_folder(spark, "aggregates")
    )
    return sketches.estimate_aircraft(stored)


def approx_altitude_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate altitude and speed percentiles per country, for setting anomaly limits."""
    return sketches.estimate_percentiles(read_states(spark, data_dir))


def approx_frequent_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent callsigns with approximate report counts."""
    return sketches.frequent_callsigns(read_states(spark, data_dir))
