"""Flight metrics and traffic aggregates by country, time, grid cell and receiver.

Averages ignore nulls, and a null country forms its own group.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightloom.functions.clock import (
    HOUR,
    floor_to,
    ingestion_day,
    processing_timestamp,
)
from flightloom.functions.flight import (
    DEFAULT_LIMITS,
    AnomalyLimits,
    altitude_km,
    flight_phase,
    is_airborne,
    speed_kmh,
)
from flightloom.functions.geo import grid_cell, has_valid_position, wrap_longitude
from flightloom.operators.dedupe import distinct_events
from flightloom.schemas import FLIGHT_METRICS

ZOOM_LEVELS = (1, 4, 16)
AIRBORNE_TTL_SECONDS = 300


def flight_metrics(
    states: DataFrame,
    limits: AnomalyLimits = DEFAULT_LIMITS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one row per state with altitude in km, speed in km/h, flight phase and an anomaly flag."""
    return states.withColumns(
        {
            "altitude_km": altitude_km(),
            "speed_kmh": speed_kmh(),
            "flight_phase": flight_phase(),
            "is_anomaly": limits.any_broken(),
            "ingestion_date": ingestion_day(),
            "processing_time": processing_timestamp(as_of),
        }
    ).select(FLIGHT_METRICS.names)


def summarize_countries(metrics: DataFrame) -> DataFrame:
    """Compute distinct aircraft, report count, mean altitude and mean speed per country and day."""
    return metrics.groupBy(
        "origin_country", F.col("ingestion_date").alias("flight_date")
    ).agg(
        F.count_distinct("icao24").alias("unique_aircraft"),
        F.count("*").alias("total_flights"),
        F.avg("altitude_km").alias("avg_altitude_km"),
        F.avg("speed_kmh").alias("avg_speed_kmh"),
    )


def aggregate_country_windows(
    states: DataFrame, window_duration: str, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate traffic per country over tumbling windows on `event_time`. Supports batch and streaming."""
    return (
        states.groupBy(F.window("event_time", window_duration), "origin_country")
        .agg(
            F.count("*").alias("flight_count"),
            F.avg("baro_altitude").alias("avg_altitude"),
            F.avg("velocity").alias("avg_speed"),
            F.count_if("on_ground").alias("grounded_count"),
            F.count_if(is_airborne()).alias("airborne_count"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "*",
            processing_timestamp(as_of).alias("processing_time"),
        )
        .drop("window")
    )


def summarize_countries_with_trailing_week(states: DataFrame) -> DataFrame:
    """Return the daily country summary with an exact distinct aircraft count over that day and the previous six.

    Each aircraft-day is expanded up to the next day the aircraft is seen, capped at seven days. These
    intervals never overlap, so a plain count replaces a distinct count over sliding windows.
    """
    day = F.col("flight_date")
    next_seen = F.lead(day).over(
        Window.partitionBy("origin_country", "icao24").orderBy(day)
    )
    is_observed_day = F.col("days_later") == 0
    return (
        _aircraft_subtotals(
            states, "origin_country", ingestion_day().alias("flight_date")
        )
        .withColumn("days_covered", F.least(F.datediff(next_seen, day), F.lit(7)))
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.col("days_covered") - 1))
        )
        .withColumns(
            {name: F.when(is_observed_day, F.col(name)) for name in _SUBTOTAL_COLUMNS}
        )
        .groupBy("origin_country", F.date_add(day, "days_later").alias("flight_date"))
        .agg(
            F.count(F.when(is_observed_day, F.col("icao24"))).alias("unique_aircraft"),
            *_merge_subtotals(),
            F.count("icao24").alias("aircraft_7d"),
        )
        .filter(F.col("total_flights").isNotNull())
    )


def traffic_cube(states: DataFrame) -> DataFrame:
    """Build a cube over day, country and flight phase; `rollup_level` is a bitmask of the rolled-up dimensions.

    States are pre-aggregated by aircraft and all three dimensions before the cube's eightfold row expansion.
    """
    total_flights, *averages = _merge_subtotals()
    return (
        _aircraft_subtotals(
            states,
            ingestion_day().alias("flight_date"),
            "origin_country",
            flight_phase().alias("flight_phase"),
        )
        .cube("flight_date", "origin_country", "flight_phase")
        .agg(
            F.grouping_id().cast("int").alias("level"),
            total_flights,
            F.count_distinct("icao24").alias("unique_aircraft"),
            *averages,
        )
        .select(F.col("level").alias("rollup_level"), "*")
        .drop("level")
    )


def top_countries(states: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the daily `top_n` countries by distinct aircraft, with report share and day-over-day aircraft change."""
    daily_counts = (
        states.filter(F.col("origin_country").isNotNull())
        .groupBy(ingestion_day().alias("flight_date"), "origin_country")
        .agg(
            F.count_distinct("icao24").alias("unique_aircraft"),
            F.count("*").alias("total_flights"),
        )
    )
    lag_window = (
        Window.partitionBy("origin_country")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(-1, -1)
    )
    day_window = Window.partitionBy("flight_date")
    rank_window = day_window.orderBy(
        F.desc("unique_aircraft"), F.desc("total_flights"), "origin_country"
    )
    return (
        daily_counts.withColumn(
            "aircraft_change",
            F.col("unique_aircraft") - F.max("unique_aircraft").over(lag_window),
        )
        .select(
            "flight_date",
            F.row_number().over(rank_window).alias("country_rank"),
            "origin_country",
            "unique_aircraft",
            "total_flights",
            (F.col("total_flights") / F.sum("total_flights").over(day_window)).alias(
                "traffic_share"
            ),
            "aircraft_change",
        )
        .filter(F.col("country_rank") <= top_n)
    )


def density_grid(states: DataFrame) -> DataFrame:
    """Compute airborne state count, distinct aircraft and maximum altitude per day and cell at three zoom levels.

    Only the finest-resolution cell is shuffled with each state; coarser cells are derived from it afterwards.
    """
    max_zoom = max(ZOOM_LEVELS)
    zoom = F.col("cells_per_degree")
    events = distinct_events(
        states.filter(is_airborne() & has_valid_position()),
        ingestion_day().alias("flight_date"),
        grid_cell(F.col("latitude"), max_zoom).alias("lat_cell"),
        grid_cell(wrap_longitude(F.col("longitude")), max_zoom).alias("lon_cell"),
        "icao24",
        "baro_altitude",
    )
    return (
        events.withColumn("cells_per_degree", F.explode(F.lit(list(ZOOM_LEVELS))))
        .withColumns(
            {
                cell: grid_cell(F.col(cell) / max_zoom, zoom)
                for cell in ("lat_cell", "lon_cell")
            }
        )
        .groupBy("flight_date", "cells_per_degree", "lat_cell", "lon_cell")
        .agg(
            F.count("*").alias("state_count"),
            F.count_distinct("icao24").alias("unique_aircraft"),
            F.max("baro_altitude").alias("max_altitude"),
        )
    )


def hourly_peaks(
    states: DataFrame, ttl_seconds: int = AIRBORNE_TTL_SECONDS
) -> DataFrame:
    """Return the peak number of concurrently airborne aircraft per hour and when it occurred.

    Each report becomes an interval of `ttl_seconds`, clipped to the hour and to the aircraft's next report, and
    then a pair of +1/-1 deltas. A sweep line runs independently per hour, over at most 3,600 aggregated deltas.
    """
    contact = F.col("last_contact")
    hour = F.col("hour")
    hours = F.sequence(
        floor_to(contact, HOUR), floor_to(contact + ttl_seconds - 1, HOUR), F.lit(HOUR)
    )
    next_contact = F.lead(contact).over(
        Window.partitionBy("icao24", hour).orderBy(contact)
    )
    deltas = F.array(
        F.struct(F.greatest(contact, hour).alias("second"), F.lit(1).alias("step")),
        F.struct(F.greatest("until", hour).alias("second"), F.lit(-1).alias("step")),
    )
    return (
        states.filter(is_airborne())
        .select("icao24", contact)
        .filter(F.col("icao24").isNotNull() & contact.isNotNull())
        .distinct()
        .withColumn("hour", F.explode(hours))
        .withColumn("until", F.least(contact + ttl_seconds, next_contact))
        .select(hour, F.inline(deltas))
        .filter(F.col("second") < hour + HOUR)
        .groupBy(hour, "second")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "aircraft", F.sum("step").over(Window.partitionBy(hour).orderBy("second"))
        )
        .groupBy(hour)
        .agg(
            F.max(F.struct("aircraft", (-F.col("second")).alias("earliness"))).alias(
                "peak"
            )
        )
        .select(
            F.timestamp_seconds(hour).alias("hour_start"),
            F.col("peak.aircraft").alias("peak_aircraft"),
            F.timestamp_seconds(-F.col("peak.earliness")).alias("peak_at"),
        )
    )


def receiver_totals(states: DataFrame) -> DataFrame:
    """Compute state, aircraft and single-receiver state counts and minimum airborne altitude per receiver and day."""
    events = distinct_events(
        states.filter(F.size("sensors") > 0),
        ingestion_day().alias("flight_date"),
        "icao24",
        F.when(is_airborne(), F.col("baro_altitude")).alias("airborne_altitude"),
        F.array_compact(F.array_distinct("sensors")).alias("receivers"),
    )
    return (
        events.withColumn("is_sole", F.size("receivers") == 1)
        .withColumn("sensor_id", F.explode("receivers"))
        .groupBy("sensor_id", "flight_date")
        .agg(
            F.count("*").alias("state_count"),
            F.count_distinct("icao24").alias("unique_aircraft"),
            F.count_if("is_sole").alias("sole_count"),
            F.min("airborne_altitude").alias("min_altitude"),
        )
    )


_SUBTOTAL_COLUMNS = (
    "reports",
    "altitude_sum",
    "altitude_count",
    "speed_sum",
    "speed_count",
)


def _aircraft_subtotals(states: DataFrame, *dimensions: Column | str) -> DataFrame:
    agg_exprs = (
        F.count("*"),
        F.sum(altitude_km()),
        F.count("baro_altitude"),
        F.sum(speed_kmh()),
        F.count("velocity"),
    )
    aliased_exprs = (
        expr.alias(name)
        for expr, name in zip(agg_exprs, _SUBTOTAL_COLUMNS, strict=True)
    )
    return states.groupBy(*dimensions, "icao24").agg(*aliased_exprs)


def _merge_subtotals() -> list[Column]:
    return [
        F.sum("reports").alias("total_flights"),
        F.try_divide(F.sum("altitude_sum"), F.sum("altitude_count")).alias(
            "avg_altitude_km"
        ),
        F.try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("avg_speed_kmh"),
    ]
