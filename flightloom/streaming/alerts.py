"""Streaming alert jobs.

Reports are aggregated to one row per ICAO address and second (or session) before being collected in a single
task. All state is evicted by the watermark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightloom.analytics.anomalies import detect_anomalies
from flightloom.functions.flight import (
    DEFAULT_LIMITS,
    EMERGENCY_SQUAWKS,
    READING_COLUMNS,
    AnomalyLimits,
    is_airborne,
)
from flightloom.functions.geo import great_circle_km, has_valid_position
from flightloom.ingest.messages import decode_messages, id_columns
from flightloom.learning.outliers import score_outliers
from flightloom.operators.awaiting import await_next_event
from flightloom.streaming.event_time import (
    filter_on_time_aircraft,
    contact_session_window,
)
from flightloom.streaming.runs import StreamRun

MAX_GAP_SECONDS = 600
MIN_JUMP_KM = 10
MIN_JUMP_SPEED = 600
LANDING_WAIT_SECONDS = 7200


def start_anomaly_alerts(
    messages: DataFrame,
    run: StreamRun,
    folder: str,
    limits: AnomalyLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Append one anomaly row for each limit that a message violates."""
    states = decode_messages(
        messages,
        ("icao24", "callsign", "origin_country", "last_contact", *READING_COLUMNS),
    )
    return run.append(
        detect_anomalies(states, limits, keep=id_columns(messages)), "anomalies", folder
    )


def start_outlier_scores(
    messages: DataFrame, run: StreamRun, folder: str, model: str
) -> StreamingQuery:
    """Append an outlier score for each airborne message to `folder`, using the model saved at `model`."""
    states = decode_messages(messages, ("on_ground", *READING_COLUMNS))
    scores = score_outliers(states, model).select(
        *id_columns(messages), "flight_phase", "score", "is_outlier"
    )
    return run.append(scores, "outlier_scores", folder)


def start_position_jumps(
    states: DataFrame, run: StreamRun, folder: str
) -> StreamingQuery:
    """Append an alert when two consecutive positions of an ICAO address imply an impossible speed."""
    valid_positions = filter_on_time_aircraft(
        states, "event_id", "latitude", "longitude"
    ).filter(has_valid_position())
    point = F.col("point")
    previous = F.col("previous")
    distance = great_circle_km(
        previous.latitude, previous.longitude, point.latitude, point.longitude
    )
    jumps = (
        _consecutive_point_pairs(valid_positions, "latitude", "longitude")
        .select(
            "icao24",
            "point.last_contact",
            "point.event_id",
            previous.last_contact.alias("previous_contact"),
            distance.alias("distance_km"),
            (distance * 1000 / (point.last_contact - previous.last_contact)).alias(
                "implied_speed"
            ),
        )
        .filter(
            (F.col("distance_km") > MIN_JUMP_KM)
            & (F.col("implied_speed") > MIN_JUMP_SPEED)
        )
    )
    return run.append(jumps, "position_jumps", folder)


def start_movements(states: DataFrame, run: StreamRun, folder: str) -> StreamingQuery:
    """Append a TAKEOFF or LANDING when `on_ground` changes, using the ground report's callsign and position."""
    detail_columns = ("callsign", "latitude", "longitude")
    reports = filter_on_time_aircraft(
        states, "event_id", "on_ground", *detail_columns
    ).filter(F.col("on_ground").isNotNull())
    point = F.col("point")
    previous = F.col("previous")
    ground_report = F.when(point.on_ground, point).otherwise(previous)
    movements = (
        _consecutive_point_pairs(reports, "on_ground", *detail_columns)
        .filter(point.on_ground != previous.on_ground)
        .select(
            "icao24",
            "point.last_contact",
            F.when(point.on_ground, "LANDING").otherwise("TAKEOFF").alias("movement"),
            previous.last_contact.alias("previous_contact"),
            *(ground_report[name].alias(name) for name in detail_columns),
        )
    )
    return run.append(movements, "movements", folder)


def start_signal_loss(states: DataFrame, run: StreamRun, folder: str) -> StreamingQuery:
    """Append an alert when an aircraft last reported as airborne has sent no reports for ten minutes.

    Signal loss is detected when a session window closes, so only the latest report per aircraft is kept in state.
    """
    detail_columns = ("callsign", "latitude", "longitude", "baro_altitude")
    latest_first = F.struct(-F.col("last_contact"), "event_id")
    alerts = (
        filter_on_time_aircraft(states, "event_id", "on_ground", *detail_columns)
        .groupBy("icao24", contact_session_window(MAX_GAP_SECONDS))
        .agg(
            F.min_by(
                F.struct("last_contact", "on_ground", *detail_columns), latest_first
            ).alias("report")
        )
        .select("icao24", "report.*")
        .filter(is_airborne())
        .select(
            "icao24",
            "last_contact",
            F.timestamp_seconds(F.col("last_contact") + MAX_GAP_SECONDS).alias(
                "alert_at"
            ),
            *detail_columns,
        )
    )
    return run.append(alerts, "signal_loss", folder)


def start_emergency_landings(
    states: DataFrame, run: StreamRun, folder: str
) -> StreamingQuery:
    """Append each emergency report with the aircraft's next ground contact within two hours, if any.

    A report is emitted and evicted from state once the watermark passes that contact or the two-hour timeout.
    """
    is_emergency = is_airborne() & F.col("squawk").isin(*EMERGENCY_SQUAWKS)
    detail_columns = ("event_id", "callsign", "squawk")
    ground_or_emergency_reports = (
        filter_on_time_aircraft(states, "on_ground", *detail_columns)
        .filter(F.col("on_ground") | is_emergency)
        .withColumns(
            {name: F.when(is_airborne(), F.col(name)) for name in detail_columns}
        )
        .drop("on_ground")
    )
    num_partitions = run.state_partitions(states.sparkSession)
    outcomes = await_next_event(
        ground_or_emergency_reports,
        "icao24",
        "last_contact",
        "event_id",
        LANDING_WAIT_SECONDS,
        num_partitions,
    ).select(
        "event_id",
        "icao24",
        "callsign",
        "squawk",
        "last_contact",
        F.col("answered_at").alias("landed_contact"),
        (F.col("answered_at") - F.col("last_contact")).alias("seconds_to_ground"),
    )
    return run.append(outcomes, "emergency_landings", folder)


def _consecutive_point_pairs(reports: DataFrame, *columns: str) -> DataFrame:
    """Return `icao24`, `point` and `previous` for consecutive reports at most ten minutes apart in event time.

    Reports are first deduplicated by ICAO address and second. A sliding window of twice the maximum gap
    then contains every point in its second half along with that point's predecessor. The collected
    list is bounded by the window length in seconds.
    """
    gap, track = MAX_GAP_SECONDS, F.col("track")
    window_midpoint = F.unix_seconds("window.start") + gap

    def should_emit_pair(pair: Column) -> Column:
        contact = pair.point.last_contact
        return (contact >= window_midpoint) & (
            contact - pair.previous.last_contact <= gap
        )

    pairs = F.transform(
        track,
        lambda p, i: F.struct(p.alias("point"), F.get(track, i - 1).alias("previous")),
    )
    return (
        reports.groupBy("icao24", "event_time")
        .agg(
            F.min_by(F.struct("last_contact", "event_id", *columns), "event_id").alias(
                "report"
            )
        )
        .groupBy(
            "icao24", F.window("event_time", f"{2 * gap} seconds", f"{gap} seconds")
        )
        .agg(F.sort_array(F.collect_list("report")).alias("track"))
        .select("icao24", F.inline(F.filter(pairs, should_emit_pair)))
    )
