"""Event-time and watermark handling for streams of aircraft states.

A state is *on time* if it arrived no earlier than its `last_contact` and at most ten minutes later.
This is checked per row, before the watermark is applied. As a result, future timestamps from clock skew
cannot advance the watermark, on-time rows never fall behind it, and results do not depend on
micro-batch boundaries.

An idle or finished feed does not advance the watermark, so it may include heartbeats: rows whose
`heartbeat` column holds the time the feed has reached, in epoch seconds. They only advance the watermark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.functions.clock import DAY

ALLOWED_LATENESS = 600
# Spark drops rows that fall exactly on the watermark, so add one second to the delay.
WATERMARK_DELAY = ALLOWED_LATENESS + 1

HEARTBEAT = "heartbeat"
# Name of the observation that reports the excluded row count (`set_aside`) in each batch's progress.
ARRIVALS = "arrivals"


def is_on_time(arrival: Column) -> Column:
    """Return whether a state that arrived at the given epoch second is on time; never null."""
    return F.coalesce(
        F.col("last_contact").between(arrival - ALLOWED_LATENESS, arrival), F.lit(False)
    )


def is_on_time_aircraft() -> Column:
    """Return whether an ingested state has a non-null `icao24` and is on time."""
    return F.col("icao24").isNotNull() & is_on_time(F.col("ingestion_timestamp"))


def end_of_feed(arrival: Column) -> Column:
    """Return an aggregate expression for a heartbeat that closes all windows of a finished feed."""
    return F.max(arrival) + DAY


def max_contact_heartbeat() -> Column:
    """Return a heartbeat aggregate that moves the watermark only to the latest contact, avoiding false signal loss."""
    return F.max(F.when(is_on_time_aircraft(), F.col("last_contact"))) + WATERMARK_DELAY


def is_heartbeat(stream: DataFrame) -> Column:
    """Return whether a row of the stream is a heartbeat."""
    return _heartbeat_column(stream).isNotNull()


def filter_on_time_states(
    stream: DataFrame, counts: Column, *columns: str
) -> DataFrame:
    """Return `last_contact`, a watermarked `event_time` and `columns` for rows matching the `counts` predicate.

    `counts` must imply `is_on_time`. The number of excluded rows is reported in each batch's
    progress. Filters on the result are not pushed down below the watermark operator, so the watermark
    tracks all traffic even when a job is highly selective.
    """
    heartbeat = _heartbeat_column(stream)
    event_time = F.timestamp_seconds(F.coalesce(heartbeat, "last_contact"))
    return (
        stream.select(
            "last_contact",
            *columns,
            F.when(heartbeat.isNull(), counts).alias("counts"),
            F.when(heartbeat.isNotNull() | counts, event_time).alias("event_time"),
        )
        .observe(ARRIVALS, F.count_if(~F.col("counts")).alias("set_aside"))
        .filter(F.col("event_time").isNotNull())
        .withWatermark("event_time", f"{WATERMARK_DELAY} seconds")
        .observe("clock", F.max("last_contact").alias("newest_contact"))
        .filter("counts")
        .drop("counts")
    )


def filter_on_time_aircraft(states: DataFrame, *columns: str) -> DataFrame:
    """Apply `filter_on_time_states` to a stream of ingested states, requiring and selecting `icao24`."""
    return filter_on_time_states(states, is_on_time_aircraft(), "icao24", *columns)


def contact_session_window(max_gap_seconds: int) -> Column:
    """Return a session window in which contacts may be up to `max_gap_seconds` apart, inclusive."""
    return F.session_window(
        "event_time", f"{max_gap_seconds * 1000 + 500} milliseconds"
    )


def _heartbeat_column(stream: DataFrame) -> Column:
    return F.col(HEARTBEAT) if HEARTBEAT in stream.columns else F.lit(None).cast("long")
