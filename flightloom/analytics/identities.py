"""Aircraft identity analytics: registration history and callsign conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.functions.clock import DAY, MINUTE, floor_to
from flightloom.functions.flight import (
    has_valid_contact_time,
    has_unique_address,
    is_airborne,
    normalized_callsign,
)
from flightloom.operators.dedupe import track_points
from flightloom.operators.sequences import Timeline, with_previous
from flightloom.operators.totals import with_running_total
from flightloom.workspace import materialize

CALLSIGN_TTL_SECONDS = 5 * MINUTE


def registration_history(states: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD) of the country reported by each address.

    Each row applies from `valid_from` to `valid_to`, which is exclusive and null for the current registration.
    A point-in-time join on `last_contact` fills in the country for states that lack one.
    """
    contact = F.col("last_contact")
    country = F.col("origin_country")
    valid_states = states.filter(
        has_unique_address() & has_valid_contact_time() & (country != "")
    )
    points = track_points(valid_states, "last_contact", country)
    country_changed = F.col("previous.origin_country") != country
    changes = with_previous(
        points, ["icao24"], ["last_contact"], floor_to(contact, DAY), country_changed
    )
    # In reverse chronological order, the previous row is the next change.
    reversed_changes = changes.select(
        "icao24", country, contact, (-contact).alias("age")
    )
    return with_previous(
        reversed_changes, ["icao24"], ["age"], floor_to(F.col("age"), DAY)
    ).select(
        "icao24",
        country,
        contact.alias("valid_from"),
        F.col("previous.last_contact").alias("valid_to"),
    )


def find_callsign_conflicts(
    states: DataFrame, ttl_seconds: int = CALLSIGN_TTL_SECONDS
) -> DataFrame:
    """Return periods when multiple airborne aircraft used the same callsign, which can confuse controllers.

    An airborne report holds its callsign until the aircraft's next report, for at most `ttl_seconds`.
    `conflict_end` is exclusive. A sweep line over +1/-1 deltas avoids a self-join, so a default callsign sent by
    thousands of aircraft costs no more than any other. Reports with the shared address or an invalid contact
    time are excluded because they do not identify the aircraft or when it reported.
    """
    valid_states = states.filter(
        F.col("on_ground").isNotNull() & has_unique_address() & has_valid_contact_time()
    )
    points = track_points(
        valid_states,
        "last_contact",
        F.when(is_airborne(), normalized_callsign()).alias("callsign"),
    )
    timeline = Timeline(points, ["icao24"], "last_contact", behind=0, ahead=ttl_seconds)
    interval_end = F.least(
        F.col("last_contact") + ttl_seconds, timeline.following("last_contact")
    )
    deltas = (
        timeline.annotate(until=interval_end)
        .filter(F.col("callsign") != "")
        .selectExpr(
            "callsign", "stack(2, last_contact, 1, until, -1) AS (second, step)"
        )
        .groupBy("callsign", "second")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    current_count = F.col("running_total")
    previous_count = F.col("running_total") - F.col("step")
    changes = (
        with_running_total(materialize(deltas), ["callsign"], "second", "step")
        .filter(F.greatest(current_count, previous_count) > 1)
        .select(
            "callsign",
            "second",
            current_count.alias("aircraft"),
            (previous_count < 2).cast("int").alias("begins"),
        )
    )
    return (
        with_running_total(materialize(changes), ["callsign"], "second", "begins")
        .groupBy("callsign", "running_total")
        .agg(
            F.timestamp_seconds(F.min("second")).alias("conflict_start"),
            F.timestamp_seconds(F.max("second")).alias("conflict_end"),
            F.max("aircraft").alias("most_aircraft"),
        )
        .drop("running_total")
    )
