"""Row-level expressions on flight states: unit conversions, flight phase and anomaly rules."""

from __future__ import annotations

import operator
import string
from dataclasses import astuple, dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder ICAO address sent by unconfigured transponders; many unrelated aircraft share it.
SHARED_ADDRESS = "000000"

# Transponder codes for hijacking, radio failure and general emergency.
EMERGENCY_SQUAWKS = ("7500", "7600", "7700")

# Maximum absolute vertical rate for level flight, in metres per second.
LEVEL_FLIGHT_RATE = 2.5

# Sensor readings that describe an aircraft's altitude and motion.
READING_COLUMNS = ("baro_altitude", "velocity", "vertical_rate")


def altitude_km() -> Column:
    """Return the barometric altitude in kilometres."""
    return F.col("baro_altitude") / 1000


def speed_kmh() -> Column:
    """Return the ground speed in kilometres per hour."""
    return F.col("velocity") * 3.6


def is_airborne() -> Column:
    """Return whether the aircraft is airborne, or null if `on_ground` is null."""
    return ~F.col("on_ground")


def has_unique_address() -> Column:
    """Return whether `icao24` identifies a single aircraft rather than being the shared placeholder."""
    return F.col("icao24") != SHARED_ADDRESS


def has_valid_contact_time() -> Column:
    """Return whether `last_contact` is positive and no later than `ingestion_timestamp`."""
    return F.col("last_contact").between(1, F.col("ingestion_timestamp"))


def normalized_callsign() -> Column:
    """Trim the callsign and convert its ASCII letters to upper case."""
    return F.translate(
        F.trim("callsign"), string.ascii_lowercase, string.ascii_uppercase
    )


def flight_phase() -> Column:
    """Classify a state as GROUND, CLIMB, DESCENT or CRUISE; UNKNOWN if not on the ground and `vertical_rate` is null."""
    rate = F.col("vertical_rate")
    return (
        F.when(F.col("on_ground"), "GROUND")
        .when(rate.isNull(), "UNKNOWN")
        .when(rate > LEVEL_FLIGHT_RATE, "CLIMB")
        .when(rate < -LEVEL_FLIGHT_RATE, "DESCENT")
        .otherwise("CRUISE")
    )


class AnomalyRule(NamedTuple):
    """A threshold rule. `excess` is the signed distance beyond the limit, positive only for a violation."""

    anomaly_type: str
    limit: float
    excess: Column


@dataclass(frozen=True)
class AnomalyLimits:
    """Thresholds for plausible readings. Nulls and values equal to a limit are not violations."""

    max_altitude: float = 15000.0
    min_altitude: float = -500.0
    max_speed: float = 340.0
    max_vertical_rate: float = 30.0

    def scaled(self, percent: float) -> AnomalyLimits:
        """Return a copy with each limit scaled to the given percentage of its value."""
        return AnomalyLimits(*(limit * percent / 100 for limit in astuple(self)))

    def envelope(self) -> dict[str, tuple[float, float]]:
        """Return the plausible (min, max) range for each reading column."""
        return {
            "baro_altitude": (self.min_altitude, self.max_altitude),
            "velocity": (0.0, self.max_speed),
            "vertical_rate": (-self.max_vertical_rate, self.max_vertical_rate),
        }

    def rules(self) -> list[AnomalyRule]:
        """Return an anomaly rule for each of the four limits."""
        altitude = F.col("baro_altitude")
        speed = F.col("velocity")
        rate = F.abs("vertical_rate")
        return [
            AnomalyRule(
                "HIGH_ALTITUDE", self.max_altitude, altitude - self.max_altitude
            ),
            AnomalyRule(
                "LOW_ALTITUDE", self.min_altitude, self.min_altitude - altitude
            ),
            AnomalyRule("HIGH_SPEED", self.max_speed, speed - self.max_speed),
            AnomalyRule(
                "HIGH_VERTICAL_RATE",
                self.max_vertical_rate,
                rate - self.max_vertical_rate,
            ),
        ]

    def any_broken(self) -> Column:
        """Return whether the state violates at least one limit; never null."""
        return F.coalesce(
            reduce(operator.or_, (rule.excess > 0 for rule in self.rules())),
            F.lit(False),
        )

    def broken(self) -> Column:
        """Return an array of (`anomaly_type`, `excess`, `confidence`) structs, one per violated limit.

        `excess` is the distance beyond the limit. `confidence` is `excess` divided by the absolute value
        of the limit, capped at 1.
        """
        candidates = [
            F.struct(
                F.lit(rule.anomaly_type).alias("anomaly_type"),
                rule.excess.alias("excess"),
                F.least(
                    F.try_divide(rule.excess, F.lit(abs(rule.limit))), F.lit(1.0)
                ).alias("confidence"),
            )
            for rule in self.rules()
        ]
        return F.filter(F.array(*candidates), lambda candidate: candidate.excess > 0)

    def normal_flight(self) -> Column:
        """Return true for airborne states whose altitude, speed and vertical rate are all non-null and in range."""
        range_checks = (
            F.col(name).between(*bounds) for name, bounds in self.envelope().items()
        )
        return reduce(operator.and_, range_checks, is_airborne())


DEFAULT_LIMITS = AnomalyLimits()
