"""Explicit schemas for all datasets that the platform reads and writes.

Altitudes are in metres, speeds in metres per second and integer time fields in epoch
seconds. All dates and hours are UTC.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampType()


def record(**types: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def field_types(schema: StructType, without: Iterable[str] = ()) -> dict[str, DataType]:
    """Map field names to data types for use with `record`, excluding the fields in `without`."""
    return {field.name: field.dataType for field in schema if field.name not in without}


# A single aircraft state. Field order matches the positional arrays in an API snapshot.
STATE = record(
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    time_position=LONG,
    last_contact=LONG,
    longitude=DOUBLE,
    latitude=DOUBLE,
    baro_altitude=DOUBLE,
    on_ground=BOOLEAN,
    velocity=DOUBLE,
    true_track=DOUBLE,
    vertical_rate=DOUBLE,
    sensors=ArrayType(INT),
    geo_altitude=DOUBLE,
    squawk=STRING,
    spi=BOOLEAN,
    position_source=INT,
)

# A landed state: the message payload fields plus an event ID and the ingestion time.
FLIGHT = record(
    event_id=STRING,
    **field_types(STATE),
    ingestion_timestamp=LONG,
    ingestion_date=STRING,
    ingestion_hour=STRING,
)

# The raw warehouse table omits the receiver and transponder fields and stores `ingestion_date` as a DATE.
RAW_FLIGHTS = record(
    event_id=STRING,
    **field_types(STATE, without=("sensors", "squawk", "spi", "position_source")),
    ingestion_timestamp=LONG,
    ingestion_date=DATE,
    ingestion_hour=STRING,
)

FLIGHT_METRICS = record(
    event_id=STRING,
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    longitude=DOUBLE,
    latitude=DOUBLE,
    altitude_km=DOUBLE,
    speed_kmh=DOUBLE,
    flight_phase=STRING,
    is_anomaly=BOOLEAN,
    ingestion_date=DATE,
    processing_time=TIMESTAMP,
)

COUNTRY_SUMMARY = record(
    origin_country=STRING,
    flight_date=DATE,
    unique_aircraft=LONG,
    total_flights=LONG,
    avg_altitude_km=DOUBLE,
    avg_speed_kmh=DOUBLE,
)

TRAFFIC_CUBE = record(
    rollup_level=INT,
    flight_date=DATE,
    origin_country=STRING,
    flight_phase=STRING,
    total_flights=LONG,
    unique_aircraft=LONG,
    avg_altitude_km=DOUBLE,
    avg_speed_kmh=DOUBLE,
)

COUNTRY_METRICS = record(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    origin_country=STRING,
    flight_count=LONG,
    avg_altitude=DOUBLE,
    avg_speed=DOUBLE,
    grounded_count=LONG,
    airborne_count=LONG,
    processing_time=TIMESTAMP,
)

ANOMALY = record(
    icao24=STRING,
    callsign=STRING,
    origin_country=STRING,
    timestamp=TIMESTAMP,
    altitude=DOUBLE,
    speed=DOUBLE,
    vertical_rate=DOUBLE,
    anomaly_type=STRING,
    confidence=DOUBLE,
    detection_time=TIMESTAMP,
)

MESSAGE = record(
    message_id=LONG,
    topic_partition=INT,
    msg_offset=LONG,
    broker_time=TIMESTAMP,
    payload=BINARY,
)
SNAPSHOT = record(
    snapshot_id=LONG, poller_id=LONG, fetched_at=TIMESTAMP, http_status=INT, body=STRING
)
DELIVERY = record(line_id=LONG, **field_types(RAW_FLIGHTS))
VERDICT = record(
    review_id=LONG, event_id=STRING, reviewed_at=TIMESTAMP, is_fault=BOOLEAN
)
BATCH_RUN = record(
    run_id=LONG, processing_date=DATE, started_at=TIMESTAMP, run_type=STRING
)

NAMED_SCHEMAS = {
    "flight": FLIGHT,
    "country_metrics": COUNTRY_METRICS,
    "anomaly": ANOMALY,
}


def named_schema(name: str) -> StructType:
    """Look up a schema by name, falling back to `FLIGHT` for unknown names."""
    return NAMED_SCHEMAS.get(name, FLIGHT)
