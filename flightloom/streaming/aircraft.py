"""Per-aircraft streaming jobs: deduplication, latest-state upserts and contact sessionization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightloom.functions.flight import is_airborne
from flightloom.ingest.messages import decode_messages, id_columns
from flightloom.operators.dedupe import first_per_key, last_per_key
from flightloom.schemas import FLIGHT, STATE
from flightloom.sources.parquet import stream_files
from flightloom.streaming.event_time import (
    HEARTBEAT,
    is_heartbeat,
    is_on_time,
    filter_on_time_aircraft,
    filter_on_time_states,
    contact_session_window,
)
from flightloom.streaming.runs import StreamRun, await_all
from flightloom.warehouse.versions import VersionedFolder

SESSION_GAP_SECONDS = 1200


def start_deduplication(
    messages: DataFrame, run: StreamRun, folder: str, set_aside: str
) -> list[StreamingQuery]:
    """Deduplicate by aircraft and event time; route late messages and those without an `icao24` to `set_aside`.

    `dropDuplicates` would keep an arbitrary duplicate within a micro-batch. An aggregation keeps the earliest
    regardless of batch boundaries, and evicts a key's state once no duplicate can arrive on time. One query
    decodes each message and flags it as accepted or rejected; both output queries read its committed files.
    """
    id_cols = id_columns(messages)
    state_cols = [name for name in STATE.names if name != "last_contact"]
    is_valid = F.col("icao24").isNotNull() & is_on_time(F.unix_seconds("broker_time"))
    is_accepted = is_valid | is_heartbeat(messages)
    decoded_df = decode_messages(messages.withColumn("original", F.col("payload")))
    decoded_df = decoded_df.withColumns(
        {"payload": F.when(~is_accepted, F.col("original")), "goes_on": is_accepted}
    ).drop("original")
    staging_path = f"{run.progress_folder}/decoded_messages"
    decode_query = run.append(decoded_df, "decoding", staging_path)
    if run.drain:
        await_all(decode_query)

    staged_df = stream_files(messages.sparkSession, staging_path, decoded_df.schema)
    valid_df = filter_on_time_states(
        staged_df.filter("goes_on"), is_valid, *id_cols, "broker_time", *state_cols
    )
    deduplicated_df = first_per_key(
        valid_df, ["icao24", "event_time"], ["broker_time", *id_cols]
    )
    rejected_df = staged_df.filter("NOT goes_on").select(
        messages.drop(HEARTBEAT).columns
    )
    return [
        decode_query,
        run.append(rejected_df, "set_aside", set_aside),
        run.append(deduplicated_df.select(*id_cols, *STATE.names), "kept", folder),
    ]


def start_latest_state(
    states: DataFrame, run: StreamRun, table: VersionedFolder
) -> StreamingQuery:
    """Upsert the latest state of each aircraft into `table`, tolerating late and duplicate records.

    Each micro-batch is merged with the table to produce a new version. Table size scales with the number of
    aircraft rather than stream volume, and each task shuffles at most one row per aircraft.
    """
    valid_df = states.filter(
        F.col("icao24").isNotNull()
        & (F.col("last_contact") <= F.col("ingestion_timestamp"))
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        if not table.has(batch_id):
            candidates_df = batch_df.unionByName(table.read(FLIGHT))
            latest_df = last_per_key(
                candidates_df,
                ["icao24"],
                ["last_contact", "ingestion_timestamp", "event_id"],
            )
            table.write(latest_df, batch_id)

    return run.for_each_batch(valid_df.select(FLIGHT.names), "latest_state", upsert)


def start_contact_sessions(
    states: DataFrame,
    run: StreamRun,
    folder: str,
    max_gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Aggregate each aircraft's states into session windows and append each session when it closes."""
    sessions_df = (
        filter_on_time_aircraft(states, "on_ground", "baro_altitude")
        .groupBy("icao24", contact_session_window(max_gap_seconds))
        .agg(
            F.min("last_contact").alias("start_contact"),
            F.max("last_contact").alias("end_contact"),
            F.count("*").alias("state_count"),
            F.count_if(is_airborne()).alias("airborne_count"),
            F.max("baro_altitude").alias("max_altitude"),
        )
        .drop("session_window")
    )
    return run.append(sessions_df, "contact_sessions", folder)
