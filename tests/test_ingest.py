"""Test message decoding and encoding. The malformed payloads and response bodies are synthetic."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from flightloom.errors import JobError
from flightloom.functions.clock import HOUR
from flightloom.ingest import queries
from flightloom.ingest.audits import (
    audit_snapshots,
    detect_schema_drift,
    find_offset_gaps,
)
from flightloom.ingest.history import land_messages
from flightloom.ingest.messages import (
    classify_messages,
    decode_messages,
    add_ingestion_metadata,
)
from flightloom.ingest.snapshots import snapshots_to_messages, explode_snapshot_states
from flightloom.ingest.topic_usage import hourly_topic_load
from flightloom.schemas import (
    ANOMALY,
    COUNTRY_METRICS,
    FLIGHT,
    MESSAGE,
    SNAPSHOT,
    STATE,
    named_schema,
)
from flightloom.sources.inputs import read_messages
from flightloom.sources.topics import (
    FolderTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.support import MIDNIGHT, assert_rows, make_df, run_sql, tuples, utc


def make_messages_df(spark, *payloads):
    records = (
        {"message_id": message_id, "broker_time": utc(MIDNIGHT), "payload": payload}
        for message_id, payload in enumerate(payloads)
    )
    return make_df(spark, records, MESSAGE)


def make_snapshot_from_body(spark, body: str):
    return make_df(
        spark, [{"snapshot_id": 1, "http_status": 200, "body": body}], SNAPSHOT
    )


def make_snapshot_from_elements(spark, *elements):
    record = {
        "snapshot_id": 1,
        "http_status": 200,
        "body": json.dumps({"time": 1, "states": elements}),
    }
    return make_df(spark, [record], SNAPSHOT)


def test_type_mismatch_nulls_only_affected_field(spark):
    cases = {
        b'{"icao24": " a ", "latitude": 2}': {"icao24": " a ", "latitude": 2.0},
        b'\n {"icao24": 7, "time_position": "x"} \n': {"icao24": "7"},
        b'{"time_position": 1.5, "latitude": "9", "spi": true}': {"spi": True},
        b'{"velocity": "NaN", "on_ground": "true", "spi": 1, "squawk": ""}': {
            "squawk": ""
        },
        b'{"sensors": [1, {"icao24": "x"}], "position_source": 2}': {
            "position_source": 2
        },
        b'{"sensors": [1, null, 1], "position_source": 4294967296}': {
            "sensors": [1, None, 1]
        },
        b'{"ICAO24": "a", "other": {"icao24": "b"}, "closed": false, "problem": "c"}': {},
    }
    decoded_rows = (
        decode_messages(make_messages_df(spark, *cases))
        .orderBy("message_id")
        .select(STATE.names)
        .collect()
    )
    non_null_fields = [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in decoded_rows
    ]
    assert non_null_fields == list(cases.values())


def test_payload_must_be_single_valid_json_object(spark):
    malformed = [
        b'{"icao24": "a"',
        b'{"icao24": "a",}',
        b'{"icao24": "a"}}',
        b'{"icao24": "a"}]',
        b'{"icao24": "a"} x',
        b'{"icao24": "a"}],"closed":true}',
        b'{"icao24": "a"}{"icao24": "b"}',
        b'{"icao24": "a"}, {"icao24": "b"}',
        b'[{"icao24": "a"}]',
        b"{'icao24': 'a'}",
        b'{"icao24": "a", "velocity": NaN}',
        b'{"icao24": "a", "sensors": [1, x]}',
        b'{"icao24": "a", "callsign": "\xc3"}',
        b'{"icao24": "a", "callsign": "raw\ttab"}',
        b'"text"',
        b"null",
        b" ",
    ]
    routed_df = classify_messages(make_messages_df(spark, *malformed)).select(
        "payload", "route", "icao24"
    )
    assert_rows(routed_df, [(payload, "malformed", None) for payload in malformed])


def test_filters_do_not_duplicate_payload_parsing(spark, awkward_dir):
    decoded_df = decode_messages(read_messages(spark, awkward_dir))
    filtered_df = decoded_df.filter("velocity > 1 AND latitude > 2 AND icao24 != ''")
    base_plan, filtered_plan = (
        df._jdf.queryExecution().optimizedPlan().toString()
        for df in (decoded_df, filtered_df)
    )
    assert filtered_plan.count("from_json") == base_plan.count("from_json")


def test_trims_callsign_whitespace(spark):
    cases = [
        (None, None),
        ("", None),
        ("    ", ""),
        ("  A 1 ", "A 1"),
        ("\tA1\n", "A1"),
        (" A1  ", "A1"),
    ]
    states_df = explode_snapshot_states(
        make_snapshot_from_elements(
            spark, *(["a", raw_callsign] for raw_callsign, _ in cases)
        )
    )
    assert_rows(
        states_df.select("state_index", "callsign"),
        [(index, case[1]) for index, case in enumerate(cases)],
    )


def test_skips_invalid_elements_and_preserves_valid_states(spark):
    full_state = [
        "a",
        "B",
        " C ",
        1,
        2,
        3,
        4.5,
        "NaN",
        True,
        "n/a",
        1e-7,
        None,
        [1, None],
        8.0,
        "0010",
        False,
        3,
        "extra",
    ]
    snapshot_df = make_snapshot_from_elements(
        spark, None, [], 7, '["x"]', {"0": "x"}, full_state, ["b"]
    )
    assert_rows(
        explode_snapshot_states(snapshot_df).drop("snapshot_id", "fetched_at"),
        [
            (
                5,
                "a",
                "B",
                " C ",
                1,
                2,
                3.0,
                4.5,
                None,
                True,
                None,
                1e-7,
                None,
                [1, None],
                8.0,
                "0010",
                False,
                3,
            ),
            (6, "b", *[None] * 16),
        ],
        tolerance=0,
    )
    assert_rows(audit_snapshots(snapshot_df), [(1, "ok", 2, 5, 1, 1, 2)])


def test_schema_drift_counts_duplicate_key_once_using_last_value(spark):
    drift_df = detect_schema_drift(
        make_messages_df(
            spark, b'{"spi": 1, "a.b": {"icao24": 1}, "spi": "1", "": null}'
        )
    )
    assert drift_df.filter("json_type = 'missing'").count() == 16
    assert_rows(
        drift_df.filter("json_type != 'missing'").drop("message_date"),
        [
            ("spi", "string", True, 1),
            ("a.b", "object", False, 1),
            ("", "null", False, 1),
        ],
    )


def test_duplicate_offset_is_not_reported_as_gap(spark):
    records = [
        {"topic_partition": 0, "msg_offset": offset, "broker_time": utc(n)}
        for n, offset in enumerate([4, 5, 5, 9, 9])
    ]
    assert_rows(
        find_offset_gaps(make_df(spark, records, MESSAGE)),
        [(0, 6, 8, 3, utc(2), utc(3))],
    )


def test_partition_exceeds_retention_bytes_until_old_hours_expire(spark):
    sizes = {0: 60, HOUR: 50, 2 * HOUR: 1}
    records = [
        {"topic_partition": 0, "broker_time": utc(timestamp), "payload": bytes(size)}
        for timestamp, size in sizes.items()
    ]
    load_df = hourly_topic_load(
        make_df(spark, records, MESSAGE), timedelta(hours=2), retention_bytes=100
    )
    assert_rows(
        load_df.select("retained_bytes", "over_size_limit"),
        [(60, False), (110, True), (51, False)],
    )


def test_land_messages_is_idempotent_with_stable_event_ids(spark, tmp_path):
    archive_df = make_messages_df(spark, b"{}", b"{}", None)

    def land_and_collect_ids() -> list[tuple]:
        return sorted(
            tuples(
                land_messages(archive_df, str(tmp_path)).select(
                    "message_id", "event_id"
                )
            )
        )

    first_run = land_and_collect_ids()
    second_run = land_and_collect_ids()
    assert first_run == second_run and len({event_id for _, event_id in first_run}) == 3
    assert (tmp_path / "ingestion_date=2024-03-06" / "ingestion_hour=00").is_dir()


def test_replayed_payloads_round_trip_to_original_states(spark, data_dir):
    events = run_sql(
        f"SELECT DISTINCT event_id, {', '.join(STATE.names)} FROM flight_states",
        data_dir,
    )
    expected = {event.pop("event_id"): event for event in events.to_pylist()}
    replayed = tuples(queries.replay_states_as_messages(spark, data_dir))
    assert sorted(row[0] for row in replayed) == sorted(expected)
    for event_id, payload, key_count, null_count in replayed:
        assert "\n" not in payload and list(json.loads(payload).items()) == list(
            expected[event_id].items()
        )
        assert (key_count, null_count) == (
            17,
            list(expected[event_id].values()).count(None),
        )


def test_schema_lookup_by_name_falls_back_to_flight():
    names = ("flight", "country_metrics", "anomaly", "anything else")
    assert [named_schema(name) for name in names] == [
        FLIGHT,
        COUNTRY_METRICS,
        ANOMALY,
        FLIGHT,
    ]


def test_kafka_consumer_starts_at_latest_offset_and_tolerates_data_loss():
    options = open_topic("kafka://one:9092,two:9092/flights").read_options()
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "one:9092,two:9092",
        "flights",
    )
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
    assert (
        open_topic("kafka://one:9092/flights").read_options(batch_bytes=4000)[
            "maxOffsetsPerTrigger"
        ]
        == "10"
    )
    assert open_topic("hdfs://cluster/topic") == FolderTopic("hdfs://cluster/topic")


def test_messages_convert_to_and_from_keyless_kafka_records(spark):
    produced_df = to_kafka_records(
        make_messages_df(spark, b"{}").select("message_id", "broker_time", "payload")
    )
    assert_rows(produced_df, [(b"{}", [{"key": "message_id", "value": b"0"}])])
    consumed_df = produced_df.withColumns(
        {"partition": F.lit(2), "offset": F.lit(2**33), "timestamp": F.lit(utc(5))}
    )
    assert_rows(
        from_kafka_records(consumed_df),
        [(2 * 2**48 + 2**33, 2, 2**33, utc(5), b"{}", None, None, None)],
    )


def test_event_id_is_stable_across_kafka_redelivery(spark):
    produced_df = to_kafka_records(
        snapshots_to_messages(
            make_snapshot_from_body(spark, '{"states": [["a"], ["b"]]}')
        )
    )
    redelivered_df = produced_df.withColumns(
        {
            "partition": F.lit(0),
            "timestamp": F.lit(utc(5)),
            "offset": F.explode(F.lit([7, 9])),
        }
    )
    counts_df = (
        add_ingestion_metadata(from_kafka_records(redelivered_df))
        .groupBy("event_id")
        .count()
    )
    assert [row["count"] for row in counts_df.collect()] == [2, 2]


def test_batch_publish_rejects_streaming_sink_directory(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(JobError):
        FolderTopic(str(tmp_path)).publish(make_messages_df(spark, b"{}"))


@pytest.mark.parametrize(
    "neighbour",
    ["null", "7", '{"k":1,"k":2}', '"[\\"fake\\"]"', '"\\u005b1]"', "true", "[]"],
)
def test_state_parsing_is_independent_of_adjacent_elements(spark, neighbour):
    snapshot_df = make_snapshot_from_body(
        spark,
        f'{{"states": [["a","[X] ",7,1709251200.0,1709251200,1e1], {neighbour}, ["b"]]}}',
    )
    states_df = explode_snapshot_states(snapshot_df).select(
        "state_index", *STATE.names[:6]
    )
    assert_rows(
        states_df,
        [
            (0, "a", "[X]", "7", None, 1709251200, 10.0),
            (2, "b", None, None, None, None, None),
        ],
    )
    assert_rows(
        audit_snapshots(snapshot_df).select("outcome", "state_count", "skipped_count"),
        [("ok", 2, 1)],
    )


def test_schema_drift_handles_duplicate_keys_in_nested_objects(spark):
    payload = rb'{"icao24":"a","x":{"k":1,"k":2},"spi":true,"q\"":"[\\","":"true","n":1e999,"l":[{"k":1,"k":2}]}'
    drift_df = (
        detect_schema_drift(make_messages_df(spark, payload))
        .filter("json_type != 'missing'")
        .select("field_name", "json_type")
    )
    string_fields = [(name, "string") for name in ("icao24", 'q"', "")]
    assert_rows(
        drift_df,
        [
            *string_fields,
            ("x", "object"),
            ("spi", "boolean"),
            ("n", "number"),
            ("l", "array"),
        ],
    )


def test_string_fields_accept_only_json_strings_and_numbers(spark):
    cases = {
        "[]": None,
        '{"a":1}': None,
        "true": None,
        '"[]"': "[]",
        '"true"': "true",
        "12": "12",
        '"\\n{"': "\n{",
    }
    payloads = [
        f'{{"icao24": {value}, "callsign": "false", "velocity": 1}}'.encode()
        for value in cases
    ]
    routed_df = classify_messages(make_messages_df(spark, *payloads)).select(
        "icao24", "route", "callsign", "velocity"
    )
    assert_rows(
        routed_df,
        [
            (icao24, "accepted" if icao24 else "no_aircraft", "false", 1.0)
            for icao24 in cases.values()
        ],
    )


def test_second_archive_merges_into_existing_hourly_partition(spark, tmp_path):
    archive_df = make_messages_df(spark, b"{}", b"{}", b"{}")
    land_messages(archive_df.filter("message_id < 2"), str(tmp_path))
    assert_rows(
        land_messages(archive_df.filter("message_id > 0"), str(tmp_path)).select(
            "message_id"
        ),
        [(0,), (1,), (2,)],
    )
