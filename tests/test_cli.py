"""End-to-end CLI tests that chain commands into typical operator workflows."""

import shlex

import pytest

from flightloom.cli import build_parser, main
from flightloom.cli.batch import AGGREGATE_JOBS
from flightloom.cli.models import SCORERS
from flightloom.cli.streams import MESSAGE_JOBS, STATE_JOBS
from flightloom.definitions import load_sql_definition
from flightloom.ingest.messages import decode_messages
from flightloom.plans.aggregates import summary_folders
from flightloom.sources.inputs import read_messages, read_states
from flightloom.streaming import ordering
from flightloom.streaming.runs import read_output
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_file_mtimes,
    make_df,
    make_state,
)


@pytest.fixture
def run(spark, tmp_path, awkward_dir):
    """Provide a CLI runner that substitutes {data}, {tmp}, {warehouse} and {stores} and returns the exit code.

    The dataset's tables are dropped from the catalog before each command to simulate a new process with no metastore.
    """
    warehouse_args = f"--warehouse {tmp_path}/warehouse --dataset {tmp_path.name}"
    storage_args = (
        f"--processed {tmp_path}/processed --lake {tmp_path}/lake {warehouse_args}"
    )
    substitutions = {
        "data": awkward_dir,
        "tmp": tmp_path,
        "warehouse": warehouse_args,
        "stores": storage_args,
    }

    def run_command(command: str) -> int:
        if spark.catalog.databaseExists(tmp_path.name):
            spark.sql(f"DROP VIEW IF EXISTS {tmp_path.name}.country_summary")
            for table in (
                spark.sql(f"SHOW TABLES IN {tmp_path.name}")
                .filter("NOT isTemporary")
                .collect()
            ):
                spark.sql(f"DROP TABLE {tmp_path.name}.{table.tableName}")
        return main(shlex.split(command.format_map(substitutions)))

    return run_command


def test_snapshots_are_published_every_two_minutes_by_default():
    options = build_parser().parse_args(
        ["publish-snapshots", "--source", "a", "--target", "b", "--progress", "c"]
    )
    assert (options.interval, options.drain) == (120, False)


def test_pipeline_from_snapshots_to_validated_summary(
    spark, run, tmp_path, awkward_dir
):
    drain_args = " --progress {tmp}/p --drain"
    assert not run(
        "publish-snapshots --source {data}/api_snapshots.parquet --target {tmp}/topic"
        + drain_args
    )
    assert not run(
        "ingest --source {tmp}/topic --output {tmp}/landed --stamp --debug --batch-bytes 1"
        + drain_args
    )
    assert not run(
        "refresh --processing_date 2024-03-06 --states {tmp}/landed {stores}"
    )
    assert not run(
        f"sql 'SELECT * FROM {tmp_path.name}.country_summary' --output {{tmp}}/summary {{warehouse}}"
    )
    expected_sql = f"SELECT * FROM ({load_sql_definition('summary_of_snapshots')}) WHERE flight_date = '2024-03-06'"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/summary"), expected_sql, awkward_dir
    )
    assert (
        run("gate --processing-date 2024-03-07 --as-of 2024-03-07T00:00 {warehouse}")
        == 1
    )
    assert (
        run("refresh --processing-date 2020-01-01 --states {tmp}/landed {stores}") == 1
    )


def test_publishes_responses_from_json_files(spark, run, tmp_path):
    # Synthetic responses: the second is truncated and the third is still being written.
    files = {
        "1.json": '{"states": [\n["a", "X  "],\n["b"]]}\n',
        "2.json": '{"states": [["c"]',
        "3.part": "{}",
    }
    (tmp_path / "polls" / "north").mkdir(parents=True)
    for name, body in files.items():
        (tmp_path / "polls" / "north" / name).write_text(body)
    for _ in range(2):
        assert not run(
            "publish-snapshots --json --source {tmp}/polls --target {tmp}/topic --progress {tmp}/p --drain"
        )
    published_df = decode_messages(
        spark.read.parquet(f"{tmp_path}/topic").dropna(subset="snapshot_id")
    )
    assert_rows(
        published_df.select("state_index", "icao24", "callsign"),
        [(0, "a", "X"), (1, "b", None)],
    )


def test_backfill_and_quality_gate_on_clean_data(run, samples, capsys):
    states_arg = f"--states {samples}/sf0.001/flight_states.parquet"
    assert not run(
        f"backfill --first 2024-03-01 --last 2024-03-02 --ledger {{tmp}}/ledger {states_arg} {{stores}}"
    )
    assert not run(
        "gate --processing-date 2024-03-01 --as-of 2024-03-03T23:00 {warehouse}"
    )
    assert "freshness: passed (observed 1)" in capsys.readouterr().out
    assert run("gate --processing-date 2024-03-01 {warehouse}") == 1


def test_load_merge_and_export(spark, run, tmp_path):
    load_command = "load --table states --source {data}/flight_states.parquet --quarantine {tmp}/quarantine {warehouse}"
    assert not run(load_command)
    assert run(f"{load_command} --mode if-empty") == 1
    assert not run(
        "merge --table states --source {data}/staged_flights.parquet --work {tmp}/work {warehouse}"
    )
    assert (
        run("export --table states --target {tmp}/export --format xls {warehouse}") == 1
    )
    assert not run("export --table states --target {tmp}/export {warehouse}")
    assert (
        spark.read.parquet(f"{tmp_path}/export").count()
        == spark.table(f"{tmp_path.name}.states").count()
    )


def test_file_commands(run, capsys):
    assert not run(
        "metrics --processing-date 2024-03-06 --states {data}/flight_states.parquet --processed {tmp}/p"
    )
    assert not run(
        "publish --processing-date 2024-03-06 --processed {tmp}/p --lake {tmp}/lake"
    )
    assert not run("copy --source {tmp}/lake/flight_metrics --target {tmp}/backup")
    assert not run(
        "compact --source {data}/flight_states.parquet --target {tmp}/compacted"
    )
    assert not run("archive --source {data}/flight_messages.parquet {warehouse}")
    assert not run("expire --as-of 2024-03-09T12:00 {warehouse}")
    assert not run("manifest --root {tmp} --prefix backup/ --totals")
    assert "backup/ingestion_date=2024-03-06" in capsys.readouterr().out


def test_sql_reports_row_count_and_fails_on_invalid_statement(run, capsys):
    statement = "'SELECT * FROM batch_runs WHERE run_id < :n AND run_type = :t'"
    assert not run(f"sql {statement} --param n=3 --param t=manual --data-dir {{data}}")
    assert capsys.readouterr().out.endswith("3 rows\n")
    assert run("sql 'SELECT * FROM nowhere'") == 1


def test_query_and_platform_commands(run, capsys):
    assert not run("query feed_outages --data-dir {data}")
    assert not run(
        "platform --snapshots {data}/api_snapshots.parquet --streams {tmp}/streams {stores}"
    )
    stdout = capsys.readouterr().out
    assert "missed_polls" in stdout and "unique_aircraft" in stdout


def test_load_day_is_idempotent_unless_appending(spark, run, tmp_path):
    assert not run(
        "refresh --processing-date 2024-03-06 --states {data}/flight_states.parquet {stores}"
    )
    counts = []
    for mode in ("", "", "--append"):
        assert not run(
            "load-day --processing-date 2024-03-06 --lake {tmp}/lake {warehouse} "
            + mode
        )
        counts.append(spark.table(f"{tmp_path.name}.flight_metrics").count())
    assert 0 < counts[0] == counts[1] == counts[2] / 2


def test_archived_messages_are_landed_deduplicated_and_republished(
    spark, run, tmp_path
):
    assert not run("land --source {data}/flight_messages.parquet --target {tmp}/landed")
    assert not run("check-values --states {tmp}/landed --quarantine {tmp}/bad")
    assert not run(
        "dedupe --states {tmp}/landed --target {tmp}/kept --quarantine {tmp}/unknown"
    )
    assert not run("republish --states {tmp}/kept --target {tmp}/topic")
    landed_count, deduped_count, topic_count = (
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("landed", "kept", "topic")
    )
    assert 0 < topic_count == deduped_count < landed_count

    assert not run("republish --states {tmp}/kept --target {tmp}/topic")
    assert not run(
        "ingest --source {tmp}/topic --output {tmp}/again --progress {tmp}/p --drain --stamp"
    )
    reingested_df = spark.read.parquet(f"{tmp_path}/again").dropna(
        subset="ingestion_date"
    )
    assert reingested_df.select("event_id").distinct().count() == 2 * deduped_count


def test_aggregates_are_stored_and_corrected(spark, run, tmp_path, awkward_dir):
    path_args = "--states {data}/flight_states.parquet --aggregates {tmp}/aggregates"
    assert not run(f"aggregate {' '.join(AGGREGATE_JOBS)} {path_args}")
    assert {path.name for path in (tmp_path / "aggregates").iterdir()} == set(
        AGGREGATE_JOBS
    )
    assert not run(
        f"correct-summary --delivery {{data}}/staged_flights.parquet {path_args}"
    )
    summary_df = summary_folders(spark, f"{tmp_path}/aggregates").read()
    assert_matches_sql(
        summary_df, load_sql_definition("corrected_summary"), awkward_dir
    )
    for _ in range(2):
        assert not run("cube --states {data}/flight_states.parquet {warehouse}")
    assert_matches_sql(
        spark.table(f"{tmp_path.name}.dashboard_cube"),
        load_sql_definition("traffic_cube"),
        awkward_dir,
    )


@pytest.mark.parametrize("kind", SCORERS)
def test_models_are_saved_and_used_for_scoring(spark, run, tmp_path, kind):
    path_args = "--states {data}/flight_states.parquet --model {tmp}/model"
    assert not run(
        f"train {kind} {path_args} --verdicts {{data}}/anomaly_reviews.parquet"
    )
    assert data_file_mtimes(tmp_path / "model")
    assert not run(f"score {kind} {path_args} --output {{tmp}}/scores")
    assert spark.read.parquet(f"{tmp_path}/scores").count()


@pytest.mark.parametrize("job", MESSAGE_JOBS)
def test_message_jobs_write_output(spark, run, tmp_path, awkward_dir, job):
    read_messages(spark, awkward_dir).write.parquet(f"{tmp_path}/topic")
    if job == "outliers":
        assert not run(
            "train outliers --states {data}/flight_states.parquet --model {tmp}/model"
        )
    path_args = (
        "--source {tmp}/topic --output {tmp}/out --progress {tmp}/p --model {tmp}/model"
    )
    assert not run(f"watch-messages {job} {path_args} --drain")
    assert spark.read.parquet(
        *data_file_mtimes(tmp_path / "out"), recursiveFileLookup=True
    ).count()


@pytest.mark.parametrize("job", [*STATE_JOBS, "latest"])
def test_state_jobs_write_output(spark, run, tmp_path, awkward_dir, job):
    read_states(spark, awkward_dir).write.partitionBy("ingestion_date").parquet(
        f"{tmp_path}/landed"
    )
    assert not run(
        f"watch-states {job} --source {{tmp}}/landed --output {{tmp}}/out --progress {{tmp}}/p --drain"
    )
    assert spark.read.parquet(*data_file_mtimes(tmp_path / "out")).count()


@pytest.mark.parametrize(
    ("command", "output", "definition"),
    [
        ("watch-states sessions", "out", "contact_sessions"),
        ("watch-states signal-loss", "out", "signal_losses"),
        ("watch-states emergencies", "out", "emergency_outcomes"),
        ("watch-messages dedupe", "out/kept", "first_messages"),
    ],
)
def test_out_of_order_backlog_causes_no_data_loss(
    spark, awkward_dir, tmp_path, monkeypatch, command, output, definition
):
    monkeypatch.setattr(ordering, "MIN_INSTALMENT_ROWS", 10)
    source_df = (read_states if "states" in command else read_messages)(
        spark, awkward_dir
    )
    source_df.repartition(4).write.parquet(f"{tmp_path}/source")
    path_args = f"--source {tmp_path}/source --output {tmp_path}/out --progress {tmp_path}/progress"
    command_line = f"{command} {path_args} --end-of-feed --batch-bytes {source_df.count() * ordering.STORED_ROW_BYTES // 3}"
    assert not main(command_line.split()) and not main(command_line.split())
    assert len(list(tmp_path.glob("progress/feed/delivered/batch*"))) >= 3
    output_df = read_output(spark, f"{tmp_path}/{output}").drop(
        "publish_id", "snapshot_id", "state_index"
    )
    assert_matches_sql(output_df, load_sql_definition(definition), awkward_dir)


def test_late_file_behind_watermark_fails_job(spark, run, tmp_path):
    for second, exit_code in [(86_400, 0), (0, 1)]:
        make_df(spark, [make_state(second)]).write.parquet(
            f"{tmp_path}/landed", mode="append"
        )
        assert (
            run(
                "watch-states sessions --source {tmp}/landed --output {tmp}/o --progress {tmp}/p --drain"
            )
            == exit_code
        )


def test_create_load_export_and_mirror_table(spark, run, tmp_path, awkward_dir):
    columns_arg = (
        "--columns 'event_id STRING, reviewed_at TIMESTAMP, is_fault BOOLEAN NOT NULL'"
    )
    assert (
        run(f"create-table --table reviews {columns_arg} --day missing {{warehouse}}")
        == 1
    )
    assert not (tmp_path / "warehouse").exists()
    assert not run(
        f"create-table --table reviews {columns_arg} --day reviewed_at --cluster-by event_id {{warehouse}}"
    )
    assert not run(
        "load --table reviews --source {data}/anomaly_reviews.parquet --quarantine {tmp}/q {warehouse}"
    )
    assert not run(
        "export --table reviews --format csv --target {tmp}/export {warehouse}"
    )
    assert not run("mirror --source {tmp}/export --target {tmp}/mirror")
    labelled_df = spark.read.parquet(f"{awkward_dir}/anomaly_reviews.parquet").dropna(
        subset="is_fault"
    )
    assert (
        spark.read.csv(f"{tmp_path}/mirror", header=True).count() == labelled_df.count()
    )
