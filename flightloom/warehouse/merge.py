"""Reconcile late deliveries with landed data, upsert them, and refresh the affected summaries."""

import json
import logging
import uuid
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.analytics.traffic import flight_metrics, summarize_countries
from flightloom.errors import LoadRejectedError
from flightloom.functions.clock import ingestion_day
from flightloom.operators.dedupe import (
    filter_events_by_id,
    last_per_key,
    bloom_filter_by_key,
)
from flightloom.operators.frames import (
    conform_to_schema,
    content_checksum,
    filter_by_days,
)
from flightloom.schemas import RAW_FLIGHTS
from flightloom.sources.files import Location
from flightloom.warehouse.catalog import RAW_FLIGHTS_TABLE, Table
from flightloom.warehouse.folders import DayPartitionedDataset
from flightloom.warehouse.loads import split_incomplete
from flightloom.warehouse.versions import VersionedFolder
from flightloom.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Counts of inserted and replaced events, and the day partitions that were rewritten."""

    inserted: int
    replaced: int
    days: list[date]


def reconcile(states: DataFrame, delivery: DataFrame) -> DataFrame:
    """Classify the latest line of each delivered event as `new`, `same` or `changed` against the landed states."""
    keyed_df = delivery.filter(F.col("event_id").isNotNull())
    latest_df = last_per_key(
        keyed_df, ["event_id"], ["line_id"], count_as="version_count"
    ).alias("sent")
    landed_df = filter_events_by_id(
        conform_to_schema(states, RAW_FLIGHTS), keyed_df
    ).alias("landed")
    is_new = F.col("landed.event_id").isNull()
    column_diffs = (
        F.when(
            ~is_new & ~F.col(f"sent.{name}").eqNullSafe(F.col(f"landed.{name}")), name
        )
        for name in sorted(RAW_FLIGHTS.names)
    )
    changed_columns = F.concat_ws(",", *column_diffs)
    return latest_df.join(
        landed_df, F.col("sent.event_id") == F.col("landed.event_id"), "left"
    ).select(
        "sent.event_id",
        "line_id",
        "version_count",
        F.when(is_new, "new")
        .when(changed_columns == "", "same")
        .otherwise("changed")
        .alias("status"),
        changed_columns.alias("changed_columns"),
    )


def merge_delivery(table: Table, delivery: DataFrame, work_folder: str) -> MergeReport:
    """Upsert the latest complete line of each delivered event, rewriting only the affected day partitions.

    The partitions are staged in full in `work_folder` before the table is modified, and incomplete lines
    go to its `rejected` subfolder. Rerunning an interrupted merge with the same folder reuses the staged
    data, which also recovers a partition whose old files were deleted before the new ones were in place.
    Reusing the folder for a different delivery or table raises `LoadRejectedError`.
    """
    work_dir = Location(table.spark, work_folder)
    target_df = table.read()
    _claim_work_folder(
        work_dir,
        f"{table.name} {tuple(delivery.agg(F.count('*'), content_checksum(delivery)).first())}",
    )
    plan_file = work_dir / "_PREPARED"
    applied_marker = work_dir / "_APPLIED"
    if not plan_file.exists():
        valid_df, rejected_df = split_incomplete(delivery, table.required)
        DayPartitionedDataset(
            table.spark, (work_dir / "rejected").path, rejected_df.schema
        ).replace_days(rejected_df)
        updates_df = _get_latest_lines(valid_df)
        staging_folder = f"days-{uuid.uuid4().hex}"
        planned = _plan_merge(target_df, updates_df)
        _apply_upserts(target_df, updates_df, planned.days).write.parquet(
            (work_dir / staging_folder).path
        )
        plan_file.write_text(
            json.dumps(
                {"folder": staging_folder, **asdict(planned)}, default=date.isoformat
            )
        )

    plan = json.loads(plan_file.read_text())
    report = MergeReport(
        plan["inserted"],
        plan["replaced"],
        [date.fromisoformat(day) for day in plan["days"]],
    )
    if not applied_marker.exists():
        table.replace_days(
            table.spark.read.schema(target_df.schema).parquet(
                (work_dir / plan["folder"]).path
            ),
            report.days,
        )
        applied_marker.write_text()
    log.info(
        "Merged into %s: %d rows inserted, %d replaced",
        table.name,
        report.inserted,
        report.replaced,
    )
    return report


def refresh_summary(
    summary: DayPartitionedDataset, states: DataFrame, delivery: DataFrame
) -> list[date]:
    """Recompute the country summary partitions affected by a delivery and return their dates.

    The landed states are never modified, so corrections accumulate across deliveries and are stored with the
    summary. They are committed last, which makes an interrupted refresh safe to retry.
    """
    columns = [
        "event_id",
        "icao24",
        "origin_country",
        "baro_altitude",
        "velocity",
        "ingestion_date",
    ]
    states = states.select(columns)
    valid_df = delivery.select("line_id", *columns).dropna(
        subset=RAW_FLIGHTS_TABLE.required
    )
    updates_df = conform_to_schema(_get_latest_lines(valid_df), states.schema)
    history = VersionedFolder(summary.spark, f"{summary.root}/_corrections")
    prior_corrections_df = history.read(states.schema)
    corrections_df = prior_corrections_df.join(
        updates_df, "event_id", "left_anti"
    ).unionByName(updates_df)

    days = _plan_merge(states.unionByName(prior_corrections_df), updates_df).days
    corrected_df = conform_to_schema(
        filter_by_days(_apply_upserts(states, corrections_df, days), days), RAW_FLIGHTS
    )
    summary.replace_days(summarize_countries(flight_metrics(corrected_df)), days)
    history.write(corrections_df, history.next_version())
    return days


def _claim_work_folder(work_dir: Location, fingerprint: str) -> None:
    marker = work_dir / "_DELIVERY"
    if not marker.exists():
        marker.write_text(fingerprint)
    elif marker.read_text() != fingerprint:
        raise LoadRejectedError(
            f"{work_dir.path} belongs to another delivery; each needs a work folder of its own"
        )


def _get_latest_lines(lines: DataFrame) -> DataFrame:
    return materialize(last_per_key(lines, ["event_id"], ["line_id"]))


def _plan_merge(target_df: DataFrame, updates_df: DataFrame) -> MergeReport:
    """Count inserts and replacements, and find the day partitions that gain or lose rows.

    A Bloom filter keeps most unmatched target rows out of the shuffle.
    """
    matched_df = (
        bloom_filter_by_key(
            target_df.select("event_id", ingestion_day().alias("day")),
            updates_df,
            "event_id",
        )
        .distinct()
        .join(updates_df.select("event_id"), "event_id", "left_semi")
        .select("day", F.lit(False).alias("arrives"))
    )
    upsert_count, replaced_count, days = (
        matched_df.union(updates_df.select(ingestion_day(), F.lit(True)))
        .agg(F.count_if("arrives"), F.count_if(~F.col("arrives")), F.collect_set("day"))
        .first()
    )
    return MergeReport(upsert_count - replaced_count, replaced_count, sorted(days))


def _apply_upserts(
    target_df: DataFrame, updates_df: DataFrame, days: list[date]
) -> DataFrame:
    unchanged_df = filter_by_days(target_df, days).join(
        updates_df, "event_id", "left_anti"
    )
    return unchanged_df.unionByName(conform_to_schema(updates_df, target_df.schema))
