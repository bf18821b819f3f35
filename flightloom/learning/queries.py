"""Jobs that train and apply the models on the tables in a data directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.learning.altitude import (
    fill_altitudes,
    median_absolute_error,
    train_altitude_model,
)
from flightloom.learning.calibration import calibrate_limits
from flightloom.learning.faults import (
    area_under_roc,
    latest_labels,
    score_faults,
    train_fault_model,
)
from flightloom.learning.forecast import forecast_day
from flightloom.learning.regimes import (
    assign_regimes,
    normal_flight_events,
    train_regimes,
)
from flightloom.sources.inputs import read_states, read_verdicts
from flightloom.workspace import materialize, create_scratch_folder

log = logging.getLogger(__name__)

HOLDOUT_START_DATE = date(2024, 3, 7)
FORECAST_DAY = date(2024, 3, 9)


def anomaly_classifier(
    spark: SparkSession, data_dir: str, score_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train the fault model on labelled events before `score_from`, and score every event from that date on."""
    train_df, test_df = _train_test_split(read_states(spark, data_dir), score_from)
    labels = latest_labels(read_verdicts(spark, data_dir))
    model_path = _model_path(spark)
    train_fault_model(train_df, labels, model_path)
    scored = materialize(
        score_faults(test_df, model_path).join(labels, "event_id", "left")
    )
    log.info(
        "Area under the ROC curve on the held-out verdicts: %.3f",
        area_under_roc(scored),
    )
    return scored.select("event_id", "label", "confidence", "is_anomaly")


def limit_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against analyst labels for each anomaly limit at several settings."""
    return calibrate_limits(
        read_states(spark, data_dir), latest_labels(read_verdicts(spark, data_dir))
    )


def impute_altitude(
    spark: SparkSession, data_dir: str, fill_from: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train the altitude model on data before `fill_from`, and apply it to airborne events from that date on."""
    train_df, test_df = _train_test_split(read_states(spark, data_dir), fill_from)
    model_path = _model_path(spark)
    train_altitude_model(train_df, model_path)
    imputed = materialize(fill_altitudes(test_df, model_path))
    log.info(
        "Median error on the held-out days, in metres: %s",
        median_absolute_error(imputed),
    )
    return imputed


def flight_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster normal airborne events into flight regimes, as a cross-check on the fixed flight phases."""
    events = materialize(normal_flight_events(read_states(spark, data_dir)))
    model_path = _model_path(spark)
    train_regimes(events, model_path)
    return assign_regimes(events, model_path)


def forecast_hourly_traffic(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Return the forecast and actual state counts per country and hour for `day`."""
    return forecast_day(read_states(spark, data_dir), day)


def _train_test_split(states: DataFrame, day: date) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("ingestion_date") < day.isoformat()
    return states.filter(is_train), states.filter(~is_train)


def _model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'learning')}/model"
