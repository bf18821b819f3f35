"""Supervised detection of faulty readings, using analyst verdicts as labels.

Faults often appear as inconsistent readings, such as mismatched altitudes or a very low speed at cruising
altitude, while a real but unusual aircraft may exceed a limit. A random forest trained on the readings
and derived features can distinguish these cases; fixed limits cannot.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.errors import MissingData
from flightloom.functions.flight import DEFAULT_LIMITS, READING_COLUMNS
from flightloom.operators.dedupe import distinct_events, filter_events_by_id
from flightloom.workspace import materialize

FEATURE_FIELDS = (*READING_COLUMNS, "geo_altitude", "on_ground")


def latest_labels(verdicts: DataFrame) -> DataFrame:
    """Return the latest non-null verdict for each `event_id` as `label`."""
    return (
        verdicts.filter(F.col("is_fault").isNotNull())
        .groupBy("event_id")
        .agg(F.max_by("is_fault", F.struct("reviewed_at", "review_id")).alias("label"))
    )


def labelled_events(states: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Return one row per labelled event with `event_id`, the given columns and `label`."""
    return filter_events_by_id(states.select("event_id", *columns), labels).join(
        labels, "event_id"
    )


def train_fault_model(states: DataFrame, labels: DataFrame, path: str) -> None:
    """Fit the model to the labelled events in `states` and save it to `path`."""
    labelled = labelled_events(states, labels, *FEATURE_FIELDS)
    # Bootstrap sampling depends on row order, so sort to make training reproducible.
    sorted_df = labelled.sortWithinPartitions(*FEATURE_FIELDS, "label")
    train_df = materialize(
        sorted_df.select(
            _build_features().alias("features"), F.col("label").cast("double")
        )
    )
    if train_df.isEmpty():
        raise MissingData("No state in the training period has a verdict")
    # A regressor's leaf mean of 0/1 labels is a probability, even when only one class is present.
    forest = RandomForestRegressor(
        numTrees=40,
        maxDepth=6,
        maxBins=64,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.5",
        seed=1,
    )
    forest.fit(train_df).write().save(path)


def score_faults(states: DataFrame, path: str) -> DataFrame:
    """Score every event with the model saved at `path`, returning `event_id`, `confidence` and `is_anomaly`."""
    events = distinct_events(states, *FEATURE_FIELDS).select(
        "event_id", _build_features().alias("features")
    )
    scored = RandomForestRegressionModel.load(path).transform(events)
    return scored.select(
        "event_id", F.col("prediction").alias("confidence")
    ).withColumn("is_anomaly", F.col("confidence") >= 0.5)


def area_under_roc(scored: DataFrame) -> float:
    """Return the ROC AUC of `confidence` over labelled rows: 0.5 is chance and 1 is perfect."""
    labelled = scored.filter(F.col("label").isNotNull()).select(
        "confidence", F.col("label").cast("double")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="confidence").evaluate(
        labelled
    )


def _build_features() -> Column:
    """Build the feature vector, replacing nulls with an out-of-range sentinel that the trees can split on."""
    altitude, speed, rate = (F.col(name) for name in READING_COLUMNS)
    height = F.coalesce("geo_altitude", altitude)
    altitude_diff = F.abs(altitude - F.col("geo_altitude"))
    features = [
        altitude,
        height,
        speed,
        F.abs(rate),
        F.col("on_ground"),
        altitude_diff,
        altitude_diff / (F.abs(height) + 1000),
        height / (F.abs(speed) + 10),
        speed / (F.abs(height) + 5000),
        F.abs(rate) / (F.abs(speed) + 10),
        DEFAULT_LIMITS.any_broken(),
    ]
    return array_to_vector(
        F.array([F.coalesce(value.cast("double"), F.lit(-1e6)) for value in features])
    )
