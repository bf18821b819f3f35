"""Imputation of missing barometric altitude from geometric altitude and other readings.

The difference between the two altitudes grows almost linearly with height. Least squares is sensitive
to faulty readings, so outliers are removed with an interquartile range (IQR) filter before fitting.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.errors import MissingData
from flightloom.functions.flight import DEFAULT_LIMITS, is_airborne
from flightloom.operators.dedupe import distinct_events
from flightloom.workspace import materialize

# Differences more than this many IQRs outside the quartiles are treated as faults.
IQR_MULTIPLIER = 3


def train_altitude_model(states: DataFrame, path: str) -> None:
    """Fit a linear regression to the difference between the two altitudes and save the model to `path`."""
    difference = F.col("baro_altitude") - F.col("geo_altitude")
    train_df = materialize(
        _estimable_events(states.filter(F.col("baro_altitude").isNotNull())).select(
            _build_features().alias("features"), difference.alias("label")
        )
    )
    quartiles = train_df.approxQuantile("label", [0.25, 0.75], 0.001)
    if not quartiles:
        raise MissingData("No airborne state in the training period has both altitudes")
    margin = IQR_MULTIPLIER * (quartiles[1] - quartiles[0])
    inliers = train_df.filter(
        F.col("label").between(quartiles[0] - margin, quartiles[1] + margin)
    )
    vectors = inliers.withColumn("features", array_to_vector("features"))
    LinearRegression(solver="normal", regParam=0.01).fit(vectors).write().save(path)


def fill_altitudes(states: DataFrame, path: str) -> DataFrame:
    """Estimate barometric altitude for each airborne event with a geometric altitude, and impute missing values."""
    events = _estimable_events(states).withColumn(
        "features", array_to_vector(_build_features())
    )
    estimate = F.col("geo_altitude") + F.col("prediction")
    return (
        LinearRegressionModel.load(path)
        .transform(events)
        .select(
            "event_id",
            "baro_altitude",
            F.isnull("baro_altitude").alias("imputed"),
            estimate.alias("estimate"),
        )
        .withColumn("filled_altitude", F.coalesce("baro_altitude", "estimate"))
    )


def median_absolute_error(predictions: DataFrame) -> float | None:
    """Return the median absolute error in metres over rows with a known barometric altitude."""
    return predictions.agg(
        F.percentile_approx(F.abs(F.col("estimate") - F.col("baro_altitude")), 0.5)
    ).first()[0]


def _estimable_events(states: DataFrame) -> DataFrame:
    estimable = states.filter(is_airborne() & F.col("geo_altitude").isNotNull())
    return distinct_events(estimable, "baro_altitude", "geo_altitude", "vertical_rate")


def _build_features() -> Column:
    """Build the feature array. A null or out-of-range vertical rate is set to 0 so it cannot distort the estimate."""
    rate = F.col("vertical_rate")
    return F.array(
        "geo_altitude",
        F.when(F.abs(rate) <= DEFAULT_LIMITS.max_vertical_rate, rate).otherwise(0.0),
    )
