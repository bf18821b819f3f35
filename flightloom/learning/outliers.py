"""Multivariate outlier detection on altitude, speed and vertical rate, per flight phase."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flightloom.functions.flight import (
    DEFAULT_LIMITS,
    READING_COLUMNS,
    flight_phase,
    is_airborne,
)
from flightloom.operators.dedupe import distinct_events
from flightloom.schemas import DOUBLE, LONG, STRING, record

OUTLIER_MODEL_SCHEMA = record(
    flight_phase=STRING,
    rows=LONG,
    mean=ArrayType(DOUBLE),
    covariance=ArrayType(ArrayType(DOUBLE)),
)
MIN_HISTORY_ROWS = 10
OUTLIER_DISTANCE_THRESHOLD = 4
# A relative standard deviation or correlation matrix eigenvalue below this is zero up to rounding error.
SINGULARITY_TOLERANCE = 1e-12


def train_outlier_model(states: DataFrame, path: str) -> None:
    """Save the mean and sample covariance of normal flight in each of the three airborne phases."""
    history = distinct_events(
        states.filter(DEFAULT_LIMITS.normal_flight()),
        flight_phase().alias("flight_phase"),
        *READING_COLUMNS
    )
    history.groupBy("flight_phase").agg(
        F.count("*").alias("rows"),
        F.array([F.avg(name) for name in READING_COLUMNS]).alias("mean"),
        F.array(
            [
                F.array([F.covar_samp(a, b) for b in READING_COLUMNS])
                for a in READING_COLUMNS
            ]
        ).alias("covariance"),
    ).write.parquet(path)


def score_outliers(states: DataFrame, path: str) -> DataFrame:
    """Return the airborne states that have all three readings, adding `flight_phase`, `score` and `is_outlier`.

    The score is the Mahalanobis distance from the phase mean, or null given too few rows or a singular
    covariance. The model's three rows are inlined as column expressions, so scoring a stream needs no join.
    """
    score = F.lit(None).cast("double")
    for stats in (
        states.sparkSession.read.schema(OUTLIER_MODEL_SCHEMA).parquet(path).collect()
    ):
        if _has_valid_covariance(stats):
            score = F.when(
                F.col("flight_phase") == stats.flight_phase,
                _mahalanobis_distance(stats),
            ).otherwise(score)
    return (
        states.filter(is_airborne())
        .dropna(subset=READING_COLUMNS)
        .withColumn("flight_phase", flight_phase())
        .withColumn("score", score)
        .withColumn(
            "is_outlier",
            F.coalesce(F.col("score") > OUTLIER_DISTANCE_THRESHOLD, F.lit(False)),
        )
    )


def _has_valid_covariance(stats: Row) -> bool:
    if stats.rows < MIN_HISTORY_ROWS:
        return False
    stddevs = np.sqrt(np.diag(stats.covariance))
    if (stddevs <= SINGULARITY_TOLERANCE * np.abs(stats.mean)).any():
        return False
    return (
        np.linalg.eigvalsh(stats.covariance / np.outer(stddevs, stddevs)).min()
        > SINGULARITY_TOLERANCE
    )


def _mahalanobis_distance(stats: Row) -> Column:
    whitening = np.linalg.inv(np.linalg.cholesky(stats.covariance)).tolist()
    deviations = [
        F.col(name) - mean
        for name, mean in zip(READING_COLUMNS, stats.mean, strict=True)
    ]
    whitened = (
        sum(value * weight for value, weight in zip(deviations, row, strict=True))
        for row in whitening
    )
    return F.sqrt(sum(F.pow(component, 2) for component in whitened))
