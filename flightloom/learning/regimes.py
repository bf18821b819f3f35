"""Flight regime clustering with k-means on standardized altitude, speed and vertical rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flightloom.functions.flight import DEFAULT_LIMITS, READING_COLUMNS
from flightloom.operators.dedupe import distinct_events
from flightloom.operators.frames import local_frame
from flightloom.schemas import DOUBLE, INT, record
from flightloom.workspace import materialize

Vector = list[float]

# `centre` holds z-scores: readings minus `mean`, divided by `spread` (the standard deviation).
REGIME_MODEL_SCHEMA = record(
    regime=INT,
    centre=ArrayType(DOUBLE),
    mean=ArrayType(DOUBLE),
    spread=ArrayType(DOUBLE),
)
NUM_REGIMES = 6
CELLS_PER_STDDEV = 16


def normal_flight_events(states: DataFrame) -> DataFrame:
    """Return the three readings of each airborne event within the flight envelope."""
    return distinct_events(
        states.filter(DEFAULT_LIMITS.normal_flight()), *READING_COLUMNS
    )


def train_regimes(events: DataFrame, path: str, num_regimes: int = NUM_REGIMES) -> None:
    """Fit k-means and save the scaling parameters and centroids, numbered by ascending mean event altitude.

    To use every event without rescanning them on each iteration, a single pass pre-aggregates the
    events into a fine grid, and k-means runs on the cell means, weighted by event count.
    """
    means, stddevs = events.agg(
        *(
            F.array([agg_fn(c) for c in READING_COLUMNS])
            for agg_fn in (F.avg, F.stddev_pop)
        )
    ).first()
    model_rows = []
    if None not in means:
        stddevs = [stddev or 1.0 for stddev in stddevs]
        points = events.select(
            *(
                value.alias(c)
                for value, c in zip(
                    _standardize_readings(means, stddevs), READING_COLUMNS
                )
            )
        )
        centroids = _ensure_nonempty_clusters(
            points, _grid_k_means(points, num_regimes), num_regimes
        )
        model_rows = [
            (regime, centroid, means, stddevs)
            for regime, centroid in enumerate(centroids)
        ]
    local_frame(events.sparkSession, model_rows, REGIME_MODEL_SCHEMA).coalesce(
        1
    ).write.parquet(path)


def assign_regimes(events: DataFrame, path: str) -> DataFrame:
    """Add the `regime` of the nearest centroid in the model saved at `path`. Supports batch and streaming."""
    model = sorted(
        events.sparkSession.read.schema(REGIME_MODEL_SCHEMA).parquet(path).collect()
    )
    if not model:
        return events.withColumn("regime", F.lit(None).cast("int"))
    nearest = _nearest_centroid(
        _standardize_readings(model[0].mean, model[0].spread),
        [row.centre for row in model],
    )
    return events.withColumn("regime", nearest["index"])


def _grid_k_means(points: DataFrame, num_regimes: int) -> list[Vector]:
    cells = materialize(
        points.groupBy(
            *(
                F.floor(F.col(c) * CELLS_PER_STDDEV).alias(f"{c}_cell")
                for c in READING_COLUMNS
            )
        )
        .agg(
            F.array([F.avg(c) for c in READING_COLUMNS]).alias("mean"),
            F.count("*").alias("weight"),
        )
        .sortWithinPartitions(*(f"{c}_cell" for c in READING_COLUMNS))
        .select(array_to_vector("mean").alias("features"), "weight")
    )
    if len(first_cells := cells.head(num_regimes + 1)) <= num_regimes:
        return [cell.features.tolist() for cell in first_cells]
    model = KMeans(
        k=num_regimes, weightCol="weight", initSteps=4, maxIter=40, tol=0.01, seed=1
    ).fit(cells)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _ensure_nonempty_clusters(
    points: DataFrame, centroids: list[Vector], num_regimes: int
) -> list[Vector]:
    """Return non-empty cluster centroids sorted by mean altitude, adding the farthest point while there are too few."""
    values = [F.col(c) for c in READING_COLUMNS]
    while True:
        clusters = (
            points.withColumn("nearest", _nearest_centroid(values, centroids))
            .groupBy(F.col("nearest.index").alias("cluster"))
            .agg(
                F.avg("baro_altitude").alias("altitude"),
                F.max("nearest.distance").alias("reach"),
            )
            .collect()
        )
        centroids = [
            centroids[row.cluster]
            for row in sorted(clusters, key=lambda row: (row.altitude, row.cluster))
        ]
        if len(centroids) == num_regimes or max(row.reach for row in clusters) == 0:
            return centroids
        centroids.append(
            list(
                points.orderBy(
                    _nearest_centroid(values, centroids)["distance"].desc(), *values
                ).first()
            )
        )


def _standardize_readings(means: Vector, stddevs: Vector) -> list[Column]:
    return [
        (F.col(c) - mean) / stddev
        for c, mean, stddev in zip(READING_COLUMNS, means, stddevs, strict=True)
    ]


def _nearest_centroid(values: list[Column], centroids: list[Vector]) -> Column:
    """Return a struct with the squared `distance` to the nearest centroid and its `index`."""
    candidates = [
        F.struct(
            sum(
                F.pow(value - coord, 2)
                for value, coord in zip(values, centroid, strict=True)
            ).alias("distance"),
            F.lit(index).alias("index"),
        )
        for index, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(candidates))
