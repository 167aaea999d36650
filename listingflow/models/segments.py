"""Cluster laptops into market segments by price, memory, storage and screen size."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.models.training import without_summary
from listingflow.workspace import checkpoint

FEATURE_COLUMNS = ("price", "ram_gb", "storage_gb", "screen_size")
_SCALED_COLUMNS = tuple(f"{feature}_axis" for feature in FEATURE_COLUMNS)

_CELLS_PER_STDDEV = 10
_EQUAL_WEIGHT_SAMPLES = 20_000


def assign_segments(
    features: DataFrame, num_segments: int = 8, num_runs: int = 3
) -> DataFrame:
    """Assign each offer with complete features a k-means ``segment`` and centroid ``distance``.

    Price, memory and storage are log-scaled, and all four features are weighted equally. K-means is
    sensitive to initialisation, so the lowest-cost result of ``num_runs`` runs is kept.
    """
    offers = checkpoint(features.select("row_id", *FEATURE_COLUMNS)).dropna()
    points, has_variance = _standardise_features(offers)
    points = points.withColumn("features", array_to_vector(F.array(*_SCALED_COLUMNS)))
    if has_variance:
        model = _fit_best_kmeans(
            checkpoint(_aggregate_into_cells(points)), num_segments, num_runs
        )
        points = model.transform(points).withColumn("segment", F.col("prediction") + 1)
    else:
        points = points.withColumn("segment", F.lit(1))
    centroids = points.groupBy("segment").agg(
        F.array(*map(F.avg, _SCALED_COLUMNS)).alias("centre")
    )
    squared_diffs = (
        (F.col(name) - F.col("centre")[i]) ** 2
        for i, name in enumerate(_SCALED_COLUMNS)
    )
    assignments = points.join(F.broadcast(centroids), "segment")
    return assignments.select(
        "row_id",
        "segment",
        F.sqrt(sum(squared_diffs)).alias("distance"),
        *FEATURE_COLUMNS,
    )


def _fit_best_kmeans(cells: DataFrame, num_segments: int, num_runs: int) -> KMeansModel:
    """Return the lowest-cost model. Runs are concurrent, as each is a long chain of short jobs."""

    @inheritable_thread_target(cells.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, weightCol="offers", maxIter=100, tol=0.02
        ).fit(cells)

    with ThreadPoolExecutor(num_runs) as pool:
        best_model = min(
            pool.map(fit, range(num_runs)), key=lambda model: model.summary.trainingCost
        )
    return without_summary(best_model, cells.sparkSession)


def _standardise_features(offers: DataFrame) -> tuple[DataFrame, bool]:
    """Add features scaled to zero mean and unit variance, and report whether any feature varies."""
    values = [
        F.col(name) if name == "screen_size" else F.log(name)
        for name in FEATURE_COLUMNS
    ]
    stat_exprs = (
        F.struct(F.avg(v), F.stddev_pop(v), F.min(v) < F.max(v)) for v in values
    )
    stats = offers.agg(*stat_exprs).first()
    scaled_columns = {
        name: (value - mean) / stddev if has_variance else F.lit(0.0)
        for name, value, (mean, stddev, has_variance) in zip(
            _SCALED_COLUMNS, values, stats, strict=True
        )
    }
    return offers.withColumns(scaled_columns), any(
        has_variance for _, _, has_variance in stats
    )


def _aggregate_into_cells(points: DataFrame) -> DataFrame:
    """Pre-aggregate points into fine grid cells so that k-means iterations don't scan every offer.

    Spark ignores weights when choosing initial centroids and would waste them on outlier cells.
    Dense cells are therefore replicated, with their ``offers`` weight split evenly across replicas.
    """
    centroid = array_to_vector(F.array(*map(F.avg, _SCALED_COLUMNS))).alias("features")
    grid = points.groupBy(
        *(F.floor(F.col(name) * _CELLS_PER_STDDEV) for name in _SCALED_COLUMNS)
    )
    cells = grid.agg(centroid, F.count("*").alias("offers"))
    num_replicas = F.ceil(
        F.col("offers") * (_EQUAL_WEIGHT_SAMPLES / points.count())
    ).cast("int")
    return cells.withColumn(
        "offers",
        F.explode(F.array_repeat(F.col("offers") / num_replicas, num_replicas)),
    )


def describe_segments(assignments: DataFrame) -> DataFrame:
    """Return each segment's offer count and median feature values."""
    medians = (
        F.percentile_approx(name, 0.5).alias(f"typical_{name}")
        for name in FEATURE_COLUMNS
    )
    return assignments.groupBy("segment").agg(F.count("*").alias("offers"), *medians)
