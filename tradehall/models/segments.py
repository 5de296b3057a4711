"""Segment buyers by recency, frequency and monetary value (RFM) with k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tradehall.functions import money, times
from tradehall.purchases.archive import deduplicate_sales
from tradehall.session import run_concurrently
from tradehall.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "units", "spent")

# K-means converges to a local optimum, so keep the best of several initialisations.
NUM_INITIALISATIONS = 3

# Width, in standard deviations, of the grid cells that customers are binned into before clustering.
CELL_SIZE = 0.05


def customer_measures(purchases: DataFrame) -> DataFrame:
    """Compute each buyer's days since last purchase (as of the archive's last day), units bought and total spend."""
    amount_paid = when(money.is_positive("price"), col("price")).otherwise(0.0)
    last_day = purchases.agg(times.day(F.max("record_time"))).scalar()
    return (
        deduplicate_sales(purchases, "customer_id", "price", "record_time")
        .groupBy("customer_id")
        .agg(
            F.max("record_time").alias("last"),
            count("*").alias("units"),
            F.sum(amount_paid).alias("spent"),
        )
        .select(
            "customer_id",
            datediff(last_day, times.day("last")).alias("recency_days"),
            "units",
            "spent",
        )
    )


def _standardise_features(customers: DataFrame) -> list[Column]:
    """Log-transform each RFM feature and scale it to zero mean and unit variance. Constant features become 0."""
    log_features = [log1p(name) for name in RFM_FEATURES]
    moments = customers.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, moments)
    ]


def _fit_centroids(cells: DataFrame, num_clusters: int) -> list[list[float]]:
    """Fit up to ``num_clusters`` centroids to the weighted grid ``cells``."""
    first_cells = cells.take(num_clusters + 1)
    if len(first_cells) <= num_clusters:
        return [cell.features.toArray().tolist() for cell in first_cells]

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, weightCol="weight", maxIter=50, tol=0.01
        ).fit(cells)

    best_model = min(
        run_concurrently(cells.sparkSession, fit, range(NUM_INITIALISATIONS)),
        key=lambda model: model.summary.trainingCost,
    )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def segment_customers(purchases: DataFrame, segments: int = 5) -> DataFrame:
    """Cluster buyers by their RFM features. Segments are numbered in ascending order of spend.

    K-means runs on weighted grid cells, whose count plateaus as the number of customers grows. Each
    customer is then assigned to the centroid nearest to their own feature vector.
    """
    customers = materialize(customer_measures(purchases))
    features = _standardise_features(customers)
    cells = materialize(
        customers.groupBy(*(F.round(feature / CELL_SIZE) for feature in features))
        .agg(
            array_to_vector(array(*map(avg, features))).alias("features"),
            count("*").alias("weight"),
        )
        .select("features", "weight")
    )
    centroids = sorted(
        _fit_centroids(cells, segments), key=lambda centroid: centroid[::-1]
    )
    if not centroids:
        return customers.withColumn("segment", lit(0))
    distances = array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return customers.withColumn("segment", nearest_index.cast("int"))
