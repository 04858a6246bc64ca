"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from nightmart.session import run_concurrently
from nightmart.sources.scratch import materialize

_MEASURES = ("order_count", "spend", "idle_days")
_SEEDS = range(3)


def compute_rfm_features(orders: DataFrame) -> DataFrame:
    """Compute each customer's ``order_count``, ``spend`` and ``idle_days`` as of the latest order date overall.

    Orders are deduplicated. Those without a positive total, or dated after their load date, are excluded.
    """
    valid_orders = orders.filter(
        (col("o_totalprice") > 0) & (col("o_orderdate") <= col("load_date"))
    )
    deduped = valid_orders.select(
        "o_orderkey", "o_custkey", "o_totalprice", "o_orderdate"
    ).distinct()
    totals = deduped.groupBy("o_custkey").agg(
        count("*").alias("order_count"),
        F.sum("o_totalprice").alias("spend"),
        F.max("o_orderdate").alias("last"),
    )
    customers = materialize(totals, "habits")
    latest_date = customers.agg(F.max("last")).first()[0]
    return customers.withColumn("idle_days", datediff(lit(latest_date), "last")).drop(
        "last"
    )


def assign_clusters(rfm_df: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add a zero-based ``cluster`` column by running k-means on the standardised log RFM features.

    Duplicate points are collapsed and weighted by their count. The result has fewer than ``num_clusters``
    clusters only if there are fewer distinct points.
    """
    points = rfm_df.withColumn("point", _standardised_logs(rfm_df))
    weighted_points = materialize(
        points.groupBy("point").agg(count("*").alias("weight")), "points"
    )
    if (num_clusters := min(num_clusters, weighted_points.count())) < 2:
        return rfm_df.withColumn("cluster", lit(0))
    features = array_to_vector(col("point"))
    model = _fit_best_kmeans(
        weighted_points.withColumn("features", features), num_clusters
    )
    return model.transform(points.withColumn("features", features)).select(
        *rfm_df.columns, "cluster"
    )


def _standardised_logs(rfm_df: DataFrame) -> Column:
    log_features = [log1p(name) for name in _MEASURES]
    stats = rfm_df.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in log_features)
    ).first()
    scaled = [
        (x - mean) / stddev if has_variance and stddev else lit(0.0)
        for x, (mean, stddev, has_variance) in zip(log_features, stats)
    ]
    return array(*scaled)


def _fit_best_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the lowest-cost fit across seeds, since one run may hit a poor local optimum or leave a cluster empty."""

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(k=num_clusters, seed=seed, initSteps=3, maxIter=50, tol=0.01)
        return k_means.setWeightCol("weight").setPredictionCol("cluster").fit(points)

    return min(
        run_concurrently(points.sparkSession, fit, _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
