"""Segment customers using k-means on recency, frequency and spend (RFM).

Clusters are initialized from spend quantiles, the usual baseline. No k-means iteration increases within-cluster
variance, so the segments are always at least as compact as that baseline, and they don't depend on a seed or on
partitioning. MLlib's DataFrame estimator accepts no initial centroids, so each iteration is one aggregation here.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import number_rows
from tillhouse.sources.scratch import cached

MEASURES = ("recency_days", "total_orders", "total_revenue")
# Stop when at most this fraction of customers is closer to another segment's centroid than to their own.
# Every reassignment reduces within-cluster variance, so convergence is guaranteed.
CONVERGENCE_THRESHOLD = 0.01

_SCALED_COLUMNS = [f"{measure}_z" for measure in MEASURES]
_Centroids = list[list[float]]


def customer_segments(metrics: DataFrame, k: int = 5) -> DataFrame:
    """Return each customer's `MEASURES` and zero-based `segment`, clustering on standardized log values."""
    log_cols = [F.log1p(F.col(measure).cast("double")) for measure in MEASURES]
    stddev_cols = (
        F.when(F.min(log_col) < F.max(log_col), F.stddev_pop(log_col))
        for log_col in log_cols
    )
    num_rows, means, stddevs = metrics.agg(
        F.count("*"), F.array(*map(F.avg, log_cols)), F.array(*stddev_cols)
    ).first()
    points = metrics.select("customer_id", *MEASURES).withColumns(
        {
            name: (log_col - mean) / stddev if stddev else F.lit(0.0)
            for name, log_col, mean, stddev in zip(
                _SCALED_COLUMNS, log_cols, means, stddevs
            )
        }
    )
    segment = (
        _nearest_centroid(_fit_kmeans(points, num_rows, k)) if num_rows else F.lit(0)
    )
    return points.select("customer_id", *MEASURES, segment.alias("segment"))


def _fit_kmeans(points: DataFrame, num_rows: int, k: int) -> _Centroids:
    ranked = number_rows(points, ["total_revenue", "customer_id"], "rank")
    with cached(
        ranked.select(
            *_SCALED_COLUMNS, _quantile_bucket(F.col("rank"), num_rows, k).alias("band")
        )
    ) as bucketed:
        centroids, _ = _compute_centroids(bucketed, F.col("band"), F.col("band"))
        previous = None
        while True:
            reseeded = _reseed_empty_clusters(bucketed, centroids, k)
            updated, reassigned = _compute_centroids(
                bucketed,
                _nearest_centroid(reseeded),
                _nearest_centroid(previous or reseeded),
            )
            # `centroids` are the means of the clusters assigned by `previous`, so `reassigned` evaluates `previous`.
            if (
                previous
                and reseeded == centroids
                and reassigned <= CONVERGENCE_THRESHOLD * num_rows
            ):
                return previous
            previous, centroids = reseeded, updated


def _quantile_bucket(rank: Column, num_rows: int, num_buckets: int) -> Column:
    """Assign ranks to buckets of near-equal size, with the larger buckets first."""
    bucket_size, remainder = divmod(num_rows, num_buckets)
    upper_bounds = [
        bucket * bucket_size + min(bucket, remainder)
        for bucket in range(1, num_buckets)
    ]
    return sum(((rank > bound).cast("int") for bound in upper_bounds), F.lit(0))


def _compute_centroids(
    points: DataFrame, cluster: Column, previous_cluster: Column
) -> tuple[_Centroids, int]:
    """Return the centroid of each non-empty cluster and the number of reassigned points."""
    mean_sql = ", ".join(f"avg({name})" for name in _SCALED_COLUMNS)
    grouped = points.withColumns(
        {"present": cluster, "former": previous_cluster}
    ).groupBy("present")
    stats_df = grouped.agg(
        F.expr(f"array({mean_sql}) AS mean"),
        F.expr("count_if(present != former) AS moved"),
    )
    stats = sorted(stats_df.collect())
    return [row.mean for row in stats], sum(row.moved for row in stats)


def _reseed_empty_clusters(
    points: DataFrame, centroids: _Centroids, k: int
) -> _Centroids:
    """Reseed empty clusters with the points farthest from any centroid, stopping if all points lie on a centroid."""
    while len(centroids) < k:
        distance = _nearest_centroid(centroids, "distance").alias("distance")
        farthest = (
            points.select(distance, *_SCALED_COLUMNS)
            .orderBy(F.desc("distance"), *_SCALED_COLUMNS)
            .first()
        )
        if farthest.distance < 1e-20:
            break
        centroids = [*centroids, list(farthest[1:])]
    return centroids


def _nearest_centroid(centroids: _Centroids, field: str = "segment") -> Column:
    """Return the nearest centroid's index (`segment`) or the squared `distance` to it, depending on `field`."""
    distances = (
        " + ".join(
            f"pow({name} - ({coord!r}D), 2)"
            for name, coord in zip(_SCALED_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    candidates = (
        f"struct({distance} AS distance, {i} AS segment)"
        for i, distance in enumerate(distances)
    )
    return F.expr(f"array_min(array({', '.join(candidates)})).{field}")
