"""K-means clustering of sites by bot share and change type distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editpulse.functions.measures import build_aggregates
from editpulse.sources.scratch import materialize

PROFILE_FEATURES = {
    "bot_share": "count_if(is_bot) / count(*)",
    "new_share": "count_if(change_type = 'new') / count(*)",
    "log_share": "count_if(change_type = 'log') / count(*)",
    "categorize_share": "count_if(change_type = 'categorize') / count(*)",
}

_MAX_INITIALIZATIONS = 10
_RESIDUAL_THRESHOLD = 0.5


def build_site_profiles(events: DataFrame, min_events: int = 20) -> DataFrame:
    """Compute the profile features of each site with at least ``min_events`` events."""
    return (
        events.groupBy("site")
        .agg(*build_aggregates(events="count(*)", **PROFILE_FEATURES))
        .filter(F.col("events") >= min_events)
        .drop("events")
    )


def train(profiles: DataFrame, model_dir: str, num_clusters: int = 5) -> None:
    """Fit ``num_clusters`` non-empty clusters and save their centroids under ``model_dir``.

    If there are at most ``num_clusters`` distinct profiles, each becomes a centroid.
    """
    points = profiles.select(F.array(*PROFILE_FEATURES).alias("point"))
    centroids = [
        row.point for row in points.distinct().limit(num_clusters + 1).collect()
    ]
    if len(centroids) > num_clusters:
        centroids = [
            centroid.tolist()
            for centroid in _fit_best_kmeans(profiles, num_clusters).clusterCenters()
        ]
    centroids_df = profiles.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(sorted(centroids)).cast("array<array<double>>"))
    )
    feature_exprs = [
        f"col[{index}] AS {name}" for index, name in enumerate(PROFILE_FEATURES)
    ]
    centroids_df.selectExpr("pos AS cluster_no", *feature_exprs).write.parquet(
        f"{model_dir}/centres"
    )


def assign(profiles: DataFrame, model_dir: str) -> DataFrame:
    """Add ``cluster_no``, the index of the nearest saved centroid."""
    candidates = []
    for centroid in profiles.sparkSession.read.parquet(
        f"{model_dir}/centres"
    ).collect():
        squared_distance = " + ".join(
            f"pow({name} - {centroid[name]!r}D, 2)" for name in PROFILE_FEATURES
        )
        candidates.append(
            f"named_struct('distance', {squared_distance}, 'number', {centroid.cluster_no})"
        )
    nearest_cluster = (
        f"array_min(array({', '.join(candidates)})).number"
        if candidates
        else "int(NULL)"
    )
    return profiles.selectExpr("*", f"{nearest_cluster} AS cluster_no")


def cluster_sites(
    events: DataFrame, model_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster the sites, save the centroids, and return each site's profile and cluster."""
    profiles = materialize(build_site_profiles(events).sortWithinPartitions("site"))
    train(profiles, model_dir, num_clusters)
    return assign(profiles, model_dir)


def _fit_best_kmeans(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds and return the best model by empty clusters, then cost.

    Stops early once no cluster is empty and the model explains enough of the variance.
    """
    variance_sql = " + ".join(f"var_pop({name})" for name in PROFILE_FEATURES)
    total_sum_of_squares = profiles.selectExpr(f"count(*) * ({variance_sql})").first()[
        0
    ]
    points = profiles.select(
        array_to_vector(F.array(*PROFILE_FEATURES)).alias("features")
    )
    candidates = []
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-9).fit(points)
        empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        cost = model.summary.trainingCost
        candidates.append((empty_clusters, cost, seed, model))
        if not empty_clusters and cost <= _RESIDUAL_THRESHOLD * total_sum_of_squares:
            break
    return min(candidates)[-1]
