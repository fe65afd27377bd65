"""Cluster users by the distribution of their requests across tasks."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.measures import total
from wattledger.plans.aliases.rules import AliasRules
from wattledger.scratch import materialize

# Tasks with a dedicated share column; all others are counted in ``other_share``.
SHARE_TASKS = {
    "text_share": "Text_Generation",
    "reasoning_share": "Reasoning",
    "speech_share": "Automatic_Speech_Recognition",
    "similarity_share": "Sentence_Similarity",
}
SHARES = (*SHARE_TASKS, "other_share")

_GRID_STEPS = 100
_GRID_PARTITIONS = 8


def compute_task_shares(usage: DataFrame, rules: AliasRules) -> DataFrame:
    """Compute the fraction of each user's requests for each main task."""
    task, requests = F.col("task"), F.col("requests")
    valid_usage = usage.where(F.col("user_id").isNotNull() & (requests > 0))
    share_conditions = {share: task == name for share, name in SHARE_TASKS.items()}
    share_conditions["other_share"] = task.isNull() | ~task.isin(*SHARE_TASKS.values())
    shares = (
        (total(F.when(condition, requests)) / F.sum(requests)).alias(share)
        for share, condition in share_conditions.items()
    )
    resolved = rules.resolve(valid_usage.select("user_id", "model", "task", "requests"))
    return resolved.groupBy("user_id").agg(*shares)


def segment_users(shares: DataFrame, n_segments: int = 5, seed: int = 0) -> DataFrame:
    """Add each user's k-means ``segment``.

    Centroids are fitted on the distinct share vectors, rounded to whole percentages and weighted by
    user count. That table's size is bounded regardless of the number of users, and its fixed
    partitioning and sort order make the random initialisation reproducible. Each user is then
    assigned to the centroid nearest to their unrounded shares.
    """
    shares = materialize(shares)
    cell = F.array(*(F.round(F.col(share) * _GRID_STEPS) for share in SHARES))
    grid = materialize(
        shares.groupBy(cell.alias("cell"))
        .agg(F.count("*").alias("n_users"))
        .repartition(_GRID_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
    )
    if grid.isEmpty():
        return shares.withColumn("segment", F.lit(0))
    # The block solver fails when there are fewer distinct share vectors than segments.
    kmeans = KMeans(
        k=n_segments, weightCol="n_users", seed=seed, maxIter=50, tol=0.1, solver="row"
    )
    model = kmeans.fit(grid.withColumn("features", array_to_vector(F.col("cell"))))
    centroids = sorted(
        (centroid / _GRID_STEPS).tolist() for centroid in model.clusterCenters()
    )
    distances = F.array(
        *(
            sum(
                (F.col(share) - value) ** 2
                for share, value in zip(SHARES, centroid, strict=True)
            )
            for centroid in centroids
        )
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return shares.withColumn("segment", nearest_index.cast("int"))
