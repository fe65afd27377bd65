"""Connected components of an undirected graph, using randomised contraction.

Each iteration labels every node with the lowest-hash node among itself and its neighbours, then
contracts nodes with the same label into one node of the next graph. On average an iteration removes
a constant fraction of the nodes regardless of topology, so the number of iterations is logarithmic
and their cost falls geometrically.
See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wattledger.llm.joins import prepare_join_side
from wattledger.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component ``label`` for each ``node`` in the edge list (``a``, ``b``: bigint).

    Every iteration is checkpointed. Neighbours are aggregated map-side, and joins too large to
    broadcast use a plain shuffle on both sides, so adaptive query execution can split partitions
    skewed by high-degree nodes.
    """
    label_mappings = []
    edges, n_edges = _checkpoint_distinct_edges(edges)
    while n_edges:
        labels = prepare_join_side(
            _min_rank_neighbours(edges, seed=len(label_mappings))
        )
        label_mappings.append(labels)
        edges, n_edges = _checkpoint_distinct_edges(
            edges.join(labels.toDF("a", "label_a"), "a")
            .join(labels.toDF("b", "label_b"), "b")
            .select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
        )

    result = label_mappings.pop() if label_mappings else edges.toDF("node", "label")
    for labels in reversed(label_mappings):
        relabelled = labels.join(result.toDF("label", "later"), "label", "left")
        result = prepare_join_side(
            relabelled.select("node", F.coalesce("later", "label").alias("label"))
        )
    return result


def _checkpoint_distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint and count the distinct undirected edges, excluding self-loops."""
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    canonical_edges = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    observation = Observation()
    result = materialize(
        canonical_edges.distinct().observe(observation, F.count("*").alias("n"))
    )
    return result, observation.get["n"]


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    rank_a = F.xxhash64(F.lit(seed), "a")
    rank_b = F.xxhash64(F.lit(seed), "b")
    candidate_labels = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("label"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return candidate_labels.groupBy("node").agg(
        F.min_by("label", "rank").alias("label")
    )
