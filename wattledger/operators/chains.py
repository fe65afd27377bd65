"""Traversal of parent links to any depth using pointer jumping.

Each node has at most one parent. Each iteration is a self-join that doubles the jump distance, so
a chain of *n* links takes about log2(*n*) iterations. Every iteration is checkpointed. Both sides
of the join are plain shuffles, so adaptive execution can split partitions skewed by a hot parent.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wattledger.functions.measures import zero_if_null
from wattledger.scratch import materialize


def find_roots(links: DataFrame) -> DataFrame:
    """Follow ``parent`` links to find the root (``end``) and depth (``n_links``) of each ``node``.

    A root is a node with no parent or no row. Nodes that lead into a cycle are excluded.
    """
    return _traverse_links(links).where("at_end").select("node", "end", "n_links")


def find_connected_components(links: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node``, including parents with no row of their own.

    Two nodes share a label if and only if they are connected, ignoring link direction.
    """
    state = _traverse_links(links)
    trees = state.where("at_end").select("node", F.col("end").alias("component"))
    implicit_roots = (
        trees.select(F.col("component").alias("node"), "component")
        .distinct()
        .join(state, "node", "left_anti")
    )
    # The rest lead into cycles. Once a jump spans a whole cycle, its minimum node is their label.
    cyclic_state = state.where(~F.col("at_end"))
    while not _labels_converged(cyclic_state):
        cyclic_state, _ = _jump_pointers(cyclic_state)
    cycles = cyclic_state.select("node", F.col("least_leapt").alias("component"))
    return trees.unionByName(implicit_roots).unionByName(cycles)


def _traverse_links(links: DataFrame) -> DataFrame:
    parent = F.nullif(F.col("parent"), F.col("node"))
    state = links.select(
        "node",
        "parent",
        F.coalesce(parent, "node").alias("end"),
        parent.isNotNull().cast("long").alias("n_links"),
        parent.isNull().alias("at_end"),
        F.col("node").alias("least"),
        F.col("node").alias("least_leapt"),
    )
    prev_n_unresolved = None
    while True:
        state, n_unresolved = _jump_pointers(state)
        # If an iteration resolves no nodes, all remaining nodes lead into cycles.
        if n_unresolved in (0, prev_n_unresolved):
            return state
        prev_n_unresolved = n_unresolved


def _jump_pointers(state: DataFrame) -> tuple[DataFrame, int]:
    """Extend each unresolved path by its end node's path, and count those still unresolved."""
    next_hops = state.select(
        F.col("node").alias("end"),
        F.struct("end", "n_links", "at_end", "least").alias("next"),
    )
    extended = (
        state.where(~F.col("at_end"))
        .join(next_hops, "end", "left")
        .select(
            "node",
            "parent",
            F.coalesce("next.end", "end").alias("end"),
            (F.col("n_links") + zero_if_null(F.col("next.n_links"))).alias("n_links"),
            F.coalesce("next.at_end", F.lit(True)).alias("at_end"),
            F.least("least", "next.least").alias("least"),
            F.col("next.least").alias("least_leapt"),
        )
    )
    observation = Observation()
    result = state.where("at_end").unionByName(extended)
    result = materialize(
        result.observe(observation, F.count_if(~F.col("at_end")).alias("n_moving"))
    )
    return result, observation.get["n_moving"]


def _labels_converged(cyclic_state: DataFrame) -> bool:
    parent_labels = cyclic_state.select(
        F.col("node").alias("parent"), F.col("least_leapt").alias("theirs")
    )
    return (
        cyclic_state.join(parent_labels, "parent")
        .where("least_leapt <> theirs")
        .isEmpty()
    )
