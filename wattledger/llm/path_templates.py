"""Build a tree of URL path templates per host and estimate each template's bad-label rate.

1. Variable segments become wildcards: ``/en/2024/my-post`` gives ``/en/<n>/*``.
2. The templates form a prefix tree. Siblings with similar bad-label rates are merged and named
   ``~1``, ``~2`` and so on, so that sparsely labelled branches pool their label counts.
3. A template's purity is its bad-label rate, smoothed towards that of its host.

All levels of all trees are processed together as rows, so this scales to deep paths and huge hosts.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.joins import left_join_skewed
from wattledger.scratch import materialize

_IDENTIFIER_PATTERN = (
    r"(?i)(?<![0-9a-z])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,})"
)
_COUNT_COLUMNS = ("n_labelled", "n_bad")


@dataclass(frozen=True)
class TreeSettings:
    """Settings for generalising paths and scoring templates.

    A segment is variable if fewer than ``min_segment_urls`` of its host's URLs have it at that
    depth. Two bad-label rates are similar if they differ by at most ``tolerance``, or by at most
    ``max_z`` standard errors. ``smoothing`` is the pseudocount given to the prior, which is the
    host's bad-label rate for a template and ``prior_bad_share`` for a host.
    """

    min_segment_urls: int = 3
    tolerance: float = 0.1
    max_z: float = 1.96
    smoothing: float = 4.0
    prior_bad_share: float = 0.1


def mask_path_ids(path: Column) -> Column:
    """Replace UUIDs and long hexadecimal tokens with ``<id>``, and other numbers with ``<n>``."""
    return F.regexp_replace(
        F.regexp_replace(path, _IDENTIFIER_PATTERN, "<id>"), "[0-9]+", "<n>"
    )


def compute_template_purity(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Compute the ``template`` and ``purity`` for each distinct ``host`` and ``shape``.

    ``is_bad`` is a URL's label, or null if unlabelled. Hosts and shapes must not be null.
    """
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("n_urls"),
        F.count("is_bad").alias("n_labelled"),
        F.count_if("is_bad").alias("n_bad"),
    )
    keys = {"leaf": F.xxhash64("host", "shape"), "root": F.xxhash64("host")}
    shapes = materialize(shapes.withColumns(keys))
    segments = materialize(_explode_segments(shapes, settings))

    with_branch = left_join_skewed(
        segments, _merge_similar_branches(segments, settings), ["node"], F.col("leaf")
    )
    merged_name = F.coalesce("branch", "segment").alias("name")
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("depth", "segment", merged_name))
    )
    templates = with_branch.groupBy("leaf").agg(
        F.array_join(sorted_segments["segment"], "/").alias("own_template"),
        F.array_join(sorted_segments["name"], "/").alias("merged_template"),
    )
    return _compute_smoothed_purity(
        materialize(shapes.join(templates, "leaf")), settings
    )


def _explode_segments(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the generalised ``segment``, ``node`` and ``parent`` for each shape and ``depth``."""
    exploded = F.posexplode(F.split("shape", "/")).alias("depth", "segment")
    segments = shapes.select("root", "leaf", "n_urls", *_COUNT_COLUMNS, exploded)
    segment_keys = ["root", "depth", "segment"]
    support = segments.groupBy(*segment_keys).agg(F.sum("n_urls").alias("support"))
    frequent_segments = support.where(F.col("support") >= settings.min_segment_urls)
    is_literal = F.isnotnull("support") | (F.col("segment") == "")

    # Identify each prefix by the running XOR of its segment hashes, computed over a window.
    segment_hash = F.xxhash64("root", "depth", "segment")
    prefix_hash = F.bit_xor(segment_hash).over(
        Window.partitionBy("leaf").orderBy("depth")
    )
    return (
        left_join_skewed(segments, frequent_segments, segment_keys, F.col("leaf"))
        .withColumn("segment", F.when(is_literal, F.col("segment")).otherwise("*"))
        .withColumn("node", prefix_hash.bitwiseXOR(F.col("root")))
        .withColumn("parent", F.col("node").bitwiseXOR(segment_hash))
        .select("leaf", "depth", "segment", "node", "parent", *_COUNT_COLUMNS)
    )


def _merge_similar_branches(segments: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the merged ``branch`` name for each ``node`` that has a similar sibling.

    Uses leader clustering: each parent's child with the most labels is grouped with its similar
    siblings, and the rest go to the next iteration. Leaders differ by more than the tolerance, so
    there are at most 1 / tolerance iterations.
    """
    nodes = segments.groupBy("parent", "node").agg(_sum_label_counts().alias("labels"))
    unassigned = materialize(nodes.where(F.col("labels.n_labelled") > 0))
    merged = [unassigned.select("node", F.lit("").alias("branch")).where(F.lit(False))]
    while not unassigned.isEmpty():
        leaders = unassigned.groupBy("parent").agg(
            F.max("labels").alias("leader"), F.count("*").alias("n_siblings")
        )
        compared = materialize(
            left_join_skewed(
                unassigned, leaders.where("n_siblings > 1"), ["parent"], F.col("node")
            )
            .where(F.isnotnull("leader"))
            .withColumn(
                "joins",
                _has_similar_label_rate(F.col("labels"), F.col("leader"), settings),
            )
        )
        members = compared.where("joins")
        clusters = members.groupBy("parent").count().where("count > 1")
        branch_names = clusters.select(
            "parent", F.lit(f"~{len(merged)}").alias("branch")
        )
        assigned = left_join_skewed(members, branch_names, ["parent"], F.col("node"))
        merged.append(assigned.select("node", "branch").dropna())
        unassigned = compared.where(~F.col("joins")).select("parent", "node", "labels")
    return reduce(DataFrame.unionByName, merged)


def _compute_smoothed_purity(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    scope_keys = {
        "in_own": F.xxhash64("root", F.lit("own"), "own_template"),
        "in_merged": F.xxhash64("root", F.lit("merged"), "merged_template"),
        "in_host": F.col("root"),
    }
    totals = materialize(
        leaves.where("n_labelled > 0")
        .select(
            F.explode(F.array(*scope_keys.values())).alias("scope"), *_COUNT_COLUMNS
        )
        .groupBy("scope")
        .agg(_sum_label_counts())
    )
    for name, scope_key in scope_keys.items():
        scoped = leaves.withColumn("scope", scope_key)
        leaves = left_join_skewed(
            scoped, totals.toDF("scope", name), ["scope"], F.col("leaf")
        )

    def smooth_rate(counts: Column, prior: Column | float) -> Column:
        weight = settings.smoothing
        rate = (counts["n_bad"] + weight * prior) / (counts["n_labelled"] + weight)
        return F.coalesce(rate, F.lit(prior))

    # Branches that are similar overall may diverge at deeper levels. Keep such templates unmerged.
    own_counts = F.col("in_own")
    merged_counts = F.col("in_merged")
    keep_unmerged = ~_has_similar_label_rate(own_counts, merged_counts, settings)
    host_rate = smooth_rate(F.col("in_host"), settings.prior_bad_share)
    template = F.when(keep_unmerged, F.col("own_template")).otherwise(
        F.col("merged_template")
    )
    purity = smooth_rate(
        F.when(keep_unmerged, own_counts).otherwise(merged_counts), host_rate
    )
    return leaves.select(
        "host", "shape", template.alias("template"), purity.alias("purity")
    )


def _sum_label_counts() -> Column:
    return F.struct(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _has_similar_label_rate(a: Column, b: Column, settings: TreeSettings) -> Column:
    """Check whether two bad-label rates are within tolerance or pass a two-proportion z-test."""
    n_a, n_b = a["n_labelled"], b["n_labelled"]
    difference = F.abs(a["n_bad"] / n_a - b["n_bad"] / n_b)
    pooled_rate = (a["n_bad"] + b["n_bad"]) / (n_a + n_b)
    std_error = F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / n_a + 1 / n_b))
    return difference <= F.greatest(
        settings.max_z * std_error, F.lit(settings.tolerance)
    )
