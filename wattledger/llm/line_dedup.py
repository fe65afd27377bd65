"""Remove lines duplicated across many sites, such as licences, share buttons and boilerplate.

An exact distinct count of sites per line would shuffle one row per (line, site) pair twice.
Instead, each task aggregates its lines into bounded-size HyperLogLog sketches, which are then
merged. Only lines whose estimate is within the error margin of the threshold are recounted exactly.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.documents import restore_columns
from wattledger.llm.lines import hash_lines, remove_lines, prepare_site_documents
from wattledger.operators.joins import lookup_join, checkpoint_and_check_broadcast

MIN_SITES = 10
SKETCH_BITS = 10
# Estimates within this many standard errors of the threshold are verified with an exact count.
ERROR_MARGIN_SIGMAS = 6


def remove_cross_site_lines(
    docs: DataFrame,
    site_column: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
) -> DataFrame:
    """Add a ``clean_text`` column to ``docs`` that omits lines found on ``min_sites`` or more sites.

    Also adds the counts ``n_removed_lines`` and ``n_removed_words``. Lines are compared after
    normalising case and whitespace, and blank lines are preserved. With ``keep_first``, a line is
    retained in the document with the lowest ``doc_id`` that contains it, which preserves one copy
    of a widely syndicated article.

    No rows are dropped: a text with all lines removed becomes empty, and a null text stays null.
    Null and empty sites count as one site. Duplicate rows do not increase site counts and each
    produces a result; a null id is never treated as first. Long texts are not truncated, and empty
    input returns no rows. Other columns pass through unless they share a name with an output column.
    """
    documents = prepare_site_documents(docs, site_column)
    lines = hash_lines(documents)
    duplicates, can_broadcast = checkpoint_and_check_broadcast(
        find_cross_site_duplicates(lines, min_sites)
    )
    lines_to_remove = lookup_join(
        lines, duplicates, "line_hash", "inner", can_broadcast, salt="id_hash"
    )
    if keep_first:
        lines_to_remove = lines_to_remove.where(
            F.isnull("doc_id") | (F.col("doc_id") != F.col("first_doc_id"))
        )
    output_columns = ("clean_text", "n_removed_lines", "n_removed_words")
    return restore_columns(
        remove_lines(documents, lines_to_remove),
        docs,
        **{name: name for name in output_columns}
    )


def build_site_sketches(lines: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Return a HyperLogLog ``sketch`` of sites and the ``first_doc_id`` for each ``line_hash``."""
    return lines.groupBy("line_hash").agg(
        # Hash the site because sketches ignore the empty string, which represents an unknown site.
        F.hll_sketch_agg(F.xxhash64("site"), sketch_bits).alias("sketch"),
        F.min("doc_id").alias("first_doc_id"),
    )


def find_cross_site_duplicates(
    lines: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return lines on at least ``min_sites`` sites, with ``n_sites`` and its ``is_exact`` flag."""
    margin = max(
        1.0, ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    )
    n_sites = F.col("n_sites")
    estimates = build_site_sketches(lines, sketch_bits).select(
        "line_hash", "first_doc_id", F.hll_sketch_estimate("sketch").alias("n_sites")
    )
    candidates, can_broadcast = checkpoint_and_check_broadcast(
        estimates.where(n_sites >= min_sites - margin)
    )

    near_threshold = candidates.where(n_sites <= min_sites + margin).drop("n_sites")
    verified_duplicates = (
        lookup_join(
            lines, near_threshold, "line_hash", "inner", can_broadcast, salt="id_hash"
        )
        .groupBy("line_hash", "first_doc_id")
        .agg(F.count_distinct("site").alias("n_sites"), F.lit(True).alias("is_exact"))
        .where(n_sites >= min_sites)
    )
    estimated_duplicates = candidates.where(n_sites > min_sites + margin).withColumn(
        "is_exact", F.lit(False)
    )
    return estimated_duplicates.unionByName(verified_duplicates)
