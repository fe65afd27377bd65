"""Fuzzy joins between two sets of texts.

Each join compares only candidate pairs generated by an equi-join on substrings or hashes. Both
inputs have ``id`` and ``text`` columns; results identify pairs by ``left_id`` and ``right_id``.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.text import shingles
from wattledger.operators.joins import lookup_join
from wattledger.operators.reshape import union_by_name
from wattledger.scratch import materialize

_PARITY_COLUMNS = ("parity_0", "parity_1")


class Shortlist(NamedTuple):
    """Rules for pruning tied matches when the caller needs only each left text's best match.

    Right texts tie if they have the same shingle count, the same overlap with the left text, and
    equal ``traits``, which are expressions over ``left_text`` and ``right_text``. Among ties, only
    the text of the right row with the lowest ``preference`` is returned. A left text keeps all its
    matches if any of its rows is ``exempt``.
    """

    traits: Sequence[Column]
    preference: Column
    exempt: Column


def edit_distance_join(
    left: DataFrame, right: DataFrame, max_distance: int
) -> DataFrame:
    """Return pairs of texts at most ``max_distance`` edits apart, with their ``distance``.

    Each right text is split into ``max_distance + 1`` segments. In a match, at least one is intact
    and near its original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    n_segments = max_distance + 1

    def extract_fragments(
        df: DataFrame, side: str, probes: list[tuple[int, int, int]]
    ) -> DataFrame:
        length_diff, segment, shift = (F.col("probe")[index] for index in range(3))
        length = F.length("text") - length_diff
        start = F.floor(segment * length / n_segments)
        width = F.floor((segment + 1) * length / n_segments) - start
        return df.withColumn("probe", F.explode(F.lit(list(map(list, probes))))).select(
            F.col("id").alias(f"{side}_id"),
            F.col("text").alias(f"{side}_text"),
            length.alias("length"),
            segment.alias("segment"),
            F.substr("text", start + shift + 1, width).alias("fragment"),
        )

    # Segment i only needs probing at shifts with at most i edits before it and the rest after it.
    offsets = range(-max_distance, max_distance + 1)
    probes = [
        (length_diff, segment, shift)
        for length_diff in offsets
        for segment in range(n_segments)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]
    segments = [(0, segment, 0) for segment in range(n_segments)]
    distance = F.levenshtein("left_text", "right_text", max_distance)
    return (
        extract_fragments(left, "left", probes)
        .join(
            extract_fragments(right, "right", segments),
            ["length", "segment", "fragment"],
        )
        .select("left_id", "right_id", distance.alias("distance"))
        .where(F.col("distance") >= 0)
        .distinct()
    )


def containment_join(left: DataFrame, right: DataFrame, min_length: int) -> DataFrame:
    """Return pairs where the left text contains a right text of at least ``min_length`` characters.

    At each position in a left text, the next ``min_length`` characters determine which substring
    lengths to try. Any number of right texts with the same prefix thus cost one lookup per length.
    """
    patterns = right.where(F.length("text") >= min_length)
    prefixes = patterns.select(
        F.substring("text", 1, min_length).alias("opening"),
        F.length("text").alias("length"),
    ).distinct()
    # Use a digest as a surrogate key to avoid shuffling a long text once per character.
    left_texts = left.where(F.length("text") >= min_length).withColumn(
        "digest", F.unhex(F.sha2(F.col("id").cast("string"), 256))
    )
    starts = F.sequence(F.lit(1), F.length("text") - min_length + 1)
    candidate_spans = (
        left_texts.withColumn("start", F.explode(starts))
        .select(
            "digest",
            "start",
            F.substr("text", "start", F.lit(min_length)).alias("opening"),
        )
        .join(prefixes, "opening")
    )
    return (
        candidate_spans.join(left_texts, "digest")
        .select(
            F.col("id").alias("left_id"),
            F.substr("text", "start", "length").alias("text"),
        )
        .join(patterns.withColumnRenamed("id", "right_id"), "text")
        .select("left_id", "right_id")
        .distinct()
    )


def jaccard_join(
    left: DataFrame, right: DataFrame, threshold: float, width: int = 3
) -> DataFrame:
    """Return pairs whose shingle sets have a Jaccard ``similarity`` of at least ``threshold``.

    Uses prefix filtering: with each set sorted rarest first, similar sets must share one of their
    first few shingles, so common shingles are rarely join keys (Xiao, Wang, Lin and Yu, "Efficient
    Similarity Joins for Near Duplicate Detection", WWW 2008). Duplicate texts are compared once.
    """
    share = Fraction(threshold).limit_denominator(1000)
    sides = ("left", "right")
    sets = _build_shingle_sets(left, right, width)
    prefixes = materialize(_build_token_prefixes(sets, share))
    prefix_tokens = prefixes.select(
        "*", F.posexplode("prefix").alias("rank", "token")
    ).drop("prefix")

    # Two cheap bounds prune nearly all false positives within the join itself. The overlap cannot
    # exceed the number of shingles from the matched one onwards, and each differing fingerprint
    # bit implies a shingle that is in only one of the sets.
    total_size = F.col("left_size") + F.col("right_size")
    min_overlap = _ceil_fraction(total_size, share / (1 + share))
    max_overlap = F.least(
        *(F.col(f"{side}_size") - F.col(f"{side}_rank") for side in sides)
    )
    hamming_distance = F.bit_count(
        F.col("left_fingerprint").bitwiseXOR(F.col("right_fingerprint"))
    )
    candidates = (
        _select_side("left", prefix_tokens)
        .join(
            _select_side("right", prefix_tokens),
            F.col("left_token") == F.col("right_token"),
        )
        .where(
            (max_overlap >= min_overlap)
            & (total_size - hamming_distance >= 2 * min_overlap)
        )
        .select("left_set", "right_set")
        .distinct()
        .join(_select_side("left", sets), "left_set")
        .join(_select_side("right", sets), "right_set")
    )
    return _with_ids(_verified(candidates, share, width), left, right)


def minhash_join(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    width: int = 3,
    hashes_per_band: int = 5,
    miss_rate: float = 0.02,
    shortlist: Shortlist | None = None,
) -> DataFrame:
    """Approximate :func:`jaccard_join` with MinHash LSH; each returned ``similarity`` is exact.

    The shingle vocabulary is finite, so on large inputs even the rarest occur in many texts. Here
    texts become candidates only if a whole MinHash band matches, which is rare for unrelated texts.
    The band count is chosen so that a pair exactly at the threshold is missed with probability at
    most ``miss_rate``. No bucket is dropped; adaptive execution splits large ones.

    Texts with a common substring still produce candidates in proportion to the product of the input
    sizes, so pairs are verified in the join stage and only matches are shuffled. With a
    ``shortlist``, a left text's length also bounds its shuffled matches, regardless of how many
    right texts are similar to it.
    """
    share = Fraction(threshold).limit_denominator(1000)
    sets = _build_shingle_sets(left, right, width, shortlist)
    band_miss_rate = 1 - threshold**hashes_per_band
    n_bands = math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1
    parities = {
        name: _compute_parity_word(index) for index, name in enumerate(_PARITY_COLUMNS)
    }
    sketches = materialize(sets.withColumns(parities).drop("tokens"))
    bucket_members = materialize(
        _find_shared_lsh_buckets(sets, n_bands, hashes_per_band)
    ).join(sketches, "set")

    # Each differing parity bit implies a shingle that is in only one of the two sets.
    hamming_distance = sum(
        F.bit_count(F.col(f"left_{name}").bitwiseXOR(F.col(f"right_{name}")))
        for name in _PARITY_COLUMNS
    )
    may_match = _meets_jaccard_threshold(
        (_sum_set_sizes() - hamming_distance) / 2, share
    )
    # Force a sort-merge join: Spark's size estimate ignores the band fan-out and may broadcast.
    left_members = _select_side("left", bucket_members).hint("merge")
    right_members = _select_side("right", bucket_members)
    candidates = left_members.join(
        right_members, (F.col("left_bucket") == F.col("right_bucket")) & may_match
    )
    dedup_keys = ["right_set"]
    if shortlist:
        dedup_keys = [
            "right_size",
            *shortlist.traits,
            F.when(F.col("left_exempt"), F.col("right_set")),
        ]
    matches = (
        _verified(candidates, share, width)
        .groupBy("left_set", "similarity", *dedup_keys)
        .agg(F.min("right_set").alias("preferred"))
        .select("left_set", F.col("preferred").alias("right_set"), "similarity")
        .join(_select_side("left", sketches), "left_set")
        .join(_select_side("right", sketches), "right_set")
    )
    return _with_ids(matches, left, right)


def _build_shingle_sets(
    left: DataFrame, right: DataFrame, width: int, shortlist: Shortlist | None = None
) -> DataFrame:
    """Return distinct texts per ``side``, with a ``set`` id, shingle ``tokens`` and their ``size``.

    Set ids of right texts increase with the shortlist's preference value.
    """
    _, preference, exempt = shortlist or Shortlist((), F.lit(0), F.lit(True))
    sides = [
        left.select("text", F.lit("left").alias("side"), exempt.alias("exempt")),
        right.select(
            "text", F.lit("right").alias("side"), preference.alias("preference")
        ),
    ]
    # Hashing is CPU-heavy per input byte, so adaptive execution would allocate too few tasks.
    n_tasks = 2 * left.sparkSession.sparkContext.defaultParallelism
    return materialize(
        union_by_name(sides)
        .groupBy("side", "text")
        .agg(
            F.bool_or("exempt").alias("exempt"), F.min("preference").alias("preference")
        )
        .repartitionByRange(n_tasks, "preference", "text")
        .sortWithinPartitions("preference", "text")
        .drop("preference")
        .withColumns(
            {"set": F.monotonically_increasing_id(), "tokens": shingles("text", width)}
        )
        .withColumn("size", F.size("tokens"))
    )


def _compute_parity_word(word_index: int) -> Column:
    """Compute one 64-bit word of a parity bitmap, where each of a set's ``tokens`` flips a bit."""
    bit_positions = (
        f"transform(tokens, token -> pmod(hash(token), {64 * len(_PARITY_COLUMNS)}))"
    )
    word_bits = f"filter({bit_positions}, place -> place div 64 = {word_index})"
    return F.expr(
        f"aggregate({word_bits}, 0L, (bits, place) -> bits ^ shiftleft(1L, place % 64))"
    )


def _find_shared_lsh_buckets(
    sets: DataFrame, n_bands: int, hashes_per_band: int
) -> DataFrame:
    """Return (``set``, ``bucket``) rows for LSH buckets that contain sets from both sides."""

    def minhash(seed: int) -> Column:
        return F.array_min(
            F.transform("tokens", lambda t: F.xxhash64("band", F.lit(seed), t))
        )

    bucket = F.xxhash64(*map(minhash, range(hashes_per_band)))
    bucket_window = Window.partitionBy("bucket")
    is_shared = F.bool_or("is_left").over(bucket_window) & ~F.bool_and("is_left").over(
        bucket_window
    )
    return (
        sets.where(F.col("size") > 0)
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(n_bands))))
        .select(
            "set", (F.col("side") == "left").alias("is_left"), bucket.alias("bucket")
        )
        .withColumn("is_shared", is_shared)
        .where("is_shared")
        .select("set", "bucket")
    )


def _select_side(side: str, df: DataFrame) -> DataFrame:
    return df.where(F.col("side") == side).toDF(
        *(f"{side}_{name}" for name in df.columns)
    )


def _sum_set_sizes() -> Column:
    return F.col("left_size").cast("long") + F.col("right_size")


def _meets_jaccard_threshold(n_shared: Column, share: Fraction) -> Column:
    """Check whether an overlap of ``n_shared`` gives a Jaccard similarity of at least ``share``."""
    return (
        n_shared.cast("long") * share.denominator
        >= (_sum_set_sizes() - n_shared) * share.numerator
    )


def _verified(candidates: DataFrame, share: Fraction, width: int) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their exact ``similarity``."""
    intersection = F.filter(
        shingles("left_text", width), lambda t: F.contains("right_text", t)
    )
    n_shared = F.col("n_shared")
    # The explode stops Spark from inlining the expression at each use, including the join condition.
    return (
        candidates.withColumn(
            "n_shared", F.explode_outer(F.array(F.size(intersection)))
        )
        .where(_meets_jaccard_threshold(n_shared, share))
        .withColumn("similarity", n_shared / (_sum_set_sizes() - n_shared))
    )


def _with_ids(matches: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Join matched texts back to the input rows, returning their ids and similarity."""
    return (
        matches.select("left_text", "right_text", "similarity")
        .join(left.select("id", "text").toDF("left_id", "left_text"), "left_text")
        .join(right.select("id", "text").toDF("right_id", "right_text"), "right_text")
        .select("left_id", "right_id", "similarity")
    )


def _build_token_prefixes(sets: DataFrame, share: Fraction) -> DataFrame:
    """Compute each set's ``size``, 64-bit ``fingerprint`` and the ``prefix`` matches must overlap."""
    tokens = sets.select("set", "side", F.explode("tokens").alias("token"))
    is_left = F.col("side") == "left"
    n_pairs = F.count_if(is_left) * F.count_if(~is_left).cast("double")
    pair_counts = materialize(tokens.groupBy("token").agg(n_pairs.alias("n_meetings")))
    rarest_first = F.sort_array(F.collect_list(F.struct("n_meetings", "token")))[
        "token"
    ]
    size = F.count("*")
    prefix_length = (size - _ceil_fraction(size, share) + 1).cast("int")
    return (
        lookup_join(tokens, pair_counts, "token", "inner")
        .groupBy("set", "side")
        .agg(
            size.alias("size"),
            F.bit_or(F.expr("shiftleft(1L, pmod(hash(token), 64))")).alias(
                "fingerprint"
            ),
            F.slice(rarest_first, 1, prefix_length).alias("prefix"),
        )
    )


def _ceil_fraction(count: Column, share: Fraction) -> Column:
    """Return ``count * share`` rounded up to an integer."""
    return F.ceil(count * share.numerator / share.denominator)
