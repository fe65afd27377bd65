"""Near-duplicate detection using SimHash fingerprints and a grid-based range join.

Each fingerprint is split into segments, whose popcounts form the coordinates of a grid point.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a
lower bound on the Hamming distance between their fingerprints. Two points are within distance *d*
if and only if their neighbourhoods of radius *d*/2 share a grid cell. Each point is therefore
exploded into its neighbouring cells, and a join on the cell produces candidate pairs, which are
then filtered by exact Hamming distance.

Fingerprints are deduplicated before the join, so any number of exact duplicates is a single point.
"""

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.components import connected_components
from wattledger.llm.documents import ROW_KEY, restore_columns, row_key, stash_columns
from wattledger.llm.joins import prepare_join_side, left_join_skewed
from wattledger.llm.tasks import map_texts
from wattledger.operators.joins import lookup_join, checkpoint_and_check_broadcast
from wattledger.operators.ranking import first_per_group
from wattledger.scratch import materialize

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# With two bits per segment, about one in 10^10 unrelated pairs is a candidate at distance 2; with
# four, one in 10^6. Wider segments produce fewer cells per point but only suit small corpora.
SEGMENT_BITS = 2
TILE_SIZE = 64

# Counts up to 255 fit in a byte, so one 64-bit addition can update eight bit counters at once.
_SHINGLES_PER_BLOCK = 255


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the minimum ``doc_id`` in the connected component, including the row itself,
    and is null only if every id in the component is null.

    Null or blank texts have fingerprint zero and are matched like any other. Texts are never
    truncated. Duplicate rows are preserved, empty input returns an empty result, and columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    members = _assign_duplicate_groups(
        docs.select("doc_id", "text"), shingle_words, max_distance, F.col("doc_id")
    )
    return members.select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`group_near_duplicates`, with all its columns.

    The row with the lowest ``doc_id`` is kept, with nulls sorted last and ties broken by text hash.
    Rows with the same id and hash are deduplicated.
    """
    rows = stash_columns(docs, doc_id="doc_id", text="text", **row_key("doc_id"))
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", *ROW_KEY)
    members = _assign_duplicate_groups(
        rows.select("doc_id", *ROW_KEY, "text"), shingle_words, max_distance, sort_key
    )
    key_stats = members.groupBy(*ROW_KEY).agg(
        F.bool_or(sort_key == F.col("first")).alias("stays"),
        F.count("*").alias("n_rows"),
    )
    duplicate_keys = prepare_join_side(
        key_stats.where(~F.col("stays") | (F.col("n_rows") > 1)).drop("n_rows")
    )
    tied_rows = rows.join(duplicate_keys.where("stays"), ROW_KEY, "left_semi")
    unique_rows = rows.join(duplicate_keys, ROW_KEY, "left_anti")
    return restore_columns(
        unique_rows.unionByName(first_per_group(tied_rows, ROW_KEY, ROW_KEY)), docs
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text by bitwise majority of XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. Every occurrence of
    a shingle is counted. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, i, None) for i in range(width)), strict=False)
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    while (block := np.fromiter(islice(hashes, _SHINGLES_PER_BLOCK), "<u8")).size:
        bits = np.unpackbits(block.view(np.uint8), bitorder="little")
        bit_counts += (
            bits.view(np.uint64).reshape(block.size, -1).sum(axis=0).view(np.uint8)
        )
        n_shingles += block.size
    return (
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8").item()
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
) -> DataFrame:
    """Find pairs ``a`` < ``b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    A pair is returned once per shared cell. The number of cells per point grows rapidly with the
    distance: about 50 up to distance 2, and 1,200 up to distance 4.
    """
    if segment_bits not in (2, 4, 8, 16) or max_distance < 0:
        raise ValueError(
            "segments have 2, 4, 8 or 16 bits, and a distance is not negative"
        )
    point = segment_counts(F.col("fingerprint"), segment_bits)
    points = fingerprints.select("fingerprint", point.alias("cell"))
    left_radius = (max_distance + 1) // 2
    right_radius = max_distance // 2
    left = _explode_neighbour_cells(
        points, left_radius, segment_bits
    ).withColumnRenamed("fingerprint", "a")
    right = _explode_neighbour_cells(
        points, right_radius, segment_bits
    ).withColumnRenamed("fingerprint", "b")

    join_keys = ["cell"]
    hot_cells = points.groupBy("cell").count().where(F.col("count") > TILE_SIZE)
    if not hot_cells.isEmpty():
        # Mitigate skew by salting hot cells and their neighbours into tiles for separate tasks.
        neighbours = _explode_neighbour_cells(
            hot_cells.withColumn("centre", F.col("cell")), right_radius, segment_bits
        )
        tile_counts = neighbours.groupBy("cell").agg(
            F.ceil(F.sum("count") / TILE_SIZE).alias("tile")
        )
        tile_counts, can_broadcast = checkpoint_and_check_broadcast(tile_counts)
        n_tiles = F.coalesce("tile", F.lit(1))
        left = lookup_join(left, tile_counts, "cell", small=can_broadcast, salt="a")
        left = left.withColumn("tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        right = lookup_join(right, tile_counts, "cell", small=can_broadcast, salt="b")
        right = right.withColumn("tile", F.pmod(F.xxhash64("b"), n_tiles))
        join_keys.append("tile")

    a, b = F.col("a"), F.col("b")
    is_near_duplicate = (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance)
    # Force a sort-merge join: Spark underestimates the exploded size and might broadcast one side.
    return (
        left.hint("merge")
        .join(right, join_keys)
        .where(is_near_duplicate)
        .select("a", "b")
    )


def segment_counts(fingerprint: Column, segment_bits: int) -> Column:
    """Return the fingerprint's grid point as a bigint with each segment set to its popcount."""
    counts = (
        F.shiftleft(
            F.bit_count(_extract_segment(fingerprint, shift, segment_bits)).cast(
                "long"
            ),
            shift,
        )
        for shift in range(0, BITS, segment_bits)
    )
    return reduce(lambda packed, count: packed.bitwiseOR(count), counts)


def _extract_segment(value: Column, shift: Column | int, segment_bits: int) -> Column:
    shifted = F.call_function("shiftrightunsigned", value, F.lit(shift))
    return shifted.bitwiseAND(2**segment_bits - 1)


def _explode_neighbour_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each row into one row per ``cell`` within Manhattan distance ``radius``."""
    # Move 0 is a no-op; moves k and -k increment and decrement the coordinate on axis k.
    n_axes, move = BITS // segment_bits, F.col("move")
    shift = F.greatest(F.abs(move) - 1, F.lit(0)) * segment_bits
    old_coord = _extract_segment(F.col("cell"), shift, segment_bits)
    new_coord = old_coord + F.signum(move).cast("long")
    new_cell = F.col("cell").bitwiseXOR(
        F.call_function("shiftleft", old_coord.bitwiseXOR(new_coord), shift)
    )
    for step in range(radius):
        points = (
            points.withColumn(
                "move", F.explode(F.sequence(F.lit(-n_axes), F.lit(n_axes)))
            )
            .where(new_coord.between(0, segment_bits))
            .withColumn("cell", new_cell)
            .drop("move")
        )
        if step:
            points = points.distinct()
    return points


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, sort_key: Column
) -> DataFrame:
    """Replace ``text`` with ``fingerprint`` and ``first``, the group's minimum ``sort_key``."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [simhash(text, shingle_words) for text in texts.cast("binary").to_pylist()]
        ]

    hashed_docs = materialize(
        map_texts(docs, compute_fingerprints, "fingerprint bigint")
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
        )
    )
    components = connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    ).toDF("fingerprint", "label")
    # Most documents have no duplicates, so exclude singleton groups from the lookups below.
    duplicates = fingerprints.join(components, "fingerprint", "left").where(
        "label IS NOT NULL OR n_rows > 1"
    )
    duplicates = materialize(
        duplicates.withColumn("label", F.coalesce("label", "fingerprint"))
    )
    representatives = left_join_skewed(
        duplicates.select("fingerprint", "label"),
        duplicates.groupBy("label").agg(F.min("first").alias("first")),
        ["label"],
        F.xxhash64("fingerprint"),
    )
    members = left_join_skewed(
        hashed_docs,
        representatives.drop("label"),
        ["fingerprint"],
        F.xxhash64("doc_id"),
    )
    return members.withColumn("first", F.coalesce("first", sort_key))
