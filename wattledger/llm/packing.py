"""Pack document chunks ("pieces") into as few training sequences as possible.

Pieces longer than a third of the capacity fit at most two to a sequence, so they are paired first.
The shorter ones are then packed with best-fit decreasing.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, whose
size is bounded by the capacity. The result is as tight as packing the whole corpus on a single
node. Spark computes the histogram, ranks the pieces of each length and joins them to their slots.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattledger.errors import DataQualityError
from wattledger.functions.columns import column
from wattledger.llm.documents import restore_columns, stash_columns
from wattledger.llm.tokens import tokenize
from wattledger.scratch import materialize

CAPACITY = 2048

_LANES = 2**16
_MIN_LANE_PIECES = 64


class SlotRange(NamedTuple):
    """Slots for ``n_pieces`` pieces of equal length, starting at rank ``first_rank``.

    The slots span consecutive sequences, ``per_sequence`` in each, contiguous from ``first_offset``.
    """

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and assign each piece a sequence and an offset.

    The result has the columns of :func:`tokens.tokenize`, the checksum ``ids_crc32``,
    ``sequence_id`` and ``offset``. If ``keep_ids`` is false, only the layout is returned: the token
    ids are neither stored nor shuffled.

    A null or empty text yields one piece containing only the end token. Texts are never truncated.
    Duplicate rows are each packed, ids may be null, and pieces of equal length are ordered by hash.
    Empty input yields no pieces. Other columns are ignored.
    """
    pieces = tokenize(docs, tokenizer_file, capacity).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(pieces if keep_ids else pieces.drop("ids"), capacity)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add a ``sequence_id`` and an ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. The result does not depend
    on how the rows are partitioned.
    """
    spark = pieces.sparkSession
    hashable_cols = [
        column(name) for name, dtype in pieces.dtypes if "map<" not in dtype
    ]
    stashed = materialize(
        stash_columns(pieces, length="length", draw=F.xxhash64(*hashable_cols))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(stashed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise DataQualityError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    slots = _create_broadcast_df(
        spark, plan_packing(histogram, capacity), SlotRange._fields
    )
    slot_index = F.col("rank") - F.col("first_rank")
    per_sequence = F.col("per_sequence")
    joined = _rank_by_length(stashed, histogram).join(slots, "length")
    return restore_columns(
        joined.where((slot_index >= 0) & (slot_index < F.col("n_pieces"))),
        pieces,
        sequence_id=F.col("first_sequence")
        + F.call_function("div", slot_index, per_sequence),
        offset=F.col("first_offset") + slot_index % per_sequence * F.col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``: concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Build a packing plan from a length histogram. Its size depends on capacity, not counts."""
    plan = _PackingPlan(capacity)
    plan.match_large(
        {length: n for length, n in histogram.items() if 3 * length > capacity}
    )
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        plan.best_fit(length, histogram[length])
    return plan.slots


class _PackingPlan:
    """Mutable bin-packing state. Consecutive sequences with the same layout form one range."""

    def __init__(self, capacity: int) -> None:
        self.slots: list[SlotRange] = []
        self._capacity = capacity
        self._n_sequences = 0
        self._n_placed: Counter[int] = Counter()
        # Sorted ranges that are not yet full, as (free space, first sequence, number of sequences).
        self._open: list[tuple[int, int, int]] = []

    def match_large(self, counts: dict[int, int]) -> None:
        """Greedily pair the longest remaining piece with the longest one that fits alongside it."""
        lengths = sorted(counts)
        while lengths:
            longest = lengths[-1]
            candidates = lengths if counts[longest] > 1 else lengths[:-1]
            n_fitting = bisect_right(candidates, self._capacity - longest)
            layout = Counter([longest, *candidates[:n_fitting][-1:]])
            n_sequences = min(
                counts[length] // per_seq for length, per_seq in layout.items()
            )
            free_space = self._capacity
            first_seq = self._begin(n_sequences)
            for length, per_seq in layout.items():
                free_space = self._put(
                    length, per_seq, free_space, first_seq, n_sequences
                )
                counts[length] -= per_seq * n_sequences
                if not counts[length]:
                    lengths.remove(length)
            self._leave(free_space, first_seq, n_sequences)

    def best_fit(self, length: int, count: int) -> None:
        """Place equal-length pieces by best fit. A sequence stays the best fit until it is full."""
        while count:
            best_index = bisect_left(self._open, (length,))
            if best_index < len(self._open):
                free_space, first_seq, n_sequences = self._open.pop(best_index)
            else:
                free_space = self._capacity
                n_sequences = max(1, count // (self._capacity // length))
                first_seq = self._begin(n_sequences)
            per_seq = min(free_space // length, count)
            n_filled = min(n_sequences, count // per_seq)
            self._leave(
                self._put(length, per_seq, free_space, first_seq, n_filled),
                first_seq,
                n_filled,
            )
            self._leave(free_space, first_seq + n_filled, n_sequences - n_filled)
            count -= per_seq * n_filled

    def _begin(self, n_sequences: int) -> int:
        self._n_sequences += n_sequences
        return self._n_sequences - n_sequences

    def _put(
        self,
        length: int,
        per_seq: int,
        free_space: int,
        first_seq: int,
        n_sequences: int,
    ) -> int:
        """Add ``per_seq`` pieces to each sequence in a range and return the remaining space."""
        rank = self._n_placed[length]
        n_pieces = per_seq * n_sequences
        self.slots.append(
            SlotRange(
                length, rank, n_pieces, first_seq, per_seq, self._capacity - free_space
            )
        )
        self._n_placed[length] += n_pieces
        return free_space - per_seq * length

    def _leave(self, free_space: int, first_seq: int, n_sequences: int) -> None:
        if free_space and n_sequences:
            insort(self._open, (free_space, first_seq, n_sequences))


def _rank_by_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length.

    To avoid skew, frequent lengths are salted into buckets (``lane``) that are ranked in parallel.
    There are at most ``_LANES`` buckets plus one per length.
    """
    bucket_size = max(_MIN_LANE_PIECES, sum(histogram.values()) // _LANES + 1)
    bucket_counts = [
        (length, count // bucket_size + 1) for length, count in histogram.items()
    ]
    salted = df.join(
        _create_broadcast_df(df.sparkSession, bucket_counts, ("length", "n_lanes")),
        "length",
    )
    salted = salted.withColumn("lane", F.pmod("draw", "n_lanes"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offsets = (
        salted.groupBy("length", "lane")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    bucket_rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("draw")
    )
    ranked = salted.withColumn("in_lane", bucket_rank).join(
        F.broadcast(offsets), ["length", "lane"]
    )
    return ranked.withColumn("rank", F.col("before") + F.col("in_lane") - 1)


def _create_broadcast_df(
    spark: SparkSession, rows: list[tuple], names: tuple[str, ...]
) -> DataFrame:
    columns = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(names))
    ]
    return F.broadcast(spark.createDataFrame(pa.table(columns, names=list(names))))
