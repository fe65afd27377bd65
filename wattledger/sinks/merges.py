"""Strategies for merging a batch of rows into a stored table within a commit."""

from collections.abc import Sequence
from itertools import pairwise
from math import inf
from statistics import median_low

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.dates import is_in_dates, month_start
from wattledger.operators.joins import is_broadcastable, null_safe_join
from wattledger.operators.ranking import first_per_group
from wattledger.operators.spread import (
    KEY_SLICES,
    KeyDistribution,
    compute_key_distribution,
)
from wattledger.scratch import materialize
from wattledger.session import compute_task_count
from wattledger.sinks.store import Commit, list_partition_values

LEDGER_COLUMNS = ("ledger_day", "ledger_month")

ROWS_PER_PARTITION = 4_000_000
MAX_PARTITIONS = 4096
ROWS_PER_SORT = 500_000

_MIN_BLOCKS = 16
_MIN_BLOCK_BITS = 10


def assign_id_partition(
    commit: Commit,
    table_name: str,
    df: DataFrame,
    key: str,
    distribution: KeyDistribution | None = None,
) -> Column:
    """Return a partition number per block of consecutive ids, so a batch touches few partitions.

    The block width is derived from the table's first batch and saved in the manifest. It is sized
    so that batch spans at least 16 blocks, or more if it is large. Partition numbers wrap around
    after ``2 * MAX_PARTITIONS`` blocks, which caps the directory count as the table grows. Passing
    ``distribution`` avoids scanning ``df``.
    """
    block_bits = commit.progress.setdefault("id_block_bits", {})
    if table_name not in block_bits:
        if distribution:
            n_rows, bounds = (
                distribution.n_rows,
                distribution.cuts[:: KEY_SLICES // _MIN_BLOCKS],
            )
        else:
            probabilities = [i / _MIN_BLOCKS for i in range(_MIN_BLOCKS + 1)]
            n_rows, bounds = df.agg(
                F.count(key), F.percentile_approx(key, probabilities, 500)
            ).first()
        # The median is robust to outlier ids and to gaps between id sequences.
        median_width = median_low(
            high - low for low, high in pairwise(bounds or (0, 0))
        )
        n_blocks = min(max(n_rows // ROWS_PER_PARTITION, _MIN_BLOCKS), MAX_PARTITIONS)
        block_bits[table_name] = max(
            (median_width * _MIN_BLOCKS // n_blocks).bit_length() - 1, _MIN_BLOCK_BITS
        )
    return F.pmod(F.shiftright(key, block_bits[table_name]), F.lit(2 * MAX_PARTITIONS))


def upsert(
    commit: Commit, table_name: str, changes: DataFrame, keys: Sequence[str]
) -> None:
    """Insert rows with new keys and replace rows with existing keys. Key matching is null-safe.

    This rewrites the whole table, so it suits summary tables rather than raw records.
    """
    if commit.has(table_name):
        changes = materialize(changes)
        unchanged_df = null_safe_join(
            commit.read(table_name), changes, keys, "left_anti"
        )
        changes = unchanged_df.unionByName(changes)
    commit.replace(table_name, changes)


def get_block_cycle_length(commit: Commit, table_name: str) -> int:
    """Return the id span after which :func:`assign_id_partition` wraps, or 0 without id blocks."""
    bits = commit.progress.get("id_block_bits", {}).get(table_name)
    return 2 * MAX_PARTITIONS * 2**bits if bits else 0


def deduplicate_versions(
    versions: DataFrame,
    key: str,
    order_by: Sequence[Column],
    partition_col: str,
    cycle_length: int = 0,
    distribution: KeyDistribution | None = None,
) -> DataFrame:
    """Return the first row per key by ``order_by``, ready for a write by ``partition_col``.

    ``partition_col`` must be derived from the key, so one shuffle and sort serve both deduplication
    and the write. Each task gets a key range small enough to sort in memory, and hot keys that
    could overload a task are deduplicated first.

    ``distribution`` (computed if omitted) identifies the hot keys. It also supplies the range
    bounds if they lie within one cycle (see :func:`get_block_cycle_length`), since each range then
    covers few partition values. Otherwise Spark scans the rows again to sample the bounds.
    """
    distribution = distribution or compute_key_distribution(
        versions, key, ROWS_PER_SORT
    )
    if distribution.hot_keys:
        is_hot = F.col(key).isin(distribution.hot_keys).eqNullSafe(True)
        deduplicated_hot_df = first_per_group(versions.where(is_hot), [key], order_by)
        versions = versions.where(~is_hot).unionByName(deduplicated_hot_df)
    n_tasks = compute_task_count(
        versions.sparkSession, distribution.n_rows, ROWS_PER_SORT
    )
    bounds = distribution.bounds(n_tasks)
    if not bounds or bounds[-1] - bounds[0] >= cycle_length:
        return first_per_group(
            versions.repartitionByRange(n_tasks, partition_col, key),
            [partition_col, key],
            order_by,
        )
    splits = sorted({-inf, *map(float, bounds), inf})
    bucketed_df = Bucketizer(splits=splits, inputCol=key, outputCol="_range").transform(
        versions
    )
    bucketed_df = bucketed_df.withColumn("_range", F.col("_range").cast("int"))
    partitioned_df = bucketed_df.repartitionById(len(splits) - 1, F.col("_range"))
    return first_per_group(
        partitioned_df, [partition_col, key, "_range"], order_by
    ).drop("_range")


def merge_versions(
    commit: Commit,
    table_name: str,
    incoming_df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    partition_col: str,
) -> None:
    """Merge incoming and stored rows, keeping the first row per key by ``order_by``.

    ``partition_col`` must be derived from the key. Only partitions present in the batch are
    rewritten. If the batch's keys can be broadcast, only stored rows with matching keys are sorted.
    """
    partition_values = list_partition_values(incoming_df, partition_col)
    existing_df = commit.read(table_name, partition_values)
    incoming_keys = incoming_df.select(key)
    if is_broadcastable(incoming_keys):
        matched_df = existing_df.join(F.broadcast(incoming_keys), key, "left_semi")
        unchanged_df = existing_df.join(F.broadcast(incoming_keys), key, "left_anti")
        deduplicated_df = first_per_group(
            matched_df.unionByName(incoming_df), [key], order_by
        )
        merged_df = unchanged_df.unionByName(deduplicated_df)
    else:
        versions = existing_df.unionByName(incoming_df)
        merged_df = deduplicate_versions(
            versions,
            key,
            order_by,
            partition_col,
            get_block_cycle_length(commit, table_name),
        )
    commit.replace_partitions(
        table_name, merged_df, partition_col, partition_values, in_place=True
    )


def append_new_rows(
    commit: Commit, table_name: str, df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Append distinct rows whose keys are not yet in the table, and return the appended rows.

    Rows with equal keys must be exact duplicates, and ``time_col`` must be a non-null date or
    timestamp. Rows are stored with their day and partitioned by month (see ``LEDGER_COLUMNS``), so
    duplicates are detected however late they arrive, by reading only the keys for the batch's days.
    """
    dated_df = df.withColumns(
        {
            "ledger_day": F.col(time_col).cast("date"),
            "ledger_month": month_start(time_col),
        }
    )
    new_df, months = dated_df.distinct(), None
    if commit.has(table_name):
        new_df = materialize(new_df)
        days = list_partition_values(new_df, "ledger_day")
        months = {day.replace(day=1) for day in days}
        existing_df = commit.read(table_name, months).where(
            is_in_dates("ledger_day", days)
        )
        new_df = null_safe_join(new_df, existing_df, keys, "left_anti")
    return commit.append(table_name, new_df, "ledger_month", months).drop(
        *LEDGER_COLUMNS
    )
