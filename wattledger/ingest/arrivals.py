"""Track which files have been ingested into a store."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattledger.sinks.store import Commit, ResultStore
from wattledger.sources.storage import FileStatus

LOADED_FILES = "loaded_files"


def find_unloaded_files(
    store: ResultStore, listing: Mapping[str, FileStatus]
) -> list[str]:
    """Return the sorted paths from ``listing`` that are not yet in ``LOADED_FILES``."""
    if not store.has(LOADED_FILES):
        return sorted(listing)
    unloaded_df = _create_paths_df(store.spark, list(listing)).join(
        store.read(LOADED_FILES), "file_path", "anti"
    )
    return sorted(row.file_path for row in unloaded_df.collect())


def mark_files_loaded(commit: Commit, paths: Sequence[str]) -> None:
    """Mark files as loaded in the same commit as their rows, for exactly-once ingestion."""
    commit.append(LOADED_FILES, _create_paths_df(commit.spark, paths).coalesce(1))


def _create_paths_df(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"file_path": pa.array(paths, pa.string())}))
