"""Incremental ingestion of uploaded benchmark files."""

from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.measures import is_positive
from wattledger.functions.text import file_stem
from wattledger.ingest import QUARANTINE
from wattledger.ingest.arrivals import find_unloaded_files, mark_files_loaded
from wattledger.ingest.scores import SCORE_HISTORY, SCORE_SCHEMA
from wattledger.sinks.store import ResultStore
from wattledger.sources.csv import CsvFiles, list_csv_files
from wattledger.sources.records import FILE_PATH, Records
from wattledger.sources.snapshots import (
    extract_file_month,
    list_snapshots,
    get_snapshot_path,
)
from wattledger.streaming.runner import start_polling

UPLOADS = "uploads"


def start_score_ingest(
    root: str,
    store: ResultStore,
    interval: str | None = None,
    files_per_batch: int = 1000,
) -> StreamingQuery:
    """Append each new snapshot CSV file under ``root`` to ``SCORE_HISTORY`` exactly once.

    Spark's streaming file source would apply one header to all files and ignore file names that
    start with an underscore. Instead, each trigger lists the snapshot folders like a batch load
    and ingests the files that are not yet marked as loaded in the store.
    """
    spark = store.spark

    def ingest_new_files() -> None:
        listing = {
            "/".join(entry.path.split("/")[-2:]): entry
            for month in list_snapshots(spark, root)
            for entry in list_csv_files(spark, get_snapshot_path(root, month))
        }
        for paths in batched(find_unloaded_files(store, listing), files_per_batch):
            records = _read_tagged_records(
                CsvFiles.open(spark, [listing[path] for path in paths])
            )
            accepted, rejected = records.parse()
            with store.commit() as commit:
                commit.append(QUARANTINE, rejected)
                appended_scores = commit.append(
                    SCORE_HISTORY, accepted, by="snapshot_month"
                )
                commit.append(UPLOADS, _summarize_uploads(appended_scores))
                mark_files_loaded(commit, paths)

    return start_polling(spark, ingest_new_files, interval)


def get_upload_summary(store: ResultStore) -> DataFrame:
    """Return one row per ingested file. ``is_current`` uses snapshot month, not arrival order."""
    if store.has(UPLOADS):
        uploads = store.read(UPLOADS)
    else:
        uploads = _summarize_uploads(
            _read_tagged_records(CsvFiles.open(store.spark, [])).accepted
        )
    latest_month = F.max("snapshot_month").over(Window.partitionBy("type"))
    return uploads.withColumn("is_current", F.col("snapshot_month") == latest_month)


def ingest_new_uploads(store: ResultStore, root: str) -> DataFrame:
    """Ingest the files uploaded since the last run and return the upload summary."""
    start_score_ingest(root, store).awaitTermination()
    return get_upload_summary(store)


def _read_tagged_records(source: CsvFiles) -> Records:
    metadata_columns = {
        "snapshot_month": extract_file_month(FILE_PATH),
        "type": file_stem(FILE_PATH),
    }
    return source.records(SCORE_SCHEMA).with_columns(metadata_columns)


def _summarize_uploads(scores: DataFrame) -> DataFrame:
    return scores.groupBy("snapshot_month", "type").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("model").alias("n_models"),
        F.min(F.when(is_positive("score"), F.col("score"))).alias("best_score"),
    )
