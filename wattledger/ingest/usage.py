"""Ingest usage exports, handling overlapping files, restated records and schema drift."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.errors import InputError
from wattledger.functions.dates import in_month, month_start, parse_timestamp, valid_day
from wattledger.ingest import QUARANTINE
from wattledger.ingest.arrivals import find_unloaded_files, mark_files_loaded
from wattledger.operators.spread import compute_key_distribution
from wattledger.plans.usage.versions import with_parsed_date
from wattledger.scratch import materialize
from wattledger.sinks.merges import (
    ROWS_PER_SORT,
    get_block_cycle_length,
    assign_id_partition,
    merge_versions,
    deduplicate_versions,
)
from wattledger.sinks.store import ResultStore
from wattledger.sources.csv import CsvFiles, list_csv_files
from wattledger.sources.records import FILE_PATH, LINE_ID, UPLOADED_AT

logger = logging.getLogger(__name__)

USAGE_EXPORTS = "usage_exports"
USAGE_HISTORY = "usage_history"

EXPORT_SCHEMA = (
    "usage_id bigint, Date string, Model string, user_id bigint, team string, site string,"
    " requests bigint, tokens bigint, note string"
)
# Maps export column names to usage log column names where they differ.
EXPORT_TO_LOG_COLUMNS = {"Date": "usage_date", "Model": "model"}
# Date formats known to appear in exports, in addition to plain ISO dates.
EXPORT_DATE_FORMATS = (
    "yyyy/MM/dd",
    "dd/MM/yyyy",
    "yyyy-MM-dd HH:mm[:ss[.SSS]]['Z']",
    "yyyy-MM-dd'T'HH:mm[:ss[.SSS]]['Z']",
)

_DETAIL_COLUMNS = ("model", "user_id", "team", "site", "requests", "tokens", "note")


def load_new_exports(
    store: ResultStore,
    root: str,
    folder: str = "usage",
    uploaded_before: datetime | None = None,
    files_per_commit: int = 20_000,
) -> DataFrame:
    """Append the folder's new CSV files, partitioned by month, and return the full table.

    Loaded file names are committed atomically with their rows, so an interrupted run cannot skip a
    file or load one twice. ``file_path`` is relative to ``root``; ``uploaded_before`` is in UTC.
    """
    files_by_path = {
        f"{folder}/{entry.name}": entry
        for entry in list_csv_files(store.spark, f"{root}/{folder}")
        if uploaded_before is None or entry.modified_at < uploaded_before
    }
    batches = list(batched(find_unloaded_files(store, files_by_path), files_per_commit))
    if not batches and not store.has(USAGE_EXPORTS):
        # The first run creates the tables even if it finds nothing to load.
        batches = [()]
    for paths in batches:
        exports = CsvFiles.open(
            store.spark, [files_by_path[path] for path in paths], relative_to=root
        )
        records = exports.records(EXPORT_SCHEMA).with_columns(
            {"file_path": F.col(FILE_PATH)}
        )
        accepted, rejected = records.parse()
        with store.commit() as commit:
            commit.append(USAGE_EXPORTS, _normalize_export_rows(accepted), by="month")
            commit.append(QUARANTINE, rejected)
            mark_files_loaded(commit, paths)
    return store.read(USAGE_EXPORTS)


def _normalize_export_rows(accepted: DataFrame) -> DataFrame:
    df = with_parsed_date(accepted.withColumnsRenamed(EXPORT_TO_LOG_COLUMNS))
    return df.select(
        "file_path",
        "usage_id",
        "date",
        month_start("date").alias("month"),
        *_DETAIL_COLUMNS,
    )


def check_export_dates(
    spark: SparkSession,
    root: str,
    folder: str = "usage",
    formats: Sequence[str] = EXPORT_DATE_FORMATS,
    as_of: date | None = None,
) -> DataFrame:
    """Report date parsing counts and freshness per export, and log a warning if any are stale.

    Dates are parsed as ISO or with ``formats``; ``n_recovered`` counts those that needed
    ``formats``. An export is stale if it has no record in the month of ``as_of`` (default: today).
    ``last_day`` is its latest date on or before ``as_of``.
    """
    as_of = as_of or date.today()
    exports = CsvFiles.open(
        spark, list_csv_files(spark, f"{root}/{folder}"), relative_to=root
    )
    records = exports.records("Date string").with_columns(
        {"file_path": F.col(FILE_PATH)}
    )
    day = F.col("day")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    counts = (
        records.accepted.groupBy("file_path", "Date")
        .count()
        .withColumn("day", parse_timestamp("Date", formats).cast("date"))
        .groupBy("file_path")
        .agg(
            F.sum("count").alias("n_records"),
            count_where(day.isNull()).alias("n_unreadable"),
            count_where(day.isNotNull() & valid_day("Date").isNull()).alias(
                "n_recovered"
            ),
            count_where(in_month(day, as_of)).alias("n_current"),
            count_where(in_month(day, as_of)).isNull().alias("is_stale"),
            F.max(F.when(day <= F.lit(as_of), day)).alias("last_day"),
        )
    )
    file_stats = exports.files.select("file_path").join(counts, "file_path", "left")
    report = materialize(file_stats.fillna(0).fillna({"is_stale": True}))
    n_stale, example_path = (
        report.where("is_stale").agg(F.count("*"), F.min("file_path")).first()
    )
    if n_stale:
        logger.warning(
            "%d exports are stale on %s, such as %s", n_stale, as_of, example_path
        )
    return report


def initialize_history(store: ResultStore, usage_log: DataFrame) -> None:
    """Create the history table from the latest version of each log record, unless it exists."""
    if store.has(USAGE_HISTORY):
        return
    versions = usage_log.select(
        "usage_id",
        "usage_date",
        *_DETAIL_COLUMNS,
        F.col("exported_at").alias("version_at"),
        F.lit(None).cast("string").alias("source_path"),
        F.lit(None).cast("long").alias("line_id"),
    )
    key_distribution = compute_key_distribution(usage_log, "usage_id", ROWS_PER_SORT)
    with store.commit() as commit:
        id_partition = assign_id_partition(
            commit, USAGE_HISTORY, usage_log, "usage_id", key_distribution
        )
        versions = versions.withColumn("id_block", id_partition)
        newest_first = [F.desc("version_at")]
        cycle_length = get_block_cycle_length(commit, USAGE_HISTORY)
        latest = deduplicate_versions(
            versions,
            "usage_id",
            newest_first,
            "id_block",
            cycle_length,
            key_distribution,
        )
        commit.replace_partitions(USAGE_HISTORY, latest, "id_block", (), in_place=True)


def upsert_exports(store: ResultStore, exports: CsvFiles) -> DataFrame:
    """Upsert exports, keeping each record's latest version, and return the updated history.

    Records are versioned by file upload time. On ties, files take precedence over the log, and
    later lines over earlier ones. This total order makes the upsert idempotent and independent of
    file order. Only the ID partitions that the files affect are read and rewritten.
    """
    if not store.has(USAGE_HISTORY):
        raise InputError(
            f"{store.path} has no usage history yet; call start_history first"
        )
    records = exports.records(EXPORT_SCHEMA).reject(
        F.col("usage_id").isNull(), "no_usage_id"
    )
    lineage_columns = {
        "version_at": F.col(UPLOADED_AT),
        "source_path": F.col(FILE_PATH),
        "line_id": F.col(LINE_ID),
    }
    accepted, rejected = records.with_columns(lineage_columns).parse()
    newest_first = [
        F.desc_nulls_last(name) for name in ("version_at", "line_id", "source_path")
    ]
    already_quarantined = store.read_like(QUARANTINE, rejected)
    with store.commit() as commit:
        id_partition = assign_id_partition(commit, USAGE_HISTORY, accepted, "usage_id")
        incoming = accepted.withColumnsRenamed(EXPORT_TO_LOG_COLUMNS).withColumn(
            "id_block", id_partition
        )
        merge_versions(
            commit, USAGE_HISTORY, incoming, "usage_id", newest_first, "id_block"
        )
        commit.append(
            QUARANTINE,
            rejected.join(already_quarantined, rejected.columns, "left_anti"),
        )
    return store.read(USAGE_HISTORY).drop("line_id", "id_block")
