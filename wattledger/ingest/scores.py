"""Ingest benchmark scores: a monthly catalogue, the latest snapshot, or the full history."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import column
from wattledger.functions.dates import calendar_months_between
from wattledger.functions.identifiers import (
    company_of,
    has_multiple_slashes,
    model_name_of,
)
from wattledger.functions.text import file_stem
from wattledger.ingest import QUARANTINE, SCORE_COLUMNS
from wattledger.operators.profile import infer_types
from wattledger.sinks.store import ResultStore
from wattledger.sources.csv import CsvFiles, list_csv_files, open_csv_folder
from wattledger.sources.records import FILE_PATH, Records
from wattledger.sources.snapshots import (
    extract_file_month,
    find_latest_snapshot,
    list_snapshots,
    get_snapshot_path,
)

SCORE_CATALOGUE = "score_catalogue"
SCORE_HISTORY = "score_history"
SCORE_ARCHIVE = "score_archive"

CORE_SCHEMA = "model string, score double, stars bigint"
SCORE_SCHEMA = f"{CORE_SCHEMA}, hardware string, test_date string, note string"
_IDENTITY_COLUMNS = ("type", "model", "company", "model_name")
_DERIVED_COLUMNS = ("snapshot_month", "company", "model_name")


def build_catalogue_records(
    source: CsvFiles, schema: str | None = SCORE_SCHEMA
) -> Records:
    """Union score files, add each record's file stem as ``type``, and split ``model``.

    Model IDs with multiple slashes cannot be split and are rejected. A source column whose name
    collides with a derived column, other than ``type``, is kept with a suffix.
    """
    derived_columns = {
        "type": file_stem(FILE_PATH),
        "company": company_of("model"),
        "model_name": model_name_of("model"),
    }
    records = source.records(
        schema, (*SCORE_COLUMNS, "type"), _DERIVED_COLUMNS
    ).with_columns(derived_columns)
    return records.reject(has_multiple_slashes("model"), "several_slashes")


def load_catalogue(
    store: ResultStore,
    root: str,
    month: date,
    strict: bool = False,
    all_columns: bool = False,
) -> DataFrame:
    """Write and return one month's catalogue. With ``strict``, fail if any record is rejected.

    Uses the declared schema by default. ``all_columns`` keeps every source column and infers types.
    """
    source = open_csv_folder(store.spark, get_snapshot_path(root, month))
    records = build_catalogue_records(source, None if all_columns else SCORE_SCHEMA)
    if strict:
        records.require_clean()
    accepted, rejected = records.parse()
    catalogue = infer_types(accepted, _IDENTITY_COLUMNS) if all_columns else accepted
    with store.commit() as commit:
        commit.replace(QUARANTINE, rejected)
        return commit.replace(
            SCORE_CATALOGUE, _move_columns_first(catalogue, *_IDENTITY_COLUMNS)
        )


def archive_scores(
    store: ResultStore, root: str, months: Collection[date] | None = None
) -> DataFrame:
    """Archive all snapshot columns with inferred types and return their values in long format.

    Overwrites ``SCORE_ARCHIVE`` with one row per record from all snapshots, or the given months.
    The result has one row per record and non-null field, with ``column_name``, ``column_type``, and
    either ``number_value`` or ``text_value``.
    """
    source = _open_snapshots(
        store.spark, root, _resolve_months(store.spark, root, months)
    )
    records = build_catalogue_records(source, schema=None)
    accepted, rejected = records.with_columns(
        {"snapshot_month": extract_file_month(FILE_PATH)}
    ).parse()
    typed_scores = infer_types(accepted, _IDENTITY_COLUMNS)
    with store.commit() as commit:
        commit.replace(QUARANTINE, rejected)
        archive = commit.replace(
            SCORE_ARCHIVE,
            _move_columns_first(typed_scores, *_IDENTITY_COLUMNS),
            by="snapshot_month",
        )

    # Match by position: source columns come first, but may have been renamed to avoid ambiguity.
    source_fields = zip(source.column_names, typed_scores.dtypes, strict=False)
    cells = [
        _build_cell_struct(name, *field)
        for name, field in source_fields
        if name not in ("model", "type")
    ]
    cell_schema = (
        "column_name string, column_type string, number_value double, text_value string"
    )
    exploded_cells = F.inline(F.array(*cells).cast(f"array<struct<{cell_schema}>>"))
    return archive.select("snapshot_month", "type", "model", exploded_cells).where(
        F.isnotnull("number_value") | F.isnotnull("text_value")
    )


def load_history(
    store: ResultStore, root: str, months: Collection[date] | None = None
) -> DataFrame:
    """Load all snapshots, or only the given months, and return the full history table.

    Only the partitions for the loaded months are overwritten, in both history and quarantine.
    """
    months = _resolve_months(store.spark, root, months)
    records = build_catalogue_records(
        _open_snapshots(store.spark, root, months), CORE_SCHEMA
    )
    accepted, rejected = records.with_columns(
        {"snapshot_month": extract_file_month(FILE_PATH)}
    ).parse()
    tables = {
        SCORE_HISTORY: _move_columns_first(
            accepted, "snapshot_month", *_IDENTITY_COLUMNS
        ),
        QUARANTINE: rejected.withColumn(
            "snapshot_month", extract_file_month("file_path")
        ),
    }
    with store.commit() as commit:
        for table_name, df in tables.items():
            commit.replace_partitions(table_name, df, "snapshot_month", months)
    return store.read(SCORE_HISTORY)


def read_latest_snapshot(
    spark: SparkSession, root: str, as_of: date | None = None
) -> DataFrame:
    """Return the latest snapshot up to ``as_of`` (default: today), with its age in months."""
    as_of = as_of or date.today()
    month = find_latest_snapshot(spark, root, as_of)
    files = list_csv_files(spark, get_snapshot_path(root, month)) if month else []
    records = CsvFiles.open(spark, files).records(CORE_SCHEMA)
    snapshot_month = F.lit(month).cast("date")
    metadata_columns = {
        "snapshot_month": snapshot_month,
        "months_behind": calendar_months_between(snapshot_month, F.lit(as_of)),
        "type": file_stem(FILE_PATH),
    }
    return _move_columns_first(
        records.with_columns(metadata_columns).accepted, *metadata_columns
    )


def _resolve_months(
    spark: SparkSession, root: str, months: Collection[date] | None
) -> list[date]:
    if months is None:
        return list_snapshots(spark, root)
    return sorted({month.replace(day=1) for month in months})


def _open_snapshots(
    spark: SparkSession, root: str, months: Collection[date]
) -> CsvFiles:
    files = [
        file
        for m in months
        for file in list_csv_files(spark, get_snapshot_path(root, m))
    ]
    return CsvFiles.open(spark, files)


def _build_cell_struct(header: str, column_name: str, dtype: str) -> Column:
    value = column(column_name)
    is_numeric = F.lit(dtype in ("bigint", "double"))
    return F.struct(
        F.lit(header),
        F.lit(dtype),
        F.when(is_numeric, value).cast("double"),
        F.when(~is_numeric, value).cast("string"),
    )


def _move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(
        *columns, *(column(name) for name in df.columns if name not in columns)
    )
