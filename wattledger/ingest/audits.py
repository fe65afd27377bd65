"""Pre-load audits of raw files: column types, structure, naming and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.csv_text import count_fields, inferred_type, is_blank
from wattledger.functions.measures import zero_if_null, total
from wattledger.functions.text import file_stem, last_segment
from wattledger.ingest import SCORE_COLUMNS, USAGE_COLUMNS
from wattledger.sources.csv import CsvFiles
from wattledger.sources.snapshots import extract_folder_month

REQUIRED_COLUMNS = {"usage": USAGE_COLUMNS, "scores": SCORE_COLUMNS}


def infer_column_types(source: CsvFiles) -> DataFrame:
    """Infer each column's type and count its non-null and missing values, per file."""
    columns_df = source.headers.select(
        "file_path", F.posexplode("header").alias("position", "column_name")
    )
    stats_df = (
        source.cells()
        .groupBy("file_path", "position")
        .agg(
            inferred_type("value").alias("inferred_type"),
            F.count("value").alias("n_values"),
            F.count("*").alias("n_fields"),
        )
    )
    # Every record has a first field, so the largest per-column count is the file's record count.
    n_records = zero_if_null(F.max("n_fields").over(Window.partitionBy("file_path")))
    return columns_df.join(stats_df, ["file_path", "position"], "left").select(
        *columns_df.columns,
        F.coalesce("inferred_type", F.lit("double")).alias("inferred_type"),
        zero_if_null("n_values").alias("n_values"),
        (n_records - zero_if_null("n_values")).alias("n_missing"),
    )


def check_structure(source: CsvFiles) -> DataFrame:
    """Report structural problems in each file.

    Counts blank lines, duplicate lines and lines with too few or too many fields, and lists
    missing required columns.
    """
    n_fields = F.when(~is_blank("line_text"), count_fields("line_text"))
    distinct_lines_df = (
        source.lines.groupBy("uri", "line_text")
        .count()
        .select("uri", "count", n_fields.alias("n_fields"))
    )
    n_fields = F.col("n_fields")
    n_occurrences = F.col("count")
    counts_df = (
        source.with_file(distinct_lines_df, "width")
        .groupBy("file_path")
        .agg(
            total(n_occurrences).alias("n_lines"),
            total(F.when(n_fields.isNull(), n_occurrences)).alias("n_blank"),
            total(F.when(n_fields < F.col("width"), n_occurrences)).alias("n_short"),
            total(F.when(n_fields > F.col("width"), n_occurrences)).alias("n_long"),
            total(F.when(n_fields.isNotNull(), n_occurrences - 1)).alias("n_repeated"),
        )
    )
    required_columns = F.coalesce(
        *(
            F.when(F.col("file_path").startswith(f"{folder}/"), F.lit(sorted(names)))
            for folder, names in REQUIRED_COLUMNS.items()
        ),
        F.array(),
    )
    missing_columns = F.array_except(required_columns, "header").alias("absent_columns")
    is_loadable = (F.size("absent_columns") == 0) & (F.col("n_long") == 0)
    return (
        source.headers.select("file_path", missing_columns)
        .join(counts_df, "file_path", "left")
        .fillna(0)
        .select(*counts_df.columns, "absent_columns", is_loadable.alias("is_loadable"))
    )


def check_naming(source: CsvFiles) -> DataFrame:
    """Check that each file under ``scores/`` has a loadable path, and count its records."""
    record_counts_df = source.lines.where(~is_blank("line_text")).groupBy("uri").count()
    return source.files.join(record_counts_df, "uri", "left").select(
        "file_path",
        file_stem("file_path").alias("stem"),
        _snapshot_month().alias("snapshot_month"),
        _naming_status().alias("status"),
        zero_if_null("count").alias("n_records"),
    )


def detect_schema_drift(source: CsvFiles) -> DataFrame:
    """Compare each upload's schema with the previous upload for the same task.

    Reports columns that were added, removed, moved, or changed between numeric and non-numeric.
    """
    uploads = source.where(_naming_status() == "ok")
    snapshot_window = Window.partitionBy("type").orderBy("snapshot_month")
    comparisons_df = (
        uploads.files.select(
            "file_path",
            file_stem("file_path").alias("type"),
            _snapshot_month().alias("snapshot_month"),
        )
        .select(
            "type",
            "snapshot_month",
            F.lag("snapshot_month").over(snapshot_window).alias("previous_month"),
            F.array(F.lag("file_path").over(snapshot_window), "file_path").alias(
                "compared"
            ),
        )
        .where(F.col("previous_month").isNotNull())
        .select("*", F.posexplode("compared").alias("side", "file_path"))
    )
    is_old = F.col("side") == 0
    position = F.col("position")
    is_numeric = F.col("inferred_type").isin("bigint", "double")
    is_same_position = F.col("old_position").eqNullSafe(F.col("new_position"))
    return (
        comparisons_df.join(infer_column_types(uploads), "file_path")
        .groupBy("type", "snapshot_month", "column_name", "previous_month")
        .agg(
            F.max(F.when(is_old, position)).alias("old_position"),
            F.max(F.when(~is_old, position)).alias("new_position"),
            F.max(F.when(is_old, is_numeric)).alias("was_numeric"),
            F.max(F.when(~is_old, is_numeric)).alias("is_numeric"),
        )
        .where(
            ~(is_same_position & F.col("was_numeric").eqNullSafe(F.col("is_numeric")))
        )
    )


def _snapshot_month() -> Column:
    return extract_folder_month(F.regexp_extract("file_path", "^scores/([^/]*)/", 1))


def _naming_status() -> Column:
    file_name = last_segment("file_path")
    return (
        F.when(_snapshot_month().isNull(), "bad_folder")
        .when(F.size(F.split("file_path", "/")) > 3, "nested")
        .when(file_name.startswith("."), "hidden")
        .when(~file_name.endswith(".csv"), "not_csv")
        .otherwise("ok")
    )
