"""Read sets of CSV files in which every file has its own header.

Given many files, Spark's CSV reader applies one header to all of them by position, and silently
swaps values when the column order differs. Here each record is joined to its own file's header, so
a single scan handles any number of files and layouts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wattledger.errors import InputError
from wattledger.functions.csv_text import (
    count_fields,
    parse_field,
    parse_header,
    is_blank,
    null_if_missing,
    suffix_duplicate_names,
    split_fields,
)
from wattledger.functions.text import file_stem
from wattledger.operators.joins import is_broadcastable, lookup_join
from wattledger.operators.profile import infer_types
from wattledger.operators.reshape import create_empty_df, union_by_name
from wattledger.scratch import materialize
from wattledger.sources.lines import read_text
from wattledger.sources.records import (
    FILE_PATH,
    LINE_ID,
    LINE_TEXT,
    REASON,
    UPLOADED_AT,
    Records,
)
from wattledger.sources.storage import FileStatus, HadoopStorage
from wattledger.sources.warehouse import SCHEMAS, Warehouse

# Maps each top-level folder to the warehouse table that archives its lines.
LINE_TABLES = {
    "energy": "energy_lines",
    "usage": "usage_lines",
    "scores": "score_lines",
}


@dataclass(frozen=True)
class CsvFiles:
    """Raw CSV text from storage or the warehouse archive, represented as two DataFrames.

    ``files`` has ``uri``, ``file_path`` (the display path), ``header_line`` and ``uploaded_at``.
    ``lines`` has ``uri``, ``line_id`` and ``line_text``, with one complete record per row. Lines
    with no matching row in ``files`` are ignored.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        entries: Sequence[FileStatus],
        relative_to: str | None = None,
    ) -> "CsvFiles":
        """Open files in storage, identified by URI or by their path ``relative_to`` a folder."""
        storage, entries = HadoopStorage(spark), [
            entry for entry in entries if entry.size
        ]
        prefix = f"{storage.qualify(relative_to).rstrip('/')}/" if relative_to else ""
        if not entries:
            files = create_empty_df(spark, f"{SCHEMAS['csv_files']}, uri string")
            return cls(
                files,
                create_empty_df(spark, "uri string, line_id bigint, line_text string"),
            )
        uris, options = storage.make_visible(entry.path for entry in entries)
        csv_text = read_text(spark, uris, options)
        metadata = {
            "uri": uris,
            "file_path": [entry.path.removeprefix(prefix) for entry in entries],
            "uploaded_at": [entry.modified_at for entry in entries],
        }
        schema = "uri string, file_path string, uploaded_at timestamp_ntz"
        metadata_df = spark.createDataFrame(pa.table(metadata), schema)
        return cls(
            materialize(csv_text.headers.join(metadata_df, "uri")), csv_text.lines
        )

    @classmethod
    def archived(cls, warehouse: Warehouse, folder: str | None = None) -> "CsvFiles":
        """Open the files in the warehouse archive, optionally limited to one top-level folder."""

        def filter_by_folder(df: DataFrame, name: str) -> DataFrame:
            return df.where(F.col("file_path").startswith(f"{name}/"))

        files = warehouse.table("csv_files").withColumn("uri", F.col("file_path"))
        folders = [folder] if folder else LINE_TABLES
        lines = union_by_name(
            filter_by_folder(warehouse.table(LINE_TABLES[name]), name)
            for name in folders
        )
        return cls(
            filter_by_folder(files, folder) if folder else files,
            lines.withColumnRenamed("file_path", "uri"),
        )

    def where(self, condition: Column) -> "CsvFiles":
        """Filter the files by a condition on the columns of ``files``."""
        return CsvFiles(self.files.where(condition), self.lines)

    @cached_property
    def headers(self) -> DataFrame:
        """``files`` with the array of column names, ``header``, and its length, ``width``."""
        parsed_df = self.files.withColumn("header", parse_header("header_line"))
        return parsed_df.withColumns(
            {"header": suffix_duplicate_names("header"), "width": F.size("header")}
        )

    @cached_property
    def column_names(self) -> list[str]:
        """Distinct column names in order of first occurrence, by file path and then position."""
        names_df = self.headers.select(
            "file_path", F.posexplode("header").alias("position", "name")
        )
        first_seen_df = names_df.groupBy("name").agg(
            F.min(F.struct("file_path", "position")).alias("first")
        )
        return [
            row.name
            for row in sorted(first_seen_df.collect(), key=lambda row: row.first)
        ]

    def require_columns(self, *names: str) -> "CsvFiles":
        """Raise ``InputError`` unless each name has an exact match in at least one header."""
        if missing := [name for name in names if name not in self.column_names]:
            example_path = self.files.agg(F.min("file_path")).first()[0]
            raise InputError(
                f"required column {', '.join(missing)} is absent from {example_path}"
            )
        return self

    def with_file(self, lines: DataFrame, *columns: Column | str) -> DataFrame:
        """Join rows derived from ``lines`` to ``headers``, adding ``file_path`` and ``columns``."""
        metadata_df = self.headers.select("uri", "file_path", *columns)
        return lookup_join(
            lines, metadata_df, "uri", "inner", small=self._has_few_files
        )

    def records(
        self,
        schema: StructType | str | None = None,
        favoured: Sequence[str] = (),
        reserved: Sequence[str] = (),
    ) -> Records:
        """Parse the records, matching schema columns to each file's header by exact name.

        A field is null if it is absent, a missing-value token, or not of its declared type. Without
        a schema, all ``column_names`` and then any other ``favoured`` names are read as strings.
        Records with more fields than their header are rejected. When names differ only in case, the
        favoured one (or else the first) is unchanged. The others get a suffix, as do names that
        collide with ``reserved``.
        """
        if schema is None:
            names = dict.fromkeys([*self.column_names, *favoured])
            schema = StructType([StructField(name, StringType()) for name in names])
        elif isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        schema_names = F.lit(schema.names).cast("array<string>")
        positions = F.transform(
            schema_names, lambda name: F.array_position("header", name) - 1
        )
        values = [
            parse_field(
                F.get("fields", F.col("positions")[index].cast("int")), field.dataType
            )
            for index, field in enumerate(schema)
        ]
        return _as_records(
            self.with_file(
                self._split(), "uploaded_at", "width", positions.alias("positions")
            ),
            F.size("fields"),
            dict(
                zip(
                    _sanitize_column_names(schema.names, favoured, reserved),
                    values,
                    strict=True,
                )
            ),
        )

    def bare_records(self) -> Records:
        """Return metadata-only records, for cheap row counts and field-count validation."""
        lines_df = self.with_file(self._non_blank(), "uploaded_at", "width")
        return _as_records(lines_df, count_fields("line_text"), {})

    def cells(self) -> DataFrame:
        """Explode accepted records to one row per field: ``file_path``, ``position``, ``value``."""
        return (
            self.with_file(self._split(), "width")
            .where(F.size("fields") <= F.col("width"))
            .select(
                "file_path", F.posexplode_outer("fields").alias("position", "value")
            )
            .withColumn("value", null_if_missing("value"))
        )

    @cached_property
    def _has_few_files(self) -> bool:
        return is_broadcastable(self.headers)

    def _non_blank(self) -> DataFrame:
        return self.lines.where(~is_blank("line_text"))

    def _split(self) -> DataFrame:
        return self._non_blank().withColumn("fields", split_fields("line_text"))


def is_csv_name(name: str) -> bool:
    """Return whether a file name has a ``.csv`` extension and is not a dotfile."""
    return name.endswith(".csv") and not name.startswith(".")


def list_csv_files(spark: SparkSession, folder: str) -> list[FileStatus]:
    """List the CSV files in a folder, non-recursively."""
    children = HadoopStorage(spark).children(folder)
    return [
        entry for entry in children if not entry.is_folder and is_csv_name(entry.name)
    ]


def open_file(spark: SparkSession, path: str) -> CsvFiles:
    """Open one CSV file at any URI that Spark can read. The path is literal, not a glob."""
    entry = HadoopStorage(spark).status(path)
    if entry is None or entry.is_folder:
        raise InputError(f"there is no file at {path}")
    if entry.size == 0:
        raise InputError(f"{path} is empty: it has not even a header")
    return CsvFiles.open(spark, [entry])


def open_csv_folder(spark: SparkSession, folder: str) -> CsvFiles:
    """Open the CSV files in a folder, raising ``InputError`` if there are none."""
    entries = list_csv_files(spark, folder)
    if not entries:
        raise InputError(f"there is no CSV file in {folder}")
    return CsvFiles.open(spark, entries)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV file, inferring types if no schema is given. Fail if a record has extra fields."""
    source = open_file(spark, path)
    source.bare_records().require_clean()
    df = source.records(schema).accepted
    return df if schema else infer_types(df)


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType | str | None = None,
    tag_col: str = "type",
) -> DataFrame:
    """Union a folder's CSV files by column name, storing each row's file stem in ``tag_col``."""
    source = open_csv_folder(spark, folder)
    source.bare_records().require_clean()
    df = source.records(schema).with_columns({tag_col: file_stem(FILE_PATH)}).accepted
    return df if schema else infer_types(df, keep_text=[tag_col])


def _as_records(
    lines_df: DataFrame, n_fields: Column, values: dict[str, Column]
) -> Records:
    metadata = {
        FILE_PATH: F.col("file_path"),
        UPLOADED_AT: F.col("uploaded_at"),
        LINE_ID: F.col("line_id"),
        LINE_TEXT: F.col("line_text"),
        REASON: F.when(n_fields > F.col("width"), "over_long"),
    }
    return Records(
        lines_df.select(*(c.alias(name) for name, c in (values | metadata).items()))
    )


def _sanitize_column_names(
    names: Sequence[str], favoured: Sequence[str], reserved: Sequence[str]
) -> list[str]:
    """Make column names non-empty and case-insensitively unique so Spark can resolve them."""
    used_names = {"", *map(str.lower, [*favoured, *reserved])}
    sanitized = []
    for position, name in enumerate(names):
        while name not in favoured and name.lower() in used_names:
            name = f"{name}_c{position}"
        used_names.add(name.lower())
        sanitized.append(name)
    return sanitized
