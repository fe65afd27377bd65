"""A store for job output with atomic multi-table commits.

Spark's overwrite mode deletes a table before its replacement exists, and cannot replace a table
that it is reading. Here every write goes to a new directory, and a small versioned manifest then
records which directories are current::

    <output>/<table>/write_id=w<uuid>/[month=<value>/]part-<id>.parquet
    <output>/_commits/0000000007.json

If a job stops before its manifest is written, none of its changes are visible to readers. The
manifest also stores the job's progress (files loaded, months finished, the last micro-batch), so
data and progress stay consistent. A store supports one writer at a time. Nothing is ever deleted;
:meth:`ResultStore.superseded` lists what a retention policy may remove.
"""

import copy
import json
import logging
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.errors import InputError
from wattledger.functions.columns import ColumnOrName, column
from wattledger.operators.reshape import create_empty_df
from wattledger.scratch import new_scratch_path
from wattledger.sources.storage import HadoopStorage, literal_path

logger = logging.getLogger(__name__)

PartitionValue = date | int | None

_MAX_PARTITIONS_WITHOUT_SHUFFLE = 4
_SALT_BUCKETS = 4
_FORMAT_OPTIONS = {
    "parquet": {},
    # RFC 4180 quoting with no trimming. Nulls and empty strings are both written as empty fields.
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "emptyValue": "",
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def list_partition_values(df: DataFrame, by: ColumnOrName) -> list[PartitionValue]:
    """Collect a partition column's distinct values. The result is small: one per directory."""
    return [row[0] for row in df.select(by).distinct().collect()]


class _Manifest:
    """A view of the tables and job progress recorded in one manifest."""

    def __init__(
        self, spark: SparkSession, path: str, manifest: dict[str, Any]
    ) -> None:
        self.spark = spark
        self.path = path
        self._manifest = manifest

    @property
    def progress(self) -> dict[str, Any]:
        """The job's progress metadata, as JSON-serializable values."""
        return self._manifest["progress"]

    def has(self, name: str) -> bool:
        """Return whether the table exists in the manifest."""
        return name in self._manifest["tables"]

    def folders(self, name: str) -> list[str]:
        """Return the directories containing a table's current data files."""
        return [
            f"{self.path}/{name}/{folder}" for folder in self._table(name)["folders"]
        ]

    def read(
        self, name: str, partitions: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Read a snapshot of a table or selected partitions. Later commits do not affect it."""
        table = self._table(name)
        folders = (
            table["folders"]
            if partitions is None
            else _find_partition_folders(table, partitions)
        )
        return self._load(name, folders)

    def read_like(
        self,
        name: str,
        template: DataFrame,
        partitions: Collection[PartitionValue] | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but treat a missing table as empty, with the template's schema."""
        return self.read(name, partitions) if self.has(name) else template.limit(0)

    def _table(self, name: str) -> dict[str, Any]:
        if not self.has(name):
            raise InputError(f"{self.path} holds no table named {name!r}")
        return self._manifest["tables"][name]

    def _load(self, name: str, folders: list[str]) -> DataFrame:
        table = self._table(name)
        root = f"{self.path}/{name}"
        schema = StructType.fromJson(table["schema"])
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = [literal_path(f"{root}/{folder}") for folder in folders]
        options = _FORMAT_OPTIONS[table["format"]]
        df = self.spark.read.load(
            paths, table["format"], schema, basePath=root, **options
        )
        return df.select(*map(column, schema.names))


class Commit(_Manifest):
    """Staged changes, visible only to this commit's reads. Each write returns the rows written."""

    def replace(
        self,
        name: str,
        df: DataFrame,
        by: str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite a table with ``df``, optionally partitioned by the date or integer ``by``."""
        return self._write(
            name, _repartition_for_write(df, by), by, file_format, kept=[]
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        by: str | None = None,
        partitions: Collection[PartitionValue] | None = None,
    ) -> DataFrame:
        """Append rows, creating the table if needed. Passing ``partitions`` can avoid a shuffle."""
        return self._write(
            name,
            _repartition_for_write(df, by, partitions),
            by,
            "parquet",
            self._kept(name, df, by),
        )

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        by: str,
        partitions: Collection[PartitionValue],
        in_place: bool = False,
    ) -> DataFrame:
        """Overwrite the given partitions with ``df``, clearing those for which it has no rows.

        Set ``in_place`` to skip the shuffle when each task already holds rows of few partitions.
        """
        kept = self._kept(name, df, by, partitions)
        return self._write(
            name,
            df if in_place else _repartition_for_write(df, by, partitions),
            by,
            "parquet",
            kept,
        )

    def _kept(
        self,
        name: str,
        df: DataFrame,
        by: str | None,
        replaced_partitions: Collection[PartitionValue] = (),
    ) -> list[str]:
        """Check that schema, partitioning and format match, and return the directories to keep."""
        if not self.has(name):
            return []
        table = self._table(name)
        schema = StructType.fromJson(table["schema"])
        stored_dtypes = {field.name: field.dataType.simpleString() for field in schema}
        if (stored_dtypes, table["by"], table["format"]) != (
            dict(df.dtypes),
            by,
            "parquet",
        ):
            raise InputError(
                f"the new rows of {name!r} are not laid out like the stored ones"
            )
        return sorted(
            set(table["folders"])
            - set(_find_partition_folders(table, replaced_partitions))
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        by: str | None,
        file_format: str,
        kept: list[str],
    ) -> DataFrame:
        write_folder = f"write_id=w{uuid.uuid4().hex}"
        target_path = f"{self.path}/{name}/{write_folder}"
        df.write.save(
            target_path, file_format, partitionBy=by, **_FORMAT_OPTIONS[file_format]
        )
        new_folders = [write_folder]
        if by:
            children = HadoopStorage(self.spark).names(target_path)
            new_folders = [
                f"{write_folder}/{child}"
                for child in children
                if child.startswith(f"{by}=")
            ]
        self._manifest["tables"][name] = {
            "schema": df.schema.jsonValue(),
            "format": file_format,
            "by": by,
            "folders": kept + new_folders,
        }
        return self._load(name, new_folders)


class ResultStore(_Manifest):
    """A table store at ``path``, which defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self._storage = HadoopStorage(spark)
        if not path:
            path = new_scratch_path(spark, "results")
            logger.info("No output folder was given; the job's tables go to %s", path)
        path = self._storage.qualify(str(path))
        filenames = self._storage.names(f"{path}/_commits")
        self.version = max(
            (int(n.split(".")[0]) for n in filenames if n.endswith(".json")), default=0
        )
        manifest = {"tables": {}, "progress": {}}
        if self.version:
            lines = self._storage.read_lines(_manifest_path(path, self.version))
            manifest = json.loads("".join(lines))
        super().__init__(spark, path, manifest)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Stage changes and commit them atomically if the block exits without an error."""
        manifest = copy.deepcopy(self._manifest)
        yield Commit(self.spark, self.path, manifest)
        version = self.version + 1
        self._storage.create(_manifest_path(self.path, version), json.dumps(manifest))
        self.version, self._manifest = version, manifest

    def save(self, name: str, df: DataFrame, by: str | None = None) -> DataFrame:
        """Overwrite one table in its own commit and return the stored table."""
        with self.commit() as commit:
            commit.replace(name, df, by)
        return self.read(name)

    def compact(
        self, name: str, partitions: Collection[PartitionValue] | None = None
    ) -> None:
        """Rewrite a table or selected partitions to compact the files left by repeated appends."""
        table = self._table(name)
        df = self.read(name, partitions)
        with self.commit() as commit:
            if partitions is None:
                commit.replace(name, df, table["by"], table["format"])
            else:
                commit.replace_partitions(name, df, table["by"], partitions)

    def superseded(self, name: str) -> list[str]:
        """List a table's write directories that were fully replaced or never committed."""
        referenced = {
            folder.partition("/")[0] for folder in self._table(name)["folders"]
        }
        unreferenced = sorted(
            set(self._storage.names(f"{self.path}/{name}")) - referenced
        )
        return [
            f"{self.path}/{name}/{child}"
            for child in unreferenced
            if child.startswith("write_id=")
        ]


def _manifest_path(store_path: str, version: int) -> str:
    return f"{store_path}/_commits/{version:010d}.json"


def _repartition_for_write(
    df: DataFrame, by: str | None, partitions: Collection[PartitionValue] | None = None
) -> DataFrame:
    """Rebalance rows by the partition column, unless each task would already write few files.

    Salting spreads a hot partition over a few buckets, and adaptive execution splits any that are
    still large. The salt includes the source partition id, so even duplicate rows are distributed.
    """
    if by is None or (
        partitions is not None and len(partitions) <= _MAX_PARTITIONS_WITHOUT_SHUFFLE
    ):
        return df
    salt = F.pmod(
        F.hash(column(df.columns[0]), F.spark_partition_id()), F.lit(_SALT_BUCKETS)
    )
    return df.withColumn("_lane", salt).hint("rebalance", by, "_lane").drop("_lane")


def _find_partition_folders(
    table: dict[str, Any], partitions: Collection[PartitionValue]
) -> list[str]:
    """Return the table's directories that match the given partition values."""
    encoded_values = {
        "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
        for value in partitions
    }
    return [
        folder
        for folder in table["folders"]
        if folder.rpartition("=")[2] in encoded_values
    ]
