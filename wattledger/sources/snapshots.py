"""Monthly benchmark downloads: one folder per month, one CSV file per task."""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.functions.columns import ColumnOrName, column
from wattledger.sources.csv import list_csv_files, read_csv_folder
from wattledger.sources.storage import HadoopStorage

FOLDER_PREFIX = "energy_score_data"
NAMING_CONVENTION = f"{FOLDER_PREFIX}_MM_YY"
_FOLDER_NAME_PATTERN = rf"{FOLDER_PREFIX}_(0[1-9]|1[0-2])_([0-9][0-9])"


def get_snapshot_path(root: str, month: date) -> str:
    """Return the path of a month's snapshot folder."""
    return f"{root}/{FOLDER_PREFIX}_{month:%m_%y}"


def parse_folder_name(name: str) -> date | None:
    """Parse the month from a folder name, or return ``None`` if it breaks the naming convention."""
    match = re.fullmatch(_FOLDER_NAME_PATTERN, name)
    return date(2000 + int(match[2]), int(match[1]), 1) if match else None


def extract_folder_month(name: ColumnOrName) -> Column:
    """Parse the month from a column of folder names, like :func:`parse_folder_name`."""
    name = column(name)
    first_day = F.regexp_replace(name, _FOLDER_NAME_PATTERN, "20$2-$1-01").try_cast(
        "date"
    )
    return F.when(name.rlike(rf"\A{_FOLDER_NAME_PATTERN}\z"), first_day)


def extract_file_month(path: ColumnOrName) -> Column:
    """Return the month of a file's parent folder, or null if it is not a snapshot folder."""
    return extract_folder_month(
        F.substring_index(F.substring_index(column(path), "/", -2), "/", 1)
    )


def list_snapshots(spark: SparkSession, root: str) -> list[date]:
    """List the months that have a validly named folder under ``root``, oldest first."""
    return sorted(
        filter(None, map(parse_folder_name, HadoopStorage(spark).names(root)))
    )


def find_latest_snapshot(spark: SparkSession, root: str, as_of: date) -> date | None:
    """Return the latest month on or before ``as_of`` whose folder contains a CSV file."""
    months = (
        month for month in reversed(list_snapshots(spark, root)) if month <= as_of
    )
    return next(
        (m for m in months if list_csv_files(spark, get_snapshot_path(root, m))), None
    )


def read_snapshot(
    spark: SparkSession, root: str, month: date, schema: StructType | str | None = None
) -> DataFrame:
    """Read one month's files, with the file stem in ``type``. Other months are not accessed."""
    return read_csv_folder(spark, get_snapshot_path(root, month), schema)
