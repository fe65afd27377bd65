"""File ingestion jobs that run on the raw files archived in the warehouse at ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.ingest import audits, energy, usage
from wattledger.operators.profile import infer_types
from wattledger.sinks.store import ResultStore
from wattledger.sources.csv import CsvFiles
from wattledger.sources.warehouse import Warehouse

ENERGY_FILE = "energy/site_energy.csv"


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every raw file from a full scan of its values."""
    return audits.infer_column_types(CsvFiles.archived(Warehouse(spark, data_dir)))


def csv_typed_table(
    spark: SparkSession, data_dir: str, file_path: str = ENERGY_FILE
) -> DataFrame:
    """Read one raw file as a table with inferred types and missing values as nulls."""
    records = _open_archived_file(Warehouse(spark, data_dir), file_path).records()
    return infer_types(records.parse().accepted)


def csv_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the required columns and record structure of every raw file."""
    return audits.check_structure(CsvFiles.archived(Warehouse(spark, data_dir)))


def snapshot_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check benchmark uploads against the naming convention."""
    return audits.check_naming(CsvFiles.archived(Warehouse(spark, data_dir), "scores"))


def score_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between consecutive uploads of each benchmark file."""
    return audits.detect_schema_drift(
        CsvFiles.archived(Warehouse(spark, data_dir), "scores")
    )


def energy_sources_union(
    spark: SparkSession, data_dir: str, file_path: str = ENERGY_FILE
) -> DataFrame:
    """Union the meter table and the energy file by column name."""
    warehouse = Warehouse(spark, data_dir)
    readings = warehouse.table("energy_readings")
    return energy.union_energy_sources(
        readings, _open_archived_file(warehouse, file_path)
    )


def usage_exports_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert usage exports into the history table, initialized from the log on the first run."""
    warehouse = Warehouse(spark, data_dir)
    store = ResultStore(spark, output_dir)
    usage.initialize_history(store, warehouse.table("usage_log"))
    is_export = F.col("file_path").rlike(r"\Ausage/[^./][^/]*\.csv\z")
    return usage.upsert_exports(
        store, CsvFiles.archived(warehouse, "usage").where(is_export)
    )


def _open_archived_file(warehouse: Warehouse, file_path: str) -> CsvFiles:
    archive = CsvFiles.archived(warehouse)
    matches_path = F.col("uri") == file_path
    return CsvFiles(
        archive.files.where(matches_path), archive.lines.where(matches_path)
    )
