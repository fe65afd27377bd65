"""The Parquet tables that the reports read, with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.storage import literal_path

SCHEMAS = {
    "usage_log": (
        "usage_id bigint, usage_date string, model string, user_id bigint, team string,"
        " site string, requests bigint, tokens bigint, task string, note string,"
        " exported_at timestamp_ntz"
    ),
    "alias_rules": "model string, task string, hf_url string",
    "rule_edits": (
        "edit_id bigint, model string, task string, hf_url string, is_delete boolean,"
        " edited_at timestamp_ntz"
    ),
    "model_scores": (
        "score_id bigint, snapshot_month date, score_type string, model string, score double,"
        " stars bigint, note string"
    ),
    "model_cards": "model string, base_model string, task string, params_b double, weight_bits int",
    "energy_readings": (
        "reading_id bigint, meter_id bigint, site string, read_at timestamp_ntz, kwh double,"
        " renewable boolean, co2_g_per_kwh double"
    ),
    "csv_files": "file_path string, header_line string, uploaded_at timestamp_ntz",
    "energy_lines": "line_id bigint, file_path string, line_text string",
    "usage_lines": "line_id bigint, file_path string, line_text string",
    "score_lines": "line_id bigint, file_path string, line_text string",
}

MAX_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class Warehouse:
    """A location that stores each table as ``<name>.parquet``, a file or a folder of files."""

    spark: SparkSession
    location: str

    def table(self, name: str) -> DataFrame:
        """Read a full table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            self._pattern(f"{name}.parquet")
        )

    def stream(self, name: str, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Read a table as a file stream. A backlog is processed in size-limited micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        if literal_path(str(self.location)) != str(self.location):
            # Glob characters in the path would make Spark read a batch's files several times.
            reader = reader.option("recursiveFileLookup", True)
        # A streaming source path must be a folder or a glob, and only a glob can match one file.
        return reader.parquet(self._pattern(f"{{{name}.parquet}}"))

    def _pattern(self, child: str) -> str:
        return f"{literal_path(str(self.location))}/{child}"
