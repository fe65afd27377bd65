"""CSV export of resolved usage for downstream tools."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wattledger.errors import DataQualityError
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.usage.versions import with_calendar
from wattledger.sinks.store import ResultStore

CSV_EXPORT = "resolved_usage_csv"
EXPORTED_COLUMNS = (
    "usage_id",
    "month",
    "usage_date",
    "model",
    "team",
    "requests",
    "note",
    "task",
    "hf_url",
    "aie_name",
)


def export_resolved(
    store: ResultStore, usage: DataFrame, rules: AliasRules
) -> DataFrame:
    """Write resolved usage as CSV partitioned by month, and return the data as read back.

    Undated rows get their own partition. The export replaces the previous one only if the row
    count read back matches the input. Its directories are ``store.folders(CSV_EXPORT)``.
    """
    input_metrics = Observation()
    observed_df = usage.observe(input_metrics, F.count("*").alias("n_rows"))
    resolved_df = rules.resolve(with_calendar(observed_df)).select(*EXPORTED_COLUMNS)
    with store.commit() as commit:
        commit.replace(CSV_EXPORT, resolved_df, by="month", file_format="csv")
        n_read = commit.read(CSV_EXPORT).count()
        # Spark reports no observed metrics for empty input and double-counts rows of rerun tasks,
        # so count the input directly before rejecting the export.
        if n_read == 0 or n_read != input_metrics.get["n_rows"]:
            n_input = usage.count()
            if n_read != n_input:
                raise DataQualityError(
                    f"{n_input} rows were exported, but {n_read} read back"
                )
    return store.read(CSV_EXPORT)
