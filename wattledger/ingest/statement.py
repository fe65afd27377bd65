"""Build each site's monthly energy and emissions statement from the raw files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.functions.columns import column
from wattledger.functions.csv_text import try_cast_text
from wattledger.functions.dates import month_start, valid_day
from wattledger.functions.identifiers import has_multiple_slashes
from wattledger.functions.measures import non_negative, total
from wattledger.ingest import QUARANTINE
from wattledger.operators.reshape import union_by_name
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.benchmark.snapshot import compute_model_rates, split_models
from wattledger.plans.energy.pricing import estimate_energy
from wattledger.sinks.store import ResultStore
from wattledger.sources.csv import CsvFiles, open_file, open_csv_folder
from wattledger.sources.records import FILE_PATH, Records
from wattledger.sources.snapshots import get_snapshot_path

STATEMENT = "footprint_statement"

_ENERGY_FIELDS = "site string, read_on string, kwh double, co2_g_per_kwh double"
_USAGE_FIELDS = "site string, Date string, Model string, requests bigint"
_SCORE_FIELDS = "model string, score double"


def write_statement(
    store: ResultStore,
    energy_path: str,
    usage_path: str,
    scores_root: str,
    month: date,
    rules: AliasRules | None = None,
) -> DataFrame:
    """Write and return estimated model energy and metered energy per site and month.

    Model energy is estimated from the benchmark snapshot for ``month``. Both values are converted
    to emissions using ``intensity``, the site's kWh-weighted mean carbon intensity for each month.
    Exact duplicates within a file are removed, as are records without a site or a valid date.
    Rejected records are quarantined, and a rerun overwrites both tables.
    """
    spark = store.spark
    energy_file = open_file(spark, energy_path)
    usage_file = open_file(spark, usage_path)
    score_files = open_csv_folder(spark, get_snapshot_path(scores_root, month))
    rules = rules or AliasRules.starter(spark)

    energy = _parse_with_digest(energy_file, _ENERGY_FIELDS).parse()
    usage = _parse_with_digest(usage_file, _USAGE_FIELDS).parse()
    score_records = _parse_with_digest(score_files, _SCORE_FIELDS)
    scores = score_records.reject(
        has_multiple_slashes("model"), "several_slashes"
    ).parse()

    rates = compute_model_rates(split_models(scores.accepted.distinct()), rules)
    estimated = estimate_energy(usage.accepted.distinct(), rules, rates).select(
        "site",
        F.col("Date").alias("day"),
        non_negative("requests").alias("requests"),
        "rate",
        "wh",
    )
    metered = energy.accepted.distinct().select(
        "site",
        F.col("read_on").alias("day"),
        *(non_negative(name).alias(name) for name in ("kwh", "co2_g_per_kwh")),
    )
    with store.commit() as commit:
        commit.replace(
            QUARANTINE,
            union_by_name(parsed.rejected for parsed in (energy, usage, scores)),
        )
        return commit.replace(
            STATEMENT, _aggregate_by_site_and_month(union_by_name([estimated, metered]))
        )


def _parse_with_digest(source: CsvFiles, schema_ddl: str) -> Records:
    """Cast the schema's fields and add a deduplication ``digest`` of the path and all fields."""
    schema = StructType.fromDDL(schema_ddl)
    records = source.records(favoured=schema.names)
    hash_input = F.array(F.col(FILE_PATH), *map(column, records.accepted.columns))
    typed_columns = {
        field.name: try_cast_text(field.name, field.dataType) for field in schema
    }
    return records.select(
        typed_columns | {"digest": F.unhex(F.sha2(F.to_json(hash_input), 256))}
    )


def _aggregate_by_site_and_month(df: DataFrame) -> DataFrame:
    kwh = F.col("kwh")
    co2_g_per_kwh = F.col("co2_g_per_kwh")
    intensity = F.col("intensity")
    total_weight = F.sum(F.when(co2_g_per_kwh.isNotNull(), kwh))
    return (
        df.withColumn("month", month_start(valid_day("day")))
        .dropna(subset=["site", "month"])
        .groupBy("site", "month")
        .agg(
            total("requests").alias("requests"),
            total(F.when(F.isnotnull("rate"), F.col("requests"))).alias(
                "scored_requests"
            ),
            (total("wh") / 1000).alias("model_kwh"),
            total(kwh).alias("metered_kwh"),
            F.try_divide(F.sum(kwh * co2_g_per_kwh), total_weight).alias("intensity"),
        )
        .withColumns(
            {
                f"{kind}_co2_g": F.col(f"{kind}_kwh") * intensity
                for kind in ("model", "metered")
            }
        )
    )
