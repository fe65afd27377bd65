"""End-to-end monthly pipeline, from raw files to enriched usage."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.dates import parse_timestamp
from wattledger.ingest import QUARANTINE, SCORE_COLUMNS, USAGE_COLUMNS
from wattledger.ingest.scores import SCORE_CATALOGUE, build_catalogue_records
from wattledger.ingest.usage import EXPORT_SCHEMA, EXPORT_TO_LOG_COLUMNS
from wattledger.operators.profile import build_profile_from_count, infer_types
from wattledger.plans.aliases.rules import AliasRules
from wattledger.plans.linking.enrichment import enrich_usage
from wattledger.plans.usage.freshness import compute_freshness
from wattledger.plans.usage.versions import with_parsed_date
from wattledger.sinks.store import ResultStore
from wattledger.sources.csv import CsvFiles, open_file, open_csv_folder
from wattledger.sources.snapshots import get_snapshot_path

logger = logging.getLogger(__name__)

ENERGY_PROFILE = "energy_profile"
ENRICHED_USAGE = "enriched_usage"
RUN_SUMMARY = "run_summary"

# Identifier columns stay strings even if all their values look numeric.
_TEXT_COLUMNS = ("model", "task", "hf_url", "type", "company", "model_name")


def link_files(
    store: ResultStore,
    usage_path: str,
    scores_root: str,
    month: date,
    rules: AliasRules,
) -> DataFrame:
    """Join a usage export to one month's benchmark files, using their declared schemas.

    Rejected records from both inputs are written to the store's quarantine table.
    """
    usage_file, score_files = _open_inputs(store.spark, usage_path, scores_root, month)
    parsed_usage = usage_file.records(EXPORT_SCHEMA).parse()
    parsed_scores = build_catalogue_records(score_files).parse()
    store.save(QUARANTINE, parsed_usage.rejected.unionByName(parsed_scores.rejected))
    enriched_df = enrich_usage(parsed_usage.accepted, parsed_scores.accepted, rules)
    return with_parsed_date(enriched_df.withColumnsRenamed(EXPORT_TO_LOG_COLUMNS))


def run_month(
    store: ResultStore,
    energy_path: str,
    usage_path: str,
    scores_root: str,
    month: date,
    rules: AliasRules | None = None,
    as_of: date | None = None,
    date_formats: Sequence[str] = (),
    own_urls: bool = False,
) -> DataFrame:
    """Profile the energy file, union the scores, join usage to them and check usage freshness.

    Only ``Model`` and ``Date`` are required in the usage file, and ``model`` in the score files;
    other columns pass through with inferred types. Stale data logs a warning rather than failing.
    All outputs are published in one commit, including the single-row summary that is returned.
    ``rules`` defaults to the built-in alias rules, and ``as_of`` to today.

    Dates must be in ISO format or one of ``date_formats``. Rows are matched to benchmarks only
    through alias rules, unless ``own_urls`` also enables matching on the row's own ``HF_URL``. The
    ``has_score`` column flags matched rows; underscores are appended to its name if it collides
    with an input column.
    """
    spark = store.spark
    energy_file = open_file(spark, energy_path)
    usage_file, score_files = _open_inputs(spark, usage_path, scores_root, month)
    rules = rules or AliasRules.starter(spark)

    n_readings, rejected_readings_df = energy_file.bare_records().tally()
    date_columns = {"Date": parse_timestamp("Date", date_formats)}
    usage_df, rejected_usage_df = (
        usage_file.records(favoured=USAGE_COLUMNS).with_columns(date_columns).parse()
    )
    scores_df, rejected_scores_df = build_catalogue_records(
        score_files, schema=None
    ).parse()
    flag_column = "has_score"
    while flag_column in map(str.lower, usage_df.columns + scores_df.columns):
        flag_column += "_"

    with store.commit() as commit:
        commit.replace(
            ENERGY_PROFILE,
            build_profile_from_count(spark, energy_file.column_names, n_readings),
        )
        catalogue_df = commit.replace(
            SCORE_CATALOGUE, infer_types(scores_df, _TEXT_COLUMNS)
        )
        flagged_scores_df = catalogue_df.withColumn(flag_column, F.lit(True))
        joined_df = enrich_usage(
            infer_types(usage_df, _TEXT_COLUMNS),
            flagged_scores_df,
            rules,
            own_urls=own_urls,
        )
        enriched_df = commit.replace(
            ENRICHED_USAGE, joined_df.withColumn(flag_column, F.isnotnull(flag_column))
        )
        rejected_df = commit.replace(
            QUARANTINE,
            rejected_readings_df.union(rejected_usage_df).union(rejected_scores_df),
        )
        metrics_df = compute_freshness(usage_df, "Date", as_of).select(
            F.lit(n_readings).cast("long").alias("energy_rows"),
            F.lit(len(energy_file.column_names)).alias("energy_columns"),
            _row_count(usage_df).alias("usage_rows"),
            _row_count(catalogue_df).alias("score_rows"),
            _row_count(rejected_df).alias("rejected_records"),
            _row_count(enriched_df).alias("enriched_rows"),
            _row_count(enriched_df.where(~F.col(flag_column))).alias("unmatched_rows"),
            "is_stale",
            "message",
        )
        summary_df = commit.replace(RUN_SUMMARY, metrics_df)

    summary_row = summary_df.first()
    logger.info(
        "%s: %d rows of %s",
        energy_path,
        summary_row.energy_rows,
        energy_file.column_names,
    )
    if summary_row.is_stale:
        logger.warning(summary_row.message)
    return summary_df


def _open_inputs(
    spark: SparkSession, usage_path: str, scores_root: str, month: date
) -> tuple[CsvFiles, CsvFiles]:
    return (
        open_file(spark, usage_path).require_columns(*USAGE_COLUMNS),
        open_csv_folder(spark, get_snapshot_path(scores_root, month)).require_columns(
            *SCORE_COLUMNS
        ),
    )


def _row_count(df: DataFrame) -> Column:
    return df.agg(F.count("*")).scalar()
