"""Profile and load the energy file, a single CSV of meter readings."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.ingest import QUARANTINE
from wattledger.operators.profile import build_profile_from_count
from wattledger.operators.reshape import union_by_name
from wattledger.sinks.store import ResultStore
from wattledger.sources.csv import CsvFiles, open_file

logger = logging.getLogger(__name__)

ENERGY = "energy"
ENERGY_SCHEMA = (
    "site string, meter_id string, year bigint, read_on string, kwh double, renewable boolean,"
    " co2_g_per_kwh bigint, estimated string, rack string, spare double, note string"
)


def profile_file(store: ResultStore, path: str) -> DataFrame:
    """Return the column names and shape of any CSV file.

    Records with too many fields are quarantined and excluded from the row count.
    """
    source = open_file(store.spark, path)
    n_rows, rejected_df = source.bare_records().tally()
    if n_rejected := store.save(QUARANTINE, rejected_df).count():
        logger.warning(
            "%s has %d over-long records; see %s", path, n_rejected, store.path
        )
    return build_profile_from_count(store.spark, source.column_names, n_rows)


def load_energy_file(store: ResultStore, path: str) -> DataFrame:
    """Parse the file with ``ENERGY_SCHEMA``, then overwrite and return the energy table."""
    accepted_df, rejected_df = (
        open_file(store.spark, path).records(ENERGY_SCHEMA).parse()
    )
    with store.commit() as commit:
        commit.replace(QUARANTINE, rejected_df)
        return commit.replace(ENERGY, accepted_df)


def union_energy_sources(readings_df: DataFrame, energy_file: CsvFiles) -> DataFrame:
    """Union the meter table with the energy file, tagging each row with its ``source``."""
    # The table stores carbon intensity as a double, so widen the file's type to keep fractions.
    schema = ENERGY_SCHEMA.replace("co2_g_per_kwh bigint", "co2_g_per_kwh double")
    sources = {"table": readings_df, "file": energy_file.records(schema).accepted}
    return union_by_name(
        df.select(F.lit(name).alias("source"), "*") for name, df in sources.items()
    )
