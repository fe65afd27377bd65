"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from wattledger.errors import InputError
from wattledger.sources.storage import literal_path

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        if root is None and not sc.master.startswith("local"):
            raise InputError(
                f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="wattledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` eagerly and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet, which is smaller than a checkpoint and allows scan pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))
