"""Holdout splitting and stratified sampling of classifier training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.errors import InputError
from wattledger.llm.documents import empty_if_null
from wattledger.scratch import materialize

FOLDS = 5
MAX_LABELS = 1000
TRAINING_TASKS = 6


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% evaluation holdout. Null ids are never held out."""
    checksum = F.crc32(doc_id.cast("string").cast("binary"))
    return F.coalesce(checksum % FOLDS == 0, F.lit(False))


def sample_per_label(df: DataFrame, rows_per_label: int) -> DataFrame:
    """Sample about ``rows_per_label`` rows per non-null ``label``, keeping smaller classes in full.

    Sampling uses a hash of ``doc_id``, so it is deterministic across runs and retries.
    """
    labelled = df.where(F.col("label").isNotNull())
    label_counts = labelled.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > MAX_LABELS:
        raise InputError(
            f"the training rows have more than {MAX_LABELS} different labels"
        )
    if not label_counts:
        return labelled
    fractions = F.create_map(
        *(F.lit(v) for label, n in label_counts for v in (label, rows_per_label / n))
    )
    uniform_hash = F.pmod(F.xxhash64(empty_if_null("doc_id")), F.lit(2**52)) / 2**52
    return labelled.where(uniform_hash < fractions[F.col("label")])


def checkpoint_training_texts(sample: DataFrame) -> DataFrame:
    """Checkpoint the distinct (``label``, ``text``) pairs in ``TRAINING_TASKS`` partitions."""
    return materialize(
        sample.select("label", "text").distinct().repartition(TRAINING_TASKS)
    )
