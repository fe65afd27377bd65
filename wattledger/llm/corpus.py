"""Locate and read the inputs of the corpus jobs.

A corpus directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url).
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wattledger.errors import InputError
from wattledger.sources.storage import HadoopStorage, literal_path

TOKENIZER_NAME = "word_bpe_49k.json"

# A single file in this size range usually has one row group, so one task would process all of it.
_UNSPLIT_FILE_BYTES = range(4 * 2**20, 128 * 2**20)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet``, repartitioning if needed to use all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(literal_path(path))
    file_status = HadoopStorage(spark).status(path)
    if not file_status.is_folder and file_status.size in _UNSPLIT_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def default_tokenizer_path() -> str:
    """Return the tokenizer file path, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}")
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))
