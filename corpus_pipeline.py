"""Pipeline that turns raw documents into a layout of packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus directory. All stages except the last preserve the input columns. See the
operator docstrings for how nulls, empty and very long texts, ties and duplicate rows are handled.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.corpus import read_corpus_table, default_tokenizer_path
from wattledger.llm.decontamination import SLOP, drop_contaminated
from wattledger.llm.documents import restore_columns, stash_columns
from wattledger.llm.line_dedup import remove_cross_site_lines
from wattledger.llm.packing import pack_documents
from wattledger.llm.quality import apply_quality_rules
from wattledger.llm.simhash import drop_near_duplicates
from wattledger.scratch import materialize_as_parquet


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop null, short, repetitive or mostly boilerplate docs."""
    return _with_clean_text(
        apply_quality_rules(_prepare_inputs(docs)).where("kept"), docs
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines duplicated across many sources, without dropping any documents.

    Documents are not deduplicated yet, so every line of a widely copied article looks like
    boilerplate. Keeping each line in its first document preserves one copy.
    """
    return _with_clean_text(
        remove_cross_site_lines(_prepare_inputs(docs), keep_first=True), docs
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``.

    A passage still matches with up to ``SLOP`` extra words inserted into it.
    """
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), slop=SLOP
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece to a training sequence and offset."""
    return pack_documents(docs, default_tokenizer_path(), keep_ids=False)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _prepare_inputs(docs: DataFrame) -> DataFrame:
    return stash_columns(docs, doc_id="doc_id", text="text", source="source")


def _with_clean_text(cleaned_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` with the cleaned text, recomputing ``n_chars`` if present."""
    length_override = (
        {"n_chars": F.length("clean_text").cast("long")}
        if "n_chars" in docs.columns
        else {}
    )
    return restore_columns(cleaned_df, docs, text="clean_text", **length_override)
