"""Queries that run each corpus operator on a full corpus table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.corpus import read_corpus_table, default_tokenizer_path
from wattledger.llm.decontamination import find_contamination
from wattledger.llm.language import fit_languages, identify_languages
from wattledger.llm.line_dedup import remove_cross_site_lines
from wattledger.llm.packing import pack_documents
from wattledger.llm.personal_data import PII_KINDS, find_personal_data
from wattledger.llm.quality import METRIC_NAMES, apply_quality_rules
from wattledger.llm.sampling import is_held_out
from wattledger.llm.simhash import group_near_duplicates
from wattledger.llm.toxicity import fit_toxicity, score_toxicity
from wattledger.llm.url_filter import UrlRule, classify_urls

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
# Keywords that mark a URL as spam. Used as weak labels because the pages have no reviewed labels.
SPAM_WORDS = ("bets", "betting", "casino", "pills", "poker", "porn", "viagra")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near duplicates."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout's labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(F.col("doc_id"))
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "worst_sentence"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("item_ids")).alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        _array_size(F.col("near_item_ids")).alias("n_near_items"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a 2,048-token training sequence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        docs, tokenizer_file or default_tokenizer_path(), keep_ids=False
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page by curated rules, falling back to path template purity."""
    is_spam = F.col("url").rlike(rf"(?i)\b({'|'.join(SPAM_WORDS)})\b")
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), URL_RULES, F.when(is_spam, True)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate counts and whether it is kept."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *METRIC_NAMES,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def cross_site_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more sources from each document's text."""
    return remove_cross_site_lines(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        F.col("clean_text").alias("text"),
        "n_removed_lines",
        "n_removed_words",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``.

    The counts and the digest cover only unobfuscated spans.
    """
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_plain_spans(kind: str) -> Column:
        return _array_size(
            F.filter(plain_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_plain_spans, PII_KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(F.col("doc_id"))
    return identify_languages(docs, fit_languages(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def _array_size(values: Column) -> Column:
    return F.size(values).cast("long")
