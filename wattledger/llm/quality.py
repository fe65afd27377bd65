"""Document quality rules: text metrics and per-host boilerplate removal.

Menus, footers and cookie notices recur across the pages of a host. They are detected by each line's
document frequency per host, and documents that are mostly boilerplate are rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.documents import (
    WORD_PATTERN,
    restore_columns,
    let,
    extract_matches,
    empty_if_null,
)
from wattledger.llm.lines import hash_lines, remove_lines, prepare_site_documents
from wattledger.operators.joins import lookup_join, checkpoint_and_check_broadcast

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5
METRIC_NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if it occurs in more than ``max_line_documents`` documents of its host, and in
    more than ``max_line_percent`` of them. At a lower percentage it is still removed if it occurs
    in more than ``line_documents_ceiling`` documents, but is kept in the first: they may be near
    duplicates, one of which should be retained. The other thresholds apply to a document's words.
    """

    max_line_documents: int = 3
    max_line_percent: float = 1
    min_words: int = 10
    max_repeat_percent: float = 20
    max_removed_percent: float = 80
    line_documents_ceiling: int = 9


def apply_quality_rules(
    docs: DataFrame,
    host_column: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate each row of ``docs`` (``doc_id``, ``text`` and a host), adding these columns:

    - ``METRIC_NAMES``: metrics of the original text, see :func:`compute_text_metrics`;
    - ``base_failed``: the text has too few words, or too many in repeated n-grams;
    - ``clean_text``, ``n_removed_lines`` and ``n_removed_words``: results of boilerplate removal;
    - ``depleted``: boilerplate removal left too few words, or removed too large a fraction;
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    Line comparison ignores case and whitespace, and a count equal to a threshold passes. Only a
    host's distinct texts with at least one word are counted, so duplicates do not turn their own
    lines into boilerplate; each still gets an output row. A line's first document is the one with
    the smallest ``doc_id``; if all ids are null, the text hash breaks the tie.

    A null text has no words, fails and stays null. Null and empty hosts are treated as one host,
    and ids may be null. Texts are never truncated. Empty input yields an empty result. Other columns
    pass through, unless their names collide with an output column.
    """
    documents = prepare_site_documents(docs, host_column)
    lines = hash_lines(documents)
    frequent_lines, can_broadcast = checkpoint_and_check_broadcast(
        find_frequent_lines(lines, limits)
    )
    matched_lines = lookup_join(
        lines, frequent_lines, ["site", "line_hash"], "inner", can_broadcast, "id_hash"
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("first_doc_id")) & (
        F.isnotnull("doc_id") | (F.col("text_hash") == F.col("least_text_hash"))
    )
    boilerplate_lines = matched_lines.where(F.col("is_host_wide") | ~is_first)

    # Use a generator so the metrics are computed once, even if a later filter uses several of them.
    with_metrics = documents.select(
        "*", F.inline(F.array(compute_text_metrics(F.col("text"))))
    )
    n_words = F.col("n_words")
    n_removed = F.col("n_removed_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    depleted = (n_removed > 0) & (
        (n_words - n_removed < limits.min_words)
        | (100 * n_removed > limits.max_removed_percent * n_words)
    )
    return restore_columns(
        remove_lines(with_metrics, boilerplate_lines),
        docs,
        **{
            name: name
            for name in (
                *METRIC_NAMES,
                "clean_text",
                "n_removed_lines",
                "n_removed_words",
            )
        },
        base_failed=base_failed,
        depleted=depleted,
        kept=~base_failed & ~depleted,
    )


def find_frequent_lines(lines: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the ``site`` and ``line_hash`` of lines that exceed the per-host frequency limits.

    ``is_host_wide`` marks lines that exceed the percentage threshold, not just the ceiling.
    ``first_doc_id`` and ``least_text_hash`` are the minimums over the documents containing the line.
    """
    n_texts = F.count_distinct("text_hash")
    host_counts = lines.groupBy("site").agg(n_texts.alias("n_host_documents"))
    host_counts, can_broadcast = checkpoint_and_check_broadcast(
        host_counts.where(F.col("n_host_documents") > limits.max_line_documents)
    )
    line_counts = lines.groupBy("site", "line_hash").agg(
        n_texts.alias("n_documents"),
        F.min("doc_id").alias("first_doc_id"),
        F.min("text_hash").alias("least_text_hash"),
    )
    n_documents = F.col("n_documents")
    repeated_lines = line_counts.where(n_documents > limits.max_line_documents)
    is_host_wide = 100 * n_documents > limits.max_line_percent * F.col(
        "n_host_documents"
    )
    return (
        lookup_join(
            repeated_lines,
            host_counts,
            "site",
            "inner",
            can_broadcast,
            salt="line_hash",
        )
        .where(is_host_wide | (n_documents > limits.line_documents_ceiling))
        .withColumn("is_host_wide", is_host_wide)
        .select("site", "line_hash", "is_host_wide", "first_doc_id", "least_text_hash")
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of text metrics, splitting words on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: characters matching ``SYMBOL_PATTERN``.
    - ``n_dup_lines``: non-blank lines that exactly duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once.
    """
    text = empty_if_null(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, SYMBOL_PATTERN, "")),
            let(lines, _count_duplicates),
            let(_build_ngrams(words), _count_words_in_repeated_ngrams),
        )
        metrics = zip(values, METRIC_NAMES, strict=True)
        return F.struct(*(value.cast("long").alias(name) for value, name in metrics))

    return let(extract_matches(text, WORD_PATTERN), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _build_ngrams(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_NGRAM_SIZE - 1), F.lit(0))
    )
    return F.transform(
        start_words,
        lambda _, start: F.concat_ws(
            " ", *(words[start + i] for i in range(REPEAT_NGRAM_SIZE))
        ),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count words covered by repeated n-grams in O(n log n), sorting to make duplicates adjacent."""

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_entries, i - 1)
            next_entry = F.get(sorted_entries, i + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    entries = F.transform(
        windows, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
    )
    n_covered = let(
        let(F.sort_array(entries), find_repeated_starts), count_covered_words
    )
    return F.when(_count_duplicates(windows) > 0, n_covered).otherwise(0)
