"""Hash document lines and remove selected lines from documents.

Lines are counted and joined as narrow rows of hashes. Each document is joined only to its list of
line numbers to remove, so its text is shuffled at most once, and not at all if those lists are
small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.measures import zero_if_null
from wattledger.functions.text import count_occurrences
from wattledger.llm.documents import ROW_KEY, let, empty_if_null, row_key, stash_columns
from wattledger.llm.joins import prepare_join_side
from wattledger.scratch import materialize_as_parquet


def normal_form(line: Column) -> Column:
    """Lower-case and trim a line, collapsing whitespace to single spaces."""
    return F.lower(F.trim(F.regexp_replace(line, r"\s(?:\s+|(?<! ))", " ")))


def prepare_site_documents(docs: DataFrame, site_column: str) -> DataFrame:
    """Stash all columns and add ``doc_id``, ``text``, ``site`` (empty if null) and the row key."""
    site = empty_if_null(site_column)
    return stash_columns(
        docs, doc_id="doc_id", text="text", site=site, **row_key("doc_id", site)
    )


def hash_lines(documents: DataFrame) -> DataFrame:
    """Materialise one row per non-blank line in the output of :func:`prepare_site_documents`.

    Each row has the document's id, row key and site, a zero-based ``line_number``, ``n_words``
    and the 64-bit ``line_hash`` of the normalised line.
    """
    normalised_lines = F.transform(F.split(empty_if_null("text"), "\n"), normal_form)
    lines = documents.select("doc_id", *ROW_KEY, "site", "text").select(
        "doc_id",
        *ROW_KEY,
        "site",
        F.posexplode(normalised_lines).alias("line_number", "line")
    )
    hashed = lines.where(F.col("line") != "").withColumns(
        {"line_hash": F.xxhash64("line"), "n_words": count_occurrences("line", " ") + 1}
    )
    return materialize_as_parquet(hashed.drop("line"), "lines")


def remove_lines(documents: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    """Add ``clean_text``, ``n_removed_lines`` and ``n_removed_words`` to ``documents``.

    ``documents`` comes from :func:`prepare_site_documents`, and ``lines_to_remove`` holds rows
    from :func:`hash_lines`. All other lines are preserved unchanged.
    """
    lines = F.collect_set(F.struct("line_number", "n_words"))
    n_words = F.aggregate(
        lines["n_words"], F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    removals = lines_to_remove.groupBy(*ROW_KEY).agg(
        lines["line_number"].alias("removed"), n_words.alias("n_removed_words")
    )

    def join_remaining_lines(all_lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "removed"
        )
        return F.array_join(F.transform(line_numbers, lambda i: all_lines[i]), "\n")

    clean_text = let(F.split("text", "\n"), join_remaining_lines)
    return documents.join(prepare_join_side(removals), ROW_KEY, "left").withColumns(
        {
            "clean_text": F.when(F.isnull("removed"), F.col("text")).otherwise(
                clean_text
            ),
            "n_removed_lines": zero_if_null(F.array_size("removed")).cast("long"),
            "n_removed_words": zero_if_null("n_removed_words"),
        }
    )
