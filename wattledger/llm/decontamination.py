"""Detect passages from evaluation benchmarks in training documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.measures import zero_if_null
from wattledger.llm.documents import ROW_KEY, restore_columns, row_key, stash_columns
from wattledger.llm.joins import prepare_join_side
from wattledger.llm.phrase_index import PhraseIndex, extract_terms
from wattledger.operators.joins import lookup_join
from wattledger.scratch import materialize

WINDOW_WORDS = 10
SLOP = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Search ``docs`` (``doc_id``, ``text``) for windows of a benchmark (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Words are split on non-alphanumeric ASCII characters, and A to Z are lower-cased. Returns one
    row per row of ``docs``:

    - ``doc_id`` and ``n_words``;
    - ``n_hit``: the number of words covered by exact matches; ``contaminated`` if there are any;
    - ``item_ids``: the sorted ids of items with an exact match;
    - ``near_item_ids``: other items that match only when up to ``slop`` words are inserted;
    - ``matches``: the ``start``, ``end`` (word offsets) and ``n_inserted`` of all matches, sorted.

    Null or empty texts in either input have no words, and long texts are not truncated. Duplicate
    documents each produce a row, and ids may be null or non-unique. Duplicate items count once; an
    item with a null id produces matches but is omitted from the id lists. An empty benchmark
    matches nothing, empty ``docs`` returns no rows, and other columns are ignored.
    """
    keyed_docs = stash_columns(docs, doc_id="doc_id", text="text", **row_key("doc_id"))
    windows = build_benchmark_windows(benchmark, window_words)
    index, matches = _search_windows(keyed_docs, windows, slop)
    matches = materialize(matches.withColumn("is_exact", F.col("n_inserted") == 0))

    exact_matches = F.filter("matches", lambda match: match["n_inserted"] == 0)
    hit_positions = F.flatten(
        F.transform(
            exact_matches, lambda match: F.sequence(match["start"], match["end"] - 1)
        )
    )
    match_spans = (
        matches.groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end", "n_inserted"))).alias(
                "matches"
            )
        )
        .withColumn("n_hit", F.size(F.array_distinct(hit_positions)).cast("long"))
    )
    matched_phrases = matches.groupBy(*ROW_KEY, "phrase").agg(
        F.bool_or("is_exact").alias("is_exact")
    )
    exact_ids = F.collect_set(F.when(F.col("is_exact"), F.col("item_id")))
    near_ids = F.array_except(F.collect_set("item_id"), exact_ids)
    matched_items = (
        lookup_join(
            matched_phrases,
            windows.select("phrase", "item_id"),
            "phrase",
            "inner",
            salt="id_hash",
        )
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(exact_ids).alias("item_ids"),
            F.sort_array(near_ids).alias("near_item_ids"),
        )
    )
    doc_results = (
        index.lengths()
        .join(match_spans, ROW_KEY, "left")
        .join(matched_items, ROW_KEY, "left")
    )
    array_columns = ("item_ids", "near_item_ids", "matches")
    return keyed_docs.join(doc_results.hint("merge"), ROW_KEY, "left").select(
        "doc_id",
        "n_words",
        zero_if_null("n_hit").alias("n_hit"),
        (zero_if_null("n_hit") > 0).alias("contaminated"),
        *(F.coalesce(name, F.array()).alias(name) for name in array_columns),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return the rows of ``docs``, with all columns, that have no :func:`find_contamination` match.

    By default only exact matches count. Null texts, empty texts and duplicate rows are preserved.
    """
    keyed_docs = stash_columns(docs, text="text", **row_key("doc_id"))
    _, matches = _search_windows(
        keyed_docs, build_benchmark_windows(benchmark, window_words), slop
    )
    contaminated_keys = prepare_join_side(matches.select(*ROW_KEY).distinct())
    return restore_columns(
        keyed_docs.join(contaminated_keys, ROW_KEY, "left_anti"), docs
    )


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows per ``item_id``, with their ``terms`` and a ``phrase`` key."""
    if window_words < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select("item_id", extract_terms(F.col("text")).alias("terms"))
    n_windows = F.greatest(F.size("terms") - window_words + 1, F.lit(1))
    windows = (
        items.where(F.size("terms") > 0)
        .withColumn("first", F.explode(F.sequence(F.lit(1), n_windows)))
        .select(
            "item_id", F.slice("terms", F.col("first"), window_words).alias("terms")
        )
    )
    return materialize(windows.distinct().withColumn("phrase", F.xxhash64("terms")))


def _search_windows(
    keyed_docs: DataFrame, windows: DataFrame, slop: int
) -> tuple[PhraseIndex, DataFrame]:
    index = PhraseIndex.build(
        keyed_docs, windows.select(F.explode("terms").alias("term")).distinct()
    )
    return index, index.search(windows.select("phrase", "terms").distinct(), slop)
