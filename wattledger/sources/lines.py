"""Read CSV files as one row per record, in parallel even within a file.

A quoted field may contain line breaks. Spark's ``multiLine`` option handles this by reading each
file in a single task, however large it is. Here every file is scanned in splits as plain text. A
first pass collects each split's line count, its first non-blank line, and the few boundary lines
that may open or close a multiline field. Those are assembled into records, and all other lines pass
through without a shuffle. An extra pass is needed only to fetch interior lines of a multiline
record that look like complete records.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wattledger.errors import InputError
from wattledger.functions.csv_text import (
    closes_quoted_field,
    ends_in_quotes,
    is_blank,
    stays_in_quotes,
)
from wattledger.functions.measures import zero_if_null
from wattledger.operators.joins import (
    fits_broadcast,
    lookup_join,
    checkpoint_and_check_broadcast,
)
from wattledger.operators.reshape import create_empty_df
from wattledger.scratch import materialize
from wattledger.sources.storage import literal_path

_LINE_KEY = ["uri", "line_id"]
_SPLIT_KEY = ["file", "split"]
_UNCLOSED_QUOTE_MESSAGE = "a quoted field is not properly closed in "
_BARE_CR_PATTERN = r'\A(?:[^"\r]++|"[^"]*+")*+\r++(?!\z)'


class CsvText(NamedTuple):
    """Each file's ``uri`` and ``header_line``, and the ``lines`` that follow the headers.

    Each row of ``lines`` is a complete record or blank. ``line_id`` is its 1-based starting line.
    """

    headers: DataFrame
    lines: DataFrame


def read_text(
    spark: SparkSession, paths: Sequence[str], options: Mapping[str, str]
) -> CsvText:
    """Read the headers and records of CSV files. The result does not depend on split boundaries.

    The header is the first non-blank record. A multiline field must end with a quote followed by a
    comma or the end of a line; otherwise record boundaries are ambiguous and an error is raised.
    Files whose lines end in a bare carriage return also raise an error.
    """
    scan_df = _scan_with_fixed_splits(spark, paths, options)
    summary_df = materialize(_summarize_splits(scan_df))
    splits_df, metrics = _resolve_split_context(summary_df)
    if metrics["bare_returns"]:
        raise InputError(
            f"the lines of {metrics['bare_returns']} end in CR; use LF or CRLF"
        )
    if metrics["unclosed"]:
        raise InputError(_UNCLOSED_QUOTE_MESSAGE + metrics["unclosed"])

    def add_line_ids(df: DataFrame) -> DataFrame:
        # Fail instead of losing lines if a scan produces a split that the first pass did not see.
        split_error = F.raise_error(
            "the files were split differently from one pass to the next"
        )
        joined_df = lookup_join(
            df, splits_df, _SPLIT_KEY, small=metrics["few_splits"], salt="row"
        )
        return joined_df.withColumns(
            {
                **{
                    name: F.coalesce(name, split_error) for name in ("uri", "header_id")
                },
                "line_id": F.col("row") + F.coalesce("offset", split_error),
            }
        )

    columns = [*_LINE_KEY, "header_id", "line_text"]
    headers = splits_df.where(F.col("split") == 0)
    records = add_line_ids(scan_df).select(*columns)
    if metrics["has_doubtful"]:
        assembled_df, records = _assemble_multiline_records(
            add_line_ids(summary_df.select(*_SPLIT_KEY, F.inline("doubtful"))),
            records.where(~_may_be_multiline_boundary(F.col("line_text"))),
        )
        records = records.unionByName(assembled_df.select(*columns))
        if metrics["has_doubtful_header"]:
            full_headers = assembled_df.where(
                F.col("line_id") == F.col("header_id")
            ).select("uri", "line_text")
            headers = headers.join(full_headers, "uri", "left")
            headers = headers.withColumn(
                "header_line", F.coalesce("line_text", "header_line")
            )
    return CsvText(
        headers.select(
            "uri", F.coalesce("header_line", F.lit("")).alias("header_line")
        ),
        records.where(F.col("line_id") > F.col("header_id")).drop("header_id"),
    )


def _scan_with_fixed_splits(
    spark: SparkSession, paths: Sequence[str], options: Mapping[str, str]
) -> DataFrame:
    """Build a text scan with deterministic splits, and therefore deterministic row IDs.

    Spark sizes splits by the number of available cores, which changes as executors are added and
    removed. The scan is therefore defined in a copy of the session in which that number is fixed.
    """
    scan_session = spark.newSession()
    scan_session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    text_df = scan_session.read.options(**options).text(
        list(map(literal_path, paths)), lineSep="\n"
    )
    scan_df = text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line_text"),
    )
    # A union inherits the session of its left side, so the result uses the caller's session.
    return create_empty_df(spark, scan_df.schema).union(scan_df)


def _may_be_multiline_boundary(line: Column) -> Column:
    """Return whether a line may open or close a multiline field."""
    return ends_in_quotes(line) | closes_quoted_field(line)


def _summarize_splits(scan_df: DataFrame) -> DataFrame:
    """Return each split's row range, first non-blank line (``top``) and boundary lines."""
    text = F.col("line_text")
    line_info = F.struct(
        "row",
        text,
        ends_in_quotes(text).alias("opens"),
        stays_in_quotes(text).alias("stays_open"),
    )
    non_blank_row = F.when(~is_blank(text), F.col("row"))
    return scan_df.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("n_lines"),
        F.min("row").alias("first_row"),
        F.min(non_blank_row).alias("top_row"),
        F.min_by(text, non_blank_row).alias("top"),
        F.sort_array(
            F.collect_list(F.when(_may_be_multiline_boundary(text), line_info))
        ).alias("doubtful"),
    )


def _resolve_split_context(summary_df: DataFrame) -> tuple[DataFrame, dict]:
    """Return each split's context within its file, and the metrics observed across all files.

    ``offset`` converts the split's row IDs to line numbers. If the split starts inside a quoted
    field (``starts_open``), ``open_since`` is the line on which that record began.
    """
    file_window = Window.partitionBy("file").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    exit_state = F.when(F.col("starts_open"), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    header_id = F.min(F.col("top_row") + F.col("offset")).over(full_window)
    context_df = (
        summary_df.withColumns(
            {
                "from_outside": _split_exit_state(False),
                "from_inside": _split_exit_state(True),
            }
        )
        .withColumn("has_doubtful", F.size("doubtful") > 0)
        .withColumn(
            "offset",
            zero_if_null(F.sum("n_lines").over(preceding_window))
            + 1
            - F.col("first_row"),
        )
        .withColumn(
            "ends_open",
            _is_quote_open_after(
                file_window, F.col("from_outside.is_open"), F.col("from_inside.is_open")
            ),
        )
        .withColumn("starts_open", F.lag("ends_open", 1, False).over(file_window))
        .select(
            *_SPLIT_KEY,
            _decode_file_path(F.col("file")).alias("uri"),
            "offset",
            "starts_open",
            F.max(exit_state["began"] + F.col("offset"))
            .over(preceding_window)
            .alias("open_since"),
            zero_if_null(header_id).alias("header_id"),
            F.first("top", ignorenulls=True).over(full_window).alias("header_line"),
            F.last("ends_open").over(full_window).alias("is_unclosed"),
            "has_doubtful",
        )
    )
    observation = Observation()
    uri = F.col("uri")
    header = F.col("header_line")
    observed_df = context_df.observe(
        observation,
        F.min(F.when(header.rlike(_BARE_CR_PATTERN), uri)).alias("bare_returns"),
        F.min(F.when(F.col("is_unclosed"), uri)).alias("unclosed"),
        F.bool_or("has_doubtful").alias("has_doubtful"),
        F.bool_or(_may_be_multiline_boundary(header)).alias("has_doubtful_header"),
        fits_broadcast(context_df).alias("few_splits"),
    )
    return materialize(observed_df), observation.get


def _split_exit_state(starts_open: bool) -> Column:
    """Compute the parser state at the end of a split, given whether it starts inside quotes.

    ``is_open`` is whether a quoted field is still open; ``began`` is its record's starting row.
    """

    def update_state(state: Column, line: Column) -> Column:
        continuation = F.struct(
            line["stays_open"].alias("is_open"), state["began"].alias("began")
        )
        new_record = F.struct(
            line["opens"].alias("is_open"), line["row"].alias("began")
        )
        return F.when(state["is_open"], continuation).otherwise(new_record)

    initial_state = F.struct(
        F.lit(starts_open).alias("is_open"), F.lit(None).cast("long").alias("began")
    )
    return F.aggregate("doubtful", initial_state, update_state)


def _assemble_multiline_records(
    boundary_df: DataFrame, plain_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the records assembled from boundary lines, and the remaining standalone lines."""
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line_id")
    is_open = _is_quote_open_after(
        split_window, F.col("opens"), F.col("stays_open"), F.col("starts_open")
    )
    was_open = F.col("was_open")
    text = F.col("line_text")
    first_line = F.coalesce(
        F.max(F.when(~was_open, F.col("line_id"))).over(split_window), "open_since"
    )
    record_key = ["uri", "header_id", "first_line"]
    part = F.struct("line_id", text)
    records = (
        boundary_df.withColumn("is_open", is_open)
        .withColumn(
            "was_open", F.coalesce(F.lag("is_open").over(split_window), "starts_open")
        )
        .withColumn("first_line", first_line)
        .withColumn(
            "line_text", _raise_if_unclosed(was_open & ~closes_quoted_field(text), text)
        )
        .groupBy(*record_key)
        .agg(F.collect_list(part).alias("parts"), F.max("line_id").alias("last_line"))
    )
    gap_observation = Observation()
    missing_ids = F.array_except(F.sequence("first_line", "last_line"), "parts.line_id")
    records = materialize(
        records.observe(
            gap_observation, F.bool_or(F.size(missing_ids) > 0).alias("exist")
        )
    )

    if gap_observation.get["exist"]:
        # Interior lines of a multiline field look like standalone lines, so look them up by ID.
        interior_keys_df = records.select(
            "uri", F.explode(missing_ids).alias("line_id"), "first_line"
        )
        interior_keys_df, can_broadcast = checkpoint_and_check_broadcast(
            interior_keys_df
        )
        interior_df = (
            lookup_join(
                plain_df,
                interior_keys_df,
                _LINE_KEY,
                "inner",
                can_broadcast,
                salt="line_id",
            )
            .withColumn("line_text", _raise_if_unclosed(~stays_in_quotes(text), text))
            .select(*record_key, F.array(part).alias("parts"))
        )
        grouped_parts = (
            records.drop("last_line").unionByName(interior_df).groupBy(*record_key)
        )
        records = materialize(
            grouped_parts.agg(F.flatten(F.collect_list("parts")).alias("parts"))
        )
        plain_df = lookup_join(
            plain_df,
            interior_keys_df,
            _LINE_KEY,
            "left_anti",
            can_broadcast,
            salt="line_id",
        )

    record_text = F.array_join(F.sort_array("parts")["line_text"], "\n")
    return (
        records.withColumns({"line_id": F.col("first_line"), "line_text": record_text}),
        plain_df,
    )


def _is_quote_open_after(
    window: WindowSpec,
    opens: Column,
    stays_open: Column,
    starts_open: Column | bool = False,
) -> Column:
    """Return whether a quoted field is open after each chunk of text (a line or a whole split).

    ``opens`` and ``stays_open`` give the exit state of a chunk that starts outside and inside
    quotes, respectively. When they are equal, the chunk resets the state; after that only the
    number of toggles matters.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_toggles = F.count_if(opens & ~stays_open).over(running_window)
    reset_state = F.when(opens == stays_open, opens.cast("long") + n_toggles)
    initial_state = F.lit(starts_open).cast("long")
    return (
        F.coalesce(
            F.last(reset_state, ignorenulls=True).over(running_window), initial_state
        )
        + n_toggles
    ) % 2 == 1


def _raise_if_unclosed(unclosed: Column, value: Column) -> Column:
    return F.when(
        unclosed, F.raise_error(F.concat(F.lit(_UNCLOSED_QUOTE_MESSAGE), "uri"))
    ).otherwise(value)


def _decode_file_path(uri: Column) -> Column:
    """Decode a scan's percent-encoded file path, preserving literal plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
