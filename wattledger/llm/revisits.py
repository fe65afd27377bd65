"""Resolve WARC server-not-modified revisit records to their original responses.

When a server returns HTTP 304, the crawler stores only the new headers. The payload comes from the
latest earlier complete response for the same URL, provided that the cache validators match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.documents import empty_if_null
from wattledger.llm.joins import salt_hot_keys
from wattledger.llm.warc import normalize_url, get_header_value
from wattledger.scratch import materialize, materialize_as_parquet

# Headers that a 304 response may update (RFC 9110, section 15.4.5), including its date and age.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_NOT_MODIFIED_PATTERN = "/server-not-modified>?$"
_RECORD_FIELDS = ("record_id", "target_uri", "warc_date", "headers")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each server-not-modified revisit among the rows of :func:`warc.parse_records`.

    Beside its ``record_id``, ``target_uri``, ``warc_date`` and canonical ``url``, it has the
    ``original_id`` and ``original_date`` of the latest strictly earlier response for that URL with
    status 200 and a whole payload. Of simultaneous responses, the greatest record id counts.
    The ``outcome`` is one of:

    - ``resolved``: the entity tags match or, unless both have one, the modification dates do. Only
      then are there the original's ``payload`` and its ``headers``, updated from the revisit's.
    - ``etag_mismatch`` or ``last_modified_mismatch``: the server confirmed some other version.
    - ``no_validator``: the two records have no validator in common.
    - ``no_earlier_response``, or ``invalid_record`` if the revisit lacks a usable URL or date.

    Responses without a URL, date or payload are passed over; other fields may be null, and payloads
    empty or of any length. Repeated revisits each get their row, and repeated responses count once.
    An empty table gives no rows, and other columns are ignored.
    """
    is_revisit = (F.col("warc_type") == "revisit") & F.col("profile").rlike(
        _NOT_MODIFIED_PATTERN
    )
    is_complete_response = (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & F.isnull("truncated")
        & F.isnotnull("payload")
    )
    # Record ids can be missing or reused, so identify each capture by its content hashes.
    hash_cols = {
        "head_hash": F.xxhash64(*_RECORD_FIELDS),
        "body_hash": F.xxhash64("payload"),
    }
    records = records.withColumns(hash_cols)
    captures = records.where(is_revisit | is_complete_response).select(
        *_RECORD_FIELDS,
        normalize_url(F.col("target_uri")).alias("url"),
        (F.col("warc_type") == "response").alias("is_response"),
        F.struct(*hash_cols).alias("capture"),
    )
    revisits = _with_latest_response(
        materialize_as_parquet(captures, "captures")
    ).select(
        *_RECORD_FIELDS,
        "url",
        F.col("original.record_id").alias("original_id"),
        F.col("original.warc_date").alias("original_date"),
        # Unmatched revisits use their own hashes, which match no response, to avoid null-key skew.
        *(
            F.coalesce("original.capture", "capture")[name].alias(name)
            for name in hash_cols
        ),
    )

    # This is the only shuffle that includes the payloads.
    originals = records.where(is_complete_response).select(
        *hash_cols, F.col("headers").alias("stored_headers"), "payload"
    )
    revisits, originals = salt_hot_keys(
        materialize(revisits), originals, list(hash_cols), F.xxhash64(*_RECORD_FIELDS)
    )
    join_keys = [*hash_cols, "salt"]
    joined = revisits.join(
        originals.dropDuplicates(join_keys).hint("merge"), join_keys, "left"
    )
    revisit_headers = empty_if_null("headers")
    stored_headers = empty_if_null("stored_headers")
    is_resolved = F.col("outcome") == "resolved"
    return joined.withColumn(
        "outcome", _compare_validators(revisit_headers, stored_headers)
    ).select(
        "record_id",
        "target_uri",
        "warc_date",
        "url",
        "original_id",
        "original_date",
        "outcome",
        F.when(is_resolved, merge_headers(stored_headers, revisit_headers)).alias(
            "headers"
        ),
        F.when(is_resolved, F.col("payload")).alias("payload"),
    )


def merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Upsert the updatable headers from ``revisit_headers`` into ``stored_headers``."""

    def split_headers(headers: Column) -> Column:
        # A line that starts with whitespace continues the previous header (line folding).
        return F.array_remove(F.split(headers, r"\r?\n(?![ \t])"), "")

    def parse_name(line: Column) -> Column:
        return F.lower(F.trim(F.substring_index(line, ":", 1)))

    updates = F.filter(
        split_headers(revisit_headers),
        lambda line: parse_name(line).isin(*UPDATABLE_HEADERS),
    )
    unchanged = F.aggregate(
        F.array_distinct(F.transform(updates, parse_name)),
        split_headers(stored_headers),
        lambda acc, updated_name: F.filter(
            acc, lambda line: parse_name(line) != updated_name
        ),
    )
    return F.array_join(F.concat(unchanged, updates), "\r\n")


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to its latest earlier response, as the nullable struct ``original``.

    Captures are range-partitioned evenly by URL and time, so a hot URL spans several tasks. Each
    revisit considers the earlier responses in its own partition and the last response carried
    forward from the preceding partitions.
    """
    # Revisits sort before responses on equal timestamps, so only strictly earlier responses match.
    sort_cols = ["warc_date", "is_response", "capture"]
    range_partitioned = captures.repartitionByRange("url", *sort_cols)
    # Range bounds are sampled, so checkpoint to keep each row's partition id stable.
    checkpointed = materialize(
        range_partitioned.withColumn("slice", F.spark_partition_id())
    )

    is_valid_response = (
        F.col("is_response") & F.isnotnull("url") & F.isnotnull("warc_date")
    )
    response = F.when(
        is_valid_response, F.struct("url", "warc_date", "record_id", "capture")
    )
    # With one row per shuffle partition, this is small enough to sort in one task and broadcast.
    partition_latest = checkpointed.groupBy("slice").agg(F.max(response).alias("last"))
    prior_window = Window.partitionBy(F.lit(0)).orderBy("slice")
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = F.broadcast(
        partition_latest.select(
            "slice", F.max("last").over(prior_window).alias("carried")
        )
    )

    running_window = Window.partitionBy("url", "slice").orderBy(*sort_cols)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        checkpointed.withColumn("latest", F.max(response).over(running_window))
        .where(~F.col("is_response"))
        .join(carryover, "slice")
        .withColumn("latest", F.greatest("latest", "carried"))
        .withColumn(
            "original", F.when(F.col("latest.url") == F.col("url"), F.col("latest"))
        )
    )


def _compare_validators(revisit_headers: Column, stored_headers: Column) -> Column:
    """Compare validators (RFC 9111, section 4.3.4); a strong revisit ETag needs a strong match."""
    revisit_etag = get_header_value(revisit_headers, "ETag")
    stored_etag = get_header_value(stored_headers, "ETag")
    etags_match = (revisit_etag == stored_etag) | (
        revisit_etag == F.concat(F.lit("W/"), stored_etag)
    )
    dates_match = get_header_value(
        revisit_headers, "Last-Modified"
    ) == get_header_value(stored_headers, "Last-Modified")
    return (
        F.when(F.isnull("url") | F.isnull("warc_date"), "invalid_record")
        .when(F.isnull("original_date"), "no_earlier_response")
        .when(etags_match, "resolved")
        .when(~etags_match, "etag_mismatch")
        .when(dates_match, "resolved")
        .when(~dates_match, "last_modified_mismatch")
        .otherwise("no_validator")
    )
