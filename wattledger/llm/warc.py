"""Parsing of WARC records (ISO 28500) and the HTTP messages they contain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.documents import let

_BLANK_LINE = "\r\n\r\n"
_URL_PARTS_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
)
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid)="


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the uncompressed WARC records in the binary column ``record``.

    Returns ``record_id``, ``warc_type``, ``target_uri``, ``warc_date``, ``profile``, ``truncated``,
    and the HTTP message's ``status``, ``headers`` (as text) and ``payload``. Missing or malformed
    fields are null.
    """
    # Latin-1 maps bytes to characters one to one, so any payload round-trips losslessly.
    sections = F.split(F.decode("record", "ISO-8859-1"), _BLANK_LINE, 2)

    def parse_sections(sections: Column) -> Column:
        warc_headers = sections[0]
        body = F.get(sections, 1)
        content_length = get_header_value(warc_headers, "Content-Length").try_cast(
            "int"
        )
        block = F.when(
            content_length >= 0, F.substring(body, 1, content_length)
        ).otherwise(body)
        return F.struct(
            warc_headers.alias("head"),
            F.split(block, r"\r?\n\r?\n", 2).alias("message"),
        )

    warc_headers = F.col("head")
    http_headers = F.get("message", 0)
    return records.select(F.inline(F.array(let(sections, parse_sections)))).select(
        get_header_value(warc_headers, "WARC-Record-ID").alias("record_id"),
        F.lower(get_header_value(warc_headers, "WARC-Type")).alias("warc_type"),
        F.btrim(
            _latin1_to_utf8(get_header_value(warc_headers, "WARC-Target-URI")),
            F.lit("<>"),
        ).alias("target_uri"),
        get_header_value(warc_headers, "WARC-Date")
        .try_cast("timestamp")
        .alias("warc_date"),
        get_header_value(warc_headers, "WARC-Profile").alias("profile"),
        get_header_value(warc_headers, "WARC-Truncated").alias("truncated"),
        F.regexp_extract(http_headers, r"^HTTP/\S+ +([0-9]{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.regexp_replace(http_headers, r"^HTTP/[^\n]*\n?", "").alias("headers"),
        F.encode(F.get("message", 1), "ISO-8859-1").alias("payload"),
    )


def get_header_value(headers: Column, name: str) -> Column:
    """Return the first ``name`` header's value (case-insensitive), or null if absent or empty."""
    value = F.regexp_extract(headers, rf"(?imd)^{name}:([^\r\n]*)", 1)
    return F.nullif(F.btrim(value, F.lit(" \t")), F.lit(""))


def normalize_url(url: Column) -> Column:
    """Return the canonical form of an absolute URL, or null for any other input.

    Scheme and host are lower-cased. Credentials, default ports, the fragment and tracking
    parameters are removed, an empty path becomes ``/``, and the remaining parameters are sorted.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), _URL_PARTS_PATTERN, n) for n in (1, 2, 3, 4)
    )
    origin = F.lower(F.concat(scheme, F.lit("://"), host))
    origin = F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    parameters = F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER_PATTERN)
    )
    base_url = F.concat(origin, F.regexp_replace(path, r"^\z", "/"))
    full_url = F.concat(
        base_url, F.lit("?"), F.array_join(F.sort_array(parameters), "&")
    )
    return F.when(scheme != "", F.regexp_replace(full_url, r"^([^?]*)\?\z", "$1"))


def _latin1_to_utf8(latin1: Column) -> Column:
    return F.make_valid_utf8(F.encode(latin1, "ISO-8859-1").cast("string"))
