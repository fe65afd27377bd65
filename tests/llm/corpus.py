"""Synthetic documents and Spark configuration for the corpus tests."""

import random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table
from wattledger.operators.joins import BROADCAST_LIMIT_CONFIG_KEY

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Force the large-input code paths on small data: shuffle joins, salted joins and many tasks.
LARGE_INPUT_CONF = {
    BROADCAST_LIMIT_CONFIG_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "clean_text",
        "KEPT",
        "n_words",
        "id_hash",
        "text_hash",
        "site",
        "line",
        "count",
        "first",
    ),
    *(
        "fingerprint",
        "label",
        "term",
        "position",
        "length",
        "offset",
        "score",
        "spans",
        "salt",
    ),
    *("host", "path", "rule", "stays", "_aside_0", "_place", "a.b"),
)


def generate_text(seed: int, n_words: int, per_line: int = 12) -> str:
    """Generate lines of random words. Texts from different seeds share no lines or passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, n_words, per_line)
    )


EDGE_CASE_DOCUMENTS = [
    (9001, None, "odd"),
    (9002, "", "odd"),
    (9003, " \t\n\x0b\x0c\r ", None),
    (9004, "Word", ""),
    (
        9005,
        "ÉCOLE école Straße 😀 漢字\u00a0no-break\u2028line\r\n\n#*$%&|<> <|endoftext|>",
        None,
    ),
    (9006, generate_text(9006, 60_000), "odd"),
    (9007, "x" * 30_000, "odd"),
    (9008, generate_text(9008, 40), "odd"),
    (9008, generate_text(9008, 40), "odd"),
    (9008, generate_text(9009, 40), "odd"),
    (None, generate_text(9010, 40), "odd"),
    (None, None, None),
    (-(2**63), "again and " * 8_000, "odd"),
]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return table(spark, schema, rows).repartition(3).withColumns(extra_columns)
