"""Curated mappings from deployment aliases to a task and a public model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.text import last_segment
from wattledger.operators.updates import RuleTable, resolve_column_name
from wattledger.sources.warehouse import Warehouse

# Default rules, used when no rule table is provided: (alias, task, Hugging Face URL).
STARTER_RULES = (
    (
        "Llama-3-3-70B-128k",
        "Text_Generation",
        "https://huggingface.co/meta-llama/Meta-Llama-3-70B",
    ),
    ("gptoss120b", "Reasoning", "https://huggingface.co/openai/gpt-oss-120b"),
    ("gptoss20b", "Reasoning", "https://huggingface.co/openai/gpt-oss-20b"),
    (
        "/model/deepdml-faster-whisper-large-v3-turbo-ct2",
        "Automatic_Speech_Recognition",
        "https://huggingface.co/deepdml/faster-whisper-large-v3-turbo-ct2",
    ),
    (
        "Qwen2.5-Coder-32B-Instruct-fp8-W8A16",
        "Text_Generation",
        "https://huggingface.co/Qwen/Qwen2.5-Coder-32B-Instruct",
    ),
    (
        "gte-Qwen2-1-5B-instruct",
        "Sentence_Similarity",
        "https://huggingface.co/Alibaba-NLP/gte-Qwen2-1.5B-instruct",
    ),
    (
        "Mistral-Small-24B-Instruct-2501-FP8-dynamic",
        "Reasoning",
        "https://huggingface.co/mistralai/Mistral-Small-24B-Instruct-2501",
    ),
    (
        "dgfip-e5-large",
        "Sentence_Similarity",
        "https://huggingface.co/intfloat/e5-large",
    ),
)

RULE_COLUMNS = ("model", "task", "hf_url")


class AliasRules(RuleTable):
    """A validated rule table with columns ``model`` (the alias), ``task`` and ``hf_url``.

    The URL's last segment, ``aie_name``, is the model's name in the benchmark.
    """

    def __init__(self, table: DataFrame) -> None:
        super().__init__(table.select(*RULE_COLUMNS), "model", salt="usage_id")

    @classmethod
    def load(cls, warehouse: Warehouse) -> "AliasRules":
        """Load the rules from the warehouse."""
        return cls(warehouse.table("alias_rules"))

    @classmethod
    def starter(cls, spark: SparkSession) -> "AliasRules":
        """Return the built-in default rules."""
        return cls(spark.createDataFrame(STARTER_RULES, RULE_COLUMNS))

    @property
    def links(self) -> DataFrame:
        """The rule table with the derived ``aie_name`` column."""
        return self.table.withColumn("aie_name", last_segment("hf_url"))

    def resolve(self, usage: DataFrame, use_input_urls: bool = False) -> DataFrame:
        """Enrich usage with ``task``, ``hf_url`` and ``aie_name``.

        An existing task or URL is kept unless a rule overrides it. ``aie_name`` comes from the
        rule's URL, falling back to the row's URL only if ``use_input_urls`` is set.
        """
        if not use_input_urls:
            return self.apply(usage, aie_name=last_segment("hf_url"))
        resolved_df = self.apply(usage)
        return resolved_df.withColumn(
            "aie_name", last_segment(resolve_column_name(resolved_df, "hf_url"))
        )

    def unmapped(self, usage: DataFrame) -> DataFrame:
        """Return the rows whose alias is non-null and has no matching rule."""
        non_null_df = usage.where(F.col("model").isNotNull())
        return self.join(non_null_df, self.table.select("model"), "model", "left_anti")

    def mark_deployed(self, scores: DataFrame) -> DataFrame:
        """Add an ``is_deployed`` flag that is true if any rule maps to the row's ``model_name``."""
        names = self._names.distinct().withColumn("is_deployed", F.lit(True))
        joined_df = self.join(scores, names, "model_name")
        return joined_df.withColumn("is_deployed", F.col("is_deployed").isNotNull())

    def deployed(self, scores: DataFrame, nameless: bool = False) -> DataFrame:
        """Return the scores that usage can match, i.e. those whose ``model_name`` a rule maps to.

        If ``nameless`` is set, also include rows with a null ``model_name``.
        """
        names = self._names.toDF("_name")
        if not nameless:
            return self.join(
                scores, names, F.col("model_name") == F.col("_name"), "left_semi"
            )
        names = names.union(scores.sparkSession.sql("SELECT CAST(NULL AS STRING)"))
        return self.join(
            scores, names, F.col("model_name").eqNullSafe(F.col("_name")), "left_semi"
        )

    @property
    def _names(self) -> DataFrame:
        return self.links.select(F.col("aie_name").alias("model_name"))
