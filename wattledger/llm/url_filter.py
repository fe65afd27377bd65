"""URL-based page filtering.

Curated rules classify the URLs they match. Other URLs are classified from the labels of pages with
the same host and path template; see :mod:`path_templates`.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.text import ascii_lower
from wattledger.llm.documents import empty_if_null
from wattledger.llm.joins import left_join_skewed
from wattledger.llm.path_templates import (
    TreeSettings,
    mask_path_ids,
    compute_template_purity,
)
from wattledger.scratch import materialize

MAX_PURITY = 0.8

_RULE_TYPE = "struct<name: string, verdict: string>"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Rule matching a lower-case ``host``, including its subdomains, and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    is_bad: Column | None = None,
    max_purity: float = MAX_PURITY,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Assign each row of ``pages`` (``page_id``, ``url``) a ``verdict``: ``allow`` or ``block``.

    The result also has ``page_id``, the URL's ``host`` and ``path``, the longest matching ``rule``
    or null, and the path's ``template`` and ``purity``. Rules take precedence, and block wins ties
    in length. If no rule matches, a URL is blocked when its purity exceeds ``max_purity``.

    The tree is trained on rule verdicts, falling back to ``is_bad`` where no rule matches.
    ``is_bad`` is a boolean expression over ``pages`` that is null for unlabelled pages.

    A URL that is null or lacks ``://`` has an empty host and path. URLs are never truncated by
    length or depth. Duplicate rows are each counted and returned, ids may be null, empty input
    returns no rows, and other columns are ignored.
    """
    url = empty_if_null("url")
    label = F.lit(None) if is_bad is None else is_bad
    parsed_urls = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        label.cast("boolean").alias("is_bad"),
    )
    with_rule = parsed_urls.withColumn(
        "rule", _match_longest_rule(F.col("host"), F.col("path"), rules)
    )
    training_label = F.coalesce(F.col("rule.verdict") == "block", "is_bad")
    urls = materialize(
        with_rule.withColumns(
            {"shape": mask_path_ids(F.col("path")), "is_bad": training_label}
        )
    )

    templates = compute_template_purity(urls, settings)
    predicted_verdict = F.when(F.col("purity") > max_purity, "block").otherwise("allow")
    return left_join_skewed(
        urls, templates, ["host", "shape"], F.xxhash64("page_id")
    ).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", predicted_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict)).cast(
                _RULE_TYPE
            ),
        )
        for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r), reverse=True)
    ]
    return F.coalesce(*rule_matches, F.lit(None).cast(_RULE_TYPE))
