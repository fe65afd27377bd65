"""Test quality rules and cross-site line deduplication against brute-force and SQL references."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import assert_matches_sql, sort_rows, collect_rows
from wattledger.llm.line_dedup import (
    remove_cross_site_lines,
    find_cross_site_duplicates,
)
from wattledger.llm.quality import METRIC_NAMES, QualityThresholds, apply_quality_rules
from wattledger.llm.queries import cross_site_line_removal, quality_verdicts
from wattledger.specs import load_spec_sql

MENU = "Home | News | About us | Contact"
FOOTER = generate_text(100, 60, per_line=60)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normal(line: str) -> str:
    return " ".join(split_words(line)).lower()


def reference_remove_lines(text: str | None, lines_to_remove) -> str | None:
    return text and "\n".join(
        line for line in text.split("\n") if normal(line) not in lines_to_remove
    )


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_quality_rules(
    docs: list[tuple], thresholds: QualityThresholds
) -> list[tuple]:
    texts_by_host, result = defaultdict(set), []
    for _, text, host in docs:
        texts_by_host[host or ""] |= {text} if split_words(text) else set()
    boilerplate = {}
    for host, host_texts in texts_by_host.items():
        counts = Counter(
            line
            for text in host_texts
            for line in {*map(normal, text.split("\n"))} - {""}
        )
        threshold = max(
            thresholds.max_line_documents,
            thresholds.max_line_percent * len(host_texts) / 100,
        )
        boilerplate[host] = {line for line, n in counts.items() if n > threshold}
    for doc_id, text, host in docs:
        metrics = reference_quality_metrics(text)
        clean_text = reference_remove_lines(text, boilerplate[host or ""])
        n_words = metrics[0]
        n_clean_words = len(split_words(clean_text))
        base_failed = n_words < 10 or 100 * metrics[-1] > 20 * n_words
        is_kept = (
            not base_failed and n_clean_words >= 10 and 5 * n_clean_words >= n_words
        )
        result.append((doc_id, *metrics, clean_text, base_failed, is_kept))
    return sort_rows(result)


def build_site_documents() -> list[tuple]:
    return [
        *((i, f"{MENU}\n{generate_text(i, 40)}\n\n{FOOTER}", "news") for i in range(6)),
        (
            10,
            f" {MENU.upper().replace(' ', chr(9))}  \r\n{generate_text(10, 9)}\n{MENU}",
            "news",
        ),
        (11, f"{generate_text(11, 14)}\n{FOOTER}", "news"),
        (12, f"{generate_text(12, 15)}\n{FOOTER}", "news"),
        *(
            (i, f"{MENU}\n{generate_text(i, 40)}", "at the limit")
            for i in range(20, 23)
        ),
        *(
            (i, f"{MENU}\n{generate_text(i, 40)}", [None, ""][i % 2])
            for i in range(30, 34)
        ),
        *((i, generate_text(40, 40), "copies") for i in range(40, 50)),
        *(
            (i, generate_text(i, 20) + f"\n{MENU}" * (i < 205), "large")
            for i in range(200, 260)
        ),
        (60, "a b c d e f a b c d e f g " + generate_text(60, 47), "odd"),
        (61, "a b c d e f a b c d e f g " + generate_text(61, 46), "odd"),
        (62, "same line\nsame line\nSame line\n\n\n \n \na a a a a a", "odd"),
        (5, f"{MENU}\n{generate_text(5, 40)}\n\n{FOOTER}", "news"),
        (5, f"{MENU}\n{generate_text(5, 40)}\n\n{FOOTER}", "elsewhere"),
        *EDGE_CASE_DOCUMENTS,
    ]


def test_quality_rules_match_brute_force(any_size):
    docs = build_site_documents()
    thresholds = QualityThresholds(max_line_percent=10)
    result = apply_quality_rules(
        create_documents_df(any_size, docs), limits=thresholds
    ).toArrow()
    assert collect_rows(
        result, "doc_id", *METRIC_NAMES, "clean_text", "base_failed", "kept"
    ) == reference_quality_rules(docs, thresholds)
    kept_by_id, n_removed_by_id = (
        dict(collect_rows(result, "doc_id", name))
        for name in ("kept", "n_removed_lines")
    )
    assert [kept_by_id[i] for i in (0, 10, 11, 12, 40, 60, 61)] == [1, 0, 0, 1, 1, 1, 0]
    assert [n_removed_by_id[i] for i in (0, 10, 20, 30, 40, 200)] == [2, 2, 0, 1, 0, 0]
    assert set(collect_rows(result, "site", "id_hash", "_aside_0", "a.b")) == {
        ("extra",) * 4
    }
    assert "KEPT" not in result.column_names


def test_removes_repeated_lines_from_skewed_host_and_keeps_one_near_duplicate(any_size):
    """The skewed host has a third of the rows, and no repeated line is in over 1% of its texts."""
    article = generate_text(7001, 60)
    null_id_article = generate_text(7002, 60)
    skewed_host_docs = [
        *((i, f"{generate_text(i, 40 if i < 9 else 5)}\n{FOOTER}") for i in range(10)),
        *((i, f"{MENU}\n{generate_text(i, 40)}") for i in range(10, 19)),
        *((i, f"{article}\nversion {i}") for i in (None, *range(20, 31))),
        *((None, f"{null_id_article}\ndraft {i}") for i in range(10)),
    ]
    docs = [(doc_id, text, "hot") for doc_id, text in skewed_host_docs]
    docs += [
        (i, generate_text(i, 12), f"site{i % 20}" if i % 3 else "hot")
        for i in range(1000, 5500)
    ]
    result = apply_quality_rules(create_documents_df(any_size, docs)).toArrow()
    assert result.num_rows == len(docs)

    result_rows = collect_rows(result, "doc_id", "clean_text", "kept")
    results_by_id = {
        doc_id: (clean_text, is_kept) for doc_id, clean_text, is_kept in result_rows
    }
    assert [results_by_id[i] for i in range(1, 9)] == [
        (generate_text(i, 40), True) for i in range(1, 9)
    ]
    assert results_by_id[9] == (generate_text(9, 5), False)
    assert all(results_by_id[i] == (f"version {i}", False) for i in range(21, 31))
    unchanged_ids = {0, *range(10, 19), 20, *range(1000, 5500)}
    assert all(
        results_by_id[i] == (text, True) for i, text, _ in docs if i in unchanged_ids
    )
    (retained_text,) = (
        clean_text
        for doc_id, clean_text, is_kept in result_rows
        if doc_id is None and is_kept
    )
    assert retained_text.startswith(null_id_article)


@pytest.mark.parametrize("keep_first", [False, True])
def test_removes_lines_meeting_min_sites_threshold(any_size, keep_first):
    docs = [
        *(
            (i, f"{generate_text(i, 20)}\n\nAll  rights reserved", f"site{i}")
            for i in range(100, 130)
        ),
        *(
            (i, f"Just enough\n{generate_text(i, 5)}\nJUST ENOUGH", site)
            for i, site in enumerate("abc")
        ),
        (3, "just enough", None),
        (None, "just enough\n", "a"),
        *((i, "one short", ["a", "b", None, ""][i % 4]) for i in range(200, 500)),
        *EDGE_CASE_DOCUMENTS,
    ]
    first_doc_ids = {"all rights reserved": 100, "just enough": 0}
    expected = [
        (
            i,
            reference_remove_lines(
                text,
                {
                    line
                    for line in first_doc_ids
                    if not keep_first or first_doc_ids[line] != i
                },
            ),
            text,
        )
        for i, text, _ in docs
    ]
    result_df = remove_cross_site_lines(
        create_documents_df(any_size, docs), min_sites=4, keep_first=keep_first
    )
    assert collect_rows(result_df, "doc_id", "clean_text", "text") == sort_rows(
        expected
    )


def test_lines_near_the_threshold_are_counted_exactly(spark):
    """Line n appears on n sites. Low-precision sketches would misclassify many near the threshold."""
    site_col = F.explode(F.sequence(F.lit(1), "id")).alias("site")
    lines_df = (
        spark.range(1, 900)
        .select("id", F.lit(0), site_col)
        .toDF("line_hash", "doc_id", "site")
    )
    duplicates = collect_rows(
        find_cross_site_duplicates(lines_df, 400, sketch_bits=7),
        "line_hash",
        "n_sites",
        "is_exact",
    )
    assert [line for line, _, _ in duplicates] == list(range(400, 900))
    assert all(line == n_sites for line, n_sites, is_exact in duplicates if is_exact)
    assert duplicates[0][2] and not duplicates[-1][2]


@pytest.mark.parametrize("operator", [apply_quality_rules, remove_cross_site_lines])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("query", [quality_verdicts, cross_site_line_removal])
def test_query_matches_reference_sql(spark, warehouse, query):
    sf_dir = warehouse("sf0.01")
    sql = f"CREATE VIEW documents AS FROM '{sf_dir}/documents.parquet';\n{load_spec_sql(query)}"
    assert_matches_sql(query(spark, sf_dir), sql, sf_dir)
