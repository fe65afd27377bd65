"""Test benchmark search with the positional index against a brute-force scan."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import sort_rows, collect_rows, table
from wattledger.llm.corpus import read_corpus_table
from wattledger.llm.decontamination import drop_contaminated, find_contamination
from wattledger.llm.documents import row_key
from wattledger.llm.phrase_index import PhraseIndex, extract_terms
from wattledger.llm.queries import benchmark_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text(1, 25, per_line=25).split()
BENCHMARK = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[10:])),
    (3, "École, straße!"),
    (4, "word"),
    (5, "again and " * 6),
    (6, "tick tock tock tick tick tack tock tick tack tick"),
    (7, "these words are nowhere"),
    (8, None),
    (9, "?!"),
    (None, "no name"),
]


def build_corpus() -> list[tuple]:
    rng = random.Random(0)
    vocabulary = ["tick", "tock", "tack"]
    return [
        (1, f"{generate_text(2, 30)} {'_'.join(QUESTION).upper()}", "a"),
        (2, " ".join(QUESTION[3:13] + ["break"] + QUESTION[3:14]), "a"),
        (3, " ".join(QUESTION[:9]), "a"),
        (
            4,
            " ".join(QUESTION[:4] + ["um"] + QUESTION[4:8] + ["er"] + QUESTION[8:10]),
            "a",
        ),
        (5, " ".join(QUESTION[:4] + ["um", "er", "ah"] + QUESTION[4:10]), "a"),
        (6, "ÉCOLE Straße; école straße; no name", "a"),
        (6, "a second text under one id", "a"),
        (None, "one word", "a"),
        *((i, " ".join(rng.choices(vocabulary, k=300)), "b") for i in range(100, 160)),
        *EDGE_CASE_DOCUMENTS,
    ]


def split_words(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_search(
    docs: list[tuple], benchmark: list[tuple], slop: int = 2
) -> list[tuple]:
    ngrams_by_first_word = defaultdict(list)
    result = []
    for item_id, text in benchmark:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngrams_by_first_word[words[start]].append(
                (item_id, words[start : start + 10])
            )
    for doc_id, text, *_ in docs:
        words = split_words(text)
        hit_positions = set()
        exact_ids = set()
        near_ids = set()
        for start, word in enumerate(words):
            lookahead = words[start : start + 10 + slop]
            for item_id, ngram in ngrams_by_first_word.get(word, ()):
                if ngram[-1] not in lookahead:
                    continue
                window_iter = iter(lookahead[: len(ngram) + slop])
                if lookahead[: len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    exact_ids.add(item_id)
                elif all(term in window_iter for term in ngram):
                    near_ids.add(item_id)
        item_id_lists = sorted(exact_ids - {None}), sorted(
            near_ids - exact_ids - {None}
        )
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                bool(hit_positions),
                *item_id_lists,
            )
        )
    return sort_rows(result)


def test_exact_and_proximity_matches_equal_brute_force(any_size):
    result = find_contamination(
        create_documents_df(any_size, build_corpus()),
        create_documents_df(any_size, BENCHMARK, BENCHMARK_SCHEMA),
    )
    result = result.toArrow()
    columns = "doc_id", "n_words", "n_hit", "contaminated", "item_ids", "near_item_ids"
    assert collect_rows(result, *columns) == brute_force_search(
        build_corpus(), BENCHMARK
    )
    matches = {
        r["doc_id"]: [tuple(m.values()) for m in r["matches"]]
        for r in result.to_pylist()
    }
    assert matches[2] == [(0, 10, 0), (11, 21, 0), (12, 22, 0)]
    assert (matches[3], matches[4], matches[5]) == ([], [(0, 12, 2)], [])
    assert any(matches[doc_id] for doc_id in range(100, 160))


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = create_documents_df(spark, build_corpus())
    clean_df = drop_contaminated(docs_df, table(spark, BENCHMARK_SCHEMA, BENCHMARK))
    assert clean_df.columns == docs_df.columns
    expected_ids = [
        row[:1] for row in brute_force_search(build_corpus(), BENCHMARK) if not row[3]
    ]
    assert collect_rows(clean_df, "doc_id") == expected_ids


@pytest.mark.parametrize(
    "docs, benchmark", [([], BENCHMARK), ([(1, "two words", "a")], [])]
)
def test_handles_empty_documents_or_benchmark(spark, docs, benchmark):
    result_df = find_contamination(
        create_documents_df(spark, docs), table(spark, BENCHMARK_SCHEMA, benchmark)
    )
    assert collect_rows(result_df.drop("matches")) == brute_force_search(
        docs, benchmark
    )


def test_full_index_supports_arbitrary_phrase_queries(spark):
    docs_df = table(spark, "doc_id bigint, text string", [(1, "To be, or not to be")])
    index = PhraseIndex.build(docs_df.withColumns(row_key("doc_id")))
    phrases_df = table(spark, "phrase string", [("to be",), ("be not",), ("not or",)])
    matches_df = index.search(
        phrases_df.withColumn("terms", extract_terms(F.col("phrase"))), slop=1
    )
    expected = [("be not", 1, 4), ("to be", 0, 2), ("to be", 4, 6)]
    assert collect_rows(matches_df, "phrase", "start", "end") == expected


def test_query_matches_brute_force_on_sample_data(spark, warehouse):
    sf_dir = warehouse("sf0.01")
    docs, benchmark = (
        collect_rows(read_corpus_table(spark, sf_dir, name))
        for name in ("documents", "benchmark")
    )
    expected = []
    for doc_id, n_words, n_hit, contaminated, exact_ids, near_ids in brute_force_search(
        docs, benchmark
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, exact_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(exact_ids),
                digest,
                contaminated,
                len(near_ids),
            )
        )
    assert collect_rows(benchmark_contamination(spark, sf_dir)) == expected
    assert any(row[5] for row in expected)
