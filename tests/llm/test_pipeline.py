"""End-to-end tests for the corpus pipeline, with each stage's output feeding the next."""

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import collect_rows, table
from wattledger.scratch import materialize_as_parquet

CORPUS_SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint"
QUESTION = generate_text(99, 20, per_line=20)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = table(spark, "item_id bigint, text string", [(1, QUESTION)])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_removes_only_expected_content(spark, folder):
    corpus = [
        *((i, f"Site menu\n{generate_text(i, 40)}", "one site") for i in range(5)),
        *(
            (i, f"{generate_text(i, 40)}\nAll rights reserved", f"site{i}")
            for i in range(10, 22)
        ),
        *((i, generate_text(30, 40), f"site{i}") for i in range(30, 33)),
        (40, f"{generate_text(40, 40)} {QUESTION}", "site"),
        (41, "too short", "site"),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = create_documents_df(
        spark, [(*row, None, -1) for row in corpus], CORPUS_SCHEMA
    )
    input_dtypes, outputs = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = outputs[name] = materialize_as_parquet(
            stage(spark, docs_df, folder), name
        )
    ids = {
        name: [row[0] for row in collect_rows(output_df, "doc_id")]
        for name, output_df in outputs.items()
    }

    clean_ids = [None, *range(5), *range(10, 22), 30]
    assert (
        ids["quality_rules"]
        == ids["line_dedup"]
        == [*clean_ids, 31, 32, 40, 9006, *[9008] * 3]
    )
    assert ids["near_dedup"] == [*clean_ids, 40, 9006, 9008, 9008]
    assert ids["decontamination"] == [*clean_ids, 9006, 9008, 9008]
    assert set(ids["packing"]) == set(ids["decontamination"])

    final_rows = collect_rows(
        outputs["decontamination"], "doc_id", "text", "n_chars", "clean_text", "KEPT"
    )
    assert all(row[2:] == (len(row[1]), "extra", "extra") for row in final_rows)
    text_by_id = {row[0]: row[1] for row in final_rows}
    assert (text_by_id[1], text_by_id[11]) == (
        generate_text(1, 40),
        generate_text(11, 40),
    )
    assert text_by_id[10].endswith("All rights reserved")


def test_decontamination_drops_benchmark_passages_with_inserted_words(spark, folder):
    # Synthetic passages: document n has n filler words inserted.
    words = QUESTION.split()
    corpus = [
        (n, " ".join([*words[:5], *["um"] * n, *words[5:10]]), "site") for n in range(4)
    ]
    decontaminated_df = corpus_pipeline.decontamination(
        spark, create_documents_df(spark, corpus), folder
    )
    assert collect_rows(decontaminated_df, "doc_id") == [(3,)]


def test_empty_corpus_returns_no_rows(spark, folder):
    table(spark, CORPUS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
