"""Test language identification: codeword design, decoding and accuracy on held-out documents."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import sort_rows, collect_rows
from wattledger.llm.corpus import read_corpus_table
from wattledger.llm.language import (
    LanguageModel,
    design_codewords,
    fit_languages,
    identify_languages,
)
from wattledger.llm.queries import language_predictions

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
LANGUAGES = [f"l{n}" for n in range(9)]


def generate_language_text(language: str, seed: int, n_words: int = 60) -> str:
    """Generate text in a synthetic language from a language-specific set of syllables."""
    choose = random.Random(language).choice
    syllables = [choose("bdfgklmnprstж") + choose("aeiouö") for _ in range(12)]
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (i, generate_language_text(LANGUAGES[i % 9], i), LANGUAGES[i % 9])
        for i in range(180)
    ]
    invalid_rows = [
        (500, None, "l0"),
        (501, "123", "digits"),
        (502, "text", None),
        (None, "ba", "l0"),
    ]
    return fit_languages(
        create_documents_df(spark, labelled_rows + invalid_rows, LABELLED_SCHEMA)
    )


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 60])
def test_codewords_have_min_hamming_distance_and_no_constant_bits(n_languages):
    codewords = design_codewords(n_languages)
    assert (np.abs(codewords.sum(axis=0)) < n_languages).all()
    assert min((a != b).mean() for a, b in combinations(codewords, 2)) > 0.3


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = design_codewords(4)
    uniform_model = LanguageModel(
        list("abcd"), codewords, np.full(codewords.shape, 1 / 7), np.zeros(0)
    )
    for bit in range(7):
        assert (
            uniform_model.decode(codewords[2] * np.where(np.arange(7) == bit, -1, 1))[0]
            == "c"
        )

    differing_bits = np.flatnonzero(codewords[0] != codewords[1])[:2]
    ambiguous_code = np.where(
        np.isin(np.arange(7), differing_bits), codewords[0], codewords[1]
    )
    assert uniform_model.decode(ambiguous_code)[2]
    bit_weights = uniform_model.trust.copy()
    bit_weights[1], bit_weights[1, differing_bits] = 1 / 5, 0
    weighted_model = LanguageModel(list("abcd"), codewords, bit_weights, np.zeros(0))
    assert weighted_model.decode(ambiguous_code)[::2] == ("b", False)


def test_identifies_language_of_unseen_texts(spark, model):
    docs = [
        (i, generate_language_text(language, 1000 + i).upper(), "wrong")
        for i, language in enumerate(LANGUAGES)
    ]
    predictions_df = identify_languages(
        create_documents_df(spark, docs, LABELLED_SCHEMA), model
    )
    assert model.languages == LANGUAGES
    assert collect_rows(predictions_df.drop("score")) == [
        (*row, False) for row in enumerate(LANGUAGES)
    ]


def test_flags_mixed_and_unknown_languages_as_ambiguous_and_uses_full_text(model):
    assert model.identify(
        f"{generate_language_text('l1', 1)} {generate_language_text('l2', 2)}"
    )[2]
    assert model.identify("漢字かな交じり文 " * 20)[2]
    assert (
        model.identify(
            f"{generate_language_text('l1', 1, 20_000)} {generate_language_text('l2', 2, 100_000)}"
        )[0]
        == "l2"
    )


def test_returns_prediction_for_every_edge_case_row(spark, model):
    docs = [(1, "12 + 34 ... 😀", "a"), *EDGE_CASE_DOCUMENTS]
    predictions = collect_rows(
        identify_languages(create_documents_df(spark, docs), model)
    )
    assert [row[:1] for row in predictions] == sort_rows(row[:1] for row in docs)
    assert [row[0] for row in predictions if row[1] == "und"] == [
        None,
        1,
        9001,
        9002,
        9003,
    ]
    assert all(0 <= score <= 1 for _, _, score, _ in predictions)
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labelled, expected", [([], "und"), ([(1, "only", "en")], "en")]
)
def test_fewer_than_two_languages(spark, labelled, expected):
    assert (
        fit_languages(create_documents_df(spark, labelled, LABELLED_SCHEMA)).identify(
            "text"
        )[0]
        == expected
    )


def test_held_out_accuracy(spark, warehouse):
    sf_dir = warehouse("sf0.01")
    predictions_df = language_predictions(spark, sf_dir).join(
        read_corpus_table(spark, sf_dir, "documents"), "doc_id"
    )
    pairs = collect_rows(predictions_df.where("held_out"), "lang", "lang_pred")
    assert (
        len(pairs) > 150
        and np.mean([label == prediction for label, prediction in pairs]) > 0.98
    )
