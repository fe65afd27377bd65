"""Tests for string kernel correctness and toxicity scoring on obfuscated and held-out text."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import sort_rows, collect_rows, table
from wattledger.llm.corpus import read_corpus_table
from wattledger.llm.misspellings import generate_substitutions, generate_insertions
from wattledger.llm.queries import toxicity_scores
from wattledger.llm.sampling import sample_per_label
from wattledger.llm.sentences import Sentences
from wattledger.llm.string_kernel import DECAY, LENGTH, MAX_SKIPPED, LandmarkKernel
from wattledger.llm.toxicity import fit_toxicity, score_toxicity

# The toxic sentences and their obfuscated variants are synthetic test data.
INSULTS = ["idiot", "stupid", "moron", "pathetic"]
NON_TOXIC_WORDS = "you are a such the very idea studio idiom student more morning path poetic kind".split()
LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    sentences = []
    labels = [(1, None), (None, 1), (9001, 1), (0, 0)]
    for doc_id in range(240):
        words = rng.sample(NON_TOXIC_WORDS, 5) + rng.sample(INSULTS, doc_id % 2)
        sentences.append((doc_id, " ".join(rng.sample(words, len(words))), "chat"))
        labels.append((doc_id, doc_id % 2))
    docs_df = create_documents_df(spark, [*sentences, (9001, None, None)])
    return fit_toxicity(docs_df, create_documents_df(spark, labels, LABEL_SCHEMA))


def reference_kernel(a: str, b: str) -> float:
    def extract_features(word: str) -> Counter:
        padded = word and f" {word} ".ljust(LENGTH)
        features = Counter()
        for indices in combinations(range(len(padded)), LENGTH):
            if (n_skipped := indices[-1] - indices[0] + 1 - LENGTH) <= MAX_SKIPPED:
                features["".join(padded[i] for i in indices)] += DECAY**n_skipped
        return features

    features_a = extract_features(a)
    features_b = extract_features(b)
    norm_product = math.hypot(*features_a.values()) * math.hypot(*features_b.values())
    return sum(features_a[key] * features_b[key] for key in features_a) / (
        norm_product or 1
    )


def test_kernel_matches_reference():
    landmarks = ["idiot", "banana", "ñandú", "a"]
    words = [
        *landmarks,
        "",
        "",
        "idxiot",
        "bananarama",
        "to",
        "漢字かな",
        *NON_TOXIC_WORDS,
    ] * 30
    expected = [
        [reference_kernel(word, landmark) for landmark in landmarks] for word in words
    ]
    np.testing.assert_allclose(
        LandmarkKernel(landmarks).matrix(words), expected, atol=1e-12
    )
    assert LandmarkKernel(landmarks).matrix(["idiiiioooot"])[0, 0] == pytest.approx(1)


def test_sentences_are_split_and_normalized():
    sentences = Sentences.of(
        pa.array(["  One, two. Th-ree!\nf. o. u. r more", "", "w0 " * 30])
    )
    sentence_texts = [sentences.spell(i) for i in range(sentences.text_bounds[-1])]
    assert list(filter(None, sentence_texts[: sentences.text_bounds[1]])) == [
        "one two",
        "three",
        "four more",
    ]
    assert [
        len(sentence.split()) for sentence in sentence_texts[sentences.text_bounds[1] :]
    ] == [0, 24, 6]


def test_flags_obfuscated_insults_but_not_similar_non_toxic_words(spark, model):
    toxic_words = ["IDIOT!", "i.d.i.o.t", "m o r o n", "stuuuupid"]
    toxic_words += ["idxiot", "stuqpid", "morzon", "pathe7tic"]
    non_toxic_words = [
        "idiom",
        "studio",
        "morning",
        "poetic",
        "patient",
        "mirror",
        "idiosyncratic",
    ]
    docs = [
        (i, f"you are such a {word} today", "a")
        for i, word in enumerate(toxic_words + non_toxic_words)
    ]
    predicted = [
        row[2]
        for row in collect_rows(score_toxicity(create_documents_df(spark, docs), model))
    ]
    assert predicted == [1] * len(toxic_words) + [0] * len(non_toxic_words)


def test_generates_all_insertions_and_substitutions():
    assert generate_insertions("abc", 2) == ["a??bc", "a?b?c", "ab??c"]
    assert generate_substitutions("abc") == ["?bc", "a?c", "ab?"]
    assert generate_insertions("a", 1) == generate_substitutions("") == []


def test_flags_insults_with_insertions_but_not_substitutions(model):
    def detection_rate(misspell) -> float:
        texts = [f"you are a {word}" for insult in INSULTS for word in misspell(insult)]
        return np.mean(model.worst_sentences(pa.array(texts))[0] >= 0)

    assert detection_rate(lambda insult: generate_insertions(insult, 1, "x")) == 1
    assert detection_rate(lambda insult: generate_insertions(insult, 2, "z")) > 0.6
    assert detection_rate(lambda insult: generate_substitutions(insult, "k")) < 0.1


def test_learns_insult_that_always_cooccurs_with_more_toxic_sentence(spark):
    texts = ["you are kind. such a poetic idea.", "you stupid idiot. such a clown."]
    docs = [(i, f"{texts[i % 2]} {generate_text(i, 6)}", "chat") for i in range(160)]
    labels_df = table(spark, LABEL_SCHEMA, [(i, i % 2) for i in range(160)])
    fitted_model = fit_toxicity(create_documents_df(spark, docs), labels_df)
    margins, _ = fitted_model.worst_sentences(
        pa.array(["what a clown", "such a kind idea"])
    )
    assert list(margins >= 0) == [True, False]


def fit_on_words(spark, toxic_words: list[str]):
    """Fit a model on one toxic and one non-toxic sentence per synthetic insult."""
    rng, docs = random.Random(1), []
    for word in toxic_words:
        for suffix in ("", word):
            docs.append(
                (len(docs), " ".join([*rng.sample(NON_TOXIC_WORDS, 5), suffix]), "chat")
            )
    labels_df = table(spark, LABEL_SCHEMA, [(i, i % 2) for i in range(len(docs))])
    return fit_toxicity(create_documents_df(spark, docs), labels_df)


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.sample("abcdefghijlmnopqrstuvw", 6)) for _ in range(n_words)]


def flagged_fraction(fitted_model, words: list[str]) -> float:
    """Return the fraction of words flagged as toxic, scoring each alone to exclude context."""
    return np.mean(fitted_model.worst_sentences(pa.array(words))[0] >= 0)


def test_learns_large_insult_vocabulary_with_misspellings(spark):
    insults = generate_words(2, 60)
    fitted_model = fit_on_words(spark, insults * 10)
    insertion_variants = [
        word for insult in insults for word in generate_insertions(insult, 1, "x")
    ]
    substitution_variants = [
        word for insult in insults for word in generate_substitutions(insult, "k")
    ]
    assert flagged_fraction(fitted_model, insults) == 1
    assert flagged_fraction(fitted_model, insertion_variants) > 0.98
    assert flagged_fraction(fitted_model, substitution_variants) < 0.05


def test_learns_rare_insults(spark):
    insults = generate_words(3, 500)
    fitted_model = fit_on_words(spark, insults * 2)
    assert flagged_fraction(fitted_model, insults) > 0.98
    assert flagged_fraction(fitted_model, generate_words(4, 200)) == 0


def test_learns_from_toxic_sentences_whose_insult_occurs_once(spark):
    singleton_insults = generate_words(5, 20)
    fitted_model = fit_on_words(spark, INSULTS * 20 + singleton_insults)
    assert flagged_fraction(fitted_model, singleton_insults) == 1
    assert flagged_fraction(fitted_model, NON_TOXIC_WORDS) == 0


def test_kernel_supports_many_landmarks():
    landmarks = generate_words(6, 5000)
    kernel = LandmarkKernel(landmarks)
    words = [landmarks[0], "", landmarks[-1] + "x"]
    expected = np.array(
        [[reference_kernel(word, landmark) for landmark in landmarks] for word in words]
    )
    coefficients = np.arange(1.0, 5001.0)
    np.testing.assert_allclose(kernel.matrix(words), expected, atol=1e-12)
    np.testing.assert_allclose(
        kernel.expand(words, coefficients), expected @ coefficients
    )


def test_scores_every_row_without_truncating_text(spark, model):
    long_doc = (1, "you are very kind. " * 50_000 + "You moron", "a")
    scores = collect_rows(
        score_toxicity(
            create_documents_df(spark, [long_doc, *EDGE_CASE_DOCUMENTS]), model
        )
    )
    assert [row[:1] for row in scores] == sort_rows(
        row[:1] for row in [long_doc, *EDGE_CASE_DOCUMENTS]
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted, _ in scores
    )
    scores_by_id = {row[0]: row[1:] for row in scores}
    assert scores_by_id[1][1:] == (1, "you moron")
    assert scores_by_id[9001] == scores_by_id[9002] == scores_by_id[
        9003
    ] and scores_by_id[9001][1:] == (0, "")
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_returns_scores_with_empty_or_single_class_labels(spark, labels):
    docs_df = create_documents_df(
        spark,
        [(1, "you idiot", "a"), (2, "an idiot", "a"), (3, generate_text(3, 9), "a")],
    )
    scores = collect_rows(
        score_toxicity(
            docs_df, fit_toxicity(docs_df, table(spark, LABEL_SCHEMA, labels))
        )
    )
    assert [row[2] for row in scores[:2]] == [any(toxic for _, toxic in labels)] * 2


def test_training_sample_size_is_bounded_per_label(spark):
    labeled_df = (
        spark.range(50_000).select("id", F.col("id") < 30).toDF("doc_id", "label")
    )
    label_counts = dict(
        collect_rows(sample_per_label(labeled_df, 200).groupBy("label").count())
    )
    assert label_counts[True] == 30 and 150 < label_counts[False] < 250


def test_held_out_accuracy_and_recall(spark, warehouse):
    data_dir = warehouse("sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    results = collect_rows(scored_df, "doc_id", "held_out", "toxic", "predicted")
    assert all(
        held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        for i, held_out, *_ in results
    )
    confusion_matrix = Counter(
        (toxic, predicted) for _, held_out, toxic, predicted in results if held_out
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        > 0.96 * confusion_matrix.total()
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
