"""Sentence-level toxicity scoring using an SVM with a subsequence string kernel.

The kernel between two sentences is the sum of :mod:`string_kernel` over pairs of their distinct
words. It is approximated by the Nystroem method, with one-word sentences as landmarks, and a linear
SVM is trained in that feature space. A sentence's margin is then a sum over its words, so each word
is compared with the landmarks only once. A text's score is that of its most toxic sentence.

Labels may apply to single sentences or to longer texts. Every sentence in a clean text is clean,
but a toxic label only implies at least one toxic sentence. Training therefore alternates, as in
multiple-instance learning (Andrews et al., 2002): Spark finds each text's most toxic sentence under
the current model, those sentences inherit their texts' labels, and the SVM is refitted on them.
This would never learn an insult that always co-occurs with a stronger one, so highly predictive
words are also added as one-word training examples, along with their :mod:`misspellings`.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.documents import empty_if_null
from wattledger.llm.joins import prepare_join_side
from wattledger.llm.misspellings import (
    generate_substitutions,
    generate_probe_landmarks,
    generate_insertions,
)
from wattledger.llm.sampling import sample_per_label, checkpoint_training_texts
from wattledger.llm.sentences import Sentences
from wattledger.llm.string_kernel import MAX_SKIPPED, LandmarkKernel
from wattledger.llm.tasks import map_batches, map_texts

TEXTS_PER_LABEL = 1200
LANDMARKS = 512
MINING_PASSES = 2
PENALTY = 1.0
# The margin of an empty sentence. It is fixed so that words unseen in training score as clean.
BIAS = -1.0
# A text on the SVM's margin scores about 0.95 or 0.05.
SCORE_SLOPE = 3.0

_CACHED_WORDS = 1_000_000
# Minimum lift (frequency in toxic texts relative to clean texts) for a candidate toxic word.
_MIN_TOXIC_WORD_LIFT = 4
# A word is an insult (toxic on its own) if it reaches this lift and this fraction of the top lift.
_INSULT_LIFT, _INSULT_SHARE = 16, 1 / 3
# Sample weights, relative to one mined sentence, of an insult, all its obfuscated spellings
# combined, and each near miss.
_INSULT_WEIGHT = 40
_DISGUISE_WEIGHT = 112
_NEAR_MISS_WEIGHT = 18

# Maps (sentence, is_toxic) to its sample weight.
Examples = Counter[tuple[str, bool]]


@dataclass
class ToxicityModel:
    """Kernel SVM whose sentence margin is ``BIAS`` plus a weighted sum of landmark kernels."""

    kernel: LandmarkKernel
    coefficients: np.ndarray
    _known: dict[str, float] = field(default_factory=dict, init=False, repr=False)

    def worst_sentences(self, texts: pa.Array) -> tuple[np.ndarray, list[str]]:
        """Return each text's maximum margin and the first sentence with that margin."""
        sentences = Sentences.of(texts)
        margins = sentences.sum_distinct(self.word_weights(sentences.vocabulary)) + BIAS
        top_indices = [
            start + margins[start:end].argmax()
            for start, end in pairwise(sentences.text_bounds)
        ]
        return margins[top_indices], [sentences.spell(index) for index in top_indices]

    def word_weights(self, words: np.ndarray) -> np.ndarray:
        """Return each normalised word's contribution to the margin, using a bounded cache."""
        weights = np.fromiter(
            map(self._known.get, words, repeat(np.nan)), float, len(words)
        )
        uncached = np.isnan(weights)
        # Rounding makes sums of weights exact, so scores do not depend on batching.
        weights[uncached] = (
            np.round(self.kernel.expand(words[uncached], self.coefficients) * 2**24)
            / 2**24
        )
        new_entries = zip(words[uncached], weights[uncached].tolist(), strict=True)
        self._known.update(islice(new_entries, _CACHED_WORDS - len(self._known)))
        return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row of ``docs``, returning ``doc_id``, a ``score`` from 0 to 1, ``predicted``
    (1 if the score is at least 0.5), and the normalised ``worst_sentence`` that sets the score.

    Only ``text`` is scored, and it is never truncated; ties go to the first sentence. Null or empty
    text scores as an empty sentence. Duplicate rows are preserved, ids may be null, empty input
    returns no rows, and other columns are ignored.
    """
    score = (1 + F.tanh(SCORE_SLOPE / 2 * F.col("margin"))) / 2
    predicted = (score >= 0.5).cast("int")
    return _find_most_toxic_sentences(docs.select("doc_id", "text"), model).select(
        "doc_id", score.alias("score"), predicted.alias("predicted"), "worst_sentence"
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_label: int = TEXTS_PER_LABEL,
    n_landmarks: int = LANDMARKS,
) -> ToxicityModel:
    """Train on the sentences or documents marked 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    About ``texts_per_label`` texts are sampled per class. They stay on the executors, and each pass
    collects one sentence per text. Null labels and texts are skipped, and (text, label) pairs are
    deduplicated. If no word distinguishes the toxic texts, the model always predicts clean.

    Training includes every insult with its misspellings and every mined sentence. Landmarks are
    added as needed to cover them, so ``n_landmarks`` is not an upper bound, and training memory
    grows quadratically with the toxic vocabulary.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("label")
    )
    sampled_labels = prepare_join_side(
        sample_per_label(binary_labels, texts_per_label).distinct()
    )
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .where(empty_if_null("text") != "")
    )
    sample = checkpoint_training_texts(texts)

    toxic_words = _compute_toxic_word_weights(sample)
    log_lifts = np.array(list(toxic_words.values()))
    # Weight by lift rather than log lift so that a few spurious words cannot outweigh one insult.
    model = ToxicityModel(LandmarkKernel(toxic_words), np.exp(log_lifts))
    if not toxic_words:
        return model

    min_log_lift = max(np.log(_INSULT_LIFT), log_lifts.max() + np.log(_INSULT_SHARE))
    insults = [
        word for word, log_lift in toxic_words.items() if log_lift >= min_log_lift
    ]
    synthetic_examples, landmarks = _build_misspelling_examples(insults)
    landmarks += list(toxic_words)[: n_landmarks * 2 // 5]
    clean = {""}
    for _ in range(MINING_PASSES):
        mined = (
            _find_most_toxic_sentences(sample, model)
            .select("label", "worst_sentence")
            .collect()
        )
        clean |= {sentence for is_toxic, sentence in mined if not is_toxic}
        toxic = sorted({sentence for is_toxic, sentence in mined if is_toxic} - clean)
        examples = Counter(
            [*zip(toxic, repeat(True)), *zip(sorted(clean), repeat(False))]
        )
        # Features come only from landmarks, so add landmarks for sentences with no known insult.
        without_insults = (
            sentence for sentence in toxic if set(sentence.split()).isdisjoint(insults)
        )
        words = sorted(
            {
                *landmarks,
                *_select_discriminative_words(without_insults, clean, toxic_words),
            }
        )
        model = _fit_sentence_model(
            examples + synthetic_examples,
            _build_landmark_kernel(words, clean, n_landmarks),
        )
    return model


def _find_most_toxic_sentences(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    # Python workers reuse broadcast values across tasks, which preserves the word weight cache.
    broadcast_model = texts.sparkSession.sparkContext.broadcast(model)
    output_schema = "margin double, worst_sentence string"
    return map_texts(
        texts, lambda batch: broadcast_model.value.worst_sentences(batch), output_schema
    )


def _compute_toxic_word_weights(sample: DataFrame) -> dict[str, float]:
    """Return the log lift of every word overrepresented in toxic texts, highest first."""
    label_counts = dict(sample.groupBy("label").count().collect())
    n_texts = F.col("n_texts")
    is_toxic = F.col("label")
    counts = (
        map_batches(
            sample,
            _count_document_frequencies,
            "label boolean, word string, n_texts bigint",
        )
        .groupBy("word")
        .agg(
            F.sum(F.when(is_toxic, n_texts)).alias("n_toxic"),
            F.sum(F.when(is_toxic, 0).otherwise(n_texts)).alias("n_clean"),
        )
    )
    n_toxic_texts = label_counts.get(True, 1)
    n_clean_texts = label_counts.get(False, 1)
    # With 0.5 smoothing, a word must occur in at least two toxic texts to qualify.
    lift = F.col("n_toxic") / (F.col("n_clean") * n_toxic_texts / n_clean_texts + 0.5)
    log_lifts = counts.where(lift >= _MIN_TOXIC_WORD_LIFT).select(
        "word", F.log(lift).alias("evidence")
    )
    return dict(log_lifts.orderBy(F.desc("evidence"), "word").collect())


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sentences = Sentences.of(batch["text"])
        counts = np.zeros((2, len(sentences.vocabulary)), np.int64)
        spans = pairwise(sentences.bounds[sentences.text_bounds])
        for label, (start, end) in zip(batch["label"].to_pylist(), spans, strict=True):
            # NumPy increments a repeated index only once, so this counts texts, not occurrences.
            counts[int(label), sentences.words[start:end]] += 1
        labels, word_ids = np.nonzero(counts)
        columns = [
            labels == 1,
            sentences.vocabulary[word_ids],
            counts[labels, word_ids],
        ]
        yield pa.record_batch(columns, names=["label", "word", "n_texts"])


def _build_misspelling_examples(insults: Sequence[str]) -> tuple[Examples, list[str]]:
    """Build weighted examples of insults and their misspellings, and landmarks to separate them."""
    examples = Counter({(insult, True): _INSULT_WEIGHT for insult in insults})
    landmarks = []
    for insult in insults:
        landmarks += [insult, *generate_probe_landmarks(insult)]
        examples.update(
            {
                (near_miss, False): _NEAR_MISS_WEIGHT
                for near_miss in generate_substitutions(insult)
            }
        )
        obfuscated = [
            word
            for n in range(1, MAX_SKIPPED + 1)
            for word in generate_insertions(insult, n)
        ]
        examples.update(
            {(word, True): _DISGUISE_WEIGHT / len(obfuscated) for word in obfuscated}
        )
    return examples, landmarks


def _select_discriminative_words(
    toxic: Iterable[str], clean: Iterable[str], toxic_words: Iterable[str]
) -> set[str]:
    """Select each toxic sentence's ``toxic_words``, or else its words absent from ``clean``."""
    clean_words = {word for sentence in clean for word in sentence.split()}
    candidates, selected = set(toxic_words), set()
    for sentence in toxic:
        words = set(sentence.split())
        selected |= (words & candidates) or (words - clean_words)
    return selected


def _build_landmark_kernel(
    words: list[str], clean: Iterable[str], n_landmarks: int
) -> LandmarkKernel:
    """Build a kernel whose landmarks are ``words`` and the most similar words in ``clean``."""
    clean_words = sorted(
        {word for sentence in clean for word in sentence.split()} - set(words)
    )
    similarity = LandmarkKernel(words).expand(clean_words, np.ones(len(words)))
    n_nearest = max(n_landmarks - len(words), n_landmarks // 3)
    nearest_indices = np.argsort(-similarity, kind="stable")[:n_nearest]
    return LandmarkKernel([*words, *(clean_words[index] for index in nearest_indices)])


def _fit_sentence_model(examples: Examples, kernel: LandmarkKernel) -> ToxicityModel:
    """Fit the SVM in the Nystroem feature space of the kernel's landmarks."""
    eigvals, eigvecs = np.linalg.eigh(kernel.matrix(kernel.landmarks))
    whitening = eigvecs[:, eigvals > 1e-6] / np.sqrt(eigvals[eigvals > 1e-6])

    sentences, is_toxic = zip(*examples, strict=True)
    features = _compute_sentence_kernel(kernel, sentences) @ whitening
    signs = np.where(is_toxic, 1.0, -1.0)
    weights = _fit_linear_svm(features, signs, np.array(list(examples.values())))
    return ToxicityModel(kernel, whitening @ weights)


def _compute_sentence_kernel(
    kernel: LandmarkKernel, sentences: Sequence[str]
) -> np.ndarray:
    """Compute the kernel matrix between sentences and landmarks."""
    result = np.zeros((len(sentences), len(kernel.landmarks)))
    for start in range(0, len(sentences), 500):
        tokenized = [sentence.split() for sentence in sentences[start : start + 500]]
        word_ids = {
            word: i
            for i, word in enumerate(sorted({w for ws in tokenized for w in ws}))
        }
        word_kernel = kernel.matrix(list(word_ids))
        for row, words in enumerate(tokenized, start):
            result[row] = word_kernel[sorted({word_ids[word] for word in words})].sum(
                axis=0
            )
    return result


def _fit_linear_svm(
    features: np.ndarray, signs: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Minimise the L2-regularised squared hinge loss using damped Newton steps.

    Each row's loss is scaled by its entry in ``sample_weights``.
    """
    scales = np.sqrt(sample_weights)
    rows = features * (scales * signs)[:, None]
    targets = scales * (1 - BIAS * signs)

    def objective(weights: np.ndarray) -> float:
        slack = np.maximum(targets - rows @ weights, 0)
        return weights @ weights / 2 + PENALTY * slack @ slack

    weights = np.zeros(rows.shape[1])
    for _ in range(50):
        is_active = rows @ weights <= targets
        active = rows[is_active]
        hessian = np.eye(len(weights)) / (2 * PENALTY) + active.T @ active
        step = np.linalg.solve(hessian, targets[is_active] @ active) - weights
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(6)), key=objective
        )
        if objective(next_weights) >= 0.999 * objective(weights):
            break
        weights = next_weights
    return weights
