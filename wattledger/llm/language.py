"""Language identification using error-correcting output codes.

Each language has a codeword of +1 and -1 values. Each bit splits the languages into two groups,
which a binary classifier over hashed byte n-grams is trained to distinguish. The predicted language
is the one whose codeword has the lowest loss, with each bit weighted by its classifier's accuracy
on that language (loss-weighted decoding; Escalera, Pujol and Radeva, 2010). Codewords differ in
many bits, so a few classifiers can be wrong without changing the prediction.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.sampling import sample_per_label, checkpoint_training_texts
from wattledger.llm.tasks import map_batches, map_texts

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 1000
NGRAM_BYTES = (2, 3, 4)
BUCKET_BITS = 17
# Minimum gap between the two lowest losses for an unambiguous result; a typical gap is about 1.3.
MIN_LOSS_GAP = 0.5

_SMOOTHING = 0.02 / 2**BUCKET_BITS
# Pseudo-count of neutral n-grams that shrinks margins, making very short texts ambiguous.
_NEUTRAL_NGRAMS = 30
_SHARPNESS = 5.0
_BLOCK_BYTES = 2**16
_MAX_EXHAUSTIVE_LANGUAGES = 6
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier based on error-correcting output codes.

    ``codewords`` and ``trust`` (the decoding weights) have one row per language, and ``weights``
    has one row per n-gram bucket. All three have one column per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return each binary classifier's margin, about +1 or -1 for a typical text."""
        total = np.zeros(self.weights.shape[1])
        n_ngrams = _NEUTRAL_NGRAMS
        for buckets in _ngram_buckets(text):
            total += np.ones(len(buckets), np.float32) @ self.weights.take(
                buckets, axis=0
            )
            n_ngrams += len(buckets)
        return total / n_ngrams

    def decode(self, margins: np.ndarray) -> tuple[str, float, bool]:
        """Return the nearest codeword's language, its softmax confidence and an ambiguity flag."""
        losses = (self.trust * np.exp(-self.codewords * margins.clip(-2, 2))).sum(
            axis=1
        )
        loss_gaps = losses - losses.min()
        is_ambiguous = np.count_nonzero(loss_gaps < MIN_LOSS_GAP) > 1
        score = 1 / np.exp(-_SHARPNESS * loss_gaps).sum()
        return self.languages[losses.argmin()], float(score), bool(is_ambiguous)

    def identify(self, text: str) -> tuple[str, float, bool]:
        """Predict the language of a text, returning the same tuple as :meth:`decode`."""
        if self.languages and any(map(str.isalpha, text)):
            return self.decode(self.margins(text))
        return UNDETERMINED, 0.0, True


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1 and ``ambiguous`` for each row.

    Predictions use only ``text``, without truncation. A prediction is ambiguous if a second
    language fits nearly as well, as with mixed-language or very short texts and unseen languages.
    Ties resolve to the first language in sort order. Texts that are null or have no letters are
    labelled ``und`` with score 0, as are all texts if the model has no languages. Duplicate rows
    each produce a result, ids may be null, empty input returns no rows, and other columns are
    ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def identify_batch(texts: pa.Array) -> list[tuple]:
        return list(
            zip(*map(broadcast_model.value.identify, texts.to_pylist()), strict=True)
        )

    output_schema = "lang_pred string, score double, ambiguous boolean"
    return map_texts(docs.select("doc_id", "text"), identify_batch, output_schema)


def fit_languages(
    docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE
) -> LanguageModel:
    """Train on about ``texts_per_language`` full texts per ``lang``, counting n-grams in Spark.

    Rows with a null language or no letters in the text are skipped, and duplicate rows count once.
    Each classifier's weights are the log ratios of n-gram frequencies between its two groups of
    languages. All languages in a group are weighted equally, regardless of how common they are.
    """
    labelled = docs.select(
        "doc_id", "text", F.col("lang").cast("string").alias("label")
    )
    texts = sample_per_label(labelled, texts_per_language).where(
        F.col("text").rlike(r"\p{L}")
    )
    sample = checkpoint_training_texts(texts)

    partial_counts = map_batches(
        sample, _count_ngrams, "label string, bucket int, n bigint"
    )
    counts = (
        partial_counts.groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(counts["label"].unique().to_pylist())
    frequencies = np.zeros((2**BUCKET_BITS, len(languages)), np.float32)
    language_indices = pc.index_in(
        counts["label"], pa.array(languages, pa.string())
    ).to_numpy()
    frequencies[counts["bucket"].to_numpy(), language_indices] = counts["n"].to_numpy()
    frequencies /= frequencies.sum(axis=0, dtype=np.float64)

    codewords = design_codewords(len(languages))
    class_masks = codewords > 0, codewords < 0
    positive_freqs, negative_freqs = (
        frequencies @ (mask / mask.sum(axis=0)) for mask in class_masks
    )
    weights = np.log(
        (positive_freqs + _SMOOTHING) / (negative_freqs + _SMOOTHING)
    ).astype(np.float32)
    model = LanguageModel(languages, codewords, np.ones(codewords.shape), weights)
    return _calibrate_model(model, sample) if len(languages) > 1 else model


def design_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or the best-separated random code for many."""
    if n_languages < 2:
        return np.ones((n_languages, 0))
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = [
            (1, *rest)
            for rest in product((-1, 1), repeat=n_languages - 1)
            if -1 in rest
        ]
        return np.array(splits, float).T

    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_splits = np.tile(np.resize([1.0, -1.0], (n_languages, 1)), n_bits)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(200))
    pairs = np.triu_indices(n_languages, 1)
    return min(candidates, key=lambda code: (code @ code.T)[pairs].max())


def _calibrate_model(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    """Scale each classifier's mean absolute margin to 1 and weight it by per-language accuracy."""
    broadcast_model = sample.sparkSession.sparkContext.broadcast(model)
    margins = map_texts(
        sample,
        lambda texts: [list(map(broadcast_model.value.margins, texts.to_pylist()))],
        "margins array<double>",
    )
    margin_stats = (
        margins.select("label", F.posexplode("margins").alias("bit", "margin"))
        .groupBy("label", "bit")
        .agg(F.avg(F.abs("margin")), F.avg(F.signum("margin")))
    )
    mean_abs_margins = np.zeros(model.codewords.shape)
    mean_signs = np.zeros(model.codewords.shape)
    for language, bit, mean_abs_margin, mean_sign in margin_stats.collect():
        row = model.languages.index(language)
        mean_abs_margins[row, bit], mean_signs[row, bit] = mean_abs_margin, mean_sign
    accuracy = np.maximum((1 + mean_signs * model.codewords) / 2, 1e-3)
    return replace(
        model,
        trust=accuracy / accuracy.sum(axis=1, keepdims=True),
        weights=(
            model.weights / np.maximum(mean_abs_margins.mean(axis=0), 1e-6)
        ).astype(np.float32),
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts_by_language = defaultdict(list)
        for row in batch.to_pylist():
            texts_by_language[row["label"]].append(row["text"])
        for language, texts in texts_by_language.items():
            counts = np.zeros(2**BUCKET_BITS, np.int64)
            for text in texts:
                for buckets in _ngram_buckets(text):
                    np.add.at(counts, buckets, 1)
            nonzero_buckets = np.flatnonzero(counts).astype(np.int32)
            labels = pa.repeat(language, len(nonzero_buckets))
            yield pa.record_batch(
                {
                    "label": labels,
                    "bucket": nonzero_buckets,
                    "n": counts[nonzero_buckets],
                }
            )


def _ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hashed byte n-grams of a text's lower-cased words, one block at a time."""
    words = b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())
    padded = b" " + words + b"   "
    # Each position is read as a 32-bit integer, whose low bytes are the n-grams that start there.
    byte_windows = np.ndarray(len(words) + 1, "<u4", padded, strides=1)
    masks = np.array([[256**n - 1] for n in NGRAM_BYTES], np.uint32)
    for start in range(0, len(byte_windows), _BLOCK_BYTES):
        ngrams = byte_windows[start : start + _BLOCK_BYTES].copy() & masks
        yield (ngrams * np.uint32(2654435761) >> (32 - BUCKET_BITS)).ravel()
