"""Sentence segmentation and word normalisation for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SENTENCE_WORDS = 24
MAX_WORD_CHARACTERS = 40
MIN_SPACED_LETTERS = 3

_SENTENCE_END_PATTERN = r"[.!?。][\"')\]]*$"
_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"


@dataclass(frozen=True)
class Sentences:
    """A batch of segmented texts, with ``words`` stored as a flat array of ``vocabulary`` indices.

    Sentence *s* is ``words[bounds[s]:bounds[s + 1]]``. Text *t* spans sentences ``text_bounds[t]``
    up to ``text_bounds[t + 1]`` and always has at least one sentence, which may be empty.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts at newlines and terminal punctuation, chunking overlong sentences and words.

        Words are lowercased and stripped of punctuation, and s p a c e d letters are merged.
        """
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()), ".", " "
        )
        tokens = pc.utf8_split_whitespace(
            pc.replace_substring(terminated_texts, "\n", " . ")
        )
        encoded = tokens.flatten().dictionary_encode()
        if pc.max(pc.utf8_length(encoded.dictionary)).as_py() > MAX_WORD_CHARACTERS:
            max_word_pattern = rf"\S{{{MAX_WORD_CHARACTERS}}}"
            return cls.of(pc.replace_substring_regex(texts, max_word_pattern, r"\0 "))

        unique_tokens = encoded.dictionary
        token_ids = encoded.indices.to_numpy()
        is_end = _to_numpy(
            pc.match_substring_regex(unique_tokens, _SENTENCE_END_PATTERN)
        )[token_ids]
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(unique_tokens), _NON_WORD_PATTERN, ""
        )
        normalized = normalized.dictionary_encode()
        vocabulary = _to_numpy(normalized.dictionary)
        word_ids = normalized.indices.to_numpy()[token_ids]

        is_single_char = _to_numpy(pc.equal(pc.utf8_length(normalized.dictionary), 1))[
            word_ids
        ]
        runs = np.flatnonzero(
            np.diff(is_single_char, prepend=False, append=False)
        ).reshape(-1, 2)
        merged_words, empty_word_id = [], word_ids[-1]
        for start, end in runs[runs[:, 1] - runs[:, 0] >= MIN_SPACED_LETTERS]:
            is_end[start : end - 1] = False
            for offset in range(start, end, MAX_WORD_CHARACTERS):
                letter_ids = word_ids[offset : min(offset + MAX_WORD_CHARACTERS, end)]
                merged_words.append("".join(vocabulary[letter_ids]))
                letter_ids[:] = empty_word_id
                letter_ids[0] = len(vocabulary) + len(merged_words) - 1

        ends = np.flatnonzero(is_end) + 1
        starts = np.append(0, ends[:-1])
        is_too_long = ends - starts > MAX_SENTENCE_WORDS
        for start, end in zip(starts[is_too_long], ends[is_too_long], strict=True):
            is_end[start + MAX_SENTENCE_WORDS - 1 : end : MAX_SENTENCE_WORDS] = True
        bounds = np.append(0, np.flatnonzero(is_end) + 1)
        vocabulary = np.append(vocabulary, np.array(merged_words, object))
        return cls(
            vocabulary,
            word_ids,
            bounds,
            np.searchsorted(bounds, tokens.offsets.to_numpy()),
        )

    def sum_distinct(self, weights: np.ndarray) -> np.ndarray:
        """Sum the vocabulary ``weights`` over the distinct words of each sentence."""
        sentence_ids = np.arange(len(self.bounds) - 1).repeat(np.diff(self.bounds))
        packed_pairs = np.sort(sentence_ids << 32 | self.words)
        packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
        return np.bincount(packed_pairs >> 32, weights[packed_pairs & 0xFFFFFFFF])

    def spell(self, sentence_id: int) -> str:
        """Return a sentence's normalised words, joined by spaces."""
        word_ids = self.words[self.bounds[sentence_id] : self.bounds[sentence_id + 1]]
        return " ".join(filter(None, self.vocabulary[word_ids]))


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
