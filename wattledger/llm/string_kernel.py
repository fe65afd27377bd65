"""A gap-weighted subsequence kernel between words (Lodhi et al., 2002).

A word's features are its subsequences of ``LENGTH`` characters, including word boundary markers.
Each feature's weight decays with every skipped character, so ``idxiot`` still shares most of its
weight with ``idiot``. The kernel is the cosine similarity of two feature vectors. Words too short
for a subsequence are padded and match only themselves.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, combinations

import numpy as np

LENGTH = 5
MAX_SKIPPED = 2
DECAY = 0.9

_WORDS_PER_BLOCK = 512
_KEY_BITS = 48
_SKIP_BITS = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class LandmarkKernel:
    """Subsequence kernel between input words and a fixed list of landmark words."""

    def __init__(self, landmarks: Sequence[str]) -> None:
        self.landmarks = list(landmarks)
        keys, self._owners, self._values = _extract_features(self.landmarks)
        self._keys, self._starts, self._sizes = np.unique(
            keys, True, return_counts=True
        )

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return np.concatenate(
            [np.zeros((0, len(self.landmarks))), *self._blocks(words)]
        )

    def expand(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Compute ``matrix(words) @ coefficients`` without materialising the matrix."""
        weights = np.add.reduceat(
            self._values * coefficients[self._owners], self._starts
        )
        scores = [np.zeros(0)]
        for block in batched(words, _WORDS_PER_BLOCK):
            keys, word_ids, values = _extract_block_features(block)
            positions = np.searchsorted(self._keys, keys)
            matched = np.flatnonzero(positions < len(self._keys))
            matched = matched[self._keys[positions[matched]] == keys[matched]]
            products = values[matched] * weights[positions[matched]]
            scores.append(np.bincount(word_ids[matched], products, len(block)))
        return np.concatenate(scores)

    def _blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        n_landmarks = len(self.landmarks)
        for block in batched(words, _WORDS_PER_BLOCK):
            keys, word_ids, values = _extract_block_features(block)
            # Both sides are sorted by feature key, so each key joins two contiguous ranges.
            starts = np.searchsorted(keys, self._keys)
            counts = np.searchsorted(keys, self._keys, "right") - starts
            input_indices = _concat_ranges(starts, counts)
            sizes = self._sizes.repeat(counts)
            landmark_indices = _concat_ranges(self._starts.repeat(counts), sizes)
            flat_indices = (word_ids[input_indices] * n_landmarks).repeat(
                sizes
            ) + self._owners[landmark_indices]
            products = (
                values[input_indices].repeat(sizes) * self._values[landmark_indices]
            )
            yield np.bincount(flat_indices, products, len(block) * n_landmarks).reshape(
                len(block), n_landmarks
            )


def _extract_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply :func:`_extract_block_features` to any number of words and merge the results."""
    blocks = []
    for start in range(0, max(len(words), 1), _WORDS_PER_BLOCK):
        keys, word_ids, values = _extract_block_features(
            words[start : start + _WORDS_PER_BLOCK]
        )
        blocks.append((keys, word_ids + start, values))
    keys, word_ids, values = map(np.concatenate, zip(*blocks, strict=True))
    order = np.argsort(keys, kind="stable")
    return keys[order], word_ids[order], values[order]


def _extract_block_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised features of up to 4,096 words as (key, word id, value) in key order."""
    word_id_bits = 64 - _KEY_BITS - _SKIP_BITS
    if len(words) > 2**word_id_bits:
        raise ValueError(f"a block can have at most {2**word_id_bits} words")
    padded_words = [word and f" {word} ".ljust(LENGTH) for word in words]
    characters = np.frombuffer("".join(padded_words).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    char_word_ids = np.arange(len(words), dtype=np.uint64).repeat(
        list(map(len, padded_words))
    )
    # Collapse runs of three or more identical characters to a single character.
    is_repeat = np.diff(characters, prepend=np.uint64(0)) == 0
    is_redundant = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    keep_mask = ~is_redundant | (characters == ord(" "))
    characters = characters[keep_mask]
    char_word_ids = char_word_ids[keep_mask]

    entries = []
    for n_skipped in range(MAX_SKIPPED + 1):
        last_offset = LENGTH - 1 + n_skipped
        n_starts = max(len(characters) - last_offset, 0)
        within_word = char_word_ids[:n_starts] == char_word_ids[last_offset:]
        metadata = char_word_ids[:n_starts][within_word] << _SKIP_BITS | n_skipped
        for inner_offsets in combinations(range(1, last_offset), LENGTH - 2):
            key = np.zeros(n_starts, np.uint64)
            for offset in (0, *inner_offsets, last_offset):
                key = (key + characters[offset : offset + n_starts]) * _HASH_MULTIPLIER
            entries.append(
                key[within_word] >> (64 - _KEY_BITS) << (64 - _KEY_BITS) | metadata
            )

    # A single sort groups all occurrences of the same subsequence within a word.
    sorted_entries = np.sort(np.concatenate(entries)).view(np.int64)
    key_word_pairs = sorted_entries >> _SKIP_BITS
    group_starts = np.flatnonzero(np.diff(key_word_pairs, prepend=~key_word_pairs[:1]))
    gap_weights = DECAY ** np.arange(2**_SKIP_BITS)
    values = np.add.reduceat(
        gap_weights[sorted_entries & (2**_SKIP_BITS - 1)], group_starts
    )
    keys = sorted_entries[group_starts].view(np.uint64) >> (64 - _KEY_BITS)
    word_ids = key_word_pairs[group_starts] & (2**word_id_bits - 1)
    return (
        keys,
        word_ids,
        values / np.sqrt(np.bincount(word_ids, values * values))[word_ids],
    )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into a single array."""
    return (starts - np.cumsum(sizes) + sizes).repeat(sizes) + np.arange(sizes.sum())
