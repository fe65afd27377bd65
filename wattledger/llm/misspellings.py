"""Generate misspellings to train a classifier on which variants preserve a word's meaning.

Inserting characters obfuscates an insult, whereas substituting one often produces another word:
``trxash`` still means ``trash``, but ``crash`` does not.
"""

from itertools import combinations_with_replacement, pairwise

# These never occur in normalised words, so they serve as placeholders for any character.
NOISE_CHAR = "?"
GAP_CHAR = "#"


def generate_insertions(
    word: str, n_inserted: int, filler: str = NOISE_CHAR
) -> list[str]:
    """Return all variants of the word with ``n_inserted`` fillers inserted between its letters."""
    return [
        filler.join(
            word[start:end] for start, end in pairwise((0, *positions, len(word)))
        )
        for positions in combinations_with_replacement(range(1, len(word)), n_inserted)
    ]


def generate_substitutions(word: str, filler: str = NOISE_CHAR) -> list[str]:
    """Return all variants of the word with one letter replaced by ``filler``."""
    return [f"{word[:i]}{filler}{word[i + 1 :]}" for i in range(len(word))]


def generate_probe_landmarks(word: str) -> list[str]:
    """Return landmarks preserving different subsequences, so each can be weighted separately.

    Their filler differs from that of the training examples, so the model does not learn the filler.
    """
    return generate_insertions(word, 1, GAP_CHAR * 2) + generate_substitutions(
        word, GAP_CHAR
    )
