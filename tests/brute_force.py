"""Pure Python reference implementations used to verify the Spark text comparison functions."""

from string import ascii_lowercase, ascii_uppercase


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def edit_distance(a: str, b: str) -> int:
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        current = [i]
        for j, y in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


def trigram_similarity(a: str, b: str) -> float:
    trigrams_a, trigrams_b = (
        {text[i : i + 3] for i in range(len(text) - 2)} for text in (a, b)
    )
    return (
        len(trigrams_a & trigrams_b) / len(trigrams_a | trigrams_b)
        if trigrams_a and trigrams_b
        else 0.0
    )
