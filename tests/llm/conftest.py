import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sol", "ve", "nar", "pi", "go", "é", "ß"]


@pytest.fixture
def prose():
    """Makes up texts of invented words, the same for the same seed."""
    def make(seed: int, words: int) -> str:
        r = random.Random(seed)
        return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words))
    return make
