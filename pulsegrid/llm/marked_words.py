"""Distinct marked words of texts, each segmented once per task.

Tokenizers that start words with their leading space cut a text's words apart from
each other. A text is therefore taken as marked words: a space with all that follows up to
the next space after a character that is neither white space nor a marker. A table numbers the distinct ones, so
a tokenizer segments each once, and results are joined back by position.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import numpy as np

MAX_WORDS = 300_000
MARKER = "▁"  # stands for a space in pieces, and may occur in a text itself
_LONG_SPACE = re.compile(rf"[\s{MARKER}] |^ ")
_CUT = re.compile(rf"(?<=[^\s{MARKER}])(?= )")


def marked_words(text: str | None) -> list[str]:
    """The marked words of ``" " + text``, each without its first space; none for an empty text."""
    if not text:
        return []
    if _LONG_SPACE.search(text):
        return [word[1:] for word in _CUT.split(" " + text)]
    return text.split(" ")


def gather(flat: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches ``flat[begin:begin + size]`` end to end."""
    before = np.cumsum(sizes) - sizes
    return flat[np.repeat(begins - before, sizes) + np.arange(int(sizes.sum()))]


class WordTable:
    """Numbers distinct words; ``learn`` gets the new ones in the order of their numbers.

    The table starts anew when it would hold more than ``max_words``, so its memory is
    bounded; a word that comes again later is then segmented again.
    """

    def __init__(self, learn: Callable[[list[str], bool], None], max_words: int = MAX_WORDS):
        self.learn, self.max_words = learn, max_words
        self.numbers: dict[str, int] = {}

    def look_up(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of the texts, and where each text's words begin and end."""
        words = [marked_words(text) for text in texts]
        new = set(chain.from_iterable(words)).difference(self.numbers)
        afresh = len(self.numbers) + len(new) > self.max_words and bool(self.numbers)
        if afresh:
            self.numbers.clear()
            new = set(chain.from_iterable(words))
        if new:
            listed = sorted(new)
            self.numbers.update(zip(listed, range(len(self.numbers), len(self.numbers) + len(listed))))
            self.learn(listed, afresh)
        bounds = np.cumsum([0, *map(len, words)])
        return np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, bounds[-1]), bounds
