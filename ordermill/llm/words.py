"""Hashes of the words of texts, as arrays, for the jobs that compare or score texts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np
import xxhash

# Spellings one worker process remembers before it starts afresh (about 130 bytes each).
REMEMBERED_WORDS = 400_000
_MARKS, _OTHER = ".,;:!?\"'()-", re.compile(r"[\W_]+")
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


class _Words(dict):
    """Hash of each spelling's letters and digits in lower case; 0 when it has none."""

    def __missing__(self, word: str) -> int:
        plain = word.lower().strip(_MARKS)
        if not plain.isalnum():
            plain = _OTHER.sub("", plain)
        self[word] = h = (xxhash.xxh64_intdigest(plain) or 1) if plain else 0
        return h


_words = _Words()


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of all texts in order, and the words per text.

    Case and punctuation do not count, and words without a letter or digit are left out.
    """
    if len(_words) > REMEMBERED_WORDS:
        _words.clear()
    split = [t.split() for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    hashes = np.fromiter(map(_words.__getitem__, chain.from_iterable(split)), np.uint64, int(sizes.sum()))
    real = hashes != 0
    kept = np.concatenate([[0], np.cumsum(real)])
    ends = np.cumsum(sizes)
    return hashes[real], kept[ends] - kept[ends - sizes]


def shingle_hashes(hashes: np.ndarray, sizes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words within a text, and the text each belongs to.

    A text with fewer words is one shingle; a text without words has none.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = sizes[text] - place
    value = np.zeros(len(hashes), np.uint64)
    for n in range(words):
        value = np.where(n < left, mix(value * _GOLDEN + padded[n : n + len(hashes)]), value)
    whole = (left >= words) | (place == 0)
    return value[whole], text[whole]
