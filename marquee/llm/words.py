"""Words and word shingles of whole texts as 64-bit hashes, for use inside Arrow batches."""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHED_WORDS = 200_000


class _WordHashes(dict):
    """Hash per word, remembered for frequent words; emptied when full so memory stays bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any slice of them is usable as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def split_words(text: bytes) -> list[bytes]:
    """Words of UTF-8 ``text`` with A-Z in lower case, split at spaces, tabs and line breaks only."""
    return text.lower().split()


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words, in text order; empty when there are fewer."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:m].copy()
    for j in range(1, n):
        out = out * _MULTIPLIER + hashes[j:j + m]
    return mix(out)


def shingle_set(text: bytes | None, n: int) -> np.ndarray:
    """Sorted distinct ``n``-word shingles; a shorter text is one shingle, an empty one has none."""
    words = split_words(text or b"")
    if not words:
        return np.empty(0, np.uint64)
    hashes = word_hashes(words)
    return np.unique(ngram_hashes(hashes, min(n, len(words))) + np.uint64(min(n, len(words))))
