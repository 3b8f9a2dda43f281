"""Words, shingles and word windows of a text as 64-bit hashes, computed inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """UTF-8 words between ASCII white space (space and \\x09 to \\x0D); ``lower`` folds A-Z alone."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of each ordered pair; the same two inputs give the same hash everywhere."""
    mixed = (left ^ (left >> _HALF)) * _MIX + right
    mixed = (mixed ^ (mixed >> _HALF)) * _FOLD
    return mixed ^ (mixed >> _HALF)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by the run's first word.

    Runs of a power of two are joined from their halves; any other length
    joins two such runs that overlap, so the work grows with log(length).
    """
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    size, runs = 1, hashes
    while size * 2 <= length:
        runs = join_hashes(runs[:-size], runs[size:])
        size *= 2
    if size < length:
        shift = length - size
        runs = join_hashes(runs[:-shift], runs[shift:])
    return runs


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of a lower-cased text.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    hashes = word_hashes(split_words(text, lower=True))
    if 0 < len(hashes) < size:
        return window_hashes(hashes, len(hashes)) + np.uint64(len(hashes))
    return np.unique(window_hashes(hashes, size))
