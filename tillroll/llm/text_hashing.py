"""Vectorised hashing of words and word n-grams over a batch of texts.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  The hash of a word depends only on its bytes, so
the same word gets the same value in every document, task and run.

Texts can also be cut into runs of one kind of character (letters and digits,
or punctuation), which keeps marks that trail a word apart from it.

The bytes of many texts are hashed together with one prefix sum, in blocks of
bounded size that end between words.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SEPARATORS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {False: _byte_codes(False), True: _byte_codes(True)}
_IS_WORD = np.ones(256, dtype=np.int8)
_IS_WORD[list(_SEPARATORS)] = 0
_KINDS = _IS_WORD.copy()
_KINDS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 2
_PLAIN = np.array([c > 127 or chr(c).isalnum() for c in range(256)], dtype=np.int8)
_powers = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if len(table) <= 4 * BLOCK_BYTES:
            _powers[int(base)] = table
    return table


def _hash_block(block: np.ndarray, codes: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of one block of bytes: runs of one kind other than 0."""
    kind = np.zeros(len(block) + 2, dtype=np.int8)
    kind[1:-1] = kinds[block]
    edge = kind[1:] != kind[:-1]
    starts, ends = np.flatnonzero(edge & (kind[1:] > 0)), np.flatnonzero(edge & (kind[:-1] > 0))
    if not len(starts):
        return np.empty(0, np.uint64), starts
    sums = np.zeros(len(block) + 1, dtype=np.uint64)
    np.cumsum(codes[block] * _power_table(_BASE, len(block))[: len(block)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table(_INVERSE, len(block))[starts]
    return mix(hashes), starts


def word_hashes(texts, fold_case: bool = False, split_marks: bool = False, skip_marks: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of ``texts`` (null counts as empty).

    ``fold_case`` treats A-Z as a-z; ``split_marks`` takes runs of ASCII
    punctuation as words of their own; ``skip_marks`` takes only runs of ASCII
    letters and digits and characters beyond ASCII.

    Returns the hashes of all words in order, and offsets such that text ``i``
    owns ``hashes[offsets[i]:offsets[i + 1]]``.
    """
    encoded = [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", dtype=np.uint8)
    lengths = np.fromiter((len(e) + 1 for e in encoded), dtype=np.int64, count=len(encoded))
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    kinds = _PLAIN if skip_marks else _KINDS if split_marks else _IS_WORD
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(len(data), at + BLOCK_BYTES)
        while end < len(data) and _IS_WORD[data[end - 1]]:
            later = np.flatnonzero(_IS_WORD[data[end : end + BLOCK_BYTES]] == 0)
            end = end + int(later[0]) + 1 if len(later) else min(len(data), end + BLOCK_BYTES)
        found, where = _hash_block(data[at:end], _CODES[fold_case], kinds)
        hashes.append(found)
        starts.append(where + at)
        at = end
    hashes = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    starts = np.concatenate(starts) if starts else np.empty(0, np.int64)
    return hashes, np.searchsorted(starts, bounds)


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text, in order."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * _BASE + words[i : i + count]
    return mix(total + np.uint64(size))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct word shingles of one text; a shorter text is one shingle."""
    if not len(words):
        return np.empty(0, np.uint64)
    return np.unique(ngram_hashes(words, min(size, len(words))))
