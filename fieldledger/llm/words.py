"""Words and word shingles of texts as 64-bit hashes, computed inside Python workers.

A word is a run of characters other than space, tab, newline, vertical tab, form feed and
carriage return. ``A`` to ``Z`` are lower-cased, other letters stay as they are. Both rules are
those of ``bytes.split`` and ``bytes.lower``, so texts are handled as UTF-8 bytes.

Hashes stand for the words and shingles themselves. Two of a billion distinct values share one
of 2**64 hashes with a probability of about 3 %, and a wrong match needs both in one comparison.
"""

from __future__ import annotations

import numpy as np
import xxhash

from fieldledger.llm.worker_memory import LONGEST_REMEMBERED, remembered

# Words whose hash a worker remembers. The first ones seen include the frequent ones, so a full
# memory is kept as it is and further words are hashed anew.
REMEMBERED_WORDS = 1 << 19

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= LONGEST_REMEMBERED and len(self) < REMEMBERED_WORDS:
            self[word] = value
        return value


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; none for a missing text."""
    return text.lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(remembered(_WordHashes).__getitem__, words), dtype=np.uint64, count=len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every window of ``n`` word hashes, in text order."""
    windows = len(hashes) - n + 1
    if windows < 1:
        return np.empty(0, dtype=np.uint64)
    total = np.full(windows, n, dtype=np.uint64)
    for i in range(n):
        total = mix(total * _FACTOR + hashes[i:i + windows])
    return total


def shingle_set(text: bytes | None, n: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's ``n``-word shingles. A text of fewer words has its whole
    word sequence as its only shingle; a text without words has none."""
    hashes = word_hashes(split_words(text))
    if not len(hashes):
        return hashes
    return np.unique(ngram_hashes(hashes, min(n, len(hashes))))
