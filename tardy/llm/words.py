"""Words of UTF-8 texts and their 64-bit hashes, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest

#: Bytes of text handled at once in a task.
SLICE_BYTES = 2 << 20
#: Words whose hash is remembered.
CACHED_WORDS = 500_000

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Lower-cases A-Z and turns ASCII bytes other than digits and letters into spaces.
ALPHANUMERIC = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value


_HASHES = _Hashes()


def hash_words(texts: Sequence[list[bytes]]) -> np.ndarray:
    """Hashes of the words of all texts, one after another."""
    return np.fromiter(map(_HASHES.__getitem__, chain.from_iterable(texts)), np.uint64, sum(map(len, texts)))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(bodies: Sequence[bytes | None], most: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch of texts into runs of about ``most`` bytes; a longer text stands alone."""
    begin = size = 0
    for i, body in enumerate(bodies):
        size += len(body or b"")
        if size >= most:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(bodies):
        yield slice(begin, len(bodies))
