"""Sets of word shingles as 64-bit hashes, for many texts at once."""

from __future__ import annotations

import numpy as np

_SEEDED = np.random.default_rng(20_240_229)
_BYTE_CODES = _SEEDED.integers(1, 2**64, 256, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes with every input bit spread over every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, _ODD), dtype=np.uint64)


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: all hashes, and each text's first place.

    Words stand between white-space characters, with A-Z lower-cased. A text of
    fewer than ``words`` words has its whole sequence as one shingle; one
    without words, or null, has none. ``places`` has one entry more than texts.
    """
    encoded = [(text or "").encode() + b" " for text in texts]
    data = _LOWER[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
    text_ends = np.cumsum([len(e) for e in encoded])
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    letters = _BYTE_CODES[data[inside]]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    hashes = mixed(np.add.reduceat(letters * _powers(lengths.max())[place], first))

    of_text = np.searchsorted(text_ends, starts, side="right")
    count = np.bincount(of_text, minlength=len(texts))
    begin = np.cumsum(count) - count
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    grams = np.zeros(len(hashes), np.uint64)
    left = (begin + count)[of_text] - np.arange(len(hashes))
    for k, power in enumerate(_powers(words)):
        grams += np.where(left > k, padded[k:k + len(hashes)] * power, np.uint64(0))
    whole = (left >= words) | (np.arange(len(hashes)) == begin[of_text])
    grams, of_text = mixed(grams[whole] + np.minimum(left[whole], words).astype(np.uint64)), \
        of_text[whole]
    order = np.lexsort((grams, of_text))
    grams, of_text = grams[order], of_text[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (of_text[1:] != of_text[:-1])
    return grams[new], np.searchsorted(of_text[new], np.arange(len(texts) + 1))
