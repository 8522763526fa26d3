"""Word shingles of a text as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

#: Bytes that are hashed at once; a longer word is hashed on its own.
_SPAN = 1 << 14
_FACTOR = 0x9E3779B97F4A7C13


def scramble(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    factors = np.full(_SPAN, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_IN_WORD = np.ones(256, bool)
_IN_WORD[list(b" \t\n\v\f\r")] = False
_VALUES = np.where(_IN_WORD, scramble(np.arange(1, 257, dtype=np.uint64)), np.uint64(0))
_VALUES[65:91] = _VALUES[97:123]
_POWERS, _INVERSE = _powers(_FACTOR), _powers(pow(_FACTOR, -1, 1 << 64))


def word_hashes(text: bytes | None) -> np.ndarray:
    """The 64-bit hash of each word of a UTF-8 text, in order, with A-Z lower-cased.

    Words are runs without ASCII white space.  A word's hash is a polynomial in its bytes, so
    sums over a stretch of text give the hashes of all its words at once.
    """
    text = b" %b " % (text or b"")
    codes = np.frombuffer(text, np.uint8)
    inside = _IN_WORD[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = int(np.searchsorted(ends, begin + _SPAN, "right"))
        if last == first:
            hashes[first] = xxhash.xxh3_64_intdigest(text[begin : ends[first]].lower())
            first += 1
            continue
        terms = _VALUES[codes[begin : ends[last - 1]]]
        terms *= _POWERS[: len(terms)]
        places = starts[first:last] - begin
        hashes[first:last] = np.add.reduceat(terms, places) * _INVERSE[places]
        first = last
    return scramble(hashes)


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``width`` words in a UTF-8 text.

    A text with fewer words is one shingle; a null text or one without words has none.
    """
    ids = word_hashes(text)
    if not len(ids):
        return ids
    width = min(width, len(ids))
    count = len(ids) - width + 1
    joined = ids[:count]
    for k in range(1, width):
        joined = scramble(joined + np.uint64(k)) + ids[k : k + count]
    joined = np.sort(scramble(joined))
    return joined[np.append(True, joined[1:] != joined[:-1])]
