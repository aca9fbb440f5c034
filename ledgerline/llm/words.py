"""Words of many texts at once, as hashes in numpy arrays.

Texts are taken as their UTF-8 bytes, back to back. Hashes are polynomials
modulo 2**64 over prefix sums, so that every word, and every run of ``n``
words, costs a few array operations. They are mixed afterwards, which makes
their order random.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}
_PIECE = 1 << 18


def byte_table(inside: bytes, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(is the byte part of a word, its value) for the given word bytes; ``lower`` folds A-Z."""
    member = np.zeros(256, bool)
    member[np.frombuffer(inside, np.uint8)] = True
    value = np.arange(1, 257, dtype=np.uint64)
    if lower:
        value[65:91] = value[97:123]
    return member, value


#: Words parted by white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACED = bytes(b for b in range(256) if b != 32 and not 9 <= b <= 13)
#: Words of ASCII letters and digits and of everything beyond ASCII.
ALPHANUMERIC = bytes(b for b in range(256) if b > 127 or chr(b).isalnum())


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd ``base`` and of its inverse, modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, 2 * _PIECE)
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            p = np.full(size, b, np.uint64)
            p[0] = 1
            both.append(np.cumprod(p, dtype=np.uint64))
        _powers[base] = tuple(both)
    return _powers[base]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; a null text is empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


class Words:
    """Words of a batch of texts: ``hashes``, byte positions ``starts`` and ``ends``, and
    ``first``, where text ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    def __init__(self, texts: pa.Array, table: tuple[np.ndarray, np.ndarray]):
        member, value = table
        data, at = text_bytes(texts)
        self.data, self.text_starts = data, at
        inside = member[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = at[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, at)
        self.hashes = self._hash(data, value)

    def _hash(self, data: np.ndarray, value: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.starts), np.uint64)
        word = 0
        while word < len(out):
            low = self.starts[word]
            last = max(word + 1, int(np.searchsorted(self.ends, low + _PIECE, "right")))
            high = self.ends[last - 1]
            powers, inverse = _powers_of(_BASE, high - low + 1)
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(value[data[low:high]] * powers[: high - low], out=sums[1:])
            s, e = self.starts[word:last] - low, self.ends[word:last] - low
            out[word:last] = (sums[e] - sums[s]) * inverse[s]
            word = last
        return mix(out)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word is from."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of each run of ``n`` words that lies within one text."""
        return windows(self.hashes, self.first, n)


def windows(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of each run of ``n`` values that crosses no bound in ``first``."""
    if len(hashes) < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    powers, inverse = _powers_of(_WORD_BASE, len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[: len(hashes)], out=sums[1:])
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))
    at = np.flatnonzero(left >= n)
    return at, mix((sums[at + n] - sums[at]) * inverse[at] + np.uint64(n))


def sliding(x: np.ndarray, n: int, pick=np.minimum) -> np.ndarray:
    """``pick`` over each run of ``n`` values: a minimum or maximum, by doubling steps."""
    width = 1
    while width < n:
        step = min(width, n - width)
        x = pick(x[:-step], x[step:])
        width += step
    return x


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's bigint."""
    return x.view(np.int64)
