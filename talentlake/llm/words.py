"""Hashes of the words of whole texts, the same in every process."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\r\v\f"
FACTOR = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(FACTOR, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))
BYTE_CODES[list(SPACES)] = 0
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]


# Powers are put together from two small tables, one for each half of the exponent.
STEP = 1 << 16


@lru_cache(maxsize=4)
def _powers(base: int) -> np.ndarray:
    steps = np.full(STEP, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base`` to the power of each exponent (below 2 ** 32), modulo 2 ** 64."""
    far = _powers(pow(base, STEP, 1 << 64))
    return _powers(base)[exponents & (STEP - 1)] * far[exponents >> 16]


def running_sums(codes: np.ndarray) -> np.ndarray:
    """The sums of all codes before each place, each code times FACTOR to the
    power of its own place.  ``codes`` is overwritten."""
    for i, far in zip(range(0, len(codes), STEP), _powers(pow(FACTOR, STEP, 1 << 64))):
        block = codes[i : i + STEP]
        block *= _powers(FACTOR)[: len(block)]
        block *= far
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes, out=sums[1:])
    return sums


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another (null: none), and where
    each text ends, from 0 on."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts in order, and where each text's
    words end, from 0 on.  Words are runs of bytes other than ASCII white space;
    ``lower`` reads A-Z as a-z."""
    data, ends = text_bytes(texts)
    codes = (LOWER_CODES if lower else BYTE_CODES)[data]
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = codes != 0
    first = np.zeros(len(data) + 2, bool)
    first[1 + ends[:-1][ends[:-1] < len(data)]] = True
    starts = np.flatnonzero(word[1:-1] & (~word[:-2] | first[1:-1]))
    stops = np.flatnonzero(word[1:-1] & (~word[2:] | first[2:])) + 1
    sums = running_sums(codes)
    return mix((sums[stops] - sums[starts]) * powers(INVERSE, starts)), np.searchsorted(starts, ends)
