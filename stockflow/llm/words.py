"""Words and substrings of UTF-8 text as numpy arrays of 64-bit fingerprints.

A fingerprint of bytes ``b[i:j]`` is a difference of running sums of
``CODE[b[k]] * BASE**k`` (modulo 2**64), shifted back to position zero and mixed,
so it depends only on the bytes and costs the same for any length.  Values are the
same in every process.  Two different strings share a fingerprint with a chance of
about 2**-64.
"""

from __future__ import annotations

import numpy as np

#: The ASCII white space that separates words.
SPACES = b" \t\n\r\x0b\x0c"
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[list(SPACES)] = False

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20_260_101).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Odd factors, one for each place in a sequence of words.
PLACES = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), kept and grown by doubling."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = 1 << max(12, (n - 1).bit_length())
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_sums(raw: bytes) -> np.ndarray:
    """Sums from which :func:`fingerprints` takes any substring of ``raw``."""
    data = np.frombuffer(raw, np.uint8)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power_table(_BASE, len(data) + 1)[:len(data)], out=sums[1:])
    return sums


def fingerprints(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit fingerprint for each ``raw[start:end]``."""
    back = _power_table(_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * back[starts])


def word_spans(raw: bytes, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes for which ``inside`` is true."""
    flags = np.zeros(len(raw) + 2, bool)
    flags[1:-1] = inside[np.frombuffer(raw, np.uint8)]
    edges = np.flatnonzero(flags[1:] != flags[:-1])
    return edges[::2], edges[1::2]


def word_hashes(raw: bytes, inside: np.ndarray = NOT_SPACE) -> np.ndarray:
    starts, ends = word_spans(raw, inside)
    return fingerprints(running_sums(raw), starts, ends)


def sequence_hashes(words: np.ndarray, offsets: list[int]) -> np.ndarray:
    """For each place, a hash of the words at ``offsets`` from it; none if the last offset is outside."""
    n = len(words) - offsets[-1]
    total = np.zeros(max(n, 0), np.uint64)
    if n > 0:
        for place, at in enumerate(offsets):
            total += words[at:at + n] * PLACES[place]
    return mix(total)


def sliding_order(sums: np.ndarray, length: int) -> np.ndarray:
    """For each start, a number that orders substrings of ``length`` by hash, then by place.

    The upper half is the hash, the lower half the start itself.
    """
    n = len(sums) - length
    order = sums[length:] - sums[:-length]
    order *= _power_table(_INVERSE, len(sums))[:n]
    order ^= order >> np.uint64(32)
    order *= np.uint64(0xBF58476D1CE4E5B9)
    order &= np.uint64(0xFFFFFFFF00000000)
    order |= np.arange(n, dtype=np.uint64)
    return order
