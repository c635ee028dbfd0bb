"""Texts as arrays of lower-case letters, for models that read characters."""

from __future__ import annotations

from functools import cache

import numpy as np

SPACE = 32
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def letters(text: str | None) -> np.ndarray:
    """Code points of a text in lower case; every run of other characters is one space.

    The array starts and ends with a space and has no letter if the text has none.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, SPACE)
    codes = np.concatenate(([SPACE], codes, [SPACE])).astype(np.uint64)
    space = codes == SPACE
    return codes[~(space & np.concatenate(([False], space[:-1])))]


def grams(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit number for each run of ``length`` characters along the first axis, the same for equal runs."""
    found = codes
    for n in range(1, length):
        found = found[:-1] * np.uint64(0x100000001B3) + codes[n:]
    return found * _SPREAD


def buckets(numbers: np.ndarray, bits: int) -> np.ndarray:
    """The numbers of ``grams`` dealt over ``2 ** bits`` buckets."""
    return (numbers >> np.uint64(64 - bits)).astype(np.int64)
