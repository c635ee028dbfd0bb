"""Burrows-Wheeler transforms of many short texts, merged shard by shard.

A shard's transform lists, for its suffixes in sorted order, the symbol before each. Transforms
are merged without sorting their suffixes again: only the interleaving of the shards is refined.
It starts as one shard after the other. Each round moves every place to where the suffix one
symbol longer belongs, by a stable sort on the symbols of the transforms, so after n rounds the
suffixes of all shards are in order by their first n symbols, and those that share them are known.
A symbol is ``SYMBOL`` bytes, so that few rounds go far; each suffix still starts at any byte.
"""

from __future__ import annotations

import numpy as np

SYMBOL = 10


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where each starts, and the place after each byte. Every text is a ring with a zero at its end."""
    spans = np.array([(len(text) // SYMBOL + 1) * SYMBOL for text in texts])
    starts = np.concatenate(([0], np.cumsum(spans)))
    data = np.frombuffer(b"".join(text.ljust(span, b"\0") for text, span in zip(texts, spans.tolist())), np.uint8)
    after = np.arange(1, len(data) + 1)
    after[starts[1:] - 1] = starts[:-1]
    return data, starts, after


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The order that sorts ``values``, their numbers in sorted order with equal ones alike, and how many there are."""
    order = np.argsort(values)
    numbers = np.empty(len(values), np.int64)
    numbers[order] = np.cumsum(np.diff(values[order], prepend=-1) != 0) - 1
    return order, numbers, int(numbers[order[-1]]) + 1


def _symbols(data: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, int]:
    """Number of the symbol that starts at each byte, in sorted order, and how many symbols there are."""
    half, near, hop = data.astype(np.int64), data, after
    for _ in range(SYMBOL // 2 - 1):
        near, hop = near[after], after[hop]
        half = half << 8 | near
    _, half, kinds = _numbered(half)
    return _numbered(half * kinds + half[hop])[1:]


def _sorted_suffixes(symbols: np.ndarray, hop: np.ndarray, longest: int) -> np.ndarray:
    """Suffixes of one shard in order, by doubling the length they are compared on."""
    rank, reach, kinds = symbols, SYMBOL, int(symbols.max()) + 1
    while True:
        order, rank, kinds = _numbered(rank * kinds + rank[hop])
        reach *= 2
        if reach >= longest or kinds == len(order):
            return order
        hop = hop[hop]


def _stable_order(numbers: np.ndarray) -> np.ndarray:
    """Stable sort in passes over 16 bits."""
    if numbers.dtype.itemsize <= 2:
        return np.argsort(numbers, kind="stable")
    low = np.argsort(numbers.astype(np.uint16), kind="stable")
    return low[np.argsort((numbers >> 16).astype(np.uint16)[low], kind="stable")]


def shared_beginnings(texts: list[bytes], length: int, shards: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of ``texts`` in order by their first ``length`` bytes, a multiple of ``SYMBOL``.

    Gives the text and the offset of each, and the number of its group: suffixes in a group begin
    alike. Suffixes shorter than ``length`` are listed too, with what follows in their ring.
    """
    data, starts, after = _joined(texts)
    symbols, kinds = _symbols(data, after)
    hop = after
    for _ in range(SYMBOL - 1):
        hop = after[hop]
    before = np.empty_like(hop)
    before[hop] = np.arange(len(hop))
    longest = int(np.diff(starts).max())
    edges = np.unique(starts[np.linspace(0, len(texts), shards + 1).astype(int)])
    suffixes = np.concatenate([start + _sorted_suffixes(symbols[start:end], hop[start:end] - start, longest)
                               for start, end in zip(edges[:-1], edges[1:])])
    transform = symbols[before[suffixes]].astype(np.uint16 if kinds <= 1 << 16 else np.uint32)
    shard = np.repeat(np.arange(len(edges) - 1, dtype=np.uint8), np.diff(edges))
    group = np.zeros(len(suffixes), np.int32)
    for _ in range(length // SYMBOL):
        symbol = np.empty_like(transform)
        symbol[_stable_order(shard)] = transform
        order = _stable_order(symbol)
        shard, symbol, group = shard[order], symbol[order], group[order]
        new = (symbol[1:] != symbol[:-1]) | (group[1:] != group[:-1])
        group[0] = 0
        np.cumsum(new, out=group[1:])
    merged = np.empty_like(suffixes)
    merged[_stable_order(shard)] = suffixes
    text = np.searchsorted(starts, merged, "right") - 1
    return text, merged - starts[text], group


def repeats(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of ``texts`` covered by strings of ``length`` bytes that an earlier text has too: text, start and end."""
    text, offset, group = shared_beginnings(texts, length)
    whole = offset + length <= np.array([len(t) for t in texts])[text]
    text, offset, group = text[whole], offset[whole], group[whole]
    if not len(text):
        return text, offset, offset
    new = np.diff(group, prepend=-1) != 0
    first = np.minimum.reduceat(text, np.flatnonzero(new))[np.cumsum(new) - 1]
    later = text > first
    places = np.sort(text[later] << 32 | offset[later])
    starts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    ends = np.append(starts[1:], len(places))[:len(starts)] - 1
    return places[starts] >> 32, places[starts] & 0xFFFFFFFF, (places[ends] & 0xFFFFFFFF) + length
