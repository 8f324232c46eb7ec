"""Directly addressable codes: a compact sequence of numbers that can be read from any place.

Each number is cut into chunks of eight bits, the lowest first.  Level 0 holds
everyone's first chunk, level 1 the second chunk of those that have one, and
so on.  A bitmap per level says which numbers go on, and a rank directory says
how many did before every 512th, so a number's place on the next level is
found without reading what comes before it.
"""

from __future__ import annotations

import numpy as np

RANK_STEP = 512
Level = dict[str, bytes]


def encode(values: np.ndarray) -> list[Level]:
    """The levels of unsigned 32-bit ``values``: ``chunks``, ``goes_on`` (a bitmap) and ``ranks``."""
    levels = []
    while len(values) or not levels:
        goes_on = values > 0xFF
        before = np.concatenate([[0], np.cumsum(np.add.reduceat(goes_on, np.arange(0, len(values), RANK_STEP), dtype=np.int64))]) \
            if len(values) else np.zeros(1)
        levels.append({"chunks": (values & 0xFF).astype(np.uint8).tobytes(), "goes_on": np.packbits(goes_on).tobytes(),
                       "ranks": before.astype("<u4").tobytes()})
        values = values[goes_on] >> 8
    return levels


def _rank(level: Level, place: int) -> int:
    """How many of the first ``place`` numbers of a level go on."""
    block = place // RANK_STEP
    bits = np.frombuffer(level["goes_on"], np.uint8, (place + 7) // 8 - block * RANK_STEP // 8, block * RANK_STEP // 8)
    known = int(np.frombuffer(level["ranks"], "<u4", 1, 4 * block)[0])
    return known + int(np.unpackbits(bits, count=place - block * RANK_STEP).sum())


def decode(levels: list[Level], start: int, end: int) -> np.ndarray:
    """Numbers ``start`` to ``end`` (excluded) as unsigned 32-bit integers; reads only their own chunks."""
    if start >= end:
        return np.zeros(0, np.uint32)
    level = levels[0]
    values = np.frombuffer(level["chunks"], np.uint8, end - start, start).astype(np.uint32)
    first = start // 8
    bits = np.frombuffer(level["goes_on"], np.uint8, (end + 7) // 8 - first, first)
    goes_on = np.unpackbits(bits)[start - 8 * first:end - 8 * first].astype(bool)
    if goes_on.any():
        at = _rank(level, start)
        values[goes_on] |= decode(levels[1:], at, at + int(goes_on.sum())) << np.uint32(8)
    return values
