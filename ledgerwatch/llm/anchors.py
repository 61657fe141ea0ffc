"""Content-defined anchors: where to look for byte strings that repeat across documents.

Every window of ``width`` bytes is assigned to an anchor, the 64-byte string inside it with the
least hash (the leftmost of equals). Equal windows have equal anchors at equal places, so
all occurrences of a repeated window meet under the hash of their anchor. Neighbouring windows
mostly share an anchor; the bytes that they cover together are the anchor's context.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

GRAM = 64
SEGMENT = 1 << 20  # windows handled at a time
_PLACE_BITS = np.uint64(21)  # enough for a segment and the anchors of its last windows
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of the hash base and of its inverse."""
    size = SEGMENT + (1 << 12)
    powers, inverse = np.full(size, _BASE, "u8"), np.full(size, pow(_BASE, -1, 1 << 64), "u8")
    powers[0] = inverse[0] = 1
    return np.random.default_rng(3).integers(1, 1 << 63, 256, "u8"), np.cumprod(powers), np.cumprod(inverse)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def find_anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, context hash, first window and number of windows of every anchor in order.

    ``data`` holds the bytes of one text; texts shorter than ``width`` have no windows.
    """
    parts = [_segment(data[at:at + SEGMENT + width - 1], width, at) for at in range(0, len(data) - width + 1, SEGMENT)]
    if not parts:
        return tuple(np.empty(0, t) for t in ("i8", "i8", "i8", "i8"))
    return tuple(np.concatenate(c) for c in zip(*parts, strict=True))


def anchor_place(data: bytes, width: int) -> int:
    """Where the anchor lies that the windows of a context, ``data``, share."""
    return int(np.argmin(_grams(np.frombuffer(data, "u1", width))[0] >> _PLACE_BITS))


def _grams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all possible anchors, and the running sums that they are made from."""
    numbers, powers, inverse = _tables()
    sums = np.zeros(len(data) + 1, "u8")
    np.cumsum(numbers[data] * powers[:len(data)], out=sums[1:])
    return _mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(data) - GRAM + 1]), sums


def _segment(data: np.ndarray, width: int, offset: int):
    (grams, sums), inverse = _grams(data), _tables()[2]
    # The least hash of every window, with its place in the low bits.
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype="u8")
    span, wanted = 1, width - GRAM + 1
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wanted:
        least = np.minimum(least[:span - wanted], least[wanted - span:])
    places = (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype("i8")
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    count = np.diff(np.append(first, len(places)))
    anchor = places[first]
    end = first + count + width - 1
    # The context's hash covers its bytes and where the anchor lies in it.
    context = _mixed((sums[end] - sums[first]) * inverse[first] + (anchor - first).astype("u8") * np.uint64(1 << 40 | 1)
                     + count.astype("u8") * np.uint64(_BASE))
    return grams[anchor].view("i8"), context.view("i8"), first + offset, count
