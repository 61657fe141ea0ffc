"""Suffix arrays by induced sorting (Nong, Zhang and Chan, 2009) on whole numpy arrays.

Suffixes are classified as smaller (S) or larger (L) than their right neighbour. The leftmost
S suffixes of each run are put in order first: their substrings are sorted by induction and
named, and the string of names is sorted likewise, at every level. Their order then induces
that of all others in one sweep up and one sweep down. A sweep handles as many places at once
as it can without meeting a suffix that it has yet to place, so its cost does not depend on
the number of different symbols. Common prefixes are computed in text order, directly only
where they are not one shorter than the one before (Kärkkäinen, Manzini and Puglisi, 2009).
"""

from __future__ import annotations

import numpy as np

_LEAST_WAVE = 64  # places that a sweep tries at once after a short step
_SHORT = 16  # places: a step so short costs more than going one by one


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of an array of small non-negative integers, in order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    text = np.append(text.astype("i8") + 1, 0)  # a last symbol below all others
    text = text.astype("u2" if text.max() < 1 << 16 else "i4")
    small = _is_small(text)
    left = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    order = _induce(text, small, left)
    rank = np.full(n + 1, -1)
    rank[left] = np.arange(len(left))
    sorted_left = order[rank[order] >= 0]
    names = _names(text, left, rank[sorted_left])
    by_name = suffix_array(names) if names.max() + 1 < len(left) else np.argsort(names)
    return _induce(text, small, left[by_name])[1:]


def _is_small(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; equal symbols decide further right."""
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    runs = np.diff(change, prepend=-1)
    return np.repeat(np.append(text[change[:-1]] < text[change[:-1] + 1], True), runs)


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost small ones in order."""
    n = len(text)
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    out = np.full(n, -1)
    symbols = text[seeds]
    order = np.argsort(symbols, kind="stable")
    last = np.cumsum(np.bincount(symbols, minlength=len(sizes)))  # seeds go to the ends of their buckets
    places = ends[symbols[order]] - last[symbols[order]] + np.arange(len(seeds))
    out[places] = seeds[order]
    _sweep(out, ends - sizes, text, ~small)  # large suffixes fill their buckets from the front
    out[places] = -1
    _sweep(out[::-1], n - ends, text, small)  # small suffixes fill them from the back
    out[0] = n - 1
    return out


def _sweep(out: np.ndarray, border: np.ndarray, text: np.ndarray, wanted: np.ndarray) -> None:
    """Visit the places of ``out`` in order and put the left neighbour of each suffix found, if
    ``wanted``, at the next free place of its bucket, which ``border`` holds. Such a place always
    lies ahead; a step ends before the first one that it fills."""
    at, size = 0, _LEAST_WAVE
    while at < len(out):
        wave = out[at:at + size]
        source = np.flatnonzero(wave > 0)
        before = wave[source] - 1
        chosen = wanted[before]
        source, before = source[chosen], before[chosen]
        if not len(before):
            at, size = at + size, size * 2
            continue
        symbols = text[before]
        order = np.argsort(symbols, kind="stable")
        symbols = symbols[order]
        fresh = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
        counts = np.diff(np.append(fresh, len(symbols)))
        place = np.arange(len(symbols)) + np.repeat(border[symbols[fresh]] - fresh, counts)
        done = min(size, int(place.min()) - at)
        settled = source[order] < done
        out[place[settled]] = before[order][settled]
        border[symbols[fresh]] += np.add.reduceat(settled, fresh, dtype="i8")
        at, size = at + done, max(_LEAST_WAVE, 2 * done)
        if done < _SHORT:
            at = _walk(out, border, text, wanted, at)


def _walk(out: np.ndarray, border: np.ndarray, text: np.ndarray, wanted: np.ndarray, at: int) -> int:
    """Sweep place by place, as runs of one symbol need, until no neighbour falls close by."""
    until = at + _LEAST_WAVE
    while at < min(until, len(out)):
        before = out.item(at) - 1
        if before >= 0 and wanted.item(before):
            symbol = text.item(before)
            place = border.item(symbol)
            out[place], border[symbol] = before, place + 1
            if place - at < _SHORT:
                until = at + _LEAST_WAVE
        at += 1
    return at


def _names(text: np.ndarray, left: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The rank of the substring from each leftmost small suffix to the next, in text order."""
    sizes = np.diff(np.append(left, len(text) - 1)) + 1
    a, b = order[:-1], order[1:]
    same = sizes[a] == sizes[b]
    a, b = a[same], b[same]
    if len(a):
        counts = sizes[a]
        first = np.cumsum(counts) - counts
        within = np.arange(counts.sum()) - np.repeat(first, counts)
        equal = text[np.repeat(left[a], counts) + within] == text[np.repeat(left[b], counts) + within]
        same[same] = np.logical_and.reduceat(equal, first)
    names = np.empty(len(left), "i8")
    names[order] = np.concatenate([[0], np.cumsum(~same)])
    return names


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, in text order, the one before it in ``order`` (-1: none) and the length
    of their common prefix. ``text`` holds bytes."""
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text.astype("u1"), np.zeros(16, "u1")])
    words = np.ndarray((n + 9,), "<u8", padded.tobytes(), strides=(1,))  # the eight bytes from each place
    # Where the symbols to the left are equal, the prefix is one shorter than that of the place before.
    left = np.concatenate([[-1], text[:-1].astype("i8")])
    direct = np.flatnonzero((before == 0) | ((before > 0) & (left != left[before])))
    length = np.zeros(len(direct), "i8")
    active = np.arange(len(direct))
    while len(active):
        a, b = direct[active] + length[active], before[direct[active]] + length[active]
        inside = np.maximum(a, b) < n
        differ = np.where(inside, words[np.minimum(a, n)] ^ words[np.minimum(b, n)], np.uint64(1))
        lowest = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8)
        length[active] += equal
        active = active[differ == 0]
    length = np.minimum(length, n - np.maximum(direct, before[direct]))
    owner = np.zeros(n, "i8")
    owner[direct] = np.arange(len(direct))
    owner = np.maximum.accumulate(owner)
    common = np.maximum(length[owner] - (np.arange(n) - direct[owner]), 0) if len(direct) else np.zeros(n, "i8")
    return before, np.where(before >= 0, common, 0)
