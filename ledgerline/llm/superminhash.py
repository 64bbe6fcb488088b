"""SuperMinHash signatures of shingle sets.

Every element walks through the signature positions in a random order of its own and offers
``step + uniform`` at each; a position keeps its smallest offer. Ranks within one element are
therefore all different, which lowers the variance of the estimated similarity, and the walk
ends as soon as no later step can beat any kept value.
"""

from __future__ import annotations

import numpy as np

from ledgerline.llm.shared import WordHasher, mixed, word_spans

SHINGLE_WORDS = 5
_WEIGHTS = np.array([0x8CB92BA72F3D8DD7, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                     0x589965CC75374CC3], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> list[np.ndarray]:
    """Sorted distinct hashes of the five-word shingles of each text.

    A text of one to four words gives its whole word sequence as one shingle; a text without words gives none.
    """
    starts, ends, first = word_spans(data, offsets)
    words = hasher(data, starts, ends)
    runs = len(words) - SHINGLE_WORDS + 1
    rolled = np.zeros(max(runs, 0), np.uint64)
    for k in range(SHINGLE_WORDS if runs > 0 else 0):
        rolled += words[k:k + runs] * _WEIGHTS[k]
    rolled = mixed(rolled)
    sets = []
    for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
        if high - low >= SHINGLE_WORDS:
            own = np.sort(rolled[low:high - SHINGLE_WORDS + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif high > low:
            own = (words[low:high] * _WEIGHTS[:high - low]).sum(dtype=np.uint64) + np.uint64(high - low)
            sets.append(mixed(np.array([own], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """A row of ``size`` offers for each non-empty set; two rows agree at a position with the sets' Jaccard similarity.

    All sets take a step together. Those that can't change any more leave, so the table of
    walk orders is needed for short sets only.
    """
    kept = np.full((len(sets), size), np.inf)
    lengths = np.array([len(s) for s in sets], np.int64)
    owners = np.repeat(np.arange(len(sets)), lengths)
    state = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    order = None
    for step in range(size):
        state = mixed(state + _STEP)
        offers = (state >> np.uint64(32)) * 2.0 ** -32 + step
        picks = step + ((state & np.uint64(0xFFFFFFFF)) % np.uint64(size - step)).astype(np.int64)
        if order is None:
            places = picks
        else:
            rows = np.arange(len(state))
            places = order[rows, picks].astype(np.int64)
            order[rows, picks] = order[:, step]
        np.minimum.at(kept.reshape(-1), owners * size + places, offers)
        left = (kept.max(axis=1) >= step + 1)[owners]
        if not left.any():
            break
        if order is None:
            state, owners, picks = state[left], owners[left], picks[left]
            order = np.tile(np.arange(size, dtype=np.uint16), (len(state), 1))
            order[np.arange(len(state)), picks] = 0
        elif left.mean() < 0.8:
            state, owners, order = state[left], owners[left], order[left]
    return kept


def in_groups(sets: list[np.ndarray], limit: int = 50_000) -> list[list[np.ndarray]]:
    """Consecutive runs of ``sets`` with about ``limit`` elements each."""
    groups, held = [[]], 0
    for own in sets:
        if groups[-1] and held + len(own) > limit:
            groups.append([])
            held = 0
        groups[-1].append(own)
        held += len(own)
    return groups


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` signature positions; the band's number is part of the key."""
    bits = mixed(sketch.view(np.uint64)).reshape(-1, rows)
    keys = (bits * _WEIGHTS[:rows]).sum(axis=1, dtype=np.uint64) if rows <= len(_WEIGHTS) else np.bitwise_xor.reduce(
        mixed(bits + np.arange(rows, dtype=np.uint64) * _STEP), axis=1)
    return mixed(keys + np.arange(len(bits), dtype=np.uint64) * _STEP)
