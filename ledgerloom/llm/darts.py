"""Signatures of weighted sets made by throwing hashed darts.

Every element owns a strip as wide as its weight.  Darts fall on a strip at hashed places
and moments, the same ones wherever the element occurs.  Each dart names one coordinate of
the signature, which keeps its earliest dart.  Two sets agree in a coordinate with a
probability equal to their weighted Jaccard similarity.  The work per set follows the
number of darts looked at, not elements times coordinates.
"""

from __future__ import annotations

import math

import numpy as np

from ledgerloom.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def dart_signatures(
    elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, sets: int, size: int
) -> np.ndarray:
    """Signatures (sets x size, uint64) of ``sets`` weighted sets.

    ``owner`` names the set of each element; an element occurs once in a set.  Sets without
    positive weight get a row of zeros.
    """
    signature = np.zeros((sets, size), dtype=np.uint64)
    total = np.bincount(owner, weights, minlength=sets)
    # So many darts on average that few sets have a coordinate without one; those look further.
    until = np.divide(size * (math.log(size) + 2), total, out=np.zeros(sets), where=total > 0)
    waiting = total > 0
    while waiting.any():
        part = waiting[owner]
        first, darts = _throw(elements[part], weights[part], owner[part], until, size)
        full = waiting & np.isfinite(first).all(axis=1)
        signature[full] = darts[full]
        waiting &= ~full
        until = until * 2
    return signature


def _throw(
    elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, until: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Moment and hash of the earliest dart per coordinate, among darts thrown before ``until``."""
    units = np.ceil(weights).astype(np.int64)
    layer = np.arange(units.sum()) - np.repeat(np.cumsum(units) - units, units)
    seed = mix(np.repeat(elements, units) + layer.astype(np.uint64) * _STEP)
    room = np.repeat(weights, units) - layer
    owner = np.repeat(owner, units)
    moment = np.zeros(len(seed))
    places, moments, hashes = [], [], []
    while len(seed):
        seed = seed + _STEP
        draw = mix(seed)
        moment = moment - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
        alive = moment <= until[owner]
        seed, room, owner, moment, draw = (x[alive] for x in (seed, room, owner, moment, draw))
        dart = mix(draw)
        inside = (dart >> np.uint64(32)).astype(np.float64) * 2.0**-32 < room
        coordinate = (dart & np.uint64(0xFFFFFFFF)) % np.uint64(size)
        places.append((owner * size + coordinate.astype(np.int64))[inside])
        moments.append(moment[inside])
        hashes.append(dart[inside])
    first = np.full(len(until) * size, np.inf)
    darts = np.zeros(len(first), dtype=np.uint64)
    if places:
        place, when = np.concatenate(places), np.concatenate(moments)
        np.minimum.at(first, place, when)
        won = when == first[place]
        darts[place[won]] = np.concatenate(hashes)[won]
    return first.reshape(-1, size), darts.reshape(-1, size)
