"""Cross-polytope hashing of directions after fast random rotations."""

from __future__ import annotations

from itertools import product

import numpy as np

from ledgerloom.llm.words import mix

HASHES = 2
NEAREST = 3


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random rotation: three rounds of random signs and a Hadamard transform.

    The number of columns must be a power of two; a transform takes n log n steps.
    """
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(3, vectors.shape[1]))
    for flips in signs:
        vectors = vectors * flips
        half = 1
        while half < vectors.shape[1]:
            pairs = vectors.reshape(len(vectors), -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            vectors = vectors.reshape(len(vectors), -1)
            half *= 2
        vectors = vectors / vectors.shape[1] ** 0.5
    return vectors


def probe_keys(units: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """Keys (rows x tables x probes) of the buckets each unit vector belongs to.

    In each table a vector's key combines, over HASHES rotations, the signed axis it lies
    closest to.  Further probes swap in the next nearest axes, the most likely ones first.
    """
    width = 1 << max(units.shape[1] - 1, NEAREST).bit_length()
    padded = np.zeros((len(units), width))
    padded[:, : units.shape[1]] = units
    choices = np.array(list(product(range(NEAREST), repeat=HASHES)))
    keys = np.empty((len(units), tables, probes), dtype=np.uint64)
    rows = np.arange(len(units))[:, None]
    for table in range(tables):
        axes, losses = [], []
        for number in range(HASHES):
            turned = rotate(padded, table * HASHES + number)
            near = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :NEAREST]
            value = turned[rows, near]
            axes.append(near * 2 + (value < 0))
            losses.append((np.abs(value[:, :1]) - np.abs(value)) ** 2)
        loss = sum(losses[number][:, choices[:, number]] for number in range(HASHES))
        best = choices[np.argsort(loss, axis=1, kind="stable")[:, :probes]]
        code = np.full((len(units), probes), table, dtype=np.uint64)
        for number in range(HASHES):
            code = code * np.uint64(2 * width) + axes[number][rows, best[:, :, number]].astype(np.uint64)
        keys[:, table] = mix(code + np.uint64(1))
    return keys
