"""Approximate nearest neighbours by collision counting.

Each vector is projected onto random lines, and each line keeps its vectors
sorted.  A query opens a window around its own place on every line.  Widening
the windows step by step stands for hashing again with wider buckets, and only
the newly covered flanks are read.  A vector met on enough lines is verified
by its exact distance.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.vectors import search, usable

LINES = 64
FOUND = 0.97  # chance that a vector at the search radius meets the threshold; nearer ones have a better one
GROWTH = 1.15


def collision_threshold(lines: int, found: float) -> int:
    """Most collisions to ask for, so that a vector at the radius has them with chance ``found``.

    A window reaches one radius to each side; a projected difference at that
    distance is standard normal in units of the radius.
    """
    p, tail, need = math.erf(1 / math.sqrt(2)), 1.0, 0
    while True:
        tail -= math.comb(lines, need) * p**need * (1 - p) ** (lines - need)
        if tail < found:
            return need
        need += 1


class CollisionIndex:
    """Sorted projections of one shard."""

    def __init__(self, vectors: np.ndarray, lines: int = LINES, seed: int = 7):
        self.vectors = vectors
        self.axes = np.random.default_rng(seed).standard_normal((lines, vectors.shape[1]))
        places = self.axes @ vectors.T
        self.order = np.argsort(places, axis=1, kind="stable")
        self.places = np.take_along_axis(places, self.order, axis=1)
        self.need = collision_threshold(lines, FOUND)

    def best(self, query: np.ndarray, skip: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Verified vectors and their distances; stops when k lie within the search radius."""
        n, own = len(self.vectors), self.axes @ query
        met = np.zeros(n, dtype=np.int64)
        open_ = np.ones(n, dtype=bool)
        open_[skip] = False
        low = np.array([np.searchsorted(p, x) for p, x in zip(self.places, own, strict=True)])
        high = low.copy()
        # The first windows hold few vectors: a share of the spread around the query.
        radius = max(0.2 * float(np.sqrt(np.mean((self.places - own[:, None]) ** 2))), 1e-300)
        at, distance = np.zeros(0, dtype=np.int64), np.zeros(0)
        while open_.any():
            flanks = []
            for j, (places, order, x) in enumerate(zip(self.places, self.order, own, strict=True)):
                a, b = places.searchsorted((x - radius, np.nextafter(x + radius, np.inf)))
                flanks += [order[a:low[j]], order[high[j]:b]]
                low[j], high[j] = min(a, low[j]), max(b, high[j])
            met += np.bincount(np.concatenate(flanks), minlength=n)
            new = np.flatnonzero(open_ & (met >= self.need))
            open_[new] = False
            at = np.concatenate([at, new])
            distance = np.concatenate([distance, np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1))])
            if len(at) >= k and np.partition(distance, k - 1)[k - 1] <= radius:
                break
            radius *= GROWTH
        return at, distance


def nearest_neighbours(vectors: DataFrame, every: int, k: int) -> DataFrame:
    """The k nearest vectors found for each row whose ``vec_id`` is divisible by ``every``.

    ``score`` is the Euclidean distance of the original vectors.  Rows without
    an id take no part, nor do vectors that are null, empty, all zero or hold a
    null or non-finite component.  With k candidates or fewer, all are returned.
    """
    some = usable(vectors).where(F.exists("v", lambda x: x != 0))
    return search(some, every, k, CollisionIndex, nearest=True)
