"""Exact top-k by inner product from sorted lists, read in order only.

A shard keeps one list for each dimension, sorted by component.  A query reads
every list from its own best end.  What has been read gives each row a lower
and an upper bound of its score: an unread component is at best what the list
shows next, and at worst the list's last.  Reading stops when no row outside a
few survivors can reach the k-th lower bound; their scores are then resolved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.vectors import search, usable

# Shares of the lists after which bounds are compared.
DEPTHS = (0.6, 0.75, 0.84, 0.9, 0.95)
SURVIVORS = 0.05


class SortedLists:
    """The lists of one shard of integer vectors, each sorted from its largest component."""

    def __init__(self, vectors: np.ndarray):
        self.rows = vectors.astype(np.int64)
        columns = vectors.T
        self.order = np.argsort(-columns, axis=1, kind="stable")
        self.values = np.take_along_axis(columns, self.order, axis=1)
        self.place = np.empty(self.order.shape, dtype=np.int32)
        np.put_along_axis(self.place, self.order, np.arange(len(vectors), dtype=np.int32)[None, :], axis=1)

    def best(self, query: np.ndarray, skip: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that hold the k best, with exact scores."""
        n = len(self.rows)
        known, upper = np.zeros(n), np.full(n, np.inf)
        last = np.where(query > 0, self.values[:, -1], self.values[:, 0]) * query
        slack = 1e-12 * float(np.abs(query) @ np.abs(self.values[:, [0, -1]]).max(axis=1)) * len(query)
        lists = np.flatnonzero(query)
        start, alive = 0, np.ones(n, dtype=bool)
        alive[skip] = False
        for share in DEPTHS:
            stop = int(n * share)
            if alive.sum() <= max(k, SURVIVORS * n) or stop <= start:
                break
            ends = [(slice(start, stop) if query[d] > 0 else slice(n - stop, n - start)) for d in lists]
            known += np.bincount(
                np.concatenate([self.order[d, s] for d, s in zip(lists, ends, strict=True)] or [lists]),
                np.concatenate([self.values[d, s] * query[d] for d, s in zip(lists, ends, strict=True)] or [query[lists]]), minlength=n)
            following = np.where(query > 0, self.values[:, stop], self.values[:, n - 1 - stop]) * query
            unread = np.where((query > 0)[:, None], self.place >= stop, self.place < n - stop)
            upper, lower = known + following @ unread + slack, known + last @ unread - slack
            lower[skip] = -np.inf
            alive &= upper >= np.partition(lower, max(0, n - k))[max(0, n - k)]
            start = stop
        at = np.flatnonzero(alive)
        return at, self.rows[at] @ query.astype(np.int64)


def top_products(vectors: DataFrame, every: int, k: int, scale: int = 256) -> DataFrame:
    """The k largest inner products for each row whose ``vec_id`` is divisible by ``every``.

    Components count as ``floor(scale * x)``.  Rows without an id take no part,
    nor do vectors that are null, empty or hold a null or non-finite component.
    With k candidates or fewer, all are returned.
    """
    whole = usable(vectors).withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double")))
    return search(whole, every, k, SortedLists, nearest=False)
