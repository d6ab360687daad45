"""Search of a query set against all vectors, in shards of bounded size.

Every vector lies in one shard and every query visits each shard.  Within a
task a shard's vectors come first and are indexed; the queries then stream
past in batches, so memory holds one shard and one batch whatever the size of
the table.  Each shard returns its best rows for a query, and these are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Index(Protocol):
    """An index of one shard; ``best`` gives positions and scores of the k best rows for a query."""

    def best(self, query: np.ndarray, skip: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]: ...


def usable(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", also: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, ``v`` and the columns ``also`` of rows with an id and a non-empty vector of finite components."""
    v = F.col(embedding).cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return vectors.select(F.col(vec_id).cast("long").alias("vec_id"), v.alias("v"), *also).where(
        F.col("vec_id").isNotNull() & (F.size("v") > 0) & finite)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], bool, np.ndarray, np.ndarray]]:
    """Shard, whether the rows are queries, ids and vectors of each stretch of equal kind."""
    for batch in batches:
        dim, shard, kind, ids = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(4))
        values = batch.column(4).flatten().to_numpy(zero_copy_only=False)
        at = np.concatenate([[0], np.cumsum(dim)])
        cuts = np.flatnonzero(np.diff(dim) | np.diff(shard) | np.diff(kind)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(dim)], strict=True):
            if b > a:
                yield (int(dim[a]), int(shard[a])), bool(kind[a]), ids[a:b], values[at[a]:at[b]].reshape(b - a, -1)


def _search_task(batches: Iterator[pa.RecordBatch], build: Callable[[np.ndarray], Index], k: int, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    where, rows, index, ids = None, [], None, np.zeros(0, dtype=np.int64)
    for shard, queries, own, matrix in _runs(batches):
        if shard != where:
            where, rows, index = shard, [], None
        if not queries:
            rows.append((own, matrix))
            continue
        if index is None:
            if not rows:
                continue
            ids, vectors = np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows])
            again = np.append(False, (ids[1:] == ids[:-1]) & (vectors[1:] == vectors[:-1]).all(axis=1))
            ids, vectors, rows = ids[~again], vectors[~again], []
            index = build(vectors)
        found = []
        for query_id, query in zip(own.tolist(), matrix, strict=True):
            left, right = np.searchsorted(ids, [query_id, query_id + 1])
            at, score = index.best(query, np.arange(left, right), k)
            order = np.lexsort((ids[at], score if kind == pa.float64() else -score))[:k]
            found.append((np.full(len(order), query_id), ids[at][order], score[order]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([f[c] for f in found]), t) for c, t in enumerate((pa.int64(), pa.int64(), kind))], ["query_id", "vec_id", "score"])


def search(vectors: DataFrame, every: int, k: int, build: Callable[[np.ndarray], Index], nearest: bool, shard_rows: int = 8192) -> DataFrame:
    """The k best rows for each row whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``v`` (see ``usable``).  Only vectors of the
    same length are compared.  Rows under the query's own id are not its
    candidates, repeated rows count once, and ties go to the smaller id.
    """
    shards = max(1, -(-vectors.count() // shard_rows))
    base = vectors.select(F.size("v").alias("dim"), "vec_id", "v")
    home = base.select("dim", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("kind"), "vec_id", "v")
    asked = base.where(F.col("vec_id") % every == 0).select(
        "dim", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("kind"), "vec_id", "v")
    dealt = home.unionByName(asked).repartition(4 * shards, "shard").sortWithinPartitions("dim", "shard", "kind", "vec_id", "v")
    score = "double" if nearest else "long"
    kind = pa.float64() if nearest else pa.int64()
    found = dealt.mapInArrow(lambda batches: _search_task(batches, build, k, kind), f"query_id long, vec_id long, score {score}").distinct()
    order = Window.partitionBy("query_id").orderBy(F.col("score") if nearest else F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
