"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Searching all pairs within ``BITS`` differing bits takes two steps:

* Fingerprints are cut into blocks.  Differing bits spoil at most one block
  each, so two near fingerprints agree in at least two of six blocks.  Each
  pair of blocks sends a fingerprint to one shard: all that lie at distance
  zero there.  These are the only shards that can hold a neighbour.
* In a shard a vantage point sorts the fingerprints into shells of equal
  Hamming distance.  By the triangle inequality a neighbour lies at most
  ``BITS`` shells away, so only those shells are compared.

A shard that outgrows its limit is cut into parts, and every two parts meet in
a task of their own.  Tasks return a spanning set of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import smallest_reachable
from paddock.session import materialize

SHINGLE = 4
BITS = 4
SHARD_LIMIT = 20_000
SAMPLED = 64


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the word shingles, repeats included; 0 for a text without words.

    Only A-Z are lower-cased and only ASCII white space parts words.  A bit is
    set if it is set in over half of the shingles' XXH64 values.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    n = min(shingle, len(words))
    starts = np.append(0, ends[:-1] + 1)[:len(words) - n + 1]
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts.tolist(), ends[n - 1:].tolist(), strict=True)], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprint_task(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], dtype=np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks)], ["doc_id", "mark"])


def near_links(marks: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """A spanning set of links (positions) between fingerprints at most ``bits`` apart."""
    away = np.bitwise_count(marks ^ marks[0]).astype(np.int64)
    order = np.argsort(away, kind="stable")
    marks, away = marks[order], away[order]
    shells = np.searchsorted(away, np.arange(66 + bits))
    free = np.ones(len(marks), dtype=bool)
    links = []
    for start in range(len(marks)):
        if not free[start]:
            continue
        free[start] = False
        reached = [start]
        while reached:
            i = reached.pop()
            a, b = shells[max(0, away[i] - bits)], shells[away[i] + bits + 1]
            near = a + np.flatnonzero(free[a:b] & (np.bitwise_count(marks[a:b] ^ marks[i]) <= bits))
            free[near] = False
            links += [(int(order[i]), int(order[j])) for j in near]
            reached += near.tolist()
    return links


def _link_task(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by shard; a shard may go on in the next batch."""
    rest = [np.zeros(0, dtype=np.int64)] * 3

    def links(shard: np.ndarray, mark: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
        mark = mark.view(np.uint64)
        cuts = np.append(0, np.flatnonzero(np.diff(shard)) + 1)
        sizes = np.diff(np.append(cuts, len(shard)))
        # Most shards hold two or three fingerprints: look at neighbouring rows first.
        two = cuts[sizes == 2]
        two = two[np.bitwise_count(mark[two] ^ mark[two + 1]) <= bits]
        a, b = [doc[two]], [doc[two + 1]]
        for at, n in zip(cuts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            if found := near_links(mark[at:at + n], bits):
                pairs = np.array(found) + at
                a.append(doc[pairs[:, 0]])
                b.append(doc[pairs[:, 1]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    for batch in batches:
        rows = [np.concatenate([r, c.to_numpy(zero_copy_only=False)]) for r, c in zip(rest, batch.columns, strict=True)]
        whole = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
        rest = [r[whole:] for r in rows]
        if whole:
            yield links(*(r[:whole] for r in rows))
    if len(rest[0]):
        yield links(*rest)


def _shards(marks: DataFrame, bits: int) -> DataFrame:
    """``shard``, ``mark`` and ``doc`` for each pair of equal blocks; crowded shards in parts."""
    blocks = bits + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:], strict=False)]
    pairs = [m1 | m2 for m1, m2 in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    keys = F.array(*(F.xxhash64(F.lit(k), F.col("mark").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)))
    sent = marks.select(F.explode(keys).alias("key"), "mark", "doc")
    # The count steers only how shards are cut, so a sample of the fingerprints does.
    sample = marks.where(F.pmod(F.xxhash64("mark"), F.lit(SAMPLED)) == 0).select(F.explode(keys).alias("key"))
    crowded = sample.groupBy("key").count().where(F.col("count") > SHARD_LIMIT // SAMPLED).select(
        "key", F.ceil(F.col("count") * SAMPLED / SHARD_LIMIT).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("mark", F.lit("part")), F.coalesce("parts", F.lit(1))).cast("int")
    meets = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    tiles = sent.join(crowded, "key", "left").select("key", "mark", "doc", own.alias("own"), F.explode(meets).alias("other"))
    return tiles.select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("shard"), "mark", "doc")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Fingerprints link at ``bits`` or fewer differing bits, and
    ``component_id`` is the smallest ``doc_id`` reachable over links.  Null
    and wordless texts have fingerprint zero and link like any other.  Rows
    without a ``doc_id`` are placed but never name a component; repeated rows
    are returned each.
    """
    marked = materialize(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _fingerprint_task(batches, shingle), "doc_id long, mark long"))
    # Equal fingerprints are one node, named by their smallest document.
    nodes = materialize(marked.groupBy("mark").agg(F.min("doc_id").alias("doc")))
    shards = _shards(nodes.where("doc IS NOT NULL"), bits).repartition("shard").sortWithinPartitions("shard", "mark")
    links = shards.select("shard", "mark", "doc").mapInArrow(lambda batches: _link_task(batches, bits), "a long, b long")
    roots = smallest_reachable(links)
    named = nodes.join(roots, nodes.doc == roots.a, "left").select("mark", F.coalesce("b", "doc").alias("component_id"))
    return marked.join(named, "mark", "left").select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
