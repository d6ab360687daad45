"""Packing of tokenized documents into sequences of several lengths, without padding.

Long documents fill whole windows.  What is left of each document goes to the
shortest context size that holds it: the window, its half or its quarter.  The
sizes are packed from the longest on.  A sequence starts with a remainder of its
own size, takes the longest remainder that still fits, again and again, also
from the shorter sizes, and closes with one cut that fits exactly.  The last ids
of a task are laid out in sequences of smaller powers of two.

Sequences of one length are dealt to training steps, so that every step has as
many ids and about as much attention work.

Packing needs no shuffle: every task packs the documents it reads, block by
block, and a block is bounded by its number of tokens.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tokens import encoder

END_ID = bytes(4)
BLOCK_TOKENS = 4_000_000
STEP_SEQUENCES = 8  # whole windows in a training step; shorter sequences count by their length
TIERS = 3
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, sequence_length long, step_group long")

Piece = tuple[int, int, int]  # document (index in its block), first id, number of ids


def tier_sizes(window: int) -> list[int]:
    """Context sizes from the longest on: the window, its half, its quarter."""
    return [window >> k for k in range(TIERS) if window >> k]


def fill_windows(lengths: list[int], window: int, last: bool = True) -> tuple[list[list[Piece]], list[Piece]]:
    """Lay out documents of the given lengths; returns full sequences and the pieces left over.

    With ``last`` the rest is cut at smaller powers of two as well and nothing is left.
    """
    sequences: list[list[Piece]] = []
    rest: list[tuple[int, int, int]] = []  # (ids, document, first id), ascending
    for doc, n in enumerate(lengths):
        whole = n // window * window
        sequences += [[(doc, at, window)] for at in range(0, whole, window)]
        if n > whole:
            rest.append((n - whole, doc, whole))
    rest.sort()
    total = sum(x[0] for x in rest)
    for size in tier_sizes(window):
        # Sorted by length, the remainders of the longest size still open stand last.
        least = size // 2 if size > tier_sizes(window)[-1] else 0
        while total >= size and rest[-1][0] > least:
            sequences.append(_fill(rest, size))
            total -= size
    left = [(doc, at, n) for n, doc, at in rest]
    if not last:
        return sequences, left
    while total:
        tier = 1 << (total.bit_length() - 1)
        sequences.append(_fill(rest, tier))
        total -= tier
    return sequences, []


def _fill(rest: list[tuple[int, int, int]], size: int) -> list[Piece]:
    """Take exactly ``size`` ids: the longest remainders that fit, then a cut of the shortest."""
    out: list[Piece] = []
    while size:
        k = bisect_right(rest, (size, float("inf"), 0))
        n, doc, at = rest.pop(k - 1 if k else 0)
        if n > size:
            insort(rest, (n - size, doc, at + size))
            n = size
        out.append((doc, at, n))
        size -= n
    return out


def step_groups(sequences: list[list[Piece]], per_step: int) -> list[int]:
    """Deal sequences to steps of ``per_step`` so that attention work (squared pieces) is even."""
    steps = -(-len(sequences) // per_step)
    heavy = sorted(range(len(sequences)), key=lambda i: (-sum(p[2] ** 2 for p in sequences[i]), i))
    group = [0] * len(sequences)
    for turn, i in enumerate(heavy):
        k = turn % steps
        group[i] = k if turn // steps % 2 == 0 else steps - 1 - k
    return group


def deal_steps(sequences: list[list[Piece]], window: int) -> tuple[list[int], int]:
    """The step of each sequence, and the number of steps; a step holds sequences of one length."""
    by_size: dict[int, list[int]] = {}
    for i, pieces in enumerate(sequences):
        by_size.setdefault(sum(p[2] for p in pieces), []).append(i)
    steps, used = [0] * len(sequences), 0
    for size, own in by_size.items():
        per_step = STEP_SEQUENCES * window // size
        for i, step in zip(own, step_groups([sequences[i] for i in own], per_step), strict=True):
            steps[i] = used + step
        used += -(-len(own) // per_step)
    return steps, used


def _pack_task(batches: Iterator[pa.RecordBatch], definition: str, window: int) -> Iterator[pa.RecordBatch]:
    words = encoder(definition)
    base = TaskContext.get().partitionId() << 36
    docs: list[tuple[int | None, bytes]] = []
    origin: list[tuple[int, int]] = []  # first id and length in the whole document
    held = used = steps = 0

    def flush(last: bool) -> pa.RecordBatch:
        nonlocal docs, origin, held, used, steps
        sequences, left = fill_windows([len(ids) // 4 for _, ids in docs], window, last)
        rows = []
        dealt, new_steps = deal_steps(sequences, window)
        for i, (pieces, step) in enumerate(zip(sequences, dealt, strict=True)):
            size, offset = sum(p[2] for p in pieces), 0
            for doc, at, n in pieces:
                doc_id, ids = docs[doc]
                first, whole = origin[doc]
                rows.append((doc_id, first + at, n, zlib.crc32(ids[4 * at:4 * (at + n)]), whole, base + used + i, offset, size, base + steps + step))
                offset += n
        used += len(sequences)
        steps += new_steps
        kept = [(docs[doc][0], docs[doc][1][4 * at:4 * (at + n)], (origin[doc][0] + at, origin[doc][1])) for doc, at, n in left]
        docs, origin = [x[:2] for x in kept], [x[2] for x in kept]
        held = sum(len(ids) // 4 for _, ids in docs)
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        columns = zip(*rows, strict=True) if rows else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1).to_pylist()), strict=True):
            docs.append((doc_id, ids + END_ID))
            origin.append((0, len(ids) // 4 + 1))
            held += len(ids) // 4 + 1
            if held >= BLOCK_TOKENS:
                yield flush(False)
    if docs:
        yield flush(True)


def pack_documents(documents: DataFrame, tokenizer: str, window: int = 1024) -> DataFrame:
    """Pack every document into sequences of ``window`` ids (a power of two), its half and its quarter.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the tokenizer's JSON definition.  Each text is encoded
    whole and closed with id 0; a null or empty text is that id alone.
    Repeated rows are packed once for each row, and an empty table gives no
    rows.  Each result row is one piece of a document with its place.
    """
    if window < 1 or window & (window - 1):
        raise ValueError("window must be a power of two")
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _pack_task(batches, tokenizer, window), SCHEMA)
