"""Removal of repeated passages by recompression.

A text is a sequence of words.  Each round names its runs of equal symbols, then
its pairs of neighbours that lie on opposite sides of a split of all names.  A
name follows from what it stands for, so every task gives the same name without
asking others.  Whether a symbol forms depends on a few words around it only.
Equal passages therefore hold equal symbols, except near their ends.

Every window of ``WINDOW`` words picks one symbol whose surroundings it covers
whole, and neighbouring windows mostly pick the same.  Only these symbols are
compared across the corpus.  Where one is shared, Spark compares the hashes of
all windows that picked it at once, and single windows where these differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.texts import portions
from paddock.session import materialize

WINDOW = 20
ROUNDS = 2
PORTION = 1 << 21  # characters worked on at once
LAST_ID = (1 << 63) - 1  # stands for a missing id, which comes last
SIEVE_BITS = 1 << 27

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_FAR = 1 << 40


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as many as texts have needed so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=_U)

    def reach(self, n: int) -> None:
        if len(self.up) <= n:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                table = np.full(2 * n, base, dtype=_U)
                table[0] = 1
                setattr(self, name, np.cumprod(table))


_POWERS = _Powers()


class Hashes:
    """Hashes of all stretches of a sequence."""

    def __init__(self, values: np.ndarray):
        _POWERS.reach(len(values) + 1)
        self.sums = np.append(_U(0), np.cumsum(values * _POWERS.up[:len(values)]))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * _POWERS.down[start])


class Words:
    """Word hashes of several texts; ``starts`` has the first word of each text and the end of all."""

    def __init__(self, texts: Sequence[str | None]):
        parts = [(t or "").encode() + b"\n" for t in texts]
        data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
        self.names = Hashes(data.astype(_U) + _U(1)).of(edges[::2], edges[1::2])
        self.starts = np.append(0, np.searchsorted(edges[::2], np.cumsum([len(p) for p in parts])))
        self.hashes = Hashes(self.names)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and text number of every window."""
        counts = np.maximum(np.diff(self.starts) - WINDOW + 1, 0)
        owner = np.repeat(np.arange(len(counts)), counts)
        return np.arange(len(owner)) - np.append(0, np.cumsum(counts))[owner] + self.starts[owner], owner


def _name_runs(name: np.ndarray, low: np.ndarray, high: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of equal symbols become one; where a run ends is known only with its neighbours."""
    at = np.flatnonzero(np.append(True, name[1:] != name[:-1]) | first)
    end = np.append(at[1:], len(name))
    length = (end - at).astype(_U)
    named = np.where(length > 1, mixed(name[at] + length * _U(_BASE)), name[at])
    ends_text = np.append(first[1:], True)[end - 1]
    left = np.where(first[at], -_FAR, low[at - 1])
    right = np.where(ends_text, _FAR, high[np.minimum(end, len(name) - 1)])
    return named, np.minimum(left, low[at]), np.maximum(right, high[end - 1]), first[at]


def _name_pairs(name: np.ndarray, low: np.ndarray, high: np.ndarray, first: np.ndarray, turn: int) -> tuple[np.ndarray, ...]:
    """A symbol of the left side and a next one of the right side become one."""
    right_side = (mixed(name ^ _U(turn * 77 + 5)) & _U(1)).astype(bool)
    last = np.append(first[1:], True)
    joins = ~right_side & np.append(right_side[1:], False) & ~last
    joined = np.append(False, joins[:-1])
    # A left symbol hangs on what follows it, a right one on what precedes it.
    new_high = np.where(right_side, high, np.maximum(high, np.where(last, _FAR, np.append(high[1:], _FAR))))
    new_low = np.where(right_side, np.minimum(low, np.where(first, -_FAR, np.append(-_FAR, low[:-1]))), low)
    named = np.where(joins, mixed(name * _U(3) + np.append(name[1:], _U(0))), name)
    keep = ~joined
    return named[keep], new_low[keep], new_high[keep], first[keep]


def picked_symbols(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and text number of every window, and the symbol it picks: equal windows pick equally."""
    starts, owner = words.windows()
    n = len(words.names)
    if not len(starts):
        return starts, owner, np.zeros(0, dtype=_U)
    first = np.zeros(n, dtype=bool)
    first[words.starts[:-1][np.diff(words.starts) > 0]] = True
    symbols = words.names, np.arange(n), np.arange(1, n + 1), first
    for turn in range(ROUNDS):
        symbols = _name_pairs(*_name_runs(*symbols), turn)
    _, low, high, _ = symbols
    known = (high - low <= WINDOW) & (low >= 0) & (high <= n)
    low, high = low[known], high[known]
    # A symbol goes by the hash of the words that it hangs on; each window takes the smallest it covers.
    value = words.hashes.of(low, high)
    best = np.full(n + 1, ~_U(0), dtype=_U)
    for back in range(WINDOW):
        at = high - WINDOW + back
        fits = (at <= low) & (at >= 0)
        np.minimum.at(best, at[fits], value[fits])
    found = best[starts]
    # Within long runs a window covers no symbol and stands for itself.
    return starts, owner, np.where(found == ~_U(0), words.hashes.of(starts, starts + WINDOW), found)


def sieve(keys: DataFrame, column: str) -> np.ndarray:
    """A bit for every remainder that a key leaves; its size is fixed, however many keys there are.

    It only saves shuffling rows that can't find a partner in the join that
    follows.  With very many keys it lets more rows through.
    """
    rest = F.col(column).bitwiseAND(F.lit(SIEVE_BITS - 1))
    bit = F.expr(f"shiftleft(1L, cast({column} & 31 as int))")
    parts = keys.groupBy(F.shiftright(rest, 5).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(SIEVE_BITS // 32, dtype=np.uint32)
    out[parts.column("at").to_numpy()] = parts.column("bits").to_numpy().astype(np.uint32)
    return out


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be among those that the sieve was made of."""
    keys = keys.view(np.int64)
    return (bits[(keys & (SIEVE_BITS - 1)) >> 5] >> (keys & 31).astype(np.uint32) & 1).astype(bool)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64), pa.int64())


_GROUPS = "symbol long, passage long, doc long, first int, windows int"


def _group_task(batches: Iterator[pa.RecordBatch], bits: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """One row for neighbouring windows that pick the same symbol, with the hash of all their words."""
    for batch in batches:
        docs, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        for own in portions(texts, PORTION):
            words = Words(texts[own])
            starts, owner, symbol = picked_symbols(words)
            if len(starts):
                at = np.flatnonzero(np.append(True, (symbol[1:] != symbol[:-1]) | (owner[1:] != owner[:-1])))
                count = np.diff(np.append(at, len(starts)))
                if bits is not None:
                    shared = passes(bits, symbol[at])
                    at, count = at[shared], count[shared]
                passage = words.hashes.of(starts[at], starts[at] + count + WINDOW - 1)
                yield pa.RecordBatch.from_arrays(
                    [_signed(symbol[at]), _signed(passage), pa.array(docs[own][owner[at]]), pa.array(starts[at] - words.starts[owner[at]], pa.int32()), pa.array(count, pa.int32())],
                    [c.split()[0] for c in _GROUPS.split(", ")])


def _marks(column: pa.ListArray, owner_starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first word among all words, number of windows, and the other fields of each mark."""
    fields = column.flatten()
    row = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    values = [fields.field(k).to_numpy(zero_copy_only=False) for k in range(fields.type.num_fields)]
    return row, values[0] + owner_starts[row], *values[1:]


def _window_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every single window of the groups asked for; ``symbol`` and ``passage`` are as for groups."""
    for batch in batches:
        docs, texts = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        for own in portions(texts, PORTION):
            words = Words(texts[own])
            row, at, count, passage, symbol = _marks(batch.column(2)[own], words.starts)
            # Rows that share an id are told apart by their words.
            fits = at + count + WINDOW - 1 <= words.starts[row + 1]
            fits[fits] = words.hashes.of(at[fits], (at + count + WINDOW - 1)[fits]) == passage[fits].view(_U)
            row, at, count, symbol = row[fits], at[fits], count[fits].astype(np.int64), symbol[fits]
            each = np.repeat(np.arange(len(at)), count)
            start = at[each] + np.arange(len(each)) - np.append(0, np.cumsum(count))[each]
            yield pa.RecordBatch.from_arrays(
                [pa.array(symbol[each]), _signed(words.hashes.of(start, start + WINDOW)), pa.array(docs[own][row[each]]), pa.array(start - words.starts[row[each]], pa.int32()), pa.array(np.ones(len(each)), pa.int32())],
                [c.split()[0] for c in _GROUPS.split(", ")])


def _covered(words: Words, column: pa.ListArray) -> np.ndarray:
    """Words inside a window that starts earlier in the same text, or that a mark names."""
    starts, owner = words.windows()
    value = words.hashes.of(starts, starts + WINDOW) + owner.astype(_U) * _U(_BASE)
    order = np.argsort(value, kind="stable")
    again = order[1:][value[order][1:] == value[order][:-1]]
    row, at, count, passage = _marks(column, words.starts)
    end = at + count + WINDOW - 1
    fits = end <= words.starts[row + 1]
    fits[fits] = words.hashes.of(at[fits], end[fits]) == passage[fits].view(_U)
    change = np.zeros(len(words.names) + 1, dtype=np.int64)
    np.add.at(change, np.concatenate([starts[again], at[fits]]), 1)
    np.add.at(change, np.concatenate([starts[again] + WINDOW, end[fits]]), -1)
    return np.cumsum(change)[:-1] > 0


def _asked_task(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(passes(bits, batch.column(0).to_numpy())))


def _kept(texts: Sequence[str | None], marks: pa.ListArray, with_text: bool) -> list[tuple[int, int, str]]:
    """Words, removed words and what is left of each text."""
    words, rows = Words(texts), []
    gone = _covered(words, marks)
    for text, a, b in zip(texts, words.starts[:-1].tolist(), words.starts[1:].tolist(), strict=True):
        left, removed = (text or "").encode().split(), int(gone[a:b].sum())
        if removed:
            left = [left[k] for k in np.flatnonzero(~gone[a:b]).tolist()]
        kept = b" ".join(left)
        rows.append((b - a, removed, kept.decode() if with_text else hashlib.sha256(kept).hexdigest()))
    return rows


_MARKS = pa.list_(pa.struct([("first", pa.int32()), ("windows", pa.int32()), ("passage", pa.int64())]))
_RESULT = "doc long, doc_id long, text string, n_words long, n_removed long, kept string"


def _alone_task(batches: Iterator[pa.RecordBatch], bits: np.ndarray, with_text: bool) -> Iterator[pa.RecordBatch]:
    """Finishes texts without marks; the others keep their text and wait for theirs."""
    for batch in batches:
        waits, texts = passes(bits, batch.column(0).to_numpy()), batch.column(1).to_pylist()
        for own in portions(texts, PORTION):
            at = np.flatnonzero(~waits[own])
            rows = _kept([texts[own][k] for k in at], pa.nulls(len(at), _MARKS), with_text) if len(at) else []
            done: list[tuple] = [(None, None, None)] * (own.stop - own.start)
            for k, row in zip(at.tolist(), rows, strict=True):
                done[k] = row
            part = batch.slice(own.start, own.stop - own.start)
            text = [t or "" if w else None for t, w in zip(texts[own], waits[own], strict=True)]
            columns = [pa.array(c, t) for c, t in zip(zip(*done, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(text, pa.string()), *columns], [c.split()[0] for c in _RESULT.split(", ")])


def _marked_task(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = batch.filter(pa.array(batch.column("text").is_null()))
        yield done.select(["doc_id", "n_words", "n_removed", "kept"])
        batch = batch.filter(pa.array(batch.column("text").is_valid()))
        texts = batch.column("text").to_pylist()
        for own in portions(texts, PORTION):
            rows = zip(*_kept(texts[own], batch.column("marks")[own], with_text), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[own], *(pa.array(c, t) for c, t in zip(rows, (pa.int64(), pa.int64(), pa.string()), strict=True))], ["doc_id", "n_words", "n_removed", "kept"])


def _shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keys of more than one row, with the ``earliest`` document and whether the passages ``differ``.

    Written down before it is joined: then both sides are shuffled for the join,
    and Spark can split a passage that very many documents share.
    """
    found = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("earliest"), F.min("passage").alias("least"), F.max("passage").alias("most"))
    return materialize(found.where("n > 1").select(*keys, "earliest", (F.col("least") != F.col("most")).alias("differ")))


def remove_repeats(documents: DataFrame, with_text: bool = False) -> DataFrame:
    """Take out every word that lies in a repeated passage of 20 words or more.

    Words are what ASCII white space parts.  A word goes if it lies in a window
    of ``WINDOW`` words whose words also stand in a document with a smaller
    ``doc_id``, or earlier in the same text.  Windows are judged on the texts as
    given, so the first occurrence stays whole.  Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_sha256``, the hash of the kept words joined by single
    spaces; ``with_text`` returns these words themselves as ``kept``.

    A null text has no words.  Rows without a ``doc_id`` come after all others.
    Rows that share an id, or have none, are not compared with each other.  Each
    row gives one row, other columns are ignored, and an empty table gives none.
    """
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"), "text", F.col("doc_id").cast("long").alias("doc_id"))
    texts, spark = rows.select("doc", "text"), documents.sparkSession
    shared = _shared(texts.mapInArrow(_group_task, _GROUPS), ["symbol"])
    symbols = spark.sparkContext.broadcast(sieve(shared, "symbol"))
    groups = texts.mapInArrow(lambda b: _group_task(b, symbols.value), _GROUPS)
    met = materialize(groups.join(shared, "symbol").where("differ OR doc > earliest"))
    mark = ["doc", "first", "windows", "passage"]
    whole = met.where(~F.col("differ")).select(*mark)
    # Where a symbol stands in different passages, equal passages are settled first.
    passages = ["symbol", "passage"]
    several = met.where("differ").select("symbol", "passage", "doc", "first", "windows")
    settled = materialize(several.join(materialize(several.groupBy(*passages).agg(F.min("doc").alias("earliest"))), passages))
    # Of each passage the earliest stands for all; its windows are compared one by one.
    asked = materialize(settled.where("doc = earliest").groupBy("doc").agg(F.collect_set(F.struct("first", "windows", "passage", "symbol")).alias("marks")))
    askers = spark.sparkContext.broadcast(sieve(asked, "doc"))
    holders = texts.mapInArrow(lambda b: _asked_task(b, askers.value), "doc long, text string")
    windows = materialize(holders.join(asked, "doc").select("doc", "text", "marks").mapInArrow(_window_task, _GROUPS))
    single = windows.join(_shared(windows, passages), passages).where("doc > earliest").select(*mark)
    gone = whole.unionByName(settled.where("doc > earliest").select(*mark)).unionByName(single)
    marks = materialize(gone.groupBy("doc").agg(F.collect_set(F.struct("first", "windows", "passage")).alias("marks")))
    marked = spark.sparkContext.broadcast(sieve(marks, "doc"))
    alone = rows.select("doc", "text", "doc_id").mapInArrow(lambda b: _alone_task(b, marked.value, with_text), _RESULT)
    out = alone.join(marks, "doc", "left").mapInArrow(lambda b: _marked_task(b, with_text), "doc_id long, n_words long, n_removed long, kept string")
    return out if with_text else out.withColumnRenamed("kept", "kept_sha256")
