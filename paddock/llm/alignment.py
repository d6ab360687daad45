"""Alignment of two tokenizers over the same text, and how often their tokens meet.

A text is a sequence of bytes that both tokenizers cut up.  Where both end a
token, a group of tokens closes.  Neither tokenizer joins bytes across a single
space between two visible characters, so any stretch of a text can be worked on
alone.  It becomes a fragment: an open start, closed groups, and an open end.
Putting two neighbours together closes what lies between them.  The order in
which this is done doesn't matter, so a very long document is cut into
stretches, spread over the cluster, and put together again level by level.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.texts import portions
from paddock.llm.tokens import encoder
from paddock.session import materialize, work_path

PIECE_MODEL = "piece_bpe_32k.model"
STRETCH = 1 << 16  # characters of a long document that are worked on alone
FAN = 8  # neighbours put together at once
PORTION = 1 << 18  # characters worked on at once
PAIRS_AT_ONCE = 8_000_000  # pair counts that a task holds in memory
_CUT = re.compile(r"(?<=\S) (?=\S)")
_SUMS = ("n_a", "n_b", "n_groups", "n_links")
_CLOSED = [*((n, pa.int64()) for n in _SUMS), ("groups", pa.large_string()), ("codes", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())), ("same", pa.bool_())]
_CLOSED_SQL = "n_a long, n_b long, n_groups long, n_links long, groups string, codes array<long>, times array<long>, same boolean"


@dataclass
class Groups:
    """Closed groups of a stretch; ``codes`` are linked id pairs, ``times`` how often each is linked."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    n_links: int = 0
    groups: str = ""
    codes: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    times: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    same: bool = True


def joined(parts: Sequence[Groups]) -> Groups:
    """The groups of neighbouring stretches, in order."""
    codes, at = np.unique(np.concatenate([p.codes for p in parts]), return_inverse=True)
    times = np.bincount(at, np.concatenate([p.times for p in parts]), minlength=len(codes)).astype(np.int64)
    sums = [sum(getattr(p, name) for p in parts) for name in _SUMS]
    return Groups(*sums, ";".join(p.groups for p in parts if p.groups), codes, times, all(p.same for p in parts))


@dataclass
class Fragment:
    """``start`` is open; if the stretch holds a safe place to cut, ``closed`` and the open ``end`` follow."""

    start: str
    closed: Groups | None = None
    end: str = ""


class Aligner:
    """Two tokenizers: byte-level A from its JSON definition, and B from a SentencePiece model."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece

        self.a, self.b = encoder(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
        names = self.a.tokenizer.get_vocab()
        self.sizes_a = np.zeros(max(names.values()) + 1, dtype=np.int64)
        self.sizes_a[list(names.values())] = [len(n) for n in names]  # one character for each byte
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.sizes_b = np.array([len(x) for x in self.bytes_b])
        self.width = len(pieces)
        # Ids as text, each followed by every separator that can come after it.
        self.texts = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(self.sizes_a), self.width))]

    def measure(self, texts: Sequence[str]) -> list[Groups]:
        """Groups of each text, taken with one space before it.  No text may be empty."""
        ids_b = self.b.encode(list(texts), num_threads=1)
        # The encoder is at its best where a text starts with a word; that word's single id is dropped again.
        ids_a = [np.frombuffer(x, dtype="<i4")[1:] for x in self.a.encode([f"a {t}" for t in texts])]
        good = []
        for k, (text, a, b) in enumerate(zip(texts, ids_a, ids_b, strict=True)):
            whole = b" " + text.encode()
            if self.sizes_a[a].sum() == len(whole) and b"".join(map(self.bytes_b.__getitem__, b)) == whole:
                good.append(k)
        out = [Groups(same=False) for _ in texts]
        if good:
            for k, found in zip(good, self._groups([ids_a[k] for k in good], [np.array(ids_b[k], dtype=np.int64) for k in good]), strict=True):
                out[k] = found
        return out

    def _groups(self, ids_a: list[np.ndarray], ids_b: list[np.ndarray]) -> list[Groups]:
        a, b = np.concatenate(ids_a).astype(np.int64), np.concatenate(ids_b)
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        marks = np.zeros((2, ends_a[-1] + 1), dtype=bool)
        marks[0, ends_a], marks[1, ends_b] = True, True
        # Every stretch between neighbouring ends of either tokenizer is the overlap of one pair.
        ends = np.flatnonzero(marks.any(axis=0))
        in_a, in_b = marks[:, ends]
        seen_a, seen_b = np.cumsum(in_a), np.cumsum(in_b)
        codes = a[seen_a - in_a] * self.width + b[seen_b - in_b]
        closes = np.flatnonzero(in_a & in_b)
        upto_a, upto_b = seen_a[closes], seen_b[closes]  # tokens up to the end of each group
        group_a, group_b = (np.repeat(np.arange(len(closes)), np.diff(upto, prepend=0)) for upto in (upto_a, upto_b))
        last = len(self.texts) // 3
        order = np.empty(len(a) + len(b), dtype=np.int64)
        mark_a, mark_b = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        mark_a[upto_a - 1], mark_b[upto_b - 1] = last, 2 * last
        order[np.arange(len(a)) + np.append(0, upto_b)[group_a]] = a + mark_a
        order[np.arange(len(b)) + upto_a[group_b]] = b + mark_b
        texts = list(map(self.texts.__getitem__, order.tolist()))
        # Where each text ends, among tokens, links and groups.
        to_a, to_b = np.cumsum([len(x) for x in ids_a]), np.cumsum([len(x) for x in ids_b])
        to_link, to_group = np.searchsorted(ends, ends_a[to_a - 1], side="right"), np.searchsorted(upto_a, to_a, side="right")
        owner = np.repeat(np.arange(len(ids_a)), np.diff(to_link, prepend=0))
        span = len(self.sizes_a) * self.width
        pairs, times = np.unique(owner * span + codes, return_counts=True)
        to_pair = np.searchsorted(pairs, np.arange(1, len(ids_a) + 1) * span)
        out, before = [], (0, 0, 0, 0, 0)
        for upto in zip(to_a.tolist(), to_b.tolist(), to_group.tolist(), to_link.tolist(), to_pair.tolist(), strict=True):
            text = "".join(texts[before[0] + before[1]:upto[0] + upto[1]])[:-1]
            own = slice(before[4], upto[4])
            out.append(Groups(*(y - x for x, y in zip(before[:4], upto[:4], strict=True)), text, pairs[own] % span, times[own]))
            before = upto
        return out

    def fragment(self, text: str) -> Fragment:
        cuts = [m.start() for m in _CUT.finditer(text)]
        if not cuts:
            return Fragment(text)
        middle = text[cuts[0] + 1:cuts[-1]]
        return Fragment(text[:cuts[0]], self.measure([middle])[0] if middle else Groups(), text[cuts[-1]:])

    def compose(self, left: Fragment, right: Fragment) -> Fragment:
        """Associative: any grouping of neighbours gives the same whole."""
        if left.closed is None:
            return Fragment(left.start + right.start, right.closed, right.end)
        if right.closed is None:
            return Fragment(left.start, left.closed, left.end + right.start)
        between = self.measure([(left.end + right.start)[1:]])
        return Fragment(left.start, joined([left.closed, *between, right.closed]), right.end)

    def finish(self, whole: Fragment) -> Groups:
        """All groups of a document, whose fragment starts with the space put before its text."""
        if whole.closed is None:
            return self.measure([whole.start[1:]])[0]
        start, end = self.measure([whole.start[1:], whole.end[1:]])
        return joined([start, whole.closed, end])


_ALIGNERS: dict[int, Aligner] = {}


def aligner(tokenizers: tuple[str, bytes]) -> Aligner:
    """The aligner of this Python worker."""
    key = zlib.crc32(tokenizers[1], zlib.crc32(tokenizers[0].encode()))
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(*tokenizers)
    return _ALIGNERS[key]


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model, read once by the caller and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as f:
        return f.read()


_DOCUMENT_SQL = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, codes array<long>, times array<long>"


def _results(doc_ids: Sequence[int | None], found: Sequence[Groups]) -> pa.RecordBatch:
    """One row for each document; texts that the tokenizers don't spell out exactly have no tokens."""
    found = [g if g.same else Groups() for g in found]
    sums = [pa.array([getattr(g, n) for g in found], pa.int64()) for n in _SUMS]
    names = pa.array([hashlib.sha256(g.groups.encode()).hexdigest() if g.groups else "" for g in found], pa.string())
    lists = [_lists([g.codes for g in found]), _lists([g.times for g in found])]
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), *sums, names, *lists], [c.split()[0] for c in _DOCUMENT_SQL.split(", ")])


def _lists(values: Sequence[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(v) for v in values])), pa.int32()), pa.array(np.concatenate(values), pa.int64()))


def _short(batches: Iterator[pa.RecordBatch], tokenizers: tuple[str, bytes]) -> Iterator[pa.RecordBatch]:
    own = aligner(tokenizers)
    for batch in batches:
        doc_ids, whole = (c.to_pylist() for c in batch.columns)
        for part in portions(whole, PORTION):
            texts = whole[part]
            found, full = [Groups()] * len(texts), [k for k, t in enumerate(texts) if t]
            for k, groups in zip(full, own.measure([texts[k] for k in full]) if full else [], strict=True):
                found[k] = groups
            yield _results(doc_ids[part], found)


_KEY = ["doc_id", "text_key", "copies"]
_KEY_SQL = "doc_id long, text_key long, copies long, part long"
_FRAGMENT_SQL = f"{_KEY_SQL}, start string, closed boolean, {_CLOSED_SQL}, end string"


def _stretches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Long texts, with a space before them, cut blindly every ``size`` characters."""
    for batch in batches:
        for doc_id, key, copies, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            text = f" {text}"
            for part, at in enumerate(range(0, len(text), size)):
                yield pa.RecordBatch.from_pylist([{"doc_id": doc_id, "text_key": key, "copies": copies, "part": part, "stretch": text[at:at + size]}],
                                                 pa.schema([(n, pa.int64()) for n in (*_KEY, "part")] + [("stretch", pa.string())]))


def _row(key: dict, part: int, f: Fragment) -> dict:
    own = f.closed or Groups()
    return key | {"part": part, "start": f.start, "closed": f.closed is not None, "end": f.end} | {n: getattr(own, n) for n, _ in _CLOSED}


def _fragment(row: dict) -> Fragment:
    own = {n: row[n] for n, _ in _CLOSED} | {n: np.array(row[n], dtype=np.int64) for n in ("codes", "times")}
    return Fragment(row["start"], Groups(**own) if row["closed"] else None, row["end"])


_FRAGMENT = pa.schema([*((n, pa.int64()) for n in (*_KEY, "part")), ("start", pa.string()), ("closed", pa.bool_()), *((n, pa.string() if n == "groups" else t) for n, t in _CLOSED), ("end", pa.string())])


def _fragments(batches: Iterator[pa.RecordBatch], tokenizers: tuple[str, bytes]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
            yield pa.RecordBatch.from_pylist([_row({n: row[n] for n in _KEY}, row["part"], aligner(tokenizers).fragment(row["stretch"]))], _FRAGMENT)


def _compose(table: pa.Table, tokenizers: tuple[str, bytes]) -> pa.Table:
    rows = sorted(table.to_pylist(), key=lambda r: r["part"])
    whole = _fragment(rows[0])
    for row in rows[1:]:
        whole = aligner(tokenizers).compose(whole, _fragment(row))
    return pa.Table.from_pylist([_row({n: rows[0][n] for n in _KEY}, rows[0]["part"] // FAN, whole)], _FRAGMENT)


def _finished(batches: Iterator[pa.RecordBatch], tokenizers: tuple[str, bytes]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
            yield _results([row["doc_id"]] * row["copies"], [aligner(tokenizers).finish(_fragment(row))] * row["copies"])


def _measured(documents: DataFrame, tokenizers: tuple[str, bytes], stretch: int) -> DataFrame:
    """Counts, groups and linked pairs of every document."""
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.octet_length("text") >= stretch, F.lit(False))
    short = rows.where(~is_long).mapInArrow(lambda b: _short(b, tokenizers), _DOCUMENT_SQL)
    # Copies of a long row are worked on once.
    long = rows.where(is_long).groupBy("doc_id", F.xxhash64("text").alias("text_key")).agg(F.count(F.lit(1)).alias("copies"), F.first("text").alias("text"))
    cut = materialize(long.mapInArrow(lambda b: _stretches(b, stretch), f"{_KEY_SQL}, stretch string").repartition("doc_id", "text_key", "part"))
    parts = (cut.agg(F.max("part")).first()[0] or 0) + 1
    fragments = cut.mapInArrow(lambda b: _fragments(b, tokenizers), _FRAGMENT_SQL)
    while parts > 1:
        fragments = fragments.groupBy(*_KEY, F.floor(F.col("part") / FAN).alias("next")).applyInArrow(lambda t: _compose(t, tokenizers), _FRAGMENT_SQL)
        parts = -(-parts // FAN)
    return short.unionByName(fragments.mapInArrow(lambda b: _finished(b, tokenizers), _DOCUMENT_SQL))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the documents at hand hold each pair."""
    for batch in batches:
        codes, holders = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(holders)], ["code", "holders"])


def _looked_up(batches: Iterator[pa.RecordBatch], known: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Adds to ``n_best`` and ``count_sum`` what the known pairs give."""
    pairs, holders, best = known
    for batch in batches:
        codes, times = (batch.column(n).flatten().to_numpy() for n in ("codes", "times"))
        at = np.minimum(np.searchsorted(pairs, codes), len(pairs) - 1)
        times = np.where(pairs[at] == codes, times, 0)
        ends = np.append(0, np.cumsum(batch.column("codes").value_lengths().to_numpy()))
        columns = {n: batch.column(n) for n in batch.schema.names}
        for name, values in (("n_best", times * best[at]), ("count_sum", times * holders[at])):
            total = np.append(0, np.cumsum(values))[ends]
            columns[name] = pa.array(columns[name].to_numpy() + np.diff(total))
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def align(documents: DataFrame, definition: str, model: bytes, stretch: int = STRETCH, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how usual their pairs are.

    Each text is read with one space before it.  ``n_a`` and ``n_b`` count the
    tokens, ``n_groups`` the places where both end one, and ``n_links`` the pairs
    of tokens that share bytes.  ``groups_sha256`` is the SHA-256 of all groups as
    text (``a1,a2|b1;a3|b2``).  A pair's count is the number of documents that
    hold it linked: ``count_sum`` adds it up over all links, and ``n_best`` counts
    links to the partner that the A token has most often, ties included.

    A text that is null or empty, or that either tokenizer does not spell out
    byte for byte, has no tokens: its numbers are 0 and its hash is ''.  Repeated
    rows are returned each, other columns are ignored, and an empty table gives
    no rows.  The counts of all pairs are looked up in slices of at most about
    ``pairs_at_once``, so a task's memory is bounded whatever the vocabularies.
    """
    spark, tokenizers = documents.sparkSession, (definition, model)
    path = work_path(spark, "alignment")
    _measured(documents, tokenizers, stretch).write.parquet(path)
    found = spark.read.parquet(path)
    width = aligner(tokenizers).width
    usual = found.select("codes").mapInArrow(_pairs, "code long, holders long").groupBy("code").agg(F.sum("holders").alias("holders"))
    first = F.floor(F.col("code") / width)
    best = F.max("holders").over(Window.partitionBy(first))
    counts_path = work_path(spark, "alignment-pairs")
    usual.select("code", "holders", (F.col("holders") == best).alias("best"), first.alias("a")).write.parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    slices = -(-counts.count() // pairs_at_once)
    out = found.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k in range(slices):
        own = counts.where(F.pmod(F.xxhash64("a"), F.lit(slices)) == k).toArrow().sort_by("code")
        if own.num_rows:
            sent = spark.sparkContext.broadcast(tuple(own.column(c).to_numpy() for c in ("code", "holders", "best")))
            out = out.mapInArrow(lambda b, sent=sent: _looked_up(b, sent.value), out.schema)
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
