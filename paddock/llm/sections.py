"""Token counts of document sections, from one encoding of the whole document.

Encoding a section by itself gives other tokens at its edges than the document
does.  Here each document is encoded once with the character span of every
token, and the spans are joined to the spans of its sections.

Allocation rule: a token belongs to the section that holds most of its
characters, and to the earlier one at a tie.  So the counts of a document's
sections add up to the document's count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tokens import encoder

SCHEMA = "doc_id long, section int, start long, end long, n_tokens long, crossing_tokens long"


def line_starts(text: str) -> np.ndarray:
    """Where the sections of a text begin: each line is one, with its line break."""
    lengths = np.fromiter(map(len, text.split("\n")), dtype=np.int64) + 1
    starts = np.cumsum(lengths) - lengths
    return starts[:-1] if len(starts) > 1 and starts[-1] == len(text) else starts


def allocate(spans: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them also reach into another section.

    ``starts`` are ascending section starts covering the text up to ``end``.
    Both sides are sorted, so the interval join is two binary searches.
    """
    first = np.searchsorted(starts, spans[:, 0], side="right") - 1
    last = np.maximum(np.searchsorted(starts, spans[:, 1], side="left") - 1, first)
    owner = first.copy()
    crossing = np.flatnonzero(last > first)
    edges = np.append(starts, end)
    for i in crossing.tolist():
        near = np.arange(first[i], last[i] + 1)
        shared = np.minimum(edges[near + 1], spans[i, 1]) - np.maximum(edges[near], spans[i, 0])
        owner[i] = near[np.argmax(shared)]
    return np.bincount(owner, minlength=len(starts)), np.bincount(owner[crossing], minlength=len(starts))


def _count_task(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    words = encoder(definition, spans=True)
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    for batch in batches:
        for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
            texts = [t or "" for t in part.column(1).to_pylist()]
            parts = []
            for doc_id, text, spans in zip(part.column(0).to_pylist(), texts, words.encode(texts), strict=True):
                starts = line_starts(text)
                counts, crossing = allocate(np.frombuffer(spans, dtype="<i4").reshape(-1, 2), starts, len(text))
                parts.append((doc_id, starts, np.append(starts[1:], len(text)), counts, crossing))
            sizes = [len(p[1]) for p in parts]
            ids = pa.array([p[0] for p in parts], pa.int64()).take(pa.array(np.repeat(np.arange(len(parts)), sizes)))
            section = pa.array(np.concatenate([np.arange(n) for n in sizes]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [ids, section, *(pa.array(np.concatenate([p[k] for p in parts]).astype(np.int64)) for k in range(1, 5))], names)


def section_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of every line of every document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    A null or empty text has one empty section without tokens.  Repeated rows
    are counted once for each row, and an empty table gives no rows.
    ``crossing_tokens`` are those of ``n_tokens`` that reach into another line.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _count_task(batches, tokenizer), SCHEMA)
