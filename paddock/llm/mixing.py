"""Mixing documents to target weights of domains that they belong to in part.

A classifier fitted on a labelled table gives each document its chance of
belonging to every domain.  Each document then gets a rate: how often it is to
be taken on average.  Rates start at 1 and follow projected gradient steps
until the expected tokens of each domain match their targets.

The misfit is weighed by the inverse of the domains' overlap, and a document's
rate by its tokens.  So weighed, a full step never overshoots.  A step is one
number for each domain, and a document's rate follows from the steps so far,
so a pass reads a narrow table and returns one row.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm import logistic
from paddock.llm.tokens import encoder, tokenizer_json
from paddock.session import materialize

SAMPLE_ROWS = 5000
STEPS = 25
TOLERANCE = 1e-4
LOG = logging.getLogger(__name__)
_SYMBOLS = [c for c in range(33, 127) if not chr(c).isalnum()]


def traits(text: str | None) -> np.ndarray:
    """Shares of each symbol, of capitals, digits, spaces, line breaks and other bytes, and the length."""
    data = (text or "").encode("utf-8", "surrogatepass")
    seen = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    groups = [seen[65:91].sum(), seen[48:58].sum(), seen[32], seen[10], seen[128:].sum()]
    return np.append(np.sqrt(np.append(seen[_SYMBOLS], groups) / max(1, len(data))), np.log1p(len(data)) / 10)


def fit_domains(documents: DataFrame, labelled: DataFrame, sample: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """Domain names and one logistic model each, from at most ``sample`` labelled documents.

    ``labelled`` has ``doc_id`` and ``domain`` (text); rows with a null are
    ignored.  Without a labelled document there are no domains.
    """
    drawn = labelled.where("doc_id IS NOT NULL AND domain IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(sample)
    rows = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "domain").collect()
    if not rows:
        return [], np.zeros((0, 0))
    x, names = np.array([traits(r.text) for r in rows]), sorted({r.domain for r in rows})
    return names, np.array([logistic.fit(x, np.array([r.domain == n for r in rows], dtype=float), ridge=0.02) for n in names])


def _posteriors(texts: list[str | None], models: np.ndarray) -> np.ndarray:
    if not len(models):
        return np.zeros((len(texts), 0))
    x = np.array([traits(t) for t in texts])
    p = np.column_stack([logistic.probability(x, m) for m in models]) + 1e-9
    return p / p.sum(axis=1, keepdims=True)


def _posterior_task(batches: Iterator[pa.RecordBatch], models: np.ndarray, definition: str) -> Iterator[pa.RecordBatch]:
    words = encoder(definition)
    for batch in batches:
        texts = batch.column(1).to_pylist()
        tokens = pa.array([len(ids) // 4 for ids in words.encode(texts)], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), tokens, pa.array(list(_posteriors(texts, models)), pa.list_(pa.float64()))], ["doc_id", "tokens", "posterior"])


def _rate(steps: list[np.ndarray], most: float | None) -> Column:
    """The rate after these steps: each moves it by the document's posteriors, then back into bounds."""
    if not steps:
        return F.lit(1.0)
    numbers = F.array(*(F.array(*(F.lit(float(x)) for x in step)) for step in steps))

    def follow(rate: Column, step: Column) -> Column:
        moved = F.greatest(F.lit(0.0), rate - sum(F.col("posterior")[k] * step[k] for k in range(len(steps[0]))))
        return moved if most is None else F.least(F.lit(float(most)), moved)

    return F.aggregate(numbers, F.lit(1.0), follow)


def _fit(documents: DataFrame, labelled: DataFrame, weights: dict[str, float], whole: str | None, most: float | None, tokenizer: str | None) -> tuple[DataFrame, np.ndarray, list[np.ndarray]]:
    """``doc_id``, ``tokens`` and ``posterior`` of every document, the domains' models, and the steps to the targets."""
    names, models = fit_domains(documents, labelled)
    definition = tokenizer or tokenizer_json()
    table = materialize(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda b: _posterior_task(b, models, definition), "doc_id long, tokens long, posterior array<double>"))
    if not names:
        return table, models, []
    wanted = np.array([weights.get(n, 0.0) for n in names])
    if wanted.sum() <= 0:
        raise ValueError(f"no weight for any of the domains {names}")
    wanted /= wanted.sum()
    p = [F.col("posterior")[k] for k in range(len(names))]

    def total(*values: Column) -> np.ndarray:
        return np.array([x or 0.0 for x in table.agg(*(F.sum(F.col("tokens") * v) for v in values)).first()], dtype=float)

    overlap = total(*(a * b for a in p for b in p)).reshape(len(p), -1)
    size = total(*p)
    target = wanted * (size.sum() if whole is None or not wanted[names.index(whole)] else size[names.index(whole)] / wanted[names.index(whole)])
    inverse = np.linalg.pinv(overlap)
    steps, now = [], size
    while len(steps) < STEPS and np.abs(now - target).sum() > TOLERANCE * max(target.sum(), 1.0):
        steps.append(inverse @ (now - target))
        before, now = now, total(*(_rate(steps, most) * q for q in p))
        if np.abs(now - before).sum() <= TOLERANCE * target.sum():
            break
    gap = np.abs(now - target).sum() / max(target.sum(), 1.0)
    if gap > TOLERANCE:
        LOG.warning("the mixture misses its targets by %.2g of all tokens", gap)
    return table, models, steps


def mix(documents: DataFrame, labelled: DataFrame, weights: dict[str, float], whole: str | None = None, most: float | None = None,
        tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``tokens``, ``posterior``, ``rate`` and ``copies`` of every document.

    ``weights`` are the wanted shares of the domains.  The mixture is as large
    as the documents, or as large as it takes to keep domain ``whole`` at its
    present size.  ``most`` bounds the rates; with 1 no document is repeated.
    ``copies`` rounds the rate up or down by a hash of the id, so that it is
    right on average.  Tokens are those of ``tokenizer``, a JSON definition; by
    default it is read from the tokenizer folder.  A null text has none,
    repeated rows get equal rates, and an empty table gives no rows.  Without any
    labelled document every row is taken once.  If the bounds keep the mixture
    from its targets, a warning names the gap.
    """
    if documents.isEmpty():
        return documents.sparkSession.createDataFrame([], "doc_id long, tokens long, posterior array<double>, rate double, copies int")
    table, _, steps = _fit(documents, labelled, weights, whole, most, tokenizer)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return table.withColumn("rate", _rate(steps, most)).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def _draw_task(batches: Iterator[pa.RecordBatch], models: np.ndarray, steps: list[np.ndarray], most: float | None, doc_id: int, text: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(text).to_pylist()
        posteriors, rate = _posteriors(texts, models), np.ones(len(texts))
        for step in steps:
            rate = np.clip(rate - posteriors @ step, 0.0, most)
        named = zip(batch.column(doc_id).to_pylist(), texts, strict=True)
        chance = np.array([xxhash.xxh64_intdigest(f"{i} {t or ''}".encode("utf-8", "surrogatepass")) >> 34 for i, t in named]) / (1 << 30)
        yield batch.take(pa.array(np.repeat(np.arange(len(texts)), np.floor(rate + chance).astype(int))))


def draw(documents: DataFrame, labelled: DataFrame, weights: dict[str, float], whole: str | None = None, most: float | None = None,
         tokenizer: str | None = None) -> DataFrame:
    """The rows of ``documents``, with all their columns, each as often as the mixture takes it.

    Rates are those of ``mix``.  They are rounded by a hash of id and text, so
    different texts are drawn apart even if they share an id or have none.
    """
    if documents.isEmpty():
        return documents
    _, models, steps = _fit(documents, labelled, weights, whole, most, tokenizer)
    doc_id, text = map(documents.columns.index, ("doc_id", "text"))
    return documents.mapInArrow(lambda b: _draw_task(b, models, steps, most, doc_id, text), documents.schema)
