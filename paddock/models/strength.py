"""How strong each horse is, on one scale, from who finished ahead of whom.

Of two horses with strengths s and t, the first is expected ahead in s / (s + t)
of their meetings.  Strengths make every horse's expected number equal to the
number seen, with a pull towards 1 that keeps horses that always won or always
lost finite.  Horses that never met are compared through those they both met.

Races and horses are dealt to blocks of bounded size, one row each.  In every
step a block of horses tells each block of races the strengths of its runners
there, and gets back how often each is expected ahead.  Both sides list their
common runners in the same order, so only the numbers themselves are moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.session import materialize

TOLERANCE = 3e-4  # largest relative error of a strength
MOST_STEPS = 300
SAFE_STEP = 0.5  # a step of this length always leads towards the solution
BLOCK_RUNNERS = 200_000  # of a block of races or horses, on average

LINKS = "links binary, others array<int>, counts array<int>"
RACES = f"block int, rank binary, runners array<int>, races array<int>, {LINKS}"
HORSES = f"block int, h1 array<long>, h2 array<long>, {LINKS}"
MESSAGES = "block int, source int, data binary"
STATE = "block int, log binary, gap binary, worst double, moves double, along double, turns double"

Batches = Iterator[pa.RecordBatch]


def _starts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """True at the first of each run of equal pairs."""
    return np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])


def _links(rows: dict[str, np.ndarray], other: str, places: np.ndarray) -> dict[str, list]:
    """Places of the runners, by the other side's block and then in an order that both sides share."""
    order = np.lexsort((rows["r2"], rows["r1"], rows["h2"], rows["h1"], rows[other]))
    others, counts = np.unique(rows[other], return_counts=True)
    return {"links": [places[order].astype(np.int32).tobytes()], "others": [others.tolist()], "counts": [counts.tolist()]}


def _race_block(table: pa.Table) -> pa.Table:
    """Races by their number of runners, so that races of one size form a matrix."""
    rows = {c: table[c].to_numpy() for c in table.column_names}
    order = np.lexsort((rows["r2"], rows["r1"]))
    sizes = np.diff(np.append(np.flatnonzero(_starts(rows["r1"][order], rows["r2"][order])), len(order)))
    order = order[np.argsort(np.repeat(sizes, sizes), kind="stable")]
    rows = {c: v[order] for c, v in rows.items()}
    runners, races = np.unique(sizes, return_counts=True)
    return pa.table({"block": [int(rows["race_block"][0])], "rank": [rows["rank"].astype(np.int32).tobytes()], "runners": [runners.tolist()], "races": [races.tolist()],
                     **_links(rows, "horse_block", np.arange(len(order)))}, _schema(("block", pa.int32()), ("rank", pa.binary()), ("runners", pa.list_(pa.int32())), ("races", pa.list_(pa.int32()))))


def _horse_block(table: pa.Table) -> pa.Table:
    rows = {c: table[c].to_numpy() for c in table.column_names}
    order = np.lexsort((rows["h2"], rows["h1"]))
    rows = {c: v[order] for c, v in rows.items()}
    first = _starts(rows["h1"], rows["h2"])
    return pa.table({"block": [int(rows["horse_block"][0])], "h1": [rows["h1"][first]], "h2": [rows["h2"][first]], **_links(rows, "race_block", np.cumsum(first) - 1)},
                    _schema(("block", pa.int32()), ("h1", pa.list_(pa.int64())), ("h2", pa.list_(pa.int64()))))


def _schema(*fields: tuple[str, pa.DataType]) -> pa.Schema:
    return pa.schema([*fields, ("links", pa.binary()), ("others", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])


def _messages(row: dict, values: np.ndarray) -> pa.RecordBatch:
    """Each column of ``values`` to the block that its runner has on the other side."""
    parts = np.split(values[:, np.frombuffer(row["links"], np.int32)], np.cumsum(row["counts"])[:-1], axis=1)
    return pa.RecordBatch.from_arrays(
        [pa.array(row["others"], pa.int32()), pa.array([row["block"]] * len(parts), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "source", "data"])


def _received(row: dict, kinds: int = 1) -> np.ndarray:
    """The numbers of all messages to a block, in the order of its links."""
    return np.concatenate([np.frombuffer(m["data"]).reshape(kinds, -1) for m in sorted(row["inbox"], key=lambda m: m["source"])], axis=1)


def _over_field(row: dict, values: np.ndarray, *of: Callable) -> np.ndarray:
    """For each runner: sums of ``of(rank, other's rank, value, other's value)`` over the others of its race with another rank."""
    ranks, sums, at = np.frombuffer(row["rank"], np.int32), np.zeros((len(of), len(values))), 0
    for runners, races in zip(row["runners"], row["races"], strict=True):
        here = slice(at, at := at + runners * races)
        rank, value = ranks[here].reshape(races, runners), values[here].reshape(races, runners)
        for k in range(1, runners):
            other, others = np.roll(rank, k, 1), np.roll(value, k, 1)
            for total, f in zip(sums, of, strict=True):
                total[here] += np.where(rank != other, f(rank, other, value, others), 0.0).ravel()
    return sums


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _count(batches: Batches) -> Batches:
    """Meetings of each runner in its race, and those in which it was ahead."""
    for row in _rows(batches):
        ranks = np.frombuffer(row["rank"], np.int32)
        yield _messages(row, _over_field(row, np.zeros(len(ranks)), lambda a, b, x, y: 1.0, lambda a, b, x, y: a < b))


def _expect(batches: Batches) -> Batches:
    """How often each runner is expected ahead in its race, from the strengths received."""
    for row in _rows(batches):
        values = np.empty(len(row["rank"]) // 4)
        values[np.frombuffer(row["links"], np.int32)] = np.exp(np.clip(_received(row)[0], -300, 300))
        yield _messages(row, _over_field(row, values, lambda a, b, x, y: x / (x + y)))


def _sums(row: dict, kinds: int = 1) -> list[np.ndarray]:
    """What the races say of each horse, added up."""
    return [np.bincount(np.frombuffer(row["links"], np.int32), v, len(row["h1"])) for v in _received(row, kinds)]


def _state(block: int, log: np.ndarray, gap: np.ndarray, *sums: float) -> pa.RecordBatch:
    values = [block, log.tobytes(), gap.tobytes(), float(np.abs(gap).max()), *map(float, sums or (0, 0, 0))]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, [pa.int32(), pa.binary(), pa.binary(), *[pa.float64()] * 4], strict=True)],
                                      ["block", "log", "gap", "worst", "moves", "along", "turns"])


def _begin(batches: Batches) -> Batches:
    """All start at strength 1 (log 0), expected ahead in half of their meetings."""
    for row in _rows(batches):
        met, ahead = np.frombuffer(row["met"]), np.frombuffer(row["ahead"])
        yield _state(row["block"], np.zeros(len(met)), met / 2 - ahead)


def _seen(batches: Batches) -> Batches:
    for row in _rows(batches):
        yield pa.RecordBatch.from_arrays([pa.array([row["block"]], pa.int32()), *[pa.array([v.tobytes()], pa.binary()) for v in _sums(row, 2)]], ["block", "met", "ahead"])


def _moved(row: dict, step: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each horse's weight, gap, move and new log."""
    weight, gap = 1 + np.frombuffer(row["met"]) / 4, np.frombuffer(row["gap"])
    move = -step * gap / weight
    return weight, gap, move, np.frombuffer(row["log"]) + move


def _tell(step: float) -> Callable[[Batches], Batches]:
    def task(batches: Batches) -> Batches:
        for row in _rows(batches):
            yield _messages(row, _moved(row, step)[3][None])
    return task


def _hear(step: float) -> Callable[[Batches], Batches]:
    def task(batches: Batches) -> Batches:
        for row in _rows(batches):
            weight, before, move, log = _moved(row, step)
            gap = log + _sums(row)[0] - np.frombuffer(row["ahead"])
            turn = gap - before
            yield _state(row["block"], log, gap, (move ** 2 * weight).sum(), (move * turn).sum(), (turn ** 2 / weight).sum())
    return task


def _result(batches: Batches) -> Batches:
    for row in _rows(batches):
        met, ahead, log = (np.frombuffer(row[c]) for c in ("met", "ahead", "log"))
        yield pa.RecordBatch.from_arrays([pa.array(row["h1"], pa.int64()), pa.array(row["h2"], pa.int64()), pa.array(met.astype(np.int64)), pa.array(ahead.astype(np.int64)), pa.array(np.exp(log))],
                                         ["h1", "h2", "comparisons", "ahead", "strength"])


def _with_messages(blocks: DataFrame, messages: DataFrame) -> DataFrame:
    return blocks.join(messages.groupBy("block").agg(F.collect_list(F.struct("source", "data")).alias("inbox")), "block")


def strengths(runners: DataFrame) -> DataFrame:
    """(h1, h2, comparisons, ahead, strength) from ``runners``: one row (r1, r2, h1, h2, rank) per horse and race.

    Two numbers each name a race and a horse.  A meeting is two horses with
    different ranks in one race.  The steps end when no strength can be off by
    more than ``TOLERANCE``: an error is never larger than the largest gap
    between seen and expected numbers.
    """
    runners = materialize(runners)
    blocks = F.lit(-(-runners.count() // BLOCK_RUNNERS) or 1)
    dealt = runners.select("*", F.pmod("r1", blocks).cast("int").alias("race_block"), F.pmod("h1", blocks).cast("int").alias("horse_block"))
    races = materialize(dealt.groupBy("race_block").applyInArrow(_race_block, RACES))
    horses = materialize(dealt.groupBy("horse_block").applyInArrow(_horse_block, HORSES))
    horses = materialize(horses.join(_with_messages(horses, races.mapInArrow(_count, MESSAGES)).mapInArrow(_seen, "block int, met binary, ahead binary"), "block"))
    state = materialize(horses.mapInArrow(_begin, STATE))
    worst = first = state.agg(F.max("worst")).first()[0] or 0.0
    step = SAFE_STEP
    for k in range(MOST_STEPS):
        held = horses.join(state, "block")
        if worst <= TOLERANCE:
            return held.mapInArrow(_result, "h1 long, h2 long, comparisons long, ahead long, strength double")
        expected = _with_messages(races, held.mapInArrow(_tell(step), MESSAGES)).mapInArrow(_expect, MESSAGES)
        state = materialize(_with_messages(held, expected).mapInArrow(_hear(step), STATE))
        worst, moves, along, turns = state.agg(F.max("worst"), F.sum("moves"), F.sum("along"), F.sum("turns")).first()
        # The next step's length follows from how the gaps answered to this one.
        step = SAFE_STEP if worst > first or along <= 0 else moves / along if k % 2 else along / turns
    raise RuntimeError(f"strengths are still off by up to {worst} after {MOST_STEPS} steps")
