"""Per-horse history: recency order, last-N race slots, day gaps and the entry cap.

Every operator here is a window partitioned by the entity key and ordered by
the race day then a unique tie-breaker, so the table is shuffled once by
entity and each horse's few dozen races are sorted together.  Windows that
share the partitioning and lead with the same ordering share the shuffle and
the sort.

An entity too large for one task (more than ``HOT_GROUP_ROWS`` rows) goes
through the position-based operators at the end of the module instead: a
range-partitioned global order, joins on unique positions and per-day
totals, which give the same columns and values.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.dates import day_order, epoch_day
from paddock.operators.ordering import global_positions
from paddock.operators.rolling import attach_by_key
from paddock.racing import CAP_MARGIN, HISTORY_DEPTH

# Entities with more rows than this are not sorted in one task: the jobs switch
# to the position-based history (``position_history``), which splits them.
HOT_GROUP_ROWS = 2_000_000


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def ascending(keys: Sequence[str], date: str | Column, tiebreak: Sequence[str] = ("entry_id",)) -> Window:
    """Window over an entity's rows, oldest first, ties broken by ``tiebreak``."""
    return Window.partitionBy(*keys).orderBy(day_order(date), *_cols(tiebreak))


def recency_rank(df: DataFrame, keys: Sequence[str], date: str, out: str = "order") -> DataFrame:
    """1 for the entity's latest date; rows sharing a date get the mean of their positions.

    ``rank()`` by date descending gives the first position of a tie; adding
    half of (peers - 1) gives the mean.  Peers are counted with a zero-width
    range frame on the same ordering, so both share one sort.
    """
    w = Window.partitionBy(*keys).orderBy(epoch_day(date).desc())
    peers = F.count(F.lit(1)).over(w.rangeBetween(0, 0))
    return df.withColumn(out, F.rank().over(w).cast("double") + (peers - 1) / 2.0)


def recency_position(keys: Sequence[str], date: str | Column, tiebreak: Sequence[str] = ("entry_id",)) -> Column:
    """1 for the latest row by (date, tie-breaker) descending, computed on the ascending window."""
    w = ascending(keys, date, tiebreak)
    total = F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))  # on the same sort
    return total - F.row_number().over(w) + 1


def max_group_size(df: DataFrame, keys: Sequence[str], out: str = "max_rows") -> DataFrame:
    """One row: the most rows held by one entity."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n").cast("bigint").alias(out))


def latest_per_entity(df: DataFrame, keys: Sequence[str], date: str, tiebreak: Sequence[str] = ("entry_id",), margin: int = CAP_MARGIN, cap: int | None = None) -> DataFrame:
    """Keep each entity's latest rows, numbered from 1 by (date, tie-breaker) descending, up to ``cap``.

    ``cap`` defaults to the largest entity's row count minus ``margin``, so a
    cap of zero or less keeps nothing.  Pass ``cap`` to pin it, as a daily
    append must.
    """
    m = largest_group(df, keys)
    if cap is None:
        cap = m - margin
    if m > HOT_GROUP_ROWS:
        ranked = position_recency(df, keys, date, tiebreak)
    else:
        ranked = df.withColumn("_recent", recency_position(keys, date, tiebreak))
    return ranked.where(F.col("_recent") <= F.lit(cap)).drop("_recent")


def history_slots(keys: Sequence[str], date: str, cols: Sequence[str], depth: int = HISTORY_DEPTH, tiebreak: Sequence[str] = ("entry_id",), prefix: str = "p_") -> list[Column]:
    """``p_<col>_<i>``: the value ``i + 1`` races earlier, or null.

    One struct lag per slot carries all columns, then the struct is flattened;
    each column keeps its type.
    """
    w = ascending(keys, date, tiebreak)
    seen = list(dict.fromkeys(cols))
    out: list[Column] = []
    for i in range(depth):
        slot = F.lag(F.struct(*_cols(seen)), i + 1).over(w)
        out.extend(slot.getField(c).alias(f"{prefix}{c}_{i}") for c in seen)
    return out


def gap_columns(keys: Sequence[str], date: str, depth: int = HISTORY_DEPTH, tiebreak: Sequence[str] = ("entry_id",), prefix: str = "p_days_") -> list[Column]:
    """``p_days_0``: days since the previous race; ``p_days_i``: days between races i and i + 1 back."""
    w = ascending(keys, date, tiebreak)
    d = F.col(date)
    back = [d] + [F.lag(d, i).over(w) for i in range(1, depth + 1)]
    return [F.datediff(back[i], back[i + 1]).alias(f"{prefix}{i}") for i in range(depth)]


def with_history(df: DataFrame, keys: Sequence[str], date: str, cols: Sequence[str], depth: int = HISTORY_DEPTH, tiebreak: Sequence[str] = ("entry_id",), prefix: str = "p_", order: str | Column | None = None) -> DataFrame:
    """``df`` with the columns of :func:`history_slots` and :func:`gap_columns`.

    The window fetches each earlier race once, as a struct; a second step takes
    the structs apart.  Selected together, every single column would fetch the
    whole struct again.  ``order`` may name epoch days to sort by (see :func:`day_order`).
    """
    w = ascending(keys, date if order is None else order, tiebreak)
    seen = list(dict.fromkeys(cols))
    raced = df.withColumn("_race", F.struct(*_cols(seen), F.col(date).alias("_date")))
    fetched = raced.select(*df.columns, *[F.lag("_race", i + 1).over(w).alias(f"_race_{i}") for i in range(depth)])
    slots = [F.col(f"_race_{i}").getField(c).alias(f"{prefix}{c}_{i}") for i in range(depth) for c in seen]
    dates = [F.col(date)] + [F.col(f"_race_{i}").getField("_date") for i in range(depth)]
    gaps = [F.datediff(dates[i], dates[i + 1]).alias(f"{prefix}days_{i}") for i in range(depth)]
    return fetched.select(*df.columns, *slots, *gaps)


def event_gaps(df: DataFrame, keys: Sequence[str], date: str, depth: int = HISTORY_DEPTH, tiebreak: Sequence[str] = ("entry_id",)) -> DataFrame:
    return df.select("*", *gap_columns(keys, date, depth, tiebreak))


def prior_event_join(df: DataFrame, keys: Sequence[str], date: str, cols: Sequence[str], offset: int = 1, tiebreak: Sequence[str] = ("entry_id",), suffix: str = "_0") -> DataFrame:
    """Attach the entity's row ``offset`` recency positions older, as ``p_<col><suffix>``.

    Matching on ``order + offset`` within an entity, with a unique
    tie-breaker making the order gap-free, is the same as a lag by
    ``offset`` on the ascending window; the lag needs no self-join.
    """
    w = ascending(keys, date, tiebreak)
    return df.select("*", *[F.lag(F.col(c), offset).over(w).alias(f"p_{c}{suffix}") for c in cols])


def sort_events(df: DataFrame, order: Sequence[str], out: str = "position") -> DataFrame:
    """Expose a global ascending order as a 1-based position column."""
    return global_positions(df, list(order), out=out)


def union_slices(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name; columns missing from a frame are null; duplicates stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def position_history(df: DataFrame, keys: Sequence[str], date: str, cols: Sequence[str], depth: int = HISTORY_DEPTH, tiebreak: Sequence[str] = ("entry_id",), prefix: str = "p_", recent: str | None = "_recent") -> DataFrame:
    """History slots, day gaps and recency position without a per-entity sort.

    Gives the same columns as :func:`history_slots`, :func:`gap_columns` and
    :func:`recency_position`, for entities too large for one task.  Every row
    gets a global position in (keys, day, tie-breaker) order from a range
    partitioned sort, which splits a hot entity over many tasks.  A row feeds
    the ``depth + 1`` rows after it; each fed value is joined to its target
    by position, which is unique, so no shuffle here is skewed.  The recency
    position comes from the entity's last position, a per-entity aggregate.
    """
    seen = list(dict.fromkeys(cols))
    ranked = global_positions(df, [F.col(k) for k in keys] + [epoch_day(date), *_cols(tiebreak)], out="_pos")
    owners = ranked.select(F.col("_pos").alias("_target"), *[F.col(k).alias(f"_tk_{k}") for k in keys])
    fed = ranked.select(
        *[F.col(k).alias(f"_sk_{k}") for k in keys],
        F.struct(*_cols(seen), F.col(date).alias("_date")).alias("_vals"),
        F.explode(F.sequence(F.lit(1), F.lit(depth + 1))).alias("_back"),
        "_pos",
    ).withColumn("_target", F.col("_pos") + F.col("_back"))
    same = None
    for k in keys:
        part = F.col(f"_sk_{k}").eqNullSafe(F.col(f"_tk_{k}"))
        same = part if same is None else same & part
    matched = fed.join(owners, "_target").where(same)
    slots = matched.groupBy("_target").pivot("_back", list(range(1, depth + 2))).agg(F.first("_vals"))
    out = ranked.join(slots, ranked["_pos"] == slots["_target"], "left")
    extra = [F.col(f"`{i + 1}`").getField(c).alias(f"{prefix}{c}_{i}") for i in range(depth) for c in seen]
    dates = [F.col(date)] + [F.col(f"`{i}`").getField("_date") for i in range(1, depth + 2)]
    gaps = [F.datediff(dates[i], dates[i + 1]).alias(f"{prefix}days_{i}") for i in range(depth)]
    result = out.select(*df.columns, "_pos", *extra, *gaps)
    if recent:
        result = _with_recency(result, ranked, keys, recent)
    return result.drop("_pos")


def _with_recency(rows: DataFrame, ranked: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Add ``out`` = entity's last position - row position + 1 (one aggregate row per entity)."""
    last = ranked.groupBy(*keys).agg(F.max("_pos").alias("_last")).select(*[F.col(k).alias(f"_lk_{k}") for k in keys], "_last")
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"_lk_{k}"))
        cond = part if cond is None else cond & part
    joined = rows.join(last, cond, "left")
    return joined.select(*rows.columns, (F.col("_last") - F.col("_pos") + 1).alias(out))


def position_recency(df: DataFrame, keys: Sequence[str], date: str, tiebreak: Sequence[str] = ("entry_id",), out: str = "_recent") -> DataFrame:
    """Recency position (1 = latest by date, tie-breaker) without a per-entity sort."""
    ranked = global_positions(df, [F.col(k) for k in keys] + [epoch_day(date), *_cols(tiebreak)], out="_pos")
    return _with_recency(ranked, ranked, keys, out).drop("_pos")


def largest_group(df: DataFrame, keys: Sequence[str]) -> int:
    """Rows of the largest entity: a partial aggregate, safe however hot a key is."""
    return max_group_size(df, keys).first()["max_rows"] or 0


def is_hot(df: DataFrame, keys: Sequence[str], limit: int | None = None) -> bool:
    """True when some entity has more rows than one task should sort."""
    return largest_group(df, keys) > (HOT_GROUP_ROWS if limit is None else limit)


def recency_rank_by_day(df: DataFrame, keys: Sequence[str], date: str, out: str = "order") -> DataFrame:
    """:func:`recency_rank` through per-day row counts, for entities too large for one task.

    The rank of a day is the number of the entity's rows on later days plus
    the mean of the positions its own rows share: later + (rows + 1) / 2.
    """
    per_day = df.groupBy(*keys, date).agg(F.count(F.lit(1)).alias("_rows"))
    later = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(epoch_day(date).desc()).rowsBetween(Window.unboundedPreceding, -1))
    ranks = per_day.select(*keys, date, (F.coalesce(later, F.lit(0)) + (F.col("_rows") + 1) / 2.0).alias(out))
    return attach_by_key(df, ranks, [*keys, date])
