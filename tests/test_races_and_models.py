"""Races as a whole, features and winner models on hand-made rows."""

import datetime as dt
import math
import pathlib
import random

import pytest
from paddock.operators import rivals
from paddock.plans.common import keyed, loose_horse_key
from rows import entries, on_day


def runs(spark, *races_run):
    """Entries of races given as (day, {horse: rank}); ids count from 1."""
    return entries(spark, [{**on_day(day), "horse_name": h[0], "rank": rank, "total_horses": len(field)} for day, field in races_run for h, rank in field.items()])


def test_head_to_head_counts_earlier_days_only(spark):
    rows = keyed(runs(spark, (0, {"a": 1, "b": 2, "c": None}), (5, {"a": 3, "b": 3}), (9, {"b": 1, "a": 2, "d": 3}), (12, {"e": 1})), loose_horse_key())
    found = {r.entry_id: tuple(r)[1:] for r in rivals.head_to_head(rows).collect()}
    assert found[1] == (2, 0, 0, 0, 0)
    assert found[4] == (1, 1, 1, 1, 0) and found[5] == (1, 1, 1, 0, 1)
    # Equal ranks on day 5 are a meeting in which nobody was ahead; d is new.
    assert found[6] == (2, 1, 2, 0, 1) and found[7] == (2, 1, 2, 1, 0) and found[8] == (2, 0, 0, 0, 0)
    assert found[9] == (0, 0, 0, 0, 0)


def test_pairs_of_runners_are_moved_without_their_names(spark):
    rows = keyed(runs(spark, (0, {"a": 1, "b": 2}), (5, {"a": 3, "b": 3})), loose_horse_key())
    plan = rivals.head_to_head(rows)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert moved and not any("horse_key" in line for line in moved)


def table(spark, n=60, field=6):
    """Made-up training rows: the runner with the lowest last rank wins three races in four."""
    draw, rows = random.Random(2), []
    for race in range(n):
        last = draw.sample(range(1, 20), field)
        won = last.index(min(last)) if draw.random() < 0.75 else draw.randrange(field)
        for k, rank in enumerate(last):
            rows.append((race * field + k, f"r{race}", dt.date(2016, 1, 1) + dt.timedelta(days=race), 1 if k == won else 2 + k, None if draw.random() < 0.1 else rank,
                         rank * 2.0, draw.random(), 1600, draw.randrange(5), draw.randrange(3), None))
    return spark.createDataFrame(rows, "entry_id long, race_key string, date date, rank int, p_rank_0 int, p_time_diff_0 double, p_pci_0 double, dist int, p_jockey_0 int, horse_rank1_last360D long, p_time_3 double")
