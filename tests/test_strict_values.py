"""Casts refuse text that is no plain number, and horses with equal joined names stay apart."""

import pytest

from paddock.operators.columns import cast_columns
from paddock.plans.cleaning import checkpoint_counts
from paddock.plans.training import build_training_table
from rows import entries, on_day


@pytest.mark.parametrize("text", ["NaN", "Infinity", "1.5d", "x"])
def test_other_text_fails(spark, text):
    with pytest.raises(Exception, match="cannot be cast"):
        cast_columns(spark.createDataFrame([(text,)], "time_diff string"), {"time_diff": "double"}, ("", "NA")).collect()


def test_horses_with_equal_joined_names_count_as_two(spark):
    rows = entries(spark, [{"horse_name": "ab", "producer_name": "c"}, {"horse_name": "a", "producer_name": "bc"}])
    assert {r.checkpoint: r.value for r in checkpoint_counts(rows).collect()}["distinct_horses"] == 2


def test_training_values_of_one_horse(spark):
    """Starts every 100 days: the cap drops the 3 oldest and the warm-up what follows them closely."""
    rows = entries(spark, [{**on_day(100 * k), "rank": 1 + k % 3} for k in range(17)])
    kept = build_training_table(rows, warmup_days=150).select("race_key", "entry_id").collect()
    # Entries 1 to 3 fall to the cap, 4 and 5 to the 150 days from the earliest one left.
    assert sorted(r.entry_id for r in kept) == list(range(6, 18))
    assert all("_v1_" in r.race_key for r in kept)
