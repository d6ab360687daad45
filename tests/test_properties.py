"""Properties of the trailing counts on generated races (made-up rows)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.functions.dates import race_date
from paddock.operators import rolling
from rows import entries, on_day

race = st.tuples(st.integers(0, 3), st.integers(0, 3), st.integers(0, 800), st.one_of(st.none(), st.integers(1, 6)))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, races):
    rows = [{"horse_name": f"h{h}", "jockey": f"j{j}", **on_day(d), "rank": r} for h, j, d, r in races]
    return entries(spark, rows).withColumn("date", race_date())


@SETTINGS
@given(st.lists(race, min_size=1, max_size=25))
def test_horse_counts_equal_brute_force(spark, races):
    out = rolling.entity_outcome_counts(frame(spark, races), ["horse_name"], "date").orderBy("entry_id").collect()
    assert len(out) == len(races)
    for (h, _, d, _), row in zip(races, out):
        for r in (1, 2, 3):
            for n in rolling.HORIZONS:
                expected = sum(1 for (h2, _, d2, r2) in races if h2 == h and r2 == r and d - n < d2 < d)
                assert row[rolling.count_name("horse", r, n)] == expected


@SETTINGS
@given(st.lists(race, min_size=1, max_size=25))
def test_pair_counts_grow_with_horizon_and_ignore_order(spark, races):
    df = frame(spark, races)
    a = rolling.pair_outcome_counts(df, ["jockey", "field"], "date").orderBy("entry_id").collect()
    b = rolling.pair_outcome_counts(df.repartition(3).orderBy(F.rand(1)), ["jockey", "field"], "date").orderBy("entry_id").collect()
    assert [r.asDict() for r in a] == [r.asDict() for r in b]
    for row in a:
        for r in (1, 2, 3):
            values = [row[rolling.count_name("jockey_field", r, n)] for n in rolling.HORIZONS]
            assert values == sorted(values)


@SETTINGS
@given(st.lists(race, min_size=2, max_size=20), st.integers(1, 6))
def test_later_rows_never_change_a_count(spark, races, new_rank):
    df = frame(spark, races)
    before = rolling.entity_outcome_counts(df, ["horse_name"], "date")
    last_day = max(r[2] for r in races)
    changed = df.withColumn("rank", F.when(race_date() >= F.date_add(F.lit("2015-01-01"), last_day), F.lit(new_rank)).otherwise(F.col("rank")))
    after = rolling.entity_outcome_counts(changed, ["horse_name"], "date")
    cols = ["entry_id"] + [rolling.count_name("horse", r, n) for r in (1, 2, 3) for n in rolling.HORIZONS]
    assert before.select(cols).exceptAll(after.select(cols)).count() == 0
