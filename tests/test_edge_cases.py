"""Hand-made edge cases of the operators, one small table each."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from paddock import session
from paddock.functions import codes, dates, keys
from paddock.operators import columns, encoding, filters, history, rolling, versions
from paddock.plans.cleaning import clean
from rows import entries, on_day


def values(df, col, order="entry_id"):
    return [r[col] for r in df.orderBy(order).collect()]


def test_mapping_must_cover_every_column(spark):
    df = spark.createDataFrame([(1, 2)], "x int, y int")
    with pytest.raises(ValueError):
        columns.apply_column_mapping(df, spark.createDataFrame([(1, "a"), (3, "b")], "position int, col_name string"))
    with pytest.raises(ValueError):
        columns.apply_column_mapping(df, spark.createDataFrame([(1, "a"), (2, "a")], "position int, col_name string"))


def test_exclude_codes_keeps_unknown(spark):
    df = entries(spark, [{"track_cd": c} for c in (50, 51, 59, 60, None)])
    assert values(filters.exclude_codes(df), "track_cd") == [50, 60, None]


def test_pattern_flag_is_exact(spark):
    names = ["１勝ｸﾗｽ", "1勝クラス", "NHK", "Ｈ", "h", None]
    df = filters.pattern_flag(entries(spark, [{"race_name": n} for n in names]))
    assert values(df, "delete_flg") == [1, 0, 1, 0, 0, 0]


def test_status_filter_and_binds_before_or(spark):
    rows = [{"abnormal_code": None, "race_name": "新馬"}, {"abnormal_code": 0}, {"abnormal_code": 0, "race_name": "新馬"}, {"abnormal_code": 3}]
    assert values(filters.status_filter(entries(spark, rows)), "entry_id") == [1, 2]


def test_date_parts(spark):
    df = entries(spark, [{"year": 19, "month": 1, "day": 5}, {"year": 9, "month": 12, "day": 31}])
    out = df.select("entry_id", dates.full_year("year").cast("string").alias("y"), dates.pad2("month").alias("m"), dates.pad2("day").alias("d"), dates.race_date().alias("date"))
    rows = out.orderBy("entry_id").collect()
    assert (rows[0]["y"], rows[0]["m"], rows[0]["d"], rows[0]["date"]) == ("2019", "01", "05", dt.date(2019, 1, 5))
    assert (rows[1]["y"], rows[1]["m"], rows[1]["d"]) == ("2009", "12", "31")


def test_impossible_date_fails(spark):
    with pytest.raises(Exception):
        entries(spark, [{"month": 4, "day": 31}]).select(dates.race_date()).collect()


def test_horse_key_null_parts(spark):
    df = entries(spark, [{"horse_name": "A", "producer_name": None, "horse_father": "f", "horse_mother": "m"},
                         {"horse_name": "B", "producer_name": None, "horse_father": "g", "horse_mother": "n"}])
    assert values(df.select("entry_id", keys.horse_key(None).alias("k")), "k") == [None, None]
    assert values(df.select("entry_id", keys.horse_key("Nan").alias("k")), "k") == ["ANanfm", "BNangn"]


def test_compact_race_key_collides_and_delimited_does_not(spark):
    df = entries(spark, [{"year": 19, "month": 1, "day": 1, "place": "11", "race_num": 3}, {"year": 19, "month": 1, "day": 11, "place": "1", "race_num": 3}])
    compact = values(df.select("entry_id", keys.compact_race_key("year", "month", "day", "place", "race_num").alias("k")), "k")
    assert compact == ["190111103", "190111103"]
    delimited = values(df.select("entry_id", keys.compact_race_key("year", "month", "day", "place", "race_num", sep="_").alias("k")), "k")
    assert len(set(delimited)) == 2


def test_track_type(spark):
    codes_in = [9, 10, 22, 23, 26, 27, 28, 29, 30, None]
    df = entries(spark, [{"track_cd": c} for c in codes_in]).select("entry_id", codes.track_type("track_cd").alias("t"))
    assert values(df, "t") == ["Unknown", "grass", "grass", "dirt", "dirt", "sand", "sand", "dirt", "Unknown", "Unknown"]


def test_age_in_months_ignores_days(spark):
    df = entries(spark, [{"dob": 20150430, "year": 19, "month": 4, "day": 1}, {"dob": None}])
    assert values(df.select("entry_id", dates.age_in_months("dob", "year", "month").alias("a")), "a") == [48.0, None]


def test_label_codes_follow_code_points(spark):
    df = entries(spark, [{"weather": w} for w in ["晴", None, "雨", "a", "Z", "Nan"]])
    encoded, _ = encoding.label_encode(df, ["weather"])
    assert values(encoded, "weather") == [3, 0, 4, 2, 1, 0]


def test_saved_codes_leave_unknown_values_null(spark):
    df = entries(spark, [{"place": "v1"}, {"place": "new"}])
    saved = spark.createDataFrame([("place", "v1", 7)], "column_name string, value string, code int")
    assert values(encoding.apply_codes(df, saved, ["place"]), "place") == [7, None]


def test_cap_and_one_hot(spark):
    df = entries(spark, [{"rank": r} for r in (1, 3, 4, None)])
    out = df.select("entry_id", codes.cap_outcome("rank", 3).alias("top"), *codes.one_hot_columns("rank", (1, 2, 3)))
    rows = [(r["top"], r["rank_1"], r["rank_2"], r["rank_3"]) for r in out.orderBy("entry_id").collect()]
    assert rows == [(1, 1, 0, 0), (3, 0, 0, 1), (None, 0, 0, 0), (None, 0, 0, 0)]


def test_recency_rank_averages_ties(spark):
    df = entries(spark, [on_day(d) for d in (30, 20, 20, 10)]).withColumn("date", dates.race_date())
    assert values(history.recency_rank(df, ["horse_name"], "date"), "order") == [1.0, 2.5, 2.5, 4.0]


def test_latest_per_entity_caps_by_largest_minus_three(spark):
    rows = [{"horse_name": "a", **on_day(i)} for i in range(6)] + [{"horse_name": "b", **on_day(i)} for i in range(4)] + [{"horse_name": "c"}]
    df = entries(spark, rows).withColumn("date", dates.race_date())
    kept = history.latest_per_entity(df, ["horse_name"], "date")
    assert {r["horse_name"]: r["count"] for r in kept.groupBy("horse_name").count().collect()} == {"a": 3, "b": 3, "c": 1}


def test_history_slots_and_gaps(spark):
    df = entries(spark, [{**on_day(d), "rank": r} for d, r in zip((0, 10, 40, 100), (5, 3, 2, 1))]).withColumn("date", dates.race_date())
    out = df.select("entry_id", *history.history_slots(["horse_name"], "date", ["rank"], 4), *history.gap_columns(["horse_name"], "date", 4))
    last = out.orderBy(F.desc("entry_id")).first()
    assert [last[f"p_rank_{i}"] for i in range(4)] == [2, 3, 5, None]
    assert [last[f"p_days_{i}"] for i in range(4)] == [60, 30, 10, None]


def test_trailing_window_is_open_on_the_left(spark):
    df = entries(spark, [{**on_day(d), "rank": 1} for d in (0, 89, 90, 180)]).withColumn("date", dates.race_date())
    out = rolling.entity_outcome_counts(df, ["horse_name"], "date", horizons=(90,), top=1)
    assert values(out, "horse_rank1_last90D") == [0, 1, 1, 0]


def test_pair_counts_exclude_the_whole_day(spark):
    df = entries(spark, [{**on_day(d), "rank": 1, "horse_name": f"h{i}"} for i, d in enumerate((0, 0, 1, 1))]).withColumn("date", dates.race_date())
    out = rolling.pair_outcome_counts(df, ["jockey", "field"], "date", horizons=(90,), top=1)
    assert values(out, "jockey_field_rank1_last90D") == [0, 0, 2, 2]


def test_warmup_trim_is_strict(spark):
    df = entries(spark, [on_day(d) for d in (0, 360, 361)])
    assert values(filters.warmup_trim(df), "entry_id") == [3]


def test_drop_matching_and_strict_drop(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "date int, p_date_0 int, p_days_0 int, update_ts int")
    assert columns.drop_matching(df, "date_").columns == ["date", "p_days_0"]
    with pytest.raises(ValueError):
        columns.drop_columns(df, ["absent"])


def test_current_version_replaces_older_ones(spark):
    rows = [
        {"entry_id": 1, "horse_weight": 480, "delivered_at": dt.datetime(2019, 1, 5, 18)},
        {"entry_id": 1, "horse_weight": None, "delivered_at": dt.datetime(2019, 1, 20, 9)},
        {"entry_id": 2, "delivered_at": dt.datetime(2019, 1, 5, 18)},
        {"entry_id": 2, "delivered_at": dt.datetime(2019, 1, 5, 18)},
    ]
    out = versions.current_entries(entries(spark, rows))
    assert out.count() == 2
    assert values(out, "horse_weight") == [None, 480]


def test_clean_encodes_after_filters(spark):
    rows = [{"place": "b"}, {"place": "a", "track_cd": 55}, {"place": "c", "time_diff": "NA"}]
    cleaned, dictionary = clean(entries(spark, rows))
    assert values(cleaned, "place") == [0, 1]
    assert values(cleaned, "time_diff") == [0.5, None]


def test_clean_fails_on_bad_margin(spark):
    with pytest.raises(Exception):
        clean(entries(spark, [{"time_diff": "----"}]))[0].collect()


def test_large_dictionaries_together_equal_one_by_one(spark, monkeypatch):
    from paddock.plans.common import current
    from conftest import folder

    df = current(spark, folder("odd")).select("entry_id", "race_name", "horse_mother", "jockey", "place")
    cols = ["race_name", "horse_mother", "jockey", "place"]
    codes = encoding.fit_category_codes(df, cols)
    monkeypatch.setattr(encoding, "INLINE_CODES", 0)
    one_by_one = encoding.apply_codes(df, codes, cols, broadcast_limit=0)
    together = encoding.apply_codes(df, codes, cols, broadcast_limit=0, row_key="entry_id")
    assert together.columns == one_by_one.columns
    assert together.exceptAll(one_by_one).count() == 0 and one_by_one.exceptAll(together).count() == 0


def test_entries_with_one_version_stay_where_they_are(spark):
    rows = entries(spark, [{"entry_id": 1}, {"entry_id": 2, "jockey": "old"}, {"entry_id": 2, "jockey": "new", "delivered_at": dt.datetime(2020, 1, 1)}, {"entry_id": 3}, {"entry_id": 3}])
    found = versions.current_entries(rows)
    assert values(found, "jockey") == ["j", "new", "j"]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan.split("Window")[0]
    assert [r.entry_id for r in versions.latest_of_stored(rows, limit=1).orderBy("entry_id").collect()] == [1, 2, 3]
    assert "Window" not in versions.current_entries(rows.where("entry_id = 1"))._jdf.queryExecution().optimizedPlan().toString()
    missing = spark.createDataFrame([(None, 1), (None, 2), (5, 1)], "k long, v int")
    assert sorted((r.k or 0, r.v) for r in versions.latest_of_stored(missing, ["k"], "v").collect()) == [(0, 2), (5, 1)]


def test_stored_rows_are_read_by_column(spark):
    rows = entries(spark, [{"jockey": "k"}, {"jockey": None}])
    for df in (rows, rows.limit(0)):
        copy = session.store(df)
        assert copy.schema == df.schema and copy.exceptAll(df).count() == df.exceptAll(copy).count() == 0
    cleaned = clean(rows)[0].select("entry_id")
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet [entry_id" in plan
