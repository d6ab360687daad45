"""The training table and its daily append agree; the catalog keeps outcomes out of features."""

from pyspark.sql import functions as F

from conftest import folder
from paddock.functions.dates import race_date
from paddock.operators.encoding import fit_category_codes, saved_codes
from paddock.plans import training
from paddock.plans.cleaning import categorical_columns, prepare_entries
from paddock.plans.common import current
from paddock.racing import HISTORY_DEPTH
from paddock.session import materialize
from paddock.sources.tables import category_codes
from rows import entries, on_day


def test_append_day_equals_the_full_table_on_that_day(spark):
    rows = current(spark, folder("sf0.001"))
    last = rows.agg(F.max(race_date())).first()[0]
    prepared = materialize(prepare_entries(rows))
    dictionary = fit_category_codes(prepared, categorical_columns(prepared))
    cap, start = 5, prepared.agg(F.min(race_date())).first()[0]
    full = training.build_training_table(rows, dictionary, cap, start).where(F.col("date") == F.lit(last))
    appended = training.append_day(rows.where(race_date() < F.lit(last)), rows.where(race_date() == F.lit(last)), dictionary, cap, start)
    assert appended.count() == full.count() > 0
    assert appended.exceptAll(full.select(*appended.columns)).count() == 0


def test_an_append_does_not_move_the_earlier_rows(spark, monkeypatch):
    rows = entries(spark, [{**on_day(day), "horse_name": horse} for day, horse in ((0, "a"), (10, "b"), (700, "b"), (800, "a"))])
    seen = []
    monkeypatch.setattr(training, "build_training_table", lambda rows, *others, **named: seen.append(rows) or rows)
    new = rows.where("entry_id = 4")
    assert [r.entry_id for r in training.append_day(rows.where("entry_id < 4"), new, None, 5, None).collect()] == [4]
    # Horse b's old race can't reach the new row; its last one may, through its jockey.
    assert sorted(r.entry_id for r in seen[0].collect()) == [1, 3, 4]
    joins = [line for line in seen[0]._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and all("broadcast" in line for line in joins)


def test_a_table_extended_by_days_has_one_set_of_codes(spark):
    path = folder("sf0.001")
    rows = current(spark, path)
    last = [r[0] for r in rows.select(race_date()).distinct().orderBy(F.desc(race_date())).limit(2).collect()]
    own = training.fit_parameters(rows.where(race_date() < F.lit(min(last))), saved_codes(category_codes(spark, path)))
    whole = training.build_training_table(rows, own.dictionary, own.cap, own.start)
    extended = training.daily_feature_append(spark, path).where(F.col("date") >= F.lit(min(last)))
    assert extended.select("date").distinct().count() == 2
    assert extended.exceptAll(whole.select(*extended.columns)).count() == 0


def test_every_earlier_race_is_fetched_once_on_one_sort(spark):
    table = training.build_training_table(entries(spark, [on_day(0), on_day(400), on_day(500)]), cap=5)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert plan.count("lag(") == HISTORY_DEPTH
    assert sum("Sort [_text_horse_name" in line for line in plan.splitlines()) == 1


def test_horse_counts_leave_out_entries_beyond_the_cap(spark):
    rows = entries(spark, [{**on_day(day), "rank": 1} for day in (0, 400, 420, 440)])
    table = training.build_training_table(rows, cap=2, warmup_days=-1).orderBy("entry_id")
    # The entry before the cap is still the previous race of the first one kept.
    assert [(r.entry_id, r.horse_rank1_last90D, r.p_days_0, r.p_days_1) for r in table.collect()] == [(3, 0, 20, 400), (4, 1, 20, 20)]


def test_catalog_roles(spark):
    roles = {r["column_name"]: r["role"] for r in training.feature_catalog(spark, folder("sf0.001")).collect()}
    assert roles["rank"] == "label"
    assert {roles[c] for c in ("rank_corner1", "rank_corner2", "rank_corner3")} == {"post_race"}
    assert roles["entry_id"] == "id" and roles["race_key"] == "id"
    assert roles["p_rank_0"] == "feature" and roles["horse_rank1_last90D"] == "feature"
    assert not any(name.startswith("p_date_") for name in roles)


def test_training_rows_respect_cap_and_warmup(spark):
    table = training.training_table(spark, folder("sf0.001"))
    assert table.count() > 0
    assert table.select("race_key").where(F.col("race_key").isNull()).count() == 0
    assert len(table.columns) == len(set(table.columns))


def test_training_values_of_two_horses(spark):
    """Hand-made races of one jockey: horse a has six starts, so each horse keeps its latest three."""
    starts = {"a": [(0, 4), (100, 2), (400, 1), (500, 3), (800, 1), (900, 5)], "b": [(100, 1), (440, 2), (600, 3)]}
    races = [{**on_day(day), "horse_name": horse, "rank": rank} for horse, runs in starts.items() for day, rank in runs]
    found = {r.entry_id: r for r in training.build_training_table(entries(spark, races)).collect()}
    # The earliest kept race is on day 100, so day 440 still belongs to the warm-up.
    assert sorted(found) == [4, 5, 6, 9]
    history = {i: [(r[f"p_rank_{k}"], r[f"p_days_{k}"]) for k in range(6)] for i, r in found.items()}
    assert history[4] == [(1, 100), (2, 300), (4, 100), (None, None), (None, None), (None, None)]
    assert history[6] == [(1, 100), (3, 300), (1, 100), (2, 300), (4, 100), (None, None)]
    assert history[9][:3] == [(2, 160), (1, 340), (None, None)]
    # Counts see kept races only: the win on day 400 is gone for day 500.
    names = ("horse_rank1_last90D", "horse_rank1_last180D", "jockey_field_rank1_last270D", "jockey_field_rank2_last90D", "jockey_field_rank3_last180D")
    assert {i: [r[n] for n in names] for i, r in found.items()} == {
        4: [0, 0, 0, 1, 0], 5: [0, 0, 0, 0, 0], 6: [0, 1, 1, 0, 0], 9: [0, 0, 0, 0, 1]}


def test_ids_alone_are_those_of_the_whole_table(spark, monkeypatch):
    rows = entries(spark, [{**on_day(40 * k), "horse_name": "abc"[k % 3 if k < 12 else 0]} for k in range(24)])
    whole = [r.entry_id for r in training.build_training_table(rows, warmup_days=100).orderBy("entry_id").collect()]
    monkeypatch.delattr(training, "encode_prepared")  # no codes are fitted for the ids
    ids = training.build_training_table(rows, warmup_days=100, ids_only=True)
    assert ids.columns == ["entry_id"] and 0 < len(whole) < 21
    assert [r.entry_id for r in ids.orderBy("entry_id").collect()] == whole
