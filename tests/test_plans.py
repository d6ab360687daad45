"""Physical plans: pushdown, pruning, one shuffle per entity window, no Python in the hot path."""

from conftest import folder
from paddock.plans import counts, history, training


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_horse_counts_shuffle_once_by_horse(spark):
    plan = plan_text(counts.last_start_and_place_counts(spark, folder("sf0.001")))
    assert plan.count("Exchange hashpartitioning(horse_key") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_current_versions_limit_before_the_shuffle(spark):
    plan = plan_text(counts.entity_outcome_counts(spark, folder("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(history.event_gaps(spark, folder("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "race_comment" not in scan and "win_odds" not in scan


def test_pair_counts_never_shuffle_entries_by_rider(spark):
    plan = plan_text(counts.jockey_surface_form(spark, folder("sf0.001")))
    assert "Exchange hashpartitioning(jockey" not in plan
    assert "BroadcastHashJoin" in plan


def test_training_table_shuffles_the_wide_rows_once(spark):
    plan = plan_text(training.training_table(spark, folder("sf0.001")))
    assert plan.count("Exchange hashpartitioning(_text_horse_name") == 1
    assert "PythonUDF" not in plan
