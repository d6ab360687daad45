"""The paths for entities too large for one task give the same rows as the window paths."""

import pytest

from conftest import folder
from paddock.operators import encoding, history
from paddock.plans import cleaning, counts, training
from paddock.plans import history as history_jobs

JOBS = [
    history_jobs.event_gaps,
    history_jobs.prior_event_join,
    history_jobs.latest_per_entity,
    counts.last_start_and_place_counts,
    counts.entity_outcome_counts,
    counts.trailing_sum,
    history_jobs.recency_rank,
    cleaning.cleaning_checkpoints,
]


def both_paths(spark, job, monkeypatch, tables):
    normal = job(spark, folder(tables))
    monkeypatch.setattr(history, "HOT_GROUP_ROWS", 0)
    hot = job(spark, folder(tables))
    monkeypatch.undo()
    return normal, hot


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_hot_path_equals_window_path(spark, monkeypatch, job):
    normal, hot = both_paths(spark, job, monkeypatch, "odd")
    assert hot.columns == normal.columns
    assert hot.exceptAll(normal).count() == 0 and normal.exceptAll(hot).count() == 0


def test_hot_training_table_equals_window_table(spark, monkeypatch):
    normal, hot = both_paths(spark, training.training_table, monkeypatch, "sf0.001")
    assert hot.columns == normal.columns
    assert hot.count() == normal.count() > 0
    assert hot.exceptAll(normal).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_large_dictionaries_give_the_same_codes(spark, monkeypatch, tables):
    normal = cleaning.label_encode(spark, folder(tables))
    monkeypatch.setattr(encoding, "BROADCAST_CODES", 0)
    monkeypatch.setattr(encoding, "INLINE_CODES", 0)
    large = cleaning.label_encode(spark, folder(tables))
    assert large.exceptAll(normal).count() == 0 and normal.exceptAll(large).count() == 0
    # All twelve columns take two joins: one for the codes, one back to the rows.
    assert large._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2
