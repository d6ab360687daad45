"""Stream jobs read a table stored as one file or as a folder of part files, and resume."""

import pytest

from conftest import folder
from paddock.operators.versions import current_entries
from paddock.sources import tables
from paddock.streaming import jobs


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    target = tmp_path_factory.mktemp("parts")
    tables.race_entries(spark, folder("odd")).repartition(3).write.parquet(str(target / "race_entries.parquet"))
    return str(target)


@pytest.mark.parametrize("job", [jobs.entry_upsert_stream, jobs.entry_validation_stream, jobs.horse_form_stream, jobs.jockey_form_stream])
def test_part_files_equal_one_file(spark, parts, job):
    one, many = job(spark, folder("odd")), job(spark, parts)
    assert one.count() > 0
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_no_files_give_no_rows(spark, tmp_path):
    (tmp_path / "race_entries.parquet").mkdir()
    assert jobs.entry_validation_stream(spark, str(tmp_path)).count() == 0
    assert jobs.entry_upsert_stream(spark, str(tmp_path)).count() == 0


def test_second_call_reads_only_new_files(spark, tmp_path):
    rows, base = tables.race_entries(spark, folder("odd")), str(tmp_path / "base")
    table = str(tmp_path / "race_entries.parquet")
    rows.where("entry_id % 2 = 0").write.parquet(table)
    jobs.entry_upsert_stream(spark, str(tmp_path), base)
    rows.where("entry_id % 2 = 1 OR entry_id IS NULL").write.mode("append").parquet(table)
    assert jobs.entry_upsert_stream(spark, str(tmp_path), base).count() == current_entries(rows).count()
