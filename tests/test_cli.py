"""The command line runs a job over a folder and writes Parquet."""

import os

from conftest import folder
from paddock.__main__ import main


def test_main_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "gaps")
    main(["event_gaps", folder("sf0.001"), out])
    assert any(name.endswith(".parquet") for name in os.listdir(out))
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(folder("sf0.001"), "race_entries.parquet")).select("entry_id").distinct().count()
