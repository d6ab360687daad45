"""Run one job over a folder of tables and write its result as Parquet.

    python -m paddock <job> <folder> <output>       (or through spark-submit)

The session comes from ``SparkSession.builder.getOrCreate()``, so the cluster
settings of spark-submit apply; set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
from inspect import isfunction, signature

from pyspark.sql import SparkSession

from paddock.plans import cleaning, counts, derived, entries, export, history, models, profile, races, training
from paddock.streaming import jobs as stream_jobs

MODULES = (entries, derived, cleaning, history, counts, profile, races, training, models, export, stream_jobs)
def available_jobs() -> dict:
    """Job name -> function, for every function of the plan and stream modules that takes ``(spark, folder)`` first."""
    out = {}
    for module in MODULES:
        for name, value in vars(module).items():
            if isfunction(value) and value.__module__ == module.__name__ and not name.startswith("_") and list(signature(value).parameters)[:2] == ["spark", "folder"]:
                out[name] = value
    return out


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="paddock", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding race_entries.parquet and the side tables")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"paddock-{args.job}").getOrCreate()
    jobs[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
