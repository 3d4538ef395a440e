"""Run one job over a data folder and write its result as Parquet.

    spark-submit --py-files shelfstat.zip shelfstat/__main__.py JOB DATA_DIR OUTPUT

or, with the package importable, ``python -m shelfstat JOB DATA_DIR OUTPUT``
(``shelfstat.zip`` is the zipped package folder).
The session comes from the submitting environment (``getOrCreate``); reports
and intermediate tables go under ``spark.shelfstat.outputDir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shelfstat.jobs import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfstat", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="new folder for the job's result (Parquet)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shelfstat-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
