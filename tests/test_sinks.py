"""Sinks: every run gets its own folder, reports keep NULL values, nothing is overwritten."""

import json

import pytest
from pyspark.errors import AnalysisException

from shelfstat.sources import sinks


def test_run_folders_are_unique(spark):
    assert sinks.new_run_dir(spark, "job") != sinks.new_run_dir(spark, "job")
    assert sinks.new_checkpoint_dir(spark, "job") != sinks.new_checkpoint_dir(spark, "job")


def test_report_keeps_nulls_and_is_not_overwritten(spark):
    df = spark.createDataFrame([(3, None, 1.5)], "count_total bigint, mean double, std double")
    run = sinks.new_run_dir(spark, "sink_test")
    back = sinks.save_flat_report(df, run, "r")
    assert back.collect() == df.collect()
    text = spark.read.text(f"{run}/r").collect()
    assert [json.loads(r["value"]) for r in text] == [{"count_total": 3, "mean": None, "std": 1.5}]
    with pytest.raises(AnalysisException):
        sinks.save_report(df, run, "r")


def test_written_table_reads_back_and_is_not_overwritten(spark):
    df = spark.range(5).withColumnRenamed("id", "n")
    run = sinks.new_run_dir(spark, "sink_test")
    assert sorted(r["n"] for r in sinks.write_table(df, run, "t").collect()) == list(range(5))
    with pytest.raises(AnalysisException):
        sinks.write_table(df, run, "t")
    staged = sinks.write_intermediate(df, "sink_test", "t")
    assert staged.count() == 5


def test_cluster_without_a_shared_folder_stops():
    with pytest.raises(ValueError, match="all executors share"):
        sinks.require_shared("spark://host:7077", warehouse_is_set=False)
    sinks.require_shared("spark://host:7077", warehouse_is_set=True)
    sinks.require_shared("local[4]", warehouse_is_set=False)
