"""Where jobs write: reports as JSON, tables as Parquet, streaming checkpoints.

Every job run writes into a fresh run folder, so nothing is ever overwritten
or deleted:

* ``spark.shelfstat.outputDir`` names the output root; when it is unset, the
  session's warehouse folder (``spark.sql.warehouse.dir``) holds a
  ``shelfstat`` folder instead.
* Streaming checkpoints, and intermediate tables written only to cut a
  job's lineage, go under ``spark.checkpoint.dir`` (the cluster's shared
  checkpoint folder), falling back to the output root.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.shelfstat.outputDir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        context = spark.sparkContext
        require_shared(context.master, context.getConf().contains("spark.sql.warehouse.dir"))
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shelfstat"
    return root.rstrip("/")


def require_shared(master: str, warehouse_is_set: bool) -> None:
    """Stop a job on a cluster that has no shared folder: each executor would write to its own disk."""
    if not warehouse_is_set and master != "local" and not master.startswith("local["):
        raise ValueError(f"Set {OUTPUT_DIR_CONF} (or spark.sql.warehouse.dir) to a folder that all executors share.")


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = output_root(spark) + "/_checkpoints"
    return root.rstrip("/")


def _stamp() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:10]


def new_run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new, unique folder for one run of ``job``."""
    base = (out_dir or output_root(spark)).rstrip("/")
    return f"{base}/{job}/{_stamp()}"


def new_checkpoint_dir(spark: SparkSession, job: str) -> str:
    """A new, unique streaming checkpoint folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/shelfstat/{job}/{_stamp()}"


def report_json(df: DataFrame) -> DataFrame:
    """One JSON object per row, keyed by column name, NULL values kept."""
    return df.select(
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value")
    )


def save_report(df: DataFrame, run_dir: str, name: str) -> str:
    """Save a small report DataFrame as JSON text under ``<run_dir>/<name>``.

    Reports are a handful of rows, so they are written as a single file.
    """
    path = f"{run_dir}/{name}"
    report_json(df).coalesce(1).write.mode("errorifexists").text(path)
    return path


def save_flat_report(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Save a report whose columns are its keys, and return it read back.

    The returned DataFrame scans the saved JSON, so using it does not rerun
    the job that produced the report.
    """
    path = save_report(df, run_dir, name)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_intermediate(df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back (a lineage cut).

    For results that feed several later steps of a job: they are computed
    once, and a lost executor re-reads them instead of recomputing them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/shelfstat/{job}/{_stamp()}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under ``<run_dir>/<name>`` and read it back.

    Reading the written table back cuts the lineage: later actions on the
    result scan the table instead of recomputing the job.
    """
    path = f"{run_dir}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Write ``df`` as JSON records, one per line with NULL values kept, under ``<run_dir>/<name>`` and read it back."""
    path = f"{run_dir}/{name}"
    df.write.mode("errorifexists").json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)
