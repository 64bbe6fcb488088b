"""Spark session settings the jobs expect, and the shared folder for written tables.

Every job in this package is a plain function from DataFrames to a DataFrame; the
session only has to run in UTC (load times and event times are UTC instants) and keep
adaptive execution on, so that shuffles are coalesced and skewed joins are split at
run time.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``master`` is left to the launcher unless given (``local[8]`` for a single machine).
    On a cluster, size ``shuffle_partitions`` so a shuffle partition holds roughly
    128-256 MB (AQE coalesces smaller ones) and point ``checkpoint_dir`` at a shared folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts (``DataFrame.checkpoint``) and written tables go here. The setting must be
    present on a cluster. In local mode, where all tasks share one disk, a new temporary folder
    serves when it is unset.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        path = tempfile.mkdtemp(prefix="ledgerline-")
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one job's intermediate output."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def has_shared_dir(spark: SparkSession) -> bool:
    """Whether a shared checkpoint folder is configured for this session."""
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def cut_lineage(df):
    """Materialize ``df`` reliably in the shared checkpoint folder when one is configured.

    Without one, the rows are cached instead: the plan still runs, and a lost executor's
    partitions are recomputed from lineage rather than read back. No machine-local
    folder is ever used.
    """
    spark = df.sparkSession
    if has_shared_dir(spark):
        shared_dir(spark)
        return df.checkpoint(eager=True)
    cached = df.cache()
    cached.count()
    return cached
