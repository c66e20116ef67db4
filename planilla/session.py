"""Creating a Spark session for running the jobs on one machine.

On a cluster the session comes from the cluster's launcher; the settings here
are the ones the jobs rely on: adaptive execution (runtime join strategy,
partition coalescing and skew splitting), UTC session time and no UI.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

JOB_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "planilla",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A ``local[cores]`` session configured for the jobs.

    The checkpoint folder is taken from ``checkpoint_dir``, else from the
    existing ``spark.checkpoint.dir`` setting, else a fresh folder is made
    (on one machine only).
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("PLANILLA_DRIVER_MEMORY", "8g"))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    sc = spark.sparkContext
    if checkpoint_dir:
        sc.setCheckpointDir(checkpoint_dir)
    elif not sc.getCheckpointDir():
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="planilla-ckpt-"))
    return spark
