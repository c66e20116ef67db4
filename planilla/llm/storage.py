"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planilla.operators.numbering import ensure_checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The address of a folder, not made yet, below the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to shared storage and read back.

    Later jobs read the table instead of computing it again, also after an
    executor is lost, and Spark knows its size when it plans joins with it.
    The files stay until the checkpoint folder is cleaned.
    """
    folder = new_folder(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, marked for broadcasting if it has ``rows`` rows at most.

    For narrow tables only; a larger one is left to be joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The store that holds ``folder``, for tasks that write or read files of their own."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))
