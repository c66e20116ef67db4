"""Writing declaration rows to a table folder partitioned by batch id.

* ``append`` adds rows, so writing the same batches twice doubles them, as a
  plain rerun of a declaration always has.
* ``replace_batches`` replaces exactly the partitions of the listed batches:
  batches with rows by dynamic partition overwrite, listed batches without
  rows by a static overwrite of their partition with no rows. Other batches
  are untouched, and repeating the job gives the same table.

* ``replace_text_files`` does the same for text files, with exactly one file
  per batch.

Table rows are range-partitioned on (batch, line number) and sorted before
writing, so a large batch is written by many tasks and every file holds its
rows in reading order. Rows that already lie together by batch are only sorted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

BATCH = "bpronro"


def _ordered(rows: DataFrame, by_batch: bool) -> DataFrame:
    keys = [BATCH] + (["num_linea"] if "num_linea" in rows.columns else [])
    return (rows if by_batch else rows.repartitionByRange(*keys)).sortWithinPartitions(*keys)


def write_report(
    rows: DataFrame, path: str, mode: str = "append", by_batch: bool = False
) -> None:
    """Write declaration rows into ``path``, one partition folder per batch.

    ``mode='append'`` adds the rows; ``mode='overwrite'`` replaces only the
    partitions of the batches present in ``rows``. ``by_batch`` says that the rows
    of a batch already lie together in few tasks, as a built declaration's do;
    they are then written from there.
    """
    writer = _ordered(rows, by_batch).write.partitionBy(BATCH)
    if mode == "append":
        writer.mode("append").parquet(path)
    elif mode == "overwrite":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'append' or 'overwrite'")


def read_report(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a declaration table folder back.

    With ``schema``, the columns come in its order, and a table without any
    rows reads as empty. Otherwise the batch column comes last; folder names carry
    no type, so the batch id is cast back to its own.
    """
    if schema is not None:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    return spark.read.parquet(path).withColumn(BATCH, F.col(BATCH).cast("bigint"))


def _sql_type(rows: DataFrame, name: str) -> str:
    return rows.schema[name].dataType.simpleString()


def _clear_partitions(
    spark: SparkSession, rows: DataFrame, path: str, batches: list[int], form: str = "parquet"
) -> None:
    """Overwrite the partitions of ``batches`` under ``path`` with no rows.

    Spark only overwrites a single static partition through a catalogue
    table, so an external table over ``path`` is declared for the statement
    and dropped afterwards (dropping an external table keeps its files).
    """
    name = f"planilla_replace_{uuid.uuid4().hex}"
    data_cols = [c for c in rows.columns if c != BATCH]
    cols = ", ".join(f"`{c}` {_sql_type(rows, c)}" for c in data_cols)
    spark.sql(
        f"CREATE TABLE `{name}` ({cols}, `{BATCH}` BIGINT) USING {form} "
        f"PARTITIONED BY (`{BATCH}`) LOCATION '{path}'"
    )
    try:
        spark.sql(f"ALTER TABLE `{name}` RECOVER PARTITIONS")
        empty = ", ".join(f"CAST(NULL AS {_sql_type(rows, c)})" for c in data_cols)
        for b in batches:
            spark.sql(
                f"INSERT OVERWRITE TABLE `{name}` PARTITION (`{BATCH}` = {int(b)}) "
                f"SELECT {empty} WHERE FALSE"
            )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")


def replace_batches(rows: DataFrame, path: str, batch_ids: Iterable[int]) -> None:
    """Make each listed batch's partition hold exactly its rows in ``rows``.

    ``rows`` must already be restricted to the listed batches. A listed batch
    without rows ends with an empty partition; unlisted batches keep theirs.
    """
    spark = rows.sparkSession
    listed = sorted({int(b) for b in batch_ids})
    if not listed:
        return
    # The set of batches is bounded by the request catalogue.
    present = {r[BATCH] for r in rows.select(BATCH).distinct().collect()}
    if present:
        write_report(rows, path, mode="overwrite")
    missing = [b for b in listed if b not in present]
    if missing and _table_exists(spark, path):
        _clear_partitions(spark, rows, path, missing)


def replace_text_files(lines: DataFrame, path: str, batch_ids: Iterable[int]) -> None:
    """Write each batch's ``line`` values, by ``num_linea``, to one text file of its own.

    A batch's file lies in ``<path>/bpronro=<id>`` and takes the place of an
    earlier run's. A listed batch without lines ends without text. All lines of
    a batch go through one task, since one file has one writer; they are sorted
    on disk and written as a stream, so its memory does not grow with the batch.
    """
    spark = lines.sparkSession
    present = {r[BATCH] for r in lines.select(BATCH).distinct().collect()}  # bounded by the requests
    rows = (
        lines.repartition(max(1, len(present)), BATCH)
        .sortWithinPartitions(BATCH, "num_linea").select(BATCH, "line")
    )
    if present:
        (rows.write.partitionBy(BATCH).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", 0).text(path))
    missing = sorted({int(b) for b in batch_ids} - present)
    if missing and _table_exists(spark, path, "text"):
        _clear_partitions(spark, rows, path, missing, "text")


def _table_exists(spark: SparkSession, path: str, form: str = "parquet") -> bool:
    try:
        spark.read.format(form).load(path).schema
    except AnalysisException:
        return False
    return True


def batch_line_counts(table: DataFrame) -> DataFrame:
    """Lines and distinct people per batch present in a declaration table."""
    person = "ternro" if "ternro" in table.columns else None
    aggs = [F.count(F.lit(1)).alias("lines")]
    if person:
        aggs.append(F.countDistinct(person).alias("employees"))
    return table.groupBy(BATCH).agg(*aggs)
