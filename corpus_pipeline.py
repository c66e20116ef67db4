"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (spark, docs, path) and works on all documents that
the stage before it kept; ``path`` holds the tables of labels and benchmark
items. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planilla.llm.contamination import contamination
from planilla.llm.near_duplicates import near_duplicates
from planilla.llm.packing import packed
from planilla.llm.repeated_spans import without_repeats
from planilla.llm.storage import saved, small
from planilla.llm.toxicity import toxicity_scores

#: Documents are near duplicates if they share 80% of their runs of so many words.
SHINGLE_WORDS = 5


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among ``rejected``; a document without id stays."""
    return docs.join(
        small(saved(rejected.select("doc_id").where("doc_id is not null").distinct())), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Leaves out documents that are more likely toxic than not."""
    scores = toxicity_scores(docs, spark.read.parquet(f"{path}/labels.parquet"))
    return _without(docs, scores.where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates(docs, SHINGLE_WORDS).where("not kept"))


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Takes out long word sequences that an earlier document holds.

    Texts that lose nothing stay as they are; documents that lose everything go.
    """
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept_words")).otherwise(F.col("text"))
    # The other columns travel as one, so that their names cannot clash with the operator's.
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed_up = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in others]).alias("_others"))
    cut = without_repeats(packed_up).where(~changed | (F.col("kept_words") != ""))
    cut = cut.select("doc_id", text.alias("text"), changed.alias("_changed"), "_others")
    columns = {c: F.col(f"_others.`{c}`") for c in others} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("_changed"), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return cut.select(*[columns[c].alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Leaves out documents that hold a passage of a benchmark item."""
    found = contamination(docs, spark.read.parquet(f"{path}/benchmark.parquet"))
    return _without(docs, found.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Places what is left in training sequences."""
    return packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated spans", cut_repeated_spans),
    ("contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """All stages over the documents of ``path``, each written and read again."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, path))
    return docs
