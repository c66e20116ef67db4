"""Documents that hold passages of a benchmark, found by winnowing.

Of every ten consecutive benchmark words the three-word run that ranks lowest is
kept as a fingerprint (longer runs rank lower, as they are rarer; a hash decides
between equals). A document that shares ten words in a row therefore also
shares a fingerprint, whichever ten they are. Documents that meet one are then
compared window by window, so hits are extended to their full length and exact.

Everything is built from DataFrame functions and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planilla.llm.storage import saved, small

WINDOW_WORDS = 10
FINGERPRINT_WORDS = 3

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, Latin letters and characters beyond ASCII, A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(text, _CAPITALS, _CAPITALS.lower()), _BETWEEN_WORDS), "")


def _pieces(text: Column) -> Column:
    """The words in full lower case, which is faster; the ends may be empty strings."""
    return F.split(_folded(text), _BETWEEN_WORDS)


def _folded(text: Column) -> Column:
    """Lower case in which a letter does not depend on what follows, as the Greek sigma does otherwise."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _runs(array: Column, length: int) -> Column:
    """A hash per position: of the ``length`` words from there on."""
    return F.transform(array, lambda x, i: F.xxhash64(x, *[F.get(array, i + j) for j in range(1, length)]))


def _windows(array: Column, length: Column) -> Column:
    """Every run of ``length`` words, joined by spaces."""
    return F.transform(F.sequence(F.lit(1), F.size(array) - length + 1),
                       lambda i: F.array_join(F.slice(array, i, length), " "))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each distinct window, its number of words and the items that hold it.

    An item of fewer than ten words is one window; an item without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w"))
    length = F.least(F.size("w"), F.lit(WINDOW_WORDS))
    return (
        items.where(F.size("w") > 0)
        .select("item", length.alias("length"), F.explode(_windows(F.col("w"), length)).alias("window"))
        .groupBy("window", "length").agg(F.collect_set("item").alias("items")))


def fingerprints(windows: DataFrame) -> DataFrame:
    """The lowest-ranking short run of each window."""
    array = F.split(_folded(F.col("window")), " ")
    size = F.least(F.col("length"), F.lit(FINGERPRINT_WORDS))
    runs = F.transform(F.sequence(F.lit(1), F.size(array) - size + 1), lambda i: F.slice(array, i, size))
    ranked = F.transform(runs, lambda run: F.struct(
        (-F.length(F.array_join(run, ""))).alias("rank"),
        F.when(size == 1, F.xxhash64(run[0])).when(size == 2, F.xxhash64(run[0], F.get(run, F.lit(1))))
        .otherwise(F.xxhash64(run[0], F.get(run, F.lit(1)), F.get(run, F.lit(2)))).alias("fingerprint")))
    return windows.select(size.alias("size"), F.array_min(ranked)["fingerprint"].alias("fingerprint")).distinct()


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document lies in passages of the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    benchmark window), ``items`` (the ids, as sorted strings, of the items whose
    windows occur) and ``contaminated``. A null text has no words and no hits,
    and neither has any document if the benchmark is empty. Rows with the same
    ``doc_id`` and text give one row. A benchmark item without id counts for the
    hits but is not listed. Other columns play no part.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("_text"))
    windows = saved(benchmark_windows(benchmark))
    marks = saved(fingerprints(windows))
    sizes = [row["size"] for row in marks.select("size").distinct().collect()]  # 1 to 3 at most

    pieces = F.col("pieces")
    ends = F.size(pieces) - F.when(pieces[0] == "", 1).otherwise(0) - F.when(
        (F.size(pieces) > 1) & (F.element_at(pieces, -1) == ""), 1).otherwise(0)
    runs = [_runs(pieces, size) for size in sizes] or [F.array().cast("array<long>")]
    met = saved(
        documents.select("doc_id", "_text", _pieces(F.col("text")).alias("pieces"))
        .select("doc_id", "_text", F.when(pieces.isNull(), 0).otherwise(ends).alias("n_words"),
                F.explode_outer(F.concat(*runs)).alias("fingerprint"))
        .join(small(marks.select("fingerprint").distinct().withColumn("met", F.lit(True))), "fingerprint", "left")
        .groupBy("doc_id", "_text")
        .agg(F.first("n_words").cast("long").alias("n_words"), F.coalesce(F.max("met"), F.lit(False)).alias("met")))

    suspects = documents.join(
        small(saved(met.where("met").select(F.col("doc_id").alias("d"), F.col("_text").alias("t")))),
        F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("_text") == F.col("t")), "left_semi").distinct()
    suspects = saved(suspects.select("doc_id", "_text", words(F.col("text")).alias("w")))
    lengths = [row["length"] for row in windows.select("length").distinct().collect()]  # 1 to 10 at most
    found = None
    for length in lengths:
        some = (
            suspects.where(F.size("w") >= length)
            .select("doc_id", "_text", F.posexplode(_windows(F.col("w"), F.lit(length))).alias("start", "window"))
            .join(small(windows.where(F.col("length") == length)), "window")
            .select("doc_id", "_text", "start", "length", "items"))
        found = some if found is None else found.union(some)
    if found is None:
        found = suspects.select("doc_id", "_text", F.lit(0).alias("start"), F.lit(0).alias("length"),
                                F.array().cast("array<string>").alias("items")).limit(0)
    found = saved(found)
    hits = found.select(
        "doc_id", "_text", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word")
    ).distinct().groupBy("doc_id", "_text").agg(F.count("*").alias("n_hit"))
    items = found.groupBy("doc_id", "_text").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    hits = hits.join(items.toDF("d", "t", "items"), F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("_text").eqNullSafe(F.col("t"))))
    hits = hits.select(F.col("doc_id").alias("d"), F.col("_text").alias("t"), "n_hit", "items")
    return (
        met.join(hits, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("_text") == F.col("t")), "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                F.col("n_hit").isNotNull().alias("contaminated")))


def benchmark_contamination(spark: SparkSession, path: str) -> DataFrame:
    """Every document of ``path`` with its overlap with the benchmark items."""
    found = contamination(
        spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
