"""Toxicity by two Kneser-Ney language models, one per class, and by telling expressions.

Texts are read as letters of a small alphabet, so the counts of all runs of four
letters have a fixed bound while they take in every labelled document. For each
letter, the toxic and the ordinary model give a probability after the three
before it. Both back off to the same shorter runs, counted over all classes by
the number of different letters they follow, so a run that is rare in either
class hardly counts for one of them. They give two means per letter
of the difference in log-likelihood: over the whole text, and over pieces
of a few letters that are far likelier in toxic text, of which a long text
may hold only some.

Whole words and pairs of words are counted as well, in tables that grow with the
labelled documents. Those that far more toxic than ordinary documents hold are
joined to the texts and give a third measure, in any language and script that
separates words. The score is made from all three.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planilla.llm.labelled import fitted, labels_of, probability, remainder, with_labels
from planilla.llm.storage import saved, small
from planilla.llm.words import LOWER, hashes_of, mixed, ranges, slices, texts_of, window_hashes, words_of

#: Letters of a run, and bits per letter.
ORDER, BITS = 4, 5
DISCOUNT = 0.75
#: Letters of a piece, and the log-likelihood ratio from which pieces and expressions count.
PIECE, LEAST_RATIO = 6, 3.0
#: Words of an expression, at most.
EXPRESSION_WORDS = 2
#: Text bytes whose expressions are looked up at once, and bits of the filter for them.
EXPRESSION_BYTES, FILTER_BITS = 1 << 20, 1 << 26
#: Of so many folds, fold 0 is never learnt from and fold 1 fits the probabilities.
FOLDS = 5

#: 0 white space, 1-26 the letters, 27 digits, 28 other ASCII, 29-31 bytes beyond ASCII.
_LETTER = np.full(256, 28, np.int32)
_LETTER[[0x20, *range(0x09, 0x0E)]] = 0
_LETTER[ord("a") : ord("z") + 1] = np.arange(1, 27)
_LETTER[ord("0") : ord("9") + 1] = 27
_LETTER[0x80:] = 29 + np.arange(128) % 3

#: ASCII letters and all bytes beyond ASCII are part of a word.
_WORD = np.array([i >= 0x80 or chr(i).isalpha() for i in range(256)])

_MEASURES = ["ratio", "pieces", "expressions"]


def _runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The code of the run that ends at each letter, and where each text's runs begin.

    A text starts after white space, so its first letters have runs as well.
    """
    texts = texts_of(batch.column("text"))
    padded = np.insert(_LETTER[LOWER[texts.data]], np.repeat(texts.offsets[:-1], ORDER - 1), 0)
    starts = texts.offsets + (ORDER - 1) * np.arange(len(texts.offsets))
    code = np.zeros(max(0, len(padded) - ORDER + 1), np.int32)
    for i in range(ORDER):
        code = (code << BITS) | padded[i : i + len(code)]
    inside = np.ones(len(code), bool)
    for i in range(1, ORDER):  # runs that reach into the next text
        at = starts[1:] - i
        inside[at[at < len(code)]] = False
    return code[inside], texts.offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs in the texts of a task, by class."""
    counts = np.zeros((2, 1 << ORDER * BITS), np.int64)
    for batch in slices(batches):
        codes, bounds = _runs(batch)
        toxic = np.repeat(batch.column("label").to_numpy(), np.diff(bounds)) == 1
        counts[1] += np.bincount(codes[toxic], minlength=counts.shape[1])
        counts[0] += np.bincount(codes[~toxic], minlength=counts.shape[1])
    used = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])],
                                     ["run", "ordinary", "toxic"])


def log_ratios(ordinary: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """For each run, how much likelier its last letter is in toxic text, as a logarithm."""
    letters = 1 << BITS
    seen = ordinary + toxic > 0
    shared = np.full((1, letters), 1 / letters)
    for order in range(1, ORDER):
        # Which runs one letter longer occur at all, and how many letters stand before each shorter run.
        longer = seen.reshape(-1, letters ** (order + 1)).any(axis=0)
        shared = _smoothed(longer.reshape(letters, -1).sum(axis=0).reshape(-1, letters).astype(np.float64), shared)
    by_class = [_smoothed(c.reshape(-1, letters).astype(np.float64), shared) for c in (ordinary, toxic)]
    return (np.log(by_class[1]) - np.log(by_class[0])).ravel().astype(np.float32)


def _smoothed(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Discounted shares of the letters after each context; what is taken off goes by the shorter context."""
    shorter = np.tile(shorter, (len(counts) // len(shorter), 1))
    total = counts.sum(axis=1, keepdims=True)
    rest = DISCOUNT * (counts > 0).sum(axis=1, keepdims=True)
    return np.where(total > 0, (np.maximum(counts - DISCOUNT, 0) + rest * shorter) / np.maximum(total, 1), shorter)


def _measure(ratios: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Log-likelihood ratios per letter: of each text, and of its toxic pieces."""
    for batch in slices(batches):
        codes, bounds = _runs(batch)
        length = np.maximum(np.diff(bounds), 1)
        total = np.concatenate([[0.0], np.cumsum(ratios[codes], dtype=np.float64)])
        begin = np.maximum(np.arange(1, len(total)) - PIECE, np.repeat(bounds[:-1], np.diff(bounds)))
        excess = np.maximum(total[1:] - total[begin] - LEAST_RATIO, 0)
        above = np.concatenate([[0.0], np.cumsum(excess)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row"), pa.array(np.diff(total[bounds]) / length),
             pa.array(np.sqrt(np.maximum(np.diff(above[bounds]), 0) / length))], ["doc_id", "row", "ratio", "pieces"])


def _expressions(known: np.ndarray | None, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """The distinct expressions in slices of texts: batch, text, expression, and how often per word of the text.

    ``known`` is a filter from :func:`_filter_of`; what it excludes is left out.
    """
    for batch in slices(batches, limit=EXPRESSION_BYTES):
        texts = texts_of(pc.utf8_lower(batch.column("text").cast(pa.large_string())))
        words = words_of(texts, _WORD)
        hashes = hashes_of(texts.data, words.starts, words.ends)
        length = np.diff(words.bounds)
        found, text = [], []
        for n in range(1, EXPRESSION_WORDS + 1):
            runs = np.maximum(length - n + 1, 0)
            some = window_hashes(hashes, n)[ranges(words.bounds[:-1], runs)]
            of_text = np.repeat(np.arange(len(runs)), runs)
            if known is not None:
                low = some & np.uint64(FILTER_BITS - 1)
                keep = known[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1 == 1
                some, of_text = some[keep], of_text[keep]
            found.append(some)
            text.append(of_text)
        found, text = np.concatenate(found), np.concatenate(text)
        _, first, times = np.unique(mixed(found + mixed(text.astype(np.uint64))), return_index=True, return_counts=True)
        text = text[first]
        yield batch, text, found[first].view(np.int64), times / length[text]


def _in_texts(known: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The expressions of each text."""
    for batch, text, found, share in _expressions(known, batches):
        yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(text)), pa.array(found), pa.array(share)], ["row", "expression", "share"])


def _tally(known: np.ndarray | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a slice's texts hold each expression."""
    for _, _, found, _ in _expressions(known, batches):
        distinct, texts = np.unique(found, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(texts)], ["expression", "texts"])


def _filter_of(expressions: DataFrame) -> np.ndarray:
    """A bit for the low end of each expression's hash, so that tasks can leave out most others.

    Its size is fixed: 8 MB, put together by Spark in pieces of 4 KB.
    """
    place = F.pmod("expression", F.lit(FILTER_BITS)) + 1
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    pieces = expressions.groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    for r in pieces.collect():
        out[(r["piece"] - 1) * 4096 : r["piece"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    return out


def _telling(labelled: DataFrame) -> DataFrame:
    """Expressions that far more toxic than ordinary documents hold, and by how much.

    Whatever occurs in too few toxic documents to be telling, even if no ordinary
    one held it, is left out before the ordinary documents are counted.
    """
    size = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}

    def counted(label: int, known: np.ndarray | None, name: str) -> DataFrame:
        tallies = labelled.where(F.col("label") == label).select("text").mapInArrow(partial(_tally, known), "expression long, texts long")
        return tallies.groupBy("expression").agg(F.sum("texts").alias(name))

    # Discounted on the toxic side and raised on the other, so that chance finds do not count.
    ratio = F.log((F.col("toxic") - DISCOUNT) / (F.col("ordinary") + DISCOUNT) * ((size.get(0, 0) + 1) / (size.get(1, 0) + 1)))
    often = saved(counted(1, None, "toxic").withColumn("ordinary", F.lit(0)).where(ratio > LEAST_RATIO).drop("ordinary"))
    elsewhere = counted(0, _filter_of(often), "ordinary")
    return saved(often.join(elsewhere, "expression", "left").fillna(0, "ordinary").where(ratio > LEAST_RATIO)
                 .select("expression", (ratio - LEAST_RATIO).alias("excess")))


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every text for toxicity, as ``labels.toxic`` marks it.

    Learns from labelled documents outside fold 0 of five. Returns, per row,
    ``doc_id``, ``held_out`` (whether it is in fold 0), ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.5). A null or empty text shows nothing
    either way and gets the score of an even ratio. Without labels every score
    is the same. Repeated rows count as often as they occur.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    known = labels_of(labels, "toxic").where(remainder(FOLDS) != 0)
    labelled = with_labels(documents, known.where(remainder(FOLDS) != 1))
    counts = (
        labelled.mapInArrow(_count, "run long, ordinary long, toxic long")
        .groupBy("run").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))
        .toPandas())  # as many rows as there are runs of four letters, at most
    table = np.zeros((2, 1 << ORDER * BITS))
    table[:, counts["run"].to_numpy(int)] = counts[["ordinary", "toxic"]].to_numpy(float).T
    letters = documents.mapInArrow(partial(_measure, log_ratios(*table)), "doc_id long, row long, ratio double, pieces double")
    telling = _telling(labelled)
    found = (
        documents.select("row", "text")
        .mapInArrow(partial(_in_texts, _filter_of(telling)), "row long, expression long, share double")
        .join(small(telling), "expression")
        .groupBy("row").agg(F.sum(F.col("share") * F.col("excess")).alias("total")))
    # Rows that repeat a row exactly have one total together.
    copies = F.count("*").over(Window.partitionBy("row"))
    measured = saved(
        letters.withColumn("copies", copies).join(found, "row", "left")
        .select("doc_id", "ratio", "pieces", F.sqrt(F.coalesce(F.col("total") / F.col("copies"), F.lit(0.0))).alias("expressions")))
    weights = fitted(with_labels(measured, known.where(remainder(FOLDS) == 1)), _MEASURES)
    return measured.select(
        "doc_id", F.coalesce(remainder(FOLDS) == 0, F.lit(False)).alias("held_out"),
        probability(weights, _MEASURES).alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """The toxicity of every document of ``path``."""
    return toxicity_scores(spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/labels.parquet"))
