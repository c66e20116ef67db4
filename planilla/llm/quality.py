"""Text quality by compression with two Zstandard dictionaries.

One dictionary is built from pieces of good texts, one from pieces of bad texts.
A text is compressed piece by piece with either; it takes fewer bytes with the
dictionary whose texts it resembles. The difference per byte, and how far the
text shrinks at all, become a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planilla.llm.labelled import first_by_hash, fitted, labels_of, probability, remainder, with_labels
from planilla.llm.storage import saved
from planilla.llm.words import slices, texts_of

#: Bytes compressed at once, so that the dictionary matters all through a long text.
PIECE = 2048
#: Pieces and bytes of each dictionary; the pieces are the training sample's bound.
SAMPLES, DICTIONARY_BYTES = 4000, 64 << 10
LEVEL = 3
#: Of so many folds, fold 0 is never learnt from and fold 1 fits the probabilities.
FOLDS = 5
#: From this score on a text counts as good.
LEAST_SCORE = 0.3

_MEASURES = ["likeness", "size"]


def dictionary(pieces: list[bytes]) -> bytes:
    """A compression dictionary for texts like ``pieces``."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few pieces to train on; the bytes themselves serve as well
        return b" ".join(pieces)[-DICTIONARY_BYTES:] or b" " * 8


def _pieces_of(documents: DataFrame, label: int) -> list[bytes]:
    """A sample of text pieces of one label, the same in every run."""
    text = F.col("text")
    count = F.ceil(F.length(text) / PIECE).cast("int")
    texts = documents.where((F.col("label") == label) & (F.length(text) > 0))
    last = first_by_hash(texts.agg(F.sum(count)).first()[0] or 0, SAMPLES)
    chosen = F.filter(F.sequence(F.lit(0), count - 1), lambda i: F.xxhash64("doc_id", i) <= last)
    pieces = (
        texts.select("doc_id", F.explode(F.transform(chosen, lambda i: F.struct(
            i.alias("i"), F.substring(text, i * PIECE + 1, F.lit(PIECE)).alias("piece")))).alias("p"))
        .select("doc_id", "p.*").orderBy(F.xxhash64("doc_id", "i"), "doc_id", "i").limit(SAMPLES))
    return [row["piece"].encode() for row in pieces.select("piece").collect()]


def _measure(good: bytes, bad: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed sizes per byte of each text: how much less with the good dictionary, and how much."""
    press = []
    for raw in (good, bad):
        data = zstandard.ZstdCompressionDict(raw)
        data.precompute_compress(level=LEVEL)
        press.append(zstandard.ZstdCompressor(
            dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False).compress)
    for batch in slices(batches):
        texts = texts_of(batch.column("text"))
        whole, rows = memoryview(texts.data), []
        for first, after in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True):
            sizes = [sum(len(f(whole[i : min(i + PIECE, after)])) for i in range(first, after, PIECE)) for f in press]
            length = max(after - first, 1)
            rows.append(((sizes[1] - sizes[0]) / max(sum(sizes), 1), sizes[0] / length))
        likeness, size = np.array(rows).T
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(likeness), pa.array(size)], ["doc_id", *_MEASURES])


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every text for quality, as ``labels.quality`` marks it.

    Learns from labelled documents outside fold 0 of five; the dictionaries take
    up to SAMPLES pieces per label. Returns, per row, ``doc_id``, ``held_out``
    (whether it is in fold 0), ``score`` (0 to 1) and ``predicted`` (1 from a
    score of 0.3). A null or empty text compresses alike either way and gets the
    score that this stands for. Without labels every score is the same.
    """
    documents = documents.select("doc_id", "text")
    known = labels_of(labels, "quality").where(remainder(FOLDS) != 0)
    learnt = with_labels(documents, known.where(remainder(FOLDS) != 1))
    good, bad = (dictionary(_pieces_of(learnt, label)) for label in (1, 0))
    measured = saved(documents.mapInArrow(partial(_measure, good, bad), "doc_id long, likeness double, size double"))
    weights = fitted(with_labels(measured, known.where(remainder(FOLDS) == 1)), _MEASURES)
    return measured.select(
        "doc_id", F.coalesce(remainder(FOLDS) == 0, F.lit(False)).alias("held_out"),
        probability(weights, _MEASURES).alias("score")).withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """The quality of every document of ``path``."""
    return quality_scores(spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/labels.parquet"))
