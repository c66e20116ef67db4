"""Language identification with string kernels.

Two texts are as alike as the sets of their runs of one to three bytes: the
kernel is the number of shared runs over the root of the product of both
numbers. Landmark texts of every language stand for all others (Nyström's
approximation), and kernel ridge regression learns one weight vector per
language against the rest. A batch of texts is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planilla.llm.labelled import remainder
from planilla.llm.words import slices, texts_of

#: Longest run of bytes, and places that runs are hashed to.
LONGEST, PLACES = 3, 8192
#: Texts per language: learnt from at most, and landmarks among them.
TEXTS, LANDMARKS = 400, 24
RIDGE = 1e-2
UNKNOWN = "und"

#: White space, digits and punctuation all count as one separator.
_BYTE = np.arange(256, dtype=np.uint32)
_BYTE[[i for i in range(128) if not chr(i).isalpha()]] = 0x20


def presence(column: pa.Array) -> np.ndarray:
    """Which runs occur in each text, one row of PLACES booleans a text."""
    texts = texts_of(pc.utf8_lower(column.cast(pa.large_string())))
    seen = np.zeros((len(column), PLACES), bool)
    data = _BYTE[texts.data]
    text = np.repeat(np.arange(len(column)), np.diff(texts.offsets))
    code = np.zeros(len(data), np.uint32)
    for n in range(1, LONGEST + 1):
        if len(data) < n:
            break
        code = (code[: len(data) - n + 1] << np.uint32(8)) | data[n - 1 :]
        whole = text[: len(code)] == text[n - 1 :]
        place = ((code + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(19)
        seen[text[: len(code)][whole], place[whole]] = True
    return seen


def kernel(seen: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """The kernel of every text with every landmark; texts without runs get 0."""
    size = np.maximum(seen.sum(axis=1), 1)[:, None] * np.maximum(landmarks.sum(axis=1), 1)
    return (seen.astype(np.float32) @ landmarks.astype(np.float32).T) / np.sqrt(size)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        bits = np.packbits(presence(batch.column("text")), axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("place"), pa.array([x.tobytes() for x in bits])], ["lang", "place", "runs"])


def fit(seen: np.ndarray, labels: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, landmarks and the regression's weights."""
    names = sorted(set(labels))
    chosen = np.concatenate([np.flatnonzero(labels == name)[:LANDMARKS] for name in names])
    landmarks = seen[chosen]
    near, among = kernel(seen, landmarks).astype(float), kernel(landmarks, landmarks).astype(float)
    target = np.where(labels[:, None] == np.array(names), 1.0, -1.0)
    weight = 1 / np.array([(labels == name).sum() for name in labels])[:, None]  # languages count alike
    weights = np.linalg.solve(near.T @ (weight * near) + RIDGE * (among + np.eye(len(among)) * 1e-3), near.T @ (weight * target))
    return names, landmarks, weights


def _predict(names: list[str], landmarks: np.ndarray, weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values = kernel(presence(batch.column("text")), landmarks) @ weights
        best = values.argmax(axis=1)
        score = np.clip((values[np.arange(len(best)), best] + 1) / 2, 0, 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("letters"), pa.array(np.array(names, object)[best], pa.string()), pa.array(score)],
            ["doc_id", "letters", "lang_pred", "score"])


def predicted_languages(documents: DataFrame) -> DataFrame:
    """Predicts each text's language among those that ``lang`` names.

    Learns from up to TEXTS texts with letters per language, chosen by a hash of the id, of
    documents outside fold 1 of three. Returns, per row, ``doc_id``,
    ``held_out`` (whether it is in fold 1), ``lang_pred`` and ``score`` (0 to
    1). A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language is known.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    learn = documents.where((remainder(3) != 1) & F.col("lang").isNotNull() & letters)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = learn.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= TEXTS)
    sample = (
        learn.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
        .select("lang", F.xxhash64("doc_id").alias("place"), "text").mapInArrow(_packed, "lang string, place long, runs binary")
        .toPandas().sort_values(["lang", "place", "runs"]))
    texts = documents.select("doc_id", "text", letters.alias("letters"))
    if len(sample):
        seen = np.unpackbits(np.frombuffer(b"".join(sample["runs"]), np.uint8).reshape(len(sample), -1), axis=1).astype(bool)
        found = texts.mapInArrow(partial(_predict, *fit(seen, sample["lang"].to_numpy())), "doc_id long, letters boolean, lang_pred string, score double")
    else:
        found = texts.select("doc_id", F.lit(False).alias("letters"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return found.select(
        "doc_id", F.coalesce(remainder(3) == 1, F.lit(False)).alias("held_out"),
        F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The predicted language of every document of ``path``."""
    return predicted_languages(spark.read.parquet(f"{path}/documents.parquet"))
