"""Packing of documents into training sequences by the sum-of-squares rule.

A document goes into the open sequence for which the squared counts of open
sequences per remaining gap add up to the least. That keeps gaps of many
different sizes at hand, so later documents fill them exactly. Longer pieces are
placed first, and a new sequence is opened only when no open one has room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planilla.llm.storage import saved
from planilla.llm.tokens import default_tokenizer, encoder
from planilla.llm.words import slices, texts_of

CAPACITY = 1024
#: Id appended to every document.
END = 2
#: Pieces packed together in one task.
GROUP = 250_000

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(tokenizer: str, end: int, capacity: int, with_ids: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token ids of documents in pieces that fit a sequence."""
    encode = encoder(tokenizer)
    names = [x.split()[0] for x in _PIECE.split(", ")] + ["ids"] * with_ids
    for batch in slices(batches):
        ids, bounds = encode.encode(texts_of(batch.column("text")))
        ids = np.insert(ids, bounds[1:], end).astype("<u4")
        bounds = bounds + np.arange(len(bounds))
        rows = []
        for doc, first, after in zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            head = (after - first - 1) % capacity + 1  # only the first piece is shorter
            edges = [first, *range(first + head, after + 1, capacity)]
            for piece, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                raw = ids[a:b].tobytes()
                rows.append((doc, piece, a - first, b - a, zlib.crc32(raw), *([ids[a:b]] if with_ids else ())))
        columns = list(zip(*rows, strict=True))
        kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, *([pa.list_(pa.int64())] if with_ids else ())]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """A sequence and an offset for each length; all lengths are 1 to ``capacity``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by gap
    count = np.zeros(capacity + 1, np.int64)
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Moving a sequence from gap g to g - size changes the sum by 2 * (count[g - size] - count[g] + 1);
        # a full one counts no longer, so that one only takes 2 * count[size] - 1 away.
        change = 2 * (count[: capacity + 1 - size] - count[size:] + 1)
        change[0] = 1 - 2 * count[size]
        change = np.where(count[size:] > 0, change, np.iinfo(np.int64).max)
        best = int(change.argmin())
        if count[best + size]:
            gap = best + size
            own = open_with[gap].pop()
            count[gap] -= 1
        else:
            gap, own, made = capacity, made, made + 1
        sequence[i], offset[i] = own, capacity - gap
        if gap > size:
            open_with[gap - size].append(own)
            count[gap - size] += 1
    return sequence, offset


def _place(capacity: int, group: pd.DataFrame) -> pd.DataFrame:
    own, offset = pack(group["length"].to_numpy(), capacity)
    return group.assign(sequence_id=own + (group["part"].to_numpy(np.int64) << 32), offset=offset).drop(columns="part")


def packed(
    documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end: int = END, with_ids: bool = False
) -> DataFrame:
    """Places every document in a sequence of at most ``capacity`` token ids.

    Reads ``doc_id`` and ``text``. A document is its text's ids and ``end``, so a
    null or empty text has one id. Longer documents are cut; their first piece
    takes what is left over by full ones. Returns, per piece, ``doc_id``,
    ``piece``, ``start`` (in the document), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` (in the sequence), and on request the ``ids``.
    Repeated rows are placed like any others. Large corpora are packed in
    groups of about 250,000 pieces, each of which leaves a few sequences unfilled.
    """
    schema = _PIECE + ", ids array<long>" * with_ids
    pieces = saved(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_cut, tokenizer or default_tokenizer(), end, capacity, with_ids), schema))
    parts = pieces.count() // GROUP + 1
    return (
        pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
        .groupBy("part").applyInPandas(partial(_place, capacity), schema + ", sequence_id long, offset long"))


def packed_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Every document of ``path`` placed in training sequences of 1024 ids."""
    return packed(spark.read.parquet(f"{path}/documents.parquet"))
