"""Token ids as Arrow files of equal-length sequences.

A corpus becomes one stream of ids in ascending ``doc_id`` order, cut into files
by ranges of documents. A file in the Arrow IPC file format holds record
batches with these columns:

* ``ids``: a fixed-size list, one sequence of ids;
* ``mask``: a fixed-size list of booleans, false where the file's last sequence is filled up;
* ``documents``: id and position of each document that begins in the sequence.

Sequence ``i`` lies at a fixed place, so a reader that maps the file into memory gets it
without copying.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planilla.llm.storage import file_system, new_folder, saved
from planilla.llm.tokens import default_tokenizer, encoder
from planilla.llm.words import slices, texts_of

SEQUENCE = 1024
#: Sequences of a record batch.
BATCH = 512
#: Id appended to every document.
END = 0

_STARTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("at", pa.int32())]))


def _schema(kind: np.dtype, sequence: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), sequence)), ("mask", pa.list_(pa.bool_(), sequence)),
                      ("documents", _STARTS)])


def record_batch(ids: np.ndarray, docs: list[int | None], starts: np.ndarray, sequence: int) -> pa.RecordBatch:
    """Sequences from consecutive ids and the places where documents begin."""
    rows = -(-len(ids) // sequence)
    filled = np.zeros(rows * sequence, ids.dtype)
    filled[: len(ids)] = ids
    at = np.searchsorted(starts, np.arange(rows + 1) * sequence)
    documents = pa.StructArray.from_arrays(
        [pa.array(docs, pa.int64()), pa.array((starts % sequence).astype(np.int32))], ["doc_id", "at"])
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(filled), sequence),
         pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(filled)) < len(ids)), sequence),
         pa.ListArray.from_arrays(pa.array(at, pa.int32()), documents)], schema=_schema(ids.dtype, sequence))


def _write(folder: str, tokenizer: str, end: int, sequence: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Writes a partition's documents to one file and tells its name and length."""
    part, encode = TaskContext.get().partitionId(), encoder(tokenizer)
    store, root = file_system(folder)
    name = f"{part:08d}-{uuid.uuid4().hex}.arrow"  # a repeated task leaves the file of the first attempt alone
    writer, sink, total = None, None, 0
    ids, docs, starts = np.zeros(0, encode.kind), [], np.zeros(0, np.int64)

    for batch in slices(batches):
        if writer is None:
            store.create_dir(root, recursive=True)
            sink = store.open_output_stream(f"{root}/{name}")
            writer = pa.ipc.new_file(sink, _schema(encode.kind, sequence))
        new, bounds = encode.encode(texts_of(batch.column("text")))
        new = np.insert(new, bounds[1:], end)
        starts = np.concatenate([starts, len(ids) + bounds[:-1] + np.arange(batch.num_rows)])
        docs += batch.column("doc_id").to_pylist()
        ids, total = np.concatenate([ids, new]), total + len(new)
        while len(ids) >= BATCH * sequence:
            full = BATCH * sequence
            ahead = int(np.searchsorted(starts, full))
            writer.write_batch(record_batch(ids[:full], docs[:ahead], starts[:ahead], sequence))
            ids, docs, starts = ids[full:], docs[ahead:], starts[ahead:] - full
    if writer is not None:
        if len(ids):
            writer.write_batch(record_batch(ids, docs, starts, sequence))
        writer.close()
        sink.close()
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [f"{folder}/{name}"], "n_ids": [total]})


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str | None = None, end: int = END, sequence: int = SEQUENCE
) -> DataFrame:
    """Writes the ids of all documents to files below ``folder``.

    Reads ``doc_id`` and ``text``; a null text is empty and so has only its end
    id. Rows without doc_id come first; rows with equal ids are ordered by text.
    Returns one row per file, in stream order by ``part``: ``file``, ``n_ids``
    and ``first`` (the ids in the files before it). No documents, no files.
    """
    files = saved(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(partial(_write, folder, tokenizer or default_tokenizer(), end, sequence), "part long, file string, n_ids long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.withColumn("first", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def documents_in(file: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of a file: its id, its place in the file's ids, and its ids."""
    store, path = file_system(file)
    with store.open_input_file(path) as source:
        reader = pa.ipc.open_file(source)
        held, first, doc, start = [], 0, None, None
        for i in range(reader.num_record_batches):
            batch = reader.get_batch(i)
            sequence = batch.schema.field("ids").type.list_size
            ids = batch.column("ids").flatten().to_numpy()
            ids = ids[: batch.column("mask").flatten().true_count]
            documents = batch.column("documents")
            begins = documents.flatten()
            row = np.repeat(np.arange(batch.num_rows), documents.value_lengths().to_numpy())
            places = row * sequence + begins.field("at").to_numpy()
            done = 0
            for at, new in zip(places.tolist(), begins.field("doc_id").to_pylist(), strict=True):
                if start is not None:
                    yield doc, start, np.concatenate([*held, ids[done:at]])
                held, doc, start, done = [], new, first + at, at
            held.append(ids[done:].copy())
            first += len(ids)
        if start is not None:
            yield doc, start, np.concatenate(held)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, first in zip(batch.column("file").to_pylist(), batch.column("first").to_pylist(), strict=True):
            rows = [(doc, first + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for doc, start, ids in documents_in(file)]
            names = ["doc_id", "start", "n_tokens", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names)


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents found in written files: place in the stream, length and checksum."""
    return files.select("file", "first").repartition(max(1, files.count())).mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Writes the documents of ``path`` as token files and reports what the files hold."""
    documents = spark.read.parquet(f"{path}/documents.parquet")
    return read_token_files(write_token_files(documents, new_folder(spark, "tokens")))
