"""Removal of long word sequences that an earlier document already holds.

Works like a suffix tree that is built in parts and cut off at the window
length. Of each run of neighbouring windows only one suffix is anchored: the one
whose first words hash lowest. Every window around an anchor goes to the group
of that prefix, so equal windows always meet, and there are as many groups as
keep each in a task's memory. A prefix with too many windows for one group is
found beforehand; its windows are dealt out by all of their words. Within a group the windows are sorted by their
path; windows with equal paths are the leaves under one node as deep as the
window, and all but the earliest of them are repeats.

A slice of documents sends each distinct window once and reports its own later
copies at once, so a passage that a third of all documents share costs its
group one entry per slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from planilla.llm.storage import saved
from planilla.llm.words import hashes_of, mixed, ranges, slices, texts_of, window_hashes, words_of

WINDOW_WORDS = 20
#: Words of the prefix that chooses a window's group.
PREFIX_WORDS = 5
#: Text bytes whose windows make up one group, and how many of them a single window stands for
#: when a prefix is too crowded for a group.
GROUP_BYTES, CROWDED_BYTES = 12 << 20, 24

_SPAN = "doc_id long, tag int, start int, stop int"
_RUNS = ["docs", "tags", "places", "lengths"]
_SENT = "part int, doc_id long, tag int, start int, stop int, " + ", ".join(f"{x} binary" for x in [*_RUNS, "paths"])
_KINDS = dict(zip([*_RUNS, "paths"], [np.int64, np.int32, np.int32, np.int32, np.uint64], strict=True))
_FIRST = -(2**63)


def _anchors(prefixes: np.ndarray, width: int) -> np.ndarray:
    """For each window, the lowest hash among its ``width`` prefixes."""
    low, size = prefixes, 1
    while 2 * size <= width:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    rest = width - size
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def _spans(marked: np.ndarray, at: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word ranges covered by marked windows: first entry, start and stop of each range."""
    hit = np.flatnonzero(marked)
    if not len(hit):
        return hit, hit, hit
    cut = np.flatnonzero((at[hit[1:]] != at[hit[:-1]] + 1) | (doc[hit[1:]] != doc[hit[:-1]])) + 1
    first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(hit)]]) - 1
    return hit[first], at[hit[first]], at[hit[last]] + WINDOW_WORDS


def _frequent(least: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchored prefixes with at least ``least`` windows per text byte in a slice of documents."""
    for batch in slices(batches):
        texts = texts_of(batch.column("text"))
        words = words_of(texts)
        windows = np.maximum(np.diff(words.bounds) - WINDOW_WORDS + 1, 0)
        if not windows.sum():
            continue
        hashes = hashes_of(texts.data, words.starts, words.ends)
        prefix = _anchors(window_hashes(hashes, PREFIX_WORDS), WINDOW_WORDS - PREFIX_WORDS + 1)[ranges(words.bounds[:-1], windows)]
        run = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
        names, back = np.unique(prefix[run], return_inverse=True)
        count = np.bincount(back, np.diff(np.append(run, len(prefix)))).astype(np.int64)
        many = count >= least * len(texts.data)
        yield pa.RecordBatch.from_arrays([pa.array(names[many].view(np.int64)), pa.array(count[many])], ["prefix", "windows"])


def crowded_prefixes(documents: DataFrame, size: int, most: int) -> np.ndarray:
    """All prefixes that anchor more than ``most`` windows in ``size`` bytes of text, sorted.

    Slices leave out prefixes with less than half of their share of ``most``. What
    is left out adds up to less than half, so the other half tells. Prefixes with
    fewer windows, but more than half of ``most``, may be among the result.
    """
    if size < 2 * most:  # a word and the space after it take two bytes
        return np.zeros(0, np.uint64)
    found = (
        documents.select("text").mapInArrow(partial(_frequent, most / 2 / size), "prefix long, windows long")
        .groupBy("prefix").agg(F.sum("windows").alias("windows")).where(F.col("windows") > most / 2).collect())
    return np.sort(np.array([r["prefix"] for r in found], np.int64).view(np.uint64))


def _suffixes(parts: int, crowded: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows grouped by anchored prefix, and repeats found within a slice of documents."""
    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("tag", pa.int32()), ("start", pa.int32()),
                        ("stop", pa.int32())] + [(x, pa.binary()) for x in [*_RUNS, "paths"]])
    for batch in slices(batches):
        batch = batch.take(pa.compute.sort_indices(batch, [("doc_id", "ascending"), ("tag", "ascending")]))
        ids, tags = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("doc_id", "tag"))
        texts = texts_of(batch.column("text"))
        words = words_of(texts)
        windows = np.maximum(np.diff(words.bounds) - WINDOW_WORDS + 1, 0)
        if not windows.sum():
            continue
        hashes = hashes_of(texts.data, words.starts, words.ends)
        start = ranges(words.bounds[:-1], windows)
        doc = np.repeat(np.arange(len(ids)), windows)
        at = start - words.bounds[doc]
        path = window_hashes(hashes, WINDOW_WORDS)[start]
        prefix = _anchors(window_hashes(hashes, PREFIX_WORDS), WINDOW_WORDS - PREFIX_WORDS + 1)[start]

        _, first, back = np.unique(path, return_index=True, return_inverse=True)
        origin = first[back]
        new = origin == np.arange(len(path))
        copied = ~new & ((ids[doc] != ids[doc[origin]]) | (tags[doc] != tags[doc[origin]]) | (at != at[origin]))
        entry, begin, stop = _spans(copied, at, doc)
        if len(entry):
            none = pa.nulls(len(entry), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array((ids[doc[entry]] % parts).astype(np.int32)), pa.array(ids[doc[entry]]), pa.array(tags[doc[entry]]),
                 pa.array(begin.astype(np.int32)), pa.array(stop.astype(np.int32)), *[none] * len(_KINDS)], schema=schema)

        kept = np.flatnonzero(new)
        fresh = np.ones(len(kept), bool)
        alone = np.isin(prefix[kept], crowded)
        fresh[1:] = alone[1:] | (np.diff(kept) > 1) | (np.diff(prefix[kept]) != 0) | (np.diff(doc[kept]) != 0)
        run = np.flatnonzero(fresh)
        length = np.diff(np.append(run, len(kept)))
        # The lowest of several hashes is itself low, so it is spread before it chooses a part.
        part = (mixed(np.where(alone[run], path[kept[run]], prefix[kept[run]])) >> np.uint64(32)).astype(np.int64) % parts
        order = np.argsort(part, kind="stable")
        run, length, part = run[order], length[order], part[order]
        code = path[kept][ranges(run, length)]
        first = kept[run]
        columns = [ids[doc[first]], tags[doc[first]], at[first].astype(np.int32), length.astype(np.int32)]
        edge = np.flatnonzero(np.diff(part, prepend=-1))
        after, codes = np.append(edge[1:], len(part)), np.concatenate([[0], np.cumsum(length)])
        packed = [pa.array([v[i:j].tobytes() for i, j in zip(edge, after, strict=True)], pa.binary()) for v in columns]
        packed.append(pa.array([code[codes[i] : codes[j]].tobytes() for i, j in zip(edge, after, strict=True)], pa.binary()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(part[edge].astype(np.int32)), pa.nulls(len(edge), pa.int64()),
             *[pa.nulls(len(edge), pa.int32())] * 3, *packed], schema=schema)


def _repeats(group: pd.DataFrame) -> pd.DataFrame:
    """Within one group of prefixes, the spans whose windows occur earlier."""
    found = group.loc[group["paths"].isna(), ["doc_id", "tag", "start", "stop"]]
    group = group.drop(index=found.index)
    doc, tag, place, length, path = (np.frombuffer(b"".join(group.pop(k)), kind) for k, kind in _KINDS.items())
    if not len(path):
        return found
    length = length.astype(np.int64)
    from_code = np.cumsum(length) - length
    order = np.lexsort([place, tag, doc])
    length = length[order]
    run = np.repeat(order, length)
    key = path[ranges(from_code[order], length)]
    at = ranges(place[order].astype(np.int64), length)
    by_path = np.argsort(key, kind="stable")
    ordered = key[by_path]
    head = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    origin = np.empty(len(key), np.int64)
    origin[by_path] = by_path[np.flatnonzero(head)][np.cumsum(head) - 1]
    copied = (doc[run] != doc[run[origin]]) | (tag[run] != tag[run[origin]]) | (at != at[origin])
    entry, start, stop = _spans(copied, at, run)
    more = pd.DataFrame({"doc_id": doc[run[entry]], "tag": tag[run[entry]], "start": start, "stop": stop})
    return pd.concat([found, more]) if len(found) else more


def _without(schema: pa.Schema, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the words of their spans taken out."""
    for batch in slices(batches):
        texts = texts_of(batch.column("text"))
        words = words_of(texts)
        removed, cleaned = [], []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            first, after = words.bounds[i], words.bounds[i + 1]
            covered = np.zeros(after - first + 1, np.int64)
            for span in spans or ():
                covered[span["start"]] += 1
                covered[span["stop"]] -= 1
            keep = np.flatnonzero(np.cumsum(covered)[:-1] == 0) + first
            removed.append(after - first - len(keep))
            cleaned.append(b" ".join([texts.data[a:b].tobytes() for a, b in zip(words.starts[keep], words.ends[keep], strict=True)]).decode())
        made = {"kept_words": pa.array(cleaned, pa.string()), "n_words": pa.array(np.diff(words.bounds)),
                "n_removed": pa.array(removed, pa.int64())}
        yield pa.RecordBatch.from_arrays(
            [made[f.name] if f.name in made else batch.column(f.name).cast(f.type) for f in schema], schema=schema)


def _tag() -> Column:
    """Tells rows apart that share a doc_id but not their text."""
    return F.xxhash64("text").bitwiseAND(0x7FFFFFFF).cast("int")


def without_repeats(documents: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Takes out words that lie in 20 consecutive words seen earlier.

    Earlier means in a document of smaller ``doc_id`` or further ahead in the
    same one; every window is judged on the given texts. Returns the columns of
    ``documents`` and three more: ``n_words``, ``n_removed`` and ``kept_words``,
    the remaining words joined by one space. Columns that already bear these
    names, or ``spans`` or ``tag``, are replaced or left out. A null text has no
    words. A row without doc_id counts as earlier than all others. Rows that
    repeat a row exactly are one document, so they lose nothing to each other.
    ``group_bytes`` of text are compared in one task.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    documents = documents.drop("n_words", "n_removed", "kept_words", "spans", "tag")
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    crowded = crowded_prefixes(documents, size, group_bytes // CROWDED_BYTES)
    spans = (
        documents.select(order.alias("doc_id"), _tag().alias("tag"), "text")
        .mapInArrow(partial(_suffixes, size // group_bytes + 1, crowded), _SENT)
        .groupBy("part").applyInPandas(_repeats, _SPAN))
    spans = saved(spans.groupBy("doc_id", "tag").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))

    rows = documents.withColumns({"_order": order, "tag": _tag()}).join(
        spans.withColumnRenamed("doc_id", "_order"), ["_order", "tag"], "left").drop("_order", "tag")
    out = StructType(list(documents.schema)).add("n_words", LongType()).add("n_removed", LongType()).add("kept_words", "string")
    return rows.mapInArrow(partial(_without, to_arrow_schema(out)), out)


def repeated_span_removal(spark: SparkSession, path: str) -> DataFrame:
    """Per document of ``path``: its words, those removed as repeats, and a digest of the rest."""
    return without_repeats(spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256"))
