"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the
same byte, the text falls into groups that neither crosses. To find them, every
token points to the overlapping token that reaches farthest right. Following the
pointers leads from each token to the last one of its group. All tokens of a batch
do so at once by doubling: each pointer is replaced by its target's pointer until
none changes, after as many steps as the longest chain's length has binary digits.

Pairs of ids whose tokens overlap are counted over the corpus, by documents. The
commonest pairs, of bounded number, are handed to the tasks; the rest is joined.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planilla.llm.storage import saved
from planilla.llm.tokens import REMEMBERED, default_tokenizer, encoder
from planilla.llm.words import Texts, hashes_of, ranges, slices, texts_of

#: Pairs whose counts are handed to every task, at most; 12 bytes each.
COMMON_PAIRS = 1_000_000
#: Text bytes aligned at once; their tokens, links and written groups take some 100 times as much memory.
ALIGNED_BYTES = 512 << 10
#: Distinct pairs that a task adds up before it passes them on.
HELD_PAIRS = 4_000_000

_SPACE = 0x20


def default_pieces() -> str:
    """The 32,000-piece vocabulary in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """Encodes texts with a sentencepiece model and remembers the pieces of words.

    No piece of a byte-fallback BPE vocabulary has a space after another
    character, so a text may be cut before each space that follows one. Texts
    have to begin with a space, which the library would add.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        names = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("this vocabulary joins words, so texts cannot be cut at spaces")
        #: The bytes that each piece stands for.
        self.bytes = [
            bytes([int(name[3:5], 16)]) if self.library.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.width = np.array([len(b) for b in self.bytes], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids begin (with the last end).

        A word that the pieces do not give back byte by byte has the id -1.
        """
        data = texts.data
        cut = data == _SPACE
        cut[1:] &= data[:-1] != _SPACE
        begin = texts.offsets[:-1]
        cut[begin[begin < texts.offsets[1:]]] = True
        starts = np.flatnonzero(cut)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(texts.offsets), np.int64)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        ends = np.append(starts[1:], len(data))
        words, first, back = np.unique(hashes_of(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, words)
        new = np.ones(len(words), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != words[inside]
        if new.any():
            known = [data[starts[i] : ends[i]].tobytes() for i in first[new]]
            found = self.library.encode([w[1:].decode() for w in known], num_threads=1)
            # A lone space is an empty text to the library.
            found = [ids if b"".join(map(self.bytes.__getitem__, ids)) == w else self._alone(w) for w, ids in zip(known, found, strict=True)]
            counts = np.array([len(ids) for ids in found], np.int64)
            places = len(self.ids) + np.cumsum(counts) - counts
            self.ids = np.concatenate([self.ids, np.array([i for ids in found for i in ids], np.int32)])
            self.hashes, self.places, self.counts = (
                np.insert(a, at[new], b) for a, b in ((self.hashes, words[new]), (self.places, places), (self.counts, counts)))
            at = at + np.cumsum(new) - new
        counts = self.counts[at][back]
        ids = self.ids[ranges(self.places[at][back], counts)]
        ahead = np.concatenate([[0], np.cumsum(counts)])
        return ids, ahead[np.searchsorted(starts, texts.offsets)]

    def _alone(self, word: bytes) -> list[int]:
        if word != b" ":
            return [-1]
        # Behind a letter, the space is the same piece that it is at the end of a text.
        return self.library.encode("a ", num_threads=1)[1:]


@lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    """The worker's encoder for a sentencepiece model."""
    return Pieces(path)


class Tokens(NamedTuple):
    """Ids, the byte at which each token ends, and each text's range of tokens."""

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def spaced(texts: Texts) -> Texts:
    """Each text that is not empty with a space in front."""
    filled = np.diff(texts.offsets) > 0
    return Texts(np.insert(texts.data, texts.offsets[:-1][filled], _SPACE), texts.offsets + np.concatenate([[0], np.cumsum(filled)]))


def tokens_of(texts: Texts, first: str, second: str) -> tuple[Tokens, Tokens]:
    """The tokens of both tokenizers for texts that begin with a space; none where bytes are lost."""
    a, b = encoder(first), pieces(second)
    (ids_a, bounds_a), (ids_b, bounds_b) = a.encode(texts), b.encode(texts)
    length = np.diff(texts.offsets)

    def total(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])

    lost = total(ids_b < 0, bounds_b) > 0
    lost |= (total(b.width[ids_b], bounds_b) != length) | (total(a.width[ids_a], bounds_a) != length)
    out = []
    for ids, bounds, width in ((ids_a, bounds_a, a.width), (ids_b, bounds_b, b.width)):
        keep = ~np.repeat(lost, np.diff(bounds))
        count = np.where(lost, 0, np.diff(bounds))
        out.append(Tokens(ids[keep].astype(np.int64), np.cumsum(width[ids[keep]]), np.concatenate([[0], np.cumsum(count)])))
    return out[0], out[1]


def terminals(a: Tokens, b: Tokens) -> np.ndarray:
    """For each token, those of ``a`` before those of ``b``, the last token of its group.

    A token points to the one that covers its last byte on the other side, which
    reaches at least as far. Of two that end together, the one of ``b`` is last.
    """
    n = len(a.ids)
    to_b = n + np.searchsorted(b.ends, a.ends)
    to_a = np.searchsorted(a.ends, b.ends)
    here = n + np.arange(len(b.ids))
    follow = np.concatenate([to_b, np.where(a.ends[to_a] == b.ends, here, to_a) if n else here])
    while True:
        further = follow[follow]
        if np.array_equal(further, follow):
            return follow
        follow = further


def overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of overlapping tokens, by their places."""
    begin = np.concatenate([[0], a.ends[:-1]])
    first, last = np.searchsorted(b.ends, begin, "right"), np.searchsorted(b.ends, a.ends)
    count = last - first + 1
    return np.repeat(np.arange(len(a.ids)), count), ranges(first, count)


def written_groups(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray, names: list[np.ndarray]) -> np.ndarray:
    """Each token's id and the mark after it, in the order ``a1,a2|b1;a3|b2``."""
    groups = int(group_b[-1]) + 1 if len(group_b) else 0
    until_a, until_b = (np.concatenate([[0], np.cumsum(np.bincount(g, minlength=groups))]) for g in (group_a, group_b))
    out = np.empty(len(a.ids) + len(b.ids), object)
    place_a = np.arange(len(a.ids)) + until_b[group_a]
    place_b = np.arange(len(b.ids)) + until_a[group_b + 1]
    more_a, more_b = (np.append(g[1:] == g[:-1], False)[: len(g)] for g in (group_a, group_b))
    out[place_a] = np.where(more_a, names[0][a.ids], names[1][a.ids])
    out[place_b] = np.where(more_b, names[0][b.ids], names[2][b.ids])
    return out


@lru_cache(maxsize=1)
def _names(count: int) -> list[np.ndarray]:
    return [np.array([f"{i}{mark}" for i in range(count)], object) for mark in ",|;"]


_ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary")


def _align(first: str, second: str, written: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=ALIGNED_BYTES):
        texts = spaced(texts_of(batch.column("text")))
        a, b = tokens_of(texts, first, second)
        last = terminals(a, b)
        ends, group = np.unique(last, return_inverse=True)
        group_a, group_b = group[: len(a.ids)], group[len(a.ids) :]
        text_of_b = np.repeat(np.arange(batch.num_rows), np.diff(b.bounds))
        n_groups = np.bincount(text_of_b[ends - len(a.ids)], minlength=batch.num_rows)
        from_a, to_b = overlaps(a, b)
        text = np.repeat(np.arange(batch.num_rows), np.diff(a.bounds))[from_a]
        # One number for text, first and second id: each of the three keeps its own bits.
        keys = (text.astype(np.uint64) << np.uint64(32)) | (a.ids[from_a] * len(pieces(second).bytes) + b.ids[to_b]).astype(np.uint64)
        distinct, times = np.unique(keys, return_counts=True)
        bounds = np.searchsorted(distinct, np.arange(batch.num_rows + 1, dtype=np.uint64) << np.uint64(32))
        names = _names(max(len(encoder(first).width), len(pieces(second).bytes)))
        marks = written_groups(a, b, group_a, group_b, names)
        digests, lines = [], []
        for i in range(batch.num_rows):
            line = "".join(marks[a.bounds[i] + b.bounds[i] : a.bounds[i + 1] + b.bounds[i + 1]].tolist())[:-1]
            digests.append(hashlib.sha256(line.encode()).hexdigest() if line else "")
            lines.append(line)
        low, count = distinct.astype("<u4"), times.astype("<u4")
        columns = [
            batch.column("doc_id"), pa.array(np.diff(a.bounds)), pa.array(np.diff(b.bounds)), pa.array(n_groups),
            pa.array(np.bincount(text, minlength=batch.num_rows)), pa.array(digests, pa.string()),
            *[pa.array([x[p:q].tobytes() for p, q in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()) for x in (low, count)]]
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"]
        if written:
            columns, names = [*columns, pa.array(lines, pa.string())], [*names, "groups"]
        yield pa.RecordBatch.from_arrays(columns, names)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a task hold each pair."""
    pairs, counts, waiting, size = np.zeros(0, np.uint32), np.zeros(0, np.int64), [], 0

    def added() -> tuple[np.ndarray, np.ndarray]:
        new, n = np.unique(np.concatenate(waiting), return_counts=True)
        every, back = np.unique(np.concatenate([pairs, new]), return_inverse=True)
        return every, np.bincount(back, np.concatenate([counts, n]), len(every)).astype(np.int64)

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "count"])

    for batch in batches:
        for x in batch.column("pairs").to_pylist():
            waiting.append(np.frombuffer(x, "<u4"))
            size += len(waiting[-1])
            if size > HELD_PAIRS:
                pairs, counts = added()
                waiting, size = [], 0
                if len(pairs) > HELD_PAIRS:
                    yield out()
                    pairs, counts = pairs[:0], counts[:0]
    if waiting:
        pairs, counts = added()
    if len(pairs):
        yield out()


def _look_up(pairs: np.ndarray, counts: np.ndarray, best: np.ndarray, width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the links with a common pair, and the other pairs with their links."""
    for batch in batches:
        sums, bests, rest = [], [], []
        for p, t in zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist(), strict=True):
            mine, times = np.frombuffer(p, "<u4"), np.frombuffer(t, "<u4").astype(np.int64)
            at = np.minimum(np.searchsorted(pairs, mine), max(len(pairs) - 1, 0))
            known = pairs[at] == mine if len(pairs) else np.zeros(len(mine), bool)
            count = counts[at[known]]
            sums.append(int((count * times[known]).sum()))
            bests.append(int(times[known][count == best[mine[known] // width]].sum()))
            rest.append([{"pair": x, "n": n} for x, n in zip(mine[~known].tolist(), times[~known].tolist(), strict=True)])
        kind = pa.list_(pa.struct([("pair", pa.int64()), ("n", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(bests, pa.int64()), pa.array(sums, pa.int64()), pa.array(rest, kind)],
            ["row", "n_best", "count_sum", "rest"])


def common_pairs(counts: DataFrame, wanted: int) -> DataFrame:
    """The pairs above the lowest power of two that leaves ``wanted`` of them at most."""
    power = F.floor(F.log2("count")).cast("int")
    least, total = 64, 0
    for r in counts.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():  # 64 rows at most
        total += r["count"]
        if total > wanted:
            break
        least = r["power"]
    return counts.where(power >= least)


def alignments(
    documents: DataFrame, first: str | None = None, second: str | None = None, groups: bool = False, common: int = COMMON_PAIRS
) -> DataFrame:
    """How the tokens of two tokenizers align in each text.

    ``first`` is a byte-level vocabulary of the tokenizers library, which gets
    the text with a space in front; ``second`` is a sentencepiece model, which adds
    one. Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens of each), ``n_groups``
    (stretches between common ends), ``n_links`` (overlapping pairs of tokens),
    ``n_best`` (links whose pair of ids is the commonest of its first id in the
    corpus, ties included), ``count_sum`` (over the links, how many documents
    hold the pair) and ``groups_sha256``, the digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``. With ``groups`` that text is returned as well.

    Texts that are null or empty, or from which a tokenizer loses bytes, have no
    tokens: zeros and empty strings. Special tokens' names in a text are
    plain text. Repeated rows count as often as they occur; an empty table
    gives no rows; other columns play no part. One text is handled whole, at
    some 100 times its size in memory.
    """
    first, second = first or default_tokenizer(), second or default_pieces()
    shown = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    written = ["groups_sha256", *(["groups"] if groups else [])]
    aligned = saved(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(partial(_align, first, second, groups), _ALIGNED + (", groups string" if groups else ""))
        .withColumn("row", F.monotonically_increasing_id()))
    counts = saved(aligned.select("pairs").mapInArrow(_count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")))
    width = pieces(second).library.get_piece_size()
    best_of = counts.groupBy(F.floor(F.col("pair") / width).cast("int").alias("a")).agg(F.max("count").alias("best"))
    known = best_of.toPandas()  # a row per id of the first vocabulary, at most
    best = np.zeros(len(encoder(first).width), np.int64)
    best[known["a"].to_numpy(int)] = known["best"].to_numpy(np.int64)
    often = common_pairs(counts, common)
    table = often.orderBy("pair").toPandas()
    found = saved(aligned.select("row", "pairs", "times").mapInArrow(
        partial(_look_up, table["pair"].to_numpy(np.uint32), table["count"].to_numpy(np.int64), best, width),
        "row long, n_best long, count_sum long, rest array<struct<pair: long, n: long>>"))
    rest = (
        found.select("row", F.explode("rest").alias("r")).select("row", "r.*").join(counts, "pair")
        .join(F.broadcast(best_of), F.floor(F.col("pair") / width).cast("int") == F.col("a"))
        .select("row", F.when(F.col("count") == F.col("best"), F.col("n")).otherwise(0).alias("n_best"), (F.col("count") * F.col("n")).alias("count_sum")))
    sums = found.drop("rest").unionByName(rest).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(sums, "row").select(*shown, "n_best", "count_sum", *written)


def token_alignment(spark: SparkSession, path: str) -> DataFrame:
    """How two public tokenizers align in every document of ``path``."""
    return alignments(spark.read.parquet(f"{path}/documents.parquet"))
