"""Near-duplicate documents by SetSketch registers.

A document's set holds its distinct runs of a few words. Each set gets a row of
registers: the minimum of one exponential variable per member, cut to powers of
a base close to one. Equal registers are as likely as the sets are similar, so
documents that agree on a band of registers become candidates. The likelihood
of both register rows, given the set sizes, estimates a candidate pair's
similarity, and the full sets decide.

Documents with equal sets are one class from the start. A bucket of many
classes never expands into all of its pairs: first every member is compared
with the bucket's most central member and with its own nearest one; pairs that
could still join two different components follow afterwards. Longer register
rows, made for members of such buckets only, tell which of these are worth it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planilla.llm.components import components
from planilla.llm.storage import saved, small
from planilla.llm.words import LOWER, Texts, hashes_of, mixed, slices, texts_of, window_hashes, words_of

#: Words of a run, unless a caller asks for another length.
SHINGLE_WORDS = 4
#: Sets are linked if 100 * shared members >= SIMILAR_PERCENT * all members.
SIMILAR_PERCENT = 80

#: Registers, and bands of the first ones with the registers in each. At a
#: similarity of 0.8 a pair shares no band once in 20 million cases.
REGISTERS, BANDS, BAND = 240, 32, 4
#: Registers of the longer rows.
FINE_REGISTERS = 1024
#: Base and rate of the registers' exponential scale.
BASE, RATE = 1.001, 20.0
#: Estimates below this are dropped: over four standard deviations under the threshold.
LEAST_ESTIMATE, LEAST_FINE_ESTIMATE = 0.69, 0.745
#: Partners tried first for each member that is still apart from others in its bucket.
FIRST_PARTNERS = 8
#: Members of a bucket compared within one task; larger buckets are dealt out in pairs of blocks.
BLOCK = 8192
#: Shingles that such members have together, on average.
BLOCK_SHINGLES = 4_000_000

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 2**32, FINE_REGISTERS, dtype=np.uint32) | np.uint32(1)
_TERMS = _random.integers(0, 2**32, FINE_REGISTERS, dtype=np.uint32)


def shingle_sets(texts: Texts, length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of ``length`` words, A-Z lower-cased.

    A text of fewer words gives one hash of them all, a text without words none.
    """
    texts = Texts(LOWER[texts.data], texts.offsets)
    words = words_of(texts)
    hashes = hashes_of(texts.data, words.starts, words.ends)
    runs = window_hashes(hashes, length)
    for first, after in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if after - first >= length:
            yield np.unique(runs[first : after - length + 1])
        else:
            yield window_hashes(hashes[first:after], int(after - first)) if after > first else hashes[:0]


def _smallest(members: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """Per register, the smallest of the members' uniform variables."""
    low = np.full(registers, 2**32 - 1, np.uint32)
    short = (members >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 8192):
        some = np.multiply.outer(_FACTORS[:registers], short[i : i + 8192])
        some += _TERMS[:registers, None]
        np.minimum(low, some.min(axis=1), out=low)
    return low


def registers_of(smallest: np.ndarray) -> np.ndarray:
    """Registers from uniform minima: exponential minima on a logarithmic scale."""
    minima = -np.log1p(-(smallest + 0.5) / 2**32)
    return np.clip(1 + np.floor(np.log(RATE / minima) / np.log(BASE)), 0, 65535).astype(np.uint16)


def _sketch(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, names, low = [], [], []
        for members in shingle_sets(texts_of(batch.column("text")), length):
            sizes.append(len(members))
            names.append(hashlib.blake2b(members.tobytes(), digest_size=16).digest())
            low.append(_smallest(members))
        rows = registers_of(np.array(low))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
             pa.array([x.tobytes() for x in rows], pa.binary())],
            ["doc_id", "n_shingles", "set_id", "registers"])


def _fine_sketch(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longer register row of each text, and its set with its size."""
    for batch in slices(batches):
        sets = list(shingle_sets(texts_of(batch.column("text")), length))
        rows = registers_of(np.array([_smallest(members, FINE_REGISTERS) for members in sets]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(members) for members in sets], pa.int64()),
             pa.array([x.tobytes() for x in rows], pa.binary()), pa.array([members.tobytes() for members in sets], pa.binary())],
            ["rep", "n_shingles", "fine", "shingles"])


def _matrix(registers: pd.Series, width: int = REGISTERS) -> np.ndarray:
    return np.frombuffer(b"".join(registers), np.uint16).reshape(-1, width)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = _matrix(batch.column("registers").to_pylist())
        keys = np.ascontiguousarray(rows[:, : BANDS * BAND]).view(np.uint64).reshape(-1, BANDS)
        keys = mixed(mixed(keys) + np.arange(1, BANDS + 1, dtype=np.uint64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(batch.column("rep").to_numpy(), BANDS)),
             pa.array(np.repeat(batch.column("n_shingles").to_numpy(), BANDS))], ["bucket", "rep", "n_shingles"])


def estimated(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most likely similarity of pairs of sets, from registers and set sizes."""
    share = size_a / (size_a + size_b)
    more, fewer = (a > b).sum(axis=1), (a < b).sum(axis=1)
    same = a.shape[1] - more - fewer

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    def likelihood(j: np.ndarray) -> np.ndarray:
        up, down = chance(share - (1 - share) * j), chance(1 - share - share * j)
        return more * np.log(up) + fewer * np.log(down) + same * np.log(np.clip(1 - up - down, 1e-12, 1))

    low, high = np.zeros(len(share)), np.minimum(share / (1 - share), (1 - share) / share)
    for _ in range(30):  # the likelihood has one peak
        third = (high - low) / 3
        left = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(left, low + third, low), np.where(left, high, high - third)
    return (low + high) / 2


def _agreement(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For blocks of members, how many registers each shares with every member."""
    columns = np.ascontiguousarray(rows.T)
    step = max(1, (8 << 20) // len(rows))
    for first in range(0, len(rows), step):
        same = np.zeros((len(rows[first : first + step]), len(rows)), np.uint8)
        for column in columns:
            same += column[first : first + step, None] == column
        yield first, same


_PAIR = "a long, b long"


def _central_pairs(group: pd.DataFrame) -> pd.DataFrame:
    """Pairs of each member with the most central one, or else with its nearest."""
    rows, reps, least = _matrix(group["registers"]), group["rep"].to_numpy(), LEAST_ESTIMATE * REGISTERS
    middle = np.median(np.sort(rows, axis=0), axis=0)
    centre = int((rows == middle).sum(axis=1).argmax())
    to_centre = (rows == rows[centre]).sum(axis=1)
    nearest, near = np.zeros(len(rows), int), np.zeros(len(rows), int)
    for first, same in _agreement(rows):
        here = np.arange(len(same))
        same[here, first + here] = 0
        nearest[first + here], near[first + here] = same.argmax(axis=1), same.max(axis=1)
    sure = to_centre >= 0.88 * REGISTERS
    one, two = np.flatnonzero(to_centre >= least), np.flatnonzero(~sure & (near >= least))
    a = np.concatenate([reps[one], reps[two]])
    b = np.concatenate([np.full(len(one), reps[centre]), reps[nearest[two]]])
    return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)})[a != b].drop_duplicates()


def _first_pairs(partners: int, group: pd.DataFrame) -> pd.DataFrame:
    """The likeliest partners of each member outside the bucket's largest component."""
    rows, reps, part = _matrix(group["registers"]), group["rep"].to_numpy(), group["component"].to_numpy()
    found = [np.zeros((0, 2), np.int64)]
    if (part != part[0]).any():
        names, count = np.unique(part, return_counts=True)
        for first, same in _agreement(rows):
            here = np.flatnonzero(part[first : first + len(same)] != names[count.argmax()])
            other = np.where(part[first + here][:, None] == part, 0, same[here])
            best = np.argsort(-other.astype(np.int16), axis=1)[:, :partners]
            i, j = np.repeat(first + here, best.shape[1]), best.ravel()
            keep = np.take_along_axis(other, best, axis=1).ravel() >= LEAST_ESTIMATE * REGISTERS
            a, b = reps[i[keep]], reps[j[keep]]
            found.append(np.stack([np.maximum(a, b), np.minimum(a, b)], axis=1))
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def _open_links(group: pd.DataFrame) -> pd.DataFrame:
    """Links that join components which the bucket's members still belong to.

    All pairs that the registers allow are looked at, and their full sets decide.
    Components grow together on the way, so there are fewer links than members.
    """
    rows, reps, part = _matrix(group["registers"]), group["rep"].to_numpy(), group["component"].to_numpy()
    found = []
    if (part != part[0]).any():
        fine, size = _matrix(group["fine"], FINE_REGISTERS), group["n_shingles"].to_numpy(float)
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        head = {p: p for p in part.tolist()}

        def top(x: int) -> int:
            while head[x] != x:
                head[x] = x = head[head[x]]
            return x

        for first, same in _agreement(rows):
            i, j = np.nonzero(same >= LEAST_ESTIMATE * REGISTERS)
            i += first
            keep = (part[i] != part[j]) & (reps[i] > reps[j])
            i, j = i[keep], j[keep]
            for at in range(0, len(i), BLOCK):
                a, b = i[at : at + BLOCK], j[at : at + BLOCK]
                near = estimated(fine[a], fine[b], size[a], size[b]) >= LEAST_FINE_ESTIMATE
                for x, y in zip(a[near].tolist(), b[near].tolist(), strict=True):
                    one, other = top(int(part[x])), top(int(part[y]))
                    if one != other and _alike(sets[x], sets[y]):
                        head[one] = other
                        found.append((reps[x], reps[y]))
    return pd.DataFrame(np.array(found, np.int64).reshape(-1, 2), columns=["a", "b"])


def _alike(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two full sets are similar enough for a link."""
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= SIMILAR_PERCENT * (len(one) + len(other) - shared)


def _likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        if len(pairs):
            guess = estimated(_matrix(pairs["registers_a"]), _matrix(pairs["registers_b"]),
                              pairs["size_a"].to_numpy(float), pairs["size_b"].to_numpy(float))
            yield pairs.loc[guess >= LEAST_ESTIMATE, ["a", "b"]]


def _similar(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(iter([whole]), "text_a", 1 << 20):
            sets = zip(shingle_sets(texts_of(batch.column("text_a")), length),
                       shingle_sets(texts_of(batch.column("text_b")), length), strict=True)
            linked = [_alike(one, other) for one, other in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _confirmed(length: int, pairs: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    size = classes.select("rep", F.col("n_shingles").alias("size"), "registers")
    likely = saved(
        pairs.distinct().join(size.toDF("a", "size_a", "registers_a"), "a")
        .join(size.toDF("b", "size_b", "registers_b"), "b")
        .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * SIMILAR_PERCENT)
        .mapInPandas(_likely, _PAIR))
    texts = documents.toDF("rep", "text")
    return saved(
        likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(partial(_similar, length), _PAIR))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Groups documents that share at least 80% of their runs of ``shingle_words`` words.

    Reads ``doc_id`` (an integer) and ``text``; other columns play no part.
    Returns, per row, ``doc_id``, ``n_shingles`` (the set's size),
    ``component_id`` (the smallest doc_id reachable over links, its own
    included) and ``kept`` (whether that is this document). A null text, or one
    without words, has an empty set and is linked with nothing. A repeated row
    is a copy like any other and stays in the result. A row without doc_id is
    returned with a null component and kept.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = saved(documents.mapInArrow(
        partial(_sketch, shingle_words), "doc_id long, n_shingles long, set_id binary, registers binary"))
    classes = saved(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
        .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"),
             F.first("registers").alias("registers")))

    members = classes.select("rep", "n_shingles", "registers").mapInArrow(_bands, "bucket long, rep long, n_shingles long")
    buckets = saved(
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.sum("n_shingles").alias("weight"), F.min("rep").alias("b"), F.max("rep").alias("a"),
             F.bit_xor(F.xxhash64("rep")).alias("members"))
        .where("size > 1"))
    # Buckets with the same members, in other bands, say nothing new.
    crowded = buckets.where("size > 2").groupBy("size", "a", "b", "members").agg(
        F.min("bucket").alias("bucket"), F.first("weight").alias("weight"))
    blocks = F.greatest(F.ceil(F.col("size") / BLOCK), F.ceil(F.col("weight") / BLOCK_SHINGLES))
    own = F.pmod(F.xxhash64("rep"), blocks)
    crowds = saved(
        members.select("bucket", "rep").join(crowded.select("bucket", "size", "weight"), "bucket")
        .select("bucket", "rep", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("bucket", "rep", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .join(classes.select("rep", "registers"), "rep"))
    block = ["bucket", "i", "j"]
    pairs = buckets.where("size = 2").select("a", "b").union(
        crowds.groupBy(*block).applyInPandas(_central_pairs, _PAIR))

    pairs = saved(pairs.distinct())
    involved = saved(
        documents.join(
            small(saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
                        .union(crowds.select("rep")).distinct())), "doc_id", "left_semi")
        .distinct())
    links = _confirmed(shingle_words, pairs, classes, involved)
    parts = components(links)
    for last in () if crowds.isEmpty() else (False, True):
        component = F.coalesce("component", "rep")
        now = crowds.join(parts.withColumnRenamed("node", "rep"), "rep", "left").withColumn("component", component)
        # A bucket whose members are all in one component has nothing left to join.
        undecided = now.groupBy(*block).agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
        placed = saved(now.join(undecided.select(*block), block, "left_semi"))
        if last:
            full = involved.join(placed.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi").mapInArrow(
                partial(_fine_sketch, shingle_words), "rep long, n_shingles long, fine binary, shingles binary")
            more = saved(placed.join(full, "rep").groupBy(*block).applyInPandas(_open_links, _PAIR))
        else:
            rest = placed.groupBy(*block).applyInPandas(partial(_first_pairs, FIRST_PARTNERS), _PAIR)
            more = _confirmed(shingle_words, saved(rest.distinct().join(pairs, ["a", "b"], "left_anti")), classes, involved)
        if not more.isEmpty():
            links = links.union(more)
            parts = components(links)

    of_class = classes.select("set_id", "rep").join(parts.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_id", F.coalesce("component", "rep").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        sketches.drop("registers").join(of_class, "set_id", "left")
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
        .select("doc_id", "n_shingles", "component_id",
                F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """Every document of ``path`` with its group of near duplicates."""
    return near_duplicates(spark.read.parquet(f"{path}/documents.parquet"))
