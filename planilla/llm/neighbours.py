"""Approximate nearest neighbours along shifted Hilbert curves.

Each of several curves orders all vectors by the Hilbert key of a projection of
their own, moved by a random shift. The orders are numbered over range
partitions and cut into windows. A query is compared with the windows around its
own place on every curve, and the best of all are kept. How far it looks along a
curve is measured: for some of the queries the true neighbours are found among
all vectors, and the reach is the shortest one that holds enough of them. On
vectors that form groups a search reads a small share of the table; the less
structure there is, the larger the share that the same recall takes. Equal vectors
are one point of the index, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planilla.llm.hilbert import hilbert_keys
from planilla.llm.storage import saved, small
from planilla.operators.numbering import number_within

#: Curves, vectors in a window, and queries that one task compares with a window.
CURVES, WINDOW, QUERIES = 8, 1024, 2048
#: Coordinates of a projection and bits of each.
AXES, BITS = 12, 5
#: Share of true neighbours to be found, and queries on which it is measured. The share is
#: above 0.9 by more than what the choice of queries can make out.
RECALL, MEASURED = 0.95, 200
#: Vectors from which the grid's position and size are taken, at most.
SAMPLE = 4096


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        vector, lambda x: x != 0)


def _keys(turns: np.ndarray, low: np.ndarray, cell: np.ndarray, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each point's place on every curve."""
    for batch in batches:
        vectors = np.array(batch["vector"].tolist(), float).reshape(len(batch), -1)
        for curve, turn in enumerate(turns):
            cells = np.clip((vectors @ turn - low[curve]) / cell[curve], 0, (1 << BITS) - 1)
            yield pd.DataFrame({"curve": curve, "key": hilbert_keys(cells, BITS), "point": batch["point"]})


def _nearest(k: int, group: pd.DataFrame) -> pd.DataFrame:
    """The ``k`` points of a window that are nearest to each query that looks into it.

    Matrix products choose who is near enough; the distances of those are then
    taken from the differences of the vectors, which is exact also for near copies.
    """
    asks = group["asks"].to_numpy(bool)
    names = group["point"].to_numpy()
    if asks.all() or not asks.any():
        return pd.DataFrame({"query": names[:0], "point": names[:0], "score": np.zeros(0)})
    points, queries = (np.array(group.loc[x, "vector"].tolist(), float) for x in (~asks, asks))
    squares, own = (points**2).sum(axis=1), (queries**2).sum(axis=1)[:, None]
    rough = own + squares - 2 * queries @ points.T
    last = min(k, len(points)) - 1
    limit = np.partition(rough, last, axis=1)[:, [last]]
    query, point = np.nonzero(rough <= limit + 1e-12 * (own + squares))
    distance = np.sqrt(((points[point] - queries[query]) ** 2).sum(axis=1))
    found = names[~asks][point]
    order = np.lexsort([found, distance, query])
    query = query[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    order = order[best]
    return pd.DataFrame({"query": names[asks][query[best]], "point": found[order], "score": distance[order]})


def _true_nearest(k: int, queries: pd.DataFrame, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The ``k`` points of each batch that are nearest to each of ``queries``."""
    for batch in batches:
        yield _nearest(k, pd.concat([batch.assign(asks=False), queries.assign(asks=True)], ignore_index=True))


def _placed(points: DataFrame, length: int, curves: int) -> DataFrame:
    """Where each point lies on every curve: ``curve``, ``point`` and ``at``, counted from 0."""
    sample = np.array([r["vector"] for r in points.orderBy(F.xxhash64("point"), "point").limit(SAMPLE).select("vector").collect()], float)
    sample = sample.reshape(len(sample), length)
    random = np.random.default_rng(7)
    turns = random.normal(size=(curves, length, AXES)) / np.sqrt(length)
    middle, spread = np.zeros((curves, AXES)), np.ones((curves, AXES))
    if len(sample):
        seen = np.einsum("nd,cda->cna", sample, turns)
        middle, spread = seen.mean(axis=1), seen.std(axis=1) + 1e-9
    cell = 8 * spread / (1 << BITS)  # the grid is wider than the points, so that it can be shifted
    low = middle - spread * (3 + 2 * random.random((curves, AXES)))
    places = points.select("point", "vector").mapInPandas(partial(_keys, turns, low, cell), "curve int, key long, point long")
    return saved(number_within(places, "curve", ["key", "point"], "at").select("curve", "point", (F.col("at") - 1).alias("at")))


def _reach(points: DataFrame, placed: DataFrame, asked: DataFrame, k: int, recall: float) -> int:
    """How many places to each side hold a share of ``recall`` of the true neighbours of some queries."""
    some = asked.select(F.col("query").alias("point")).distinct().orderBy(F.xxhash64("point")).limit(MEASURED)
    queries = points.select("point", "vector").join(F.broadcast(some), "point").toPandas()
    best = Window.partitionBy("query").orderBy("score", "point")
    true = (
        points.select("point", "vector").mapInPandas(partial(_true_nearest, k + 1, queries), "query long, point long, score double")
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).where("query <> point").select("query", "point"))
    true = F.broadcast(saved(true))
    away = (
        placed.join(true, "point").select("curve", "query", "point", F.col("at").alias("there"))
        .join(placed.join(F.broadcast(some), "point").select("curve", F.col("point").alias("query"), "at"), ["curve", "query"])
        .groupBy("query", "point").agg(F.min(F.abs(F.col("at") - F.col("there"))).alias("away")).toPandas()["away"])
    return int(np.quantile(away, recall, method="higher")) if len(away) else 0


def _searches(placed: DataFrame, asked: DataFrame, reach: int, last: int, window: int) -> DataFrame:
    """Points and queries by ``curve``, ``window`` and ``part``: each query beside every point of the windows in its reach.

    Places run from 0 to ``last``. Where more than QUERIES queries look into a
    window, they are dealt out over several parts, each with the points of that
    window. Windows that no query looks into are left out.
    """

    def window_at(place: Column) -> Column:
        return F.floor(place / window).cast("long")

    near = F.sequence(window_at(F.greatest(F.lit(0), F.col("at") - reach)), window_at(F.least(F.lit(last), F.col("at") + reach)))
    asking = saved(
        placed.join(asked.select(F.col("query").alias("point")).distinct(), "point", "left_semi")
        .select("curve", "point", F.explode(near).alias("window")))
    parts = saved(asking.groupBy("curve", "window").agg(F.ceil(F.count("*") / QUERIES).cast("long").alias("parts")))
    asking = asking.join(small(parts), ["curve", "window"]).select(
        "curve", "window", F.pmod(F.xxhash64("point"), "parts").alias("part"), "point", F.lit(True).alias("asks"))
    searched = placed.withColumn("window", window_at(F.col("at"))).join(small(parts), ["curve", "window"]).select(
        "curve", "window", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "point", F.lit(False).alias("asks"))
    return searched.unionByName(asking)


def nearest(vectors: DataFrame, queries: Column, k: int = 10, curves: int = CURVES, window: int = WINDOW,
            recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other vectors found for each row that ``queries`` selects.

    Reads ``vec_id`` and ``embedding``; other columns may have any name. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean
    distance in double precision; of equally near vectors the smaller id comes
    first. ``recall`` is the share of true neighbours to be found; with 1 every
    vector is searched and the result is exact. Rows without id and vectors
    that are null, zero or hold null or non-finite components take no part, nor
    do those of another length than most. A repeated row counts once. An empty
    table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"),
                          queries.alias("asks")).where("vec_id is not null").where(_usable(F.col("vector")))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = saved(rows.where(F.size("vector") == (length["n"] if length else 0)).distinct())

    # Of equal vectors, a result can only show the k + 1 smallest ids.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = saved(
        rows.select("vec_id", "vector", place.alias("place")).where(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.min("vec_id").alias("point"), F.collect_set("vec_id").alias("ids")))
    asked = saved(rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").join(points, "vector")
                  .select("query_id", F.col("point").alias("query")))

    exact = recall >= 1
    curves = 1 if exact else curves
    placed = _placed(points, length["n"] if length else 1, curves)
    last = points.count() - 1
    reach = last if exact else _reach(points, placed, asked, k, recall)
    found = (
        _searches(placed, asked, reach, last, window).join(points.select("point", "vector"), "point")
        .groupBy("curve", "window", "part").applyInPandas(partial(_nearest, k + 1), "query long, point long, score double")
        .distinct())

    best = Window.partitionBy("query").orderBy("score", "point")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    shown = asked.join(found, "query").join(points.select("point", "ids"), "point").select(
        "query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return shown.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, path: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding of ``path``, by id."""
    return nearest(spark.read.parquet(f"{path}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
