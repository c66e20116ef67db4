"""Classifiers by held-out accuracy, archives by round trip, neighbours by brute force."""

import hashlib
import math
import os

import numpy as np
import pytest
from planilla.llm import languages, neighbours, quality, toxicity, warc
from pyspark.sql import functions as F


def _tables(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    return spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/labels.parquet")


def _held_out(scores, labels, name):
    return scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(name)).cast("int"))).first()[0]


def test_toxicity_and_quality_on_held_out_documents(spark, data_root):
    documents, labels = _tables(spark, data_root)
    assert _held_out(toxicity.toxicity_scores(documents, labels), labels, "toxic") > 0.93
    assert _held_out(quality.quality_scores(documents, labels), labels, "quality") > 0.93


def test_toxic_words_of_any_script(spark):
    # Made-up words. The toxic ones have the letters of the others, in another order.
    rng = np.random.default_rng(4)
    words = ["".join(rng.permutation(list("жиклмн"))) for _ in range(400)]
    plain, toxic = words[20:], [w for w in words[:20] if w not in words[20:]]
    rows = []
    for i in range(3000):
        text = rng.choice(plain, 60).tolist()
        if i % 4 == 0:
            text[7] = str(rng.choice(toxic))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.toxicity_scores(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert _held_out(scores, table, "toxic") > 0.97


def test_scores_without_labels_and_for_odd_texts(spark, corpus, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for scores in (toxicity.toxicity_scores, quality.quality_scores):
        rows = scores(corpus, labels).collect()
        assert len(rows) == corpus.count() and all(0 <= r["score"] <= 1 for r in rows)
        assert scores(nothing, labels).count() == 0


def test_languages(spark, data_root, corpus, nothing):
    documents, _ = _tables(spark, data_root)
    found = languages.predicted_languages(documents).where("held_out").join(documents.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    texts = {r["doc_id"]: r["text"] for r in corpus.collect()}
    for r in languages.predicted_languages(corpus).collect():
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in texts[r["doc_id"]] or ""))
    assert languages.predicted_languages(nothing).count() == 0


def test_languages_beside_many_empty_texts(spark):
    words = {"de": "der hund und die katze schlafen nicht", "en": "the dog and that cat sleep with them"}
    rows = [(2 * i + j, "" if i % 3 == 0 else f"{text} {i}", lang) for i in range(300) for j, (lang, text) in enumerate(words.items())]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = languages.predicted_languages(table).join(table, "doc_id").where("text <> ''")
    assert found.where("lang <> lang_pred").count() == 0


def test_archives(spark, scratch):
    long = "<p>ü</p>" * 200
    rows = [(1, "http://a.example/", long), (2, None, long), (9, "http://b.example/\r\nX: y", long), (4, "u", "short"),
            (5, "u", "short"), (6, "u", None), (None, "u", "a\r\n\r\nb"), (7, "u", "z" * 600_000)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    got = {tuple(r) for r in warc.read_archives(index).collect()}
    original = {1: 9, 2: 9}
    assert got == {
        (i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
         "revisit" if i in original else "response", original.get(i)) for i, _, h in rows}
    place = index.where("page_id = 4").first()
    found = warc.read_record(place["file"], place["frame"], place["offset"], place["length"])
    assert (found.page_id, found.payload) == (4, b"short")
    none = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read_archives(none).count() == 0


def test_neighbours(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).astype("float32").tolist()) for i in range(300)]
    rows += [(i, rows[10][1]) for i in range(300, 330)] + [(10, rows[10][1])]
    odd = [(400, None), (500, [0.0] * 8), (600, [math.nan] + [1.0] * 7), (700, [None] + [1.0] * 7), (800, [1.0]), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 10 == 0, recall=1).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    points = {i: np.array(v, float) for i, v in rows}
    for query in (i for i in points if i % 10 == 0):
        near = sorted((float(np.sqrt(((v - points[query]) ** 2).sum())), i) for i, v in points.items() if i != query)[:10]
        assert got.pop(query) == [(i, d) for d, i in near]
    assert not got
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def _grouped_vectors(count, groups, spread, seed=6):
    random = np.random.default_rng(seed)
    return random.normal(size=(groups, 24))[random.integers(0, groups, count)] + spread * random.normal(size=(count, 24))


@pytest.mark.parametrize(("groups", "spread"), [(1, 1.0), (150, 0.3)])
def test_neighbours_along_curves(spark, groups, spread):
    vectors = _grouped_vectors(6000, groups, spread)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 50 == 0, window=40).select("query_id", "vec_id").collect()
    true = {(q, int(i)) for q in range(0, 6000, 50) for i in np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1))[1:11]}
    assert len(got) == len(true)
    assert len(true & {tuple(r) for r in got}) >= 0.9 * len(true)


def test_a_search_along_curves_reads_a_small_share_of_grouped_vectors(spark):
    vectors = _grouped_vectors(6000, 150, 0.3)
    points = spark.createDataFrame(list(enumerate(vectors.tolist())), "point long, vector array<double>")
    asked = points.where("point % 50 = 0").select(F.col("point").alias("query"))
    placed = neighbours._placed(points, 24, 8)
    reach = neighbours._reach(points, placed, asked, 10, 0.95)
    searches = neighbours._searches(placed, asked, reach, 5999, 40).select("curve", "window", "part", "point", "asks")
    pairs = searches.where("asks").drop("asks").withColumnRenamed("point", "query").join(
        searches.where("not asks").drop("asks"), ["curve", "window", "part"])
    assert pairs.select("query", "point").distinct().count() < 0.25 * 120 * 6000


def test_a_window_with_many_queries_is_split(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES", 50)
    vectors = _grouped_vectors(400, 1, 1.0)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.lit(True), k=3, recall=1).select("query_id", "vec_id").collect()
    true = {(q, int(i)) for q in range(400) for i in np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1))[1:4]}
    assert {tuple(r) for r in got} == true and len(got) == len(true)

