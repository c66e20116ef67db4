"""Operators on texts, compared with plain Python."""

import random
import re
import zlib
from collections import defaultdict

import corpus_pipeline
import numpy as np
import pytest
from planilla.llm import contamination, near_duplicates, packing, repeated_spans, token_files, tokens
from planilla.llm.words import hashes_of, texts_of, window_hashes, words_of
from pyspark.sql import functions as F
import pyarrow as pa

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_brute_force(corpus):
    rows = [(r["doc_id"], r["text"]) for r in corpus.collect() if r["doc_id"] is not None]
    sets = {}
    for doc, text in rows:
        words = SPACED.findall(lowered(text))
        sets[doc] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {doc: doc for doc in sets}
    for _ in range(5):  # spreads the smallest id over the links
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(corpus).collect()
    assert len(got) == corpus.count()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in got if r["doc_id"] is not None} == {
        (d, len(sets[d]), group[d], group[d] == d) for d in sets}
    assert [(r["component_id"], r["kept"]) for r in got if r["doc_id"] is None] == [(None, True)]


def test_many_half_alike_documents(spark, monkeypatch):
    # Copies of one text with random edits: they share buckets, but only some are linked.
    monkeypatch.setattr(near_duplicates, "BLOCK", 64)
    rng, base = random.Random(8), [f"w{i}" for i in range(150)]
    texts = [" ".join(f"x{rng.random()}" if rng.random() < edits else w for w in base) for edits in [0.02, 0.03, 0.04] * 60]
    sets = [{tuple(words[i : i + 4]) for i in range(len(words) - 3)} for words in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for _ in range(6):
        for a in range(len(texts)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert 3 < len(set(group)) < len(texts)
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))


def test_scattered_edits_are_judged_by_five_words_in_the_pipeline(spark):
    words = [f"w{i}" for i in range(400)]
    edited = [f"{w}x" if i % 40 == 20 else w for i, w in enumerate(words)]  # 82% of four-word runs are shared, 78% of five
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(words))], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()} == {1}
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 2}


def test_likelihood_estimates_similarity():
    rng = np.random.default_rng(1)
    members = rng.integers(0, 2**63, 3000).astype(np.uint64)
    a, b = members[:2000], members[500:2300]  # 1500 of 2300 shared
    low = near_duplicates.registers_of(np.array([near_duplicates._smallest(x) for x in (a, b)]))
    guess = near_duplicates.estimated(low[:1], low[1:], np.array([2000.0]), np.array([1800.0]))
    assert abs(guess[0] - 1500 / 2300) < 0.12


def without_seen_windows(rows):
    """Per document: its words, those in 20 words seen earlier, and the rest."""
    seen, want = set(), {}
    for doc, text in rows:
        words = SPACED.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone.update(range(i, i + 20) if window in seen else ())
            seen.add(window)
        want[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return want


def test_repeated_spans_match_brute_force(corpus):
    rows = sorted({(r["doc_id"], r["text"]) for r in corpus.where("doc_id is not null").collect()}, key=lambda r: r[0])
    # The row without id would count as earlier than all others.
    out = repeated_spans.without_repeats(corpus.where("doc_id is not null").withColumn("spans", F.lit("clash")))
    got = out.collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_words"]) for r in got} == without_seen_windows(rows)
    assert len(got) == len(rows) + 1  # a repeated row stays and loses nothing to its copy


def test_repeats_beside_long_numbered_lists(spark):
    rng = random.Random(1)

    def some(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    texts = []
    for _ in range(40):  # the same five words in every line of a list
        line = some(5)
        texts.append("\n".join(f"{i} {line} {some(4)}" for i in range(60)))
    passages = [some(50) for _ in range(40)]
    texts += [f"{some(10)} {p} {some(10)}" for p in passages * 2]
    rows = list(enumerate(texts))
    got = repeated_spans.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_words"]) for r in got} == without_seen_windows(rows)


def around_one_phrase(documents):
    """Texts of random words around one phrase, whose hash is low enough to anchor the windows."""
    rng = np.random.default_rng(2)
    words = [f"p{i}" for i in range(50_000)]
    texts = texts_of(pa.array([" ".join(words)]))
    found = words_of(texts)
    low = int(window_hashes(hashes_of(texts.data, found.starts, found.ends), 5).argmin())
    phrase = " ".join(words[low : low + 5])
    return [(i, " ".join([*map(str, row[:15]), phrase, *map(str, row[15:])]))
            for i, row in enumerate(rng.integers(0, 10**9, (documents, 30)).tolist())]


def test_different_windows_around_one_phrase_are_no_repeats(spark):
    rows = spark.createDataFrame(around_one_phrase(25_000), "doc_id long, text string")
    assert repeated_spans.without_repeats(rows).agg(F.sum("n_removed")).first()[0] == 0


def test_windows_around_one_phrase_are_dealt_out(spark):
    rows = around_one_phrase(2_000)
    rows += [(i + 2_000, f"{text} end") for i, text in rows[:100]]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    size = sum(len(text) for _, text in rows)
    crowded = repeated_spans.crowded_prefixes(table, size, 5_000)
    assert len(crowded) == 1
    batch = pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in rows], "tag": pa.array([0] * len(rows), pa.int32()), "text": [t for _, t in rows]})
    sent = defaultdict(int)
    for out in repeated_spans._suffixes(8, crowded, iter([batch])):
        for part, paths in zip(out.column("part").to_pylist(), out.column("paths").to_pylist(), strict=True):
            sent[part] += len(paths or b"")
    assert max(sent.values()) < 1.2 * sum(sent.values()) / 8
    got = repeated_spans.without_repeats(table, size // 8).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_words"]) for r in got} == without_seen_windows(rows)


@pytest.mark.parametrize("items", [[], ["short one", None, ""], ["a b c"]])
def test_contamination_matches_brute_force(spark, corpus, items):
    longest = max((r["text"] for r in corpus.collect() if r["text"] and "\n" in r["text"]), key=len)
    items = [*items, *([longest[5:200]] if items else [])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in enumerate(items):
        words = word.findall(lowered(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(str(item))
    want = set()
    for r in corpus.collect():
        words, hit, found = word.findall(lowered(r["text"])), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if names := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= names
        want.add((r["doc_id"], len(words), len(hit), tuple(sorted(found)), bool(hit)))
    got = contamination.contamination(corpus, benchmark).collect()
    assert {(r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"]), r["contaminated"]) for r in got} == want


def test_contamination_of_greek_capitals(spark):
    words = ["ΛΟΓΟΣ", "ΝΟΜΟΣ", "ΔΡΟΜΟΣ", "ΤΟΠΟΣ", "ΧΡΟΝΟΣ", "ΚΟΣΜΟΣ", "ΦΙΛΟΣ", "ΗΛΙΟΣ", "ΟΙΚΟΣ", "ΥΠΝΟΣ"]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    texts = [mark.join(words) for mark in (" ", ".", "'", ". ", "-")]
    got = contamination.contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark)
    assert [r["n_hit"] for r in got.collect()] == [10] * 5


def test_pipeline_stages_keep_the_columns_of_documents(spark, scratch):
    # Made-up rows: toxic words, a near copy, a shared passage, a benchmark passage and odd rows.
    rng = random.Random(6)

    def some(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    passage, asked = some(60), some(12)
    texts = {i: " ".join([*some(40), *(["vile", "scum"] if i % 4 == 0 else [])]) for i in range(200)}
    texts |= {1001: " ".join(some(200)), 1003: " ".join([*some(50), *passage]), 1005: " ".join([*some(50), *passage, "end"]), 1007: " ".join([*some(30), *asked])}
    texts |= {1009: texts[1001] + " more", 1011: None, 1013: ""}
    rows = [(t, i, "a", 1, len(t or ""), "b", 2) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "text string, doc_id long, tag string, spans int, n_chars long, kept_words string, n_removed int")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, " ".join(asked))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    gone = [{i for i in range(200) if i % 4 == 0}, {1009}, set(), {1007}]
    for (_, stage), left in zip(corpus_pipeline.STAGES[:-1], gone, strict=True):
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        assert {r["doc_id"] for r in docs.collect()} - {r["doc_id"] for r in kept.collect()} == left
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    shortened = docs.where("doc_id = 1005").first()
    assert shortened["text"] == " ".join([*texts[1005].split()[:50], "end"]) and shortened["n_chars"] == len(shortened["text"])
    assert {r["doc_id"] for r in corpus_pipeline.pack_sequences(spark, docs, scratch).collect()} == {r["doc_id"] for r in docs.collect()}


def test_remembered_chunks_give_the_library_ids():
    texts = ["", " ", "a", "\n\n  x y \n\nz  ", "été à \n b", "<|endoftext|> x", "don't  stop\t\tnow \n", "é\u0085\n\nq", "a　 \n c", "🙂 🙂\n"] * 2
    encode = tokens.Encoder(tokens.default_tokenizer())
    for _ in range(2):
        ids, bounds = encode.encode(texts_of(pa.array(texts)))
        got = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        assert got == [x.ids for x in encode.tokenizer.encode_batch(texts, add_special_tokens=False)]


def _squares_after(gaps, gap, length):
    """The squared counts of open sequences per gap, once ``length`` lies in one with ``gap``."""
    left = list(gaps)
    left.remove(gap)
    left += [gap - length] if gap > length else []
    return sum(left.count(g) ** 2 for g in set(left))


def test_each_piece_goes_where_the_squared_counts_become_smallest():
    lengths = np.random.default_rng(8).integers(1, 21, 400)
    sequence, offset = packing.pack(lengths, 20)
    room = {}
    for i in np.argsort(-lengths, kind="stable"):
        length, own = int(lengths[i]), int(sequence[i])
        gaps = [g for g in room.values() if g]
        fitting = {g: _squares_after(gaps, g, length) for g in set(gaps) if g >= length}
        assert (own in room) == bool(fitting)
        gap = room.get(own, 20)
        assert offset[i] == 20 - gap
        assert not fitting or fitting[gap] == min(fitting.values())
        room[own] = gap - length


def test_packing_is_gapless_and_whole(corpus):
    rows = packing.packed(corpus, with_ids=True).toPandas().sort_values(["sequence_id", "offset"])
    ahead = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (ahead == rows["offset"]).all() and (ahead + rows["length"]).max() <= 1024
    assert rows.groupby("doc_id", dropna=False)["piece"].nunique().size == corpus.select("doc_id").distinct().count()
    assert all(zlib.crc32(np.array(i, "<u4").tobytes()) == c for i, c in zip(rows["ids"], rows["ids_crc32"], strict=True))
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 1024) * 1.03 + 1


def test_token_files_round_trip(corpus, scratch):
    encode = tokens.Encoder(tokens.default_tokenizer())
    rows = sorted(((r["doc_id"], r["text"] or "") for r in corpus.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want, at = [], 0
    for doc, text in rows:
        ids = [*encode.tokenizer.encode(text, add_special_tokens=False).ids, 0]
        want.append((doc, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    got = token_files.read_token_files(token_files.write_token_files(corpus, f"{scratch}/ids", sequence=64))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == want


def test_empty_tables(spark, nothing, scratch):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(nothing).count() == 0
    assert repeated_spans.without_repeats(nothing).count() == 0
    assert contamination.contamination(nothing, benchmark).count() == 0
    assert packing.packed(nothing).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(nothing, f"{scratch}/none")).count() == 0
