"""Licences in made-up texts, compared with plain Python."""

import random
import re

import pytest
from planilla.llm import licences

BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize(("text", "ordered", "labels", "freedom"), [
    ("MIT", "MIT", {"mit"}, 1.0),
    ("(MIT OR Apache-2.0) AND GPL-2.0-only */", "MIT Apache-2.0 OR GPL-2.0-only AND", {"mit", "apache", "gpl"}, 0.3),
    ("MIT OR GPL-3.0+ AND AGPL-3.0", "MIT GPL-3.0+ AGPL-3.0 AND OR", {"mit", "gpl", "agpl"}, 1.0),
    ("GPL-2.0-only with Classpath-exception-2.0 and MIT", "GPL-2.0-only Classpath-exception-2.0 WITH MIT AND", {"gpl", "mit"}, 0.65),
    ("((MIT) or (LGPL-2.1", "MIT LGPL-2.1 OR", {"mit", "lgpl"}, 1.0),
    ("MIT and", "MIT", {"mit"}, 1.0), ("MIT or 0BSD and )", "MIT 0BSD OR", {"mit", "bsd"}, 1.0),
    ("Own-1 more words", "Own-1", {"own-1"}, 0.1), ("CC-BY-SA-4.0) x", "CC-BY-SA-4.0", {"cc-by-sa"}, 0.5), ("", "", None, None), (") OR MIT", "", None, None),
])
def test_expressions(text, ordered, labels, freedom):
    found = licences.in_order(text)
    assert " ".join(found) == ordered
    terms = licences.evaluated(found)
    assert terms is None if labels is None else (terms.labels == labels and abs(terms.freedom - freedom) < 1e-9)


def test_notices_match_plain_search(spark, scratch):
    rng = random.Random(3)
    parts = [*" ".join(BASE).split(), "été", "x1", "中文", "İ", "MIT", "By", "Apache", "GNU", "licence"]
    texts = [rng.choice([" ", "-", "\n", "/ "]).join(rng.choices([*parts, *BASE], k=rng.randint(1, 60))) for _ in range(500)]
    texts += [None, "", " ... ", "cc by cc by", "CC-BY-4.0", "MIT License", "a" * 100_000 + " mit license", "mit license " * 20_000,
              "// SPDX-License-Identifier: MPL-2.0 OR MIT\nrest", "spdx license identifier\nMIT"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 2), (None, "mit license", 3)]
    spark.createDataFrame(rows, "doc_id long, text string, labels int").write.parquet(f"{scratch}/documents.parquet")
    want = []
    for doc, text, _ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted((i, label) for phrase, label in BASE.items() for n in [len(phrase.split())]
                        for i in range(len(words)) if words[i : i + n] == phrase.split())
        want.append((doc, len(words), len(places), *((places[0][0], places[-1][0]) if places else (None, None)), ",".join(sorted({x for _, x in places}))))
    found = licences.document_licences(spark, scratch).collect()
    assert sorted(map(str, (tuple(r[:6]) for r in found))) == sorted(map(str, want))
    for r in found:
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    tagged = {r["doc_id"]: (r["labels"], r["score"]) for r in found}
    assert tagged[len(texts) - 2] == ("mit,mpl", 1.0) and tagged[len(texts) - 1] == ("", 0.0)
    assert licences.licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
