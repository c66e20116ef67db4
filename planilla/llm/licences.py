"""Finding out under which licences a text may be used.

An Aho-Corasick automaton looks for all known phrases and identifier tags in one pass
over a text's words. Behind a tag stands an expression such as
``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``. A shunting-yard
parser puts it in order, and its value says how freely the text may be used:
``AND`` takes the stricter side, ``OR`` the freer one, and an exception after
``WITH`` lifts its licence halfway to a free one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planilla.llm.words import slices, texts_of

#: Phrases whose places are reported, and their labels.
NOTICES = {
    "gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit",
}
#: Further phrases that show a licence.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl",
    "mozilla public license": "mpl", "eclipse public license": "epl", "bsd license": "bsd", "isc license": "isc",
    "redistribution and use in source and binary forms": "bsd", "permission is hereby granted free of charge": "mit",
    "licensed under the apache": "apache", "boost software license": "boost", "dedicated to the public domain": "public-domain",
    "creative commons attribution": "cc-by", "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd",
}
TAG = "spdx license identifier"

#: How freely a text may be used under each licence, 1 without conditions beyond a notice.
FREEDOM = {
    "public-domain": 1.0, "unlicense": 1.0, "cc0": 1.0, "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "boost": 1.0, "zlib": 1.0,
    "cc-by": 0.9, "mpl": 0.6, "epl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.1, "cc-by-nd": 0.1,
}
UNKNOWN = 0.1
#: Identifiers that are not named like their label.
OTHER_NAMES = {"0bsd": "bsd", "bsl": "boost"}

_SEPARATORS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
_WORDS = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in _SEPARATORS)
_TAG = re.compile(r"spdx[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+license[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+identifier[ \t]*:?[ \t]*([^\r\n]*)", re.I | re.A)
_TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_BINDS = {"OR": 1, "AND": 2, "WITH": 3}


class Terms(NamedTuple):
    """The licences of an expression, and how freely it lets a text be used."""

    labels: frozenset[str]
    freedom: float


def label_of(identifier: str) -> str:
    """The label of an identifier such as ``GPL-2.0-only``; unknown ones are their own, in lower case."""
    name = identifier.lower().rstrip("+")
    for known in sorted([*FREEDOM, *OTHER_NAMES], key=len, reverse=True):
        if name == known or name.startswith(known + "-"):
            return OTHER_NAMES.get(known, known)
    return name


def in_order(text: str) -> list[str]:
    """The expression at the start of ``text`` with operators behind what they join.

    It ends where no operator joins what follows, as at the end of a comment.
    Operators are taken in any case, and brackets left open count as closed.
    """
    out, held, operand, at = [], [], False, 0
    while found := _TOKEN.match(text, at):
        token, at = found[1], found.end()
        operator = token.upper() if token.upper() in _BINDS else None
        if operator and operand:
            while held and held[-1] != "(" and _BINDS[held[-1]] >= _BINDS[operator]:
                out.append(held.pop())
            held.append(operator)
            operand = False
        elif token == ")" and operand and "(" in held:
            while held[-1] != "(":
                out.append(held.pop())
            held.pop()
        elif not operand and token == "(":
            held.append(token)
        elif not operand and token != ")" and not operator:
            out.append(token)
            operand = True
        else:
            break
    left = [t for t in reversed(held) if t != "("]
    # An operator at the very end joins nothing.
    return out + (left if operand else left[1:])


def evaluated(ordered: list[str]) -> Terms | None:
    """What an expression from :func:`in_order` amounts to; None if it is empty."""
    stack = []
    for token in ordered:
        if token not in _BINDS:
            stack.append((token, None))
            continue
        (right, right_terms), (left, left_terms) = stack.pop(), stack.pop()
        a = left_terms or _single(left)
        if token == "WITH":
            terms = Terms(a.labels, (1 + a.freedom) / 2)
        else:
            b = right_terms or _single(right)
            terms = Terms(a.labels | b.labels, (min if token == "AND" else max)(a.freedom, b.freedom))
        stack.append((None, terms))
    if not stack:
        return None
    name, terms = stack[-1]
    return terms or _single(name)


def _single(identifier: str) -> Terms:
    label = label_of(identifier)
    return Terms(frozenset([label]), FREEDOM.get(label, UNKNOWN))


@lru_cache(maxsize=1)
def automaton():
    """Finds every phrase and tag between blanks."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase, label in (MORE_NOTICES | NOTICES | {TAG: None}).items():
        found.add_word(f" {phrase} ", (len(phrase) + 2, label, phrase in NOTICES))
    found.make_automaton()
    return found


_FOUND = (
    "doc_id long, n_words long, notices array<struct<word: long, label: string>>, expressions array<string>, "
    "labels array<string>, score double")
_KINDS = [
    pa.int64(), pa.int64(), pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())])), pa.list_(pa.string()),
    pa.list_(pa.string()), pa.float64()]


def scanned(text: bytes) -> tuple:
    """Number of words, places of notices, expressions behind tags, all labels, and the score."""
    words = text.translate(_WORDS).split()
    joined = b" " + b" ".join(words) + b" "
    hits = list(automaton().iter(joined.decode("utf-8", "replace")))
    if not hits:
        return len(words), [], [], [], 0.0
    # The automaton counts characters; a word's number is that of the blanks before its first letter.
    characters = np.frombuffer(joined, np.uint8)
    blanks = np.flatnonzero(characters[(characters & 0xC0) != 0x80] == 0x20)
    notices, labels, freedom, tagged = [], set(), [], False
    for end, (length, label, reported) in hits:
        if label is None:
            tagged = True
            continue
        labels.add(label)
        freedom.append(FREEDOM[label])
        if reported:
            notices.append((int(np.searchsorted(blanks, end - length + 1)), label))
    expressions = []
    for found in _TAG.finditer(text.decode("utf-8", "replace")) if tagged else ():
        ordered = in_order(found[1])
        if terms := evaluated(ordered):
            expressions.append(" ".join(ordered))
            labels |= terms.labels
            freedom.append(terms.freedom)
    return len(words), [{"word": w, "label": x} for w, x in notices], expressions, sorted(labels), min(freedom, default=0.0)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = texts_of(batch.column("text"))
        rows = zip(*[scanned(texts.text(i)) for i in range(batch.num_rows)], strict=True)
        columns = [batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(rows, _KINDS[1:], strict=True)]]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "notices", "expressions", "labels", "score"])


def licences(documents: DataFrame) -> DataFrame:
    """The licences that each text names.

    Words are runs of letters, digits and characters beyond ASCII, in lower case.
    Returns ``doc_id``, ``n_words``, ``notices`` (label and first word, from 0, of
    each place of a phrase in NOTICES), ``expressions`` (those behind identifier
    tags, operators last), ``labels`` (sorted, of all phrases and expressions) and
    ``score``: how freely the text may be used if everything in it holds, from 0
    (nothing found) to 1.

    A null text is empty and names nothing. Places may overlap and all count.
    Repeated rows each give a row, an empty table none; other columns play no
    part. A text is handled whole, at about ten times its size in memory.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan, _FOUND)


def document_licences(spark: SparkSession, path: str) -> DataFrame:
    """The licences that every document of ``path`` names, and where."""
    found = licences(spark.read.parquet(f"{path}/documents.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("notices").cast("long").alias("n_base"), F.array_min("notices.word").alias("first_word"),
        F.array_max("notices.word").alias("last_word"), F.array_join(F.array_sort(F.array_distinct("notices.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
