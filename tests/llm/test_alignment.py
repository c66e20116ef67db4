"""Alignments of two tokenizers, compared with the libraries' own tokens and plain Python."""

import hashlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from planilla.llm import alignment
from planilla.llm.tokens import default_tokenizer
from planilla.llm.words import texts_of


def byte_letters():
    """The letters by which a byte-level vocabulary writes bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def tokens(text):
    """Ids and ends of both tokenizers, straight from the libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    if not text:
        return None
    tokenizer, letters = Tokenizer.from_file(default_tokenizer()), byte_letters()
    tokenizer.encode_special_tokens = True
    processor = SentencePieceProcessor(model_file=alignment.default_pieces())
    a = [(i, bytes(letters[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode())
         for i in processor.encode(text) for p in [processor.id_to_piece(i)]]
    want = (" " + text).encode()
    return (a, b) if b"".join(x for _, x in a) == want == b"".join(x for _, x in b) else None


def spans(found):
    at = 0
    for i, part in found:
        yield i, at, at + len(part)
        at += len(part)


TEXTS = [
    None, "", " ", "a", "  two  spaces ", "don't stop\n\nnow\t.", "<s> </s> <|endoftext|> <unk>", "a▁b", "été é ﬁ 　x", "\U0001f642\U0001f642 中文字 \x00",
    "internationalisation of tokenizers, 1234567890 times", "x" * 3000, "word " * 500, "a", "The quick brown fox. " * 3, "Der schnelle braune Fuchs\r\n"]


@pytest.mark.parametrize("common", [1_000_000, 20, 0])
def test_alignments_match_the_libraries(spark, common):
    rows = [(3 * i, t, "x", 1) for i, t in enumerate([*TEXTS, "a"])] + [(None, "None here", "x", 1)]
    made, holds = {}, Counter()
    for doc, text, _, _ in rows:
        found = tokens(text)
        if found is None:
            made[doc] = None
            continue
        a, b = (list(spans(x)) for x in found)
        links = [(i, j) for i, p, q in a for j, r, s in b if p < s and r < q] if len(a) < 2000 else None
        ends = sorted({q for _, _, q in a} & {q for _, _, q in b})
        groups = [([i for i, _, q in a if s < q <= e], [j for j, _, q in b if s < q <= e]) for s, e in zip([0, *ends], ends, strict=False)]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        made[doc] = (len(a), len(b), len(ends), links, text)
        holds.update(set(links))
    best = defaultdict(int)
    for (i, _), n in holds.items():
        best[i] = max(best[i], n)
    table = spark.createDataFrame(rows, "doc_id long, text string, row string, pairs int").repartition(3)
    got = {r["doc_id"]: tuple(r) for r in alignment.alignments(table, groups=True, common=common).collect()}
    assert len(got) == len(rows)
    for doc, x in made.items():
        if x is None:
            assert got[doc] == (doc, 0, 0, 0, 0, 0, 0, "", ""), doc
        else:
            n_a, n_b, n_groups, links, text = x
            assert got[doc] == (
                doc, n_a, n_b, n_groups, len(links), sum(holds[p] == best[p[0]] for p in links), sum(holds[p] for p in links),
                hashlib.sha256(text.encode()).hexdigest(), text), doc


def test_remembered_words_give_the_library_pieces():
    encode = alignment.Pieces(alignment.default_pieces())
    texts = [t for t in TEXTS if t and "▁" not in t]
    for _ in range(2):
        ids, bounds = encode.encode(alignment.spaced(texts_of(pa.array(texts))))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == encode.library.encode(texts)


def test_no_documents(spark, nothing):
    assert alignment.alignments(nothing).count() == 0
