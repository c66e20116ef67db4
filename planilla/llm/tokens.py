"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

The library spends most of its time on words that it has met before. A byte-level
pair encoding never joins a visible character with white space after it, so
a text may be cut there without changing its ids. Each task keeps the ids of the
chunks it has seen in a few flat arrays and asks the library for new ones only.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from planilla.llm.words import SPACED_WORD, Texts, hashes_of, ranges

#: Distinct chunks remembered by a worker, about 30 bytes each.
REMEMBERED = 2_000_000

_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True


def default_tokenizer() -> str:
    """The 50,257-token byte-level vocabulary in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def chunk_starts(texts: Texts) -> np.ndarray:
    """Where texts may be cut: their starts, and white space after a visible character."""
    data = texts.data
    cut = np.zeros(len(data), bool)
    # Among characters that start with 0xC3 there is no white space.
    visible = _VISIBLE[data]
    visible[1:] |= (data[1:] >= 0x80) & (data[:-1] == 0xC3)
    cut[1:] = ~SPACED_WORD[data[1:]] & visible[:-1]
    begin = texts.offsets[:-1]
    cut[begin[begin < texts.offsets[1:]]] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts with one tokenizer file and remembers chunks."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.kind = np.uint16 if max(vocabulary.values()) < 65536 else np.uint32
        #: Bytes of text per id: byte-level tokens have one character a byte.
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.width[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.places, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint32)
        self.ids, self.used = np.zeros(1 << 20, self.kind), 0

    def _ids(self, chunks: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([x.decode() for x in chunks], add_special_tokens=False)
        return [np.array(x.ids, self.kind) for x in found]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new chunks: where they lie in ``self.ids``, and how many each has."""
        # Chunks from white space to a visible character can share one call and be told apart by their width.
        plain = ~SPACED_WORD[data[starts]] & _VISIBLE[data[ends - 1]]
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        length = (ends - starts)[order]
        many = int(plain.sum())
        texts = [b"".join([data[starts[i] : ends[i]].tobytes() for i in order[j : min(j + 64, many)]]) for j in range(0, many, 64)]
        texts += [data[starts[i] : ends[i]].tobytes() for i in order[many:]]
        ids = np.concatenate(self._ids(texts))
        after = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum(length)) + 1
        count = np.diff(after, prepend=0)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(len(ids) + len(self.ids), self.kind)])
        self.ids[self.used : self.used + len(ids)] = ids
        places, counts = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        places[order], counts[order] = self.used + after - count, count
        self.used += len(ids)
        return places, counts

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids begin (with the last end)."""
        starts = chunk_starts(texts)
        if not len(starts):
            return np.zeros(0, self.kind), np.zeros(len(texts.offsets), np.int64)
        if len(self.hashes) > REMEMBERED:
            self._forget()
        ends = np.append(starts[1:], len(texts.data))
        chunks, first, back = np.unique(hashes_of(texts.data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, chunks)
        new = np.ones(len(chunks), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != chunks[inside]
        if new.any():
            places, counts = self._learn(texts.data, starts[first[new]], ends[first[new]])
            self.hashes, self.places, self.counts = (
                np.insert(a, at[new], b) for a, b in ((self.hashes, chunks[new]), (self.places, places), (self.counts, counts)))
            at = at + np.cumsum(new) - new
        counts = self.counts[at][back].astype(np.int64)
        ids = self.ids[ranges(self.places[at][back], counts)]
        ahead = np.concatenate([[0], np.cumsum(counts)])
        return ids, ahead[np.searchsorted(starts, texts.offsets)]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)
