"""Token ids of texts by a word-based tokenizer, encoding each distinct word once.

A tokenizer that drops white space and never joins letters or digits with punctuation
gives a text the ids of its words one after the other. So the distinct words of a run of
texts are encoded, kept by hash, and whole texts are put together with NumPy. Words end at
ASCII white space, and where an ASCII letter or digit meets a full stop or comma.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orderlake.llm.word_hashes import hash_words, text_chunks

MAX_KEPT_IDS = 2_000_000
_STOP = np.zeros(256, bool)
_STOP[[0x2C, 0x2E]] = True
_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def spread(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions firsts[i] .. firsts[i] + counts[i] - 1 of all i, in order."""
    ends = np.cumsum(counts)
    return np.repeat(firsts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


@lru_cache(maxsize=1)
def _loaded(path: str) -> Tokenizer:
    """The worker's tokenizer, kept from one task to the next."""
    return Tokenizer.from_file(path)


class WordTokenizer:
    """Encodes texts; keeps the ids of words seen so far, up to ``MAX_KEPT_IDS`` ids."""

    def __init__(self, path: str):
        self.tokenizer = _loaded(path)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.words, self.first = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these words one after the other, and how many each has.

        Words of letters only are encoded many at a time: each of them ends with the only
        id that closes a word. Where that doesn't add up, as for letters whose lower case
        has a separate accent, and for all other words, each is encoded alone.
        """
        if len(words) > 1 and all(map(str.isalpha, words)):
            ids = np.array(self.tokenizer.encode_batch_fast(["\n".join(words)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=0)
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for x in encoded for i in x], np.uint32), np.array([len(x) for x in encoded], np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        letters = np.array([w.isalpha() for w in words], bool)
        order = np.argsort(~letters, kind="stable")
        words, n = [words[k] for k in order], int(letters.sum())
        parts = [self._encoded(words[k : min(k + 500, n)]) for k in range(0, n, 500)]
        parts += [self._encoded(words[n:])] if n < len(words) else []
        counts = np.empty(len(words), np.int64)
        first = np.empty(len(words), np.int64)
        counts[order] = of = np.concatenate([c for _, c in parts])
        first[order] = len(self.ids) + np.cumsum(of) - of
        self.ids = np.concatenate([self.ids, *(i for i, _ in parts)])
        at = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, at, hashes)
        self.first, self.counts = np.insert(self.first, at, first), np.insert(self.counts, at, counts)

    def encode(self, texts: pa.Array):
        """Yield the ids of every text in order, as unsigned 32-bit integers."""
        for _, data, offsets in text_chunks(texts):
            stop, alnum = _STOP[data], _ALNUM[data]
            cuts = np.flatnonzero((stop[1:] & alnum[:-1]) | (alnum[1:] & stop[:-1])) + 1
            words = hash_words(data, offsets, fold_case=False, cuts=cuts)
            if len(self.ids) > MAX_KEPT_IDS:
                self._forget()
            at = np.searchsorted(self.words, words.hashes)
            known = at < len(self.words)
            known[known] = self.words[at[known]] == words.hashes[known]
            if not known.all():
                new = np.flatnonzero(~known)
                hashes, first = np.unique(words.hashes[new], return_index=True)
                raw = data.tobytes()
                spans = zip(words.starts[new[first]].tolist(), words.ends[new[first]].tolist(), strict=True)
                self._learn(hashes, [raw[a:b].decode() for a, b in spans])
                at = np.searchsorted(self.words, words.hashes)
            counts = self.counts[at]
            ids = self.ids[spread(self.first[at], counts)]
            ends = np.concatenate([[0], np.cumsum(counts)])[words.first]
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                yield ids[a:b]
