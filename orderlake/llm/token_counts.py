"""Numbers of tokens by looking up pieces of text instead of encoding whole texts.

A byte-level BPE tokenizer first splits a text into pieces (words with their leading space,
numbers, punctuation, white space) and encodes each on its own. So a text has as many tokens as
its pieces have together, and a piece's number never changes. Numbers are looked up in two tiers:

1. a table of frequent pieces, learned once from a sample of texts and broadcast;
2. each worker's own cache, which encodes a piece when it first comes up there.

Pieces are never shuffled. The sample only decides what is looked up fast, not any result.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SAMPLE_TEXTS = 5_000
FREQUENT_PIECES = 1 << 16
CACHED_PIECES = 500_000
LONG_TEXT = 1_000_000
# How byte-level BPE tokenizers split a text.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = regex.compile(PIECE)


class PieceTokens(dict):
    """Tokens of each piece: the frequent ones, and those that the tokenizer was asked for since."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int] | None = None):
        super().__init__(frequent or {})
        self.tokenizer, self.frequent = tokenizer, frequent or {}

    def __missing__(self, piece: str) -> int:
        if len(self) >= len(self.frequent) + CACHED_PIECES:
            self.clear()
            self.update(self.frequent)
        n = self[piece] = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return n


class TokenCounter:
    """Counts the tokens of texts with one tokenizer file, without begin or end tokens.

    Texts whose characters the tokenizer splits otherwise than ``PIECE`` does, as it may know
    another version of Unicode, are encoded whole. So are all texts if the file asks for other
    pieces or changes texts first.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        splitter = settings.get("pre_tokenizer") or {}
        self.by_piece = (
            settings.get("normalizer") is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
        )
        self.special = [t["content"] for t in settings.get("added_tokens") or ()]
        self.same, self.other = set(), set()
        self.tokens_of = PieceTokens(self.tokenizer)

    def use(self, frequent: dict[str, int]) -> None:
        """Look up these pieces first, if they aren't those looked up already."""
        if self.tokens_of.frequent is not frequent:
            self.tokens_of = PieceTokens(self.tokenizer, frequent)

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def splits_alike(self, text: str) -> bool:
        """Whether the tokenizer treats each character of the text as ``PIECE`` does."""
        characters = set(text)
        for c in characters - self.same - self.other:
            probe = f"a{c}1{c}!{c} {c}  "
            found = [span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
            (self.same if found == [m.span() for m in _PIECE.finditer(probe)] else self.other).add(c)
        return self.other.isdisjoint(characters)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.by_piece or any(s in text for s in self.special) or not self.splits_alike(text):
            return self.encoded(text)
        # The pieces of a very long text aren't held all at once.
        pieces = _PIECE.findall(text) if len(text) < LONG_TEXT else (m[0] for m in _PIECE.finditer(text))
        return sum(map(self.tokens_of.__getitem__, pieces))


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    """The worker's counter for a tokenizer file, kept from one batch to the next."""
    return TokenCounter(path)


def frequent_pieces(texts: DataFrame, tokenizer: str, sample_texts: int = SAMPLE_TEXTS, limit: int = FREQUENT_PIECES) -> dict[str, int]:
    """Tokens of the most frequent pieces in about ``sample_texts`` texts drawn from the whole table.

    ``texts`` has one column. The sample is counted in one task, text by text.
    """
    rows = texts.count()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                pieces.update(m[0] for m in _PIECE.finditer(text.as_py() or ""))
        top, counter = [p for p, _ in pieces.most_common(limit)], _counter(tokenizer)
        yield pa.RecordBatch.from_arrays([pa.array(top, pa.string()), pa.array(map(counter.encoded, top), pa.int32())], ["piece", "n"])

    sample = texts.sample(min(1.0, sample_texts / max(1, rows)), seed=1).repartition(1)
    return {r.piece: r.n for r in sample.mapInArrow(counted, "piece string, n int").collect()}


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id with ``n_bytes`` (of its UTF-8 text) and ``n_tokens``.

    ``n_tokens`` equals encoding the whole text without begin, end or other added tokens; strings
    of special tokens inside a text count as the tokenizer has it. ``tokenizer`` is a file that
    all executors find at that path. NULL counts as empty text, with 0 of both. Rows stay as they
    are, repeated ones included, and other columns aren't read. An empty table gives no rows.
    """
    table = docs.sparkSession.sparkContext.broadcast(frequent_pieces(docs.select(text_column), tokenizer))

    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(tokenizer)
        counter.use(table.value)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return docs.select(
        id_column,
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        F.arrow_udf(count, "long")(text_column).alias("n_tokens"),
    )
