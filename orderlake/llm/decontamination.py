"""Benchmark items that occur in documents, give or take some edits.

Texts are compared in lower case with every run of white space and ASCII punctuation as one
space. An item is cut into pieces of ``PIECE`` bytes, and the number of edits allowed is one
less than the number of pieces, so that in any match at least one piece is left whole. A
rolling hash finds whole pieces in documents. A passage with that few edits also has most of the
item's runs of ``GRAM`` bytes, as an edit spoils at most ``GRAM`` of them. So places that only share
a phrase are left out by a count of such runs, for all places at once. Around each of the others,
Myers' bit-parallel algorithm gives the smallest number of edits between the item and any passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tokens import spread
from orderlake.llm.word_hashes import rolling_hashes, text_chunks
from orderlake.llm.workers import releasing

PIECE = 12
BLOCK_BYTES = 8_000_000
MAX_CELLS = 500_000
_BITS = 22
GRAM, _GRAM_BITS = 4, 11
_PLAIN = np.full(256, 0x20, np.uint8)
for _span in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
    _PLAIN[list(_span)] = list(_span)
_PLAIN[65:91] = range(97, 123)


def plain_texts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Normalised bytes of each run of texts, and the offset of each text in them."""
    for _, data, offsets in text_chunks(pc.utf8_lower(texts)):
        data = _PLAIN[data]
        space = data == 0x20
        kept = ~space
        kept[1:] |= ~space[:-1]
        starts = offsets[:-1][offsets[:-1] < len(data)]
        kept[starts] = ~space[starts]
        yield data[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def fewest_edits(item: bytes, text: bytes) -> tuple[int, int]:
    """(edits, end) of the passage of ``text`` nearest to ``item``; the first if several are."""
    masks = [0] * 256
    for k, byte in enumerate(item):
        masks[byte] |= 1 << k
    high, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    up, down, edits = full, 0, len(item)
    best, end = edits, 0
    for at, byte in enumerate(text, 1):
        same = masks[byte]
        cross = (((same & up) + up) ^ up) | same | down
        rise = down | (full & ~(cross | up))
        fall = up & cross
        edits += bool(rise & high) - bool(fall & high)
        rise, fall = rise << 1, fall << 1
        same |= down
        up = full & (fall | ~(same | rise))
        down = rise & same & full
        if edits < best:
            best, end = edits, at
    return best, end


def gram_codes(data: np.ndarray) -> np.ndarray:
    """A small hash of the ``GRAM`` bytes that begin at each position, as far as there are so many."""
    wide = data.astype(np.uint32)
    runs = sum(wide[k : max(k, len(wide) - GRAM + 1 + k)] << np.uint32(8 * k) for k in range(GRAM))
    return (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - _GRAM_BITS)


class ItemIndex:
    """Benchmark items by the hashes of their pieces."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids = ids
        self.items = [data.tobytes()[a:b].rstrip() for data, ends in plain_texts(pa.array(texts, pa.string())) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        places = [(k, at) for k, item in enumerate(self.items) for at in range(0, len(item) - PIECE + 1, PIECE)]
        pieces = b"".join(self.items[k][at : at + PIECE] for k, at in places)
        hashes = rolling_hashes(np.frombuffer(pieces, np.uint8), PIECE)[::PIECE]
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], np.array(places, np.int64).reshape(-1, 2)[order]
        self.sizes = np.array([len(i) for i in self.items], np.int64)
        self.grams = np.zeros((len(self.items), 1 << _GRAM_BITS >> 3), np.uint8)
        for k, item in enumerate(self.items):
            codes = np.unique(gram_codes(np.frombuffer(item, np.uint8)))
            np.bitwise_or.at(self.grams[k], codes >> 3, (1 << (codes & 7)).astype(np.uint8))
        self.seen = np.zeros(1 << _BITS, bool)
        self.seen[self.hashes >> np.uint64(64 - _BITS)] = True

    def likely(self, codes: np.ndarray, item: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether ``codes`` from ``begin`` to ``end`` hold enough runs of bytes of the item."""
        needed = self.sizes[item] - GRAM + 1 - GRAM * np.maximum(self.sizes[item] // PIECE - 1, 0)
        enough = np.zeros(len(item), bool)
        ends = np.cumsum(np.maximum(end - begin, 0))
        first = 0
        while first < len(item):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + MAX_CELLS, "right")))
            widths = np.maximum(end[first:last] - begin[first:last], 0)
            at = codes[spread(begin[first:last], widths)]
            of = np.repeat(np.arange(last - first), widths)
            held = self.grams[item[first:last][of], at >> 3] >> (at & 7).astype(np.uint8) & 1
            enough[first:last] = np.bincount(of, held, last - first) >= needed[first:last]
            first = last
        return enough

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
        """(text number, item number, edits, passage) of the items found in a run of texts."""
        if not len(self.hashes) or len(data) < PIECE:
            return
        hashes = rolling_hashes(data, PIECE)
        near = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _BITS)])
        low = np.searchsorted(self.hashes, hashes[near], "left")
        high = np.searchsorted(self.hashes, hashes[near], "right")
        near, low, counts = near[high > low], low[high > low], (high - low)[high > low]
        entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        at, (item, piece_at) = np.repeat(near, counts), self.places[entry].T
        text = np.searchsorted(offsets, at, "right") - 1
        # Pieces of one match lie on nearly the same diagonal; one look there is enough.
        sizes = self.sizes
        slack = sizes[item] // PIECE
        start = at - piece_at
        codes = gram_codes(data)
        begin, end = np.maximum(offsets[text], start - slack), np.minimum(offsets[text + 1], start + sizes[item] + 2 * slack)
        kept = self.likely(codes, item, begin, np.minimum(end - GRAM + 1, len(codes)))
        text, item, start, slack = text[kept], item[kept], start[kept], slack[kept]
        order = np.lexsort((start, item, text))
        last, best = (-1, -1, 0), {}
        for k in order.tolist():
            key, begin, room = (int(text[k]), int(item[k])), int(start[k]), int(slack[k])
            if key == last[:2] and begin <= last[2] or best.get(key, (1,))[0] == 0:
                continue
            last = (*key, begin + room)
            a = max(int(offsets[key[0]]), begin - room)
            window = data[a : min(int(offsets[key[0] + 1]), begin + int(sizes[key[1]]) + 2 * room)].tobytes()
            edits, end = fewest_edits(self.items[key[1]], window)
            if edits < room and edits < best.get(key, (room,))[0]:
                best[key] = (edits, window[max(0, end - int(sizes[key[1]])) : end])
        for (row, number), (edits, passage) in best.items():
            yield row, number, edits, passage


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(document id, ``item_id``, ``edits``, ``passage``) of every item in every document.

    ``benchmark`` has ``item_id`` and ``text``. It's read in blocks of about 8 MB, each of
    which goes over the documents once, so it may be of any size. ``passage`` is the
    normalised text where the item ends with the fewest edits. NULL and empty texts match
    nothing, nor do items with fewer than ``PIECE`` bytes of normalised text. Repeated items
    are found under each of their ids. An item of n bytes may have n / 12 - 1 edits.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    kind = docs.schema[id_column].dataType.simpleString()
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        ids, texts = [r["item_id"] for r in rows], [r["text"] for r in rows]

        def scan(batches: Iterator[pa.RecordBatch], ids: list = ids, texts: list = texts) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(ids, texts)
            for batch in batches:
                row = 0
                for data, offsets in plain_texts(batch.column(1)):
                    hits = [(row + r, ids[k], e, p.decode(errors="ignore")) for r, k, e, p in index.matches(data, offsets)]
                    if hits:
                        at, item, edits, passage = zip(*hits, strict=True)
                        columns = [batch.column(0).take(pa.array(at)), pa.array(item, pa.int64()), pa.array(edits, pa.int32()), pa.array(passage)]
                        yield pa.RecordBatch.from_arrays(columns, [id_column, "item_id", "edits", "passage"])
                    row += len(offsets) - 1

        part = docs.select(id_column, text_column).mapInArrow(releasing(scan), f"`{id_column}` {kind}, item_id long, edits int, passage string")
        found = part if found is None else found.union(part)
    return found
