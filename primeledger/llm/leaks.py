"""Benchmark decontamination: passages of test items inside documents, with a few edits allowed.

An item of m letters that a document repeats with at most e edits shares at least
m + 1 - q - q * e of its q-grams with it, all on neighbouring diagonals. So each
task counts shared q-grams in overlapping bands of diagonals, keeps the regions that
reach this number, and verifies them by an alignment inside the band.

A document may also quote only a part of an item. So any QUOTE letters in a row are
sought too, wherever in the item they start.

Texts are compared by their letters and digits in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primeledger.llm.texts import folded, sliced

Q = 8
#: Edits allowed per letter of a passage.
EDIT_RATE = 0.1
#: Longer items are sought in passages of this many letters, each starting in the middle of the last.
PASSAGE = 160
#: Shorter passages must stand in the document letter by letter.
EXACT_BELOW = 60
#: Any part of an item with this many letters counts, wherever it starts; at most 64.
QUOTE = 60
_QUOTE_EDITS = int(EDIT_RATE * QUOTE)
#: Starts of quotes that are first tried together, by the letters that they share.
_STEP = 10
#: Letters of the items that one pass over the documents seeks; more items take more passes.
BLOCK_LETTERS = 2_000_000
_SLOTS = 22
_ROWS = 1 << 14  # alignments at a time


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters and digits of all texts in one array, and where each text ends in it."""
    codes, ends = folded(texts)
    kept = codes > 0
    return codes[kept], np.append(0, np.cumsum(kept))[ends]


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the Q letters from each place."""
    h, width = codes * np.uint32(0x9E3779B1), 1
    while width < Q:
        h = h[:-width] * np.uint32(0x85EBCA77 + 2 * width) + (h[width:] ^ (h[width:] >> np.uint32(15)))
        width *= 2
    return h ^ (h >> np.uint32(13))


def edits_inside(passage: np.ndarray, region: np.ndarray, most: int) -> int:
    """Fewest edits that turn the passage into some part of the region; ``most`` + 1 if more.

    The alignment may start and end anywhere in the region.
    """
    if region.tobytes().find(passage.tobytes()) % region.itemsize == 0:  # -1 when it isn't there
        return 0
    row = np.zeros(region.size + 1, np.int64)
    steps = np.arange(region.size + 1)
    for i, c in enumerate(passage):
        new = np.append(i + 1, np.minimum(row[:-1] + (region != c), row[1:] + 1))
        row = np.minimum.accumulate(new - steps) + steps  # letters that only the region has
        if row.min() > most:
            return most + 1
    return int(row.min())


def fewest_edits(passages: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Of each row: the fewest edits that turn the passage into some part of the region.

    Passages have up to 64 letters, and a column of the alignment is held in the bits of
    two numbers (Myers, 1999).
    """
    n, m = passages.shape
    padded = np.zeros((n, 64), passages.dtype)
    padded[:, :m] = passages
    one, top = np.uint64(1), np.uint64(m - 1)
    up, down = np.full(n, ~np.uint64(0)), np.zeros(n, np.uint64)
    edits = np.full(n, m, np.int64)
    best = edits.copy()
    for letter in regions.T:
        same = np.packbits(padded == letter[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
        across = (((same & up) + up) ^ up) | same
        more, less = down | ~(across | up), up & across
        edits += ((more >> top) & one).astype(np.int64) - ((less >> top) & one).astype(np.int64)
        more, less, same = more << one, less << one, same | down
        up, down = less | ~(same | more), more & same
        np.minimum(best, edits, out=best)
    return best


class Passages:
    """The items' passages, and an index of their q-grams.

    Besides the passages that count as a whole there are stretches of two quotes'
    length, each starting in the middle of the last, so that every quote lies in one.
    """

    def __init__(self, items: list[tuple[int, str]]):
        codes, ends = letters([t for _, t in items])
        self.item, self.codes, stretch = [], [], []
        for (item, _), i, j in zip(items, [0, *ends.tolist()], ends.tolist()):
            for starts, size in ((range(i, max(i + 1, j - PASSAGE // 2), PASSAGE // 2), PASSAGE),
                                 (range(i, j - QUOTE, QUOTE), 2 * QUOTE)):
                for at in starts:
                    part = codes[at:min(at + size, j)]
                    if part.size >= Q:
                        self.item.append(item)
                        self.codes.append(part)
                        stretch.append(size != PASSAGE)
        self.stretch = np.array(stretch, bool)
        sizes = np.array([c.size for c in self.codes], np.int64)
        self.edits = np.where(self.stretch, _QUOTE_EDITS, np.where(sizes < EXACT_BELOW, 0, (EDIT_RATE * sizes).astype(np.int64)))
        self.needed = np.maximum(1, np.where(self.stretch, QUOTE, sizes) + 1 - Q - Q * self.edits)
        # a band is as wide as two edit budgets, or one for quotes; the next one starts in its middle
        self.width = np.where(self.stretch, 1, 2) * self.edits + 1
        grams = [gram_hashes(c) for c in self.codes]
        hashes = np.concatenate(grams) if grams else np.zeros(0, np.uint32)
        of = np.repeat(np.arange(len(grams)), [g.size for g in grams])
        at = np.concatenate([np.arange(g.size) for g in grams]) if grams else np.zeros(0, np.int64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.of, self.at = hashes[order], of[order], at[order]
        self.slots = np.zeros(1 << _SLOTS, bool)
        self.slots[self.hashes >> np.uint32(32 - _SLOTS)] = True

    def find(self, texts: list[str]) -> dict[tuple[int, int], int]:
        """The fewest edits of each (index of a text, item) where a passage of the item stands in the text.

        Where only a quote does, they are the quote's.
        """
        codes, ends = letters(texts)
        if codes.size < Q or not self.codes:
            return {}
        hashes = gram_hashes(codes)
        place = np.flatnonzero(self.slots[hashes >> np.uint32(32 - _SLOTS)])
        first, last = (np.searchsorted(self.hashes, hashes[place], side) for side in ("left", "right"))
        n = last - first
        place, first, n = place[n > 0], first[n > 0], n[n > 0]
        hit = np.repeat(first - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
        passage, start = self.of[hit], np.repeat(place, n) - self.at[hit] + PASSAGE  # the diagonal, above 0

        band = start // self.width[passage]
        rows = codes.size + 2 * PASSAGE
        keys = np.concatenate([passage * rows + band, passage * rows + band - 1])
        found, counts = np.unique(keys[keys >= 0], return_counts=True)
        out: dict[tuple[int, int], int] = {}
        found = found[counts >= self.needed[found // rows]]
        quoted = self.stretch[found // rows]
        for key in found[~quoted].tolist():
            p, b = divmod(key, rows)
            most, wide = int(self.edits[p]), int(self.width[p])
            low = max(0, b * wide - PASSAGE - most)
            middle = b * wide + wide - PASSAGE + self.codes[p].size // 2
            text = int(np.searchsorted(ends, min(middle, codes.size - 1), "right"))
            for t in {text, max(0, text - 1), min(len(texts) - 1, text + 1)}:  # the band may touch a neighbour
                i = max(low, int(ends[t - 1]) if t else 0)
                j = min((b + 2) * wide - PASSAGE + self.codes[p].size + most, int(ends[t]))
                if j - i >= self.codes[p].size - most and out.get((t, self.item[p])) != 0:
                    edits = edits_inside(self.codes[p], codes[i:j], most)
                    if edits <= most:
                        out[t, self.item[p]] = min(edits, out.get((t, self.item[p]), edits))

        quotes: dict[tuple[int, int], int] = {}
        p, b = np.divmod(found[quoted], rows)
        for k in range(0, p.size, _ROWS // 8):
            part = slice(k, k + _ROWS // 8)
            for t, i, edits in self._quotes(p[part], b[part] * self.width[p[part]] - PASSAGE, codes, ends):
                quotes[t, self.item[i]] = min(edits, quotes.get((t, self.item[i]), edits))
        return quotes | out

    def _quotes(self, p: np.ndarray, low: np.ndarray, codes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(index of a text, stretch, edits) of quotes from the stretches ``p``, whose bands start at the places ``low``."""
        spread = 2 * (_QUOTE_EDITS + 1) + 2 * _QUOTE_EDITS  # letters that a region has more than its quote
        sizes = np.array([self.codes[i].size for i in p.tolist()], np.int64)
        letters_of = np.zeros((p.size, 2 * QUOTE), codes.dtype)
        for row, i in enumerate(p.tolist()):
            letters_of[row, :sizes[row]] = self.codes[i]
        low = low - _QUOTE_EDITS
        # a region that touches several texts is searched in each by itself
        first, last = (np.searchsorted(ends, np.clip(x, 0, codes.size - 1), "right") for x in (low, low + sizes + spread - 1))
        row = np.repeat(np.arange(p.size), last - first + 1)
        text = np.arange(row.size) - np.searchsorted(row, row) + first[row]

        def within(row: np.ndarray, text: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
            """The fewest edits of the ``size`` letters from ``at`` in each row's stretch."""
            edits = np.zeros(row.size, np.int64)
            for k in range(0, row.size, _ROWS):
                r, t, a = (x[k:k + _ROWS, None] for x in (row, text, at))
                place = low[r] + a + np.arange(size + spread)
                inside = (place >= np.where(t > 0, ends[t - 1], 0)) & (place < ends[t])
                region = np.where(inside, codes[np.clip(place, 0, codes.size - 1)], np.uint32(0xFFFFFFFF))
                edits[k:k + _ROWS] = fewest_edits(letters_of[r, a + np.arange(size)], region)
            return edits

        # quotes that start at up to _STEP places in a row share these letters
        shared = QUOTE - _STEP + 1
        at = np.tile(np.arange(0, QUOTE + _STEP, _STEP), row.size)
        row, text = (np.repeat(x, at.size // max(1, row.size)) for x in (row, text))
        fits = at + shared <= sizes[row]
        row, text, at = row[fits], text[fits], at[fits]
        near = within(row, text, at, shared) <= _QUOTE_EDITS
        row, text, at = (np.repeat(x[near], _STEP) for x in (row, text, at))
        at = at - np.arange(at.size) % _STEP
        fits = (at >= 0) & (at + QUOTE <= sizes[row])
        row, text, at = row[fits], text[fits], at[fits]
        edits = within(row, text, at, QUOTE)
        held = edits <= _QUOTE_EDITS
        yield from zip(text[held].tolist(), p[row[held]].tolist(), edits[held].tolist())


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in lists of about BLOCK_LETTERS at most, each read by itself."""
    items = benchmark.where("text is not null").select("item_id", "text")
    n = 1 + int(items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]) // BLOCK_LETTERS
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == k) if n > 1 else items
        yield [tuple(r) for r in block.collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each (doc_id, item_id) where the document holds a passage or quote of the item, with its fewest ``edits``.

    Repeated rows give repeated results. Null and empty texts hold nothing; items
    with fewer than 8 letters are not sought.
    """
    found = None
    for items in _blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            passages = Passages(items)
            for batch in sliced(batches, "text"):
                leaks = passages.find([t or "" for t in batch["text"].to_pylist()])
                rows = batch["doc_id"].take(pa.array([t for t, _ in leaks], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array([i for _, i in leaks], pa.int64()), pa.array(leaks.values(), pa.int32())],
                    names=["doc_id", "item_id", "edits"])

        part = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, item_id long, edits int")
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage or quote of any item, with their own columns."""
    for items in _blocks(benchmark):
        def run(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            passages = Passages(items)
            for batch in sliced(batches, "text"):
                clean = np.ones(batch.num_rows, bool)
                clean[[t for t, _ in passages.find([t or "" for t in batch["text"].to_pylist()])]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
