"""Passages that repeat across documents, removed to the byte.

Suffixes are refined as in a suffix array, by bucket identifiers: the identifier of a
suffix's first 2w bytes is made of those of its first w bytes and of the suffix w bytes
further on, and so on up to the passage length. Identifiers are hashes, so suffixes
in different tasks share them and no document is sorted against another.

Only suffixes of one kind of place are exchanged: neighbouring passages with the same
smallest 24-byte bucket form a piece, about one in 14 bytes. An equal piece in an
earlier document settles all its passages at once. Where a bucket's pieces differ, at
the ends of repeats, their passages are refined one by one.

Pieces and passages travel as lists, one row for a slice of documents and a task, so
that one takes little more room than its identifiers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primeledger.llm.texts import sliced
from primeledger.llm.urls import may_be_in
from primeledger.sources.writers import keep

LENGTH = 50
#: Bytes of text whose pieces one task compares.
TASK_BYTES = 16_000_000
#: Bytes of text that a worker refines at once; its arrays take about 50 times as much.
SLICE = 2_000_000
_RUN = LENGTH - 24 + 1  # the 24-byte buckets of a passage


def _join(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The identifiers of longer suffixes from two of shorter ones."""
    h = (first * np.uint64(0x9E3779B97F4A7C15)) ^ later
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Suffixes:
    """The passages of some texts: where they start, their identifiers, and the pieces that they form."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(texts)), np.maximum(0, sizes - LENGTH + 1))
        first = np.append(0, np.cumsum(np.maximum(0, sizes - LENGTH + 1)))[:-1]
        self.start = np.arange(owner.size) - first[owner] + (self.ends - sizes)[owner]
        if not owner.size:
            self.passage, self.piece = np.zeros(0, np.int64), np.zeros(0, np.int64)
            self.bucket, self.whole, self.text = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
            return
        ids, width = self.data.astype(np.uint64) + np.uint64(1), 1
        while width < 16:
            ids, width = _join(ids[:-width], ids[width:]), 2 * width
        low = _join(ids[:-8], ids[8:])  # buckets of 24 bytes
        ids = _join(ids[:-16], ids[16:])  # of 32
        passage = _join(ids[:-18], ids[18:])[self.start]  # of 50
        for step in (1, 2, 4, 8, _RUN - 16):  # the smallest of each passage's buckets
            low = np.minimum(low[:-step], low[step:])
        low = low[self.start]

        fresh = np.append(True, (low[1:] != low[:-1]) | (owner[1:] != owner[:-1]))
        index = np.arange(low.size)
        fresh |= (index - np.maximum.accumulate(np.where(fresh, index, 0))) % _RUN == 0
        begin = np.flatnonzero(fresh)
        last = np.append(begin[1:], low.size) - 1
        self.passage, self.piece = passage.view(np.int64), np.cumsum(fresh) - 1
        self.bucket, self.text = low[begin].view(np.int64), owner[begin]
        self.whole = _join(_join(passage[begin], passage[last]), (last - begin).astype(np.uint64)).view(np.int64)

    def without(self, gone: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Per text: bytes and runs removed with the passages ``gone``, and the bytes that stay."""
        change = np.zeros(self.data.size + 1, np.int32)
        change[self.start[gone]] += 1  # starts are distinct
        change[self.start[gone] + LENGTH] -= 1
        covered = np.cumsum(change[:-1]) > 0
        for i, j in zip(np.append(0, self.ends[:-1]), self.ends):
            part = covered[i:j]
            runs = int(np.count_nonzero(part[1:] & ~part[:-1])) + int(part[:1].sum())
            yield int(part.sum()), runs, self.data[i:j][~part].tobytes()


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]


def _lists(keys: np.ndarray, owner: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """One list per key, in order, of the values that it owns; ``keys`` ascend and hold every owner."""
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], keys, "right")
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values[order]))


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists, and the row of each; a null list is empty."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lists)), sizes)


_DEALT = "task int, known boolean, bucket array<int>, id array<long>, doc_id array<long>"


def _deal(bucket: np.ndarray, ids: np.ndarray, doc: np.ndarray, tasks: int) -> Iterator[pa.RecordBatch]:
    """The distinct ids of a slice of documents, each for its first document, dealt to tasks by bucket.

    The slice's other documents that hold an id are ``known`` to repeat it and are dealt
    evenly, so however many documents share one, few meet.
    """
    order = np.lexsort((doc, ids))
    bucket, ids, doc = bucket[order], ids[order], doc[order]
    fresh = np.append(True, ids[1:] != ids[:-1])[:ids.size]
    again = np.append(False, (ids[1:] == ids[:-1]) & (doc[1:] == doc[:-1]))[:ids.size]
    first = doc[np.maximum.accumulate(np.where(fresh, np.arange(doc.size), 0))] if doc.size else doc
    known = doc > first
    mixed = _join(bucket.view(np.uint64), bucket.view(np.uint64))
    task = np.where(known, doc % tasks, (mixed >> np.uint64(32)).astype(np.int64) % tasks)
    for kind, sent in ((False, fresh), (True, known & ~again)):
        rows = np.flatnonzero(sent)
        rows = rows[np.argsort(doc[rows], kind="stable")]  # equal neighbours compress well
        keys = np.unique(task[rows])
        near = mixed[rows].astype(np.uint32).view(np.int32) if not kind else np.zeros(rows.size, np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.int32()), pa.array(np.full(keys.size, kind)),
             *[_lists(keys, task[rows], x) for x in (near, ids[rows], doc[rows])]],
            names=["task", "known", "bucket", "id", "doc_id"])


def _compare(batches: Iterator[pa.RecordBatch], tasks: int) -> Iterator[pa.RecordBatch]:
    """The ids that an earlier document holds too, and the ``unsure`` first ones of those that share a bucket with others.

    They are dealt to tasks by document, one list for each task.
    """
    parts = [(b["known"].to_numpy(zero_copy_only=False)[_flat(b["id"])[1]],
              *[_flat(b[k])[0] for k in ("bucket", "id", "doc_id")]) for b in batches]
    if not parts:
        return
    known, bucket, ids, doc = map(np.concatenate, zip(*parts))
    settled = ids[known], doc[known]
    bucket, ids, doc = bucket[~known], ids[~known], doc[~known]
    order = np.lexsort((doc, ids, bucket))
    bucket, ids, doc = bucket[order], ids[order], doc[order]
    new_bucket = np.append(True, bucket[1:] != bucket[:-1])[:doc.size]
    new_id = new_bucket | np.append(True, ids[1:] != ids[:-1])[:doc.size]
    if doc.size:
        first = doc[np.maximum.accumulate(np.where(new_id, np.arange(doc.size), 0))]
        starts = np.flatnonzero(new_bucket)
        sizes = np.diff(np.append(starts, doc.size))
        differs = np.repeat(np.minimum.reduceat(doc, starts), sizes) < np.repeat(
            np.maximum.reduceat(np.where(new_id, doc, np.iinfo(np.int64).min), starts), sizes)
        repeated, unsure = first < doc, new_id & differs
    else:
        repeated = unsure = new_id
    doc = np.concatenate([settled[1], doc[repeated], doc[unsure]])
    ids = np.concatenate([settled[0], ids[repeated], ids[unsure]])
    order = np.argsort(doc, kind="stable")  # equal neighbours compress well
    is_unsure = order >= doc.size - np.count_nonzero(unsure)
    doc, ids = doc[order], ids[order]
    task = (_join(doc.view(np.uint64), doc.view(np.uint64)) >> np.uint64(32)).astype(np.int64) % tasks
    keys = np.unique(task)
    yield pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int32()), *[_lists(keys, task, x) for x in (doc, ids, is_unsure)]],
        names=["task", "doc_id", "id", "unsure"])


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with its ids that are repeated and those that are unsure."""
    parts = [[_flat(b[k])[0] for k in ("doc_id", "id", "unsure")] for b in batches]
    if parts:
        doc, ids, unsure = map(np.concatenate, zip(*parts))
        docs = np.unique(doc)
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs), *[_lists(docs, doc[kind], ids[kind]) for kind in (~unsure, unsure)]],
            names=["doc_id", "repeated", "unsure"])


def _compared(dealt: DataFrame, tasks: int) -> DataFrame:
    marks = dealt.repartitionById(tasks, "task").mapInArrow(
        lambda batches: _compare(batches, tasks), "task int, doc_id array<long>, id array<long>, unsure array<boolean>")
    return keep(marks.repartitionById(tasks, "task").mapInArrow(
        _by_document, "doc_id long, repeated array<long>, unsure array<long>"))


def _marked(docs: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that may have marks, with their ``marks`` (null for a few), and the others.

    A Bloom filter keeps the others' texts out of the join's shuffle.
    """
    marks = marks.where(F.size("marks") > 0)
    maybe = may_be_in(marks, "doc_id")
    per_doc = marks.groupBy("doc_id").agg(F.flatten(F.collect_list("marks")).alias("marks"))
    return docs.where(maybe).join(per_doc, "doc_id", "left"), docs.where(~maybe)


def _has_mark(ids: np.ndarray, text: np.ndarray, marks: pa.ListArray) -> np.ndarray:
    """Which identifiers are among the marks of their own text."""
    wanted, owner = _flat(marks)
    return np.isin(_join(ids.view(np.uint64), text.astype(np.uint64)),
                   _join(wanted.astype(np.int64).view(np.uint64), owner.astype(np.uint64)))


def _pieces(docs: DataFrame, tasks: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", SLICE):
            s = Suffixes(_texts(batch))
            yield from _deal(s.bucket, s.whole, batch["doc_id"].to_numpy()[s.text], tasks)

    return docs.mapInArrow(run, _DEALT)


def _passages(docs: DataFrame, tasks: int) -> DataFrame:
    """The passages in the documents' marked pieces, each its own bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", SLICE):
            s = Suffixes(_texts(batch))
            found = _has_mark(s.whole, s.text, batch["marks"])[s.piece]
            ids = s.passage[found]
            yield from _deal(ids, ids, batch["doc_id"].to_numpy()[s.text[s.piece[found]]], tasks)

    return docs.mapInArrow(run, _DEALT)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text", SLICE):
        texts, marks = _texts(batch), batch["marks"]
        s = Suffixes(texts)
        gone = _has_mark(s.whole, s.text, marks)[s.piece] | _has_mark(s.passage, s.text[s.piece], marks)
        rows = [(len(t), *r) for t, r in zip(texts, s.without(gone))]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *[pa.array([r[k] for r in rows], t) for k, t in enumerate(
                (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of any 50-byte passage that also starts in a document with a smaller id.

    Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and ``kept``, the bytes
    that stay. One row per input row. A null text is empty; rows that share an id are
    not earlier than each other; a row without an id is left whole and repeats nothing.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    numbered = docs.where("doc_id is not null")
    size = numbered.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tasks = 1 + int(size) // TASK_BYTES
    pieces = _compared(_pieces(numbered, tasks), tasks)
    some, _ = _marked(numbered, pieces.select("doc_id", F.col("unsure").alias("marks")))
    passages = _compared(_passages(some.select("doc_id", "text", "marks"), tasks), tasks)
    maybe, others = _marked(docs, pieces.union(passages).select("doc_id", F.col("repeated").alias("marks")))
    changed = maybe.select("doc_id", "text", "marks").mapInArrow(
        _removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    none = F.lit(0).cast("long")
    return changed.unionByName(others.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"),
        none.alias("n_spans"), F.col("text").cast("binary").alias("kept")))
