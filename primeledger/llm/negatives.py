"""Hard negatives: for an anchor and a positive, the vectors of other labels that score almost as high.

Vectors are searched with an inverted multi-index. Each half of the vector space has its
own codebook, and a pair of codewords, one for each half, is a cell. For an anchor, the two
lists of codewords are walked together, best sum of half scores first, with a heap. A
half's bound includes the radius of its codeword, so no vector in a cell scores higher
than the cell's sum. The walk stops when no remaining cell can change the answer: results
are exact, not approximate.

Vectors and anchors are dealt into blocks of bounded size, each pair of blocks is searched
by one task, and only its best few rows leave it.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from primeledger.llm import texts  # its functions reach the executors by value
from primeledger.sources.writers import keep

#: Vectors on which the codebooks are fitted, codewords in each, and refinements of them.
SAMPLE, CODEWORDS, REFINEMENTS = 4096, 16, 8
#: Vectors, and anchors, that one task holds at a time.
BLOCK = 16_384


def quantised(vectors: DataFrame, vector: str, scale: int) -> DataFrame:
    """``id``, ``label`` and the vector as whole numbers; rows with a null or non-finite part are left out."""
    parts = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    known = vectors.where(F.col("label").isNotNull() & F.col("id").isNotNull() & usable)
    return known.select(F.col("id").cast("long"), F.col("label").cast("long"), parts.alias("vector"))


def fit_codebooks(sample: np.ndarray, codewords: int = CODEWORDS) -> list[np.ndarray]:
    """A codebook for each half of the space, by k-means from spread-out first codewords."""
    books = []
    for half in np.array_split(sample.astype(np.float64), 2, axis=1):
        book = half[np.linspace(0, len(half) - 1, min(codewords, len(half))).astype(int)]
        for _ in range(REFINEMENTS):
            code = nearest(half, book)
            book = np.array([half[code == k].mean(axis=0) if (code == k).any() else book[k] for k in range(len(book))])
        books.append(book)
    return books


def nearest(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The closest codeword of each point."""
    return np.argmax(points @ book.T - (book ** 2).sum(axis=1) / 2, axis=1)


class MultiIndex:
    """One block of vectors, sorted by cell and within a cell by id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]):
        cut = books[0].shape[1]
        self.halves = [vectors[:, :cut], vectors[:, cut:]]
        codes = [nearest(h, b) for h, b in zip(self.halves, books)]
        self.books, self.radii = books, []
        for half, book, code in zip(self.halves, books, codes):
            away = np.sqrt(((half - book[code]) ** 2).sum(axis=1))
            radius = np.zeros(len(book))
            np.maximum.at(radius, code, away)
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.ends = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def bounds(self, anchors: np.ndarray) -> list[np.ndarray]:
        """For each anchor and codeword of a half, the most that half can add to a score."""
        halves = np.split(anchors, [self.books[0].shape[1]], axis=1)
        return [half @ book.T + np.sqrt((half ** 2).sum(axis=1))[:, None] * radius[None, :] + 1
                for half, book, radius in zip(halves, self.books, self.radii)]

    def walk(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(bound, start, end) of every cell that holds vectors, highest bound first."""
        a, b = np.argsort(-first), np.argsort(-second)
        first, second, ends = first[a].tolist(), second[b].tolist(), self.ends
        width = len(second)
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = a[i] * width + b[j]
            if ends[cell] < ends[cell + 1]:
                yield -bound, ends[cell], ends[cell + 1]
            if j + 1 < width:
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):  # each cell has one way in
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


def best_in_window(index: MultiIndex, anchor: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], wanted: np.ndarray,
                   windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
    """For each (low, high) window, the ``k`` best (score, id) in it among the wanted vectors, ties by smaller id.

    Scored cells are looked at when their number has doubled. The search ends when every
    window is certified: the next cell's bound is below its low end, or below its k-th score.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in windows]
    scores, places, held, due = [], [], 0, 512

    def settle() -> float:
        """Merge what was scored into the windows; returns the least score that still matters."""
        nonlocal scores, places, held
        if scores:
            score, ids = np.concatenate(scores), index.ids[np.concatenate(places)]
            for w, (low, high) in enumerate(windows):
                inside = np.flatnonzero((score >= low) & (score <= high))
                best = inside[np.lexsort((ids[inside], -score[inside]))[:k]]
                merged = found[w] + [(int(score[n]), int(ids[n])) for n in best]
                found[w] = sorted(merged, key=lambda r: (-r[0], r[1]))[:k]
            scores, places, held = [], [], 0
        return min(found[w][-1][0] if len(found[w]) == k else low for w, (low, _) in enumerate(windows))

    enough = min(low for low, _ in windows)
    for bound, i, j in index.walk(*bounds):
        if held >= due:
            enough, due = settle(), due * 2
        if bound < enough:
            break
        own = np.flatnonzero(wanted[i:j]) + i
        scores.append((index.vectors[i:j] @ anchor)[own - i])
        places.append(own)
        held += j - i
    settle()
    return found


def _block(table: pa.Table, numbers: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a block; of rows that repeat an id, the least one counts."""
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    vectors = flat.reshape(len(ids), -1)
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.append(True, np.diff(ids[order]) > 0)]
        ids, labels, vectors = ids[order], labels[order], vectors[order]
    return ids, labels, vectors.astype(numbers)


def _exact_numbers(largest: int, width: int) -> type:
    """The smallest type that holds every score exactly."""
    most = int(largest) ** 2 * max(1, width)
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def _search(rows: DataFrame, anchors: DataFrame, blocks: tuple[int, int], search: Callable, schema: str) -> DataFrame:
    """``search`` applied to every pair of a block of rows and a block of anchors."""
    def dealt(side: DataFrame, own: int, others: int, ours: str, theirs: str) -> DataFrame:
        return (side.withColumn(ours, F.pmod(F.xxhash64("id"), F.lit(own)).cast("int"))
                .withColumn(theirs, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    return (dealt(rows, blocks[0], blocks[1], "_r", "_a").groupBy("_r", "_a")
            .cogroup(dealt(anchors, blocks[1], blocks[0], "_a", "_r").groupBy("_r", "_a"))
            .applyInArrow(search, schema))


def _filled(width: int) -> Column:
    """The vector with zeros up to, and nothing beyond, a common length."""
    zeros = F.array_repeat(F.lit(0).cast("long"), width)
    return F.slice(F.concat("vector", zeros), 1, width)


def _top(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` best (score, other) for each ``by``, numbered from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   margin: int = 80, scale: int = 256) -> DataFrame:
    """Up to ``negatives`` hard negatives for each anchor and each of its ``positives`` best positives.

    ``vectors`` and ``anchors`` have ``id``, ``label`` and ``vector``; shorter vectors end in
    zeros. Components are multiplied by ``scale`` and rounded down. A score is the inner
    product with the anchor. Positives are the best-scoring vectors of the anchor's label
    other than itself. A hard negative has another label and scores from ``margin`` per
    cent of the positive's score up to all of it. Ties go to the smaller id. Rows with a
    null label or id, a null vector, or a part that is null or not finite take no part; of
    rows that repeat an id, the least (label, vector) counts.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    rows = keep(quantised(vectors, "vector", scale))
    asked = keep(quantised(anchors, "vector", scale))
    n, width, least, largest = rows.select(
        F.count("*"), F.max(F.size("vector")), F.min(F.size("vector")),
        F.max(F.greatest(F.lit(0), F.array_max(F.transform("vector", F.abs))))).first()
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    count = asked.count()
    if not n or not count or not width:
        return vectors.sparkSession.createDataFrame([], out)
    if least < width:
        rows = rows.withColumn("vector", _filled(width))
    numbers = _exact_numbers(largest, width)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    books = fit_codebooks(np.stack(sample.tolist()))
    blocks = (-(-n // BLOCK), -(-count // BLOCK))

    def run(left: pa.Table, right: pa.Table, windows: Callable, same_label: bool) -> Iterator[tuple]:
        if not left.num_rows or not right.num_rows:
            return
        index = MultiIndex(*_block(left, numbers), books)
        ids, labels, wanted = right["id"].to_numpy(), right["label"].to_numpy(), {}
        asked_for = right["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        first, second = index.bounds(asked_for.astype(np.float64))
        for a in range(len(ids)):
            label = labels[a]
            if label not in wanted:
                wanted[label] = (index.labels == label) == same_label
            mask = wanted[label]
            if same_label:
                mask = mask & (index.ids != ids[a])
            spans, names = windows(right, a)
            found = best_in_window(index, asked_for[a].astype(numbers), (first[a], second[a]), mask, spans,
                                   positives if same_label else negatives)
            for name, best in zip(names, found):
                for score, other in best:
                    yield int(ids[a]), name, score, other

    def table(found: Iterator[tuple], schema: pa.Schema) -> pa.Table:
        columns = list(zip(*found)) or [[] for _ in schema]
        return pa.table([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    anywhere, nowhere = [(float("-inf"), float("inf"))], (float("inf"), float("-inf"))
    schema = pa.schema([("id", pa.int64()), ("place", pa.int32()), ("score", pa.int64()), ("other", pa.int64())])
    ddl = "id long, place int, score long, other long"

    def search_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        return table(run(left, right, lambda right, a: (anywhere, [0]), True), schema)

    def search_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        scores = right["scores"].to_pylist() if right.num_rows else []

        def windows(right: pa.Table, a: int) -> tuple[list, range]:
            spans = [(-(-margin * s // 100), s) for s in scores[a]]
            return [span if span[0] <= span[1] else nowhere for span in spans], range(len(spans))

        return table(run(left, right, windows, False), schema)

    asked = asked.withColumn("vector", _filled(width)).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.label", "r.vector")
    best = keep(_top(_search(rows, asked, blocks, search_positives, ddl), ["id"], positives)
                .groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", "score", "other"))).alias("best")))
    known = asked.join(best, "id").withColumn("scores", F.col("best.score")).drop("best")
    near = _top(_search(rows, known, blocks, search_negatives, ddl), ["id", "place"], negatives)
    positive = F.get("best", F.col("place"))
    return near.join(best, "id").select(
        F.col("id").alias("anchor_id"), positive["other"].alias("positive_id"), "rank",
        F.col("other").alias("negative_id"), positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"))
