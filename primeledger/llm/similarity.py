"""Near-duplicate join: documents whose sets of word n-grams have a Jaccard similarity of at least 0.8.

Documents with equal sets form a class, which is compared once. Minhash bands
bring together classes that may be similar; the band and row counts follow from the
wanted recall. Classes that share bands, directly or through others, form a cluster.
Each cluster's texts are shuffled once and compared on their full n-gram sets, large
clusters in pairs of blocks, and only link counts and a spanning tree leave the task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primeledger.llm.texts import folded, sliced
from primeledger.llm.urls import may_be_in
from primeledger.operators.graph import component_stars
from primeledger.sources.writers import keep

WORDS = 5
THRESHOLD = 0.8
#: Share of the pairs at the threshold that the bands must bring together.
RECALL = 0.9999
HASHES = 128
#: Characters that are hashed at a time; each takes about 40 bytes then.
AT_ONCE = 500_000
#: Classes of a cluster that one task compares with as many others.
BLOCK = 1000


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """The (bands, rows) with the most rows, so the fewest false candidates, that still reach the recall."""
    fits = [(hashes // r, r) for r in range(1, hashes + 1)
            if 1 - (1 - threshold ** r) ** (hashes // r) >= recall]
    return fits[-1] if fits else (hashes, 1)


def gram_sets(texts: list[str], words: int = WORDS) -> list[np.ndarray]:
    """Each text's sorted, distinct hashes of runs of ``words`` words; shorter texts have one run of all.

    About ``AT_ONCE`` characters are hashed at a time, which bounds the memory for all but a longer text.
    """
    out, start, held = [], 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > AT_ONCE:
            out += _gram_sets(texts[start:i], words)
            start, held = i, 0
        held += len(text)
    return out + _gram_sets(texts[start:], words)


def _gram_sets(texts: list[str], words: int) -> list[np.ndarray]:
    codes, ends = folded(texts)
    inside = codes > 0
    edge = np.zeros(codes.size + 1, bool)
    edge[ends] = True  # words end with their text
    starts = np.flatnonzero(inside & (~np.append(False, inside[:-1]) | edge[:-1]))
    # a word's hash is its part of a running polynomial, shifted back to the word's start
    base, back = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
    power, inverse = np.full(codes.size, base), np.full(codes.size, back)
    if codes.size:
        power[0] = inverse[0] = 1
    running = np.append(np.uint64(0), np.cumsum(codes.astype(np.uint64) * np.cumprod(power)))
    limits = np.append(starts, codes.size)
    word = (running[limits[1:]] - running[starts]) * np.cumprod(inverse)[starts]
    word = _mix(word)

    first = np.searchsorted(starts, np.append(0, ends[:-1]))
    last = np.append(first[1:], starts.size)
    run = np.zeros(max(0, word.size - words + 1), np.uint64)
    for k in range(words):
        run = _mix(run * base + word[k:k + run.size])
    out = []
    for i, j in zip(first.tolist(), last.tolist()):
        if j - i >= words:
            out.append(np.unique(run[i:j - words + 1]))
        else:
            whole = np.zeros(min(1, j - i), np.uint64)
            for w in word[i:j]:
                whole = _mix(whole * base + w)
            out.append(whole)
    return out


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One hash per band of each set's minhashes; sets must not be empty."""
    rng = np.random.default_rng(7)
    flip, factor = rng.integers(0, 1 << 32, (2, bands * rows), np.uint32)
    items = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.append(0, np.cumsum([s.size for s in sets])[:-1])
    keys = np.zeros((bands, len(sets)), np.uint64)
    for k in range(bands * rows):
        least = np.minimum.reduceat((items ^ flip[k]) * (factor[k] | np.uint32(1)), starts)
        keys[k // rows] = _mix(keys[k // rows] * np.uint64(0x9E3779B97F4A7C15) + least + np.uint64(k))
    return keys.T.view(np.int64)


def set_key(grams: np.ndarray) -> bytes | None:
    """A digest that only equal sets share; none for an empty set."""
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if grams.size else None


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, ``key`` (digest of the n-gram set; null without words) and the band hashes."""
    bands, rows = choose_bands()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", 2_000_000):
            sets = gram_sets([t or "" for t in batch["text"].to_pylist()])
            keys = [set_key(s) for s in sets]
            some = [s for s in sets if s.size]
            hashes = iter(band_keys(some, bands, rows).tolist() if some else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(keys, pa.binary()),
                 pa.array([next(hashes) if s.size else None for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "key", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, key binary, bands array<long>")


def shared_grams(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many n-grams each two sets have in common, by products of 0/1 matrices."""
    out = np.zeros((len(sets), len(sets)), np.float32)
    owner = np.repeat(np.arange(len(sets)), [s.size for s in sets])
    grams, index, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = n[index] > 1
    owner, index = owner[common], (np.cumsum(n > 1) - 1)[index[common]]
    order = np.argsort(index, kind="stable")
    owner, index = owner[order], index[order]
    cuts = np.searchsorted(index, np.arange(0, int((n > 1).sum()) + columns, columns))
    for k, (i, j) in enumerate(zip(cuts, cuts[1:])):
        matrix = np.zeros((len(sets), columns), np.float32)
        matrix[owner[i:j], index[i:j] - k * columns] = 1
        out += matrix @ matrix.T
    return out


def links_within(keys: list[bytes], sizes: list[int], sets: list[np.ndarray], sides: list[int],
                 threshold: float = THRESHOLD) -> list[tuple[bytes, bytes, int]]:
    """(key, root, documents linked) of every class with a link; linked classes share a root.

    With two ``sides``, only pairs across them count.
    """
    n = np.array([s.size for s in sets], np.float64)
    shared, side = shared_grams(sets), np.array(sides)
    similar = shared >= threshold * (n[:, None] + n[None, :] - shared) - 1e-6
    np.fill_diagonal(similar, False)
    if side.any() and not side.all():
        similar &= side[:, None] != side[None, :]
    degree = similar @ np.array(sizes, np.int64)
    root = np.arange(len(keys))
    for i in range(len(keys)):
        if root[i] == i and degree[i]:
            todo = [i]
            while todo:
                near = np.flatnonzero(similar[todo.pop()])
                near = near[(root[near] == near) & (near != i)]
                root[near] = i
                todo += near.tolist()
    return [(keys[i], keys[root[i]], int(degree[i])) for i in np.flatnonzero(degree)]


def clustered_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """doc_id and text of the documents that stand for ``members`` of clusters, and of few others."""
    return docs.select("doc_id", "text").where(may_be_in(members.select(F.col("copy_of").alias("doc_id")), "doc_id"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's id with its class, the smallest doc_id it is linked to directly or through others.

    ``n_links`` counts the other documents whose n-gram set is similar enough,
    copies included; ``copy_of`` is the smallest doc_id with an equal set. One row per
    input row; repeated rows are copies of each other. Documents without words have
    no links and are their own class.
    """
    signed = keep(signatures(docs))
    classes = keep(signed.where("key is not null and doc_id is not null").groupBy("key").agg(
        F.count("*").alias("size"), F.min(F.struct("doc_id", "bands")).alias("_first"))
        .select("key", "size", F.col("_first.doc_id").alias("copy_of"), "_first.bands"))

    banded = classes.select("key", F.posexplode("bands").alias("band", "hash"))
    buckets = (banded.groupBy("band", "hash").agg(F.min("key").alias("low"), F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    near = component_stars(banded.join(buckets, ["band", "hash"]).where("key != low")
                           .select(F.col("key").alias("src"), F.col("low").alias("dst")).distinct())
    clusters = near.withColumnRenamed("node", "key").union(near.select("component", "component").distinct())
    members = keep(clusters.join(classes.drop("bands"), "key"))

    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (members.join(blocks, "component")
             .withColumn("own", F.pmod(F.hash("key"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.struct("component", F.least("own", "other").alias("a"),
                              F.greatest("own", "other").alias("b")).alias("task"),
                     "key", "size", (F.col("own") > F.col("other")).cast("int").alias("side"),
                     F.col("copy_of").alias("doc_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, lambda r: tuple(r["task"].values())):
            group = list(group)
            sets = gram_sets([r["text"] or "" for r in group])
            # rows that repeat a doc_id may bring another text than the class's, or the same one again
            own = {r["key"]: (r["size"], s, r["side"]) for r, s in zip(group, sets) if set_key(s) == r["key"]}
            found = links_within(list(own), *map(list, zip(*own.values()))) if own else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.binary(), pa.binary(), pa.int64()))],
                names=["key", "root", "links"])

    links = keep(clustered_texts(docs, members).join(dealt, "doc_id").select("task", "key", "size", "side", "text")
                 .repartition("task").sortWithinPartitions("task")
                 .mapInArrow(run, "key binary, root binary, links long"))
    return _described(signed, classes, links)


def _described(signed: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """One row per document from its class's links."""
    stars = component_stars(links.select(F.col("key").alias("src"), F.col("root").alias("dst")))
    degrees = links.groupBy("key").agg(F.sum("links").alias("links"))
    linked = (classes.drop("bands").join(degrees, "key").join(stars.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    lowest = linked.groupBy("component").agg(F.min("copy_of").alias("class_id"))
    known = (classes.drop("bands").join(linked.join(lowest, "component").select("key", "links", "class_id"), "key", "left")
             .select("key", "copy_of", F.coalesce("class_id", "copy_of").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links")))
    return (signed.select("doc_id", "key").join(known, "key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("copy_of", "doc_id").alias("copy_of")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The first document of every near-duplicate class, with its own columns.

    Of repeated rows with the class's smallest id, one stays. Rows without an id have
    no class and stay.
    """
    firsts = near_duplicates(docs).where("doc_id = class_id").select("doc_id").distinct()
    numbered = docs.where("doc_id is not null").join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return numbered.unionByName(docs.where("doc_id is null"))
