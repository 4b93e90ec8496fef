"""Byte-pair encoding of whole texts to token ids, and decoding, with an index of pair occurrences.

The index maps each adjacent pair of symbols to every place where it stands among
the new pre-tokens of a batch. Ranks are applied in ascending order: a merge visits
just the places of its pair and enters the pairs that it makes into the index.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from primeledger.llm.vocabulary import Vocabulary, default_vocabulary, every_other, map_tokens


def merge_pairs(vocab: Vocabulary, pretokens: list[str]) -> dict[str, list[int]]:
    """The token ids of each pre-token."""
    if not pretokens:
        return {}
    keys, ranks, width = vocab.pair_table()
    pairs = {rank: (a, b, whole) for (a, b), (rank, whole) in vocab.merges.items()}

    # all pre-tokens in one array, each followed by a number that is in no pair, linked in both directions
    outside = -width * width
    flat, lengths = vocab.symbols(pretokens)
    ends = np.cumsum(lengths)
    symbol = np.append(np.insert(flat, ends, outside), outside)
    after, before = np.arange(1, symbol.size + 1), np.arange(-1, symbol.size - 1)

    places: defaultdict[int, list[np.ndarray]] = defaultdict(list)  # of each pair, by its rank
    active: list[int] = []

    def enter(left: np.ndarray) -> None:
        """Index the pairs that start at these places."""
        key = symbol[left] * width + symbol[after[left]]
        found = np.minimum(np.searchsorted(keys, key), keys.size - 1)
        fits = keys[found] == key
        rank, at = ranks[found[fits]], left[fits]
        order = np.argsort(rank, kind="stable")
        rank, at = rank[order], at[order]
        starts = np.flatnonzero(np.diff(rank, prepend=-1))
        for r, i, j in zip(rank[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), rank.size]):
            if r not in places:
                heapq.heappush(active, r)
            places[r].append(at[i:j])

    if keys.size:
        enter(np.arange(symbol.size - 1))
    while active:
        rank = heapq.heappop(active)
        left, right, whole = pairs[rank]
        at = np.unique(np.concatenate(places.pop(rank)))
        at = at[(symbol[at] == left) & (symbol[after[at]] == right)]  # earlier merges took some of the symbols
        if left == right:
            at = every_other(at, after)
        if not vocab.rising and at.size > 1:  # a merge may make a pair of lower rank, which then comes first
            enter(at[1:])
            at = at[:1]
        taken = after[at]
        symbol[at], symbol[taken] = whole, -1
        after[at] = after[taken]
        before[after[at]] = at
        enter(np.concatenate([at, before[at][before[at] >= 0]]))

    stays = symbol >= 0
    ids = symbol[stays].tolist()
    stop = np.cumsum(stays)[ends + np.arange(len(pretokens))].tolist()
    return {p: ids[i:j] for p, i, j in zip(pretokens, [0, *stop], stop)}


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Each document's id and the token ids of its whole text, special strings included.

    One row per input row; a null or empty text has an empty list.
    """
    return map_tokens(docs.select("doc_id", "text"), "text", "doc_id long, ids array<int>", vocabulary or default_vocabulary(),
                      merge_pairs, lambda i: [i], chain.from_iterable, lambda ids: {"ids": ids})


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with a column ``decoded``: the tokens of its ``ids`` with a space between them.

    This is the text that the vocabulary's library gives for files without a decoder.
    """
    definition = Path(vocabulary or default_vocabulary()).read_text(encoding="utf-8")
    if json.loads(definition).get("decoder"):
        raise ValueError("only vocabularies without a decoder are supported")

    tokens = Vocabulary(definition).tokens
    by_id = [tokens.get(i, "") for i in range(max(tokens) + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.array(by_id)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part["ids"]
                texts = pa.ListArray.from_arrays(
                    pc.subtract(ids.offsets, ids.offsets[0]), words.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(texts, " ")],
                                                 names=[*part.schema.names, "decoded"])

    schema = encoded.drop("decoded").schema.add("decoded", "string")
    return encoded.drop("decoded").mapInArrow(run, schema)
