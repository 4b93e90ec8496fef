"""Token counts of whole texts, by merging many pre-tokens at once in ragged arrays.

The new pre-tokens of a batch lie in one flat array. Each step finds every
sequence's lowest-ranked pair and merges it wherever it stands in that sequence;
what survives when no pair is left are the tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primeledger.llm.vocabulary import Vocabulary, default_vocabulary, every_other, map_tokens


def count_symbols(vocab: Vocabulary, pretokens: list[str]) -> dict[str, int]:
    """The number of tokens that each pre-token ends as."""
    if not pretokens:
        return {}
    pairs, ranks, width = vocab.pair_table()
    wholes = vocab.wholes()
    none = len(vocab.merges)

    symbol, lengths = vocab.symbols(pretokens)
    owner = np.repeat(np.arange(len(pretokens)), lengths)
    counts = lengths.copy()
    while symbol.size > 1 and pairs.size:
        key = symbol[:-1] * width + symbol[1:]
        found = np.minimum(np.searchsorted(pairs, key), pairs.size - 1)
        fits = (pairs[found] == key) & (owner[:-1] == owner[1:])
        rank = np.append(np.where(fits, ranks[found], none), none)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, owner.size)))
        left = every_other(np.flatnonzero((rank == lowest) & (rank < none)), np.arange(1, rank.size + 1))
        if not vocab.rising and left.size:  # a merge may make a pair of lower rank, which then comes first
            left = left[np.append(True, owner[left[1:]] != owner[left[:-1]])]
        if not left.size:
            break
        symbol[left] = wholes[rank[left]]
        np.subtract.at(counts, owner[left], 1)
        stays = lowest < none  # sequences without a pair are done
        stays[left + 1] = False
        symbol, owner = symbol[stays], owner[stays]
    return dict(zip(pretokens, counts.tolist()))


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """Each document's id, UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    One row per input row; a null or empty text has no bytes and no tokens.
    Special strings inside texts count as one token each.
    """
    def gather(counts: pa.ListArray) -> dict:
        total = np.append(0, np.cumsum(counts.values.to_numpy(), dtype=np.int64))
        return {"n_tokens": pa.array(np.diff(total[counts.offsets.to_numpy()]))}

    counted = map_tokens(
        docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), "text"),
        "text", "doc_id long, n_bytes long, n_tokens long", vocabulary or default_vocabulary(), count_symbols, lambda _: 1,
        lambda counts: [sum(counts)], gather)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
