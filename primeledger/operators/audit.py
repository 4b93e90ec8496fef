"""Checks of generated descriptions against the careers that they describe."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from primeledger.functions.names import name_key
from primeledger.operators.ranking import SCORES
from primeledger.sources.shipping import ship_package

#: The longest a description may be.
MOST_WORDS = 250
#: Names that are sought in one pass over the texts; a longer dictionary takes more passes.
NAMES_AT_ONCE = 200_000


def names_in_texts(texts: DataFrame, names: DataFrame, at_once: int = NAMES_AT_ONCE) -> DataFrame:
    """(player_id, name) of texts that contain any of ``names``, ignoring case; the longest such name, then the least.

    All names are sought together, in one automaton a task, whatever their number.
    """
    ship_package()
    wanted = [r[0] for r in names.select(F.lower(names.columns[0]).alias("name")).distinct().orderBy("name").collect()]

    def search(words: list[str]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from ahocorasick import Automaton

            automaton = Automaton()
            for word in words:
                automaton.add_word(word, word)
            automaton.make_automaton()
            for batch in batches:
                ids, found = [], []
                for player_id, text in zip(batch["player_id"].to_pylist(), batch["text"].to_pylist()):
                    hits = {word for _, word in automaton.iter(text)}
                    if hits:
                        ids.append(player_id)
                        found.append(min(hits, key=lambda w: (-len(w), w)))
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(found, pa.string())],
                                                 names=["player_id", "name"])

        return texts.select("player_id", F.lower("text").alias("text")).mapInArrow(run, "player_id string, name string")

    found = [search(wanted[i:i + at_once]) for i in range(0, len(wanted), at_once)]
    if not found:
        return texts.sparkSession.createDataFrame([], "player_id string, name string")
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    longest = F.struct((-F.length("name")).alias("l"), F.col("name").alias("n"))
    return out.groupBy("player_id").agg(F.min(longest)["n"].alias("name"))


def unknown_numbers(text: Column, counts: list[Column], scores: list[Column]) -> Column:
    """The numbers in a text that are neither one of ``counts`` nor a score's size to as many decimals."""
    numbers = F.regexp_extract_all(text, F.lit(r"([0-9]+(?:\.[0-9]+)?)"), 1)

    def known(number: Column) -> Column:
        value = number.cast("double")
        scale = F.pow(F.lit(10.0), F.length(F.substring_index(number, ".", -1)))
        scale = F.when(number.contains("."), scale).otherwise(F.lit(1.0))
        hits = [value == c.cast("double") for c in counts]
        hits += [F.round(value * scale) == F.round(F.abs(s) * scale) for s in scores]
        out = F.lit(False)
        for hit in hits:
            out = out | F.coalesce(hit, F.lit(False))
        return out

    return F.filter(numbers, lambda n: ~known(n))


def audit_descriptions(latest: DataFrame, profiles: DataFrame, teams: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """What is wrong with the current description of each career, one row per finding.

    A description must name its player, have at most ``most_words`` words, name no team
    and state no number that isn't one of the career's. ``detail`` is the part at fault.
    """
    both = latest.select("player_id", "text").join(profiles, "player_id")
    spans = [F.split("prime_span_start", "[^0-9]+"), F.split("prime_span_end", "[^0-9]+")]
    counts = [F.col("prime_season_count"), *[F.get(s, F.lit(i)) for s in spans for i in (0, 1)]]
    words = F.size(F.filter(F.split("text", r"\s+"), lambda w: w != ""))
    unknown = unknown_numbers(F.col("text"), counts, [F.col(s) for s in SCORES])
    key = name_key("player_name")

    def finding(name: str, wrong: Column, detail: Column) -> Column:
        return F.when(wrong, F.struct(F.lit(name).alias("finding"), detail.alias("detail")))

    own = both.select("player_id", unknown.alias("unknown"), words.alias("words"), key.alias("key"), "player_name",
                      name_key("text").alias("text_key"))
    findings = F.array(finding("unnamed", ~F.col("text_key").contains(F.col("key")), F.col("player_name")),
                       finding("too_long", F.col("words") > most_words, F.col("words").cast("string")),
                       finding("unknown_number", F.size("unknown") > 0, F.array_join("unknown", ", ")))
    rows = own.select("player_id", F.inline(F.filter(findings, lambda f: f.isNotNull())))
    named = names_in_texts(both, teams.where(F.trim(teams.columns[0]) != ""))
    return rows.union(named.select("player_id", F.lit("names_team"), "name"))
