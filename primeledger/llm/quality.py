"""Quality rules: a table of thresholds compiled into one projection over whole texts.

All measures are Spark expressions, so a document is judged where it is read:
nothing is shuffled and no Python runs on the executors. A text's words are
split once; the measures of the table are ratios of a few counts over them.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words of the corpus languages, lower case.
STOP_WORDS = {
    "en": ("a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or",
           "that", "the", "this", "to", "was", "with"),
    "de": ("als", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "im", "in", "ist",
           "mit", "nicht", "sich", "und", "von", "zu"),
    "fr": ("au", "avec", "dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "par", "pas",
           "pour", "que", "qui", "sur", "un", "une"),
    "es": ("al", "como", "con", "de", "del", "el", "en", "es", "la", "las", "los", "no", "para", "por",
           "que", "se", "su", "un", "una", "y"),
}


class Rule(NamedTuple):
    """A document passes when ``low <= measure <= high``; a missing bound is open."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Ratios are per word or per line that holds a word.
THRESHOLDS = (
    Rule("n_words", 50, None),
    Rule("repeated_word_ratio", None, 0.5),
    Rule("mean_word_chars", 2.5, 12.0),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.03, None),
    Rule("duplicate_line_ratio", None, 0.5),
    Rule("bullet_line_ratio", None, 0.9),
    Rule("ellipsis_line_ratio", None, 0.3),
)

_SPACE = r"[\x20\x09-\x0D]"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur more than once in ``words``, each word counted once.

    Sorted numbers, made of a window's hash above its position, put windows that
    may be equal side by side. Only these are then sorted and compared by their words.
    """
    n = F.greatest(F.size(words) - 2, F.lit(0))
    first, second, third = (F.slice(words, F.lit(k), n) for k in (1, 2, 3))
    hashes = F.zip_with(F.zip_with(first, second, lambda x, y: F.xxhash64(x, y)), third,
                        lambda h, x: F.xxhash64(h, x))
    places = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    keyed = F.sort_array(F.zip_with(hashes, places, lambda h, at: F.shiftleft(h, 30).bitwiseOR(at.cast("long"))))

    def neighbours(items: Column, equal: Callable, place: Callable) -> Column:
        """Places of the items of a sorted array that equal the one before or after."""
        pairs = F.zip_with(items, F.slice(items, F.lit(2), F.size(items)), lambda x, y: F.when(
            equal(x, y), F.array(place(x), place(y))))
        return F.array_distinct(F.flatten(F.array_compact(pairs)))

    maybe = bind(keyed, lambda k: neighbours(
        k, lambda x, y: F.shiftright(x, 30) == F.shiftright(y, 30),
        lambda x: x.bitwiseAND(F.lit((1 << 30) - 1)).cast("int")))
    windows = F.sort_array(F.transform(maybe, lambda at: F.struct(
        *[F.get(words, at + k).alias(f"w{k}") for k in (-1, 0, 1)], at.alias("at"))))
    same = bind(windows, lambda w: neighbours(
        w, lambda x, y: (x["w-1"] == y["w-1"]) & (x["w0"] == y["w0"]) & (x["w1"] == y["w1"]), lambda x: x["at"]))
    return F.size(F.array_distinct(F.flatten(F.transform(same, lambda at: F.array(at, at + 1, at + 2)))))


def text_measures(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with one struct column ``measures`` of counts and ratios over the whole ``text``.

    Words are runs without ASCII white space. A null or blank text has no words;
    its ratios are 0.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    stop = sorted({w for words in STOP_WORDS.values() for w in words})
    words, lines = F.col("_w"), F.col("_l")
    split = df.select("*", F.array_remove(F.split(value, _SPACE + "+"), "").alias("_w"),
                      F.filter(F.split(value, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_l"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(value, F.lit(r"[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(words),
        "n_stop_words": F.size(F.filter(words, lambda x: F.lower(x).isin(stop))),
        "n_bullets": F.size(F.filter(lines, lambda x: x.rlike(r"^\s*[-*•‣]"))),
        "n_ellipses": F.size(F.filter(lines, lambda x: x.rlike(r"(\.\.\.|…)\s*$"))),
    }
    counted = split.select(*df.columns, F.struct(*[c.cast("long").alias(k) for k, c in counts.items()]).alias("_c"))
    c = F.col("_c")

    def ratio(a: str, b: str) -> Column:
        return F.when(c[b] > 0, c[a] / c[b]).otherwise(F.lit(0.0))

    return counted.select(*df.columns, F.struct(
        *[c[k].alias(k) for k in counts],
        ratio("word_chars", "n_words").alias("mean_word_chars"),
        ratio("n_symbols", "n_words").alias("symbol_ratio"),
        ratio("n_stop_words", "n_words").alias("stop_word_ratio"),
        ratio("n_repeat_words", "n_words").alias("repeated_word_ratio"),
        ratio("n_dup_lines", "n_lines").alias("duplicate_line_ratio"),
        ratio("n_bullets", "n_lines").alias("bullet_line_ratio"),
        ratio("n_ellipses", "n_lines").alias("ellipsis_line_ratio")).alias("measures"))


def failed_rules(thresholds: tuple[Rule, ...] = THRESHOLDS) -> Column:
    """Names of the measures outside their bounds, from the ``measures`` column."""
    m = F.col("measures")
    checks = []
    for rule in thresholds:
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (m[rule.measure] < rule.low)
        if rule.high is not None:
            outside = outside | (m[rule.measure] > rule.high)
        checks.append(F.when(outside, F.lit(rule.measure)))
    return F.array_compact(F.array(*checks))


def quality_report(docs: DataFrame, thresholds: tuple[Rule, ...] = THRESHOLDS) -> DataFrame:
    """Each document's id, measures, failed rules and ``kept``: one row per input row.

    Repeated rows are judged alike. An empty, blank or null text has no words and
    fails the length rule.
    """
    measured = text_measures(docs.select("doc_id", "text"))
    return measured.select("doc_id", "measures", failed_rules(thresholds).alias("failed")) \
        .withColumn("kept", F.size("failed") == 0)


def keep_good(docs: DataFrame, thresholds: tuple[Rule, ...] = THRESHOLDS) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    judged = text_measures(docs.select(own, F.col("text")))
    # Spark moves a plain filter below the projections and repeats their work for every measure in it
    verdict = F.explode_outer(F.array(F.size(failed_rules(thresholds)) == 0)).alias("_good")
    return judged.select("_row", verdict).where("_good").select("_row.*")
