"""Served text: tiers, display formatting, templated descriptions, prompts and generation.

Templated text is built from JVM-side string functions. Generation calls a
caller-supplied generator on the executors through ``mapInPandas`` (one
generator per partition, Arrow batches in and out); a failing row is recorded
with its error and never stops the job.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from primeledger.functions.numbers import fixed2, js_trim
from primeledger.functions.text import MISSING_MARK, longevity_band, span_label, tier
from primeledger.operators.ranking import composite
from primeledger.settings import DEFAULT_WEIGHTS, TierSettings
from primeledger.sources.shipping import ship_package

# The longest reply that a generator is asked for.
REPLY_TOKENS = 250

# Printed in place of a missing score in descriptions and prompts.
NOT_ENOUGH_DATA = "not measured"

DEFAULT_PROMPT_TEMPLATE = (
    "Write a profile of one athlete, at most 60 words long, from this record alone.\n"
    "Begin with the strongest of the four figures and say what it tells about the years below.\n"
    "Each figure is a distance from the average career in standard deviations: 0 is ordinary, 2 is rare.\n"
    "\n"
    "Name: {name}\n"
    "Best years: {span_start} to {span_end}, {season_count} seasons\n"
    "Scoring of single seasons: {peak_z}\n"
    "Part in team wins: {winning_z}\n"
    "Efficiency beside all eras: {era_score}\n"
    "Number of best years: {longevity_z}\n"
)

GENERATED_SCHEMA = T.StructType([
    T.StructField("player_id", T.StringType()), T.StructField("generated_at", T.TimestampType()),
    T.StructField("model", T.StringType()), T.StructField("text", T.StringType()),
    T.StructField("error", T.StringType()),
])


def score_text(col: str, missing: str = NOT_ENOUGH_DATA) -> Column:
    """A score to two decimals, or the fallback phrase when it is missing."""
    return F.coalesce(fixed2(col), F.lit(missing))


def score_tiers(profiles: DataFrame, tiers: TierSettings = TierSettings()) -> DataFrame:
    """Tier of each career score and the band of its longevity."""
    return profiles.select(
        "player_id",
        tier("peak_z", tiers).alias("peak_tier"),
        tier("winning_z", tiers).alias("winning_tier"),
        tier("era_score", tiers).alias("era_tier"),
        longevity_band("longevity_z", tiers).alias("longevity_band"),
    )


def display_profiles(profiles: DataFrame, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Display text: two-decimal scores with a dash for missing ones, and the prime span label."""
    def shown(c: Column) -> Column:
        return F.coalesce(fixed2(c), F.lit(MISSING_MARK))

    return profiles.select(
        "player_id", "player_name",
        span_label("prime_span_start", "prime_span_end", "prime_season_count").alias("span_label"),
        shown(F.col("peak_z")).alias("peak_text"),
        shown(F.col("winning_z")).alias("winning_text"),
        shown(F.col("era_score")).alias("era_text"),
        shown(F.col("longevity_z")).alias("longevity_text"),
        shown(composite(weights)).alias("composite_text"),
    )


# How a description ends, by longevity band.
LONGEVITY_CLAUSES = {
    "long": "hardly anyone stayed on top for so many years",
    "durable": "the level held for years",
    "short": "the best years were soon over",
}


def describe_profiles(profiles: DataFrame, tiers: TierSettings = TierSettings()) -> DataFrame:
    """Two templated sentences per career from its tiers and numbers."""
    def rated(score: str) -> list[Column]:
        return [tier(score, tiers), F.lit(" ("), score_text(score), F.lit(")")]

    endings = F.create_map(*[F.lit(x) for pair in LONGEVITY_CLAUSES.items() for x in pair])
    text = F.concat(
        F.coalesce("player_name", F.lit("This player")), F.lit(" was at best from "), "prime_span_start",
        F.lit(" to "), "prime_span_end", F.lit(", with "), F.col("prime_season_count").cast("string"),
        F.lit(" prime seasons: "), *rated("peak_z"), F.lit(" in single seasons and "), *rated("winning_z"),
        F.lit(" in helping the team win. Beside players of all eras, efficiency was "), *rated("era_score"),
        F.lit("; "), endings[longevity_band("longevity_z", tiers)], F.lit("."))
    return profiles.select("player_id", text.alias("text"))


_PLACEHOLDER = re.compile(r"\{(name|span_start|span_end|season_count|peak_z|winning_z|era_score|longevity_z)\}")


def build_prompts(profiles: DataFrame, template: str = DEFAULT_PROMPT_TEMPLATE) -> DataFrame:
    """One generation prompt per career; the template's placeholders become columns.

    Placeholders: {name}, {span_start}, {span_end}, {season_count}, {peak_z},
    {winning_z}, {era_score}, {longevity_z}. Scores print with two decimals; a
    missing score prints as a fixed fallback phrase.
    """
    fields = {
        "name": F.coalesce(F.col("player_name"), F.lit("unknown name")),
        "span_start": F.col("prime_span_start"),
        "span_end": F.col("prime_span_end"),
        "season_count": F.col("prime_season_count").cast("string"),
        "peak_z": score_text("peak_z"),
        "winning_z": score_text("winning_z"),
        "era_score": score_text("era_score"),
        "longevity_z": score_text("longevity_z"),
    }
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(F.coalesce(fields[m.group(1)], F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return profiles.select("player_id", F.concat(*parts).alias("prompt"))


def generate_texts(prompts: DataFrame, generator_factory: Callable[[], Callable[[str], str]],
                   model: str = "generator", reply_tokens: int | None = None,
                   prompts_per_task: int = 200, carry: tuple[str, ...] = ()) -> DataFrame:
    """Apply a generator to every prompt on the executors; output one attempt row per prompt.

    ``generator_factory`` is called once per partition (one client per task)
    and returns a function prompt -> reply. Replies are trimmed; an exception
    or an empty reply gives a row with null text and the error. Task retries
    may call the generator again, so generation is at-least-once; readers keep
    one current text per id. A task takes about ``prompts_per_task`` prompts, so a
    stopped run keeps what its finished tasks wrote. ``reply_tokens``, if given, is
    passed to the generator as its second argument, the longest reply. Columns of
    ``prompts`` named in ``carry`` stay with their attempt.
    """
    def run(batches):
        import pandas as pd

        gen = None
        factory_error = None
        try:
            gen = generator_factory()
        except Exception as exc:
            factory_error = f"{type(exc).__name__}: {exc}"
        for pdf in batches:
            texts, errors, stamps = [], [], []
            for prompt in pdf["prompt"].tolist():
                text, error = None, factory_error
                if gen is not None:
                    try:
                        reply = gen(prompt) if reply_tokens is None else gen(prompt, reply_tokens)
                        text = reply.strip() if isinstance(reply, str) else None
                        if not text:
                            text, error = None, "empty reply"
                    except Exception as exc:
                        error = f"{type(exc).__name__}: {exc}"
                texts.append(text)
                errors.append(error)
                stamps.append(datetime.now(timezone.utc))
            yield pd.DataFrame({"player_id": pdf["player_id"], "generated_at": pd.to_datetime(stamps),
                                "model": model, "text": texts, "error": errors, **{c: pdf[c] for c in carry}})

    ship_package()
    tasks = 1 + prompts.count() // prompts_per_task
    schema = T.StructType(GENERATED_SCHEMA.fields + [prompts.schema[c] for c in carry])
    return prompts.select("player_id", "prompt", *carry).repartition(tasks).mapInPandas(run, schema)


def successful(store: DataFrame) -> DataFrame:
    """Store rows with a text that is not blank after trimming."""
    return store.where(F.col("text").isNotNull() & (F.length(js_trim(F.col("text"))) > 0))


def pending_descriptions(prompts: DataFrame, store: DataFrame) -> DataFrame:
    """Prompts of careers with no successful stored text yet (failed attempts do not count)."""
    done = successful(store).select("player_id").distinct()
    return prompts.join(done, on="player_id", how="left_anti")


def latest_descriptions(store: DataFrame) -> DataFrame:
    """One current text per id: the latest successful attempt, trimmed; equal times take the smallest text."""
    ok = successful(store).select("player_id", "generated_at", js_trim(F.col("text")).alias("text"))
    order = F.struct((-F.unix_micros("generated_at")).alias("t"), F.col("text").alias("x"))
    best = ok.groupBy("player_id").agg(F.min_by(F.struct("text", "generated_at"), order).alias("b"))
    return best.select("player_id", "b.text", "b.generated_at")


def attach_descriptions(profiles: DataFrame, latest: DataFrame) -> DataFrame:
    """Each career with its current description, null when it has none."""
    return (profiles.select("player_id", "player_name")
            .join(latest.select("player_id", F.col("text").alias("description")), on="player_id", how="left"))


def description_owners(latest: DataFrame, profiles: DataFrame) -> DataFrame:
    """The career behind each current description; 'unknown id' when it matches no career."""
    names = profiles.select("player_id", "player_name", F.lit(True).alias("has_career"))
    joined = latest.select("player_id").join(names, on="player_id", how="left")
    return joined.select("player_id", F.coalesce("player_name", F.lit("unknown id")).alias("player_name"),
                         F.coalesce("has_career", F.lit(False)).alias("has_career"))


def career_cards(profiles: DataFrame, ranks: DataFrame, latest: DataFrame, weights=DEFAULT_WEIGHTS,
                 tiers: TierSettings = TierSettings()) -> DataFrame:
    """Everything the served page shows per career: default rank, formatted scores, tiers, description."""
    shown = display_profiles(profiles, weights).select("player_id", "player_name", "span_label", "composite_text")
    t = score_tiers(profiles, tiers).select("player_id", "peak_tier", "winning_tier", "era_tier")
    d = latest.select("player_id", F.col("text").alias("description"))
    out = (shown.join(ranks.select("player_id", F.col("rank").alias("default_rank")), on="player_id", how="left")
           .join(t, on="player_id", how="left").join(d, on="player_id", how="left"))
    return out.select("player_id", "player_name", "default_rank", "span_label", "composite_text",
                      "peak_tier", "winning_tier", "era_tier", "description")


def template_generator_factory() -> Callable[[str], str]:
    """A deterministic offline generator: restates the prompt's figures as one sentence.

    Used where no language model is reachable, so the generation jobs can run
    end to end; real deployments pass their own factory.
    """
    def gen(prompt: str, reply_tokens: int | None = None) -> str:
        fields = dict(re.findall(r"^([A-Z][A-Za-z -]+): (.*)$", prompt, flags=re.M))
        name, years = fields.get("Name", "This player"), fields.get("Best years", "")
        peak = fields.get("Scoring of single seasons", NOT_ENOUGH_DATA)
        return f"{name} played best from {years}, scoring {peak} in single seasons."
    return gen
