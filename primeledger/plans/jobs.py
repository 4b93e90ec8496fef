"""The named jobs of the library. Each takes (spark, logs folder) and returns a DataFrame.

Jobs that write (landed tables, the mart, the crosswalk CSV, the JSON exports,
the description store) write under the run's output folder (see
:mod:`primeledger.sources.writers`) and return what they wrote, read back.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from primeledger.functions.names import name_key
from primeledger.functions.seasons import is_old
from primeledger.operators import audit as D
from primeledger.operators import careers as C
from primeledger.operators import frequencies as Q
from primeledger.operators import graph as G
from primeledger.operators import history as H
from primeledger.operators import landing as L
from primeledger.operators import linkage as K
from primeledger.operators import mixes as M
from primeledger.operators import neighbours as N
from primeledger.operators import panel as P
from primeledger.operators import quality as R
from primeledger.operators import ranking as T
from primeledger.operators import scoring as S
from primeledger.operators import season_match as Y
from primeledger.operators import text as X
from primeledger.plans.pipeline import SEASON_KEY, Run
from primeledger.plans.storage import LANDED_SCHEMAS, Storage
from primeledger.settings import DEFAULT_WEIGHTS
from primeledger.sources import exports as E
from primeledger.sources.schemas import CAREER_PROFILE, DESCRIPTION_STORE, SEASON_SCORES
from primeledger.sources.writers import replace_partitions, replace_table, write_csv, write_json_records

log = logging.getLogger("primeledger")

# The rebuild that changes are counted from, unless another time is given.
LAST_REBUILD = datetime(2026, 3, 1, tzinfo=timezone.utc)

# Landed tables stored by season, so an old-era backfill replaces only its seasons.
SEASON_PARTITIONED = ("old_totals", "old_standings", "advanced")


# --- landing ---------------------------------------------------------------

def _land(spark: SparkSession, root: str, name: str, df: DataFrame, dealt: bool = False) -> DataFrame:
    store = Storage(spark, root)
    parts = ["season"] if name in SEASON_PARTITIONED else None
    n = replace_table(df, store.landed(name), partition_by=parts, dealt=dealt)
    log.info("landed %s: %d rows", name, n)
    return store.read_landed(name)


def land_modern_totals(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the source-A per-game log into the current modern totals table."""
    return _land(spark, root, "modern_totals", Run(spark, root).modern_totals)


def land_modern_standings(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the source-A standings log into one current record per team and season."""
    return _land(spark, root, "modern_standings", Run(spark, root).modern_standings)


def land_old_totals(spark: SparkSession, root: str) -> DataFrame:
    """Roll current source-B stints up to one season line per player."""
    rows = L.land_old_totals(Run(spark, root).inputs.old_stints, by_season=True)
    return _land(spark, root, "old_totals", rows, dealt=True)


def land_old_standings(spark: SparkSession, root: str) -> DataFrame:
    """Upsert source-B standings and derive their win rate."""
    return _land(spark, root, "old_standings", Run(spark, root).old_standings)


def land_advanced(spark: SparkSession, root: str) -> DataFrame:
    """Upsert source-B advanced lines, one per name and season, the combined row preferred."""
    rows = L.land_advanced(Run(spark, root).inputs.advanced_stats, by_season=True)
    return _land(spark, root, "advanced", rows, dealt=True)


def restore_old_era(spark: SparkSession, root: str, seasons: list[str] | None = None) -> DataFrame:
    """Reload only the listed old-era seasons of old totals, old standings and advanced metrics.

    Each season is recomputed from the logs by the landing rules and replaces
    only its own partition; other seasons keep their files. Every landing rule
    is keyed by season, so filtering the logs by season first (pushed down to
    the scan) gives exactly the rows a full landing would keep for it. A season
    that has no valid rows any more is emptied. A rerun after a stop rewrites the
    same partitions with the same rows.
    """
    run = Run(spark, root)
    store = Storage(spark, root)
    if seasons is None:
        pick = is_old("season")
    else:
        pick = F.col("season").isin(list(seasons))
    targets = {
        "old_totals": L.land_old_totals(run.inputs.old_stints.where(pick)),
        "old_standings": L.land_old_standings(run.inputs.old_standings.where(pick)),
        "advanced": L.land_advanced(run.inputs.advanced_stats.where(pick)),
    }
    reports = []
    for name, df in targets.items():
        path = store.landed(name)
        stored = store.read_landed(name).where(pick).select("season").distinct() if E._exists(spark, path) else None
        replace_partitions(df.select(*LANDED_SCHEMAS[name].fieldNames()), path, "season",
                           [r[0] for r in stored.collect()] if stored else [])
        written = store.read_landed(name).where(pick).groupBy("season").agg(
            F.count(F.lit(1)).alias("rows_written"))
        reports.append(written.select(F.lit(name).alias("table_name"), "season", "rows_written"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def pull_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landing log and season: pulls, rows, repeats and superseded rows."""
    run = Run(spark, root)
    return R.pull_audit({n: run.inputs.table(n) for n in
                         ("modern_totals", "modern_standings", "old_stints", "old_standings", "advanced_stats")})


def quarantine_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Write advanced values that do not fit their staged decimal types, and return them."""
    run = Run(spark, root)
    store = Storage(spark, root)
    replace_table(run.quarantined, store.path("quarantine"))
    replace_table(run.staged, store.path("staged_advanced"))
    return spark.read.parquet(store.path("quarantine"))


def primary_teams(spark: SparkSession, root: str) -> DataFrame:
    """Traded old-era player-seasons with their primary team and its games."""
    return L.primary_teams(Run(spark, root).inputs.old_stints)


# --- panel and scores --------------------------------------------------------

def name_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct player name of both sources with its join key."""
    run = Run(spark, root)
    i = run.inputs
    names = (i.modern_totals.select(F.col("player_name").alias("name"))
             .unionByName(i.old_stints.select("name"))
             .unionByName(i.advanced_stats.select("name"))
             .unionByName(i.name_overrides.select(F.col("player_name").alias("name"))))
    return names.where(F.col("name").isNotNull()).distinct().select("name", name_key("name").alias("name_key"))


def unified_panel(spark: SparkSession, root: str) -> DataFrame:
    """Both eras stacked into one typed player-season panel."""
    return Run(spark, root).full_panel


def unified_standings(spark: SparkSession, root: str) -> DataFrame:
    """Both eras' team records as one win rate per team key and season."""
    return Run(spark, root).standings


def enriched_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every panel row with the seven staged advanced metrics."""
    return Run(spark, root).enriched


def peak_scores(spark: SparkSession, root: str) -> DataFrame:
    """Win shares per 48 minutes standardised within each season."""
    return Run(spark, root).peak


def team_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each player's share of team win shares times the team's win rate."""
    return Run(spark, root).shares


def winning_scores(spark: SparkSession, root: str) -> DataFrame:
    """Team-share winning impact standardised within each season."""
    return Run(spark, root).winning


def era_scores(spark: SparkSession, root: str) -> DataFrame:
    """Plus-minus and shooting efficiency standardised over all seasons."""
    return Run(spark, root).era


def baseline_scores(spark: SparkSession, root: str) -> DataFrame:
    """Old-era seasons scored against a modern-only baseline."""
    run = Run(spark, root)
    return S.baseline_scores(run.rated, run.settings.scoring)


# --- linkage -------------------------------------------------------------------

def boundary_records(spark: SparkSession, root: str) -> DataFrame:
    """Linkage records of careers near the era boundary on each side."""
    return Run(spark, root).boundary.select(*K.RECORD_COLUMNS)


def name_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Share of boundary records carrying each name key."""
    return Run(spark, root).frequencies


def candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Cross-source record pairs sharing a name key."""
    return Run(spark, root).pairs


def link_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Match probability of every candidate pair."""
    return Run(spark, root).links


def career_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Write the reviewed crosswalk as a headed CSV, most probable first, and return it."""
    run = Run(spark, root)
    store = Storage(spark, root)
    path = store.path("crosswalk_csv")
    write_csv(run.crosswalk.orderBy(*K.crosswalk_order()), path)
    from primeledger.sources.logs import read_seed
    from primeledger.sources.schemas import CROSSWALK

    return read_seed(spark, path, CROSSWALK).orderBy(*K.crosswalk_order())


def confidence_bands(spark: SparkSession, root: str) -> DataFrame:
    """Crosswalk link counts overall and per confidence band."""
    return K.confidence_bands(Run(spark, root).crosswalk)


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    """Low-confidence crosswalk links, worst first."""
    return K.review_queue(Run(spark, root).crosswalk)


def gap_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Signed year gaps between old career ends and modern starts for equal raw names."""
    run = Run(spark, root)
    return K.gap_histogram(run.panel, run.settings.linkage)


def link_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected identity clusters of the crosswalk graph."""
    run = Run(spark, root)
    return G.link_clusters(run.panel, run.crosswalk)


def estimate_link_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Year-level m and u probabilities and the prior, learned by EM from the candidate pairs."""
    run = Run(spark, root)
    return K.estimate_link_parameters(run.pairs, run.frequencies, run.settings.linkage)


def approx_name_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Frequent name keys over all panel records, found without counting every key."""
    return Q.frequent_name_keys(Q.panel_records(Run(spark, root).panel))


def crosswalk_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Crosswalk ids linked more than once."""
    return K.crosswalk_conflicts(Run(spark, root).crosswalk)


def source_id_map(spark: SparkSession, root: str) -> DataFrame:
    """Each modern player's slug in the second source, by agreement over their seasons."""
    run = Run(spark, root)
    return Y.source_id_map(run.panel, Y.season_lines(run.inputs.advanced_stats))


def match_unmatched_players(spark: SparkSession, root: str) -> DataFrame:
    """The second-source player behind each modern player whose name finds no metrics."""
    run = Run(spark, root)
    return Y.match_unmatched_players(run.panel, run.enriched, Y.season_lines(run.inputs.advanced_stats))


def verify_links(spark: SparkSession, root: str) -> DataFrame:
    """Every crosswalk link with what the seasons after it say."""
    run = Run(spark, root)
    return Y.verify_links(run.crosswalk, run.modern_totals, Y.season_lines(run.inputs.advanced_stats))


# --- careers -------------------------------------------------------------------

def identity_map(spark: SparkSession, root: str) -> DataFrame:
    """Every panel id with its canonical career id."""
    return Run(spark, root).ids


def best_link_identity_map(spark: SparkSession, root: str) -> DataFrame:
    """Identity map using only each old id's most probable link."""
    run = Run(spark, root)
    return C.best_link_identity_map(run.panel, run.crosswalk)


def prime_careers(spark: SparkSession, root: str) -> DataFrame:
    """Career averages over prime seasons."""
    return Run(spark, root).careers


def longevity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Prime season counts standardised over all careers with a prime."""
    return Run(spark, root).longevity


def career_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per career with a prime, in served order."""
    return Run(spark, root).profiles.orderBy(*C.profile_order())


def unranked_careers(spark: SparkSession, root: str) -> DataFrame:
    """Careers that the ranking lacks, each with the reason."""
    run = Run(spark, root)
    return C.unranked_careers(run.panel, run.rated, run.peak, run.ids, run.careers)


def season_scores_mart(spark: SparkSession, root: str) -> DataFrame:
    """Write the season-scores mart, sorted by peak_z descending, and return it."""
    store = Storage(spark, root)
    path = store.path("mart")
    mart = Run(spark, root).mart.orderBy(F.desc_nulls_last("peak_z"), "player_id", "season")
    n = replace_table(mart, path)
    log.info("mart: %d rows", n)
    return spark.read.schema(SEASON_SCORES).parquet(path)


def export_careers_json(spark: SparkSession, root: str) -> DataFrame:
    """Write the career profiles as JSON records with explicit nulls; return the written records."""
    store = Storage(spark, root)
    path = store.path("exports", "careers_json")
    write_json_records(Run(spark, root).profiles.orderBy(*C.profile_order()), path)
    return E.read_records(spark, path, CAREER_PROFILE).orderBy(*C.profile_order())


def export_season_scores_json(spark: SparkSession, root: str) -> DataFrame:
    """Write scored season rows (those with a peak score) as JSON; return the written records."""
    store = Storage(spark, root)
    path = store.path("exports", "season_scores_json")
    write_json_records(Run(spark, root).mart.where(F.col("peak_z").isNotNull()), path)
    return E.read_records(spark, path, SEASON_SCORES)


def export_descriptions_json(spark: SparkSession, root: str) -> DataFrame:
    """Write the current description of each career as (player_id, text) JSON records; return them."""
    store = Storage(spark, root)
    path = store.path("exports", "descriptions_json")
    write_json_records(X.latest_descriptions(_store_input(Run(spark, root))).select("player_id", "text"), path)
    return E.read_text_map(spark, path)


def reread_exports(spark: SparkSession, root: str) -> DataFrame:
    """Write the served career document from the current logs, and read it back as a table.

    ``read_descriptions_export`` does the reading for the description document.
    """
    export_careers_json(spark, root)
    return E.read_records(spark, Storage(spark, root).path("exports", "careers_json"), CAREER_PROFILE)


def read_descriptions_export(spark: SparkSession, root: str) -> DataFrame:
    """The served description document as (player_id, text) rows; empty when it was never written."""
    return E.read_text_map(spark, Storage(spark, root).path("exports", "descriptions_json"))


def rebuild_all(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch job: landed tables, crosswalk, mart, profiles and both exports.

    Later steps read the written landed tables, so each step starts from
    stored data and a rerun after a stop repeats only whole, idempotent steps.
    """
    for job in (land_modern_totals, land_modern_standings, land_old_totals, land_old_standings, land_advanced):
        job(spark, root)
    store = Storage(spark, root)
    run = LandedRun(spark, root, store)
    write_csv(run.crosswalk.orderBy(*K.crosswalk_order()), store.path("crosswalk_csv"))
    replace_table(run.mart.orderBy(F.desc_nulls_last("peak_z"), "player_id", "season"), store.path("mart"))
    write_json_records(run.profiles.orderBy(*C.profile_order()), store.path("exports", "careers_json"))
    mart = spark.read.schema(SEASON_SCORES).parquet(store.path("mart"))
    write_json_records(mart.where(F.col("peak_z").isNotNull()), store.path("exports", "season_scores_json"))
    write_json_records(X.latest_descriptions(_store_input(run)).select("player_id", "text"),
                       store.path("exports", "descriptions_json"))
    return E.read_records(spark, store.path("exports", "careers_json"), CAREER_PROFILE)


class LandedRun(Run):
    """A run whose landed tables are read from storage instead of recomputed from the logs."""

    def __init__(self, spark: SparkSession, root: str, store: Storage):
        super().__init__(spark, root)
        self._store = store

    @property
    def modern_totals(self) -> DataFrame:
        return self._store.read_landed("modern_totals")

    @property
    def modern_standings(self) -> DataFrame:
        return self._store.read_landed("modern_standings")

    @property
    def old_totals(self) -> DataFrame:
        return self._store.read_landed("old_totals")

    @property
    def old_standings(self) -> DataFrame:
        return self._store.read_landed("old_standings")

    @property
    def advanced(self) -> DataFrame:
        return self._store.read_landed("advanced")

    @cached_property
    def panel(self) -> DataFrame:
        return self._keep(self.full_panel.drop(*P.UNSCORED), "panel", SEASON_KEY)

    @property
    def metrics(self) -> DataFrame:
        return self.staged

    @property
    def scored_metrics(self) -> DataFrame:
        return self.staged


# --- quality -------------------------------------------------------------------

def coverage_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Per season, panel rows that found advanced metrics."""
    return R.coverage_by_season(Run(spark, root).enriched)


def coverage_total(spark: SparkSession, root: str, before: str | None = None) -> DataFrame:
    """Overall advanced-metric coverage of the seasons before ``before`` (all seasons for None)."""
    return R.coverage_total(Run(spark, root).enriched, before)


def unmatched_names(spark: SparkSession, root: str) -> DataFrame:
    """Per season, panel names without advanced metrics."""
    return R.unmatched_names(Run(spark, root).enriched)


def unmatched_players(spark: SparkSession, root: str) -> DataFrame:
    """Every panel row without advanced metrics, as rows for runs whose lists of names would be long."""
    return R.unmatched_players(Run(spark, root).enriched)


def name_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Name keys standing for several players in one season."""
    run = Run(spark, root)
    return R.name_key_collisions(run.panel, run.staged)


def missing_team_records(spark: SparkSession, root: str) -> DataFrame:
    """Team-seasons with win shares but no team record."""
    run = Run(spark, root)
    return R.missing_team_records(run.enriched, run.panel, run.standings)


# --- ranking -------------------------------------------------------------------

def composite_leaderboard(spark: SparkSession, root: str, weights=DEFAULT_WEIGHTS, term: str = "",
                          k: int = 100) -> DataFrame:
    """Top ``k`` careers under the given weights whose name contains the term."""
    return T.leaderboard(Run(spark, root).profiles, weights, term, k)


def rerank_stored_careers(spark: SparkSession, root: str, weights=DEFAULT_WEIGHTS, term: str = "",
                          k: int | None = None) -> DataFrame:
    """Rank the careers of the last export again, under any weights, without computing a score.

    Only the exported document is read; without one there are no rows. All careers are
    ranked unless ``k`` is given.
    """
    stored = E.read_records(spark, Storage(spark, root).path("exports", "careers_json"), CAREER_PROFILE)
    return T.ranked_profiles(stored, weights, term, k)


def parsed_mixes(spark: SparkSession, root: str) -> DataFrame:
    """Every shared mix as four clamped weights."""
    return M.parsed_mixes(Run(spark, root).inputs.shared_mixes)


def mix_weight_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Shared mixes with values the reader ignored, clamped or defaulted."""
    return M.mix_weight_anomalies(Run(spark, root).inputs.shared_mixes)


def mix_popularity(spark: SparkSession, root: str) -> DataFrame:
    """How often each distinct weight mix was shared, and when first and last."""
    return M.mix_popularity(Run(spark, root).inputs.shared_mixes)


def leaderboard_by_mix(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 careers under every distinct shared mix."""
    run = Run(spark, root)
    return M.leaderboard_by_mix(run.profiles, M.distinct_mixes(M.parsed_mixes(run.inputs.shared_mixes)))


def crowd_ranking(spark: SparkSession, root: str) -> DataFrame:
    """All careers by their average composite over every shared mix."""
    run = Run(spark, root)
    return M.crowd_ranking(run.profiles, M.parsed_mixes(run.inputs.shared_mixes))


def similar_careers(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """The careers most like each career, by its own scores."""
    return N.similar_careers(Run(spark, root).profiles, k)


def rank_history(spark: SparkSession, root: str, weights=DEFAULT_WEIGHTS) -> DataFrame:
    """The ranking of all careers as it stood after each season."""
    run = Run(spark, root)
    return H.rank_history(run.season_rows, run.panel, run.settings.scoring, weights)


def career_changes(spark: SparkSession, root: str, cutoff: datetime = LAST_REBUILD) -> DataFrame:
    """Careers that are new, dropped, moved or restated since a rebuild from what had landed before ``cutoff``."""
    return H.career_changes(Run(spark, root).profiles, Run(spark, root, until=cutoff).profiles)


def compare_careers(spark: SparkSession, root: str, pairs: DataFrame | None = None,
                    weights=DEFAULT_WEIGHTS) -> DataFrame:
    """Pairs of careers (``id_a``, ``id_b``) side by side; by default neighbours in the default top 100."""
    run = Run(spark, root)
    if pairs is not None:
        return T.compare_careers(run.profiles, pairs, weights)
    top = T.leaderboard(run.profiles).select("rank", "player_id")
    pairs = (top.alias("a").join(top.alias("b"), F.col("b.rank") == F.col("a.rank") + 1)
             .select(F.col("a.player_id").alias("id_a"), F.col("b.player_id").alias("id_b")))
    return T.compare_careers(run.profiles, pairs, weights)


def suggest_opponents(spark: SparkSession, root: str, term: str = "an", player_id: str | None = None,
                      k: int = 8) -> DataFrame:
    """Opponent suggestions for a career; by default for the one with the best peak score."""
    profiles = Run(spark, root).profiles
    best = profiles.orderBy(*C.profile_order()).select("player_id").limit(1)
    return T.suggest_opponents(profiles, player_id or best.scalar(), term, k)


def sample_careers(spark: SparkSession, root: str, n: int = 5, seed: int = 7) -> DataFrame:
    """A repeatable uniform sample of careers."""
    return T.sample_careers(Run(spark, root).profiles, n, seed)


def name_search(spark: SparkSession, root: str, term: str = "an") -> DataFrame:
    """Careers whose name contains the term."""
    return T.name_search(Run(spark, root).profiles, term)


def _reviewed_names(run: Run) -> DataFrame:
    """Names confirmed by link review: the players a reviewer looked at."""
    return (run.inputs.link_reviews.where(F.col("decision") == "confirmed")
            .select(F.col("name_old").alias("player_name")))


def best_seasons(spark: SparkSession, root: str, names: DataFrame | list[str] | None = None) -> DataFrame:
    """Scored seasons of the named players, best peak first; by default of the reviewed ones."""
    run = Run(spark, root)
    return T.best_seasons(run.mart, _reviewed_names(run) if names is None else names)


def entity_history(spark: SparkSession, root: str, names: DataFrame | list[str] | None = None) -> DataFrame:
    """Season history of the named players; by default of the reviewed ones."""
    run = Run(spark, root)
    return T.entity_history(run.mart, _reviewed_names(run) if names is None else names)


def season_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The best peak, winning and era season of every season, from the season table."""
    return T.season_leaders(Run(spark, root).mart)


def top_longevity(spark: SparkSession, root: str) -> DataFrame:
    """Top ten distinct names by longevity score."""
    return T.top_longevity(Run(spark, root).mart)


# --- text ----------------------------------------------------------------------

def score_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Tiers of each career's scores."""
    return X.score_tiers(Run(spark, root).profiles)


def display_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Display text of each career profile."""
    return X.display_profiles(Run(spark, root).profiles)


def describe_profiles(spark: SparkSession, root: str) -> DataFrame:
    """A templated two-sentence description of each career."""
    return X.describe_profiles(Run(spark, root).profiles)


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    """One generation prompt per career."""
    return X.build_prompts(Run(spark, root).profiles)


def generate_descriptions(spark: SparkSession, root: str, generator_factory=X.template_generator_factory,
                          model: str = "template", reply_tokens: int | None = X.REPLY_TOKENS) -> DataFrame:
    """Apply a generator to every career prompt on the executors, with a limit on the length of its replies."""
    return X.generate_texts(X.build_prompts(Run(spark, root).profiles), generator_factory, model, reply_tokens)


def _store_input(run: Run) -> DataFrame:
    return run.inputs.description_store


def pending_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Career prompts without a successful stored text."""
    run = Run(spark, root)
    return X.pending_descriptions(X.build_prompts(run.profiles), _store_input(run))


def _store_path(store: Storage) -> str:
    return store.path("description_store")


def open_description_store(spark: SparkSession, root: str) -> DataFrame:
    """The run's description store: the given store plus every attempt appended since."""
    store = Storage(spark, root)
    path = _store_path(store)
    given = _store_input(Run(spark, root))
    if not E._exists(spark, path):
        return given
    added = spark.read.schema(DESCRIPTION_STORE).parquet(path)
    return given.unionByName(added)


def resume_generation(spark: SparkSession, root: str, generator_factory=X.template_generator_factory,
                      model: str = "template", reply_tokens: int | None = X.REPLY_TOKENS) -> DataFrame:
    """Generate only pending descriptions and append the successes to the store as tasks finish.

    Task outputs are committed as each task ends, so a stopped run keeps the
    texts of its finished tasks and the next run skips them. Returns the
    current description of every described career after the run.
    """
    store = Storage(spark, root)
    run = Run(spark, root)
    current = open_description_store(spark, root)
    pending = X.pending_descriptions(X.build_prompts(run.profiles), current)
    made = X.generate_texts(pending, generator_factory, model, reply_tokens)
    (X.successful(made).write.mode("append")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(_store_path(store)))
    return X.latest_descriptions(open_description_store(spark, root))


def latest_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """One current text per career id from the append-only store."""
    return X.latest_descriptions(_store_input(Run(spark, root)))


def attach_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Each career profile with its current description."""
    run = Run(spark, root)
    return X.attach_descriptions(run.profiles, X.latest_descriptions(_store_input(run)))


def description_owners(spark: SparkSession, root: str) -> DataFrame:
    """The career behind each current description."""
    run = Run(spark, root)
    return X.description_owners(X.latest_descriptions(_store_input(run)), run.profiles)


def audit_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Findings in the current descriptions, to recheck them."""
    run = Run(spark, root)
    return D.audit_descriptions(X.latest_descriptions(_store_input(run)), run.profiles,
                                run.inputs.old_standings.select("team"))


def career_cards(spark: SparkSession, root: str) -> DataFrame:
    """Everything the served page shows per career."""
    run = Run(spark, root)
    profiles = run.profiles
    return X.career_cards(profiles, T.default_ranks(profiles), X.latest_descriptions(_store_input(run)))
