"""One run of the job over a folder of logs, as lazily composed DataFrames.

``Run`` names every intermediate relation once; each property builds its plan
on first use and returns the same DataFrame afterwards.

Relations that many later steps read (the panel, the enriched panel, the scored
seasons, the crosswalk and the prime careers) are written once as Parquet
into a folder of this run under the shared output folder, and read back.
Later plans then start from those files instead of re-deriving them: the
enriched panel alone feeds three scores, which feed both the careers and the
mart, and each whole-population statistic would otherwise repeat its whole
input plan inside a subquery. A lost executor re-reads the written files
instead of replaying the landing logs. Writing Parquet costs one job per
relation and keeps the columnar layout, where a reliable RDD checkpoint of an
uncached plan runs it twice. Pass ``materialize=False`` to keep everything lazy
(one plan per query). The run's folder holds only intermediates and can be
removed once the run's results are written.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from primeledger.operators import careers as C
from primeledger.operators import landing as L
from primeledger.operators import linkage as K
from primeledger.operators import panel as P
from primeledger.operators import scoring as S
from primeledger.settings import RunSettings
from primeledger.sources.logs import Inputs
from primeledger.sources.writers import output_root


# Player-season key: the panel and the enriched panel are bucketed on it, so the joins that
# score and assemble seasons read matching buckets.
SEASON_KEY = ("player_id", "season")


class Run:
    """The relations of one run over the logs in ``root``, as they stood before ``until`` if it is given."""

    def __init__(self, spark: SparkSession, root: str, settings: RunSettings = RunSettings(),
                 crosswalk: DataFrame | None = None, materialize: bool = True, until: datetime | None = None):
        self.spark = spark
        self.root = root
        self.inputs = Inputs(spark, root, until)
        self.settings = settings
        self._crosswalk = crosswalk
        self.materialize = materialize
        self._token = uuid.uuid4().hex
        self._work = f"{output_root(spark, root)}/work/{self._token}" if materialize else None

    @property
    def _buckets(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _keep(self, df: DataFrame, name: str, bucket_by: tuple[str, ...] = (), dealt: bool = False) -> DataFrame:
        """Write a relation that several later steps read, and continue from the written files.

        With ``bucket_by``, the files are bucketed (and sorted) on those columns into
        as many buckets as the session's shuffle partitions, and registered as a
        table of this run, so joins of relations bucketed the same way on those keys
        read matching buckets without a shuffle. ``dealt`` says that earlier shuffles left the
        rows in tasks by these columns already.
        """
        if not self.materialize:
            return df
        path = f"{self._work}/{name}"
        if not bucket_by:
            df.write.mode("overwrite").parquet(path)
            return self.spark.read.schema(df.schema).parquet(path)
        table = f"primeledger_{self._token}_{name}"
        # a bucket's rows meet in few tasks first, so a bucket is one or two files, not one per task
        rows = df if dealt else df.repartition(self._buckets, *bucket_by)
        (rows.write.mode("overwrite").bucketBy(self._buckets, *bucket_by).sortBy(*bucket_by)
         .option("path", path).saveAsTable(table))
        return self.spark.table(table)

    # landing ---------------------------------------------------------------
    @cached_property
    def modern_totals(self) -> DataFrame:
        return L.land_modern_totals(self.inputs.modern_totals)

    @cached_property
    def modern_standings(self) -> DataFrame:
        return L.land_modern_standings(self.inputs.modern_standings)

    @cached_property
    def old_totals(self) -> DataFrame:
        return L.land_old_totals(self.inputs.old_stints)

    @cached_property
    def old_standings(self) -> DataFrame:
        return L.land_old_standings(self.inputs.old_standings)

    @cached_property
    def advanced(self) -> DataFrame:
        return L.land_advanced(self.inputs.advanced_stats)

    # panel -----------------------------------------------------------------
    @cached_property
    def _stage(self) -> tuple[DataFrame, DataFrame]:
        return P.split_cast_failures(self.advanced)

    @property
    def staged(self) -> DataFrame:
        return self._stage[0]

    @property
    def quarantined(self) -> DataFrame:
        return self._stage[1]

    @cached_property
    def metrics(self) -> DataFrame:
        return P.staged_metrics(self.inputs.advanced_stats)

    @cached_property
    def scored_metrics(self) -> DataFrame:
        return P.staged_metrics(self.inputs.advanced_stats, P.SCORED_METRICS)

    @cached_property
    def full_panel(self) -> DataFrame:
        return P.unify_panel(self.modern_totals, self.old_totals, self.inputs.name_overrides)

    @cached_property
    def panel(self) -> DataFrame:
        """The panel's columns that later steps read."""
        i = self.inputs
        return self._keep(P.scored_panel(i.modern_totals, i.old_stints, i.name_overrides), "panel", SEASON_KEY, dealt=True)

    @cached_property
    def standings(self) -> DataFrame:
        return P.unify_standings(self.modern_standings, self.old_standings)

    @cached_property
    def enriched(self) -> DataFrame:
        return self._enrich(self.metrics, "enriched", P.ENRICH_METRICS)

    @cached_property
    def rated(self) -> DataFrame:
        """The enriched panel with only the metrics that scores are made of."""
        return self._enrich(self.scored_metrics, "rated", P.SCORED_METRICS)

    def _enrich(self, staged: DataFrame, name: str, wanted: tuple[str, ...]) -> DataFrame:
        rows = P.enrich(self.panel, staged, self._buckets if self.materialize else None, wanted)
        return self._keep(rows, name, SEASON_KEY, dealt=True)

    # season scores ---------------------------------------------------------
    @cached_property
    def peak(self) -> DataFrame:
        return S.peak_scores(self.rated, self.settings.scoring)

    @cached_property
    def shares(self) -> DataFrame:
        return S.team_shares(self.rated, self.panel, self.standings)

    @cached_property
    def winning(self) -> DataFrame:
        return S.winning_scores(self.shares)

    @cached_property
    def era(self) -> DataFrame:
        return S.era_scores(self.rated, self.settings.scoring)

    # linkage ---------------------------------------------------------------
    @cached_property
    def boundary(self) -> DataFrame:
        return self._keep(K.boundary_records(self.panel, self.settings.linkage), "boundary")

    @cached_property
    def frequencies(self) -> DataFrame:
        return K.name_frequencies(self.boundary)

    @cached_property
    def pairs(self) -> DataFrame:
        return K.candidate_pairs(self.boundary)

    @cached_property
    def links(self) -> DataFrame:
        pairs = K.candidate_pairs(K.with_frequencies(self.boundary, self.frequencies))
        return K.link_probabilities(pairs, self.settings.linkage)

    @cached_property
    def crosswalk(self) -> DataFrame:
        if self._crosswalk is not None:
            return self._crosswalk
        return self._keep(K.career_crosswalk(self.links, self.inputs.link_reviews), "crosswalk")

    # careers ---------------------------------------------------------------
    @cached_property
    def ids(self) -> DataFrame:
        return C.identity_map(self.panel, self.crosswalk)

    @cached_property
    def season_scores(self) -> DataFrame:
        return self._keep(self._scores, "season_scores")

    @property
    def _scores(self) -> DataFrame:
        return C.season_scores(self.panel, self.peak, self.winning, self.era)

    @cached_property
    def season_rows(self) -> DataFrame:
        return self.season_scores.join(self.ids, "player_id", "left")

    @cached_property
    def careers(self) -> DataFrame:
        # careers need only their prime seasons; all seasons are stored where another step reads them too
        scores = self.season_scores if "season_scores" in vars(self) else self._scores
        rows = scores.join(self.ids, "player_id", "left")
        return self._keep(C.prime_careers(rows, self.panel, self.settings.scoring), "careers")

    @cached_property
    def longevity(self) -> DataFrame:
        return C.longevity_scores(self.careers)

    @cached_property
    def mart(self) -> DataFrame:
        return C.season_scores_mart(self.season_scores, self.longevity, self.ids)

    @cached_property
    def profiles(self) -> DataFrame:
        return C.career_profiles(self.careers, self.longevity)
