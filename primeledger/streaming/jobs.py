"""Structured Streaming jobs that keep the landed tables, mix leaderboards and descriptions current.

Each job reads its log as an append-only file stream with the declared schema
and handles every micro-batch in ``foreachBatch``:

- Landing keeps a *state* table of current rows (with their pull columns) per
  log, stored by season. A batch touches only its own seasons: their state is
  read, unioned with the batch, reduced by the landing rule and written as a
  new version (see :mod:`primeledger.streaming.state`). Because the latest pull
  of a key is the latest of (stored winners, new rows), this equals landing the
  whole log, whatever the order and batching of arrivals, and late rows are
  never dropped. A batch that is replayed after a stop starts from the version
  before it, so nothing is lost or counted twice.
- Mix leaderboards append each batch's parsed mixes under its batch id
  (replays overwrite the same folder) and rank the distinct mixes seen so far.
- Description generation appends the texts of prompts that have none yet, so a
  replayed batch keeps what it stored before and adds only what is missing.

Progress lives in checkpoint folders under the run's output folder; a
restarted job resumes after the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from primeledger.operators import landing as L
from primeledger.operators import mixes as M
from primeledger.operators import text as X
from primeledger.plans.pipeline import Run
from primeledger.plans.storage import LANDED_SCHEMAS, Storage
from primeledger.sources.exports import _exists
from primeledger.sources.logs import table_path
from primeledger.sources.schemas import DESCRIPTION_STORE, NATURAL_KEYS, SCHEMAS
from primeledger.sources.writers import ensure_checkpoint_dir
from primeledger.streaming.state import SeasonTable

# Landed table fed by each landing log, and how it is derived from current rows.
DERIVED = {
    "modern_totals": ("modern_totals", L.land_modern_totals),
    "modern_standings": ("modern_standings", L.land_modern_standings),
    "old_stints": ("old_totals", L.land_old_totals),
    "old_standings": ("old_standings", L.land_old_standings),
    "advanced_stats": ("advanced", L.land_advanced),
}


def read_log_stream(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A log as an append-only file stream: a folder of files, or one file of a folder of tables."""
    path = table_path(root, name)
    reader = spark.readStream.schema(schema or SCHEMAS[name])
    if _exists(spark, path) and not _is_dir(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def _batch_seasons(batch: DataFrame) -> list[str]:
    """Distinct seasons of a micro-batch; bounded by the season calendar."""
    return [r[0] for r in batch.select("season").distinct().collect() if r[0] is not None]


def merge_into_state(state: SeasonTable, batch: DataFrame, batch_id: int, name: str) -> list[str]:
    """Fold one batch into the current rows of its log; returns the seasons that it touches."""
    seasons = _batch_seasons(batch)
    if seasons:
        rows = state.read(seasons, before=batch_id).unionByName(batch)
        state.replace(batch_id, seasons, L.current_rows(rows, NATURAL_KEYS[name], keep_pull_cols=True))
    return seasons


def _tables(store: Storage, name: str) -> tuple[SeasonTable, SeasonTable]:
    """The current rows of a log, and the landed table derived from them."""
    table = DERIVED[name][0]
    return (SeasonTable(store.spark, store.path("streams", "state", name), SCHEMAS[name]),
            SeasonTable(store.spark, store.path("streams", "landed", table), LANDED_SCHEMAS[table]))


def _landing_sink(store: Storage, name: str, derive: bool):
    state, landed = _tables(store, name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seasons = merge_into_state(state, batch, batch_id, name)
        if seasons and derive:
            landed.replace(batch_id, seasons, DERIVED[name][1](state.read(seasons)))
    return handle


def _run_landing(spark: SparkSession, root: str, names, derive: bool) -> Storage:
    ensure_checkpoint_dir(spark)
    store = Storage(spark, root)
    for name in names:
        q = (read_log_stream(spark, root, name).writeStream
             .foreachBatch(_landing_sink(store, name, derive))
             .option("checkpointLocation", store.path("streams", "checkpoints", name))
             .trigger(availableNow=True).start())
        q.awaitTermination()
    return store


def stream_land_modern_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current modern totals maintained from the log read as a stream."""
    store = _run_landing(spark, root, ["modern_totals"], derive=False)
    return _tables(store, "modern_totals")[0].read().select(*LANDED_SCHEMAS["modern_totals"].fieldNames())


def stream_land_all_logs(spark: SparkSession, root: str) -> DataFrame:
    """All five landed tables maintained from their logs as streams; returns rows per table and season."""
    store = _run_landing(spark, root, list(DERIVED), derive=True)
    parts = []
    for name, (table, _) in DERIVED.items():
        df = _tables(store, name)[1].read()
        parts.append(df.groupBy("season").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "season", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_PARSED = T.StructType([T.StructField("mix_id", T.StringType())] +
                       [T.StructField(c, T.DoubleType()) for c in M.WEIGHT_COLS])


def stream_mix_leaderboards(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Per-mix top-k leaderboards kept current as shared mixes arrive.

    Each batch appends its parsed mixes under its batch id. A weight vector's
    ranking depends only on the career profiles, so a batch ranks only the
    vectors not yet ranked under the current profiles (named by a digest of
    them) and stores those rankings under its batch id, with the count of mixes
    per vector. The published leaderboards are these rankings and the earlier ones,
    which are joined to the current counts. A replayed batch ignores its own earlier output, so it rewrites
    the same rows.
    """
    ensure_checkpoint_dir(spark)
    store = Storage(spark, root)
    mixes_path = store.path("streams", "mixes")
    profiles = Run(spark, root).profiles
    digest = profiles.select(F.bit_xor(F.xxhash64(*profiles.columns)).cast("string")).first()[0] or "empty"
    ranked_path = store.path("streams", "mix_rankings", f"profiles={digest}")
    boards_path = store.path("streams", "mix_leaderboards")
    vector = list(M.WEIGHT_COLS)

    def seen(spark_: SparkSession) -> DataFrame:
        return spark_.read.schema(_PARSED).parquet(mixes_path).select(*_PARSED.fieldNames()).dropDuplicates(["mix_id"])

    counted: list[int] = []  # batches whose stored counts are current: no mix arrived after them

    def publish(spark_: SparkSession) -> DataFrame:
        ranked = spark_.read.schema(_RANKED).parquet(ranked_path)
        current = F.col("batch_id").isin(counted)
        earlier = ranked.where(~current).drop("mixes").join(M.distinct_mixes(seen(spark_)), on=vector, how="inner")
        return ranked.where(current).select(*_RANKED.fieldNames()).unionByName(earlier.select(*_RANKED.fieldNames()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        M.parsed_mixes(batch).write.mode("overwrite").parquet(f"{mixes_path}/batch_id={batch_id}")
        wanted = M.distinct_mixes(seen(spark_))
        if _exists(spark_, ranked_path):
            done = (spark_.read.parquet(ranked_path).where(F.col("batch_id") != batch_id)
                    .select(*vector).distinct())
            wanted = wanted.join(done, on=vector, how="left_anti")
        fresh = M.leaderboard_by_mix(profiles, wanted, k)
        fresh.select(*_RANKED.fieldNames()).write.mode("overwrite").parquet(f"{ranked_path}/batch_id={batch_id}")
        counted[:] = [batch_id]
        publish(spark_).write.mode("overwrite").parquet(boards_path)

    q = (read_log_stream(spark, root, "shared_mixes").writeStream.foreachBatch(handle)
         .option("checkpointLocation", store.path("streams", "checkpoints", "shared_mixes"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if _exists(spark, mixes_path):  # the careers may have changed without a new mix
        missing = M.distinct_mixes(seen(spark))
        if _exists(spark, ranked_path):
            ranked = spark.read.parquet(ranked_path).where("batch_id != -1").select(*vector).distinct()
            missing = missing.join(ranked, on=vector, how="left_anti")
        if not missing.isEmpty():
            (M.leaderboard_by_mix(profiles, missing, k).select(*_RANKED.fieldNames())
             .write.mode("overwrite").parquet(f"{ranked_path}/batch_id=-1"))
            counted.append(-1)
    if not _exists(spark, ranked_path):
        return M.leaderboard_by_mix(profiles, M.distinct_mixes(M.parsed_mixes(
            spark.createDataFrame([], SCHEMAS["shared_mixes"]))), k)
    return publish(spark)


_RANKED = T.StructType([T.StructField(c, T.DoubleType()) for c in M.WEIGHT_COLS] +
                       [T.StructField("mixes", T.LongType()), T.StructField("rank", T.IntegerType()), T.StructField("player_id", T.StringType()),
                        T.StructField("composite", T.DoubleType())])


_PROMPTS = T.StructType([T.StructField("player_id", T.StringType()), T.StructField("prompt", T.StringType()),
                         T.StructField("prompt_sha", T.StringType())])
_STREAM_STORE = T.StructType(DESCRIPTION_STORE.fields + [T.StructField("prompt_sha", T.StringType())])


def stream_description_generation(spark: SparkSession, root: str,
                                  generator_factory=X.template_generator_factory,
                                  model: str = "template") -> DataFrame:
    """Generate descriptions as new or changed career prompts appear, checkpointed for restart.

    The current prompts are published as a snapshot folder named by a digest of
    their content, so an unchanged set of careers adds nothing. The stream
    over the snapshot folders generates text for prompts whose (id, prompt
    digest) has no stored success (texts stored without a digest count for any
    prompt of their id). Current prompts whose attempts failed in an earlier run are
    tried again first. Returns the current description of every described career.
    """
    ensure_checkpoint_dir(spark)
    store = Storage(spark, root)
    run = Run(spark, root)
    prompts_root = store.path("streams", "prompts")
    texts_path = store.path("streams", "description_store")
    prompts = X.build_prompts(run.profiles).withColumn("prompt_sha", F.sha2("prompt", 256))
    digest = prompts.select(F.bit_xor(F.xxhash64("player_id", "prompt_sha")).cast("string")).first()[0] or "empty"
    snapshot = f"{prompts_root}/snapshot={digest}"
    if not _exists(spark, f"{snapshot}/_SUCCESS"):  # a stopped write leaves the folder without it
        prompts.write.mode("append").parquet(snapshot)

    given = run.inputs.description_store.withColumn("prompt_sha", F.lit(None).cast("string"))

    def stored(spark_: SparkSession) -> DataFrame:
        if _exists(spark_, texts_path):
            added = spark_.read.schema(_STREAM_STORE).parquet(texts_path).select(*_STREAM_STORE.fieldNames())
            return given.unionByName(added)
        return given

    def unanswered(asked: DataFrame) -> DataFrame:
        done = X.successful(stored(asked.sparkSession))
        any_prompt = done.where(F.col("prompt_sha").isNull()).select("player_id").distinct()
        exact = done.where(F.col("prompt_sha").isNotNull()).select("player_id", "prompt_sha").distinct()
        return (asked.select("player_id", "prompt", "prompt_sha").dropDuplicates(["player_id", "prompt_sha"])
                .join(any_prompt, on="player_id", how="left_anti")
                .join(exact, on=["player_id", "prompt_sha"], how="left_anti"))

    def answer(asked: DataFrame, batch_id: int) -> None:
        made = X.generate_texts(asked, generator_factory, model, carry=("prompt_sha",))
        made.write.mode("append").parquet(f"{texts_path}/batch_id={batch_id}")

    failed = stored(spark).where("error is not null and prompt_sha is not null").select("player_id", "prompt_sha")
    again = unanswered(prompts).join(failed, on=["player_id", "prompt_sha"], how="left_semi")
    if not again.isEmpty():
        answer(again, -1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        answer(unanswered(batch), batch_id)

    q = (spark.readStream.schema(_PROMPTS).parquet(prompts_root).writeStream.foreachBatch(handle)
         .option("checkpointLocation", store.path("streams", "checkpoints", "prompts"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return X.latest_descriptions(stored(spark).select(*DESCRIPTION_STORE.fieldNames()))
