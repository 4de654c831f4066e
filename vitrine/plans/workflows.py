"""End-to-end workflows: training, evaluation, sweeps, reports and scoring.

Each workflow takes a SparkSession and the tables folder, keeps its stage
tables under ``out_dir`` (by default a new folder below the shared
checkpoint folder) and returns a small summary or result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.frames import small_frame
from vitrine.operators import profiling as prof
from vitrine.operators import tracking as trk
from vitrine.operators.models import MLPWeights, NeuralModel, load_model, normal_vectors, save_model
from vitrine.operators.training import TrainConfig, Trainer
from vitrine.plans.common import distinct_events, tracker_table, weighted_events, weighted_kcore
from vitrine.plans.stages import (STAGE_CONFIG, Tracker, clean_stage, evaluate_stage, feature_stage,
                                  promote_stage, train_stage)
from vitrine.session import work_dir
from vitrine.sources.raw_log import read_raw_log
from vitrine.sources.stage import read_stage, write_stage

# Configurations compared by default: d = 32 and d = 64 for 5 epochs, d = 32 for 10 epochs.
SWEEP_GRID = [
    TrainConfig(embedding_dim=32, learning_rate=0.001, epochs=5, patience=3),
    TrainConfig(embedding_dim=64, learning_rate=0.001, epochs=5, patience=3),
    TrainConfig(embedding_dim=32, learning_rate=0.001, epochs=10, patience=3),
]


def _base(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or work_dir(spark, name)).rstrip("/")


def _features(spark: SparkSession, tables_dir: str, base: str, k: int = 5):
    core = weighted_kcore(spark, tables_dir, k, f"{base}/kcore").rows
    return feature_stage(spark, core.select("log_offset", "user_id", "item_id", "rating"), f"{base}/features")


def train_neural(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 config: TrainConfig | None = None) -> DataFrame:
    """Fit the model on the scaled, re-indexed 5-core; the per-epoch validation history."""
    base = _base(spark, out_dir, "train_neural")
    feats = _features(spark, tables_dir, base)
    result = Trainer(spark, f"{base}/training", config or TrainConfig()).fit(
        feats.features, feats.maps.n_users, feats.maps.n_items)
    return result.history.select("epoch", "val_loss", "best_epoch", "best_loss", "counter", "stopped")


def resume_training_from_checkpoint(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                    config: TrainConfig | None = None, stop_after_epochs: int = 2) -> DataFrame:
    """Train, stop after ``stop_after_epochs`` epochs as an interruption would, then resume to the end."""
    base = _base(spark, out_dir, "resume_training")
    feats = _features(spark, tables_dir, base)
    cfg = config or TrainConfig()
    Trainer(spark, f"{base}/training", cfg).fit(feats.features, feats.maps.n_users, feats.maps.n_items,
                                                stop_after_epochs=stop_after_epochs)
    result = Trainer(spark, f"{base}/training", cfg).fit(feats.features, feats.maps.n_users, feats.maps.n_items)
    return result.history.select("epoch", "val_loss", "best_epoch", "best_loss", "counter", "stopped",
                                 (F.col("epoch") > stop_after_epochs).alias("after_restart"))


def train_neural_recommender(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             config: TrainConfig = STAGE_CONFIG) -> DataFrame:
    """The training stage; one summary row of the logged run and registered version."""
    base = _base(spark, out_dir, "train_stage")
    feats = _features(spark, tables_dir, base)
    tracker = Tracker(spark, f"{base}/tracker")
    run = train_stage(spark, feats.features, f"{base}/train", tracker, config, feats.maps)
    return small_frame(spark, [(run.run_id, run.version, run.model.n_users, run.model.n_items,
                                config.embedding_dim, run.best_epoch, run.test.count())],
                       "run_id string, version bigint, n_users bigint, n_items bigint, embedding_dim bigint, "
                       "best_epoch bigint, test_rows bigint")


def evaluate_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    config: TrainConfig = STAGE_CONFIG) -> DataFrame:
    """Train, then score the test table with the model and the mean baseline; metrics per model."""
    base = _base(spark, out_dir, "evaluate")
    feats = _features(spark, tables_dir, base)
    tracker = Tracker(spark, f"{base}/tracker")
    run = train_stage(spark, feats.features, f"{base}/train", tracker, config, feats.maps)
    return evaluate_stage(spark, feats.features, run, tracker)


def full_retrain_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     config: TrainConfig = STAGE_CONFIG, n_users: int = 20_000) -> DataFrame:
    """Raw log to a promoted model: clean, features, train, evaluate, register, promote if best."""
    base = _base(spark, out_dir, "retrain")
    tracker = Tracker(spark, f"{base}/tracker", seed_tables=tables_dir)
    clean = clean_stage(spark, read_raw_log(spark, tables_dir), f"{base}/clean", n_users=n_users)
    feats = feature_stage(spark, clean, f"{base}/features")
    run = train_stage(spark, feats.features, f"{base}/train", tracker, config, feats.maps)
    metrics = evaluate_stage(spark, feats.features, run, tracker)
    aliases = promote_stage(tracker)
    prod = aliases.where((F.col("name") == "recsys-neural") & (F.col("alias") == "production")).first()
    m = {r["model"]: r for r in metrics.collect()}  # two rows: neural and baseline
    return small_frame(spark, [(run.run_id, run.version, m["neural"]["rmse"], m["baseline"]["rmse"],
                                None if prod is None else int(prod["version"]),
                                prod is not None and int(prod["version"]) == run.version)],
                       "run_id string, version bigint, neural_rmse double, baseline_rmse double, "
                       "production_version bigint, promoted boolean")


def hyperparameter_sweep(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         grid: list[TrainConfig] | None = None) -> DataFrame:
    """Train and evaluate each configuration, log and register each; the version comparison."""
    base = _base(spark, out_dir, "sweep")
    feats = _features(spark, tables_dir, base)
    tracker = Tracker(spark, f"{base}/tracker")
    for i, cfg in enumerate(grid or SWEEP_GRID):
        run = train_stage(spark, feats.features, f"{base}/run-{i}", tracker, cfg, feats.maps)
        evaluate_stage(spark, feats.features, run, tracker)
    return trk.compare_versions(tracker.table("model_versions"), tracker.table("run_params"),
                                tracker.table("run_metrics"))


def save_load_model_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           dim: int = 32, seed: int = 42) -> DataFrame:
    """Save a seeded model as tables, rebuild it, and score every feature row with both."""
    base = _base(spark, out_dir, "model_tables")
    feats = _features(spark, tables_dir, base)
    users = normal_vectors(feats.maps.users, dim, seed, "user")
    items = normal_vectors(feats.maps.items, dim, seed, "item")
    model = NeuralModel(users, items, MLPWeights.init(dim, seed), feats.maps.n_users, feats.maps.n_items)
    save_model(model, f"{base}/model", feats.maps.users, feats.maps.items)
    loaded = load_model(spark, f"{base}/model")
    rows = feats.features.select("log_offset", "user_id", "item_id")
    before = model.score(rows, out_col="score_saved")
    after = loaded.score(rows, out_col="score_loaded").select("log_offset", "score_loaded")
    return before.join(after, "log_offset").select("log_offset", "user_id", "item_id", "score_saved",
                                                   "score_loaded")


def report_tables(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Numbers behind the four report charts, in one long table ``chart, label, value``.

    Charts: the rating funnel, the k-core impact, neural RMSE per registered
    version beside the baseline, and the user-degree histogram with its median.
    """
    weighted = weighted_events(spark, tables_dir)
    core = weighted_kcore(spark, tables_dir, k).rows
    funnel = prof.rating_funnel(weighted).select(
        F.lit("rating_funnel").alias("chart"), F.col("label"), F.col("interactions").cast("double").alias("value"))
    impact = prof.size_comparison(weighted, core).select(
        F.lit("kcore_impact").alias("chart"), F.col("measure").alias("label"), F.col("before"), F.col("after"))
    impact = impact.select("chart", F.concat(F.col("label"), F.lit(":before")).alias("label"),
                           F.col("before").cast("double").alias("value")).unionByName(
        impact.select("chart", F.concat(F.col("label"), F.lit(":after")).alias("label"),
                      F.col("after").cast("double").alias("value")))
    versions = tracker_table(spark, tables_dir, "model_versions")
    metrics = tracker_table(spark, tables_dir, "run_metrics")
    rmse = trk.compare_versions(versions, tracker_table(spark, tables_dir, "run_params"), metrics).where(
        F.col("neural_rmse").isNotNull()).select(
        F.lit("model_rmse").alias("chart"),
        F.concat(F.col("name"), F.lit(" v"), F.col("version").cast("string")).alias("label"),
        F.col("neural_rmse").alias("value"))
    baseline = trk.metric_of_runs(metrics, "baseline_rmse").where(~F.isnan("baseline_rmse")).agg(
        F.avg("baseline_rmse").alias("value")).select(
        F.lit("model_rmse").alias("chart"), F.lit("baseline").alias("label"), "value")
    hist = prof.degree_histogram(core, "user_id", 50)
    hist_rows = hist.select(F.lit("user_degree_histogram").alias("chart"),
                            F.concat(F.lit("bin "), F.col("bin").cast("string")).alias("label"),
                            F.col("users").cast("double").alias("value"))
    median = hist.limit(1).select(F.lit("user_degree_histogram").alias("chart"), F.lit("median").alias("label"),
                                  F.col("median_degree").alias("value"))
    return (funnel.unionByName(impact).unionByName(rmse).unionByName(baseline)
                  .unionByName(hist_rows).unionByName(median))


def eda_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploratory profile of the raw log as one long table ``section, label, metric, value``."""
    raw = read_raw_log(spark, tables_dir)
    path = work_dir(spark, "eda-events")
    write_stage(distinct_events(spark, tables_dir), path)  # read by every section
    ev = read_stage(spark, path)
    parts = []
    tp = prof.table_profile(raw)
    for m in ("rows", "non_null", "nulls"):
        parts.append(tp.select(F.lit("shape_and_nulls").alias("section"), F.col("column_name").alias("label"),
                               F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")))
    desc = prof.describe_numeric(ev, ["timestamp", "visitorid", "itemid", "transactionid"])
    for m in ("count", "mean", "std", "min", "q25", "q50", "q75", "max"):
        parts.append(desc.select(F.lit("numeric_summary").alias("section"), F.col("column_name").alias("label"),
                                 F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")))
    daily = prof.daily_event_counts(ev)
    parts.append(daily.select(F.lit("daily_events").alias("section"), F.col("event_date").cast("string").alias("label"),
                              F.lit("events").alias("metric"), F.col("events").cast("double").alias("value")))
    share = prof.event_type_share(ev)
    for m in ("events", "percent"):
        parts.append(share.select(F.lit("event_share").alias("section"), F.col("event").alias("label"),
                                  F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")))
    for key, section in (("itemid", "top_items"), ("visitorid", "top_users")):
        top = prof.top_by_count(ev, key)
        parts.append(top.select(F.lit(section).alias("section"), F.col(key).cast("string").alias("label"),
                                F.lit("events").alias("metric"), F.col("events").cast("double").alias("value")))
    for key, section in (("visitorid", "user_degree"), ("itemid", "item_degree")):
        stats = prof.distribution_stats(prof.degree_table(ev, key), "degree")
        for m in ("count", "mean", "std", "min", "q25", "q50", "q75", "max"):
            parts.append(stats.select(F.lit(section).alias("section"), F.lit("degree").alias("label"),
                                      F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")))
    dens = prof.matrix_density(ev)
    for m in ("events", "users", "items", "density"):
        parts.append(dens.select(F.lit("matrix_density").alias("section"), F.lit("visitor_item").alias("label"),
                                 F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
