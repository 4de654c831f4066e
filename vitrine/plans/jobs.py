"""Batch jobs over a folder of tables.

Each job takes a SparkSession and the folder that holds the Parquet tables
(``raw_events``, ``experiment_runs``, ``run_params``, ``run_metrics``,
``model_versions``, ``model_aliases``) and returns a DataFrame. Jobs that
write tables take an ``out_dir``; by default they write below the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.columns import EVENT_WEIGHTS, epoch_ms_to_date, epoch_ms_to_timestamp, known_event
from vitrine.operators import profiling as prof
from vitrine.operators import tracking as trk
from vitrine.operators.core_numbers import core_numbers, core_sizes
from vitrine.operators.encoding import build_id_maps, decode_ids, reindex_ids
from vitrine.operators.kcore import RoundStore, kcore_filter, min_degree_filter
from vitrine.operators.models import MeanBaseline, normal_vectors
from vitrine.operators.sampling import sample_users, train_test_split, validation_holdout
from vitrine.operators.weighting import binarize_rating, minmax_rating
from vitrine.plans.common import distinct_events, tracker_table, weighted_events, weighted_kcore
from vitrine.session import work_dir
from vitrine.sources.raw_log import RAW_COLUMNS, dedupe_events, read_events, read_raw_log, validation_reasons
from vitrine.sources.stage import read_stage, write_json_lines, write_stage
from vitrine.functions.frames import small_frame

INTERACTION = ["log_offset", "user_id", "item_id", "rating"]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or work_dir(spark, name)).rstrip("/")


# ---------------------------------------------------------------- raw log

def dedupe_raw_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log with one row per log offset, all six columns as stored, and read it back."""
    path = f"{_out(spark, out_dir, 'dedupe_raw_events')}/raw_events_deduped"
    write_stage(dedupe_events(read_raw_log(spark, tables_dir).select(*RAW_COLUMNS)), path)
    return read_stage(spark, path)


def validate_raw_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """List unusable events with their first reason, and write them to a quarantine table."""
    # Copies are equal and so get the same reason: only unusable events are shuffled to remove them.
    unusable = dedupe_events(validation_reasons(read_raw_log(spark, tables_dir), list(EVENT_WEIGHTS)))
    path = f"{_out(spark, out_dir, 'validate_raw_events')}/quarantine"
    write_stage(unusable, path)
    return read_stage(spark, path)


def event_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's epoch-ms timestamp as a UTC timestamp and calendar date."""
    ev = distinct_events(spark, tables_dir, ["log_offset", "timestamp"])
    return ev.select("log_offset", epoch_ms_to_timestamp("timestamp").alias("event_time"),
                     epoch_ms_to_date("timestamp").alias("event_date"))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and NULL profile of the stored log, copies included."""
    return prof.table_profile(read_raw_log(spark, tables_dir).select(*RAW_COLUMNS))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of every numeric column of the distinct events, which are written once for all passes."""
    columns, path = ["log_offset", "timestamp", "visitorid", "itemid", "transactionid"], work_dir(spark, "describe-numeric")
    write_stage(distinct_events(spark, tables_dir, columns), path)
    return prof.describe_numeric(read_stage(spark, path), columns)


def daily_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.daily_event_counts(distinct_events(spark, tables_dir, ["log_offset", "timestamp"]))


def event_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.event_type_share(distinct_events(spark, tables_dir, ["log_offset", "event"]))


def top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.top_by_count(distinct_events(spark, tables_dir, ["log_offset", "itemid"]), "itemid")


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.top_by_count(distinct_events(spark, tables_dir, ["log_offset", "visitorid"]), "visitorid")


def matrix_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.matrix_density(distinct_events(spark, tables_dir, ["log_offset", "visitorid", "itemid"]))


def user_degree_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = distinct_events(spark, tables_dir, ["log_offset", "visitorid"])
    return prof.distribution_stats(prof.degree_table(ev, "visitorid"), "degree")


def item_degree_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = distinct_events(spark, tables_dir, ["log_offset", "itemid"])
    return prof.distribution_stats(prof.degree_table(ev, "itemid"), "degree")


def approx_distinct_visitors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated visitors per day; copies of an event change no distinct count, so they stay."""
    return prof.approx_distinct_daily(read_raw_log(spark, tables_dir).select("timestamp", "visitorid"))


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.approx_degree_quantiles(distinct_events(spark, tables_dir, ["log_offset", "visitorid"]))


def approx_top_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.approx_top_items(distinct_events(spark, tables_dir, ["log_offset", "itemid"]))


def approx_matrix_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = distinct_events(spark, tables_dir, ["log_offset", "visitorid", "itemid"])
    return prof.approx_matrix_density(ev)


def weekly_event_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    known = known_event("event", EVENT_WEIGHTS) & F.col("timestamp").isNotNull()
    return prof.weekly_event_share(read_events(spark, tables_dir, ["log_offset", "timestamp", "event"], where=known))


# ------------------------------------------------------- weighted interactions

def weight_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted interactions of the known events."""
    return weighted_events(spark, tables_dir).select(*INTERACTION)


def write_stage_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the weighted interactions as a stage table twice in replace mode, then read it back."""
    path = f"{_out(spark, out_dir, 'write_stage_tables')}/interactions"
    df = weighted_events(spark, tables_dir).select(*INTERACTION)
    write_stage(df, path)
    write_stage(df, path)
    return read_stage(spark, path)


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.interaction_summary(weighted_events(spark, tables_dir))


def rating_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.rating_funnel(weighted_events(spark, tables_dir))


def minmax_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minmax_rating(weighted_events(spark, tables_dir).select(*INTERACTION))


def binarize_rating_job(spark: SparkSession, tables_dir: str, threshold: float = 2.5) -> DataFrame:
    return binarize_rating(weighted_events(spark, tables_dir).select(*INTERACTION), threshold)


def min_degree_filter_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return min_degree_filter(weighted_events(spark, tables_dir).select(*INTERACTION), k, "user_id")


def kcore_filter_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return weighted_kcore(spark, tables_dir, k).rows.select(*INTERACTION)


def resume_kcore_after_stop(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            k: int = 5, stop_after_rounds: int | None = None) -> DataFrame:
    """The k-core with every finished round saved; rerunning on the same ``out_dir`` resumes.

    The final table is written once, when the fixpoint is reached.
    """
    store = RoundStore(spark, _out(spark, out_dir, "resume_kcore"), shared=out_dir is not None)
    res = kcore_filter(weighted_events(spark, tables_dir).select(*INTERACTION), k, store,
                       stop_after_rounds=stop_after_rounds, write_final=True)
    return res.rows.select(*INTERACTION)


def kcore_impact(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    before = weighted_events(spark, tables_dir)
    after = weighted_kcore(spark, tables_dir, k).rows
    return prof.size_comparison(before, after)


def user_degree_histogram(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return prof.degree_histogram(weighted_kcore(spark, tables_dir, k).rows, "user_id", 50)


def top_items_after_kcore(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    top = prof.top_by_count(weighted_kcore(spark, tables_dir, k).rows, "item_id", 20, "interactions")
    return top.select("rank", "item_id", "interactions")


def core_numbers_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The largest k whose k-core holds each user and item of the weighted events, so that any pruning level is a filter."""
    return core_numbers(weighted_events(spark, tables_dir), _out(spark, out_dir, "core_numbers"))


def kcore_size_by_k(spark: SparkSession, tables_dir: str, ks: tuple[int, ...] = tuple(range(1, 11))) -> DataFrame:
    """Size and round count of the k-core for each k."""
    rows = core_sizes(weighted_events(spark, tables_dir), list(ks), work_dir(spark, "kcore-by-k"))
    return small_frame(spark, rows, "k int, interactions bigint, users bigint, items bigint, rounds int")


def data_card_figures(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Raw events, share of views, rows removed by the k-core, and what the k-core keeps."""
    raw = distinct_events(spark, tables_dir, ["log_offset"]).count()
    w = weighted_events(spark, tables_dir)
    wc = w.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("rating") == 1.0).alias("v")).first()
    core = weighted_kcore(spark, tables_dir, k)
    s = core.rows.agg(F.count_distinct("user_id").alias("u"), F.count_distinct("item_id").alias("i")).first()
    n = int(wc["n"])
    row = (int(raw), 100.0 * wc["v"] / n if n else None,
           100.0 * (n - core.count) / n if n else None, int(core.count), int(s["u"]), int(s["i"]))
    return small_frame(spark, [row], "raw_events bigint, view_share_pct double, removed_pct double, "
                                        "interactions bigint, users bigint, items bigint")


# ------------------------------------------------------------ encoding

def _kcore_maps(spark: SparkSession, tables_dir: str, k: int = 5):
    core = weighted_kcore(spark, tables_dir, k).rows.select(*INTERACTION)
    return core, build_id_maps(core)


def id_dictionary(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    _, maps = _kcore_maps(spark, tables_dir, k)
    return (maps.users.select(F.lit("user").alias("side"), "idx", "id")
            .unionByName(maps.items.select(F.lit("item").alias("side"), "idx", "id")))


def reindex_ids_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    core, maps = _kcore_maps(spark, tables_dir, k)
    return reindex_ids(core, maps).select(*INTERACTION)


def decode_ids_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    core, maps = _kcore_maps(spark, tables_dir, k)
    encoded = reindex_ids(core, maps)
    return decode_ids(encoded, maps).select(*INTERACTION)


def preprocess_interactions(spark: SparkSession, tables_dir: str, k: int = 5,
                            transform=minmax_rating) -> DataFrame:
    """k-core, a rating transform, then dense indices; original ids kept beside them."""
    core = weighted_kcore(spark, tables_dir, k).rows.select(*INTERACTION)
    scaled = transform(core)
    maps = build_id_maps(scaled)
    out = reindex_ids(scaled, maps, user_out="user_idx", item_out="item_idx", keep_ids=True)
    return out.select("log_offset", "user_idx", "item_idx", "rating", "user_id", "item_id")


# ------------------------------------------------------------ sampling

def sample_users_job(spark: SparkSession, tables_dir: str, n_users: int = 20_000, seed: int = 42,
                     k: int = 5) -> DataFrame:
    core = weighted_kcore(spark, tables_dir, k).rows.select(*INTERACTION)
    return sample_users(core, n_users, seed)


def train_test_split_job(spark: SparkSession, tables_dir: str, seed: int = 42, k: int = 5) -> DataFrame:
    core = weighted_kcore(spark, tables_dir, k).rows.select(*INTERACTION)
    return train_test_split(core, 0.2, seed).select("log_offset", "part")


def validation_holdout_job(spark: SparkSession, tables_dir: str, seed: int = 42, k: int = 5) -> DataFrame:
    core = weighted_kcore(spark, tables_dir, k).rows.select(*INTERACTION)
    return validation_holdout(core, 0.1, seed).select("log_offset", "part")


# ------------------------------------------------------------- models

def scaled_kcore(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k-core with ratings min-max scaled to [0, 1]."""
    return minmax_rating(weighted_kcore(spark, tables_dir, k).rows.select(*INTERACTION))


def mean_baseline(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The global-mean baseline fitted on all scaled k-core rows, predicted for each row."""
    df = scaled_kcore(spark, tables_dir, k)
    model = MeanBaseline().fit(df)
    return model.transform(df.select("log_offset", "user_id", "item_id"))


def error_metrics_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """RMSE and MAE of the global-mean baseline on the scaled k-core."""
    from vitrine.operators.evaluation import error_metrics
    df = scaled_kcore(spark, tables_dir, k)
    return error_metrics(MeanBaseline().fit(df).transform(df))


def init_embeddings(spark: SparkSession, tables_dir: str, dim: int = 32, seed: int = 42,
                    k: int = 5) -> DataFrame:
    """Seeded N(0, 1) vectors for every dense user and item index of the k-core."""
    _, maps = _kcore_maps(spark, tables_dir, k)
    users = normal_vectors(maps.users, dim, seed, "user").select(F.lit("user").alias("side"), "idx", "vec")
    items = normal_vectors(maps.items, dim, seed, "item").select(F.lit("item").alias("side"), "idx", "vec")
    return users.unionByName(items)


# ------------------------------------------------------------- stages

def prepare_clean_interactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               k: int = 5, n_users: int = 20_000, seed: int = 42) -> DataFrame:
    """The cleaning stage: weight, k-core, sample users, k-core again, write the clean table."""
    from vitrine.plans.stages import clean_stage
    return clean_stage(spark, read_raw_log(spark, tables_dir), _out(spark, out_dir, "clean"),
                       k=k, n_users=n_users, seed=seed)


def build_feature_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        k: int = 5) -> DataFrame:
    """The feature stage over the k-core: scale, re-index, write features and both id maps."""
    from vitrine.plans.stages import feature_stage
    core = weighted_kcore(spark, tables_dir, k).rows.select(*INTERACTION)
    feats = feature_stage(spark, core, _out(spark, out_dir, "features"))
    return feats.features.select(F.col("log_offset"), F.col("user_id").alias("user_idx"),
                                 F.col("item_id").alias("item_idx"), F.col("rating"))


# ------------------------------------------------------------- tracker

def latest_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.latest_metric_values(tracker_table(spark, tables_dir, "run_metrics"))


def metrics_record(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Eight evaluation metrics per run, written as JSON lines and read back."""
    rec = trk.metrics_record(tracker_table(spark, tables_dir, "run_metrics"))
    path = f"{_out(spark, out_dir, 'metrics_record')}/metrics"
    return write_json_lines(rec, path, rec.schema)


def best_run_per_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.best_run_per_experiment(tracker_table(spark, tables_dir, "experiment_runs"),
                                       tracker_table(spark, tables_dir, "run_metrics"))


def compare_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.compare_versions(tracker_table(spark, tables_dir, "model_versions"),
                                tracker_table(spark, tables_dir, "run_params"),
                                tracker_table(spark, tables_dir, "run_metrics"))


def early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trk.early_stopping(tracker_table(spark, tables_dir, "run_metrics"),
                              tracker_table(spark, tables_dir, "run_params"))


def register_model_version(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           name: str = "recsys-neural") -> DataFrame:
    """Register finished, unregistered training runs, appending them to a copy of the version table."""
    versions = tracker_table(spark, tables_dir, "model_versions")
    path = f"{_out(spark, out_dir, 'model_versions')}/model_versions"
    write_stage(versions, path)
    current = read_stage(spark, path)
    new = trk.new_versions_for_runs(tracker_table(spark, tables_dir, "experiment_runs"),
                                    tracker_table(spark, tables_dir, "run_metrics"), current, name)
    staged = f"{path}-new"
    write_stage(new, staged)
    added = read_stage(spark, staged)
    added.select(*versions.columns).write.mode("append").parquet(path)
    return added.select("name", "version", "run_id", "status")


def promote_best_version(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Point each model's production alias at its lowest-RMSE version and write the alias table."""
    winners = trk.production_winners(tracker_table(spark, tables_dir, "model_versions"),
                                     tracker_table(spark, tables_dir, "run_metrics"))
    table = trk.promote(tracker_table(spark, tables_dir, "model_aliases"), winners)
    path = f"{_out(spark, out_dir, 'model_aliases')}/model_aliases"
    write_stage(table, path)
    return read_stage(spark, path).select("name", "alias", "version")


# ------------------------------------------------------------ streams

def stream_ingest_interactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the log into an interaction table (copies dropped) and read the table back."""
    from vitrine.streaming.click_stream import ingest_interactions, log_files
    base = _out(spark, out_dir, "stream_ingest")
    folder, file_name = log_files(spark, tables_dir)
    ingest_interactions(spark, folder, f"{base}/interactions", f"{base}/_checkpoint", file_glob=file_name)
    return spark.read.parquet(f"{base}/interactions").select(
        "log_offset", "user_id", "item_id", "rating", "event_ms")


def stream_daily_event_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the log into a per-day, per-type count table and read the table back."""
    from vitrine.streaming.click_stream import VersionedTable, daily_event_counts as stream_counts, log_files
    base = _out(spark, out_dir, "stream_daily")
    folder, file_name = log_files(spark, tables_dir)
    stream_counts(spark, folder, f"{base}/daily_counts", f"{base}/_checkpoint", file_glob=file_name)
    counts = VersionedTable(spark, f"{base}/daily_counts").current()
    if counts is None:
        return small_frame(spark, [], "event_date date, event string, events bigint")
    return counts.select("event_date", "event", "events")


def stream_visitor_degree_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the log into a per-visitor activity table, merged batch by batch, and read it back."""
    from vitrine.streaming.click_stream import VersionedTable, log_files, visitor_activity_upsert
    base = _out(spark, out_dir, "stream_visitors")
    folder, file_name = log_files(spark, tables_dir)
    visitor_activity_upsert(spark, folder, f"{base}/activity", f"{base}/_checkpoint", file_glob=file_name)
    cur = VersionedTable(spark, f"{base}/activity").current()
    if cur is None:
        return small_frame(spark, [], "visitorid bigint, interactions bigint, rating_sum double, "
                                      "last_event_ms bigint")
    return cur.select("visitorid", F.col("interactions").cast("long"), "rating_sum", "last_event_ms")


def stream_visitor_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the log into a table of visitor sessions (pauses of at most 30 minutes) and read it back."""
    from vitrine.streaming.click_stream import log_files
    from vitrine.streaming.sessions import SessionTable, stream_sessions
    base = _out(spark, out_dir, "stream_sessions")
    folder, file_name = log_files(spark, tables_dir)
    stream_sessions(spark, folder, f"{base}/sessions", f"{base}/_checkpoint", file_glob=file_name)
    return SessionTable(spark, f"{base}/sessions").current()
