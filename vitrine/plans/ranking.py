"""Train the ranking model on the click log and measure it against plain popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.joins import lookup_join
from vitrine.functions.ranking import first_appearance_index
from vitrine.operators.ranking_model import RankingConfig, draw_unmet, ranked_higher, train_ranking
from vitrine.operators.sampling import train_test_split
from vitrine.plans.common import weighted_kcore
from vitrine.session import work_dir
from vitrine.sources.stage import read_stage, write_stage


def evaluate_ranking(interactions: DataFrame, folder: str, config: RankingConfig | None = None) -> DataFrame:
    """Train on four fifths of ``interactions`` (``log_offset, user_id, item_id``) and measure the ranking on the rest.

    Each held-out interaction is paired with an item drawn uniformly from those its user has no interaction with.
    ``auc`` is the share of pairs that the model ranks right, ``popularity_auc`` that of the items' training rows;
    NULL without pairs. One row: ``users, items, train_rows, test_rows, auc, popularity_auc``. The model is saved as
    ``model`` below ``folder``.
    """
    config, spark = config or RankingConfig(), interactions.sparkSession
    rows = interactions.select("log_offset", "user_id", "item_id")
    write_stage(train_test_split(rows, 0.2, config.seed), f"{folder}/split")
    split = read_stage(spark, f"{folder}/split")
    write_stage(first_appearance_index(split, "item_id", "log_offset", "other"), f"{folder}/items")
    items = read_stage(spark, f"{folder}/items")
    n_items, users = items.count(), split.select(F.col("user_id").alias("idx")).distinct()
    train, test = (split.where(F.col("part") == part).drop("part") for part in ("train", "test"))
    model = train_ranking(train, users, items.select(F.col("item_id").alias("idx")), f"{folder}/training", config)
    model.save(f"{folder}/model")
    sizes = split.agg(F.count_distinct("user_id").alias("users"), F.lit(n_items).cast("long").alias("items"),
                      F.count_if(F.col("part") == "train").alias("train_rows"),
                      F.count_if(F.col("part") == "test").alias("test_rows"))
    met = lookup_join(split.select("user_id", "item_id").distinct(), items, "item_id").select("user_id", "other")
    write_stage(met, f"{folder}/met")
    pairs = draw_unmet(test, read_stage(spark, f"{folder}/met"), max(1, n_items), config.seed, f"{folder}/pairs")
    pairs = lookup_join(pairs, items.select("other", F.col("item_id").alias("other_id")), "other", lookup_rows=n_items)
    popularity = train.groupBy("item_id").agg(F.count(F.lit(1)).alias("popularity"))
    scored = model.score(model.score(pairs), item_col="other_id", out_col="other_score")
    scored = lookup_join(scored, popularity, "item_id", "left", lookup_rows=n_items)
    scored = lookup_join(scored, popularity.select(F.col("item_id").alias("other_id"), F.col("popularity").alias("other_popularity")),
                         "other_id", "left", lookup_rows=n_items).na.fill(0, ["popularity", "other_popularity"])
    found = scored.agg(ranked_higher("score", "other_score").alias("auc"),
                       ranked_higher("popularity", "other_popularity").alias("popularity_auc"))
    return sizes.join(F.broadcast(found), F.lit(True))  # one row each


def train_ranking_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = 5) -> DataFrame:
    """The ranking model of the k-core's interactions, saved, with its quality beside that of item popularity."""
    folder = (out_dir or work_dir(spark, "ranking-model")).rstrip("/")
    return evaluate_ranking(weighted_kcore(spark, tables_dir, k, f"{folder}/kcore").rows, folder)
