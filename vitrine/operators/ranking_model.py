"""A recommender trained to rank: user and item vectors fitted with a pairwise loss on implicit feedback.

Every interaction counts as interest. Bayesian personalised ranking (Rendle et al., 2009) draws for
each one an item that the user has no interaction with, and moves the vectors so that the user's own item
scores higher. The score is the product of both vectors. The last entry of an item's vector is its general
appeal, which starts from its popularity; that of a user's vector is always 1.

Training runs in rounds. In each, Spark sends blocks of users with their interactions and the vectors they
touch to tasks, which make several passes over their rows. User vectors return from their only owner; item
vectors are averaged over blocks by rows. Every round is written, so a lost executor costs one round.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.columns import seeded_hash
from vitrine.functions.joins import lookup_join
from vitrine.operators.averaging import average_vectors
from vitrine.operators.models import normal_vectors
from vitrine.operators.training import assign_blocks
from vitrine.sources.stage import read_stage, write_stage

STATE = "kind int, idx long, vec array<double>, n long"
DRAWS = 4


@dataclass
class RankingConfig:
    dim: int = 16
    rounds: int = 2
    passes: int = 5
    rate: float = 0.05
    decay: float = 0.02
    batch_size: int = 512
    seed: int = 42
    rows_per_block: int = 250_000


@dataclass
class RankingModel:
    """Vectors by user and by item id (``idx``, ``vec``), both of length ``dim + 1``."""

    users: DataFrame
    items: DataFrame

    def score(self, pairs: DataFrame, user_col: str = "user_id", item_col: str = "item_id",
              out_col: str = "score") -> DataFrame:
        """``pairs`` with the score of each; NULL where an id has no vector."""
        users = self.users.select(F.col("idx").alias(user_col), F.col("vec").alias("_user"))
        items = self.items.select(F.col("idx").alias(item_col), F.col("vec").alias("_item"))
        both = lookup_join(lookup_join(pairs, users, user_col, "left"), items, item_col, "left")
        products = F.zip_with("_user", "_item", lambda a, b: a * b)
        return both.withColumn(out_col, F.aggregate(products, F.lit(0.0), lambda total, x: total + x)).drop("_user", "_item")

    def save(self, path: str) -> None:
        write_stage(self.users, f"{path}/user_vectors")
        write_stage(self.items, f"{path}/item_vectors")


def load_ranking_model(spark: SparkSession, path: str) -> RankingModel:
    return RankingModel(read_stage(spark, f"{path}/user_vectors"), read_stage(spark, f"{path}/item_vectors"))


def fit_block(users: np.ndarray, items: np.ndarray, user_vectors: np.ndarray, item_vectors: np.ndarray,
              config: RankingConfig, rng: np.random.Generator) -> None:
    """``config.passes`` passes over the interactions ``users[r], items[r]``; updates both tables in place.

    Each row and pass gets a new item drawn uniformly from those that its user has no row with. A row whose draws
    all failed, since its user has met nearly every item, rests for that pass.
    """
    n_items = len(item_vectors)
    met = np.unique(users * n_items + items)

    def has_met(u: np.ndarray, i: np.ndarray) -> np.ndarray:
        codes = u * n_items + i
        return met[np.minimum(np.searchsorted(met, codes), len(met) - 1)] == codes

    spread = [np.full(len(t), 1e-3) for t in (user_vectors, item_vectors)]
    for _ in range(config.passes):
        order = rng.permutation(len(users))
        others = rng.integers(n_items, size=len(users))
        for _ in range(20):
            again = np.flatnonzero(has_met(users, others))
            others[again] = rng.integers(n_items, size=len(again))
        order = order[~has_met(users, others)[order]]
        for at in range(0, len(order), config.batch_size):
            rows = order[at:at + config.batch_size]
            u, i, j = users[rows], items[rows], others[rows]
            user, gap = user_vectors[u], item_vectors[i] - item_vectors[j]
            pull = (1 / (1 + np.exp(np.clip((user * gap).sum(1), -30, 30))))[:, None]
            steps = [(user_vectors, spread[0], u, pull * gap), (item_vectors, spread[1], np.concatenate([i, j]),
                                                                np.concatenate([pull * user, -pull * user]))]
            for table, sums, ids, slope in steps:
                slope[:, :-1] -= config.decay * table[ids, :-1]
                if table is user_vectors:
                    slope[:, -1] = 0
                touched, place = np.unique(ids, return_inverse=True)
                total = np.zeros((len(touched), table.shape[1]))
                np.add.at(total, place, slope)
                sums[touched] += (total ** 2).mean(1)
                table[touched] += config.rate * total / np.sqrt(sums[touched])[:, None]


def _block_task(config: RankingConfig, number: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("log_offset")
        parts = []
        tables = [vectors[vectors["kind"] == kind].sort_values("idx") for kind in (0, 1)]
        values = [np.stack(t["vec"].to_numpy()) for t in tables]
        places = [np.searchsorted(t["idx"].to_numpy(), rows[c].to_numpy()) for t, c in zip(tables, ("user_id", "item_id"))]
        fit_block(*places, *values, config, np.random.default_rng([config.seed, number, int(rows["block"].iloc[0])]))
        for kind, (table, value, place) in enumerate(zip(tables, values, places)):
            parts.append(pd.DataFrame({"kind": kind, "idx": table["idx"].to_numpy(), "vec": list(value),
                                       "n": np.bincount(place, minlength=len(table))}))
        return pd.concat(parts)
    return run


def train_ranking(interactions: DataFrame, users: DataFrame, items: DataFrame, folder: str,
                  config: RankingConfig | None = None) -> RankingModel:
    """Fit vectors for all ``users`` and ``items`` (``idx``) to ``interactions`` (``log_offset, user_id, item_id``, no NULLs).

    Rounds are written below ``folder``. Ids without interactions keep their starting vectors.
    """
    config, spark = config or RankingConfig(), interactions.sparkSession
    n_rows = interactions.count()
    blocks = 1 if n_rows <= config.rows_per_block else math.ceil(2 * n_rows / config.rows_per_block)
    rows = assign_blocks(interactions.select("log_offset", "user_id", "item_id"), blocks, config.rows_per_block, config.seed)
    small = lambda ids, salt: normal_vectors(ids, config.dim, config.seed, salt).withColumn(
        "vec", F.transform("vec", lambda x: x / 10))
    appeal = interactions.groupBy(F.col("item_id").alias("idx")).agg(F.log1p(F.count(F.lit(1))).alias("appeal"))
    start = [small(users, "ranking-user").select("idx", F.concat("vec", F.array(F.lit(1.0))).alias("vec")),
             small(items, "ranking-item").join(appeal, "idx", "left").select(
                 "idx", F.concat("vec", F.array(F.coalesce("appeal", F.lit(0.0)))).alias("vec"))]
    RankingModel(*start).save(f"{folder}/round-0")
    for number in range(config.rounds if n_rows else 0):
        before = load_ranking_model(spark, f"{folder}/round-{number}")
        needed = [table.join(rows.select("block", F.col(column).alias("idx")).distinct(), "idx").select(
            F.col("block").alias("block"), F.lit(kind).alias("kind"), "idx", "vec")
            for kind, (table, column) in enumerate([(before.users, "user_id"), (before.items, "item_id")])]
        trained = rows.groupBy("block").cogroup(needed[0].unionByName(needed[1]).groupBy("block")).applyInPandas(
            _block_task(config, number), STATE)
        write_stage(trained, f"{folder}/round-{number + 1}/blocks")
        trained = read_stage(spark, f"{folder}/round-{number + 1}/blocks")
        after = [average_vectors(old.withColumn("n", F.lit(0).cast("long")).unionByName(
            trained.where((F.col("kind") == kind) & (F.col("n") > 0)).select("idx", "vec", "n")), ["vec"])
            for kind, old in enumerate([before.users, before.items])]
        RankingModel(*after).save(f"{folder}/round-{number + 1}")
    return load_ranking_model(spark, f"{folder}/round-{config.rounds if n_rows else 0}")


def draw_unmet(rows: DataFrame, met: DataFrame, n_items: int, seed: int, folder: str) -> DataFrame:
    """``rows`` (``log_offset, user_id``, ...) with ``other``, an item drawn uniformly from those their user has not met.

    Items are numbered from 0 to ``n_items - 1``; ``met`` has the distinct pairs ``user_id, other``. Rows of users who
    have met every item are left out. Most rows find an item in the first of ``DRAWS`` draws. Those that never do belong
    to users who have met most items, so for these the few unmet items are listed and one is picked.
    """
    spark, found = rows.sparkSession, []
    for draw in range(DRAWS):
        drawn = rows.withColumn("other", F.pmod(seeded_hash(seed, f"unmet-{draw}", "log_offset"), F.lit(n_items)))
        write_stage(drawn.join(met.withColumn("_met", F.lit(True)), ["user_id", "other"], "left"), f"{folder}/draw-{draw}")
        drawn = read_stage(spark, f"{folder}/draw-{draw}")
        found.append(drawn.where("_met IS NULL").drop("_met"))
        rows = drawn.where("_met").drop("_met", "other")
    by_item = Window.partitionBy("user_id").orderBy("other")
    few = met.join(rows.select("user_id").distinct(), "user_id", "left_semi")
    last = few.groupBy("user_id").agg(F.lit(n_items).cast("long").alias("other"))
    # Between two met items in a row lie unmet ones; the number of met ones before them gives their place.
    gaps = few.unionByName(last).select(
        "user_id", "other", (F.row_number().over(by_item) - 1).alias("before"),
        F.coalesce(F.lag("other").over(by_item), F.lit(-1)).alias("low"))
    unmet = gaps.where("other - low > 1").select(
        "user_id", "before", F.explode(F.sequence(F.col("low") + 1, F.col("other") - 1)).alias("other"))
    unmet = unmet.select("user_id", (F.col("other") - F.col("before")).alias("place"), "other")
    sizes = few.groupBy("user_id").agg((F.lit(n_items) - F.count(F.lit(1))).alias("size")).where("size > 0")
    placed = rows.join(sizes, "user_id").withColumn(
        "place", F.pmod(seeded_hash(seed, "unmet-place", "log_offset"), F.col("size"))).drop("size")
    found.append(placed.join(unmet, ["user_id", "place"]).drop("place"))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def ranked_higher(score: str, other: str):
    """The share of rows where ``score`` is above ``other``; equal ones count half."""
    return F.avg(F.when(F.col(score) > F.col(other), 1.0).when(F.col(score) == F.col(other), 0.5).otherwise(0.0))
