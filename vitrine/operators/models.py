"""The global-mean baseline and the embedding + MLP recommender as tables.

A neural model is held as DataFrames: user vectors and item vectors
(``idx long, vec array<double>``), one row of MLP weights
(``w1 array<array<double>>`` of shape 64 x 2d, ``b1``, ``w2``, ``b2``), and a
one-row metadata table. Scores are

    score(u, i) = b2 + sum_h w2[h] * relu(b1[h] + W1u[h] . u + W1i[h] . i)

with ``W1 = [W1u | W1i]``. Since ``W1 [u; i] = W1u u + W1i i``, each vector is
projected once per block of pairs (a batched matrix product), and a pair then
costs about 3 x 64 operations in NumPy instead of ``128 d``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.columns import seeded_uniform
from vitrine.functions.frames import small_frame
from vitrine.session import work_dir
from vitrine.sources.stage import write_stage

HIDDEN = 64
PAIRS_PER_BLOCK = 500_000
PAIRS_AT_ONCE = 8192
VEC_SCHEMA = "idx long, vec array<double>"


class MeanBaseline:
    """Predicts the mean training rating for every pair; 0.0 before fitting or on an empty fit."""

    def __init__(self) -> None:
        self.mean: float = 0.0

    def fit(self, df: DataFrame, label: str = "rating") -> "MeanBaseline":
        m = df.agg(F.avg(F.col(label).cast("double")).alias("m")).first()["m"]
        self.mean = float(m) if m is not None else 0.0
        return self

    def transform(self, df: DataFrame, out_col: str = "prediction") -> DataFrame:
        return df.withColumn(out_col, F.lit(float(self.mean)))


def normal_vectors(ids: DataFrame, dim: int, seed: int, salt: str, id_col: str = "idx") -> DataFrame:
    """One vector of ``dim`` independent N(0, 1) draws per id (Box-Muller on seeded hashes).

    Draws depend only on (seed, salt, id, position), so they do not depend
    on partitioning. The expression runs in the JVM.
    """
    i = F.col(id_col)

    def draw(c: Column) -> Column:
        u1 = F.lit(1.0) - seeded_uniform(seed, f"{salt}:r", i, c)
        u2 = seeded_uniform(seed, f"{salt}:t", i, c)
        return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)

    return ids.select(i.alias("idx"),
                      F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), draw).alias("vec"))


@dataclass
class MLPWeights:
    w1: np.ndarray  # (HIDDEN, 2d)
    b1: np.ndarray  # (HIDDEN,)
    w2: np.ndarray  # (HIDDEN,)
    b2: float

    @property
    def dim(self) -> int:
        return self.w1.shape[1] // 2

    @staticmethod
    def init(dim: int, seed: int, hidden: int = HIDDEN) -> "MLPWeights":
        """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) for weights and biases of both layers."""
        rng = np.random.default_rng(seed)
        a1, a2 = 1.0 / math.sqrt(2 * dim), 1.0 / math.sqrt(hidden)
        return MLPWeights(rng.uniform(-a1, a1, (hidden, 2 * dim)), rng.uniform(-a1, a1, hidden),
                          rng.uniform(-a2, a2, hidden), float(rng.uniform(-a2, a2)))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.w1.ravel(), self.b1, self.w2, [self.b2]])

    @staticmethod
    def from_flat(v: np.ndarray, dim: int, hidden: int = HIDDEN) -> "MLPWeights":
        n1 = hidden * 2 * dim
        return MLPWeights(v[:n1].reshape(hidden, 2 * dim).copy(), v[n1:n1 + hidden].copy(),
                          v[n1 + hidden:n1 + 2 * hidden].copy(), float(v[n1 + 2 * hidden]))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        # One row with the weights of a single small network, sent through Arrow.
        pdf = pd.DataFrame({"w1": [self.w1.tolist()], "b1": [self.b1.tolist()], "w2": [self.w2.tolist()],
                            "b2": [float(self.b2)]})
        return spark.createDataFrame(pdf, "w1 array<array<double>>, b1 array<double>, w2 array<double>, b2 double")

    @staticmethod
    def from_frame(df: DataFrame) -> "MLPWeights":
        row = df.first()  # one row: the weights of a single small network
        return MLPWeights(np.array(row["w1"], dtype=float), np.array(row["b1"], dtype=float),
                          np.array(row["w2"], dtype=float), float(row["b2"]))


def project_vectors(vectors: DataFrame, weights: np.ndarray, bias: np.ndarray | None = None,
                    scale: np.ndarray | None = None) -> DataFrame:
    """``idx, proj`` with ``proj = scale * (weights @ vec + bias)`` per vector, batched with NumPy."""
    hidden = weights.shape[0]
    b = np.zeros(hidden) if bias is None else bias
    s = np.ones(hidden) if scale is None else scale

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            mat = np.stack(pdf["vec"].to_numpy())
            proj = (mat @ weights.T + b) * s
            yield pd.DataFrame({"idx": pdf["idx"].to_numpy(), "proj": list(proj)})

    return vectors.select("idx", "vec").mapInPandas(run, "idx long, proj array<double>")


@dataclass
class NeuralModel:
    """Embedding tables, MLP weights and metadata of a trained (or built) model."""
    users: DataFrame
    items: DataFrame
    mlp: MLPWeights
    n_users: int
    n_items: int
    best_epoch: int = 0
    extra: dict = field(default_factory=dict)

    @property
    def dim(self) -> int:
        return self.mlp.dim

    def score(self, pairs: DataFrame, user_col: str = "user_id", item_col: str = "item_id",
              out_col: str = "prediction") -> DataFrame:
        """Add ``out_col`` to ``pairs``; NULL where either id has no vector."""
        return score_pairs(pairs, self.users, self.items, self.mlp, user_col, item_col, out_col)


def _in_blocks(pairs: DataFrame, user_col: str) -> DataFrame:
    """Add ``_block``, a part of about ``PAIRS_PER_BLOCK`` rows. A user's rows share one, unless they are too many."""
    n_rows = pairs.count()
    blocks = max(1, math.ceil(n_rows / PAIRS_PER_BLOCK))
    if blocks == 1:
        return pairs.withColumn("_block", F.lit(0).cast("long"))
    # At most ``4 * blocks`` users have so many rows, so their list is broadcast.
    busy = pairs.groupBy(user_col).agg(F.ceil(4 * F.count(F.lit(1)) / PAIRS_PER_BLOCK).alias("_parts")).where("_parts > 1")
    part = F.pmod(F.xxhash64(*pairs.columns), F.coalesce("_parts", F.lit(1)))
    block = F.pmod(F.pmod(F.xxhash64(user_col), F.lit(blocks)) + part, F.lit(blocks))
    return pairs.join(F.broadcast(busy), user_col, "left").select(*pairs.columns, block.alias("_block"))


def _project(vectors: pa.Table, kind: int, weights: np.ndarray, bias: np.ndarray | float,
             scale: np.ndarray) -> tuple[pa.ChunkedArray, np.ndarray]:
    """The ids of the vectors of one ``kind``, and ``scale * (weights @ vec + bias)`` of each."""
    some = vectors.filter(pc.equal(vectors["kind"], kind)) if vectors.num_rows else vectors
    if not some.num_rows:
        return pa.chunked_array([pa.array([], pa.int64())]), np.zeros((1, len(weights)))
    entries = np.concatenate([chunk.flatten().to_numpy() for chunk in some["vec"].chunks])
    return some["idx"], (entries.reshape(some.num_rows, -1) @ weights.T + bias) * scale


@dataclass
class DealtPairs:
    """User-item pairs in blocks of users (``_block``), and which vectors each block needs (``_block, idx``)."""
    rows: DataFrame
    users: DataFrame
    items: DataFrame
    user_col: str
    item_col: str


def deal_pairs(pairs: DataFrame, user_col: str = "user_id", item_col: str = "item_id", keep: bool = False) -> DealtPairs:
    """Write the pairs once and deal them into blocks of users.

    ``keep`` writes the blocks and their needs too. Pairs that are scored again and again then cost a short plan
    each time instead of being dealt anew.
    """
    spark = pairs.sparkSession
    path = work_dir(spark, "pairs")
    write_stage(pairs, path)
    rows = _in_blocks(spark.read.schema(pairs.schema).parquet(path), user_col)
    if keep:
        rows = _kept(rows, "dealt-pairs")
    needs = [rows.select("_block", F.col(column).alias("idx")).distinct() for column in (user_col, item_col)]
    if keep:
        needs = [_kept(places, "needed-vectors") for places in needs]
    return DealtPairs(rows, *needs, user_col, item_col)


def _kept(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    write_stage(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def score_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame, mlp: MLPWeights,
                user_col: str = "user_id", item_col: str = "item_id", out_col: str = "prediction") -> DataFrame:
    """Score user-item pairs with the embedding + MLP model (no clipping of the output)."""
    return score_dealt(deal_pairs(pairs, user_col, item_col), users, items, mlp, out_col)


def score_dealt(pairs: DealtPairs, users: DataFrame, items: DataFrame, mlp: MLPWeights,
                out_col: str = "prediction") -> DataFrame:
    """Score pairs that are dealt into blocks of users.

    ``users`` and ``items`` have one vector per ``idx``. A block gets each vector that its pairs need once,
    however many pairs share it, so neither vector table has to fit in one place. Spark takes vectors for much
    shorter than they are and would broadcast a large table, hence the merge hint.

    Hidden unit ``h`` contributes ``w2[h] * relu(x_h)``, which equals ``sign(w2[h]) * relu(|w2[h]| x_h)``; the
    magnitudes are folded into both projections.
    """
    d, user_col, item_col = mlp.dim, pairs.user_col, pairs.item_col
    size, sign = np.abs(mlp.w2), np.sign(mlp.w2)

    def needed(vectors: DataFrame, places: DataFrame, kind: int) -> DataFrame:
        return vectors.select("idx", "vec").hint("merge").join(places, "idx").select(
            F.col("_block").alias("_block"), F.lit(kind).alias("kind"), "idx", "vec")

    def run(rows: pa.Table, vectors: pa.Table) -> pa.Table:
        rows = rows.drop_columns("_block")
        user_ids, of_user = _project(vectors, 0, mlp.w1[:, :d], mlp.b1, size)
        item_ids, of_item = _project(vectors, 1, mlp.w1[:, d:], 0.0, size)
        places = [pc.index_in(rows[c].cast(pa.int64()), value_set=ids.combine_chunks())
                  for c, ids in ((user_col, user_ids), (item_col, item_ids))]
        known = pc.and_(pc.is_valid(places[0]), pc.is_valid(places[1])).to_numpy()
        user, item = (pc.fill_null(p, 0).to_numpy() for p in places)
        scores = np.empty(rows.num_rows)
        for start in range(0, rows.num_rows, PAIRS_AT_ONCE):
            some = slice(start, start + PAIRS_AT_ONCE)
            hidden = np.maximum(of_user[user[some]] + of_item[item[some]], 0) * sign
            # Units are added one after the other, so that a score does not depend on its place.
            scores[some] = np.ascontiguousarray(hidden.T).sum(axis=0) + mlp.b2
        return rows.append_column(out_col, pa.array(scores, mask=~known))

    vectors = needed(users, pairs.users, 0).unionByName(needed(items, pairs.items, 1))
    fields = [f for f in pairs.rows.schema.fields if f.name != "_block"]
    schema = T.StructType([*fields, T.StructField(out_col, T.DoubleType())])
    return pairs.rows.groupBy("_block").cogroup(vectors.groupBy("_block")).applyInArrow(run, schema)


def save_model(model: NeuralModel, path: str, user_map: DataFrame | None = None,
               item_map: DataFrame | None = None) -> None:
    """Write a model as Parquet tables under ``path`` (replacing an earlier one)."""
    spark = model.users.sparkSession
    base = path.rstrip("/")
    model.users.select("idx", "vec").write.mode("overwrite").parquet(f"{base}/user_vectors")
    model.items.select("idx", "vec").write.mode("overwrite").parquet(f"{base}/item_vectors")
    model.mlp.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{base}/mlp")
    meta = small_frame(spark, [(model.n_users, model.n_items, model.dim, model.best_epoch)],
                       "n_users bigint, n_items bigint, embedding_dim bigint, best_epoch bigint")
    meta.coalesce(1).write.mode("overwrite").parquet(f"{base}/meta")
    if user_map is not None:
        user_map.write.mode("overwrite").parquet(f"{base}/user_map")
    if item_map is not None:
        item_map.write.mode("overwrite").parquet(f"{base}/item_map")


def load_model(spark: SparkSession, path: str) -> NeuralModel:
    """Rebuild a model saved by ``save_model``."""
    base = path.rstrip("/")
    meta = spark.read.parquet(f"{base}/meta").first()
    return NeuralModel(spark.read.parquet(f"{base}/user_vectors"),
                       spark.read.parquet(f"{base}/item_vectors"),
                       MLPWeights.from_frame(spark.read.parquet(f"{base}/mlp")),
                       int(meta["n_users"]), int(meta["n_items"]), int(meta["best_epoch"]))
