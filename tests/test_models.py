import numpy as np
import pandas as pd
import pytest
from vitrine.operators.models import MLPWeights, NeuralModel, load_model, normal_vectors, save_model, score_pairs


def test_scores_match_numpy_forward(spark, scratch):
    w = MLPWeights.init(4, 5)
    users = normal_vectors(spark.range(6).withColumnRenamed("id", "idx"), 4, 1, "u")
    items = normal_vectors(spark.range(3).withColumnRenamed("id", "idx"), 4, 1, "i")
    pairs = spark.createDataFrame([(u, i) for u in range(7) for i in range(3)], "user_id long, item_id long")
    got = {(r["user_id"], r["item_id"]): r["prediction"] for r in score_pairs(pairs, users, items, w).collect()}
    U = {r["idx"]: np.array(r["vec"]) for r in users.collect()}
    I = {r["idx"]: np.array(r["vec"]) for r in items.collect()}
    for (u, i), p in got.items():
        if u not in U:
            assert p is None
            continue
        x = np.concatenate([U[u], I[i]])
        want = np.maximum(w.w1 @ x + w.b1, 0) @ w.w2 + w.b2
        assert abs(p - want) < 1e-9
    model = NeuralModel(users, items, w, 6, 3)
    save_model(model, scratch + "/m")
    again = load_model(spark, scratch + "/m").score(pairs).collect()
    assert {(r["user_id"], r["item_id"]): r["prediction"] for r in again} == got


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_vectors_are_not_broadcast_for_scoring(spark):
    users, items = (normal_vectors(spark.range(n).withColumnRenamed("id", "idx"), 32, 1, "v") for n in (5000, 300))
    pairs = spark.range(5000).selectExpr("id AS user_id", "id % 300 AS item_id")
    assert "BroadcastExchange" not in _plan(score_pairs(pairs, users, items, MLPWeights.init(32, 5)))


def test_vectors_are_standard_normal_and_stable(spark):
    ids = spark.range(400).withColumnRenamed("id", "idx")
    a = np.array([r["vec"] for r in normal_vectors(ids, 16, 42, "user").orderBy("idx").collect()])
    b = np.array([r["vec"] for r in normal_vectors(ids.repartition(3), 16, 42, "user").orderBy("idx").collect()])
    assert a.shape == (400, 16) and np.array_equal(a, b)
    assert abs(a.mean()) < 0.05 and abs(a.var() - 1) < 0.1


def test_many_blocks_score_alike_and_no_vector_table_is_broadcast(spark, monkeypatch):
    w = MLPWeights.init(4, 5)
    vectors = [normal_vectors(spark.range(n).withColumnRenamed("id", "idx"), 4, 1, "v") for n in (40, 9)]
    pairs = spark.range(600).selectExpr("if(id % 3 = 0, 7, if(id % 50 = 1, null, id % 41)) AS user_id", "id % 10 AS item_id", "id", "string(id) AS note")
    whole = {r["id"]: r for r in score_pairs(pairs, *vectors, w).collect()}
    monkeypatch.setattr("vitrine.operators.models.PAIRS_PER_BLOCK", 50)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored = score_pairs(pairs, *vectors, w)
        parts = {r["id"]: r for r in scored.collect()}
        # The only broadcast is the short list of busy users.
        broadcasts = scored._jdf.queryExecution().optimizedPlan().toString().count("strategy=broadcast")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(whole) == len(parts) == 600 and broadcasts <= 3
    for i, r in whole.items():
        assert (r["prediction"] is None) == (r["user_id"] in (None, 40) or r["item_id"] == 9)
        assert parts[i][:4] == r[:4] and parts[i]["note"] == str(i)
        assert r["prediction"] == parts[i]["prediction"] or abs(r["prediction"] - parts[i]["prediction"]) < 1e-12
    monkeypatch.setattr("vitrine.operators.models.PAIRS_PER_BLOCK", 10_000)
    assert "strategy=broadcast" not in score_pairs(pairs, *vectors, w)._jdf.queryExecution().optimizedPlan().toString()
