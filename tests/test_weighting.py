import math

from pyspark.sql import functions as F

from conftest import TEN_ROWS, interactions
from vitrine.operators.weighting import binarize_rating, minmax_rating, weight_events


def test_weight_events_keeps_only_exact_known_events(spark):
    ev = spark.createDataFrame(
        [(1, 7, "view", 1), (2, 7, "addtocart", 2), (3, 7, "transaction", 3), (4, 7, "View", 4),
         (5, 7, "refund", 5), (6, 7, None, 6), (7, None, " view", 7), (8, None, "view", None)],
        "log_offset long, visitorid long, event string, itemid long")
    out = {r["log_offset"]: r for r in weight_events(ev).collect()}
    assert sorted(out) == [1, 2, 3, 8]
    assert [out[i]["rating"] for i in (1, 2, 3)] == [1.0, 2.0, 3.0]
    assert out[8]["user_id"] is None and out[8]["item_id"] is None


def test_minmax_scales_to_unit_interval(spark):
    out = minmax_rating(interactions(spark, TEN_ROWS)).collect()
    assert {(r["rating"]) for r in out} == {0.0, 0.5, 1.0}


def test_minmax_constant_and_empty(spark):
    const = minmax_rating(interactions(spark, [(1, 1, 2.0), (2, 2, 2.0)])).collect()
    assert [r["rating"] for r in const] == [0.0, 0.0]
    empty = minmax_rating(interactions(spark, [(1, 1, 2.0)]).where("false"))
    assert empty.count() == 0


def test_binarize_at_threshold(spark):
    out = binarize_rating(interactions(spark, TEN_ROWS), 2.5).collect()
    assert sum(r["rating"] for r in out) == 3.0
    assert {r["rating"] for r in out} == {0.0, 1.0}


def test_binarize_edges(spark):
    df = spark.createDataFrame([(0, 1, 1, 2.5), (1, 1, 1, None), (2, 1, 1, float("nan")), (3, 1, 1, 3.0)],
                               "log_offset long, user_id long, item_id long, rating double")
    out = [r["rating"] for r in binarize_rating(df, 2.5).orderBy("log_offset").collect()]
    assert out == [1.0, 0.0, 0.0, 1.0]
    assert all(r["rating"] == 0.0 for r in binarize_rating(df).collect() if not math.isnan(r["rating"]))
