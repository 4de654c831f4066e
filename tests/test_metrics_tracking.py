import math

from pyspark.sql import functions as F

from vitrine.functions.quantiles import exact_percentiles
from vitrine.operators.models import MeanBaseline


def _scored(spark, rows):
    return spark.createDataFrame(rows, "log_offset long, rating double, prediction double")


FOUR = [(0, 0.0, 0.9), (1, 1.0, 0.8), (2, 0.5, 0.1), (3, 0.0, 0.2)]


def test_mean_baseline(spark):
    df = spark.createDataFrame([(0, 0, 2.0), (1, 1, 4.0)], "user_id long, item_id long, rating double")
    pred = MeanBaseline().fit(df).transform(df).first()["prediction"]
    assert abs(pred - 3.0) < 1e-6
    assert MeanBaseline().transform(df).first()["prediction"] == 0.0


def _metrics(spark, rows):
    return spark.createDataFrame(rows, "run_id string, key string, value double, step long, timestamp long")


def test_scalable_percentiles_match_exact(spark):
    import numpy as np
    vals = [(float(x),) for x in np.random.default_rng(1).integers(0, 500, 3001)]
    df = spark.createDataFrame(vals, "v double")
    qs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_percentiles(df, "v", qs, small_limit=50)
    want = np.percentile([v[0] for v in vals], [q * 100 for q in qs])
    assert np.allclose(got, want)
    ties = spark.createDataFrame([(1.0,)] * 500 + [(2.0,)] * 500, "v double")
    assert exact_percentiles(ties, "v", [0.5], small_limit=10) == [1.5]
