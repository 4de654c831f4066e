"""Approximate profiles stay within their stated error of exact counts, on given logs."""

import pytest
from pyspark.sql import functions as F

from vitrine.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    events = spark.read.parquet(f"{folder}/raw_events.parquet").dropDuplicates(["log_offset"])
    return folder, events.toPandas()


def test_daily_visitors_within_a_tenth(spark, log):
    folder, events = log
    known = events.dropna(subset=["timestamp", "visitorid"])
    exact = known.groupby(known["timestamp"] // 86_400_000)["visitorid"].nunique()
    rows = jobs.approx_distinct_visitors_daily(spark, folder).select(
        F.unix_date("event_date").alias("day"), "approx_visitors").collect()
    got = {r["day"]: r["approx_visitors"] for r in rows}
    assert set(got) == set(exact.index)
    assert all(abs(got[day] - n) <= 0.1 * n for day, n in exact.items())


def test_degree_quantiles_within_one_percent_of_ranks(spark, log):
    folder, events = log
    degrees = events.dropna(subset=["visitorid"]).groupby("visitorid").size()
    rows = jobs.approx_degree_quantiles(spark, folder).orderBy("quantile").collect()
    assert [r["quantile"] for r in rows] == [0.25, 0.5, 0.75, 0.9, 0.99]
    for q, degree in rows:
        assert (degrees <= degree).mean() >= q - 0.01 and (degrees >= degree).mean() >= 1 - q - 0.01


def test_top_items_within_a_thousandth_of_events(spark, log):
    folder, events = log
    counts = events.dropna(subset=["itemid"]).groupby("itemid").size().sort_values(ascending=False)
    error = 0.001 * counts.sum()
    rows = jobs.approx_top_items(spark, folder).orderBy("rank").collect()
    assert len(rows) == min(20, len(counts)) and [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(abs(r["approx_events"] - counts[r["itemid"]]) <= error for r in rows)
    assert set(counts.index[counts > counts.iloc[len(rows) - 1] + 2 * error]) <= {r["itemid"] for r in rows}


def test_density_within_five_percent_per_count(spark, log):
    folder, events = log
    row = jobs.approx_matrix_density(spark, folder).first()
    assert row["events"] == len(events)
    assert row["approx_users"] == pytest.approx(events["visitorid"].nunique(), rel=0.05)
    assert row["approx_items"] == pytest.approx(events["itemid"].nunique(), rel=0.05)
    assert row["density"] == pytest.approx(row["events"] / row["approx_users"] / row["approx_items"])
