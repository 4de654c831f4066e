"""Training, evaluation, sweep and retrain workflows on a click log with a known signal."""

import random

import pytest
from pyspark.sql import functions as F
from vitrine.plans import workflows
VISITORS, ITEMS = 40, 24
from vitrine.plans.workflows import eda_profile


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """A made-up log in which everyone buys items with an even number and only views the others."""
    folder = str(tmp_path_factory.mktemp("planted"))
    rng = random.Random(3)
    pairs = [(v, i) for v in range(VISITORS) for i in range(ITEMS) if rng.random() < 0.8]
    rows = [(n, 86_400_000 * (n % 9), 100 + v, "view" if i % 2 else "transaction", 500 + i, None if i % 2 else n)
            for n, (v, i) in enumerate(pairs)]
    rows.append(rows[0])  # one event is stored twice
    spark.createDataFrame(rows, "log_offset long, timestamp long, visitorid long, event string, itemid long, "
                                "transactionid long").coalesce(1).write.parquet(f"{folder}/raw_events.parquet")
    return folder, len(pairs), sum(i % 2 for _, i in pairs)


def test_exploratory_profile_equals_counts_by_hand(spark, planted):
    folder, n, views = planted
    got = {(r["section"], r["label"], r["metric"]): r["value"] for r in workflows.eda_profile(spark, folder).collect()}
    assert got["shape_and_nulls", "visitorid", "rows"] == n + 1
    assert got["shape_and_nulls", "transactionid", "nulls"] == spark.read.parquet(
        f"{folder}/raw_events.parquet").where(F.col("transactionid").isNull()).count()
    assert got["event_share", "view", "events"] == views
    assert got["event_share", "transaction", "percent"] == pytest.approx(100 * (n - views) / n, abs=0.005)
    assert sum(v for (s, _, _), v in got.items() if s == "daily_events") == n
    assert got["user_degree", "degree", "mean"] == pytest.approx(n / VISITORS)
    assert got["matrix_density", "visitor_item", "density"] == pytest.approx(n / VISITORS / ITEMS)
    assert got["numeric_summary", "itemid", "max"] == 500 + ITEMS - 1


def test_profile_removes_copies_once_for_all_sections(spark, small_dir):
    files = eda_profile(spark, small_dir).inputFiles()
    assert any("eda-events" in f for f in files)
