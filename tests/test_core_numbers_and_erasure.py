"""Core numbers against the k-core itself, erased visitors, and visitors by period."""

import os

import pytest
from conftest import interactions
from pyspark.sql import functions as F

from vitrine.operators.core_numbers import core_numbers, core_sizes, save_pairs, with_user_numbers
from vitrine.operators.kcore import RoundStore, kcore_filter
from vitrine.plans.common import weighted_events
from vitrine.plans.erasure import ERASED_TABLES, erase_visitors
from vitrine.plans.journeys import save_daily_visitors, visitors_by_period, visitors_of_periods


def test_core_numbers_give_every_core(spark, small_dir, scratch):
    events = weighted_events(spark, small_dir)
    numbers = core_numbers(events, scratch).collect()
    for k in (1, 2, 3, 5, 8, 10):
        core = kcore_filter(events, k, RoundStore(spark, f"{scratch}/k{k}")).rows
        for kind in ("user", "item"):
            want = {r[0] for r in core.select(f"{kind}_id").distinct().collect()}
            assert {r.id for r in numbers if r.kind == kind and r.core_number >= k} == want


def test_core_numbers_count_repeats_and_skip_nulls(spark, scratch):
    rows = interactions(spark, [(1, 10, 1.0)] * 4 + [(2, 10, 1.0), (None, 10, 1.0), (3, None, 1.0)])
    found = {(r.kind, r.id): r.core_number for r in core_numbers(rows, f"{scratch}/a").collect()}
    assert found == {("user", 1): 4, ("user", 2): 1, ("item", 10): 4}
    assert core_numbers(rows.limit(0), f"{scratch}/b").count() == 0


def test_steps_of_core_numbers_do_not_move_the_pairs(spark, scratch):
    table = save_pairs(spark.range(500).selectExpr("id % 50 AS user_id", "id % 7 AS item_id", "1L AS n").distinct(), f"{scratch}/pairs")
    items = spark.range(7).selectExpr("id", "10L AS core_number")
    found = with_user_numbers(spark.table(table), items)
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.user_number for r in found.collect()} == {7}
    spark.sql(f"DROP TABLE {table}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erased_visitors_are_gone(spark, data_root, scratch, folder):
    tables = f"{data_root}/{folder}"
    read = lambda where, name: spark.read.parquet(f"{where}/{name}.parquet")
    asked = read(tables, "raw_events").where("visitorid % 7 = 0").select("visitorid").union(
        spark.createDataFrame([(None,), (-5,)], "visitorid long"))
    receipts = erase_visitors(spark, tables, asked, scratch).collect()
    assert len(receipts) == len({r.visitorid for r in receipts}) == asked.distinct().count() - 1
    for name, column in ERASED_TABLES.items():
        before, after = read(tables, name), read(scratch, name)
        left = before.where("visitorid IS NULL OR visitorid % 7 <> 0 OR visitorid NOT IN ({})".format(
            ",".join(str(r.visitorid) for r in receipts)))
        assert after.columns == before.columns and after.exceptAll(left).isEmpty() and left.exceptAll(after).isEmpty()
        assert before.count() - after.count() == sum(r[column] for r in receipts)
    again = erase_visitors(spark, scratch, asked, f"{scratch}/again")
    assert again.where("log_rows + test_rows + vectors > 0").isEmpty() and again.count() == len(receipts)
    with pytest.raises(ValueError, match="another folder"):
        erase_visitors(spark, scratch, asked, scratch)


def test_visitors_of_periods_come_from_daily_sketches(spark, small_dir, scratch):
    got = {(r.period, r.period_start): r.approx_visitors for r in visitors_by_period(spark, small_dir, scratch).collect()}
    events = spark.read.parquet(f"{small_dir}/raw_events.parquet").where("timestamp IS NOT NULL AND visitorid IS NOT NULL")
    day = F.timestamp_millis("timestamp")
    for period in ("week", "month"):
        exact = {(period, r.start): r.n for r in events.groupBy(F.to_date(F.date_trunc(period, day)).alias("start")).agg(
            F.count_distinct("visitorid").alias("n")).collect()}
        assert exact.keys() == {k for k in got if k[0] == period}
        assert all(abs(got[k] - n) <= 0.1 * n for k, n in exact.items())
    daily = spark.read.parquet(f"{scratch}/daily_visitors")
    assert {tuple(r) for r in visitors_of_periods(daily.union(daily)).collect()} == {(*k, n) for k, n in got.items()}
    save_daily_visitors(events.limit(0), f"{scratch}/none")
    assert visitors_of_periods(spark.read.parquet(f"{scratch}/none")).isEmpty()


def test_core_sizes_equal_each_core_and_write_the_log_once(spark, small_dir, scratch):
    events = weighted_events(spark, small_dir).union(spark.createDataFrame(
        [(-1, 7, None, 1.0), (-2, None, 7, 1.0), (-3, None, None, 1.0)], weighted_events(spark, small_dir).schema))
    found = core_sizes(events, [2, 5], f"{scratch}/sizes")
    for k, *sizes, rounds in found:
        core = kcore_filter(events, k, RoundStore(spark, f"{scratch}/k{k}"))
        ids = core.rows.agg(F.count_distinct("user_id"), F.count_distinct("item_id")).first()
        assert sizes == [core.count, *ids] and rounds == core.rounds
    written = {name.split("-")[0] for name in os.listdir(f"{scratch}/sizes")}
    assert written == {"pairs", "user_id", "item_id"}
    assert [r[1:4] for r in core_sizes(events.limit(0), [1, 2], f"{scratch}/none")] == [(0, 0, 0)] * 2
