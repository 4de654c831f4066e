"""The CSV reader's column matching and quoting, and early stopping on odd losses."""

import pytest
from vitrine.sources.raw_log import dedupe_events, read_event_csv


def test_csv_columns_quotes_and_missing_files(spark, scratch):
    with open(f"{scratch}/log.csv", "w") as file:
        file.write('Event,itemid,event,visitorid\nX,7,"a ""q"" b",1\nY,8, view ,2\nZ,,,3\n')
    for path in (f"{scratch}/log.csv", f"file://{scratch}/log.csv"):
        assert [tuple(r) for r in read_event_csv(spark, path).collect()] == [
            (1, 'a "q" b', 7), (2, " view ", 8), (3, None, None)]
    with pytest.raises(FileNotFoundError):
        read_event_csv(spark, f"{scratch}/none.csv")
    with open(f"{scratch}/short.csv", "w") as file:
        file.write("Event,itemid,visitorid\nview,1,2\n")
    with pytest.raises(ValueError, match="event"):
        read_event_csv(spark, f"{scratch}/short.csv")


def test_a_large_log_loses_its_copies_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr("vitrine.sources.raw_log.EVENTS_PER_TASK", 20)
    log = spark.range(200).selectExpr("id % 150 AS log_offset", "id % 150 % 7 AS visitorid")
    once = dedupe_events(log, n_rows=200)
    assert once.rdd.getNumPartitions() == 10
    assert sorted(map(tuple, once.collect())) == [(i, i % 7) for i in range(150)]
