"""The session table against a plain walk through each visitor's events, for late, repeated and odd events."""

import random

from vitrine.streaming.sessions import GAP_MS, SessionTable, stream_sessions, visitor_sessions

SCHEMA = "log_offset long, timestamp long, visitorid long, event string, itemid long, transactionid long"


def _walk(rows):
    found = {}
    for _, ms, visitor, event, *_ in sorted({r for r in rows if r[1] is not None and r[2] is not None}, key=lambda r: r[1]):
        sessions = found.setdefault(visitor, [])
        if not sessions or ms - sessions[-1][1] > GAP_MS:
            sessions.append([ms, ms, 0, 0])
        sessions[-1][1:] = [ms, sessions[-1][2] + 1, sessions[-1][3] + (event == "transaction")]
    return sorted((v, *s) for v, sessions in found.items() for s in sessions)


def _events(n, seed):
    draw = random.Random(seed)
    days = [0, 6, 7, 8, 30]
    rows = [(i, draw.choice(days) * 86_400_000 + draw.randrange(0, 20) * GAP_MS // 2 - 5 * GAP_MS, draw.choice([1, 1, 1, 2, 3, None]),
             draw.choice(["view", "transaction", "Transaction ", None]), 5, None) for i in range(n)]
    far = [(n, None, 1, "view", 5, None), (n + 1, -(1 << 63), 1, "view", 5, None), (n + 2, (1 << 63) - 1, 1, "view", 5, None)]
    return rows + far


def test_late_events_join_sessions_after_restarts(spark, scratch):
    rows = _events(120, 1)
    random.Random(2).shuffle(rows)
    for part in range(4):
        # Every part repeats some rows of the one before.
        batch = rows[max(0, part * 31 - 10):(part + 1) * 31]
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        if part != 1:
            stream_sessions(spark, f"{scratch}/log", f"{scratch}/t", f"{scratch}/ck", max_files_per_trigger=1)
            arrived = rows[:(part + 1) * 31]
            assert sorted(map(tuple, SessionTable(spark, f"{scratch}/t").current().collect())) == _walk(arrived)
    assert sorted(map(tuple, visitor_sessions(spark.createDataFrame(rows, SCHEMA)).collect())) == _walk(rows)


def test_a_repeated_batch_changes_nothing_and_a_session_can_leave_its_week(spark, scratch):
    table, week = SessionTable(spark, scratch), 7 * 86_400_000
    event = lambda i, ms: spark.createDataFrame([(i, ms, 1, "view", 5, None)], SCHEMA)
    table.merge(event(0, week + 1000), 0)
    table.merge(event(1, week - 1000), 1)
    table.merge(event(1, week - 1000), 1)
    table.merge(event(1, week).limit(0), 2)
    assert [tuple(r) for r in table.current().collect()] == [(1, week - 1000, week + 1000, 2, 0)]


def test_no_events_give_no_sessions(spark):
    assert visitor_sessions(spark.createDataFrame([], SCHEMA)).isEmpty()
