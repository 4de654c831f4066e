from pyspark.sql import functions as F

from conftest import TEN_ROWS, interactions
from vitrine.operators.kcore import RoundStore, StoppedEarly, kcore_filter, keep_frequent


def _offsets(df):
    return sorted(r["log_offset"] for r in df.select("log_offset").collect())


def test_kcore_removes_sparse_user_and_item(spark, scratch):
    res = kcore_filter(interactions(spark, TEN_ROWS), 3, RoundStore(spark, scratch))
    rows = res.rows.collect()
    assert res.count == 9 and len(rows) == 9
    assert 4 not in {r["user_id"] for r in rows} and 99 not in {r["item_id"] for r in rows}


def test_repeated_pair_counts_rows(spark, scratch):
    res = kcore_filter(interactions(spark, [(1, 10, 1.0)] * 5), 5, RoundStore(spark, scratch))
    assert res.count == 5


def test_chain_empties_after_several_rounds(spark, scratch):
    chain = [(1, 10, 1.0), (1, 20, 1.0), (2, 20, 1.0), (2, 30, 1.0), (3, 30, 1.0)]
    res = kcore_filter(interactions(spark, chain), 2, RoundStore(spark, scratch))
    assert res.count == 0 and res.rounds > 1


def test_kcore_laws_on_log(spark, small_dir, scratch):
    from vitrine.plans.common import weighted_events
    w = weighted_events(spark, small_dir).select("log_offset", "user_id", "item_id", "rating")
    res = kcore_filter(w, 5, RoundStore(spark, scratch + "/a"))
    again = kcore_filter(res.rows, 5, RoundStore(spark, scratch + "/b"))
    assert again.count == res.count and again.rounds == 1
    for key in ("user_id", "item_id"):
        low = res.rows.groupBy(key).count().where("count < 5").count()
        assert low == 0
    shuffled = kcore_filter(w.repartition(5, "item_id"), 5, RoundStore(spark, scratch + "/c"))
    assert _offsets(shuffled.rows) == _offsets(res.rows)


def test_hot_key_path_matches_broadcast_path(spark, small_dir, scratch):
    from vitrine.plans.common import weighted_events
    w = weighted_events(spark, small_dir).select("log_offset", "user_id", "item_id", "rating")
    plain = keep_frequent(w, "user_id", 3)
    split = keep_frequent(w, "user_id", 3, max_broadcast_keys=20)
    assert _offsets(plain) == _offsets(split)


def test_resume_after_stop(spark, small_dir, scratch):
    from vitrine.plans.jobs import resume_kcore_after_stop
    full = resume_kcore_after_stop(spark, small_dir, scratch + "/full")
    try:
        resume_kcore_after_stop(spark, small_dir, scratch + "/stopped", stop_after_rounds=1)
    except StoppedEarly:
        pass
    rounds_before = RoundStore(spark, scratch + "/stopped").progress()
    resumed = resume_kcore_after_stop(spark, small_dir, scratch + "/stopped")
    rounds_after = RoundStore(spark, scratch + "/stopped").progress()
    assert _offsets(resumed) == _offsets(full)
    assert rounds_after[:len(rounds_before)] == rounds_before


def test_rounds_with_many_keys_are_planned_as_short_queries(spark, small_dir, scratch, monkeypatch):
    from vitrine.plans.common import weighted_events
    w = weighted_events(spark, small_dir).select("log_offset", "user_id", "item_id", "rating")
    want = _offsets(kcore_filter(w, 3, RoundStore(spark, scratch + "/plain")).rows)
    sizes, save = [], RoundStore.save

    def saved(self, df, r, final=False):
        if r:
            sizes.append(df._jdf.queryExecution().sparkPlan().toString().count("\n"))
        return save(self, df, r, final)

    monkeypatch.setattr(RoundStore, "save", saved)
    assert _offsets(kcore_filter(w, 3, RoundStore(spark, scratch + "/split"), max_broadcast_keys=20).rows) == want
    assert max(sizes) < 80
