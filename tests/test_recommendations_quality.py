"""Popularity bias, similar items, the comparison of two models and the ranking model, on inputs with known answers."""

import numpy as np
import pytest
from vitrine.operators.ranking_model import RankingConfig, draw_unmet, load_ranking_model
from vitrine.plans.ranking import evaluate_ranking


def test_ranking_model_learns_planted_preferences(spark, scratch):
    rng = np.random.default_rng(1)
    # Made-up taste: even users like even items, and all items are equally popular.
    rows = [(n, u, 2 * int(rng.integers(30)) + u % 2) for n, u in enumerate(np.repeat(np.arange(120), 12).tolist())]
    frame = spark.createDataFrame(rows, "log_offset long, user_id long, item_id long")
    for blocks, config in enumerate([RankingConfig(passes=15), RankingConfig(passes=15, rounds=3, rows_per_block=900)]):
        found = evaluate_ranking(frame, f"{scratch}/{blocks}", config).first()
        assert tuple(found)[:4] == (120, len({r[2] for r in rows}), 1152, 288)
        assert found.auc > 0.7 and found.popularity_auc < 0.6
        saved = load_ranking_model(spark, f"{scratch}/{blocks}/model")
        assert saved.users.count() == 120 and saved.score(frame).where("score IS NULL").isEmpty()
    empty = evaluate_ranking(frame.limit(0), f"{scratch}/none").first()
    assert tuple(empty) == (0, 0, 0, 0, None, None)


def test_unmet_items_are_drawn_evenly(spark, scratch):
    # User 1 has met all but items 3 and 9, user 2 only item 0, user 3 everything.
    met = [(1, i) for i in range(40) if i not in (3, 9)] + [(2, 0)] + [(3, i) for i in range(40)]
    rows = spark.createDataFrame([(n, 1 + n % 3) for n in range(3000)], "log_offset long, user_id long")
    found = draw_unmet(rows, spark.createDataFrame(met, "user_id long, other long"), 40, 7, scratch)
    counts = {(r.user_id, r.other): r["count"] for r in found.groupBy("user_id", "other").count().collect()}
    assert counts.keys() == {(1, 3), (1, 9)} | {(2, i) for i in range(1, 40)}
    assert counts[1, 3] + counts[1, 9] == 1000 and 400 < counts[1, 3] < 600
    assert found.count() == 2000 and max(v for (u, _), v in counts.items() if u == 2) < 60
