"""Quality classifier: the label model on planted accuracies, odd rows, and agreement with known labels."""

import os

import numpy as np

from vitrine.llm.quality_classifier import (VOTERS, classify_quality, fit_label_model, fit_quality_classifier, posteriors,
                                            quality_classifier)


def test_label_model_recovers_planted_accuracies():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.8
    accuracy = np.array([0.95, 0.9, 0.85, 0.8, 0.75, 0.7, 0.6])
    right = rng.random((len(truth), len(VOTERS))) < accuracy
    found = np.where(right == truth[:, None], 1, -1) * (rng.random(right.shape) < 0.8)
    patterns, counts = np.unique(found, axis=0, return_counts=True)
    prior, odds = fit_label_model(patterns, counts.astype(float))
    good = posteriors(found, prior, odds)
    assert np.mean((good > 0.5) == truth) > np.mean((found.sum(1) > 0) == truth) and abs(good.mean() - 0.8) < 0.03
    strength = odds[:, 2] - odds[:, 0]
    assert np.all(np.diff(strength) < 0)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "a"), (4, "a"), (None, "plain words here")],
                                 "doc_id long, text string").selectExpr("*", "'x' score")
    rows = classify_quality(docs, fit_quality_classifier(docs)).collect()
    assert len(rows) == 6 and all(not r.kept and r.score == 0 for r in rows if r.doc_id in (1, 2, 3))
    assert fit_quality_classifier(docs.limit(0)) is None and classify_quality(docs.limit(0), None).collect() == []


def test_an_id_on_many_rows_gives_one_text_to_the_sample(spark):
    from vitrine.llm import quality_classifier as module
    docs = spark.range(3000).selectExpr("IF(id < 2900, 7, id) doc_id", "concat('some plain words ', id) text")
    seen = []
    original, module.train_scorer = module.train_scorer, lambda features, good: seen.append(len(good))
    try:
        fit_quality_classifier(docs, sample=3000)
    finally:
        module.train_scorer = original
    assert seen == [101]


def test_agrees_with_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = quality_classifier(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    good, poor = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.97 * len(good) and sum(poor) <= 0.25 * len(poor)
