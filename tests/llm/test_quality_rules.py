"""Quality rules: counts against plain Python, decoding against all label sequences, and accuracy."""

import itertools
import os
import re

import numpy as np

from vitrine.llm.quality_rules import content_lines, fit_line_model, judge_documents, line_sample, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_counts_equal_plain_python(spark):
    texts = [None, "", " \n\t ", "one two", "a b c d e " * 3, "é ü x y <b> & # | 5%\nline\nline\n line\n\n\x1cz",
             "w " * 30, "\n".join(["same line of seven words in all"] * 2 + [f"other {i}" for i in range(40)]),
             " ".join(f"w{i}" for i in range(5000)) + "\x0bend"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + texts[:4])],
                                 "doc_id long, text string, kept string")
    got = {r.doc_id: tuple(r)[1:7] for r in judge_documents(docs, None).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts + texts[:4])}
    assert judge_documents(docs.limit(0), None).collect() == []


def test_decoding_finds_the_best_sequence():
    rng = np.random.default_rng(3)
    for size in range(1, 8):
        scores, moves = rng.normal(size=size), rng.normal(size=(2, 2))
        value = lambda s: sum(x * b for x, b in zip(scores, s)) + sum(moves[a, b] for a, b in zip(s, s[1:]))
        best = max(itertools.product((0, 1), repeat=size), key=value)
        assert content_lines(scores.tolist(), moves) == [bool(b) for b in best]


def test_no_model_without_both_labels(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").where("quality = 1")
    assert fit_line_model(docs, labels) is None


def test_agrees_with_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    judged = quality_rules(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = judged.where("NOT base_failed").select("kept", "quality").collect()
    good = [r.kept for r in rows if r.quality == 1]
    poor = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.98 * len(good) and sum(poor) <= 0.1 * len(poor)


def test_long_texts_lend_a_bounded_number_of_lines():
    starts = np.array([0, 3, 3, 103, 105])
    rows, kept = line_sample(np.arange(105.0)[:, None], starts, most=10)
    assert kept.tolist() == [0, 3, 3, 13, 15]
    assert (np.diff(rows[3:13, 0]) == 1).all() and 3 <= rows[3, 0] <= 93 and rows[13:, 0].tolist() == [103, 104]
