"""Periodic runs against a comparison of all words at all distances. All texts are made up for the test."""

import hashlib
import random
from fractions import Fraction

from vitrine.llm.periodic_runs import collapse_runs, run_summary


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(6, 4 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def text_of(rng):
    letters, words = rng.choice([1, 2, 3, 30]), []
    a, b = ["a"], ["b", "a"]  # words of this sequence are as repetitive as they can be without a period
    for _ in range(rng.randrange(6)):
        a, b = b, b + a
    words += b * rng.randrange(6)
    while len(words) < rng.choice([0, 8, 60, 400]):
        part = [str(rng.randrange(letters)) for _ in range(rng.randrange(1, 50))]
        part = part[:4] * 7 + part if rng.random() < 0.3 else part
        words += (part * 7)[:rng.randrange(1, 7 * len(part))]
    return words


def test_runs_and_collapsed_text_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, text_of(rng)) for i in range(400)]
    docs = spark.createDataFrame([(i, "\t".join(words) + "\n") for i, words in rows], "doc_id long, text string")
    found = {r.doc_id: r for r in collapse_runs(docs).collect()}
    summary = {r.doc_id: r for r in run_summary(collapse_runs(docs)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, words in rows:
        runs = all_runs(words)
        assert [tuple(r) for r in found[i].runs] == runs
        repeats = {at for start, length, period in runs for at in range(start + period, start + length)}
        text = " ".join(w for at, w in enumerate(words) if at not in repeats)
        assert found[i].collapsed_text == text
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        thousandths = 1000 * best[1] // best[2] if runs else None
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(summary[i])[1:] == (len(runs), *best, thousandths, digest(lines), digest(text))


def test_odd_rows(spark):
    long = "x y z " * 700_000
    docs = spark.createDataFrame([(1, None, 5), (1, None, 5), (2, "", 5), (3, " \n ", 5), (None, "a " * 6, 5), (4, long, 5)],
                                 "doc_id long, text string, runs int")
    found = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed_text) for r in collapse_runs(docs).collect())
    assert found == [(0, [(0, 6, 1)], "a"), (1, [], ""), (1, [], ""), (2, [], ""), (3, [], ""),
                     (4, [(0, 2_100_000, 3)], "x y z")]
    assert run_summary(collapse_runs(docs.limit(0))).count() == 0
