"""The n-gram join against all pairs compared in plain Python."""

import random

from vitrine.llm.ngram_join import ngram_components
from vitrine.llm.scratch import join_spread


def brute_force(rows):
    def shingles(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {doc_id: shingles(text) for doc_id, text in rows}
    part = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            x, y = sets[a], sets[b]
            if a < b and x and y and part[a] != part[b] and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((part[a], part[b]))
                part = {k: low if v == high else v for k, v in part.items()}
    return sorted((d, len(sets[d]), part[d]) for d in ids)


def test_components_equal_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage = [word() for _ in range(60)]
    rows = []
    for base in range(12):
        words = [word() for _ in range(rng.choice([3, 6, 40, 150]))] + (passage if base % 2 else [])
        for _ in range(rng.choice([1, 4, 12])):
            copy = list(words)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n\t"), (903, "One two"), (904, "one TWO "), (905, "é É one two x")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, n string, id int")
    got = sorted(tuple(r) for r in ngram_components(docs.repartition(3)).collect())
    assert got == brute_force(rows)


def test_repeated_rows_and_no_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in ngram_components(docs).collect()) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert ngram_components(docs.limit(0)).collect() == []


def test_sets_on_both_sides_of_a_power_of_two_link(spark):
    words = [f"w{i}" for i in range(70)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:66])), (3, " ".join(words[:50]))]
    found = ngram_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 66, 1), (2, 62, 1), (3, 46, 3)]


def test_groups_of_one_prefix_and_hubs_equal_all_pairs(spark):
    """Many sets of one size that differ in one shared place, beside sets that only some of them resemble."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for place in [59] * 25 + [0] * 10 + [30] * 10:
        copy = list(words)
        copy[place] = f"x{rng.randrange(10**6)}"
        rows.append((len(rows), " ".join(copy)))
    for kept in (20, 45, 50, 55):
        rows.append((len(rows), " ".join(words[:kept] + [f"y{kept}{i}" for i in range(60 - kept)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in ngram_components(docs).collect()) == brute_force(rows)


def test_join_that_spreads_busy_keys_equals_a_plain_join(spark):
    rows = spark.createDataFrame([(i, 1 if i % 3 else i) for i in range(3000)] + [(-1, None)], "x long, key long")
    lookup = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (6, "d")], "key long, y string")
    for how in ("inner", "left"):
        got = join_spread(rows, lookup, "key", how=how).select("x", "key", "y").collect()
        want = rows.join(lookup, "key", how).select("x", "key", "y").collect()
        assert sorted(map(str, got)) == sorted(map(str, want))
