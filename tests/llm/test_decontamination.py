"""Decontamination against plain containment of every item in every document."""

import random

from vitrine.llm.decontamination import contained_items


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_equals_every_pair_compared(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdeÉ", k=4))
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([3, 5, 6, 9, 15, 15, 24, 40, 59, 200])]
    items += [(20, None), (21, ""), (22, items[5][1]), (3, items[3][1])]
    docs = [(100, None), (101, ""), (102, items[0][1].upper()), (103, "x " + items[0][1])]
    for i in range(60):
        words = [word() for _ in range(rng.choice([0, 20, 400, 3000]))]
        for _ in range(rng.choice([0, 1, 2])):
            part = rng.choice(items[:10])[1].split()
            for _ in range(rng.choice([0, 0, 1, 2])):
                part[rng.randrange(len(part))] = word()
            at = rng.randrange(len(words) + 1)
            words[at:at] = part[:rng.choice([len(part), len(part) - 1, len(part) * 4 // 5])]
        docs.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    docs.append(docs[-1])
    got = contained_items(spark.createDataFrame([(i, t, "x", 0) for i, t in docs], "doc_id long, text string, item_id string, hash int"),
                          spark.createDataFrame(items, "item_id long, text string"))
    want = {(d, i, len(shingles(q)), len(shingles(q) & shingles(t))) for d, t in docs for i, q in items
            if shingles(q) and 100 * len(shingles(q) & shingles(t)) >= 80 * len(shingles(q))}
    rows = [tuple(r)[:4] for r in got.collect()]
    assert len(want) > 20 and sorted(rows) == sorted(want)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = docs.selectExpr("doc_id item_id", "text")
    assert contained_items(docs.limit(0), items).collect() == []
    assert contained_items(docs, items.limit(0)).collect() == []
