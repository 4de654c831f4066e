"""License scans against exact containment of every template in every document."""

import random
import re

from vitrine.llm.license_scan import TEMPLATES, find_licenses


def shingles(text):
    words = re.findall(r"[^\W_]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_equals_every_pair_compared(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdeé", k=4))
    docs = [(100, None), (101, ""), (102, "Released under the MIT"), (103, "x released UNDER the mit license, y")]
    for i in range(90):
        words = [word() for _ in range(rng.choice([0, 5, 300]))]
        part = rng.choice(TEMPLATES)[1].split()
        if i % 3 == 0:
            part[rng.choice([0, -1])] = word()
        at = rng.randrange(len(words) + 1)
        docs.append((i, " ".join(words[:at] + part * (i % 5 > 0) + words[at:]) + "."))
    docs.append(docs[-1])
    templates = TEMPLATES + [("odd", None), ("odd", ""), TEMPLATES[0]]
    want = {}
    for doc_id, text in docs:
        for name, template in templates:
            goal = shingles(template)
            share = len(goal & shingles(text)) / len(goal) if goal else 0
            if 100 * share >= 80:
                want[doc_id, name] = max(share, want.get((doc_id, name), 0))
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, license string")
    known = spark.createDataFrame(templates, "license string, text string")
    got = {(r.doc_id, r.license): r.containment for r in find_licenses(rows, known).collect()}
    assert len(want) > 40 and got == want
    assert find_licenses(rows.limit(0), known).collect() == [] and find_licenses(rows, known.limit(0)).collect() == []


def test_short_templates_with_a_changed_end(spark):
    rng = random.Random(9)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    templates = [words(11) for _ in range(300)]
    docs = []
    for i, template in enumerate(templates):
        for before in range(4):
            part = template[:-1] + words(1) if i % 2 else words(1) + template[1:]
            docs.append((4 * i + before, " ".join(words(before + 4) + part + words(9))))
    known = spark.createDataFrame([(str(i), " ".join(t)) for i, t in enumerate(templates)], "license string, text string")
    found = find_licenses(spark.createDataFrame(docs, "doc_id long, text string"), known).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, str(i // 4)) for i, _ in docs}
