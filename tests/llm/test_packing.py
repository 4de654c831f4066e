"""Packing: every token lands once, sequences are full, and ids equal the tokenizer's own."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrine.llm.packing import VOCABULARY, best_configurations, best_fit, cut_documents, pack, pack_lengths
from vitrine.llm.scratch import Scratch

FILE = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def pieces_held(plan, size):
    held = np.zeros(size, int)
    for row, times in plan.items():
        assert sum(row) < size
        for length in row:
            held[length] += times
    return held.tolist()


def test_best_configurations_equal_all_combinations():
    rng = np.random.default_rng(0)
    for _ in range(20):
        weights = rng.random(13) * (rng.random(13) < 0.6)
        weights[0] = 0
        lengths = np.flatnonzero(weights).tolist()
        every, new = {(): 0.0}, {()}
        while new:
            new = {tuple(sorted((*row, x))) for row in new for x in lengths if sum(row) + x <= 12}
            every |= {row: sum(weights[list(row)]) for row in new}
        values, found = best_configurations(weights, 12)
        for length, value, row in zip(lengths, values, found):
            assert value == pytest.approx(max(v for r, v in every.items() if length in r))
            assert length in row and sum(row) <= 12 and weights[row].sum() == pytest.approx(value)


@pytest.mark.parametrize("pieces", [[], [64], [1] * 1000, [40] * 50 + [24] * 50, [33] * 9, list(range(1, 65)) * 40])
def test_plans_hold_all_pieces_in_few_sequences(pieces):
    counts = np.bincount(pieces, minlength=65)
    plan = pack_lengths(counts, few=5)
    assert pieces_held(plan, 65) == counts.tolist() == pieces_held(best_fit(counts), 65)
    large = sum(p > 32 for p in pieces)
    assert sum(plan.values()) <= max(-(-sum(pieces) // 64), large) * 1.01 + 1


def test_documents_are_packed_whole(spark):
    rng = random.Random(4)
    texts = [None, "", "<|endoftext|> it's", "  two  gaps \n\n and more ü中 ", "a" * 5000, "same text"] + [
        " ".join(rng.choices(["pack", "these", "words,", "tightly.", "12345"], k=rng.choice([3, 20, 300]))) for _ in range(150)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(5, "same text", 1)] * 40
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    got = [r.asDict() for r in pack(Scratch(spark, "test").save("pieces", cut_documents(docs, FILE, 128)), 128).collect()]
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    want = Counter()
    for i, _, _ in rows:
        first = (len(ids[i]) - 1) % 128 + 1
        for piece, end in enumerate(range(first, len(ids[i]) + 1, 128)):
            start = max(0, end - 128)
            want[i, piece, start, end - start, zlib.crc32(np.array(ids[i][start:end], "<u4").tobytes())] += 1
    assert Counter(tuple(r.values())[:5] for r in got) == want
    sequences = {}
    for r in sorted(got, key=lambda r: r["offset"]):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 128
    assert len(sequences) <= -(-sum(r["length"] for r in got) // 128) + 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(Scratch(spark, "test").save("pieces", cut_documents(docs, FILE))).count() == 0
