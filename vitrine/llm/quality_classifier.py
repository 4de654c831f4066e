"""Quality classifier without hand-made labels.

Several rough heuristics vote good, poor or nothing on each document. A label
model estimates by expectation-maximisation how often each of them is right, from
how they agree over all documents. Its posterior labels train a linear scorer on
hashed character n-grams, which then judges every document, also those on which
the heuristics are silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import slices, split_words

BUCKETS = 2048
SAMPLE = 2000
VOTERS = ("length", "noise", "capitals", "short words", "sentences", "variety", "plain words")
POOR, SILENT, GOOD = -1, 0, 1


def votes(texts: pa.Array) -> np.ndarray:
    """One column of votes for each of ``VOTERS``; all are silent on a text without words but for its length."""
    words, starts = split_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    n = np.diff(starts)

    def share(hits: pa.Array) -> np.ndarray:
        return np.bincount(owner, hits.to_numpy(zero_copy_only=False), len(texts)) / np.maximum(n, 1)

    def vote(good: np.ndarray, poor: np.ndarray) -> np.ndarray:
        return np.where(n == 0, SILENT, np.where(poor, POOR, np.where(good, GOOD, SILENT)))

    size = pc.utf8_length(words)
    noise = share(pc.match_substring_regex(words, "[#*$%&|<>]|!!"))
    capitals = share(pc.match_substring_regex(words, "^[A-Z][A-Z]"))
    short = share(pc.less_equal(size, 3))
    ends = share(pc.match_substring_regex(words, "[^.?!][.?!]$"))
    plain = share(pc.match_substring_regex(words, r"^\pL[\pL'’-]*[.,;:?!]?$"))
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    pairs = np.unique(owner * (codes.max(initial=0) + 1) + codes)
    variety = np.bincount(pairs // (codes.max(initial=0) + 1), minlength=len(texts)) / np.maximum(n, 1)
    few = n < 60
    return np.stack([
        np.where(n < 5, POOR, np.where(n >= 50, GOOD, SILENT)), vote(noise < 0.02, noise > 0.2),
        vote(capitals < 0.05, capitals > 0.3), vote(short > 0.2, ~few & (short < 0.1)),
        vote((ends > 0.02) & (ends < 0.3), ~few & ((ends < 0.01) | (ends > 0.5))),
        vote(~few & (variety > 0.3), few & (variety < 0.3) & (n > 20)), vote(plain > 0.8, plain < 0.65),
    ], axis=1).astype(np.int64)


def pattern_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The distinct vote patterns over all documents and their counts; at most ``3 ** len(VOTERS)`` rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            patterns, n = np.unique((votes(batch.column("text")) + 1) @ 3 ** np.arange(len(VOTERS)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(patterns), pa.array(n)], ["pattern", "n"])

    counted = docs.select("text").mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
    rows = sorted(counted.collect())
    patterns = np.array([r.pattern for r in rows], np.int64)
    return patterns[:, None] // 3 ** np.arange(len(VOTERS)) % 3 - 1, np.array([r.n for r in rows], float)


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds that a document is good: a prior, and what each voter's poor, silent and good votes add.

    Silence adds nothing. Starts from the majority of the votes; rates are smoothed, so no vote is ever
    beyond doubt.
    """
    seen = np.stack([patterns == POOR, np.zeros(patterns.shape, bool), patterns == GOOD], axis=2)
    good = 1 / (1 + np.exp(-patterns.sum(1, dtype=float)))
    for _ in range(steps):
        weight = np.stack([counts * good, counts * (1 - good)])
        voted = np.einsum("cp,pvk->cvk", weight, seen)
        rates = (voted + 1) / (voted.sum(2, keepdims=True) + 2)
        prior = np.log((weight[0].sum() + 1) / (weight[1].sum() + 1))
        odds = np.log(rates[0] / rates[1]) * (1, 0, 1)
        good = 1 / (1 + np.exp(-np.clip(prior + np.einsum("pvk,vk->p", seen, odds), -30, 30)))
    return np.array([prior]), odds


def posteriors(found: np.ndarray, prior: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The label model's probability of good for each row of votes."""
    raw = prior[0] + odds[np.arange(len(VOTERS)), found + 1].sum(1)
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def gram_features(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed three-byte sequences, one row per text."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.string())])
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:sizes.sum()].astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), sizes)
    grams = (data[:-2] * np.uint32(0x9E3779B1) ^ data[1:-1] * np.uint32(0x85EBCA6B) ^ data[2:] * np.uint32(0xC2B2AE35))
    buckets = ((grams ^ (grams >> np.uint32(15))) % np.uint32(BUCKETS)).astype(np.int64)
    same = owner[2:] == owner[:-2]
    counts = np.bincount((owner[2:] * BUCKETS + buckets)[same], minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def train_scorer(features: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 0.05,
                 decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on probabilistic labels (Adam), both classes weighted alike; the bias comes last."""
    weights, mean, spread = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    share = min(max(labels.mean(), 0.01), 0.99)
    balance = (labels / share + (1 - labels) / (1 - share)) / (2 * len(labels))
    for step in range(1, steps + 1):
        error = (1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30))) - labels) * balance
        slope = np.append(error @ features, error.sum()) + decay * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return weights


def fit_quality_classifier(docs: DataFrame, sample: int = SAMPLE) -> np.ndarray | None:
    """The scorer, trained on about ``sample`` documents picked by a hash of their id; None without documents.

    The label model behind it counts the votes on all documents.
    """
    patterns, counts = pattern_counts(docs)
    if not len(counts):
        return None
    prior, odds = fit_label_model(patterns, counts)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            rows = [row.tobytes() for row in gram_features(texts)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(posteriors(votes(texts), prior, odds))],
                                             ["features", "good"])

    pick = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.lit(3)), F.lit(1 << 30)) < int((1 << 30) * min(1, sample / counts.sum()))
    # One text stands for each id, so that an id on many rows adds no more to the sample than another.
    picked = docs.where(pick).groupBy("doc_id").agg(F.min("text").alias("text"))
    rows = picked.select("text").mapInArrow(label, "features binary, good double").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.good, r.features))
    return train_scorer(np.stack([np.frombuffer(r.features, np.float32) for r in rows]), np.array([r.good for r in rows]))


def classify_quality(docs: DataFrame, weights: np.ndarray | None, min_score: float = 0.5) -> DataFrame:
    """``doc_id, score, kept`` for each row of ``docs`` (``doc_id``, ``text``; others are ignored).

    A null text or one without words scores 0 and is not kept. Without a scorer all others score 1.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            raw = gram_features(texts) @ weights[:-1] + weights[-1] if weights is not None else np.full(len(texts), 30.0)
            filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(pc.fill_null(texts, ""))), 0)
            scores = np.where(filled.to_numpy(zero_copy_only=False), 1 / (1 + np.exp(-np.clip(raw, -30, 30))), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), pa.array(scores >= min_score)],
                                             ["doc_id", "score", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, kept boolean")


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return classify_quality(docs, fit_quality_classifier(docs))
