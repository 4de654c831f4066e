"""Quality rules: keep documents that are mostly content rather than boilerplate.

Two plain rules reject texts that are too short or repeat themselves. For the
rest, a linear-chain conditional random field labels each line as content or
boilerplate. It looks at the line's characters and at its neighbours' labels, so
one odd line inside prose stays content. Documents with enough of their
characters in content lines are kept.

The field is trained on a bounded sample of documents labelled good or poor. Poor
documents hold sound lines as well, so a first model without neighbours decides
which of their lines are boilerplate.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import distinct_in_text, shingle_hashes, slices, split_words, word_hashes

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
SAMPLE_PER_LABEL = 1000
TRAINING_LINES = 40
MAX_SAMPLE_LINES = 2000
# Text judged at once; temporary arrays take some forty times as much.
TEXT_BYTES = 1_000_000
FEATURES = 6
COLUMNS = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, content_share double")

SYMBOLS, CAPITALS, LETTERS, DIGITS, SHOUTS, GAPS = (
    b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)), b"0123456789",
    b"!?", b" \t\v\f\r")


@dataclass
class LineModel:
    """Weights of a two-label chain: per line feature, and for each pair of neighbouring labels.

    Label 1 is content. ``moves[i, j]`` scores label ``j`` after label ``i``.
    """

    weights: np.ndarray
    moves: np.ndarray


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """A feature row for each line with a word, the lines' ``starts`` by text, and counts by text or line."""
    pieces = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = pieces.flatten()
    filled = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    starts = before[pieces.offsets.to_numpy() - pieces.offsets[0].as_py()]
    lines = pa.concat_arrays([lines.filter(filled)])
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(lines).to_numpy())]).astype(np.int64)
    data = np.frombuffer(lines.buffers()[2] or b"", np.uint8)[:ends[-1]]

    def count(chars: bytes) -> np.ndarray:
        table = np.zeros(256, np.uint8)
        table[list(chars)] = 1
        return _sums(table[data], ends)

    codes = lines.dictionary_encode().indices.to_numpy().astype(np.uint64)
    distinct = np.diff(distinct_in_text(codes, starts)[1])
    symbols, capitals, letters, size = count(SYMBOLS), count(CAPITALS), count(LETTERS), np.diff(ends)
    words = count(GAPS) + 1
    features = np.stack([
        np.ones(len(size)), np.minimum(3 * symbols / words, 1), capitals / (capitals + letters + 1),
        np.minimum(count(SHOUTS) / words, 1), count(DIGITS) / np.maximum(size, 1), 1 / words,
    ], axis=1)
    return features, starts, {"symbols": _sums(symbols, starts), "duplicates": np.diff(starts) - distinct, "size": size}


def train_line_model(features: list[np.ndarray], labels: list[np.ndarray], chain: bool = True, steps: int = 150,
                     rate: float = 0.1, decay: float = 1e-3) -> LineModel:
    """Fit the chain to labelled lines by gradient ascent on their likelihood (Adam).

    Texts are learnt in pieces of ``TRAINING_LINES`` lines, which count alike. Without ``chain``,
    neighbours have no influence.
    """
    cut = [(i, at) for i, f in enumerate(features) for at in range(0, len(f), TRAINING_LINES)]
    labels = [labels[i][at:at + TRAINING_LINES] for i, at in cut]
    features = [features[i][at:at + TRAINING_LINES] for i, at in cut]
    longest = max(len(f) for f in features)
    x = np.zeros((len(features), longest, features[0].shape[1]))
    there = np.zeros((len(features), longest), bool)
    y = np.zeros(there.shape, int)
    for i, f in enumerate(features):
        x[i, :len(f)], y[i, :len(f)], there[i, :len(f)] = f, labels[i], True
    weight = 1 / len(features) / there.sum(1)[:, None]
    pairs = there[:, 1:] * weight
    theta = np.zeros(x.shape[2] + 4)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        scores = np.stack([np.zeros(there.shape), x @ theta[:-4]], axis=2)
        moves = theta[-4:].reshape(2, 2)
        ahead, after = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            went = scores[:, t] + np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1])
            ahead[:, t] = np.where(there[:, t, None], went, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            reach = scores[:, t + 1] + after[:, t + 1]
            came = np.logaddexp(moves[:, 0] + reach[:, :1], moves[:, 1] + reach[:, 1:])
            after[:, t] = np.where(there[:, t + 1, None], came, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
        content = np.exp(ahead[..., 1] + after[..., 1] - total) * there
        slope = np.einsum("dt,dtf->f", (y - content) * weight, x)
        both = np.exp(ahead[:, :-1, :, None] + moves + (scores + after)[:, 1:, None, :] - total[..., None, None])
        seen = np.zeros((2, 2))
        np.add.at(seen, (y[:, :-1], y[:, 1:]), pairs)
        turns = (seen - np.einsum("dtij,dt->ij", both, pairs)).ravel() * chain
        slope = np.concatenate([slope, turns]) - decay * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        theta += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(theta[:-4], theta[-4:].reshape(2, 2))


def content_lines(scores: list[float], moves: np.ndarray) -> list[bool]:
    """Viterbi decoding: the best label sequence, given each line's lead of content over boilerplate."""
    (bb, bc), (cb, cc) = moves.tolist()
    lead, came = 0.0, []
    for i, score in enumerate(scores):
        if i:
            came.append((lead + cb > bb, lead + cc > bc))
            lead = max(lead + cc, bc) - max(lead + cb, bb)
        lead += score
    labels = [lead >= 0]
    for choice in reversed(came):
        labels.append(choice[labels[-1]])
    return labels[::-1]


def sample_labelled(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """Texts of up to ``per_label`` good and as many poor documents, picked by a hash of their id."""
    order = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id")
    share = labels.where("quality in (0, 1)").groupBy("quality").count()
    picked = labels.join(F.broadcast(share), "quality").where(
        F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) * F.col("count") < 2e6 * per_label)
    picked = picked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)
    # A document labelled both ways counts as poor.
    picked = picked.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def line_sample(rows: np.ndarray, starts: np.ndarray, most: int = MAX_SAMPLE_LINES) -> tuple[np.ndarray, np.ndarray]:
    """``most`` lines in a row from somewhere in each longer text, and all lines of the others."""
    lengths = np.diff(starts)
    kept = np.minimum(lengths, most)
    first = starts[:-1] + np.array([zlib.crc32(n.tobytes()) for n in lengths], np.int64) % (lengths - kept + 1)
    ends = np.cumsum(kept)
    return rows[np.arange(kept.sum()) + np.repeat(first - (ends - kept), kept)], np.concatenate([[0], ends])


def fit_line_model(docs: DataFrame, labels: DataFrame) -> LineModel | None:
    """The line model learnt from the labelled sample; None unless it has both labels.

    Only the line features of the sample reach the driver.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_chars=TEXT_BYTES):
            rows, starts, _ = line_features(batch.column("text"))
            rows, starts = line_sample(rows, starts)
            flat = pa.ListArray.from_arrays(pa.array(starts * FEATURES, pa.int32()), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.int32()), flat], ["quality", "rows"])

    found = sample_labelled(docs, labels).mapInArrow(featurise, "quality int, rows array<double>").collect()
    rows = sorted((r for r in found if r.rows), key=lambda r: (r.quality, r.rows))
    if len({r.quality for r in rows}) < 2:
        return None
    features = [np.reshape(r.rows, (-1, FEATURES)) for r in rows]
    alone = train_line_model(features, [np.full(len(f), r.quality) for f, r in zip(features, rows)], chain=False)
    return train_line_model(features, [r.quality | (f @ alone.weights > 0) for f, r in zip(features, rows)])


def judge_batch(batch: pa.RecordBatch, model: LineModel | None, min_share: float) -> pa.RecordBatch:
    """The columns ``COLUMNS`` for each row of a batch with ``doc_id`` and ``text``."""
    texts = batch.column("text")
    words, starts = split_words(texts)
    n_words = np.diff(starts)
    runs, run_starts = shingle_hashes(word_hashes(words), starts)
    owner = np.repeat(np.arange(len(n_words)), np.diff(run_starts))
    order = np.lexsort((runs, owner))
    same = (runs[order][1:] == runs[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    again = np.zeros(len(runs), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    first = (np.arange(len(runs)) + (starts[:-1] - run_starts[:-1])[owner])[again]
    edges = np.bincount(first, minlength=len(words) + 6) - np.bincount(first + 5, minlength=len(words) + 6)
    repeated = _sums(np.cumsum(edges)[:len(words)] > 0, starts)
    features, line_starts, counts = line_features(texts)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    share = np.ones(len(n_words))
    if model is not None:
        scores, sizes = (features @ model.weights).tolist(), counts["size"]
        for i in np.flatnonzero(np.diff(line_starts)):
            a, b = line_starts[i], line_starts[i + 1]
            share[i] = sizes[a:b] @ np.array(content_lines(scores[a:b], model.moves)) / sizes[a:b].sum()
    chars = _sums(pc.utf8_length(words).to_numpy(), starts)
    columns = (n_words, chars, counts["symbols"], counts["duplicates"], repeated, failed,
               ~failed & (share >= min_share), share)
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                      [c.split()[0] for c in COLUMNS.split(", ")])


def judge_documents(docs: DataFrame, model: LineModel | None, min_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """One row of counts and verdicts (``COLUMNS``) for each row of ``docs`` (``doc_id``, ``text``; others are ignored).

    ``base_failed``: fewer than ``MIN_WORDS`` words, or over ``MAX_REPEATED_PERCENT`` percent of them in
    five-word runs that occur twice or more. ``kept`` also needs ``min_share`` of the text's bytes in
    lines decoded as content; without a model only the plain rules count. A null or empty text has no
    words and fails.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: (judge_batch(b, model, min_share) for b in slices(batches, max_chars=TEXT_BYTES)), COLUMNS)


def keep_good(docs: DataFrame, model: LineModel | None, min_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``judge_documents`` keeps."""
    return docs.mapInArrow(
        lambda batches: (b.filter(judge_batch(b, model, min_share).column("kept")) for b in slices(batches, max_chars=TEXT_BYTES)), docs.schema)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts for the whole ``documents`` table, with a line model learnt from its labelled part."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return judge_documents(docs, fit_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
