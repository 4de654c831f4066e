"""Periodic runs: stretches of a text that repeat the same few, or many, words over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
identical) that no neighbouring word extends, at least ``max(6, 4 * q)`` words long.

Periods below ``FIRST_SCALE`` are found by comparing each word with the one ``q``
places on. Longer ones are found scale by scale. At scale ``t``, for periods from ``t``
to below ``2 * t``:

* Each position has a context, the next ``t`` words, known by a hash. Contexts inside a
  known run of period up to ``t / 4`` are left out, as that run is already found.
* Positions whose hash is the smallest within ``t / 2`` places either way are selected.
  Equal surroundings select equal positions, so a run selects the same place in each of
  its repeats.
* The distance between selected positions with equal contexts proposes a period, and the
  words themselves confirm it and give the run's ends.

No run is missed. Of any ``q`` neighbouring contexts in a run of period ``q >= t`` one at
least is not left out, or the run would have a shorter period. The smallest of their hashes
recurs every ``q`` words, and in a run of ``4 * q`` words two such places in a row have
their whole neighbourhood inside the run. Equal contexts that are not left out lie over
``t / 4`` apart, so fewer than eight such places lie between these two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import slices, split_words

MIN_WORDS = 6
MIN_REPEATS = 4
FIRST_SCALE = 8
MAX_CHARS = 1_000_000
RUNS = "runs array<struct<start:bigint,length:bigint,period:bigint>>"
LEFT_OUT = np.uint64(2 ** 64 - 1)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _match_end(codes: np.ndarray, at: int, period: int) -> int:
    """The first position from ``at`` on whose word differs from the one ``period`` places later."""
    size = 64
    while True:
        later = codes[at + period:at + period + size]
        differs = codes[at:at + len(later)] != later
        if differs.any():
            return at + int(differs.argmax())
        at += len(later)
        if len(later) < size:
            return at
        size *= 2


def _match_start(codes: np.ndarray, at: int, period: int) -> int:
    """The first position of the stretch of matches that holds ``at``."""
    size = 64
    while at > 0:
        low = max(0, at - size)
        differs = codes[low:at] != codes[low + period:at + period]
        if differs.any():
            return at - int(differs[::-1].argmax())
        at, size = low, size * 2
    return at


def _short_period_runs(codes: np.ndarray, found: dict[tuple[int, int], int]) -> None:
    for period in range(1, min(FIRST_SCALE, len(codes))):
        same = np.zeros(len(codes) - period + 2, np.int8)
        same[1:-1] = codes[period:] == codes[:-period]
        edges = np.flatnonzero(np.diff(same))
        starts, ends = edges[::2], edges[1::2] + period
        long = ends - starts >= max(MIN_WORDS, MIN_REPEATS * period)
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            found.setdefault((start, end), period)


def _selected(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose hash is the smallest within ``scale / 2`` places either way."""
    half = scale // 2
    least = np.concatenate([np.full(half, LEFT_OUT), hashes, np.full(half, LEFT_OUT)])
    width = 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.flatnonzero((hashes <= np.minimum(least[:-1], least[1:])) & (hashes != LEFT_OUT))


def find_runs(codes: np.ndarray, owner_size: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as ``(start, end, period)``, in order of start and period.

    ``codes`` holds the words of several texts as numbers, each text followed by a number found nowhere
    else. ``owner_size`` gives for each place how many words its text has.
    """
    found: dict[tuple[int, int], int] = {}
    _short_period_runs(codes, found)
    places = np.arange(len(codes))
    hashes, width, scale = _mix(codes.astype(np.uint64) + np.uint64(1)), 1, FIRST_SCALE
    while True:
        # Texts too short for a run at this scale are done.
        held = owner_size[places] >= MIN_REPEATS * scale
        places, hashes = places[held], hashes[held]
        if not len(places):
            return sorted((start, end, period) for (start, end), period in found.items())
        while width < scale:
            later = np.concatenate([hashes[width:], np.zeros(min(width, len(hashes)), np.uint64)])
            hashes = _mix(hashes * np.uint64(0xD6E8FEB86659FD93) + later)
            width *= 2
        ids = hashes.copy()
        edges = np.zeros(len(codes) + 1, np.int32)
        for (start, end), period in found.items():
            if 4 * period <= scale <= end - start:
                edges[start] += 1
                edges[end - scale + 1] -= 1
        if edges.any():
            ids[np.cumsum(edges)[places] > 0] = LEFT_OUT
        chosen = _selected(ids, scale)
        chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
        proposals = []
        for lag in range(1, min(9, len(chosen))):
            first, second = chosen[:-lag], chosen[lag:]
            period = places[second] - places[first]
            near = (hashes[first] == hashes[second]) & (period >= scale) & (period < 2 * scale)
            first, period = first[near], period[near]
            # In a run, the words half a period on recur too.
            half, last = first + period // 2, len(hashes) - 1
            near = hashes[np.minimum(half, last)] == hashes[np.minimum(half + period, last)]
            proposals.append(np.stack([period[near], places[first[near]]], axis=1))
        done = (0, 0)
        for period, at in np.unique(np.concatenate(proposals or [np.zeros((0, 2), int)]), axis=0).tolist():
            if period == done[0] and at < done[1]:
                continue
            start, end = _match_start(codes, at, period), _match_end(codes, at, period)
            done = (period, end)
            if end + period - start >= MIN_REPEATS * period:
                found.setdefault((start, end + period), period)
        scale *= 2


def collapse_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``doc_id``, the runs of each text, and the text without their repeats."""
    words, starts = split_words(batch.column("text"))
    sizes = np.diff(starts)
    texts = np.arange(len(sizes))
    codes = np.zeros(len(words) + len(sizes), np.int64)
    begins = starts[:-1] + texts
    ends = starts[1:] + texts
    is_word = np.ones(len(codes), bool)
    is_word[ends] = False
    distinct = words.dictionary_encode()
    codes[is_word] = distinct.indices.to_numpy()
    codes[ends] = len(distinct.dictionary) + texts
    runs = np.array(find_runs(codes, np.repeat(sizes, sizes + 1)), np.int64).reshape(-1, 3)
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    kept = (np.cumsum(edges)[:-1] == 0)[is_word]
    before = np.concatenate([[0], np.cumsum(kept)])[starts]
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array(before, pa.int32()), words.filter(pa.array(kept))), " ")
    columns = [runs[:, 0] - begins[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
    each = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(sizes)))])
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), each), text],
        ["doc_id", "runs", "collapsed_text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed_text`` for each row of ``docs`` (``doc_id``, ``text``; others are ignored).

    ``runs`` holds start (word number from 0), length and period, in order of start and period.
    ``collapsed_text`` has the words outside runs and the first period of each run, unless another run
    repeats it, joined by single spaces. A null or empty text has no runs and an empty collapsed text;
    repeated rows are kept.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(collapse_batch, slices(batches, max_chars=MAX_CHARS))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, f"doc_id long, {RUNS}, collapsed_text string")


def strongest_run(runs: Column) -> Column:
    """The run with the most repeats, compared exactly; of equal ones the first, then the shorter period."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))


def run_summary(found: DataFrame) -> DataFrame:
    """One row per row of ``collapse_runs``: number of runs, the strongest run, and digests of runs and text.

    ``exponent_milli`` is its length in thousandths of its period. The digests are SHA-256 of one line
    ``start,length,period`` per run and of the collapsed text. Without runs the strongest run is null.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("best")
    return found.withColumn("best", strongest_run(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
