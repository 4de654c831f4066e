"""Best-fit packing: place token pieces into as few fixed-length training sequences as possible.

Documents become token ids with an end id. Only documents longer than a sequence are cut.

How to fill the sequences depends on the lengths alone, and there are only as many lengths as a
sequence has tokens. So Spark counts the pieces of each length, and one small linear program
over that histogram decides for all of them. Its columns are configurations, the sets of
lengths that fit one sequence. Multiplicative weights solve it: a length's weight falls as it
gets covered, and a knapsack over the weights finds the best configurations to use next. The
solution is rounded, what is left is solved again, and the last few pieces are placed by best
fit. The result is a table of slots whose size does not depend on the number of
documents. Pieces of equal length are numbered across the cluster and take the slots in order.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.scratch import Scratch
from vitrine.llm.text_arrays import slices

CAPACITY = 2048
END_ID = 0
VOCABULARY = "byte_bpe_50k.json"
# Contractions, words, numbers, other characters and white space, as the vocabulary was made for.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
ROUNDS = 60
STEP = 0.1
FEW_SEQUENCES = 500
GROUPS_PER_LENGTH = 64
ROWS_PER_GROUP = 1_000_000


@lru_cache(maxsize=1)
def read_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer whose vocabulary the JSON file at ``path`` holds.

    A token's id is its merge rank. Names of special tokens in a text are ordinary text.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"] for token in spec["added_tokens"]}
    # The file writes bytes that are no visible Latin-1 character as the characters from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible} | {
        chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte-level", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token pieces (``PIECES``) of every row of ``docs`` (``doc_id``, ``text``; others are ignored).

    A document longer than ``capacity`` is cut into pieces of that length; its first one may be shorter.
    ``start`` counts the document's ids before the piece. A null or empty text is its end id alone.
    Repeated rows give pieces of their own.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = read_tokenizer(tokenizer_file)
        for batch in slices(batches, max_chars=1_000_000):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), pc.fill_null(batch.column("text"), "")):
                ids = np.append(tokenizer.encode_to_numpy(text.as_py()), end_id).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = end - capacity if piece else 0
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             [c.split()[0] for c in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, PIECES)


def best_configurations(weights: np.ndarray, capacity: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each length the value and lengths of the best configuration that holds it.

    ``weights[i]`` is what a piece of length ``i`` is worth; 0 leaves the length out. Unbounded knapsack by
    dynamic programming over the sequence's tokens.
    """
    lengths = np.flatnonzero(weights)
    # A length that is worth no more than a shorter one is never the better choice.
    before = np.maximum.accumulate(np.concatenate([[0], weights[lengths][:-1]]))
    choices = lengths[weights[lengths] > before]
    worth = weights[choices]
    best, chosen = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fits = np.searchsorted(choices, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room], chosen[room] = best[room - 1], 0
        if fits[room]:
            values = best[room - choices[:fits[room]]] + worth[:fits[room]]
            top = values.argmax()
            if values[top] > best[room]:
                best[room], chosen[room] = values[top], choices[top]
    # Where a token stays free, the choice is the one with that much less room.
    filled = np.maximum.accumulate(np.where(chosen > 0, np.arange(capacity + 1), 0))
    found, room = [lengths], capacity - lengths
    while (room := filled[room]).any():
        found.append(chosen[room])
        room = room - chosen[room]
    table = np.stack(found, axis=1)
    return weights[lengths] + best[capacity - lengths], [row[row > 0] for row in table]


def fractional_packing(counts: np.ndarray, rounds: int = ROUNDS, step: float = STEP) -> dict[tuple[int, ...], float]:
    """An approximate solution of the configuration linear program: how often to use which configuration.

    ``counts[i]`` is the number of pieces of length ``i``. All lengths together are covered about once.
    """
    capacity = len(counts) - 1
    there = np.flatnonzero(counts)
    covered, used = np.zeros(len(counts)), Counter()
    for _ in range(rounds):
        weights = np.zeros(len(counts))
        share = covered[there] / counts[there]
        weights[there] = there * np.exp((share.min() - share) / step / 10)
        values, found = best_configurations(weights, capacity)
        good = [row for row, value in zip(found, values) if value >= (1 - step / 10) * values.max()]
        load = np.bincount(np.concatenate(good), minlength=len(counts))
        for row in good:
            amount = step * (counts[row] / load[row]).min()
            used[tuple(sorted(row.tolist(), reverse=True))] += amount
            np.add.at(covered, row, amount)
        if (covered[there] >= counts[there]).all():
            break
    scale = (there * counts[there]).sum() / (there * covered[there]).sum()
    return {row: amount * scale for row, amount in used.items()}


def best_fit(counts: np.ndarray) -> Counter:
    """Configurations that hold exactly the pieces counted, the longest first, each where it fits best."""
    capacity = len(counts) - 1
    by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms = np.zeros(capacity + 1, bool)
    for length in np.flatnonzero(counts)[::-1].tolist():
        for _ in range(int(counts[length])):
            room = length + int(rooms[length:].argmax())
            row = by_room[room].pop() if rooms[room] else []
            room = room if row else capacity
            rooms[room] = bool(by_room[room]) if row else rooms[room]
            row.append(length)
            if room > length:
                by_room[room - length].append(row)
                rooms[room - length] = True
            else:
                by_room[0].append(row)
    return Counter(tuple(row) for rows in by_room for row in rows)


def pack_lengths(counts: np.ndarray, few: int = FEW_SEQUENCES) -> Counter:
    """Configurations, and how often each is used, that hold exactly ``counts[i]`` pieces of each length ``i``.

    The linear program's amounts are rounded up as far as pieces last, the most used configurations first. What
    remains is solved again, until it fills ``few`` sequences or fewer.
    """
    left, plan, sizes = counts.astype(np.int64), Counter(), np.arange(len(counts))
    while left.any():
        before = sizes @ left
        for row, amount in sorted(fractional_packing(left).items(), key=lambda x: (-x[1], x[0])):
            lengths, each = np.unique(row, return_counts=True)
            times = int(min(np.ceil(amount), (left[lengths] // each).min()))
            if times:
                plan[row] += times
                left[lengths] -= times * each
        remains = sizes @ left
        if remains <= few * (len(counts) - 1) or remains > 0.9 * before:
            break
    plan.update(best_fit(left))
    return plan


@dataclass
class Slots:
    """Places for pieces: those of ``length`` numbered from ``first`` on take the sequences from ``sequence`` on."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def slots_of(plan: Counter) -> Slots:
    rows, taken, sequence = [], Counter(), 0
    for configuration, times in plan.items():
        offset = 0
        for length in configuration:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return Slots(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def number_by_length(pieces: DataFrame, most: int) -> DataFrame:
    """``pieces`` with ``place``, their number from 0 among those of equal length.

    A length has ``most`` pieces at most. They are split into groups by hash, so no task numbers them all.
    """
    groups = max(GROUPS_PER_LENGTH, most // ROWS_PER_GROUP)
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = split.groupBy("length", "part").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return split.withColumn("place", F.row_number().over(within) - 1).join(sizes, ["length", "part"]).withColumn(
        "place", F.col("place") + F.col("before")).drop("part", "before")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (a saved table with ``PIECES``) with ``sequence_id`` and ``offset``, their place.

    The pieces of a sequence follow one another without a gap from offset 0. An empty table stays empty.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row per length, at most capacity
        counts[length] = n
    slots = slots_of(pack_lengths(counts))
    names = [c.split()[0] for c in PIECES.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins = np.searchsorted(slots.length, np.arange(capacity + 2))
        for batch in batches:
            length, place = batch.column("length").to_numpy(), batch.column("place").to_numpy()
            at = np.zeros(len(length), np.int64)
            order = np.argsort(length, kind="stable")
            cuts = np.searchsorted(length[order], np.arange(capacity + 2))
            for one in np.flatnonzero(np.diff(cuts)):
                rows = order[cuts[one]:cuts[one + 1]]
                at[rows] = begins[one] - 1 + np.searchsorted(
                    slots.first[begins[one]:begins[one + 1]], place[rows], side="right")
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(slots.sequence[at] + place - slots.first[at]),
                 pa.array(slots.offset[at])], [*names, "sequence_id", "offset"])

    return number_by_length(pieces, int(counts.max())).mapInArrow(
        work, f"{PIECES}, sequence_id long, offset long")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of the ``documents`` table goes, with the vocabulary in the folder ``TOKENIZER_DIR`` names."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    pieces = cut_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pack(Scratch(spark, "packing").save("pieces", pieces))
