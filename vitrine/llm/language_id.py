"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones. A three-letter sequence
is bound from its letters' vectors, each permuted by its place, and a text or a
language is the sum of its sequences' vectors. A document gets the language
whose profile has the highest cosine with it.

The product with a profile is linear, so each distinct sequence of a batch is
compared with the profiles once and the documents add up the products.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import slices

SIZE = 2048
UNKNOWN = "und"


@functools.lru_cache(1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@functools.lru_cache(20_000)
def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), SIZE)


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All three-character sequences of the lower-cased texts as numbers, and the text each belongs to.

    Everything between two letters counts as one gap (code 0); a text without letters has no sequences.
    """
    strings = [f"\n{t.lower()}\n" if t else "" for t in texts.to_pylist()]
    codes = np.frombuffer("".join(strings).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(strings)), [len(s) for s in strings])
    codes = np.where(_letters()[codes], codes, 0)
    kept = np.ones(len(codes), bool)
    kept[1:] = (codes[1:] != 0) | (codes[:-1] != 0) | (owner[1:] != owner[:-1])
    codes, owner = codes[kept], owner[kept]
    same = owner[2:] == owner[:-2]
    return ((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:])[same], owner[2:][same]


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """The bound vector of each sequence."""
    if not len(runs):
        return np.zeros((0, SIZE), np.int8)
    codes = np.stack([runs >> 42, (runs >> 21) & 0x1FFFFF, runs & 0x1FFFFF])
    alphabet, places = np.unique(codes, return_inverse=True)
    vectors = np.stack([_letter_vector(int(c)) for c in alphabet])
    a, b, c = places.reshape(codes.shape)
    return np.roll(vectors, 2, axis=1)[a] * np.roll(vectors, 1, axis=1)[b] * vectors[c]


def _blocks(runs: np.ndarray, size: int = 4096) -> Iterator[tuple[slice, np.ndarray]]:
    for at in range(0, len(runs), size):
        yield slice(at, at + size), run_vectors(runs[at:at + size]).astype(np.float32)


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """A profile of length one for each non-null ``lang`` of ``docs`` (``text``, ``lang``), from all its texts.

    Tasks return one vector per language; only the sums reach the driver.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            runs, owner = letter_runs(batch.column("text"))
            coded = batch.column("lang").dictionary_encode()
            places, distinct = pd.factorize(runs)
            counts = np.zeros((len(coded.dictionary), len(distinct)), np.float32)
            np.add.at(counts, (coded.indices.to_numpy()[owner], places), 1)
            for part, vectors in _blocks(distinct):
                for lang, row in zip(coded.dictionary.to_pylist(), counts[:, part] @ vectors):
                    sums[lang] = sums.get(lang, 0) + row.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
            ["lang", "vector"])

    parts = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang").mapInArrow(
        add_up, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector").alias("place", "value")).groupBy("lang", "place").agg(
        F.sum("value").alias("value"))
    rows = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("vector")).collect()
    profiles = {r.lang: np.array([x.value for x in r.vector]) for r in rows}
    return {k: v / np.linalg.norm(v) for k, v in sorted(profiles.items()) if np.linalg.norm(v) > 0}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs`` (``doc_id``, ``text``; others are ignored).

    ``score`` is the winner's share of all positive cosines. A null text or one without a letter is
    ``und`` with score 0, as is every text if there are no profiles. Of equal languages the first by name wins.
    """
    names = np.array([*profiles, UNKNOWN])
    table = np.stack([*profiles.values()]).astype(np.float32).T if profiles else np.zeros((SIZE, 0), np.float32)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs, owner = letter_runs(batch.column("text"))
            places, distinct = pd.factorize(runs)
            products = np.zeros((len(distinct), table.shape[1]), np.float32)
            for part, vectors in _blocks(distinct):
                products[part] = vectors @ table
            cosines = np.stack([np.bincount(owner, products[places, i], batch.num_rows) for i in range(table.shape[1])]
                               + [np.zeros(batch.num_rows)], axis=1)
            best = cosines[:, :-1].argmax(1) if profiles else np.zeros(batch.num_rows, int)
            known = (np.bincount(owner, minlength=batch.num_rows) > 0) & bool(profiles)
            positive = np.maximum(cosines, 0)
            share = positive[np.arange(len(best)), best] / np.maximum(positive.sum(1), 1e-9)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[np.where(known, best, -1)].tolist(), pa.string()),
                 pa.array(np.where(known, share, 0.0))], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept from learning to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, profiles).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                                                     "lang_pred", "score")
