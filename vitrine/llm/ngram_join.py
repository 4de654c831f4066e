"""N-gram Jaccard join: which documents share at least four fifths of their word shingles.

The join is a grouped prefix join. Two sets with Jaccard similarity ``t`` or
more share one of the first ``n - ceil(t * n) + 1`` shingles of each, whatever
global order the shingles are in. So each document needs only that prefix in
the index:

1. Count shingles over all documents in hashed buckets; frequent ones go last
   in the order, so that common passages stay out of the prefixes.
2. Documents with the same prefix and set size form one group, indexed once.
3. Groups that share a prefix shingle are candidates. Bounds from sizes and
   positions thin the pairs of groups.
4. The remaining pairs of groups expand to pairs of distinct sets, which
   parities thin further and a comparison of the full sets verifies.

The result is the components of the links. A pair inside one component adds
nothing, so lists of near copies are first linked through a few pivots; then
all pairs between different components are compared. Shingles, groups and
pivots that many documents share are dealt over several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.scratch import Scratch, join_few, join_spread
from vitrine.llm.text_arrays import distinct_in_text, shingle_hashes, slices, split_words, word_hashes

PERCENT = 80
PIVOT_ROUNDS = 2
BUCKET_BITS = 18
LEVEL_BITS = 6
TEXT_BYTES = 2_000_000


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, starts = split_words(pc.ascii_lower(texts))
    return shingle_hashes(word_hashes(words), starts)


def _ordered_sets(texts: pa.Array, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in the global order: by level, then by hash."""
    shingles, starts = _shingles(texts)
    level = levels[shingles >> np.uint64(64 - BUCKET_BITS)].astype(np.uint64)
    ordered = (level << np.uint64(64 - LEVEL_BITS)) | (shingles >> np.uint64(LEVEL_BITS))
    values, starts = distinct_in_text(ordered, starts)
    return values.view(np.int64), starts


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in slices(batches, max_chars=TEXT_BYTES):
        buckets = _shingles(batch.column("text"))[0] >> np.uint64(64 - BUCKET_BITS)
        counts += np.bincount(buckets.astype(np.int64), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def shingle_levels(docs: DataFrame) -> np.ndarray:
    """For each hash bucket 0, or the more the further its count over all documents stands out.

    The driver gets one count per bucket, however many documents there are.
    """
    counts = docs.select("text").mapInArrow(_bucket_counts, "bucket long, n long")
    found = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    levels = np.zeros(1 << BUCKET_BITS, np.uint8)
    usual = found["n"].sum() / len(levels)
    bound = usual + 6 * np.sqrt(usual) + 8
    high = found[found["n"] > bound]
    levels[high["bucket"].to_numpy(np.int64)] = 1 + np.minimum(np.log2(high["n"] / bound), 30).astype(np.uint8)
    return levels


def _per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Wrapping sums of each text's values; 0 for a text without any."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def _parities(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, whether each of its buckets holds an odd number of shingles, as bits of 64-bit words.

    A text has a power of two of buckets, at least one per shingle and 64 in all. Two sets differ in at
    least as many shingles as their parities differ in bits.
    """
    n = np.diff(starts)
    words = 1 << np.ceil(np.log2(np.maximum(n, 64) / 64)).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(words)])
    bits = np.repeat(ends[:-1] * 64, n) + (values & np.repeat(words * 64 - 1, n))
    odd = (np.bincount(bits, minlength=ends[-1] * 64) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.int64), ends


def describe_sets(docs: DataFrame, levels: np.ndarray, percent: int) -> DataFrame:
    """Per document: set size ``n``, keys of the set and of its prefix, the prefix, and ``parity``."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_chars=TEXT_BYTES):
            values, starts = _ordered_sets(batch.column("text"), levels)
            n = np.diff(starts)
            size = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
            ends = np.concatenate([[0], np.cumsum(size)])
            prefix = values[np.arange(ends[-1]) + np.repeat(starts[:-1] - ends[:-1], size)]
            mixed = (values ^ (values >> 31)) * np.int64(0x369DEA0F31A53F85)
            parity, words = _parities(values, starts)
            spread = prefix * np.int64(0x2545F4914F6CDD1D)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n), pa.array(_per_text(values, starts)),
                pa.array(_per_text(mixed ^ (mixed >> 29), starts)), pa.array(_per_text(spread ^ (spread >> 32), ends)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(prefix)),
                pa.ListArray.from_arrays(pa.array(words, pa.int32()), pa.array(parity)),
            ], ["doc_id", "n", "key_a", "key_b", "prefix_key", "prefix", "parity"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n long, key_a long, key_b long, prefix_key long, prefix array<long>, parity array<long>")


def group_members(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """``group, id, n, prefix_key, key_a, key_b``: the distinct sets (``id``, their smallest doc_id) and their groups.

    A group has one size and one prefix; ``group`` is its smallest ``id``.
    """
    classes = sets.where("n > 0").groupBy("n", "prefix_key", "key_a", "key_b").agg(F.min("doc_id").alias("id"))
    classes = scratch.save("classes", classes)
    groups = classes.groupBy("n", "prefix_key").agg(F.min("id").alias("group"))
    return join_spread(classes, groups, "n", "prefix_key")


def shared_prefix_lists(sets: DataFrame) -> DataFrame:
    """``token, pos, group, n, shared``: the groups that meet others at a prefix shingle.

    ``shared`` counts the lists a group is in: the fewer words a near copy has of its own, the more. The
    large shuffle drops every shingle that only one group has.
    """
    groups = sets.where("n > 0").groupBy("n", "prefix_key").agg(F.min("doc_id").alias("group"),
                                                                F.first("prefix").alias("prefix"))
    postings = groups.select("group", "n", F.posexplode("prefix").alias("pos", "token"))
    frequent = F.col("token") >= 1 << (64 - LEVEL_BITS)
    salt = F.when(frequent, F.pmod(F.xxhash64("group"), F.lit(256))).otherwise(0)
    met = F.count("*").over(Window.partitionBy("token", "salt"))
    postings = postings.withColumn("salt", salt).withColumn("met", met).where((F.col("met") > 1) | frequent)
    return postings.select("token", "pos", "group", "n", F.count("*").over(Window.partitionBy("group")).alias("shared"))


def _sizes_fit(percent: int) -> Column:
    return F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent


def group_parts(members: DataFrame, turn: int) -> DataFrame:
    """Per group its size, its lowest and highest component, and one member ``rep`` that changes with each turn."""
    rep = F.struct(F.xxhash64("id", F.lit(turn)).alias("order"), "id", "part", "n")
    return members.groupBy("group").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.min(rep).alias("rep"))


def pivot_pairs(lists: DataFrame, members: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each member of a listed group paired with a pivot of its list and size band, if their components differ.

    The first pivot is from the group that shares most with others, which most near copies resemble. Later
    turns draw groups at random, those that share much more often. The members of one group also meet
    one of themselves.
    """
    parts = group_parts(members, turn)
    lists = lists.join(parts, "group").withColumn("band", F.floor(4 * F.log2("n")))
    drawn = F.pmod(F.xxhash64("group", F.pmod("token", F.lit(3)), F.lit(turn)), F.lit(1000)) if turn else F.lit(1)
    order = F.struct(-F.col("shared") * drawn, F.xxhash64("group"))
    pivots = lists.groupBy("token", "band").agg(F.min(F.struct(order.alias("order"), "rep")).alias("p"))
    pairs = join_spread(lists.select("token", "band", "group", "n", "low", "high"),
                        pivots.select("token", "band", F.col("p.rep").alias("rep")), "token", "band",
                        counted=lists.select("token", "band"))
    pairs = pairs.where("low <> rep.part OR high <> rep.part").withColumn("n_a", F.col("n")).withColumn(
        "n_b", F.col("rep.n")).where(_sizes_fit(percent)).select("group", "rep")
    pairs = pairs.unionByName(parts.where("low <> high").select("group", "rep")).distinct()
    pairs = join_spread(members.select("group", "id", "n", "part"), pairs, "group").where("part <> rep.part")
    return pairs.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("rep.id").alias("b"),
                        F.col("rep.n").alias("n_b"))


def remaining_pairs(lists: DataFrame, members: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """All pairs of different components that meet in a list or group and can still reach the similarity."""
    parts = group_parts(members, 0).drop("rep")
    lists = lists.join(parts, "group")
    split = lists.groupBy("token").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least <> most")
    lists = scratch.save("split-lists", lists.join(split.select("token"), "token", "left_semi"))
    a = lists.select("token", *[F.col(c).alias(f"{c}_a") for c in ("group", "n", "pos", "low", "high")])
    b = lists.select("token", *[F.col(c).alias(f"{c}_b") for c in ("group", "n", "pos", "low", "high")])
    most = F.least(F.col("n_a") - F.col("pos_a"), F.col("n_b") - F.col("pos_b"))
    pairs = join_spread(a, b, "token").where("group_a < group_b").where(
        "least(low_a, low_b) <> greatest(high_a, high_b)").where(_sizes_fit(percent)).where(
        most * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
    within = parts.where("low <> high").select(F.col("group").alias("group_a"), F.col("group").alias("group_b"))
    pairs = pairs.select("group_a", "group_b").unionByName(within).distinct()
    a = members.select(F.col("group").alias("group_a"), F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("part").alias("part_a"))
    b = members.select(F.col("group").alias("group_b"), F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("part").alias("part_b"))
    half = scratch.save("half-expanded", join_spread(a, pairs, "group_a"))
    return join_spread(half, b, "group_b").where("part_a <> part_b AND (group_a <> group_b OR a < b)").select(
        "a", "n_a", "b", "n_b")


def _bits_apart(a: Column, b: Column, percent: int) -> Column:
    """In how many bits two parities differ, the longer one folded to the length of the other."""

    def folded(x: Column, other: Column) -> Column:
        for _ in range(math.ceil(math.log2(100 / percent))):
            half = F.floor(F.size(x) / 2).cast("int")
            halves = F.zip_with(F.slice(x, F.lit(1), half), F.slice(x, half + 1, half), lambda u, v: u.bitwiseXOR(v))
            x = F.when(F.size(x) > F.size(other), halves).otherwise(x)
        return x

    differ = F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(differ, F.lit(0), lambda total, x: total + x)


def similar_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame, levels: np.ndarray, scratch: Scratch,
                  name: str, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets reach the similarity."""
    met = scratch.save(f"{name}-met", pairs.distinct())
    parities = sets.select("doc_id", "parity").dropDuplicates(["doc_id"])
    pairs = join_spread(met, parities.select(F.col("doc_id").alias("a"), F.col("parity").alias("parity_a")), "a")
    pairs = join_spread(pairs, parities.select(F.col("doc_id").alias("b"), F.col("parity").alias("parity_b")), "b",
                        counted=met)
    apart = _bits_apart(F.col("parity_a"), F.col("parity_b"), percent)
    close = (F.col("n_a") + F.col("n_b")) * (100 - percent) >= apart * (100 + percent)
    pairs = scratch.save(f"{name}-pairs", pairs.where(close).select("a", "n_a", "b", "n_b"))

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, max_chars=TEXT_BYTES):
            values, starts = _ordered_sets(batch.column("text"), levels)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))],
                ["id", "set"])

    needed = scratch.save(f"{name}-ids", pairs.selectExpr("a doc_id").union(pairs.select("b")).distinct())
    texts = join_few(docs.select(F.col("doc_id").cast("long"), "text"), needed, "doc_id")
    whole = scratch.save(f"{name}-sets", texts.mapInArrow(full, "id long, set array<long>").dropDuplicates(["id"]))
    both = join_spread(pairs, whole.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a")
    both = join_spread(both, whole.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b", counted=pairs)
    common = F.size(F.array_intersect("set_a", "set_b"))
    links = both.where(common * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent).select("a", "b")
    links = scratch.save(f"{name}-links", links)
    scratch.drop(f"{name}-met", f"{name}-pairs", f"{name}-ids", f"{name}-sets")
    return links


def ngram_components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Documents link when their sets of distinct five-word shingles (A-Z lower-cased) have a Jaccard
    similarity of ``percent`` / 100 or more; ``component_id`` is the smallest doc_id reachable over links.
    A text of one to four words is one shingle. A null or empty text has no shingles and links with
    nothing, so it is its own component. Repeated rows each get their row. A doc_id stands for one text.
    """
    scratch = Scratch(docs.sparkSession, "ngram-join")
    levels = shingle_levels(docs)
    sets = scratch.save("sets", describe_sets(docs, levels, percent))
    lists = scratch.save("lists", shared_prefix_lists(sets))
    members = scratch.save("members", group_members(sets, scratch))
    now, links = members.withColumn("part", F.col("id")), None
    for turn in range(PIVOT_ROUNDS + 1):
        last = turn == PIVOT_ROUNDS
        pairs = remaining_pairs(lists, now, scratch, percent) if last else pivot_pairs(lists, now, turn, percent)
        found = similar_pairs(pairs, sets, docs, levels, scratch, f"turn-{turn}", percent)
        links = found if links is None else links.unionByName(found)
        parts = connected_components(links, scratch, f"parts-{turn}")
        now = scratch.save(f"members-{turn}", members.join(parts, "id", "left").withColumn(
            "part", F.coalesce("component", "id")).drop("component"))
    keys = ["n", "key_a", "key_b"]
    result = join_spread(sets.select("doc_id", *keys), now.select(*keys, "part"), *keys, how="left")
    return result.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("part", "doc_id").alias("component_id"))


def ngram_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy components of the whole ``documents`` table."""
    return ngram_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
