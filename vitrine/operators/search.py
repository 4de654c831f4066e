"""Exact search for the best-scoring items of each query vector, block by block.

Queries and items are dealt into groups. One task scores one group of queries against
one block of items and keeps the best few of each query, so no list of all pairs is ever
written or shuffled, and each task holds one block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ITEMS_PER_BLOCK = 20_000
QUERIES_AT_ONCE = 64
QUERIES_PER_GROUP = 10_000
FOUND = "query_id long, item_id long, score double"


def best_of(ids: np.ndarray, scores: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` best finite scores; of equal ones the smaller id is first."""
    least = np.partition(scores, len(scores) - n)[len(scores) - n] if len(scores) > n else -np.inf
    places = np.flatnonzero((scores >= least) & (scores > -np.inf))
    return places[np.lexsort((ids[places], -scores[places]))][:n]


def possible_best(upper: np.ndarray, exact: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """Places of all items that can be among the ``n`` best, if no score is above its entry in ``upper``.

    ``exact`` gives the scores at some places. Entries of minus infinity are left out.
    """
    every, columns = lambda: np.flatnonzero(upper > -np.inf), len(upper) // 32
    if columns <= 2 * n:
        return every()
    # The largest entries of the columns are nearly the largest of all, and far fewer to go through.
    largest = upper[:32 * columns].reshape(32, columns).max(axis=0)
    first = np.flatnonzero(upper >= np.partition(largest, columns - 2 * n)[columns - 2 * n])
    first = first[upper[first] > -np.inf]
    if len(first) < n:
        return every()
    least = np.partition(exact(first), len(first) - n)[len(first) - n]
    return np.flatnonzero(upper >= np.nextafter(np.float32(least), np.float32(-np.inf)))


def best_items(queries: DataFrame, items: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray], n: int,
               n_queries: int, n_items: int, left_out: DataFrame | None = None,
               items_per_block: int = ITEMS_PER_BLOCK,
               rough: Callable[[np.ndarray], Callable[[np.ndarray], tuple[np.ndarray, float]]] | None = None,
               bounds: Callable[[np.ndarray], Callable[[np.ndarray], np.ndarray]] | None = None) -> DataFrame:
    """``query_id, rank, item_id, score``: the ``n`` best items of every query, without those ``left_out``.

    ``queries`` and ``items`` have unique ``idx`` and ``vec``. ``score`` gives the scores of a matrix of items for
    one query vector. ``left_out`` has distinct pairs ``query_id, item_id``. A query with fewer items left gets fewer rows.

    ``rough`` takes a block's matrix of items and returns a quick function from a query vector to the scores of all
    of them and the most that one may be off. Only items that can be among the best then get their exact ``score``.
    ``bounds`` takes the same and returns a function from a matrix of query vectors to a row for each with single-precision
    numbers that no score exceeds. Where these rule out most items, the ``rough`` scores are not needed.
    """
    blocks, groups = max(1, -(-n_items // items_per_block)), max(1, -(-n_queries // QUERIES_PER_GROUP))
    deal = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = queries.select("idx", "vec", deal("idx", groups).alias("group"), every(blocks).alias("block"))
    if left_out is None:
        left = left.withColumn("without", F.lit(None).cast("array<long>"))
    else:
        # One list holds the items of one block at most.
        without = left_out.groupBy(F.col("query_id").alias("idx"), deal("item_id", blocks).alias("block")).agg(
            F.collect_list("item_id").alias("without"))
        left = left.join(without, ["idx", "block"], "left")
    right = items.select(F.col("idx").alias("idx"), F.col("vec").alias("vec"), deal("idx", blocks).alias("block"), every(groups).alias("group"))

    def search(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(block):
            block = block.sort_values("idx")
            ids, table = block["idx"].to_numpy(), np.stack(block["vec"].to_numpy())
            quick = (lambda vector: (score(vector, table), 0.0)) if rough is None else rough(table)
            queries, vectors = some["idx"].to_numpy(), np.stack(some["vec"].to_numpy())
            above = None if bounds is None else bounds(table)
            for at, (query, vector, without) in enumerate(zip(queries, vectors, some["without"])):
                if without is not None:
                    at_most = np.minimum(np.searchsorted(ids, without), len(ids) - 1)
                    without = at_most[ids[at_most] == without]
                places = None
                if above is not None:
                    if at % QUERIES_AT_ONCE == 0:
                        uppers = above(vectors[at:at + QUERIES_AT_ONCE])
                    upper = uppers[at % QUERIES_AT_ONCE]
                    if without is not None:
                        upper[without] = -np.inf
                    places = possible_best(upper, lambda some: score(vector, table[some]), n)
                if places is None or rough is not None and len(places) > len(ids) // 4:
                    scores, off = quick(vector)
                    if without is not None:
                        scores[without] = -np.inf
                    if rough is None:
                        places = slice(None)
                    else:
                        least = np.partition(scores, len(scores) - n)[len(scores) - n] if len(scores) > n else -np.inf
                        places = np.flatnonzero((scores >= least - 2 * off) & (scores > -np.inf))
                        scores = score(vector, table[places])
                else:
                    scores = score(vector, table[places])
                top = best_of(ids[places], scores, n)
                found.append((np.full(len(top), query), ids[places][top], scores[top]))
        columns = map(np.concatenate, zip(*found)) if found else [[]] * 3
        return pd.DataFrame(dict(zip(["query_id", "item_id", "score"], columns)))

    # More parts than pairs of a group and a block, so that hardly any task gets several of them.
    left, right = (side.repartition(min(5000, 3 * groups * blocks), "group", "block") for side in (left, right))
    scored = left.groupBy("group", "block").cogroup(right.groupBy("group", "block")).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "item_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "query_id", "rank", "item_id", "score")
