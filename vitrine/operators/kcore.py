"""Degree filters and the iterative k-core of an interaction table.

The k-core keeps the largest set of rows in which every user and every item
occurs in at least ``k`` rows. Degrees count rows, so one user viewing one
item five times survives ``k = 5``. Each round keeps frequent users, then
frequent items, and the loop stops after a round that removes nothing.

Plan per filter pass: a partial (map-side) count per key, then a semi-join
of the rows with the keys that have at least ``k`` rows. Keys with at least
``k`` rows number at most ``rows / k``; when that bound is below
``max_broadcast_keys`` they are broadcast and the rows never shuffle. Above
it, keys with ``rows / max_broadcast_keys`` rows or more ("hot" keys, such as
a crawler holding a third of the log) are still few enough to broadcast by the
same bound and keep their rows without a shuffle; only the remaining keys, each
with a bounded share of the rows, go through a shuffled semi-join. The k-core
writes these counts before it uses them. Otherwise the plan of the item pass
would hold that of the user pass many times over, which costs the driver
memory and time in every round.

Every round is written to a folder below the shared checkpoint folder, which
cuts the lineage, survives lost executors and lets an interrupted job resume
from its last finished round.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from vitrine.functions.fingerprints import fingerprint, folder_for, is_missing
from vitrine.functions.frames import small_frame

DEFAULT_MAX_BROADCAST_KEYS = 500_000


def keep_frequent(df: DataFrame, key: str, k: int, n: int | None = None,
                  max_broadcast_keys: int = DEFAULT_MAX_BROADCAST_KEYS, counts_path: str | None = None) -> DataFrame:
    """Rows whose ``key`` is non-NULL and occurs in at least ``k`` rows of ``df``.

    ``n`` is the row count of ``df`` (counted when not given); it bounds the
    number of keys that can reach any degree, which decides what is broadcast.
    With ``counts_path``, a long list of frequent keys is written there first.
    """
    if n is None:
        n = df.count()
    k = max(int(k), 1)
    present = df.where(F.col(key).isNotNull())
    degrees = present.groupBy(key).agg(F.count(F.lit(1)).alias("_deg"))
    hot_threshold = max(k, math.ceil(n / max_broadcast_keys))
    if hot_threshold == k:
        # At most n / k <= max_broadcast_keys keys qualify.
        keep = F.broadcast(degrees.where(F.col("_deg") >= k).select(key))
        return present.join(keep, key, "left_semi").select(*df.columns)
    if counts_path is not None:
        frequent = degrees.where(F.col("_deg") >= k)
        frequent.write.mode("overwrite").parquet(counts_path)
        degrees = df.sparkSession.read.schema(frequent.schema).parquet(counts_path)
    # Hot keys number at most n / hot_threshold <= max_broadcast_keys.
    hot = F.broadcast(degrees.where(F.col("_deg") >= hot_threshold).select(key))
    warm = degrees.where((F.col("_deg") >= k) & (F.col("_deg") < hot_threshold)).select(key)
    hot_rows = present.join(hot, key, "left_semi")
    warm_rows = present.join(hot, key, "left_anti").join(warm, key, "left_semi")
    return hot_rows.unionByName(warm_rows).select(*df.columns)


def min_degree_filter(df: DataFrame, k: int, key: str = "user_id",
                      max_broadcast_keys: int = DEFAULT_MAX_BROADCAST_KEYS) -> DataFrame:
    """One pass of the activity filter on one side: NULL keys and keys in fewer than ``k`` rows go."""
    return keep_frequent(df, key, k, None, max_broadcast_keys)


_PROGRESS_SCHEMA = T.StructType([
    T.StructField("round", T.IntegerType()),
    T.StructField("rows", T.LongType()),
    T.StructField("final", T.BooleanType()),
])


class RoundStore:
    """Finished k-core rounds kept as Parquet tables in one folder.

    ``round-00000`` holds the input, ``round-NNNNN`` the rows after round N,
    and a small ``progress`` table lists the finished rounds with their row
    counts. A round's rows are written before its progress row, so a listed
    round is always complete.
    """

    def __init__(self, spark: SparkSession, folder: str, shared: bool = True):
        """``shared`` folders may hold rounds of an earlier run; set it to False for a folder new to this run."""
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.shared = shared

    def for_input(self, df: DataFrame, *params) -> RoundStore:
        """The store of runs with the same input rows and parameters."""
        if not self.shared:
            return self
        return RoundStore(self.spark, folder_for(self.spark, self.folder, fingerprint(df, *params)), shared=False)

    def round_path(self, r: int) -> str:
        return f"{self.folder}/round-{r:05d}"

    @property
    def progress_path(self) -> str:
        return f"{self.folder}/progress"

    @property
    def final_path(self) -> str:
        return f"{self.folder}/final"

    def counts_path(self, r: int, key: str) -> str:
        return f"{self.folder}/counts-{r:05d}/{key}"

    def progress(self) -> list[tuple[int, int, bool]]:
        try:
            rows = self.spark.read.schema(_PROGRESS_SCHEMA).parquet(self.progress_path).collect()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return []
        return sorted((int(r["round"]), int(r["rows"]), bool(r["final"])) for r in rows)

    def save(self, df: DataFrame, r: int, final: bool = False) -> tuple[DataFrame, int]:
        path = self.final_path if final else self.round_path(r)
        df.write.mode("overwrite").parquet(path)
        back = self.spark.read.parquet(path)
        n = back.count()  # served from Parquet footers
        small_frame(self.spark, [(r, n, final)], "round int, rows bigint, final boolean") \
            .write.mode("append").parquet(self.progress_path)
        return back, n

    def load(self, r: int, final: bool = False) -> DataFrame:
        return self.spark.read.parquet(self.final_path if final else self.round_path(r))


@dataclass
class KCoreResult:
    rows: DataFrame
    count: int
    rounds: int
    complete: bool = True


class StoppedEarly(RuntimeError):
    """Raised when a k-core run is stopped on request between rounds."""


def kcore_filter(df: DataFrame, k: int = 5, store: RoundStore | None = None,
                 user_col: str = "user_id", item_col: str = "item_id",
                 max_broadcast_keys: int = DEFAULT_MAX_BROADCAST_KEYS,
                 stop_after_rounds: int | None = None, write_final: bool = False) -> KCoreResult:
    """The ``k``-core of ``df`` on ``user_col`` and ``item_col``.

    Rounds run to the true fixpoint; ``rounds`` counts them, including the
    last one that removes nothing. With a ``store`` every finished round is
    saved, and a run on a store that already holds rounds of the same input and
    parameters continues after the last of them instead of starting again. ``stop_after_rounds`` stops a run
    (raising ``StoppedEarly``) once that many rounds of this call are done,
    which is how an interruption is exercised. ``write_final`` writes the
    result once more as the store's final table.
    """
    if store is None:
        from vitrine.session import work_dir
        store = RoundStore(df.sparkSession, work_dir(df.sparkSession, "kcore"), shared=False)
    store = store.for_input(df, k, user_col, item_col)
    done = store.progress()
    finals = [p for p in done if p[2]]
    if finals:
        r, n, _ = finals[-1]
        return KCoreResult(store.load(r, final=True), n, r)
    if done:
        r, n, _ = done[-1]
        cur = store.load(r)
        prev_n = done[-2][1] if len(done) >= 2 else None
    else:
        r = 0
        cur, n = store.save(df, 0)
        prev_n = None
    ran = 0
    while prev_n is None or n != prev_n or r == 0:
        if stop_after_rounds is not None and ran >= stop_after_rounds:
            raise StoppedEarly(f"stopped after round {r}")
        # The user pass keeps at most n rows, so n also bounds the item pass's key counts.
        r += 1
        users_kept = keep_frequent(cur, user_col, k, n, max_broadcast_keys, store.counts_path(r, user_col))
        both_kept = keep_frequent(users_kept, item_col, k, n, max_broadcast_keys, store.counts_path(r, item_col))
        prev_n = n
        cur, n = store.save(both_kept, r)
        ran += 1
    if write_final:
        cur, n = store.save(cur, r, final=True)
    return KCoreResult(cur, n, r)
