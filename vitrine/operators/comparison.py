"""Whether two models' errors differ by more than chance: a bootstrap confidence interval in one pass over the rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPS = 20_000
RESAMPLES = 4000
SCHEMA = "rows bigint, first_rmse double, second_rmse double, difference double, lower double, upper double"


def rmse_difference(scored: DataFrame, key: str, first: Column, second: Column, groups: int = GROUPS, resamples: int = RESAMPLES,
                    level: float = 0.95, seed: int = 42) -> tuple:
    """The values of ``SCHEMA`` for two columns of errors; ``difference`` is the second RMSE less the first.

    Rows are dealt into at most ``groups`` random groups by their unique ``key``; Spark sums each group's squared errors.
    A resample then draws how often each group counts from a Poisson distribution, for both models alike. For few
    rows nearly every group is one row; for many, sums of random groups vary as the rows do.
    """
    group = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(groups))
    sums = scored.groupBy(group.alias("g")).agg(F.count(F.lit(1)), F.sum(first * first), F.sum(second * second))
    table = np.array(sorted(tuple(r) for r in sums.collect()), float).reshape(-1, 4)[:, 1:]  # at most ``groups`` rows
    if not len(table):
        return (0, None, None, None, None, None)
    rmse = lambda total: np.sqrt(total[..., 1:] / np.maximum(total[..., :1], 1))
    rng, found = np.random.default_rng(seed), []
    for at in range(0, resamples, 100):
        found.append(rmse(rng.poisson(1.0, (min(100, resamples - at), len(table))) @ table))
    found = np.concatenate(found)
    lower, upper = np.quantile(found[:, 1] - found[:, 0], [(1 - level) / 2, (1 + level) / 2])
    a, b = rmse(table.sum(0)).tolist()
    return int(table[:, 0].sum()), a, b, b - a, float(lower), float(upper)
