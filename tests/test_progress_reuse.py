"""Saved progress is continued only for the same input and parameters."""

import pytest
from vitrine.plans import jobs


def same_rows(a, b):
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_kcore_with_another_k_or_log_starts_afresh(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/raw_events.parquet")
    raw.where("log_offset % 2 = 0").write.parquet(f"{scratch}/half/raw_events.parquet")
    for folder, k in ((small_dir, 5), (small_dir, 2), (f"{scratch}/half", 2), (small_dir, 5)):
        got = jobs.resume_kcore_after_stop(spark, folder, f"{scratch}/kcore", k)
        assert same_rows(got, jobs.kcore_filter_job(spark, folder, k).select(*got.columns))
