from pyspark.sql import functions as F

from vitrine.plans import jobs


def _land(spark, small_dir, landing, parts):
    raw = spark.read.parquet(f"{small_dir}/raw_events.parquet")
    for i in parts:
        raw.where(F.pmod(F.col("log_offset"), F.lit(3)) == i).union(raw.limit(50)) \
            .write.mode("overwrite").parquet(f"{landing}/part={i}")


def test_streams_read_a_table_of_part_files(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/raw_events.parquet")
    raw.repartition(3).write.parquet(f"{scratch}/parts/raw_events.parquet")
    for job in (jobs.stream_ingest_interactions, jobs.stream_daily_event_counts, jobs.stream_visitor_degree_upsert):
        single, parts = job(spark, small_dir), job(spark, f"{scratch}/parts")
        assert single.count() > 0 and single.exceptAll(parts).count() == parts.exceptAll(single).count() == 0
