"""The pipeline's stages over made-up rows, and all of it over a small folder."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_pass_documents_on(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(40)
    odd = docs.limit(1).withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.lit(10_000).cast("long"))
    docs = docs.unionByName(odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.dtypes == docs.dtypes, name
        assert stage(spark, docs.limit(0), small_dir).count() == 0, name


def test_repeated_rows_stay_once(spark, small_dir):
    texts = {1: "one text of some words that is there twice", 2: "another text with words of its own", 5: None}
    texts[3] = texts[1]
    docs = spark.createDataFrame([(i, texts[i]) for i in (1, 1, 2, 3, 3, 5, 5, 5)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, small_dir).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(i, texts[i]) for i in (1, 2, 5)]


def test_run(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    encoded = corpus_pipeline.run(spark, small_dir)
    rows = encoded.collect()
    assert 0.5 * docs.count() < len(rows) < docs.count()
    assert all(r.restored and r.n_tokens == len(r.token_ids) > 0 for r in rows)
    found = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    from vitrine.llm.decontamination import contained_items
    leaks = {r.doc_id for r in contained_items(docs, found).collect()}
    assert leaks and not leaks & {r.doc_id for r in rows}
