from pyspark.sql import functions as F

from conftest import interactions
from vitrine.functions.ranking import first_appearance_index, flag_lowest, global_row_number


def test_first_appearance_order(spark):
    df = interactions(spark, [(9, 1, 1.0), (2, 1, 1.0), (9, 1, 1.0), (5, 1, 1.0)])
    got = {r["user_id"]: r["idx"] for r in first_appearance_index(df, "user_id", "log_offset").collect()}
    assert got == {9: 0, 2: 1, 5: 2}


def test_ranks_do_not_depend_on_bucketing(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    one = {r["id"]: r["position"] for r in global_row_number(df, "k", ["id"]).collect()}
    many = {r["id"]: r["position"] for r in global_row_number(df, "k", ["id"], rows_per_bucket=300).collect()}
    assert one == many and sorted(one.values()) == list(range(5000))
    low = flag_lowest(df, 1234, "k", ["id"], out_col="low", rows_per_bucket=300).where("low")
    assert low.count() == 1234
    assert {r["id"] for r in low.collect()} == {i for i, p in one.items() if p < 1234}
