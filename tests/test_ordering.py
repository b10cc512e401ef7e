"""First-row-per-key and gap-free numbering, independent of partitioning."""

from pyspark.sql import functions as F

from cinegraft.operators.ordering import assign_ids, keep_first, keep_last


def test_keep_first_and_last(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), ("j", 5, "z")],
                               "key string, n int, v string")
    first = {r.key: r.v for r in keep_first(df, ["key"], [F.col("n")]).collect()}
    last = {r.key: r.v for r in keep_last(df, ["key"], [F.col("n")]).collect()}
    assert first == {"k": "a", "j": "z"} and last == {"k": "c", "j": "z"}


def test_assign_ids_gap_free_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("x")).repartition(13)
    got = assign_ids(df, [F.col("x")], id_col="seq", start=0, partitions=5).collect()
    assert sorted((r.seq, r.x) for r in got) == [(i, i) for i in range(1000)]
