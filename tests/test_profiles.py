"""Profile type rules and histogram edges on small invented columns."""

from cinegraft.operators.histogram import histogram
from cinegraft.operators.profiling import approx_profile, null_report, profile


def prof(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return profile(df, ["c"]).first()


def test_all_missing(spark):
    r = prof(spark, [None, " "])
    assert (r.missing_fraction, r.type) == ("2/2", "Unknown (all missing)")


def test_boolean_untrimmed_and_numeric(spark):
    assert prof(spark, ["0", "1", "YES"]).type == "boolean"
    assert prof(spark, ["0", " 1"]).type == "numeric"


def test_numeric_share_is_strict(spark):
    assert prof(spark, [str(i) for i in range(9)] + ["word"]).type == "textual"
    assert prof(spark, [str(i) for i in range(10)] + ["word"]).type == "numeric"


def test_categorical_ratio_is_strict(spark):
    assert prof(spark, ["x"] * 5).type == "textual"
    assert prof(spark, ["x"] * 6).type == "categorical"


def test_lengths_of_textual(spark):
    r = prof(spark, ["ab", " cd ", None])
    assert (r.missing_fraction, r.missing_percent, r.type, r.avg_len, r.min_len, r.max_len) == (
        "1/3", 33.33, "textual", 3.0, 2, 4)


def test_empty_table(spark):
    df = spark.createDataFrame([], "c string")
    r = profile(df, ["c"]).first()
    assert (r.missing_fraction, r.missing_percent, r.type) == ("0/0", 0.0, "Unknown (all missing)")


def test_approx_profile_agrees_on_small_input(spark):
    df = spark.createDataFrame([(v,) for v in ["ab", " cd ", None, "ab", "zz"]], "c string")
    assert profile(df, ["c"]).collect() == approx_profile(df, ["c"]).collect()


def test_null_report_whitespace_is_not_missing(spark):
    df = spark.createDataFrame([(None,), (" ",)], "c string")
    assert null_report({"A": df}, ["c"]).first().null_percent == 50.0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(i),) for i in range(21)], "v double")
    counts = [r["count"] for r in histogram(df, "v").orderBy("bin").collect()]
    assert counts == [1] * 19 + [2]
    same = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    rows = histogram(same, "v").orderBy("bin").collect()
    assert (rows[0].lo, rows[-1].hi, rows[10]["count"], sum(r["count"] for r in rows)) == (4.5, 5.5, 2, 2)


def test_sketches_of_parts_add_up_to_the_profile_of_the_whole(spark, data_dir, scratch):
    from cinegraft.operators.profiling import merged_sketches, profile, profile_sketches, sketched_profile

    columns = ["movie", "tomatometer", "critic", "publication"]
    reviews = spark.read.parquet(f"{data_dir}/sf0.01/reviews.parquet").select("review_id", *columns)
    for k in range(3):  # stored as they come; earlier rows aren't read again
        profile_sketches(reviews.where(f"review_id % 3 = {k}"), columns).write.parquet(f"{scratch}/part={k}")
    merged = sketched_profile(merged_sketches(spark.read.parquet(scratch).drop("part")), columns).collect()
    assert merged == sketched_profile(profile_sketches(reviews, columns), columns).collect()
    assert merged == profile(reviews, columns).collect()
    assert sketched_profile(profile_sketches(reviews.limit(0), columns), columns).first().missing_fraction == "0/0"
