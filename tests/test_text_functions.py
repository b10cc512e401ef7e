"""Column cleaning helpers on small invented values."""

import pytest
from pyspark.sql import functions as F

from cinegraft.functions import text as T


def one(spark, expr, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, value string")
    return [r[0] for r in df.orderBy("id").select(expr(F.col("value"))).collect()]


def test_squish_collapses_unicode_space(spark):
    assert one(spark, T.squish, ["\ta \nb ", None, "  "]) == ["a b", None, ""]


def test_match_key(spark):
    assert one(spark, T.match_key, ["The Salt-Door!", "Café 2", "怪談"]) == ["thesaltdoor", "caf2", ""]


def test_year_in_text(spark):
    assert one(spark, T.year_in_text, ["May 4, 1984", "119845", "1899", None]) == [1984, 1984, None, None]


def test_key_in_detail_name(spark):
    assert one(spark, T.key_in_detail_name, ["00001_1990_A_B.html", "plain.html"]) == ["A_B", "plain"]


@pytest.mark.parametrize("text,minutes", [
    ("93 minutes", 93), ("1h 30m", 90), ("2 hours", 120), ("90–95 minutes", 95), ("1:30", None),
    ("1 hour 30 minutes", 30), ("95 mins", None), ("1.5 hours", 300), ("92.5 minutes", 5), ("TBA", None),
])
def test_duration_minutes(spark, text, minutes):
    assert one(spark, T.duration_minutes, [text]) == [minutes]


def test_finite_number(spark):
    got = one(spark, T.finite_number, ["1e3", ".5", "1d", "1,000", "NaN", " 7 ", "inf"])
    assert got == [1000.0, 0.5, None, None, None, 7.0, None]


def test_integral_number(spark):
    assert one(spark, T.integral_number, ["1990", "1990.0", "1990.5", "\\N", " 12 "]) == [1990, 1990, None, None, 12]


def test_digits_only(spark):
    assert one(spark, T.digits_only, ["85%", "85.0", "7/10"]) == ["85", "850", "710"]


def test_na_tokens_become_null(spark):
    assert one(spark, T.na_to_null, ["N/A", "", "nan", " ", "x"]) == [None, None, None, " ", "x"]


def test_csv_record_quotes_minimally(spark):
    df = spark.createDataFrame([("a,b", 'say "hi"', None, "plain")], "a string, b string, c string, d string")
    assert df.select(T.csv_record("a", "b", "c", "d")).first()[0] == '"a,b","say ""hi""",,plain'


def test_token_sorted(spark):
    assert one(spark, T.token_sorted, ["Quill  Mara", "b a c"]) == ["Mara Quill", "a b c"]
