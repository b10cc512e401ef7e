"""Row filters and column selection on small made-up rows."""

import pytest

from cinegraft.operators.filters import keep_matching, keep_not_null, keep_present, keep_tagged, select_columns


def rows(spark):
    return spark.createDataFrame([
        ("t1", "movie", 1984, "Drama,Horror", 91.0),
        ("t2", "short", 1990, "Horror", float("nan")),
        ("t3", "movie", 2001, "horror, Horror", None),
        ("\\N", "movie", 1970, "", 80.0),
    ], "id string, kind string, year int, genres string, runtime double")


def test_select_columns(spark):
    assert select_columns(rows(spark), ["year", "id"]).columns == ["year", "id"]
    assert select_columns(rows(spark), ["year", "nope"], required=False).columns == ["year"]
    with pytest.raises(ValueError):
        select_columns(rows(spark), ["nope"])


def test_filters(spark):
    df = rows(spark)
    assert sorted(r.id for r in keep_not_null(df, "runtime").collect()) == ["\\N", "t1"]
    assert sorted(r.id for r in keep_present(df, ["id", "genres"]).collect()) == ["t1", "t2", "t3"]
    got = keep_matching(df, {"kind": "movie"}, {"year": (1970, 2000)})
    assert sorted(r.id for r in got.collect()) == ["\\N", "t1"]
    assert sorted(r.id for r in keep_tagged(df, "genres", "Horror").collect()) == ["t1", "t2"]


def test_conform_to_entity_schema(spark):
    from pyspark.sql import functions as F

    from cinegraft.plans.entities import ENTITY_SCHEMA, conform

    df = spark.createDataFrame([("t1", "Salt Door", "1984")], "id string, t string, y string")
    out = conform(df, ID=F.col("id"), title=F.col("t"), release_year=F.col("y"))
    assert out.schema.simpleString() == "struct<" + ",".join(
        f.replace(" ", ":") for f in ENTITY_SCHEMA.split(", ")) + ">"
    assert tuple(out.first()) == ("t1", "Salt Door", 1984, "Horror", None, None, None, None)
