"""Column profiling: missing shares, inferred attribute types, text lengths, null reports.

The exact profile is two aggregations over an unpivoted ``(attribute, value)``
table: first per distinct value (which compresses repeats map-side and gives
exact distinct counts), then per attribute.  The approximate profile is a single
global aggregate with HyperLogLog distinct counts and no shuffle of values.

Type rule, over present values (not null, empty, an NA token or white space only),
first hit wins:

1. none present: ``Unknown (all missing)``;
2. every lower-cased, untrimmed value is one of true/false/0/1/yes/no: ``boolean``;
3. the share whose trimmed text is a number is above 0.90: ``numeric``;
4. distinct values / present values is below 0.20: ``categorical``;
5. otherwise ``textual`` (the only type that reports lengths).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinegraft.functions.text import PADDED_NUMBER_OR_INF, is_blank_or_na, is_na

BOOLEAN_WORDS = ["true", "false", "0", "1", "yes", "no"]

PROFILE_SCHEMA = (
    "attribute string, missing_fraction string, missing_percent double, type string, "
    "avg_len double, min_len int, max_len int"
)


def _attribute_list(spark, attributes: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(a, i) for i, a in enumerate(attributes)], "attribute string, _ord int")


def _unpivot(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
        for a in attributes
    ])).alias("_kv")).select("_kv.attribute", "_kv.value")


def _type_and_lengths(present: Column, bool_all: Column, numeric: Column, distinct: Column,
                      len_sum: Column, len_min: Column, len_max: Column, approx_ratio_band=None):
    numeric_share = numeric / present
    ratio = distinct / present
    typ = (
        F.when(present == 0, F.lit("Unknown (all missing)"))
        .when(bool_all, F.lit("boolean"))
        .when(numeric_share > F.lit(0.90), F.lit("numeric"))
        .when(ratio < F.lit(0.20), F.lit("categorical"))
        .otherwise(F.lit("textual"))
    )
    textual = typ == "textual"
    return (
        typ.alias("type"),
        F.when(textual, F.round(len_sum / present, 2)).alias("avg_len"),
        F.when(textual, len_min).cast("int").alias("min_len"),
        F.when(textual, len_max).cast("int").alias("max_len"),
    )


def profile(df: DataFrame, attributes: Sequence[str], extra_missing: Sequence[str] | None = None) -> DataFrame:
    """One exact profile row per attribute, in the given order."""
    spark = df.sparkSession
    attributes = list(attributes)
    kv = _unpivot(df, attributes)
    missing = is_blank_or_na(F.col("value"), list(extra_missing or []))
    # a digest stands for each longer value, so that no text is shuffled to count distinct ones
    digest = F.when(F.length("value") > 32, F.sha2("value", 256)).otherwise(F.col("value"))
    per_value = kv.select(
        "attribute", digest.alias("digest"),
        missing.alias("missing"),
        F.lower(F.col("value")).isin(BOOLEAN_WORDS).alias("is_bool"),
        F.col("value").rlike(PADDED_NUMBER_OR_INF).alias("is_num"),
        F.length("value").alias("len"),
    ).groupBy("attribute", "digest", "missing", "is_bool", "is_num", "len").agg(F.count(F.lit(1)).alias("cnt"))
    present = ~F.col("missing")
    stats = per_value.groupBy("attribute").agg(
        F.sum("cnt").alias("n"),
        F.sum(F.when(F.col("missing"), F.col("cnt")).otherwise(0)).alias("m"),
        F.sum(F.when(present, F.col("cnt")).otherwise(0)).alias("present"),
        F.count_if(present).alias("distinct"),
        F.coalesce(F.bool_and(F.when(present, F.col("is_bool"))), F.lit(False)).alias("bool_all"),
        F.sum(F.when(present & F.col("is_num"), F.col("cnt")).otherwise(0)).alias("numeric"),
        F.sum(F.when(present, F.col("len") * F.col("cnt"))).alias("len_sum"),
        F.min(F.when(present, F.col("len"))).alias("len_min"),
        F.max(F.when(present, F.col("len"))).alias("len_max"),
    )
    return _finish(_attribute_list(spark, attributes).join(stats, "attribute", "left"))


def _finish(stats: DataFrame) -> DataFrame:
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    m = F.coalesce(F.col("m"), F.lit(0)).cast("long")
    present = F.coalesce(F.col("present"), F.lit(0))
    return stats.orderBy("_ord").select(
        "attribute",
        F.format_string("%d/%d", m, n).alias("missing_fraction"),
        F.when(n == 0, F.lit(0.0)).otherwise(F.round(F.lit(100.0) * m / n, 2)).alias("missing_percent"),
        *_type_and_lengths(present, F.coalesce(F.col("bool_all"), F.lit(False)), F.col("numeric"),
                           F.col("distinct"), F.col("len_sum"), F.col("len_min"), F.col("len_max")),
    )


def profile_sketches(df: DataFrame, attributes: Sequence[str], extra_missing: Sequence[str] | None = None, precision: int = 14) -> DataFrame:
    """What a profile of ``df`` needs, in one row per attribute: exact counters, and a sketch of its distinct values.

    One pass over the rows; partial aggregates (a few per task) are all that crosses the network.  The result can be
    stored, and :func:`merged_sketches` adds up those of several tables.  ``precision`` is the logarithm of the sketch's size.
    """
    v = F.col("value")
    present = _unpivot(df, list(attributes)).select("attribute", F.when(~is_blank_or_na(v, list(extra_missing or [])), v).alias("present"))
    p = F.col("present")
    return present.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(p.isNull()).alias("m"),
        F.count(p).alias("present"),
        F.bool_and(F.lower(p).isin(BOOLEAN_WORDS)).alias("bool_all"),
        F.count_if(p.rlike(PADDED_NUMBER_OR_INF)).alias("numeric"),
        F.sum(F.length(p)).alias("len_sum"),
        F.min(F.length(p)).alias("len_min"),
        F.max(F.length(p)).alias("len_max"),
        F.hll_sketch_agg(p, F.lit(precision)).alias("values"),
    )


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """One row per attribute from the sketches of several tables, as if their rows had been in one."""
    sums = [F.sum(c).alias(c) for c in ("n", "m", "present", "numeric", "len_sum")]
    return sketches.groupBy("attribute").agg(
        *sums, F.bool_and("bool_all").alias("bool_all"), F.min("len_min").alias("len_min"), F.max("len_max").alias("len_max"),
        F.hll_union_agg("values").alias("values"),
    )


def sketched_profile(sketches: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """The profile that sketches (one row per attribute) stand for.

    Counts and lengths are exact and distinct counts are estimated, to about 1% with the default precision, so only the
    categorical/textual cut can move.
    """
    stats = sketches.withColumn("distinct", F.hll_sketch_estimate("values"))
    return _finish(_attribute_list(sketches.sparkSession, list(attributes)).join(stats, "attribute", "left"))


def approx_profile(df: DataFrame, attributes: Sequence[str], extra_missing: Sequence[str] | None = None) -> DataFrame:
    """The profile without the shuffle of values, in one pass (see :func:`sketched_profile`)."""
    return sketched_profile(profile_sketches(df, attributes, extra_missing), attributes)


def null_report(tables: dict[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """Percentage of missing values (null, empty or an NA token) per table and column.

    White-space-only text is not missing here.  A table without rows gives NULL.
    """
    out = None
    for name, df in tables.items():
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(is_na(F.col(c))).alias(c) for c in columns],
        )
        part = agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing"), F.lit(i).alias("_ord"))
            for i, c in enumerate(columns)
        ])).alias("s"), "_rows").select(
            F.lit(name).alias("table_name"), "s.column_name",
            F.try_divide(F.lit(100.0) * F.col("s.missing"), F.col("_rows")).alias("null_percent"),
        )
        out = part if out is None else out.unionByName(part)
    return out
