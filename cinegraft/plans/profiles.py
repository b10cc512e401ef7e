"""Profiles, null reports and histograms of the entity tables and the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegraft.functions.text import DUMP_NULL, finite_number, is_blank_or_na
from cinegraft.operators.histogram import histogram
from cinegraft.operators.profiling import approx_profile, null_report as null_report_of, profile
from cinegraft.plans.catalogue import CATALOGUE_FIELDS
from cinegraft.plans.entities import ENTITY_COLUMNS, RAW_ENTITY_COLUMNS, entities_from_detail_pages
from cinegraft.session import kept, output_path
from cinegraft.sources.sinks import write_csv
from cinegraft.sources.tables import read_table

REVIEW_TEXT_COLUMNS = ["movie", "release", "tomatometer", "critic", "publication", "review_text"]


def entity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of table A's eight attributes."""
    return profile(read_table(spark, root, "wiki_films"), RAW_ENTITY_COLUMNS)


def write_entity_profile(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The profile of table A, also written as CSV."""
    out = kept(entity_profile(spark, root), "profile")
    write_csv(out.coalesce(1), path or output_path(spark, "profile"))  # one row per attribute
    return out


def page_entity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the table A built from detail pages."""
    a = entities_from_detail_pages(read_table(spark, root, "detail_pages"))
    return profile(a, ENTITY_COLUMNS)


def review_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the review feed's text columns, every row counted."""
    return profile(read_table(spark, root, "reviews"), REVIEW_TEXT_COLUMNS)


def approx_review_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-pass review profile with approximate distinct counts."""
    return approx_profile(read_table(spark, root, "reviews"), REVIEW_TEXT_COLUMNS)


def catalogue_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the catalogue's nine fields, one row per line_no, '\\N' as missing."""
    lines = read_table(spark, root, "catalogue").dropDuplicates(["line_no"])
    return profile(lines, CATALOGUE_FIELDS, extra_missing=[DUMP_NULL])


def null_report(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of missing values per column of tables A and B."""
    return null_report_of(
        {"A": read_table(spark, root, "wiki_films"), "B": read_table(spark, root, "list_films")},
        RAW_ENTITY_COLUMNS,
    )


# ---------------------------------------------------------------- histograms


def _numbers(df: DataFrame, column: str, **tags) -> DataFrame:
    return df.select(*[F.lit(v).alias(k) for k, v in tags.items()], finite_number(F.col(column)).alias("value"))


def runtime_histogram(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Twenty equal-width bins of table A's numeric running times."""
    values = _numbers(read_table(spark, root, "wiki_films"), "runtime_minutes")
    return histogram(values, "value", [], bins).select("bin", "lo", "hi", "count")


def release_year_histograms(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Release-year histograms of A and B, each on its own edges."""
    values = _numbers(read_table(spark, root, "wiki_films"), "release_year", series="A").unionByName(
        _numbers(read_table(spark, root, "list_films"), "release_year", series="B"))
    return histogram(values, "value", ["series"], bins)


def shared_edge_histograms(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Release-year and running-time histograms of A and B on edges shared by both tables."""
    a = read_table(spark, root, "wiki_films")
    b = read_table(spark, root, "list_films")
    values = None
    for attr in ("release_year", "runtime_minutes"):
        for series, df in (("A", a), ("B", b)):
            part = _numbers(df, attr, attribute=attr, series=series)
            values = part if values is None else values.unionByName(part)
    both = spark.range(1).select(
        F.explode(F.array(F.lit("release_year"), F.lit("runtime_minutes"))).alias("attribute"), F.array(F.lit("A"), F.lit("B")).alias("series")
    ).withColumn("series", F.explode("series"))
    return histogram(values, "value", ["attribute", "series"], bins, edges_by=["attribute"], expected=both)


def histogram_or_lengths(spark: SparkSession, root: str, bins: int = 20) -> DataFrame:
    """Running-time bins of table A or, when no running time parses, title-length bins.

    Both candidate series are built; a one-row flag (any parsable running time)
    chooses between them inside the plan, so no value reaches the Spark driver.
    """
    a = read_table(spark, root, "wiki_films")
    runtimes = _numbers(a, "runtime_minutes", series="runtime_minutes").where(F.col("value").isNotNull())
    lengths = a.where(~is_blank_or_na(F.col("title"))).select(
        F.lit("title_length").alias("series"), F.length("title").cast("double").alias("value"))
    flag = runtimes.agg((F.count(F.lit(1)) > 0).alias("_has_runtime"))
    chosen = (
        runtimes.unionByName(lengths).crossJoin(F.broadcast(flag))
        .where(F.col("_has_runtime") == (F.col("series") == "runtime_minutes"))
        .drop("_has_runtime")
    )
    return histogram(chosen, "value", ["series"], bins)
