"""Catalogue, rating and review feeds: ingest, lookup index, joins and table B by enrichment.

The catalogue and rating dumps arrive as text fields with ``\\N`` as the null
marker; the review feed is a CSV export whose columns are found by header
aliases.  One film draws about a tenth of all reviews, so every job that
joins reviews either reduces them per join key first (map-side partial
aggregation collapses the hot key before the shuffle) or uses
:func:`skew_safe_join`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegraft.functions.text import (
    DUMP_NULL,
    ascii_digits_int,
    digits_only,
    match_key,
    plain_decimal,
    squish,
    year_in_text,
)
from cinegraft.operators.joins import skew_safe_join
from cinegraft.operators.ordering import keep_first, keep_last
from cinegraft.plans.entities import ENTITY_COLUMNS, first_list_rows, list_entity_rows, row_count_flag
from cinegraft.session import kept, output_path
from cinegraft.sources.delimited import resolve_columns
from cinegraft.sources.sinks import write_csv
from cinegraft.sources.tables import read_table

CATALOGUE_FIELDS = [
    "tconst", "title_type", "primary_title", "original_title", "is_adult",
    "start_year", "end_year", "runtime_minutes", "genres",
]

# Header aliases of the review feed, by role; the first one present wins.
REVIEW_ALIASES = {
    "title": ["title", "movie_title", "movie", "name"],
    "release": ["release_date", "releasedate", "release", "release year", "year", "release_year", "date"],
    "score": ["critic_score", "critics_score", "tomatometer", "tomatometer_score", "critics rating",
              "critics_rating", "critic rating"],
}


def _dump_null(c: Column) -> Column:
    return F.when(c != DUMP_NULL, c)


# ---------------------------------------------------------------- catalogue


def complete_line(fields: list[str]) -> Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & F.col(f).isNotNull()
    return cond


def ingest_catalogue(catalogue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantine)``: truncated lines (any field NULL) go to the quarantine
    with their line_no; the rest are typed, one row per line_no."""
    lines = catalogue.dropDuplicates(["line_no"])
    ok = complete_line(CATALOGUE_FIELDS)
    f = {c: _dump_null(F.col(c)) for c in CATALOGUE_FIELDS}
    typed = lines.where(ok).select(
        "line_no",
        f["tconst"].alias("tconst"),
        f["title_type"].alias("title_type"),
        f["primary_title"].alias("primary_title"),
        f["original_title"].alias("original_title"),
        F.when(f["is_adult"] == "1", F.lit(True)).when(f["is_adult"] == "0", F.lit(False)).alias("is_adult"),
        ascii_digits_int(f["start_year"]).alias("start_year"),
        ascii_digits_int(f["end_year"]).alias("end_year"),
        ascii_digits_int(f["runtime_minutes"]).alias("runtime_minutes"),
        F.split(f["genres"], ",").alias("genres"),
    )
    quarantine = lines.where(~ok).select("line_no", "tconst")
    return typed, quarantine


def catalogue_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue dump as a typed table, truncated lines left out."""
    return ingest_catalogue(read_table(spark, root, "catalogue"))[0]


def write_catalogue(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Writes the typed table and the quarantined lines below ``path``; returns the typed table."""
    path = path or output_path(spark, "catalogue")
    typed, quarantine = ingest_catalogue(read_table(spark, root, "catalogue"))
    typed.write.parquet(f"{path}/typed")
    quarantine.write.parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/typed")


def horror_index(catalogue: DataFrame, first_year: int = 1970, last_year: int = 2000,
                 title_type: str = "movie", genre: str = "Horror") -> DataFrame:
    """Lookup of ``genre`` films of ``title_type`` and years ``first_year..last_year`` by
    ``(title_key, year)``: the catalogue line with the smallest line_no per key."""
    year = F.coalesce(ascii_digits_int(F.col("start_year")), F.lit(0))
    rows = (
        catalogue.where(complete_line(CATALOGUE_FIELDS))
        .where(F.col("title_type") == title_type)
        .where((F.col("genres") != "") & (F.col("genres") != DUMP_NULL))
        .where(F.array_contains(F.split(F.col("genres"), ","), genre))
        .where((F.col("primary_title") != "") & (F.col("primary_title") != DUMP_NULL))
        .select(
            "line_no", "tconst", "genres",
            match_key(squish(F.col("primary_title"))).alias("title_key"),
            year.alias("year"),
            ascii_digits_int(F.col("runtime_minutes")).alias("runtime_minutes"),
        )
        .where(F.col("year").between(first_year, last_year) & (F.col("title_key") != ""))
    )
    first = keep_first(rows, ["title_key", "year"], [F.col("line_no")])
    return first.select("title_key", "year", "tconst", "runtime_minutes", "genres")


def horror_catalogue_index(spark: SparkSession, root: str) -> DataFrame:
    """Horror feature films 1970-2000 by normalised title and year."""
    return horror_index(read_table(spark, root, "catalogue"))


def key_collisions(catalogue: DataFrame) -> DataFrame:
    """Match keys that several different primary titles normalise to.

    ``(title_key, titles, years, lines)``: distinct primary titles, distinct
    start-year texts and catalogue lines per key, for keys with more than one
    spelling.  These are the hyphen, punctuation and case variants that the
    title-key lookup treats as one film within a year.
    """
    lines = catalogue.dropDuplicates(["line_no"]).where(complete_line(CATALOGUE_FIELDS))
    keyed = lines.where((F.col("primary_title") != "") & (F.col("primary_title") != DUMP_NULL)).select(
        match_key(squish(F.col("primary_title"))).alias("title_key"), "primary_title", "start_year", "line_no",
    ).where(F.col("title_key") != "")
    return keyed.groupBy("title_key").agg(
        F.count_distinct("primary_title").alias("titles"),
        F.count_distinct("start_year").alias("years"),
        F.count(F.lit(1)).alias("lines"),
    ).where(F.col("titles") > 1)


def catalogue_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue title keys shared by differently spelled titles."""
    return key_collisions(read_table(spark, root, "catalogue"))


# ---------------------------------------------------------------- ratings


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Per tconst the valid line with the largest line_no: ``(tconst, line_no, average_rating, rating)``."""
    valid = ratings.where(
        F.col("tconst").isNotNull() & (F.col("tconst") != "")
        & F.col("average_rating").isNotNull() & (F.col("average_rating") != "")
        & (F.col("average_rating") != DUMP_NULL)
    ).select("tconst", "line_no", "average_rating")
    last = keep_last(valid, ["tconst"], [F.col("line_no")])
    return last.select("tconst", "line_no", "average_rating",
                       plain_decimal(F.col("average_rating")).alias("rating"))


def latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One current rating per title; a later valid line supersedes earlier ones."""
    return current_ratings(read_table(spark, root, "ratings"))


def rated_index(index: DataFrame, ratings: DataFrame) -> DataFrame:
    """Left lookup of the current rating of every index row by tconst."""
    current = current_ratings(ratings).select("tconst", "average_rating", "rating")
    return index.select("title_key", "year", "tconst").join(current, "tconst", "left").select(
        "title_key", "year", "tconst", "average_rating", "rating")


def index_rating_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each horror catalogue film with its current rating (NULL when none is valid)."""
    return rated_index(horror_catalogue_index(spark, root), read_table(spark, root, "ratings"))


# ---------------------------------------------------------------- reviews


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews once per review_id with ``title``, ``title_key``, ``release_year`` and
    ``score_digits`` derived, before quarantine."""
    once = reviews.dropDuplicates(["review_id"])
    title = squish(F.col("movie"))
    return once.select(
        "review_id", "line_no",
        title.alias("title"),
        match_key(title).alias("title_key"),
        year_in_text(squish(F.col("release"))).alias("release_year"),
        F.nullif(digits_only(squish(F.col("tomatometer"))), F.lit("")).alias("score_digits"),
        "published_at", "ingested_at",
    )


def usable_review() -> Column:
    return (
        F.col("title").isNotNull() & (F.col("title") != "")
        & F.col("title_key").isNotNull() & (F.col("title_key") != "")
        & F.col("release_year").isNotNull()
    )


def ingest_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: unusable reviews (no title, empty key or no year) are quarantined."""
    cleaned = clean_reviews(reviews)
    return cleaned.where(usable_review()), cleaned.where(~usable_review()).select("review_id", "line_no")


def review_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The critic review feed, de-duplicated and cleaned, unusable reviews left out."""
    return ingest_reviews(read_table(spark, root, "reviews"))[0]


def write_reviews(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Writes the clean review table and the quarantined reviews below ``path``; returns the clean table."""
    path = path or output_path(spark, "reviews")
    clean, quarantine = ingest_reviews(read_table(spark, root, "reviews"))
    clean.write.parquet(f"{path}/clean")
    quarantine.write.parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/clean")


def link_reviews(reviews: DataFrame, index: DataFrame) -> DataFrame:
    """``(review_id, title_key, year, tconst)`` for every review naming an index film."""
    once = reviews.dropDuplicates(["review_id"]).select(
        "review_id",
        match_key(squish(F.col("movie"))).alias("title_key"),
        year_in_text(F.col("release")).alias("year"),
    ).where((F.col("title_key") != "") & F.col("year").isNotNull())
    keys = index.select("title_key", "year", "tconst")
    return skew_safe_join(once, keys, ["title_key", "year"]).select("review_id", "title_key", "year", "tconst")


def title_load(reviews: DataFrame) -> DataFrame:
    """Reviews per (title_key, year) with their share of all usable reviews.

    Shows how concentrated the feed is on single films before a join on that
    key; counting is a partial aggregate, so the hot film is summed map-side.
    """
    usable = clean_reviews(reviews).where(usable_review())
    per_key = usable.groupBy("title_key", "release_year").agg(F.count(F.lit(1)).alias("reviews"))
    total = usable.agg(F.count(F.lit(1)).alias("_total"))
    return per_key.crossJoin(F.broadcast(total)).select(  # one-row total
        "title_key", F.col("release_year").alias("year"), "reviews",
        (F.col("reviews") / F.col("_total")).alias("share"),
    )


def review_title_load(spark: SparkSession, root: str) -> DataFrame:
    """How the review feed spreads over films: reviews and share per title key and year."""
    return title_load(read_table(spark, root, "reviews"))


def review_title_join(spark: SparkSession, root: str) -> DataFrame:
    """Every review linked to the horror catalogue film it names."""
    return link_reviews(read_table(spark, root, "reviews"), horror_catalogue_index(spark, root))


def enrich(reviews: DataFrame, index: DataFrame, ratings: DataFrame,
           first_year: int = 1970, last_year: int = 2000) -> DataFrame:
    """Table B by enrichment: per tconst, the first (by line_no) review naming it,
    with the catalogue runtime, the current rating and the critic score digits.

    Fails before reading data when the feed lacks a title, release or score column.
    Reviews are reduced to their first row per (title_key, year) before the
    join, so the hot film costs one row per map task, not a tenth of the feed.
    """
    feed = resolve_columns(reviews, REVIEW_ALIASES | {"line_no": ["line_no"], "review_id": ["review_id"]})
    title = squish(F.coalesce(F.col("title"), F.lit("")))
    keyed = feed.select(
        "line_no", "review_id",
        title.alias("title"),
        F.coalesce(year_in_text(squish(F.col("release"))), F.lit(0)).alias("year"),
        squish(F.col("score")).alias("score"),
    ).withColumn("title_key", match_key(F.col("title"))).where(
        F.col("year").between(first_year, last_year) & (F.col("title_key") != "")
    )
    first_per_key = keep_first(keyed, ["title_key", "year"], [F.col("line_no"), F.col("review_id")])
    matched = first_per_key.join(index.select("title_key", "year", "tconst", "runtime_minutes"),
                                 ["title_key", "year"])
    per_film = keep_first(matched, ["tconst"], [F.col("line_no"), F.col("review_id")])
    rating = current_ratings(ratings).select("tconst", "rating")
    return per_film.join(rating, "tconst", "left").select(
        F.col("tconst").alias("ID"),
        "title",
        F.col("year").cast("int").alias("release_year"),
        F.lit("Horror").alias("genre"),
        F.lit(None).cast("string").alias("director"),
        F.col("runtime_minutes").cast("int").alias("runtime_minutes"),
        F.col("rating").alias("imdb_rating"),
        F.nullif(digits_only(F.col("score")), F.lit("")).try_cast("int").alias("rotten_tomatoes_score"),
        F.col("line_no").alias("_line_no"),
    )


def catalog_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Table B built by joining critic reviews to horror catalogue films."""
    return enrich(
        read_table(spark, root, "reviews"), horror_catalogue_index(spark, root),
        read_table(spark, root, "ratings"),
    ).select(*ENTITY_COLUMNS)


def write_enriched(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the enriched table B as a headed CSV in review order, with its row count beside it (``<path>-rows``), and return the table."""
    path = path or output_path(spark, "enriched-films")
    b = kept(enrich(read_table(spark, root, "reviews"), horror_catalogue_index(spark, root), read_table(spark, root, "ratings")), "enriched-films")
    write_csv(b.orderBy("_line_no").select(*ENTITY_COLUMNS), path)
    write_csv(row_count_flag("catalog_enrichment", b), f"{path}-rows")
    return b.select(*ENTITY_COLUMNS)


def rating_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Films of the horror index per decade, and the share of them with a numeric current rating."""
    rated = latest_ratings(spark, root).select("tconst", F.col("rating").isNotNull().alias("has"))
    films = horror_catalogue_index(spark, root).select("tconst", "year").join(rated, "tconst", "left")
    counts = films.groupBy((F.floor(F.col("year") / 10) * 10).cast("int").alias("decade")).agg(
        F.count(F.lit(1)).alias("films"), F.count_if(F.coalesce("has", F.lit(False))).alias("rated"))
    return counts.withColumn("share", F.col("rated") / F.col("films"))


def row_count_check(spark: SparkSession, root: str, target: int = 1000) -> DataFrame:
    """Row counts of both builds of table B, flagged under ``target``; never fails."""
    listed = first_list_rows(list_entity_rows(read_table(spark, root, "list_pages")))  # counting needs no numbers
    return row_count_flag("list_page_entities", listed, target).unionByName(
        row_count_flag("catalog_enrichment", catalog_enrichment(spark, root), target))
