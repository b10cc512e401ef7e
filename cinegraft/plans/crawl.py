"""From one crawl to the next: film pages saved as files, the entity table built from them, and the addresses still to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegraft.functions.text import absolute_url, year_in_detail_name, year_in_list_name
from cinegraft.operators.ordering import keep_first
from cinegraft.plans.entities import ENTITY_COLUMNS, conform, film_pages
from cinegraft.plans.pages import detail_page_selection, links_of, valid_pages
from cinegraft.session import kept, output_path
from cinegraft.sources.files import read_pages
from cinegraft.sources.sinks import write_csv, write_page_files
from cinegraft.sources.tables import read_table


def saved_film_entities(pages: DataFrame) -> DataFrame:
    """The entity table of saved film pages (``page_id, name, html``), with ``seq``: one row per ID, from its first page with a title.

    File names are ``SEQ_YYYY_slug.html``, where the year is that of the first list that links the film.
    """
    seq = F.regexp_extract("name", "^[0-9]+", 0).try_cast("long")
    films = film_pages(pages).withColumn("release_year", year_in_detail_name(F.col("name"))).withColumn("seq", seq)
    return conform(keep_first(films, ["ID"], ["seq", "name"]), "seq")


def crawled_film_entities(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Save the film pages that yearly lists lead to, and build table A from the saved files alone.

    Below ``folder``, ``pages`` gets the files, and ``tableA`` a headed CSV in the order in which they were saved.
    """
    folder = folder or output_path(spark, "crawled-films")
    bodies = read_table(spark, root, "detail_pages").select("page_id", "html")
    write_page_files(detail_page_selection(spark, root).join(bodies, "page_id"), f"{folder}/pages")
    films = kept(saved_film_entities(read_pages(spark, f"{folder}/pages")), "crawled-films")
    write_csv(films.orderBy("seq").select(*ENTITY_COLUMNS), f"{folder}/tableA")
    return films.select(*ENTITY_COLUMNS)


def fetch_queue(list_pages: DataFrame, detail_pages: DataFrame, most_attempts: int = 3) -> DataFrame:
    """``kind, url, year, attempts`` of each list page and linked film page that was never fetched with success.

    A fetch failed without a status or with one of 400 or more.  After ``most_attempts`` failures an address is given up.  ``year`` is the
    smallest among the list pages with the address, or linking it.
    """
    succeeded = F.bool_or(F.coalesce(F.col("status") < 400, F.lit(False))).alias("succeeded")
    attempts = F.count("*").alias("attempts")
    year = year_in_list_name(F.col("name"))
    lists = list_pages.groupBy("url").agg(F.min(year).alias("year"), attempts, succeeded).select(F.lit("list").alias("kind"), "*")
    linked = links_of(list_pages, keep=("name", "url")).groupBy(absolute_url("url", "slug").alias("url")).agg(F.min(year).alias("year"))
    fetched = detail_pages.groupBy("url").agg(attempts, succeeded)
    films = linked.join(fetched, "url", "left").select(
        F.lit("detail").alias("kind"), "url", "year", F.coalesce("attempts", F.lit(0)).alias("attempts"), F.coalesce("succeeded", F.lit(False)).alias("succeeded")
    )
    return lists.unionByName(films).where(~F.col("succeeded") & (F.col("attempts") < most_attempts)).drop("succeeded")


def crawl_fetch_queue(spark: SparkSession, root: str) -> DataFrame:
    """Addresses that the next crawl run must fetch."""
    return fetch_queue(read_table(spark, root, "list_pages"), read_table(spark, root, "detail_pages"))


def page_history(detail_pages: DataFrame) -> DataFrame:
    """``url, version, valid_from, valid_to, title, director, runtime_minutes, fetches``: the facts of each page, and when they changed.

    Only valid pages with a title count.  A version starts with the first fetch, or one that differs from the fetch before it; it ends where the
    next one starts.  Page bodies aren't shuffled.
    """
    facts = ["title", "director", "runtime_minutes"]
    pages = detail_pages.select("page_id", "url", "fetched_at")
    by_fetch = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    before = F.lag(F.struct(*facts)).over(by_fetch)
    fetches = film_pages(valid_pages(detail_pages)).select("page_id", *facts).join(pages, "page_id")
    opened = fetches.withColumn("opens", (before.isNull() | ~before.eqNullSafe(F.struct(*facts))).cast("long"))
    versions = opened.withColumn("version", F.sum("opens").over(by_fetch)).groupBy("url", "version").agg(
        F.min("fetched_at").alias("valid_from"), *(F.min_by(fact, F.struct("fetched_at", "page_id")).alias(fact) for fact in facts), F.count("*").alias("fetches")
    )
    ends = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return versions.select("url", "version", "valid_from", ends.alias("valid_to"), *facts, "fetches")


def film_page_history(spark: SparkSession, root: str) -> DataFrame:
    """How the facts on each film's page changed from fetch to fetch."""
    return page_history(read_table(spark, root, "detail_pages"))
