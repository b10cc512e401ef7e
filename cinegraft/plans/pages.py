"""Jobs over stored web pages: validation, link/heading/infobox/table extraction,
crawl selection, crawl frontier, crawl report and the page archive.

Pages are rows ``(page_id, name, url, status, html)``.  Cheap checks (status,
markers) run as Spark expressions before any page reaches Python; only the
selected columns of valid pages are handed to the HTML tokeniser, and every
later step (cleaning, filtering, de-duplication, numbering) is relational.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegraft.functions.text import (
    duration_minutes,
    key_in_detail_name,
    slug_of_href,
    squish,
    year_in_detail_name,
    year_in_list_name,
)
from cinegraft.operators import html as H
from cinegraft.operators.ordering import assign_ids, keep_first
from cinegraft.session import kept, new_run, output_path, output_root
from cinegraft.sources.sinks import write_page_archive
from cinegraft.sources.tables import read_table

INFOBOX_MARKER = 'class="infobox'


def is_valid_page(status: Column | None = None, html: Column | None = None) -> Column:
    """A usable response: status 200 and a body whose lower-cased text holds '<html'."""
    status = F.col("status") if status is None else status
    html = F.col("html") if html is None else html
    return F.coalesce((status == 200) & F.lower(html).contains("<html"), F.lit(False))


def valid_pages(pages: DataFrame) -> DataFrame:
    """Usable responses; the plain conjunction lets ``status = 200`` reach the Parquet scan."""
    return pages.where((F.col("status") == 200) & F.lower(F.col("html")).contains("<html"))


def url_slug(url: Column) -> Column:
    """The text of a URL after its first '/wiki/' (NULL when absent)."""
    return F.get(F.split(url, "/wiki/", 2), 1)


# ---------------------------------------------------------------- validation and names


def with_reason(pages: DataFrame, source: str, needs_infobox: bool) -> DataFrame:
    """``pages`` plus ``source`` and ``reason``: the first failed check, NULL when valid."""
    reason = (
        F.when(F.col("status").isNull(), F.lit("no_response"))
        .when(F.col("status") != 200, F.lit("http_status"))
        .when(F.col("html").isNull() | ~F.lower(F.col("html")).contains("<html"), F.lit("not_html"))
    )
    if needs_infobox:
        reason = reason.when(~F.col("html").contains(INFOBOX_MARKER), F.lit("no_infobox"))
    return pages.withColumn("source", F.lit(source)).withColumn("reason", reason)


def validate_pages(detail: DataFrame, listing: DataFrame) -> DataFrame:
    """``(source, page_id, valid, reason)``: the first failed check per page."""
    out = with_reason(detail, "detail", True).unionByName(with_reason(listing, "list", False), allowMissingColumns=True)
    return out.select("source", "page_id", F.col("reason").isNull().alias("valid"), "reason")


def page_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every stored detail and list page, valid or with the first failed check."""
    return validate_pages(read_table(spark, root, "detail_pages"), read_table(spark, root, "list_pages"))


def write_validated_pages(spark: SparkSession, root: str, clean_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Write valid pages to a clean table and failed ones, with their reason, to a quarantine table; return every page's verdict.

    The reason is computed on the page rows themselves, so no page body is shuffled."""
    pages = with_reason(read_table(spark, root, "detail_pages"), "detail", True).unionByName(
        with_reason(read_table(spark, root, "list_pages"), "list", False), allowMissingColumns=True)
    pages.where(F.col("reason").isNull()).drop("reason").write.parquet(clean_path or output_path(spark, "clean-pages"))
    pages.where(F.col("reason").isNotNull()).write.parquet(quarantine_path or output_path(spark, "quarantined-pages"))
    return page_validation(spark, root)


def page_name_fields(spark: SparkSession, root: str) -> DataFrame:
    """Year and entity key carried by page file names, for detail and list pages."""
    detail = read_table(spark, root, "detail_pages").select(
        F.lit("detail").alias("source"), "page_id",
        year_in_detail_name(F.col("name")).alias("year"),
        key_in_detail_name(F.col("name")).alias("page_key"),
    )
    listing = read_table(spark, root, "list_pages").select(
        F.lit("list").alias("source"), "page_id",
        year_in_list_name(F.col("name")).alias("year"),
        F.lit(None).cast("string").alias("page_key"),
    )
    return detail.unionByName(listing)


# ---------------------------------------------------------------- detail pages


def headings(detail_pages: DataFrame) -> DataFrame:
    """``(page_id, heading)`` of valid pages: first h1#firstHeading, squished, NULL if empty."""
    raw = H.extract_headings(valid_pages(detail_pages))
    return raw.select("page_id", F.nullif(squish(F.col("raw_heading")), F.lit("")).alias("heading"))


def page_headings(spark: SparkSession, root: str) -> DataFrame:
    """Main heading text of each valid detail page."""
    return headings(read_table(spark, root, "detail_pages"))


def infobox_rows(detail_pages: DataFrame) -> DataFrame:
    """``(page_id, pos, label, value)`` from the first infobox table of valid pages."""
    raw = H.extract_infobox(valid_pages(detail_pages))
    return raw.select("page_id", "pos", squish(F.col("raw_label")).alias("label"),
                      squish(F.col("raw_value")).alias("value"))


def infobox_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Label and value rows of the first infobox of each valid detail page."""
    return infobox_rows(read_table(spark, root, "detail_pages"))


def infobox_value(infobox: Column, label: str) -> Column:
    """Raw value of the first infobox row whose squished label equals ``label`` ignoring case."""
    hit = F.filter(infobox, lambda r: F.lower(squish(r["raw_label"])) == label.lower())
    return F.get(hit, 0)["raw_value"]


def runtime_minutes(detail_pages: DataFrame) -> DataFrame:
    """``(page_id, runtime_text, minutes)`` for valid pages with a 'running time' row.

    The first matching row is picked from each page's own infobox array, so no
    aggregation (and no shuffle) is needed."""
    parsed = H.extract_detail(valid_pages(detail_pages).select("page_id", "html"))
    raw = infobox_value(F.col("infobox"), "running time")
    return parsed.where(raw.isNotNull()).select(
        "page_id", squish(raw).alias("runtime_text"), duration_minutes(squish(raw)).alias("minutes"))


def infobox_runtime_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Running-time text of each valid detail page's infobox, parsed into minutes."""
    return runtime_minutes(read_table(spark, root, "detail_pages"))


# ---------------------------------------------------------------- list pages: tables and links


def wikitable_rows_of(list_pages: DataFrame) -> DataFrame:
    """Rows holding a td of every wikitable of valid pages (see :func:`html.table_rows`)."""
    raw = H.extract_table_rows(valid_pages(list_pages))
    return (
        raw.where(F.size("raw_tds") > 0)
        .select(
            "page_id", "table_pos", "row_pos",
            F.transform("raw_headers", squish).alias("headers"),
            F.transform("raw_tds", squish).alias("cells"),
            "lead_th",
        )
    )


def wikitable_rows(spark: SparkSession, root: str) -> DataFrame:
    """Header lists and data-row cell lists of every wikitable of valid list pages."""
    return wikitable_rows_of(read_table(spark, root, "list_pages"))


def links_of(list_pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Article links of valid pages: ``(page_id, pos, scope_rank, href, text, slug, *keep)``.

    Anchors under a wikitable come before anchors under a list; kept when the
    href starts with '/wiki/', holds no ':' and the squished text is longer
    than one character; a repeated href keeps its first place in the page.
    ``keep`` names page columns carried along (constant per page).
    """
    keep = tuple(keep)
    raw = H.extract_links(valid_pages(list_pages), keep)
    kept = (
        raw.withColumn("text", squish(F.col("raw_text")))
        .where(F.col("href").startswith("/wiki/") & ~F.col("href").contains(":") & (F.length("text") > 1))
    )
    first = keep_first(kept.select("page_id", "href", "scope_rank", "anchor_pos", "text", *keep),
                       ["page_id", "href"], [F.col("scope_rank"), F.col("anchor_pos")])
    # links of one page are bounded by its size, so a per-page window is safe
    w = Window.partitionBy("page_id").orderBy("scope_rank", "anchor_pos")
    return first.select(
        "page_id", F.row_number().over(w).cast("int").alias("pos"), "scope_rank", "href", "text",
        slug_of_href(F.col("href")).alias("slug"), *keep,
    )


def page_link_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Filtered, de-duplicated article links of each valid list page, with slugs."""
    return links_of(read_table(spark, root, "list_pages"))


def _placed_links(list_pages: DataFrame) -> DataFrame:
    """Links with the place order ``(year, name, page_id, pos)`` of their list page."""
    return links_of(list_pages, keep=("name",)).withColumn("year", year_in_list_name(F.col("name")))


def _place_order(year: Column) -> list[Column]:
    # a page without a year in its name sorts after every dated page
    return [F.coalesce(year, F.lit(1 << 30)), F.col("name"), F.col("page_id"), F.col("pos")]


def unseen(list_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Linked slugs that no stored detail page has fetched, with their first linking place."""
    placed = _placed_links(list_pages)
    first = keep_first(placed.select("slug", "year", "name", "page_id", "pos"), ["slug"],
                       _place_order(F.col("year")))
    visited = detail_pages.select(url_slug(F.col("url")).alias("slug")).where(F.col("slug").isNotNull())
    return first.join(visited, "slug", "left_anti").select(
        "slug", F.col("year").alias("first_year"), F.col("page_id").alias("first_page_id"),
        F.col("pos").alias("first_pos"),
    )


def unseen_links(spark: SparkSession, root: str) -> DataFrame:
    """Crawl frontier: linked article slugs not fetched by any stored detail page."""
    return unseen(read_table(spark, root, "list_pages"), read_table(spark, root, "detail_pages"))


def accepted_pages(list_pages: DataFrame, detail_pages: DataFrame,
                   first_year: int = 1990, last_year: int = 2020) -> DataFrame:
    """Accepted detail pages: ``(slug, year, name, tried_page_id, pos, page_id)``.

    List pages of years ``first_year..last_year`` are visited in (year, name)
    order; each slug is tried once, at its first place, against its fetch
    (the detail page with the smallest page_id whose URL names the slug), and
    accepted when that fetch is a 200 response holding the infobox marker.
    The year credited is that of the first list page linking the film.
    """
    placed = _placed_links(list_pages).where(F.col("year").between(first_year, last_year))
    tried = keep_first(placed.select("slug", "year", "name", "page_id", "pos"), ["slug"],
                       _place_order(F.col("year")))
    # the acceptance test runs before the per-slug reduction, so no page body is shuffled
    fetches = keep_first(
        detail_pages.select(
            url_slug(F.col("url")).alias("slug"), "page_id",
            F.coalesce((F.col("status") == 200) & F.col("html").contains(INFOBOX_MARKER), F.lit(False)).alias("ok"),
        ).where(F.col("slug").isNotNull()),
        ["slug"], [F.col("page_id")],
    )
    return (
        tried.select("slug", "year", "name", F.col("page_id").alias("tried_page_id"), "pos")
        .join(fetches, "slug")
        .where(F.col("ok"))
        .drop("ok")
    )


def select_detail_pages(list_pages: DataFrame, detail_pages: DataFrame,
                        first_year: int = 1990, last_year: int = 2020) -> DataFrame:
    """The accepted pages (see :func:`accepted_pages`), numbered in crawl order:
    ``(seq, year, slug, page_id, file_name, tried_page_id)``."""
    accepted = accepted_pages(list_pages, detail_pages, first_year, last_year)
    numbered = assign_ids(accepted, [F.col("year"), F.col("name"), F.col("tried_page_id"), F.col("pos")],
                          id_col="seq", start=1)
    return numbered.select(
        "seq", "year", "slug", "page_id",
        F.format_string("%05d_%d_%s.html", F.col("seq"), F.col("year"), F.col("slug")).alias("file_name"),
        "tried_page_id",
    )


def detail_page_selection(spark: SparkSession, root: str) -> DataFrame:
    """Stored detail pages reached from list pages of 1990-2020, numbered in crawl order."""
    return select_detail_pages(read_table(spark, root, "list_pages"),
                               read_table(spark, root, "detail_pages")).drop("tried_page_id")


def store_selected_pages(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    """Store each accepted page's html under its file name, partitioned by year."""
    detail = read_table(spark, root, "detail_pages")
    chosen = kept(detail_page_selection(spark, root), "selection")
    stored = chosen.join(detail.select("page_id", "html"), "page_id")
    write_page_archive(stored.select("year", "page_id", "file_name", "html"), archive_path or output_path(spark, "selected-pages"))
    return chosen


def crawl_summary(list_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Per list page: usable or not, candidate links, and detail pages credited to it."""
    candidates = links_of(list_pages).groupBy("page_id").agg(F.count(F.lit(1)).alias("candidate_links"))
    accepted = (
        accepted_pages(list_pages, detail_pages)
        .groupBy(F.col("tried_page_id").alias("page_id")).agg(F.count(F.lit(1)).alias("accepted_pages"))
    )
    return (
        list_pages.select("page_id", year_in_list_name(F.col("name")).alias("year"),
                          is_valid_page().alias("ok"))
        .join(candidates, "page_id", "left").join(accepted, "page_id", "left")
        .select(
            "page_id", "year", "ok",
            F.coalesce("candidate_links", F.lit(0)).cast("long").alias("candidate_links"),
            F.coalesce("accepted_pages", F.lit(0)).cast("long").alias("accepted_pages"),
        )
    )


def crawl_report(spark: SparkSession, root: str) -> DataFrame:
    """Per list page: usable, candidate links, and accepted detail pages credited to it."""
    return crawl_summary(read_table(spark, root, "list_pages"), read_table(spark, root, "detail_pages"))


# ---------------------------------------------------------------- archive


def archive_index(detail_pages: DataFrame) -> DataFrame:
    """``(page_id, year, file_name, html_bytes)`` of valid detail pages."""
    return valid_pages(detail_pages).select(
        "page_id", year_in_detail_name(F.col("name")).alias("year"), F.col("name").alias("file_name"),
        F.octet_length("html").cast("long").alias("html_bytes"),
    )


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Index of the page archive: one row per valid detail page."""
    return archive_index(read_table(spark, root, "detail_pages"))


def write_archive(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    """Store valid detail pages partitioned by name year, in a new run below ``archive_path`` that takes
    the place of earlier ones, and return the index of what was written."""
    pages = valid_pages(read_table(spark, root, "detail_pages")).select(
        "page_id", year_in_detail_name(F.col("name")).alias("year"), F.col("name").alias("file_name"), "html",
    )
    write_page_archive(pages, new_run(spark, archive_path or f"{output_root(spark)}/page-archive"))
    return page_archive(spark, root)
