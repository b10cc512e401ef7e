"""Film entity tables A and B.

Table A comes either from its exported CSV (read as text, ``wiki_films``) or
from stored detail pages; table B from the wikitables of yearly list pages.
All share the entity schema below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegraft.functions.text import (
    csv_record,
    duration_minutes,
    finite_number,
    integral_number,
    key_in_detail_name,
    na_to_null,
    squish,
    year_in_detail_name,
    year_in_list_name,
)
from cinegraft.operators import html as H
from cinegraft.operators.ordering import assign_ids, keep_first
from cinegraft.plans.pages import infobox_value, valid_pages
from cinegraft.session import kept, new_run, output_path, output_root
from cinegraft.sources.sinks import write_csv, write_single_text
from cinegraft.sources.tables import read_table

ENTITY_COLUMNS = [
    "ID", "title", "release_year", "genre", "director",
    "runtime_minutes", "imdb_rating", "rotten_tomatoes_score",
]
ENTITY_SCHEMA = (
    "ID string, title string, release_year int, genre string, director string, "
    "runtime_minutes int, imdb_rating double, rotten_tomatoes_score int"
)
# text columns of the exported table A, in file order
RAW_ENTITY_COLUMNS = [
    "id", "title", "release_year", "genre", "director",
    "runtime_minutes", "imdb_rating", "rotten_tomatoes_score",
]


def conform(df: DataFrame, *keep: str, genre: str = "Horror", **values: Column) -> DataFrame:
    """The entity schema from ``values`` and the columns that ``df`` has, with a constant genre and NULL for what is missing, and the columns ``keep``."""
    given = {name: F.col(name) for name in df.columns} | values
    given.setdefault("genre", F.lit(genre))
    types = dict(c.split(" ") for c in ENTITY_SCHEMA.split(", "))
    return df.select(*(given.get(name, F.lit(None)).cast(types[name]).alias(name) for name in ENTITY_COLUMNS), *keep)


# ---------------------------------------------------------------- table A from its CSV


def typed_entities(films: DataFrame) -> DataFrame:
    """Typed table A: NA tokens become NULL; numbers parsed from trimmed text."""
    return films.select(
        "line_no",
        na_to_null(F.col("id")).alias("ID"),
        na_to_null(F.col("title")).alias("title"),
        integral_number(na_to_null(F.col("release_year"))).alias("release_year"),
        na_to_null(F.col("genre")).alias("genre"),
        na_to_null(F.col("director")).alias("director"),
        integral_number(na_to_null(F.col("runtime_minutes"))).alias("runtime_minutes"),
        finite_number(na_to_null(F.col("imdb_rating"))).alias("imdb_rating"),
        integral_number(na_to_null(F.col("rotten_tomatoes_score"))).alias("rotten_tomatoes_score"),
    )


def typed_entity_read(spark: SparkSession, root: str) -> DataFrame:
    """Table A's text export read into the typed entity schema."""
    return typed_entities(read_table(spark, root, "wiki_films"))


def dedup_films(films: DataFrame) -> DataFrame:
    """One row per non-null id: the one with the smallest line_no, fields as stored."""
    cols = ["id", "line_no"] + RAW_ENTITY_COLUMNS[1:]
    kept = keep_first(films.where(F.col("id").isNotNull()).select(*cols), ["id"], [F.col("line_no")])
    return kept.select(*cols)


def wiki_films_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Table A's repeated exports collapsed to the earliest line per id."""
    return dedup_films(read_table(spark, root, "wiki_films"))


def csv_records(films: DataFrame) -> DataFrame:
    """``(record_no, record)`` of the de-duplicated typed table A in line order, header first."""
    kept = dedup_films(films).select("line_no")
    typed = typed_entities(films).join(kept, "line_no", "left_semi")
    rows = assign_ids(typed.select("line_no", csv_record(*ENTITY_COLUMNS).alias("record")),
                      [F.col("line_no")], id_col="record_no", start=1)
    header = films.sparkSession.createDataFrame([(0, ",".join(ENTITY_COLUMNS))], "record_no long, record string")
    return header.unionByName(rows.select("record_no", "record"))


def entity_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The de-duplicated table A as CSV records in line order (record 0 is the header)."""
    return csv_records(read_table(spark, root, "wiki_films"))


def export_entity_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the export as a single UTF-8 CSV file, in a new run below ``path`` that takes the place of earlier ones, and return its records."""
    records = kept(entity_csv_export(spark, root), "records")
    write_single_text(records, new_run(spark, path or f"{output_root(spark)}/table-a-export"), "record_no", "record")
    return records


# ---------------------------------------------------------------- table A from detail pages


def film_pages(pages: DataFrame) -> DataFrame:
    """``page_id, name, ID, title, director, runtime_minutes`` of each page ``(page_id, name, html)`` with a title."""
    parsed = H.extract_detail(pages.select("page_id", "name", "html"), keep=("name",))
    return parsed.select(
        "page_id", "name",
        key_in_detail_name(F.col("name")).alias("ID"),
        F.nullif(squish(F.col("raw_heading")), F.lit("")).alias("title"),
        F.nullif(squish(infobox_value(F.col("infobox"), "directed by")), F.lit("")).alias("director"),
        duration_minutes(squish(infobox_value(F.col("infobox"), "running time"))).alias("runtime_minutes"),
    ).where(F.col("title").isNotNull())


def detail_entities_with_order(detail_pages: DataFrame) -> DataFrame:
    """Entity rows built from valid detail pages, one per ID, plus ``_name`` and
    ``_page_id`` of the page each row came from (its first page by name)."""
    rows = film_pages(valid_pages(detail_pages)).withColumn("release_year", year_in_detail_name(F.col("name")))
    first = keep_first(rows, ["ID"], [F.col("name"), F.col("page_id")])
    return conform(first.withColumnsRenamed({"name": "_name", "page_id": "_page_id"}), "_name", "_page_id")


def entities_from_detail_pages(detail_pages: DataFrame) -> DataFrame:
    """Table A from stored detail pages (see :func:`detail_entities_with_order`)."""
    return detail_entities_with_order(detail_pages).select(*ENTITY_COLUMNS)


def detail_page_entities(spark: SparkSession, root: str) -> DataFrame:
    """Film entity table A built from stored detail pages, one row per id."""
    return entities_from_detail_pages(read_table(spark, root, "detail_pages"))


def detail_entities_first_1000(spark: SparkSession, root: str, limit: int = 1000) -> DataFrame:
    """The bounded build of table A: the first ``limit`` entity rows in page name order."""
    rows = detail_entities_with_order(read_table(spark, root, "detail_pages"))
    return rows.orderBy("_name", "_page_id").limit(limit).select(*ENTITY_COLUMNS)


def write_detail_entities(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write table A as a headed CSV in page name order, empty field for NULL."""
    rows = kept(detail_entities_with_order(read_table(spark, root, "detail_pages")), "table-a")
    write_csv(rows.orderBy("_name", "_page_id").select(*ENTITY_COLUMNS), path or output_path(spark, "table-a"))
    return rows.select(*ENTITY_COLUMNS)


# ---------------------------------------------------------------- table B from list pages


def list_entity_rows(list_pages: DataFrame, row_headers: bool = False) -> DataFrame:
    """Candidate table B rows, before de-duplication:
    ``(page_id, name, table_pos, row_pos, title, director, release_year)``.

    Header positions: the last first-row header containing 'film' or 'title',
    and the last containing 'director'.  Data rows hold a td; their cells are
    the td cells, or with ``row_headers`` all th and td cells (the first row of
    each table excluded), so a leading th no longer shifts the row.  An absent
    or out-of-range title position falls back to cell 0; the director then is
    NULL.  Rows with an empty title are dropped.
    """
    pages = valid_pages(list_pages).where(F.lower(F.col("name")).endswith(".html")).select(
        "page_id", "name", "html")
    raw = H.extract_table_rows(pages, keep=("name",))
    headers = F.transform("raw_headers", lambda h: F.lower(squish(h)))
    idx = F.transform(headers, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

    def last_pos(pred) -> Column:
        return F.array_max(F.transform(F.filter(idx, lambda s: pred(s["h"])), lambda s: s["i"]))

    title_pos = last_pos(lambda h: h.contains("film") | h.contains("title"))
    director_pos = last_pos(lambda h: h.contains("director"))
    if row_headers:
        rows = raw.where((F.size("raw_tds") > 0) & (F.col("row_pos") > 1)).withColumn("_cells", F.col("raw_cells"))
    else:
        rows = raw.where(F.size("raw_tds") > 0).withColumn("_cells", F.col("raw_tds"))
    n = F.size("_cells")
    tp = F.when(title_pos.isNotNull() & (title_pos < n), title_pos).otherwise(F.lit(0))
    dp = F.when(director_pos.isNotNull() & (director_pos < n), director_pos)
    return rows.select(
        "page_id", "name", "table_pos", "row_pos",
        squish(F.get(F.col("_cells"), tp)).alias("title"),
        squish(F.get(F.col("_cells"), dp)).alias("director"),
        year_in_list_name(F.col("name")).alias("release_year"),
    ).where(F.col("title").isNotNull() & (F.col("title") != ""))


LIST_ORDER = ["name", "page_id", "table_pos", "row_pos"]


def first_list_rows(picked: DataFrame) -> DataFrame:
    """One candidate row per (lower-cased title, year), the first in (page name, table, row) order."""
    return keep_first(picked.withColumn("_key", F.lower("title")), ["_key", "release_year"], LIST_ORDER)


def number_list_entities(picked: DataFrame) -> DataFrame:
    """Table B from candidate rows (see :func:`first_list_rows`), numbered ``w000001``... in
    their order; ``_seq`` keeps the number."""
    numbered = assign_ids(first_list_rows(picked), LIST_ORDER, id_col="_seq", start=1)
    return numbered.select(
        F.format_string("w%06d", F.col("_seq")).alias("ID"),
        "title", F.col("release_year").cast("int").alias("release_year"), F.lit("Horror").alias("genre"),
        F.nullif(F.col("director"), F.lit("")).alias("director"),
        F.lit(None).cast("int").alias("runtime_minutes"), F.lit(None).cast("double").alias("imdb_rating"),
        F.lit(None).cast("int").alias("rotten_tomatoes_score"),
        F.col("_seq"),
    )


def list_entities_with_order(list_pages: DataFrame, row_headers: bool = False) -> DataFrame:
    """Table B from the wikitables of valid list pages, with ``_seq`` (see
    :func:`list_entity_rows` and :func:`number_list_entities`)."""
    return number_list_entities(list_entity_rows(list_pages, row_headers))


def entities_from_list_pages(list_pages: DataFrame, row_headers: bool = False) -> DataFrame:
    return list_entities_with_order(list_pages, row_headers).select(*ENTITY_COLUMNS)


def list_page_entities(spark: SparkSession, root: str) -> DataFrame:
    """Film entity table B from the wikitables of yearly list pages."""
    return entities_from_list_pages(read_table(spark, root, "list_pages"))


def list_page_entities_row_headers(spark: SparkSession, root: str) -> DataFrame:
    """Table B where a row's leading th cell counts as a cell."""
    return entities_from_list_pages(read_table(spark, root, "list_pages"), row_headers=True)


def row_count_flag(table_name: str, df: DataFrame, target: int = 1000) -> DataFrame:
    """``(table_name, rows, below_target)``: the count, flagged under ``target``; never fails."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), F.col("rows").cast("long").alias("rows"),
        (F.col("rows") < target).alias("below_target"),
    )


def write_list_entities(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write table B as a headed CSV in id order, with its row count beside it (``<path>-rows``), and return the table."""
    path = path or output_path(spark, "table-b")
    b = kept(list_entities_with_order(read_table(spark, root, "list_pages")), "table-b")
    write_csv(b.orderBy("_seq").select(*ENTITY_COLUMNS), path)
    write_csv(row_count_flag("list_page_entities", b), f"{path}-rows")
    return b.select(*ENTITY_COLUMNS)
