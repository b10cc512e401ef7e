"""Table B straight from downloaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinegraft.plans.catalogue import CATALOGUE_FIELDS, enrich, horror_index
from cinegraft.plans.entities import ENTITY_COLUMNS, row_count_flag
from cinegraft.session import kept
from cinegraft.sources.delimited import resolve_columns
from cinegraft.sources.files import in_file_order, read_csv_strings, read_tsv
from cinegraft.sources.sinks import write_csv


def enrich_dumps(spark: SparkSession, reviews: str, catalogue: str, ratings: str, path: str) -> DataFrame:
    """Table B from a headed review CSV and tab-separated catalogue and rating dumps, plain or gzipped.

    Columns are found by their headers, in any case and order; a missing one is an error before any data is read.  Catalogue lines with fewer
    fields than the header and rating lines with fewer than two are left out.  The place of a line in its file decides which of
    several comes first or last.  ``path`` gets the table as a headed CSV, and ``<path>-rows`` its row count.
    """
    films = resolve_columns(read_tsv(spark, catalogue, null=None, line_no=True), {name: [name.replace("_", ""), name] for name in [*CATALOGUE_FIELDS, "line_no"]})
    rated = read_tsv(spark, ratings, columns=["tconst", "average_rating"], null=None, line_no=True)
    feed = in_file_order(read_csv_strings(spark, reviews, na_values=None))
    b = kept(enrich(in_file_order(feed, "review_id"), horror_index(films), rated), "dump-films")
    write_csv(b.orderBy("_line_no").select(*ENTITY_COLUMNS), path)
    write_csv(row_count_flag("films from dumps", b), f"{path}-rows")
    return b.select(*ENTITY_COLUMNS)
