"""Readers for the raw file formats the pipeline starts from: headed CSV exports,
tab-separated dumps with ``\\N`` nulls, and folders of saved HTML pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegraft.functions.text import DUMP_NULL, NA_TOKENS, strip_ws


def read_csv_strings(spark: SparkSession, path: str, na_values: Sequence[str] | None = NA_TOKENS) -> DataFrame:
    """A headed CSV with every column as text; empty fields and ``na_values`` become NULL.

    Quoted fields may hold commas, doubled quotes and line breaks.  Values are
    not trimmed.
    """
    df = (
        spark.read.option("header", True).option("quote", '"').option("escape", '"')
        .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).option("inferSchema", False)
        .csv(path)
    )
    tokens = list(na_values or [])
    return df.select(*[
        F.when((F.col(f"`{c}`") != "") & ~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c)
        for c in df.columns
    ])


def read_csv_typed(spark: SparkSession, path: str, schema: str | None = None,
                   na_values: Sequence[str] | None = NA_TOKENS) -> DataFrame:
    """A headed CSV with NA tokens as NULL and typed columns.

    With ``schema`` (DDL) each column is ``try_cast`` from its trimmed text.
    Without it, one aggregate over the file chooses per column: long when every
    present value is an integer, double when every one is a number, else string.
    """
    text = read_csv_strings(spark, path, na_values)
    if schema is not None:
        fields = [f.split(" ", 1) for f in schema.split(", ")]
        return text.select(*[
            (F.col(f"`{name}`") if typ.strip() == "string" else strip_ws(F.col(f"`{name}`")).try_cast(typ)).alias(name)
            for name, typ in fields
        ])
    integer = r"^[+-]?[0-9]+$"
    number = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    checks = []
    for c in text.columns:
        t = strip_ws(F.col(f"`{c}`"))
        checks += [F.bool_and(F.coalesce(t.rlike(integer), F.lit(True))).alias(f"{c}__int"),
                   F.bool_and(F.coalesce(t.rlike(number), F.lit(True))).alias(f"{c}__num")]
    kinds = text.agg(*checks).first()
    cols = []
    for c in text.columns:
        t = strip_ws(F.col(f"`{c}`"))
        if kinds[f"{c}__int"]:
            cols.append(t.try_cast("long").alias(c))
        elif kinds[f"{c}__num"]:
            cols.append(t.try_cast("double").alias(c))
        else:
            cols.append(F.col(f"`{c}`").alias(c))
    return text.select(*cols)


def in_file_order(rows: DataFrame, name: str = "line_no") -> DataFrame:
    """``rows`` just read from files, with a number that grows from row to row of each file."""
    return rows.withColumn(name, F.monotonically_increasing_id())


def read_tsv(spark: SparkSession, path: str, columns: Sequence[str] | None = None, header: bool = True,
             min_fields: int | None = None, null: str | None = DUMP_NULL, line_no: bool = False) -> DataFrame:
    """A tab-separated dump (plain or gzipped): no quoting, ``null`` (``\\N``) as NULL.

    ``line_no`` adds a column of that name, which grows from line to line of each file.

    Lines with fewer than ``min_fields`` fields are dropped (by default the
    width of ``columns``); longer lines keep their first fields.  With
    ``header`` the first line of each file names the columns unless
    ``columns`` is given, and is skipped.  Gzipped files do not split, so the
    result is repartitioned after the read.
    """
    lines = spark.read.text(path)
    if header:
        first = lines.limit(1).collect()
        names = list(columns) if columns else (first[0]["value"].split("\t") if first else [])
        head_line = first[0]["value"] if first else None
        if head_line is not None:
            lines = lines.where(F.col("value") != head_line)
    else:
        if not columns:
            raise ValueError("columns are required without a header")
        names = list(columns)
    need = len(names) if min_fields is None else min_fields
    parts = F.split(F.col("value"), "\t")
    rows = in_file_order(lines).where(F.size(parts) >= need).select(parts.alias("_p"), "line_no")
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_parts).select(*[
        (F.get(F.col("_p"), i) if null is None else F.nullif(F.get(F.col("_p"), i), F.lit(null))).alias(n) for i, n in enumerate(names)
    ], *(["line_no"] if line_no else []))


def read_pages(spark: SparkSession, path: str, pattern: str = "*.[hH][tT][mM][lL]") -> DataFrame:
    """A folder of saved pages, one document per file: ``(page_id, name, url, status, html)``.

    ``name`` is the file name, and ``page_id`` a hash of it, so that a file has the same id
    in every run.  Stored files were accepted responses, so ``status`` is 200.  Bytes that
    are not valid UTF-8 are replaced.
    """
    docs = spark.read.option("pathGlobFilter", pattern).text(path, wholetext=True)
    # Spark gives the name as part of an address
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return docs.select(
        F.xxhash64(name).alias("page_id"),
        name.alias("name"),
        F.col("_metadata.file_path").alias("url"),
        F.lit(200).alias("status"),
        F.col("value").alias("html"),
    )


def seed_urls(spark: SparkSession, first: int, last: int, template: str) -> DataFrame:
    """One list-page URL per key of the inclusive range, ``template`` holding one ``%d``."""
    return spark.range(first, last + 1).select(
        F.col("id").cast("int").alias("key"), F.format_string(template, F.col("id")).alias("url"))
