"""Link-graph jobs: edges from the ragged adjacency file, vertex degrees and PageRank,
and the graph of list pages and the film articles they link."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegraft.operators.graph import degrees, edges_from_rows, pagerank, vertices_from_rows
from cinegraft.plans.pages import links_of, valid_pages
from cinegraft.sources.delimited import adjacency_fields
from cinegraft.sources.tables import read_table


def adjacency_rows(lines: DataFrame) -> DataFrame:
    return lines.select(adjacency_fields(F.col("line")).alias("fields")).where(F.size("fields") > 0)


def link_graph(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(vertices, edges)`` of the adjacency file."""
    rows = adjacency_rows(read_table(spark, root, "link_lines"))
    edges = edges_from_rows(rows)
    return vertices_from_rows(rows, edges), edges


def adjacency_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct directed edges of the ragged adjacency lines."""
    return link_graph(spark, root)[1]


def link_graph_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex with its distinct in- and out-degree and whether it is dangling."""
    vertices, edges = link_graph(spark, root)
    return degrees(vertices, edges)


def link_pagerank(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """PageRank (damping 0.85, dangling mass spread evenly) of every node of the link graph."""
    vertices, edges = link_graph(spark, root)
    return pagerank(vertices, edges, state_path=state_path)


def approx_link_pagerank(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """A cheaper PageRank that stops early: each node's error stays a fraction of 1/N,
    so heavy nodes (rank of 10/N and more) are within a few percent."""
    vertices, edges = link_graph(spark, root)
    return pagerank(vertices, edges, tol=0.05, state_path=state_path)


def list_link_graph(list_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices ``page:<name>`` for valid list pages and ``film:<slug>`` for linked
    slugs; one edge per distinct (page, slug)."""
    pages = valid_pages(list_pages).select(F.concat(F.lit("page:"), F.col("name")).alias("src"))
    edges = links_of(list_pages, keep=("name",)).select(
        F.concat(F.lit("page:"), F.col("name")).alias("src"), F.concat(F.lit("film:"), F.col("slug")).alias("dst"),
    ).distinct()
    vertices = pages.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))).distinct()
    return vertices, edges


def list_link_pagerank(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """PageRank of list pages and the film articles they link."""
    vertices, edges = list_link_graph(read_table(spark, root, "list_pages"))
    return pagerank(vertices, edges, state_path=state_path)
