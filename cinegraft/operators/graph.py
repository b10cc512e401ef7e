"""Directed link graphs: edges from adjacency rows, degrees and PageRank.

PageRank runs one Spark job per round.  The table of values is written at the end of every
round to a round folder, which both cuts the lineage and lets a stopped run resume from its
last finished round.  The greatest change of the round is collected with ``observe`` during that write.

Edges carry ``damping / outdeg(src)`` and are dealt out by ``src`` once.  Each round joins them to the values on ``src``;
adaptive execution broadcasts the values if their measured size is small, and otherwise only the values move.
Contributions are summed per node with map-side partial aggregation, so a hub with a huge
in-degree is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cinegraft.session import scratch_path

VALUE_SCHEMA = "node string, x double"


def edges_from_rows(rows: DataFrame, fields: str = "fields") -> DataFrame:
    """Distinct ``(src, dst)``: the first field of each row is the parent, every
    later field a child.  Repeated edges collapse; self-loops stay."""
    f = F.col(fields)
    return (
        rows.where(F.size(f) >= 2)
        .select(F.get(f, 0).alias("src"), F.explode(F.slice(f, 2, F.size(f) - 1)).alias("dst"))
        .distinct()
    )


def vertices_from_rows(rows: DataFrame, edges: DataFrame, fields: str = "fields") -> DataFrame:
    """Every parent (also a childless one) and every child, once."""
    parents = rows.where(F.size(F.col(fields)) >= 1).select(F.get(F.col(fields), 0).alias("node"))
    return parents.unionByName(edges.select(F.col("dst").alias("node"))).distinct()


def degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, out_degree, in_degree, dangling)`` over distinct edges."""
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    ends = (
        vertices.select("node", none.alias("out"), none.alias("in"))
        .unionByName(edges.select(F.col("src").alias("node"), one.alias("out"), none.alias("in")))
        .unionByName(edges.select(F.col("dst").alias("node"), none.alias("out"), one.alias("in")))
    )
    return ends.groupBy("node").agg(F.sum("out").alias("out_degree"), F.sum("in").alias("in_degree")).withColumn("dangling", F.col("out_degree") == 0)


def _round_path(state: str, rnd: int) -> str:
    return f"{state}/round={rnd:06d}"


def _last_round(spark, state: str) -> int | None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(state)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    done = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("round=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return max(done) if done else None


def placed_by_source(edges: DataFrame) -> DataFrame:
    """``edges`` dealt out by ``src`` once and kept there, so that a join on ``src`` moves only the other side."""
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.repartition(partitions, "src").persist()


def given_values(weighted: DataFrame, values: DataFrame) -> DataFrame:
    """``node, part``: what each edge (``src, dst, w``) gives to its end."""
    return weighted.join(values.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), (F.col("x") * F.col("w")).alias("part"))


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 5e-4,
             max_iter: int = 500, state_path: str | None = None) -> DataFrame:
    """PageRank ``(node, rank)`` with dangling mass spread over all N vertices.

    Iterates ``x(v) = 1 + d sum x(u)/outdeg(u)`` from 1 until no node changes by more than
    ``tol``, then divides by the sum of all values.  That gives the same ranks as adding
    each round's dangling mass, as it only scales them.  ``state_path`` keeps every round; a new call
    with the same path resumes after the last finished one.  Raises if ``max_iter`` rounds aren't enough.
    """
    spark = vertices.sparkSession
    state = state_path or scratch_path(spark, "pagerank")
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    weighted = placed_by_source(edges.join(outdeg, "src").select("src", "dst", (F.lit(damping) / F.col("n")).alias("w")))

    last = _last_round(spark, state)
    if last is None:
        vertices.select("node", F.lit(1.0).alias("x")).distinct().write.mode("overwrite").parquet(_round_path(state, 0))
        last = 0
    values = spark.read.schema(VALUE_SCHEMA).parquet(_round_path(state, last))
    for rnd in range(last + 1, max_iter + 1):
        given = given_values(weighted, values).withColumn("old", F.lit(None).cast("double"))
        own = values.select("node", F.lit(1.0).alias("part"), F.col("x").alias("old"))
        nxt = given.unionByName(own).groupBy("node").agg(F.sum("part").alias("x"), F.max("old").alias("old"))
        seen = Observation(f"pagerank_{rnd}")
        nxt.observe(seen, F.max(F.abs(F.col("x") - F.col("old"))).alias("change")).drop("old") \
            .write.mode("overwrite").parquet(_round_path(state, rnd))
        values = spark.read.schema(VALUE_SCHEMA).parquet(_round_path(state, rnd))
        if (seen.get["change"] or 0.0) <= tol:
            break
    else:
        raise RuntimeError(f"PageRank didn't converge in {max_iter} rounds; {state} keeps them")
    weighted.unpersist()
    total = values.agg(F.sum("x")).first()[0]
    return values.select("node", (F.col("x") / F.lit(total)).alias("rank"))
