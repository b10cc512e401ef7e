"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, sf_dir)`` and returns the documents that it keeps, with their columns; the last one returns
packed pieces.  Each result is stored before the next stage reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegraft.llm import line_dedup, mixing, near_dedup, packing, quality_model
from cinegraft.llm.queries import tokenizer_file, trusted_documents
from cinegraft.llm.tables import sized, stored, stored_result
from cinegraft.sources.tables import read_table


def _keyed(docs: DataFrame, name: str) -> DataFrame:
    """``row, doc``: each row of ``docs`` under a number of its own, as ids can be null or repeat."""
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)


def _only(keyed: DataFrame, kept: Callable[[], DataFrame], name: str) -> DataFrame:
    """The documents whose ``row`` is in what ``kept`` returns."""
    return keyed.join(sized(stored_result(lambda: kept().select("row"), name), 16), "row", "left_semi").select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text."""
    keyed = _keyed(docs, "quality-rows")
    trusted = keyed.select("row", "doc.doc_id").join(trusted_documents(spark, sf_dir), "doc_id", "left_semi").select(F.col("row").alias("doc_id"))

    def good() -> DataFrame:
        judged = quality_model.classify_quality(keyed.select(F.col("row").alias("doc_id"), "doc.lang", "doc.text"), trusted)
        return judged.filter("kept").select(F.col("doc_id").alias("row"))

    return _only(keyed, good, "good-quality")


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one.  A document that only repeats others goes."""
    shorter = line_dedup.remove_repeated_lines(docs).filter(r"removed is null or doc.text rlike '[^\\x20\\x09-\\x0D]'")
    rows = shorter.select("doc.*")
    return rows.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else rows


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the least id."""
    keyed = _keyed(docs, "group-rows")

    def first_of_each() -> DataFrame:
        groups = near_dedup.near_duplicates(keyed.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
        least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("least")
        return groups.join(keyed.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(least).select("least.row")

    return _only(keyed, first_of_each, "distinct")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for."""
    return mixing.mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its sequence and place there."""
    return packing.pack_pieces(packing.token_pieces(docs.select("doc_id", "text"), tokenizer_file()))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", new_lines),
    ("near-duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
