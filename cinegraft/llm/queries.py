"""The corpus jobs over a folder of tables: each reads whole tables and returns its operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinegraft.llm import filter_audit, license_scan, line_dedup, mixing, near_dedup, outliers, packing, quality_model, secret_scan, simhash, top_scores, url_rules
from cinegraft.llm.tables import stored
from cinegraft.sources.tables import read_table


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    sizes = read_table(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.plan_mix(stored(sizes, "sizes"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of documents that reviewers found good and not toxic."""
    return read_table(spark, root, "labels").filter("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's perplexity under a model of trusted text, and whether it is kept."""
    return quality_model.classify_quality(read_table(spark, root, "documents"), trusted_documents(spark, root))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document; a document stands for a repository, and its source for the owner."""
    docs = read_table(spark, root, "documents").select("doc_id", F.col("doc_id").alias("repository"), F.col("source").alias("owner"), "text")
    found = secret_scan.scan_secrets(docs)
    fixed = F.filter("spans", lambda s: s["kind"] != "token")
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names."""
    return license_scan.scan_licenses(read_table(spark, root, "documents").select("doc_id", "text"))


def quality_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document, and whether rules and its distance from others keep it."""
    return outliers.judge_quality(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance", "lang", "source"
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled page's url is allowed or blocked, and by which rule."""
    rules = [
        url_rules.place_rule("allow", "com", "/"),
        url_rules.place_rule("block", "example.com", "/en/"),
        url_rules.place_rule("allow", "www.example.com", "/en/"),
        url_rules.place_rule("block", "net", "/es/"),
        url_rules.place_rule("block", "net", "/fr/"),
        *(url_rules.word_rule("block", *words) for words in url_rules.UNWANTED),
    ]
    judged = url_rules.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules)
    placed = F.col("rule").contains("/")
    return judged.select("page.page_id", "host", "path", F.when(placed, F.col("rule")).alias("rule"), "verdict", F.when(~placed, F.col("rule")).alias("words"))


def line_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines that repeat an earlier one, and the numbers of those lines."""
    shorter = line_dedup.remove_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return shorter.select("doc.doc_id", F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"), F.array_sort("removed").alias("removed"), "doc.text")


def best_matches(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return top_scores.top_scores(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's pieces go in sequences of 1024 tokens, with a checksum of their ids."""
    pieces = packing.token_pieces(read_table(spark, root, "documents").select("doc_id", "text"), tokenizer_file(), capacity=1024)
    sums = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return packing.pack_pieces(sums, capacity=1024)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes in each language, for every order in which they can run."""
    reviewed = read_table(spark, root, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = filter_audit.text_failures(read_table(spark, root, "documents").select("doc_id", F.col("lang").alias("part"), "text"))
    return filter_audit.audit_orders(failures.join(reviewed, "doc_id", "left"), names="ABCDE")


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of those with nearly the same one."""
    return simhash.simhash_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
