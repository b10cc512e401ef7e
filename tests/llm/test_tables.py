"""Intermediate tables."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from cinegraft.llm.tables import SHUFFLES_GO, stored, stored_result
from cinegraft.session import checkpoint_root


def shuffled(spark):
    """All shuffle files of the session."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {path for folder in folders for path in Path(folder.getPath()).rglob("shuffle_*")}


def test_nothing_shuffled_stays_once_a_table_is_stored(spark):
    before, setting = shuffled(spark), spark.conf.get(SHUFFLES_GO)
    table = stored(spark.range(10_000).groupBy((F.col("id") % 5000).alias("k")).count(), "counts")
    end = time.time() + 20
    while (left := shuffled(spark) - before) and time.time() < end:
        time.sleep(0.1)
    assert not left
    assert table.filter("count = 2").count() == 5000
    assert spark.conf.get(SHUFFLES_GO) == setting


def test_only_the_result_stays_of_tables_stored_on_the_way(spark):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("cinegraft-*"))
    outside = stored(spark.range(10), "outside")

    def make():
        inner = stored_result(lambda: stored(outside.filter("id > 2"), "first").filter("id > 4"), "second")
        return stored(inner, "third").join(outside, "id")

    result = stored_result(make, "result")
    assert sorted(r.id for r in result.collect()) == [5, 6, 7, 8, 9]
    assert outside.count() == 10
    assert {path.name.split("-")[1] for path in set(root.glob("cinegraft-*")) - before} == {"outside", "result"}
