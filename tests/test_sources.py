"""Readers and writers of the raw file formats, by round trips through a scratch folder."""

import gzip
import os
from cinegraft.operators.schema import align_schemas, concat_ordered
from cinegraft.sources.files import read_csv_typed, read_pages, read_tsv, seed_urls


def test_csv_typed_inference_and_schema(spark, scratch):
    with open(f"{scratch}/t.csv", "w", encoding="utf-8") as fh:
        fh.write("id,score,name\n1, 7.5,a\n2,NA,b\n3,8,\n")
    typed = read_csv_typed(spark, f"{scratch}/t.csv")
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["bigint", "double", "string"]
    assert sorted(tuple(r) for r in typed.collect()) == [(1, 7.5, "a"), (2, None, "b"), (3, 8.0, None)]
    given = read_csv_typed(spark, f"{scratch}/t.csv", "id int, score double, name string")
    assert given.schema.simpleString() == "struct<id:int,score:double,name:string>"


def test_tsv_dump_nulls_and_short_lines(spark, scratch):
    path = f"{scratch}/dump.tsv.gz"  # a made-up dump with a null marker, a short and a long line
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("tconst\taverageRating\tnumVotes\ntt1\t6.5\t10\ntt2\t\\N\t3\ntt3\t7.0\ntt4\t5.0\t1\textra\n")
    got = sorted(tuple(r) for r in read_tsv(spark, path).collect())
    assert got == [("tt1", "6.5", "10"), ("tt2", None, "3"), ("tt4", "5.0", "1")]
    two = sorted(tuple(r) for r in read_tsv(spark, path, columns=["tconst", "avg"], min_fields=2).collect())
    assert two == [("tt1", "6.5"), ("tt2", None), ("tt3", "7.0"), ("tt4", "5.0")]


def test_read_pages_folder(spark, scratch):
    folder = f"{scratch}/pages"
    os.makedirs(folder)
    for name, text in [("00001_1990_A.html", "<html>a</html>"), ("list_1991.HTML", "<html>b</html>"),
                       ("notes.txt", "skip")]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = sorted((r.name, r.status, r.html) for r in read_pages(spark, folder).collect())
    assert got == [("00001_1990_A.html", 200, "<html>a</html>"), ("list_1991.HTML", 200, "<html>b</html>")]


def test_seed_urls(spark):
    got = [r.url for r in seed_urls(spark, 1990, 1992, "https://example.org/wiki/List_%d").orderBy("key").collect()]
    assert got == ["https://example.org/wiki/List_1990", "https://example.org/wiki/List_1991",
                   "https://example.org/wiki/List_1992"]


def test_align_and_concat(spark):
    a = spark.createDataFrame([(1, "x")], "id long, b string")
    b = spark.createDataFrame([(2, 3.0)], "id long, a double")
    wa, wb = align_schemas(a, b)
    assert wa.columns == wb.columns == ["a", "b", "id"]
    both = concat_ordered(wa, wb)
    assert sorted((r.id, r.source_rank) for r in both.collect()) == [(1, 1), (2, 2)]
