"""Jobs that publish files: what is written equals what they return, and tables may be folders of part files."""

import os

import pytest

from cinegraft.operators.histogram import histogram
from cinegraft.operators.html import parse_document, page_links
from cinegraft.plans import catalogue, entities, pages, profiles
from cinegraft.sources.tables import read_table


@pytest.fixture()
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows(df):
    return sorted(map(str, df.collect()))


def test_ingest_jobs_write_clean_and_quarantined_rows(spark, root, scratch):
    typed = catalogue.write_catalogue(spark, root, f"{scratch}/catalogue")
    assert rows(typed) == rows(catalogue.catalogue_ingest(spark, root)) == rows(spark.read.parquet(f"{scratch}/catalogue/typed"))
    clean = catalogue.write_reviews(spark, root, f"{scratch}/reviews")
    assert clean.count() + spark.read.parquet(f"{scratch}/reviews/quarantine").count() == read_table(spark, root, "reviews").select("review_id").distinct().count()


def test_entity_tables_are_written_as_csv(spark, root, scratch):
    a = entities.write_detail_entities(spark, root, f"{scratch}/a")
    assert spark.read.csv(f"{scratch}/a", header=True, multiLine=True).count() == a.count() > 0
    profile = profiles.write_entity_profile(spark, root, f"{scratch}/profile")
    assert spark.read.csv(f"{scratch}/profile", header=True).count() == profile.count() == 8
    records = entities.export_entity_csv(spark, root, f"{scratch}/export.csv")
    assert records.count() > 1 and os.path.exists(f"{scratch}/export.csv")


def test_page_archives_hold_each_selected_page(spark, root, scratch):
    chosen = pages.store_selected_pages(spark, root, f"{scratch}/selected")
    assert chosen.count() > 0 and os.path.isdir(f"{scratch}/selected")
    assert pages.write_archive(spark, root, f"{scratch}/archive").count() > 0 and os.path.isdir(f"{scratch}/archive")


def test_shared_edges_list_series_without_values(spark):
    values = spark.createDataFrame([("m", "A", 0.0), ("m", "A", 2.0), ("m", "B", None)], "attribute string, series string, value double")
    both = spark.createDataFrame([("m", "A"), ("m", "B")], "attribute string, series string")
    got = histogram(values, "value", ["attribute", "series"], 2, edges_by=["attribute"], expected=both)
    assert {tuple(r) for r in got.collect()} == {("m", "A", 0, 0.0, 1.0, 1), ("m", "A", 1, 1.0, 2.0, 1), ("m", "B", 0, 0.0, 1.0, 0), ("m", "B", 1, 1.0, 2.0, 0)}


def test_odd_markup_loses_no_text():
    # deliberately broken markup, made up for the test
    root = parse_document('<div id="mw-content-text"><![foo[x]><ul><li>5<6 <a href="/wiki/A">A</a></li></ul></div>')
    assert [link[1:] for link in page_links(root)] == [("/wiki/A", "A")]
    item = root.children[0].children[0].children[0]
    assert item.children[0] == "5<6 "


def test_rating_coverage_counts_each_film_once(spark, root):
    got = catalogue.rating_coverage(spark, root).collect()
    assert sum(r.films for r in got) == catalogue.horror_catalogue_index(spark, root).count()
    assert all(r.share == r.rated / r.films and r.decade % 10 == 0 for r in got)


@pytest.mark.parametrize("write, read", [(entities.write_list_entities, entities.list_page_entities), (catalogue.write_enriched, catalogue.catalog_enrichment)])
def test_table_b_is_written_with_its_row_count(spark, root, scratch, write, read):
    b = write(spark, root, f"{scratch}/b")
    assert rows(b) == rows(read(spark, root))
    count = spark.read.csv(f"{scratch}/b-rows", header=True, inferSchema=True).first()
    assert count.rows == b.count() == spark.read.csv(f"{scratch}/b", header=True, multiLine=True, escape='"').count()
    assert count.below_target == (count.rows < 1000)


def test_a_later_run_takes_the_place_of_an_earlier_one(spark, data_dir, scratch):
    import csv

    from cinegraft.session import last_run

    for folder in ("sf0.01", "odd", "sf0.001"):
        records = entities.export_entity_csv(spark, f"{data_dir}/{folder}", f"{scratch}/export").orderBy("record_no").collect()
        files = [f for f in os.listdir(last_run(spark, f"{scratch}/export")) if not f.startswith(("_", "."))]
        assert len(files) == 1
        path = os.path.join(last_run(spark, f"{scratch}/export"), files[0])
        with open(path, encoding="utf-8", newline="") as f:
            assert f.read() == "".join(r.record + "\n" for r in records)
        kept = {r.line_no for r in entities.wiki_films_dedup(spark, f"{data_dir}/{folder}").collect()}
        typed = sorted((r for r in entities.typed_entity_read(spark, f"{data_dir}/{folder}").collect() if r.line_no in kept), key=lambda r: r.line_no)
        with open(path, encoding="utf-8", newline="") as f:
            assert list(csv.reader(f)) == [entities.ENTITY_COLUMNS] + [["" if v is None else str(v) for v in r[1:]] for r in typed]
        pages.write_archive(spark, f"{data_dir}/{folder}", f"{scratch}/archive")
        stored = spark.read.parquet(last_run(spark, f"{scratch}/archive"))
        assert stored.count() == pages.page_archive(spark, f"{data_dir}/{folder}").count()
