"""Saved page files, the table built from them, and the queue of the next crawl; pages and addresses are made up here."""

import os

import pytest

from cinegraft.plans import crawl, entities, pages
from cinegraft.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_entity_table_comes_from_the_saved_files(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    got = {r.ID: r for r in crawl.crawled_film_entities(spark, root, f"{scratch}/{folder}").collect()}
    chosen = {r.page_id: r for r in pages.detail_page_selection(spark, root).collect()}
    assert sorted(os.listdir(f"{scratch}/{folder}/pages")) == sorted(r.file_name for r in chosen.values())
    # the same pages under their own names give the same titles, directors and running times
    detail = read_table(spark, root, "detail_pages")
    own = {r.page_id: r for r in entities.film_pages(detail.where(detail.page_id.isin(list(chosen)))).collect()}
    want = {}
    for c in sorted(chosen.values(), key=lambda c: c.seq):
        if c.page_id in own:
            o = own[c.page_id]
            want.setdefault(c.slug.replace(".html", ""), (o.title, c.year, "Horror", o.director, o.runtime_minutes, None, None))
    assert {k: tuple(r)[1:] for k, r in got.items()} == want and want
    assert spark.read.csv(f"{scratch}/{folder}/tableA", header=True, multiLine=True).count() == len(got)


def test_only_failed_and_new_addresses_are_fetched_again(spark):
    def body(*slugs):
        return "<html><div id='mw-content-text'><ul>" + "".join(f"<li><a href='/wiki/{s}'>Film {s}</a></li>" for s in slugs) + "</ul></div></html>"

    one, two = "https://one.example", "http://two.example:80"
    lists = spark.createDataFrame([
        (1, "list_1991_1.html", f"{one}/wiki/L1", 200, body("New_film", "Failed_twice", "Given_up", "Moved", "Fetched")),
        (2, "list_1985_2.html", f"{two}/wiki/L2?x=1", 200, body("New_film", "Fetched")),
        (3, "list.html", f"{one}/wiki/L1", 500, None), (4, "list_1980_4.html", f"{one}/L3", None, None), (5, "list_1979_5.html", f"{one}/L3", 404, None),
        *((6 + k, "list_1970_6.html", f"{one}/L4", 503, None) for k in range(3)),
    ], "page_id long, name string, url string, status int, html string")
    fetches = {"Failed_twice": [404, None], "Given_up": [500, 404, None], "Moved": [301], "Fetched": [500, 200], "fetched": [200]}
    detail = spark.createDataFrame([(f"{one}/wiki/{slug}", status) for slug, found in fetches.items() for status in found], "url string, status int")
    assert sorted(map(tuple, crawl.fetch_queue(lists, detail).collect())) == [
        ("detail", f"{two}/wiki/Fetched", 1985, 0), ("detail", f"{two}/wiki/New_film", 1985, 0),
        ("detail", f"{one}/wiki/Failed_twice", 1991, 2), ("detail", f"{one}/wiki/New_film", 1991, 0),
        ("list", f"{one}/L3", 1979, 2),
    ]


def list_page(*slugs):
    return "<html><div id='mw-content-text'><ul>" + "".join(f"<li><a href='/wiki/{s}'>Film {s}</a></li>" for s in slugs) + "</ul></div></html>"


def test_unseen_links_and_the_crawl_report(spark):
    lists = spark.createDataFrame([
        (1, "list_1992_1.html", 200, list_page("Late", "Both", "Bad")), (2, "list_1991_2.html", 200, list_page("Both", "Never")),
        (3, "list_1993_3.html", 404, list_page("Late")), (4, "list_1960_4.html", 200, list_page("Late", "Old")),
    ], "page_id long, name string, status int, html string")
    box = f"<html>{pages.INFOBOX_MARKER}</html>"
    detail = spark.createDataFrame([
        (10, "https://x.example/wiki/Both", 200, box), (11, "https://x.example/wiki/Late", 200, box), (12, "https://x.example/wiki/Bad", 500, box),
        (13, "https://x.example/wiki/Bad", 200, box), (14, "https://x.example/wiki/Old", 200, box),
    ], "page_id long, url string, status int, html string")
    assert [tuple(r)[:3] for r in pages.unseen(lists, detail).collect()] == [("Never", 1991, 2)]
    report = {r.page_id: tuple(r)[1:] for r in pages.crawl_summary(lists, detail).collect()}
    # a film counts for the first list that links it, and only its first fetch is tried
    assert report == {1: (1992, True, 3, 1), 2: (1991, True, 2, 1), 3: (1993, False, 0, 0), 4: (1960, True, 2, 0)}


def test_the_bounded_build_takes_the_first_names(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = entities.detail_entities_with_order(read_table(spark, root, "detail_pages")).collect()
    want = [r.ID for r in sorted(rows, key=lambda r: (r._name, r._page_id))[:3]]
    assert len(want) == 3 and [r.ID for r in entities.detail_entities_first_1000(spark, root, limit=3).collect()] == want


def test_a_feed_without_a_needed_column_is_refused(spark):
    from cinegraft.sources.delimited import resolve_columns

    feed = spark.createDataFrame([("a", "b")], "` Title ` string, other string")
    assert resolve_columns(feed, {"title": ["name", "title"]}).columns == ["title"]
    with pytest.raises(ValueError, match="score"):
        resolve_columns(feed, {"title": ["title"], "score": ["tomatometer"]})


def test_page_versions_follow_the_facts(spark):
    from datetime import datetime

    def page(title, director="Ada Voss"):
        return f"<html><h1 id='firstHeading'>{title}</h1><table class='infobox'><tr><th>Directed by</th><td>{director}</td></tr></table></html>"

    at = [datetime(2025, 1, d) for d in range(1, 10)]
    a, b = "https://x.example/wiki/A", "https://x.example/wiki/a"
    rows = [
        (1, a, at[0], 200, page("One")), (2, a, at[2], 200, page("One")), (3, a, at[1], 500, page("Gone")), (4, a, at[3], 200, page("one")), (5, a, at[3], 200, page("One")),
        (6, a, at[5], 200, page("One", "")), (7, a, at[4], 200, page("One")), (8, a, at[6], 200, page("")), (9, a, at[7], 200, page("One", " ")), (10, b, at[0], 200, page("One")),
    ]
    pages_df = spark.createDataFrame([(i, "0001_1990_A.html", u, t, s, h) for i, u, t, s, h in rows], "page_id long, name string, url string, fetched_at timestamp, status int, html string")
    got = sorted((r.url, r.version, r.valid_from, r.valid_to, r.title, r.director, r.fetches) for r in crawl.page_history(pages_df).collect())
    assert got == [
        (a, 1, at[0], at[3], "One", "Ada Voss", 2), (a, 2, at[3], at[3], "one", "Ada Voss", 1), (a, 3, at[3], at[5], "One", "Ada Voss", 2), (a, 4, at[5], None, "One", None, 2),
        (b, 1, at[0], None, "One", "Ada Voss", 1),
    ]
