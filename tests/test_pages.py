"""HTML extraction jobs on small invented pages, including broken markup."""

import io

from pyspark.sql import functions as F

from cinegraft.plans import entities, pages

# All pages below are made up for these tests.
DETAIL = """<html><h1 id="firstHeading"><i>Salt Door</i> (film)</h1>
<table class="infobox wide">
<tr><th>DIRECTED&nbsp;BY</th><td><a>Mara Quill</a><br><a>Ivo Penn</a></td></tr>
<tr><th>Running time</th><td>91 minutes<sup>[1]</sup></td></tr>
</table></html>"""

# deliberately broken markup, made up for this test: unclosed cells and rows,
# a script and a comment that a browser would repair or skip
BROKEN = """<HTML><script>var h1 = "<h1 id='firstHeading'>no</h1>";</script><!-- <h1>no</h1> -->
<h1 id="firstHeading">  Late   Frost </h1>
<table class="vevent infobox"><tr><th>Directed  by<td>Ivo Penn<tr><th>Running time<td>1h 30m</table></HTML>"""

LISTING = """<html><div id="mw-content-text">
<ul><li><a href="/wiki/Salt_Door#Plot">Plot</a></li><li><a href="/wiki/Help:Index">Help</a></li>
<li><a href="/wiki/Q">Q</a></li></ul>
<table class="wikitable">
<tr><th>Title</th><th>Director</th><th>Cast</th></tr>
<tr><td><a href="/wiki/Salt_Door">Salt Door</a></td><td>Mara Quill</td><td>Ada Voss</td></tr>
<tr><td>SALT DOOR</td><td>Someone Else</td><td>Ada Voss</td></tr>
<tr><th>Late Frost</th><td>Ivo Penn</td><td>Bo Lind</td></tr>
</table></div></html>"""

PAGE_SCHEMA = "page_id long, name string, url string, status int, html string"


def detail_pages(spark):
    return spark.createDataFrame([
        (1, "00007_1984_Salt_Door_(film).html", "https://x/wiki/Salt_Door_(film)", 200, DETAIL),
        (2, "00008_1990_Late_Frost.html", "https://x/wiki/Late_Frost", 200, BROKEN),
        (3, "00009_1990_Gone.html", "https://x/wiki/Gone", 404, "<html>missing</html>"),
        (4, "00010_1991_Empty.html", "https://x/wiki/Empty", 200, '<html><h1 id="firstHeading"> </h1>'
                                                                  '<table class="infobox"></table></html>'),
        (5, "00002_1984_Salt_Door_(film).html", "https://x/wiki/Salt_Door_(film)", 200, DETAIL),
        (6, "00011_1992_NoResponse.html", "https://x/wiki/NoResponse", None, None),
    ], PAGE_SCHEMA)


def test_detail_entities(spark):
    rows = {r.ID: r for r in entities.entities_from_detail_pages(detail_pages(spark)).collect()}
    assert set(rows) == {"Salt_Door_(film)", "Late_Frost"}
    salt = rows["Salt_Door_(film)"]
    assert (salt.title, salt.release_year, salt.director, salt.runtime_minutes, salt.genre) == (
        "Salt Door (film)", 1984, "Mara Quill Ivo Penn", 91, "Horror")
    frost = rows["Late_Frost"]
    assert (frost.title, frost.director, frost.runtime_minutes) == ("Late Frost", "Ivo Penn", 90)


def test_headings_skip_script_and_comments(spark):
    got = {r.page_id: r.heading for r in pages.headings(detail_pages(spark)).collect()}
    assert got == {1: "Salt Door (film)", 2: "Late Frost", 4: None, 5: "Salt Door (film)"}


def test_validation_reasons(spark):
    listing = spark.createDataFrame([(9, "list_1984.html", "u", 200, LISTING)], PAGE_SCHEMA)
    got = {(r.source, r.page_id): r.reason for r in pages.validate_pages(detail_pages(spark), listing).collect()}
    assert got == {("detail", 1): None, ("detail", 2): "no_infobox", ("detail", 3): "http_status",
                   ("detail", 4): None, ("detail", 5): None, ("detail", 6): "no_response", ("list", 9): None}


def test_list_entities_shift_and_row_headers(spark):
    listing = spark.createDataFrame([(9, "list_1984.html", "u", 200, LISTING)], PAGE_SCHEMA)
    plain = [(r.ID, r.title, r.director) for r in entities.entities_from_list_pages(listing).orderBy("ID").collect()]
    assert plain == [("w000001", "Salt Door", "Mara Quill"), ("w000002", "Ivo Penn", "Bo Lind")]
    fixed = [(r.ID, r.title, r.director)
             for r in entities.entities_from_list_pages(listing, row_headers=True).orderBy("ID").collect()]
    assert fixed == [("w000001", "Salt Door", "Mara Quill"), ("w000002", "Late Frost", "Ivo Penn")]


def test_links_table_before_list(spark):
    listing = spark.createDataFrame([(9, "list_1984.html", "u", 200, LISTING)], PAGE_SCHEMA)
    got = [(r.pos, r.scope_rank, r.href, r.slug) for r in pages.links_of(listing).orderBy("pos").collect()]
    assert got == [(1, 1, "/wiki/Salt_Door", "Salt_Door"), (2, 2, "/wiki/Salt_Door#Plot", "Salt_Door")]


def test_selection_credits_first_year(spark):
    listing = spark.createDataFrame([
        (9, "list_1991.html", "u", 200, LISTING),
        (8, "list_1990.html", "u", 200, LISTING.replace("Salt_Door", "Late_Frost")),
    ], PAGE_SCHEMA)
    detail = spark.createDataFrame([
        (20, "n", "https://x/wiki/Salt_Door", 200, '<html><table class="infobox"></table></html>'),
        (21, "n", "https://x/wiki/Late_Frost", 200, '<html><table class="infobox"></table></html>'),
        (22, "n", "https://x/wiki/Late_Frost", 200, "<html>no box</html>"),
    ], PAGE_SCHEMA)
    got = [(r.seq, r.year, r.slug, r.page_id, r.file_name)
           for r in pages.select_detail_pages(listing, detail).orderBy("seq").collect()]
    assert got == [(1, 1990, "Late_Frost", 21, "00001_1990_Late_Frost.html"),
                   (2, 1991, "Salt_Door", 20, "00002_1991_Salt_Door.html")]


def test_write_validated_pages(spark, scratch):
    import os

    from cinegraft.plans.pages import write_validated_pages

    root = f"{scratch}/tables"
    os.makedirs(root)
    detail_pages(spark).withColumn("fetched_at", F.current_timestamp()).write.parquet(f"{root}/detail_pages.parquet")
    spark.createDataFrame([(9, "list_1984.html", "u", 200, LISTING)], PAGE_SCHEMA).write.parquet(
        f"{root}/list_pages.parquet")
    write_validated_pages(spark, root, f"{scratch}/clean", f"{scratch}/quarantine")
    clean = sorted((r.source, r.page_id) for r in spark.read.parquet(f"{scratch}/clean").collect())
    bad = sorted((r.source, r.page_id, r.reason) for r in spark.read.parquet(f"{scratch}/quarantine").collect())
    assert clean == [("detail", 1), ("detail", 4), ("detail", 5), ("list", 9)]
    assert bad == [("detail", 2, "no_infobox"), ("detail", 3, "http_status"), ("detail", 6, "no_response")]
