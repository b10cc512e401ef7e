"""Results of the corpus jobs over small tables that are made up here."""

import random
import re

import pytest

from cinegraft.llm import queries


@pytest.fixture()
def tables(spark, scratch):
    """Writes rows as a table, and returns the folder."""

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def test_small_sources_come_near_their_targets(spark, tables):
    rng = random.Random(1)
    rows = []
    for k in range(13):
        for _ in range(60):
            rows.append((len(rows), "w " * int(rng.lognormvariate(4, 1)), f"src{k:02d}" if k else None))
    root = tables("documents", rows, "doc_id long, text string, source string")
    got = queries.source_mix(spark, root).collect()
    sizes, taken, target = {}, {}, {}
    for r in got:
        assert r.size == len(rows[r.doc_id][1].split()) and r.taken in (0, r.size, 2 * r.size)
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert len(got) == len(rows) and all(r.source_size == sizes[r.source] for r in got)
    # shares of 3, 1, 2 and so on by name, none above twice its source's size
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    full = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        level = left / sum(weight[s] for s in names if s not in full)
        more = {s for s in names if s not in full and level * weight[s] > 2 * sizes[s]}
        if not more:
            break
        full |= more
    for s in names:
        assert abs(target[s] - (2 * sizes[s] if s in full else level * weight[s])) < 1e-6 * target[s]
        assert abs(taken[s] - target[s]) <= 0.05 * target[s]
    assert sorted(map(str, queries.source_mix(spark, root).collect())) == sorted(map(str, got))


def plain_verdict(url):
    host, path = "", ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"), ("block", "net", "/fr/")]
    fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, None)))


def test_place_rules_fit_hosts_of_any_form(spark, tables):
    hosts = ["a b.com", "com", "x.com", "xcom", "EXAMPLE.com", "www.example.com", "a.www.example.com", "my-example.com", "b.net", "x y.net", "é.net", "com:80", "a\nb.com", ""]
    paths = ["", "/", "/en/", "/en", "/en/x y", "/es/?a=/fr/", "?/en/", "#/", "/fr/a/", "/x.com/en/"]
    urls = [None, "", "example.com/en/", "a://b://c.com/"] + [f"http://{h}{p}" for h in hosts for p in paths]
    root = tables("pages", list(enumerate(urls)), "page_id long, url string")
    for r in queries.page_verdicts(spark, root).collect():
        host, path, rule, verdict = plain_verdict(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule), urls[r.page_id]
        assert r.verdict == verdict or verdict is None and r.verdict in ("allow", "block")
