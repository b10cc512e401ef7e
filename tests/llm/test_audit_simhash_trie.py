"""Filter audit, SimHash groups and the prefix trie against brute force, on small rows made up here, odd ones among them."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations, permutations

import pytest
import xxhash
from pyspark.sql import functions as F

from cinegraft.llm import filter_audit, prefix_trie, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(text, earlier):
    words = WORD.findall(text)
    return {
        k for k, fails in enumerate([
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search(r"[#$%&*|]", text)), earlier,
        ]) if fails
    }


@pytest.fixture(scope="module")
def texts(spark):
    """``doc_id, part, text`` and a column that operators use too; null, empty, long, non-ASCII and repeated texts."""
    rng = random.Random(5)
    made = [None, "", " \n", "É ü 你", "A B C", "a | b", "word " * 300, "x" * 50_000, " ".join(str(i) for i in range(9000))]
    for _ in range(40):
        words = [rng.choice(["a", "bé", "Cd", "#", "dog"]) + str(rng.randrange(rng.choice([3, 4000]))) for _ in range(rng.choice([30, 199, 200, 260]))]
        made += [" ".join(words)] * rng.choice([1, 1, 3])
    rows = [(i * 7 % 1000, [None, "", "en", "de"][rng.randrange(4)], t, "x") for i, t in enumerate(made)]
    return spark.createDataFrame(rows + [rows[12], rows[12]], "doc_id long, part string, text string, digest string")


def test_failures_are_those_of_a_plain_count(texts):
    rows = texts.collect()
    first = {}
    for r in rows:
        first[r.text or ""] = min(first.get(r.text or "", r.doc_id), r.doc_id)
    want = sorted((r.doc_id, r.part or "", sum(1 << k for k in failures(r.text or "", first[r.text or ""] < r.doc_id))) for r in rows)
    assert sorted(map(tuple, filter_audit.text_failures(texts).collect())) == want


def test_rows_without_an_id_are_no_copies(spark):
    rows = spark.createDataFrame([(None, "en", "a"), (None, "en", "a"), (3, "en", "a"), (4, "en", "a")], "doc_id long, part string, text string")
    copy = 1 << filter_audit.FILTERS.index("copy")
    assert sorted((r.doc_id or 0, r.failed & copy) for r in filter_audit.text_failures(rows).collect()) == [(0, 0), (0, 0), (3, 0), (4, copy)]


def test_swaps_lead_through_all_orders():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for k in filter_audit.neighbour_swaps(n):
            order[k : k + 2] = order[k + 1], order[k]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert seen == set(permutations(range(n)))


@pytest.mark.parametrize("names", ["P", "PQ", "PQRS"])
def test_every_order_of_filters_is_audited(spark, names):
    rng = random.Random(len(names))
    rows = [(rng.choice(["", "en"]), rng.randrange(1 << len(names)), rng.choice([True, False, None]), rng.choice([True, None])) for _ in range(200)]
    got = filter_audit.audit_orders(spark.createDataFrame(rows, "part string, failed int, good boolean, toxic boolean"), names).collect()
    want, shapley = [], defaultdict(int)
    for part in ("", "en"):
        mine = [r for r in rows if r[0] == part]
        for order in permutations(range(len(names))):
            left = mine
            for step, k in enumerate(order, 1):
                gone, left = [r for r in left if r[1] >> k & 1], [r for r in left if not r[1] >> k & 1]
                fails = sum(r[1] >> k & 1 for r in mine)
                shapley[part, names[k]] += len(gone)
                want.append((
                    part, "".join(names[i] for i in order), step, names[k], len(left), len(gone), fails - len(gone), sum(r[1] == 1 << k for r in mine),
                    sum(bool(r[2]) for r in gone), sum(bool(r[3]) for r in gone),
                ))
    assert sorted(map(tuple, got)) == sorted((*w, shapley[w[0], w[3]]) for w in want)


def plain_fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(prints, near):
    """The least id that each fingerprint's ids can reach; ``prints``: id to fingerprint."""
    reach = dict.fromkeys(prints)
    for i in sorted(prints):
        waiting = [i] if reach[i] is None else []
        while waiting:
            one = waiting.pop()
            reach[one] = i
            waiting += [j for j in prints if reach[j] is None and j not in waiting and near(prints[one], prints[j])]
    return reach


def test_simhash_groups_are_those_of_all_pairs(spark, texts):
    rows = texts.collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in rows}
    reach = least_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    got = simhash.simhash_duplicates(texts).collect()
    assert sorted(map(tuple, got)) == sorted((r.doc_id, f"{prints[r.doc_id]:016x}", reach[r.doc_id]) for r in rows)


def test_a_long_text_is_hashed_in_parts(monkeypatch):
    text = " ".join(str(i) for i in range(500))
    monkeypatch.setattr(simhash, "_CHUNK", 7)
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("long_list", [simhash.LONG_LIST, 3])
def test_no_similar_pair_is_lost(spark, long_list):
    """Chains and clouds of fingerprints up to three bits apart, in short lists and in split ones."""
    rng = random.Random(9)
    prints = {0, (1 << 64) - 1}
    for _ in range(30):
        one = rng.getrandbits(64)
        for _ in range(12):
            prints.add(one)
            for bit in rng.sample(range(64), rng.choice([1, 3, 3, 4])):
                one ^= 1 << bit
    ids = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    links = simhash.similar_prints(spark.createDataFrame([(i,) for i in ids], "print long"), long_list).collect()
    assert all((ids[a] ^ ids[b]).bit_count() <= 3 for a, b in links)
    near = {(a, b) for a, b in links} | {(b, a) for a, b in links}
    assert least_reachable({i: i for i in ids}, lambda a, b: (a, b) in near) == least_reachable(ids, lambda a, b: (a ^ b).bit_count() <= 3)


def test_any_five_positions_hold_a_list():
    assert len(simhash.LISTS) == 14
    assert all(any(set(four) <= set(five) for four in simhash.LISTS) for five in combinations(range(8), 5))


@pytest.fixture(scope="module")
def turns(spark):
    """Invented chat turns with shared openings of up to 12 turns, null and repeated turn numbers, null roles and texts."""
    rng = random.Random(2)
    rows = []
    for c in range(60):
        for t in range(rng.choice([1, 2, 5, 12])):
            rows.append((c, None if t == 0 and c % 3 else t, [None, "", "user"][t % 3], rng.choice([None, "", "one two", "three\x0bfour five"][: 1 + (t + c % 2) % 4]), c))
    rows += [rows[-1], (None, 1, "user", "nobody's", 0)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")


@pytest.mark.parametrize("height", [1, 2, 3, 8])
def test_trie_equals_one_built_in_memory(spark, turns, height):
    said = defaultdict(list)
    for r in turns.collect():
        said[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    del said[None]
    said |= {100: [], 70_000: []}  # conversations without turns
    said = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in said.items()}
    members = defaultdict(list)
    for c, told in said.items():
        for d in range(len(told) + 1):
            members[told[:d]].append(c)
    want = []
    for top, own in members.items():
        below = [n for n in members if n[: len(top)] == top]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        ends = ",".join(str(c) for c in sorted(own) if said[c] == top)
        want.append((
            min(own), len(top), min(members[top[:-1]]) if top else -1, len(own), sum(len(n) == len(top) + 1 for n in below), len(childless),
            sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    more = spark.createDataFrame([(100,), (70_000,), (3,), (None,)], "conv_id long")
    got = prefix_trie.trie_report(turns, more, height).fillna(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, part string, text string")
    flags = F.lit(None).cast("boolean")
    assert filter_audit.audit_orders(filter_audit.text_failures(docs).select("part", "failed", flags.alias("good"), flags.alias("toxic")), "ABCDE").count() == 0
    assert simhash.simhash_duplicates(docs).count() == 0
    assert prefix_trie.trie_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
