"""Links, components, embeddings and URLs against plain Python versions."""

from __future__ import annotations

import math

import numpy as np

from recaudo.llm import components, cover_tree, jobs, simhash, urls


def smallest_reachable(ids, links):
    labels = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (200, 300), (500, 500)]
    found = {r["id"]: r["component"] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest_reachable({i for link in links for i in link}, links)
    assert {i: found.get(i, i) for i in expected} == expected
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_gray_index_finds_every_close_pair():
    pick = np.random.default_rng(2)
    values = pick.integers(0, 2**64, 600, np.uint64)
    values[200:] = values[pick.integers(0, 200, 400)] ^ (np.uint64(1) << pick.integers(0, 64, 400).astype(np.uint64))
    groups = pick.integers(0, 3, 600)
    close = np.bitwise_count(values[:, None] ^ values) <= 4
    expected = {(i, j) for i, j in np.argwhere(close & (groups[:, None] == groups)).tolist() if i < j}
    found = [tuple(sorted(pair)) for a, b in simhash.GrayIndex(groups, values, 4).pairs() for pair in zip(a.tolist(), b.tolist())]
    assert len(found) == len(set(found)) and set(found) == expected


def test_gray_index_of_several_large_groups():
    """Groups with several top nodes each, behind a small one."""
    pick = np.random.default_rng(3)
    groups = np.repeat([0, 1, 2], [100, 1100, 1600])
    values = pick.integers(0, 2**64, 300, np.uint64)[pick.integers(0, 300, len(groups))]
    for _ in range(3):
        values ^= np.uint64(1) << pick.integers(0, 64, len(groups)).astype(np.uint64)
    close = np.bitwise_count(values[:, None] ^ values) <= 4
    expected = {(i, j) for i, j in np.argwhere(close & (groups[:, None] == groups)).tolist() if i < j}
    found = [tuple(sorted(pair)) for a, b in simhash.GrayIndex(groups, values, 4).pairs() for pair in zip(a.tolist(), b.tolist())]
    assert expected and len(found) == len(set(found)) and set(found) == expected


def test_close_links_connect_large_nodes(spark, monkeypatch):
    """Nodes cut into parts give the same components as whole ones."""
    monkeypatch.setattr(simhash, "GROUP_ROWS", 16)
    pick = np.random.default_rng(4)
    values = (pick.integers(0, 2**63, 12)[pick.integers(0, 12, 300)] ^ (1 << pick.integers(0, 60, 300)) ^ (1 << pick.integers(0, 60, 300)))
    values = np.unique(values)
    points = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values)], "id long, fingerprint long")
    found = {r["id"]: r["component"] for r in components.components(simhash.close_links(points, 4)).collect()}
    links = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values) <= 4, 1)).tolist()
    expected = smallest_reachable(range(len(values)), links)
    assert {i: found.get(i, i) for i in expected} == expected


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "PART_ROWS", 60)
    pick = np.random.default_rng(6)
    base = pick.normal(size=(20, 8))
    vectors = [(base[i % 20] + pick.normal(size=8) * 0.12).tolist() for i in range(150)] + [base[0].tolist()] * 5
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [math.nan] + [1.0] * 7, [math.inf] + [1.0] * 7, [3.0, 4.0], [6.0, 8.0]]
    rows = list(enumerate(vectors + odd))
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in cover_tree.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.95).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = np.argwhere(np.triu(unit @ unit.T >= 0.95, 1)).tolist() + [[161, 162]]
    labels = smallest_reachable(range(len(rows)), links)
    assert found == {i: (sum(i in link for link in links), labels[i]) for i, _ in rows}
    assert cover_tree.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), 0.95).count() == 0


def test_cover_tree_reaches_near_copies():
    pick = np.random.default_rng(8)
    for _ in range(50):
        pair = pick.normal(size=64) + pick.normal(size=(2, 64)) * 2e-4
        pair /= np.linalg.norm(pair, axis=1, keepdims=True)
        assert cover_tree.CoverTree(pair).reach[0][0] >= np.linalg.norm(pair[0] - pair[1]) - 1e-6


def test_url_rules_and_reputation(spark):
    """Made-up hosts: one of many bad pages, one good, one with a single bad page."""
    pages = [(1, "https://WWW.Bad.example.com/a?x#y"), (2, "http://good.example.com"), (3, "http://new.example.com/"),
             (4, "http://x.example.net/en/1"), (5, "http://x.example.net/de/1"), (6, "http://x.example.net"), (7, None),
             (8, "no scheme/a"), (9, "ftp://user@a.org/fr/?q=http://b.net/"), (10, "http://xexample.net/en/")]
    outcomes = [("www.bad.example.com", i % 10 > 0) for i in range(200)] + [("good.example.com", i % 50 == 0) for i in range(200)]
    outcomes += [("new.example.com", True), ("good.example.com", None)] + [
        (f"h{i}.example.com", (7 * i + 3 * j) % 10 < 3) for i in range(90) for j in range(10)]
    rules = [urls.Rule("block", "net/"), urls.Rule("allow", "example.net/en/"), urls.Rule("allow", "org/fr/")]
    found = {r["page_id"]: tuple(r)[1:] for r in urls.judge(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "host string, bad boolean"),
        rules, 0.5).collect()}
    assert found == {
        1: ("www.bad.example.com", "/a", None, "block"), 2: ("good.example.com", "", None, "allow"),
        3: ("new.example.com", "/", None, "allow"), 4: ("x.example.net", "/en/1", "example.net/en/", "allow"),
        5: ("x.example.net", "/de/1", "net/", "block"), 6: ("x.example.net", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("user@a.org", "/fr/", "org/fr/", "allow"),
        10: ("xexample.net", "/en/", "net/", "block")}
    nobody = spark.createDataFrame([], "host string, bad boolean")
    assert urls.judge(spark.createDataFrame(pages, "page_id long, url string"), nobody, [], 0.5).where("verdict = 'allow'").count() == 10


def test_hosts_of_unwanted_pages_lose_their_reputation(spark):
    """Made-up pages with the same faultless text; only the addresses tell them apart."""
    text = " ".join(f"word{chr(97 + i)}" for i in range(26))
    hosts = [f"www.{name}.example.com" for name in ["best-casino", "alphabet", "essex", "news", "garden", "music"]]
    rows = [(10 * i + j, f"http://{host}/{j}", f"<p>{text}</p>") for i, host in enumerate(hosts) for j in range(10)]
    rows += [(100, "http://www.news.example.com/Poker/1", f"<p>{text}</p>"), (101, "http://www.news.example.com/2?to=poker", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    outcomes = jobs.page_outcomes(pages)
    bad = {(r["host"], r["bad"]): r["count"] for r in outcomes.groupBy("host", "bad").count().collect()}
    assert bad == {(host, host == hosts[0]): 10 for host in hosts} | {(hosts[3], True): 1, (hosts[3], None): 1}
    blocked = urls.judge(pages, outcomes, [], jobs.MOST_BAD).where("verdict = 'block'")
    assert {r["host"] for r in blocked.collect()} == {hosts[0]}
