"""Vector searches against all pairs, and url rules and reputations on made-up hosts."""

import math

import numpy as np
import pytest

import brute_force
from eventlake.llm.cover_search import top_products
from eventlake.llm.host_reputation import host_reputation, judge_urls
from eventlake.llm.sign_hashing import similar_vectors


def made_up_vectors():
    """Clusters of near copies, equal vectors, and vectors that take no part."""
    rng = np.random.default_rng(4)
    rows = []
    for centre in rng.normal(size=(60, 16)):
        for noise in (0, 0, 0.02, 0.05, 0.12):
            rows.append((centre + noise * rng.normal(size=16)).tolist())
    rows += [None, [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [math.inf] + [1.0] * 15, rows[0], []]
    return [(i, v, None if i % 50 == 49 else i // 150) for i, v in enumerate(rows)]


VECTORS = made_up_vectors()


def usable(v):
    return v and all(x is not None and math.isfinite(x) for x in v)


def test_similar_vectors_equal_all_pairs(spark):
    frame = spark.createDataFrame(VECTORS, "vec_id long, embedding array<double>, label int").repartition(3)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(frame, 0.98).collect()}
    able = [(i, np.array(v), label) for i, v, label in VECTORS if usable(v) and any(v) and label is not None]
    links = [(i, j) for n, (i, a, x) in enumerate(able) for j, b, y in able[n + 1:]
             if x == y and a @ b >= 0.98 * math.sqrt(a @ a) * math.sqrt(b @ b)]
    component = brute_force.components([v[0] for v in VECTORS], links)
    assert len(links) > 100
    assert got == {i: (sum(i in pair for pair in links), c, c == i) for i, c in component.items()}


def test_top_products_equal_a_full_search(spark):
    whole = [(i, [float(round(3 * x)) for x in v] if usable(v) else v) for i, v, _ in VECTORS]
    frame = spark.createDataFrame(whole, "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"], r.vec_id, r.score) for r in top_products(frame, frame.filter("vec_id % 5 = 0"), 7).collect()}
    expected = set()
    for i, v in whole:
        if i % 5 == 0 and usable(v):
            scores = sorted((-int(np.dot(v, w)), j) for j, w in whole if j != i and usable(w))
            expected |= {(i, n + 1, j, -s) for n, (s, j) in enumerate(scores[:7])}
    assert got == expected


@pytest.fixture(scope="module")
def outcomes(spark):
    rows = [("http://good.a.com/x", k % 10 > 0) for k in range(200)] + [("http://bad.b.com/x", k % 10 == 0) for k in range(200)]
    return spark.createDataFrame(rows + [(None, True), ("http://new.a.com", None)], "url string, good boolean")


def test_rules_and_verdicts(spark, outcomes):
    cases = [("http://X.net/a?b", "x.net", "/a", "net/", "allow"), ("http://x.net", "x.net", "", None, "block"),
             ("https://s.x.net/bad/1#f", "s.x.net", "/bad/1", "x.net/bad", "block"), (None, "", "", None, "block"), ("no url", "", "", None, "block"),
             ("ftp://good.a.com/q", "good.a.com", "/q", None, "allow"), ("ftp://bad.b.com/q", "bad.b.com", "/q", None, "block"),
             ("http://notx.net/bad", "notx.net", "/bad", "net/", "allow")]
    pages = spark.createDataFrame([(k, c[0], "x") for k, c in enumerate(cases)], "page_id long, url string, verdict string")
    got = {r.page_id: r for r in judge_urls(pages, outcomes, {"net/": "allow", "x.net/bad": "block"}).collect()}
    assert {k: (r.host, r.path, r.rule, r.verdict) for k, r in got.items()} == {k: c[1:] for k, c in enumerate(cases)}


def test_sites_under_a_two_label_suffix_are_domains_of_their_own(spark):
    from eventlake.llm.host_reputation import domain_of, suffix_of
    cases = {"www.a.com.mx": ("com.mx", "a.com.mx"), "b.co.kr": ("co.kr", "b.co.kr"), "x.tax.gov.uk": ("gov.uk", "tax.gov.uk"),
             "www.a.com": ("com", "a.com"), "www.b.de": ("de", "b.de")}
    hosts = spark.createDataFrame([(h,) for h in cases], "host string")
    assert {r.host: (r.s, r.d) for r in hosts.select("host", suffix_of(hosts.host).alias("s"), domain_of(hosts.host).alias("d")).collect()} == cases


def test_hosts_lean_on_their_domain(spark, outcomes):
    from eventlake.llm.host_reputation import url_host
    hosts = spark.createDataFrame([("new.a.com",), ("new.b.com",), ("other.org",)], "host string")
    got = {r.host: r for r in host_reputation(hosts, outcomes.select(url_host(outcomes.url).alias("host"), "good")).collect()}
    assert got["new.b.com"]["mean"] < got["other.org"]["mean"] < got["new.a.com"]["mean"] < got["good.a.com"]["mean"]
    assert got["new.a.com"].bound < got["good.a.com"].bound
    assert 0.85 < got["good.a.com"]["mean"] < 0.9
