"""Operators on web pages."""

import base64
import hashlib
import random

import numpy as np
import pytest

from sheetstar.llm.host_verdicts import DAMPING, STEPS, judge_pages, spread
from sheetstar.llm.warc_archives import read_archives, write_archives

PAGES = "page_id long, url string, html string, host string, digest string"


@pytest.fixture
def pages(spark):
    rows = [
        (1, "http://Good.org/fr/a?x", '<a href="https://friend.info/x">f</a>'),
        (2, "http://friend.info/", "same"),
        (3, "http://links-to-bad.info/p", '<A class=x HREF=//bad.example.com/q> <a href="/local">'),
        (4, "https://bad.example.com/de/1", "same"),
        (5, "https://www.example.net/en/1#top", ""),
        (6, "https://www.example.net/de/1", None),
        (7, None, "same"),
        (8, "no scheme", "ü" * 3000000),
        (9, "ftp://notexample.org", "nine\r\n\r\nlines"),
    ]
    return spark.createDataFrame([(*row, "h", "d") for row in [*rows, rows[1]]], PAGES)


def test_rules_first_then_links(pages):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_pages(pages).collect()}
    assert found == {
        1: ("good.org", "/fr/a", "org/fr/", "allow"),
        2: ("friend.info", "/", None, "allow"),
        3: ("links-to-bad.info", "/p", None, "block"),
        4: ("bad.example.com", "/de/1", "example.com/de/", "block"),
        5: ("www.example.net", "/en/1", "example.net/en/", "allow"),
        6: ("www.example.net", "/de/1", "net/", "block"),
        7: ("", "", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("notexample.org", "", None, "allow"),
    }
    assert judge_pages(pages.limit(0)).isEmpty()


def test_distrust_does_not_shrink_with_the_number_of_linkers(spark):
    rows = [(k, f"http://site{k}.info/", '<a href="http://bad.example.com/de/">') for k in range(200)]
    rows += [(500, "http://bad.example.com/de/", '<a href="http://fine.info">'), (501, "http://fine.info/", "")]
    found = judge_pages(spark.createDataFrame([(*row, "h", "d") for row in rows], PAGES)).collect()
    assert {r.page_id for r in found if r.verdict == "allow"} == {501}


def _verdicts(spark, sites):
    """Verdict per host; ``sites`` maps a host to the hosts that its only page links to."""
    rows = [(k, f"http://{host}/fr/", " ".join(f"<a href=http://{to}/de/>" for to in links)) for k, (host, links) in enumerate(sites.items())]
    found = judge_pages(spark.createDataFrame([(*row, "h", "d") for row in rows], PAGES)).collect()
    return {r.host: r.verdict for r in found}


def test_neutral_links_do_not_hide_a_link_farm(spark):
    farm = [f"bad{k}.net" for k in range(10)] + [f"neutral{k}.info" for k in range(30)]
    found = _verdicts(spark, {"farm.info": farm, **{host: [] for host in farm}, "other.info": farm[10:]})
    assert {host for host, verdict in found.items() if verdict == "block"} == {"farm.info", *farm[:10]}


def test_trusted_hosts_survive_a_bad_link(spark):
    sites = {"good.org": ["bad.net", "shop.info"], "shop.info": ["bad.net"], "bad.net": []}
    sites |= {f"site{k}.info": ["bad.net"] for k in range(9)}
    found = _verdicts(spark, sites)
    assert {host for host, verdict in found.items() if verdict == "allow"} == {"good.org", "shop.info"}


def test_a_blocked_section_does_not_block_its_host(spark):
    rows = [(k, f"http://example.com/{lang}/", "") for k, lang in enumerate(["de", "en", "en", "fr"])]
    found = judge_pages(spark.createDataFrame([(*row, "h", "d") for row in rows], PAGES)).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {0}
    (bare,) = judge_pages(spark.createDataFrame([(1, "http://bare.net", "", "h", "d")], PAGES)).collect()
    assert (bare.path, bare.rule) == ("", "net/")


def test_scores_equal_a_direct_pagerank(spark):
    rng = random.Random(4)
    edges = sorted({(rng.randrange(12), rng.randrange(12)) for _ in range(40)})
    seeds = [(k, rng.choice([0.0, 0.0, 0.5, 1.0]), rng.choice([0.0, 0.0, 1.0])) for k in range(12)]
    found = spread(
        spark.createDataFrame(seeds, "host string, trusted double, distrusted double"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    for column, graph in ((1, edges), (2, [(b, a) for a, b in edges])):
        start = np.array([seed[column] for seed in seeds])
        step = np.zeros((12, 12))
        for a, b in graph:
            step[b, a] = 1 / sum(other == a for other, _ in graph)
        want = start
        for _ in range(STEPS):
            want = (1 - DAMPING) * start + DAMPING * step @ want
        got = {int(r.host): (r.trust, r.distrust)[column - 1] for r in found.collect()}
        assert np.allclose([got[k] for k in range(12)], want)


def test_links_to_blocked_hosts_without_pages_count(spark):
    rows = [(1, "http://a.info/", "<a href=http://never-read.net>"), (2, "http://b.info/", "<a href=//other.info/x>")]
    found = judge_pages(spark.createDataFrame([(*row, "h", "d") for row in rows], PAGES)).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "allow"}


def test_archives_give_back_every_page(pages):
    index = write_archives(pages)
    found = read_archives(index).collect()
    payloads = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert sorted(r.page_id for r in found) == sorted(r.page_id for r in pages.collect())
    for record in found:
        payload = payloads[record.page_id]
        last = max(i for i, other in payloads.items() if other == payload)
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if last == record.page_id:
            assert (record.record_type, record.refers_to, record.payload) == ("response", None, payload)
        else:
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", last, None)
    assert read_archives(write_archives(pages.limit(0))).isEmpty()
