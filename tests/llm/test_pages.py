from __future__ import annotations

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from dimsmith.llm import url_filters, warc
from dimsmith.llm.common import new_folder


@pytest.mark.parametrize("least", [0, 5])
def test_pages_come_back_from_archives(spark, least):
    same = "<p>é</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response"  # made up: a payload that looks like a record
    pages = {1: same, 2: "", 3: None, 4: same, 5: "other", 6: "x" * 20000, 7: "ab", 8: "ab"}
    rows = spark.createDataFrame([(i, f"http://a/{i}\r\n" if i % 2 else None, h) for i, h in pages.items()], "page_id long, url string, html string")
    folder = new_folder(spark, "archives")
    warc.write_archives(rows, folder, revisit_from_bytes=least, pages_per_file=3)
    captures = warc.assemble(warc.read_records(spark, folder))
    texts = {i: h or "" for i, h in pages.items()}
    last = {h: i for i, h in texts.items()}
    assert {bytes(r.payload).decode() for r in captures.where("record_type = 'response'").collect()} == set(texts.values())
    for r in warc.captured_pages(captures).collect():
        data = texts[r.page_id].encode()
        revisit = last[texts[r.page_id]] != r.page_id and len(data) >= least
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", last[texts[r.page_id]]) if revisit else ("response", None))


def test_trust_and_distrust_flow_along_links(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">' for h in hosts)
    rows = [
        (1, "http://good.com/a", link("friend.org", "friend.org")),
        (2, "http://friend.org/a", ""),
        (3, "http://bad.net/a", ""),
        (4, "http://farm.org/a", link("bad.net")),
        (5, "http://alone.org/a", '<a href="/x">'),
        (6, None, None),
        (7, "no scheme", ""),
        (8, "http://SUB.good.com/b?x#y", None),
        (9, "http://good.com", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = url_filters.rule_table(spark, {"com/": "allow", "bad.net/": "block", "good.com/b": "block"})
    got = {r.page_id: r for r in url_filters.judge_urls(pages, rules).collect()}
    assert {i: r.verdict for i, r in got.items()} == {1: "allow", 2: "allow", 3: "block", 4: "block", 5: "allow", 6: "allow", 7: "allow", 8: "block", 9: "allow"}
    assert (got[8].host, got[8].path, got[8].rule) == ("sub.good.com", "/b", "good.com/b")
    assert (got[6].host, got[6].path, got[9].rule) == ("", "", None)
    assert got[2].trust > got[5].trust == 0
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0


def test_distrust_does_not_shrink_with_the_number_of_linking_hosts(spark):
    link = lambda *hosts: "".join(f'<a href="http://{h}/">' for h in hosts)
    farm = {f"farm{i}.org": link("bad.net") for i in range(20)}
    others = {
        "second.org": link("farm1.org", "farm2.org"),  # leads to bad.net by way of others
        "mostly.org": link("bad.net", "farm1.org", "farm2.org", "fine.org"),
        "seldom.org": link("bad.net", "fine.org", "plain.org", "seen.org"),
        "fine.org": link("plain.org"),
        "plain.org": link("fine.org"),
        "bad.net": link("fine.org"),
    }
    rows = [(i, f"http://{host}/", html) for i, (host, html) in enumerate((farm | others).items())]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.host: r for r in url_filters.judge_urls(pages, url_filters.rule_table(spark, {"bad.net/": "block"})).collect()}
    assert {host for host, r in got.items() if r.verdict == "block"} == {*farm, "second.org", "mostly.org", "bad.net"}
    assert all(got[host].distrust == pytest.approx(0.85) for host in farm)
    assert got["seldom.org"].distrust == pytest.approx(0.85 / 4)


def test_trusted_links_excuse_no_host_that_only_links_to_blocked_ones(spark):
    link = lambda *hosts: "".join(f'<a href="http://{h}/">' for h in hosts)
    good = {f"good{i}.com": link("farm.org", "mixed.org") for i in range(30)}
    others = {"farm.org": link("bad.net"), "mixed.org": link("bad.net", "bad.net/2", "worse.net", "fine.org"), "alike.org": link("bad.net", "worse.net", "fine.org")}
    rows = [(i, f"http://{host}/", html) for i, (host, html) in enumerate((good | others | {"bad.net": "", "worse.net": "", "fine.org": ""}).items())]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = url_filters.rule_table(spark, {"com/": "allow", "net/": "block"})
    got = {r.host: r for r in url_filters.judge_urls(pages, rules).collect()}
    assert got["farm.org"].trust > 10 and got["mixed.org"].trust > 10
    assert {host for host, r in got.items() if r.verdict == "block"} == {"farm.org", "alike.org", "bad.net", "worse.net"}


def test_standing_equals_plain_iteration(spark):
    rng = random.Random(3)
    hosts = [f"h{i}" for i in range(25)]
    links = {(a, b): rng.randint(1, 4) for a in hosts for b in rng.sample(hosts, 3) if a != b}
    seeds = {h: (float(i % 5 == 0), float(i % 7 == 1)) for i, h in enumerate(hosts)}
    total = {h: sum(n for (a, _), n in links.items() if a == h) for h in hosts}
    trust, distrust = ({h: s[k] for h, s in seeds.items()} for k in (0, 1))
    for _ in range(200):
        trust = {h: seeds[h][0] + sum(0.85 * n / total[a] * trust[a] for (a, b), n in links.items() if b == h) for h in hosts}
        distrust = {h: max(seeds[h][1], sum(0.85 * n / total[h] * distrust[b] for (a, b), n in links.items() if a == h)) for h in hosts}
    got = url_filters.propagate(
        spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double"),
        spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "source string, target string, n long"),
    )
    for r in got.collect():
        assert (r.trust, r.distrust) == (pytest.approx(trust[r.host], abs=5e-3), pytest.approx(distrust[r.host], abs=5e-3))


def test_captures_spread_over_tasks(spark):
    rows = [(i, f"http://a/{i}", "same" if i % 3 == 0 else f"own {i}") for i in range(300)]
    folder = new_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        pages = warc.captured_pages(warc.assemble(warc.read_records(spark, folder)))
        sizes = [r["count"] for r in pages.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 300 and max(sizes) < 200
