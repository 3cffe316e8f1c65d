"""Rules, and trust and distrust over invented links."""

from __future__ import annotations

import numpy as np

from tallywind.llm import urlfilter


def test_rules_and_parts(spark):
    cases = {
        None: ("", "", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"),
        "http://A.Com/x?y=://z.net/es/": ("a.com", "/x", "com/", "allow"),
        "https://example.com/en/1#f": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://b.com?q": ("b.com", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(cases)], "page_id long, url string, html string")
    got = {r.page_id: r for r in urlfilter.judge_urls(pages).collect()}
    assert [tuple(got[i])[1:] for i in range(len(cases))] == list(cases.values())


def test_links_spread_trust_and_distrust(spark):
    def page(url, *links):
        return url, "".join(f'<p><A class="x" HREF="{link}">made up for this test</a>' for link in links)

    rows = [page("http://good.com/a", "http://friend.org/", "/own", "//Friend.org/b"),
            page("http://bad.net/es/"), page("http://farm.org/", "http://bad.net/es/"),
            page("http://deeper.org/x", "https://farm.org?x"), page("http://friend.org/y"),
            page("http://alone.org/")]
    pages = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "page_id long, url string, html string, kind int")
    got = {r.host: r.verdict for r in urlfilter.judge_urls(pages).collect()}
    assert got == {"good.com": "allow", "bad.net": "block", "farm.org": "block", "deeper.org": "block",
                   "friend.org": "allow", "alone.org": "allow"}
    assert urlfilter.judge_urls(pages.limit(0)).count() == 0


def test_far_trust_does_not_outweigh_near_distrust(spark):
    """An invented chain of nine links from a trusted host to a blocked one."""
    hosts = ["good.com", *(f"h{i}.org" for i in range(1, 9)), "bad.net"]
    rows = [(f"http://{h}/es/", f'<a href="http://{to}/">made up for this test</a>') for h, to in zip(hosts, [*hosts[1:], "bad.net"])]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    got = {r.host: r.verdict for r in urlfilter.judge_urls(pages).collect()}
    assert got == {h: "allow" if i < 5 else "block" for i, h in enumerate(hosts)}


def test_unlinked_hosts_change_no_verdict(spark):
    """Invented hosts between a trusted and a blocked one, alone and beside many others."""
    rows = [("http://good.com/", "mid.org"), ("http://mid.org/", "bad.net"), ("http://near.org/", "bad.net"),
            ("http://near.org/b", "bad.net"), ("http://bad.net/es/", "bad.net")]
    verdicts = []
    for more in ([], [f"http://h{i}.com/" for i in range(300)], [f"http://h{i}.net/fr/" for i in range(300)]):
        links = [(u, f'<a href="http://{to}/">made up for this test</a>') for u, to in rows] + [(u, None) for u in more]
        pages = spark.createDataFrame([(i, *r) for i, r in enumerate(links)], "page_id long, url string, html string")
        verdicts.append({r.page_id: r.verdict for r in urlfilter.judge_urls(pages).collect() if r.page_id < len(rows)})
    assert verdicts[0] == verdicts[1] == verdicts[2]
    assert set(verdicts[0].values()) == {"allow", "block"}


def test_scores_solve_the_equations(spark):
    """Invented graphs: five hosts with circles, and a chain of twelve."""
    links = {"a": {"b": 2, "c": 1}, "b": {"c": 1}, "c": {"a": 1, "d": 3}, "e": {"a": 1}}
    links |= {f"n{i}": {f"n{i + 1}": 1} for i in range(12)}
    start = {"a": 0.4, "e": 0.4, "n0": 0.2}
    edges = spark.createDataFrame([("trust", s, t, n / sum(to.values())) for s, to in links.items() for t, n in to.items()],
                                  "kind string, source string, target string, share double")
    seeds = spark.createDataFrame([("trust", h, s) for h, s in start.items()], "kind string, host string, score double")
    hosts = sorted({*links, *(t for to in links.values() for t in to)})
    passed = np.array([[links.get(s, {}).get(t, 0) / sum(links.get(s, {0: 1}).values()) for s in hosts] for t in hosts])
    wanted = np.linalg.solve(np.eye(len(hosts)) - 0.85 * passed, [0.15 * start.get(h, 0) for h in hosts])
    got = {r.host: r.score for r in urlfilter.spread(seeds, edges, tolerance=1e-13).collect()}
    assert all(abs(got.get(h, 0) - score) < 1e-12 for h, score in zip(hosts, wanted))
