from collections import Counter
from random import Random

from pyspark.sql import functions as F
from pytest import approx

from churnlens.llm import jobs
from churnlens.llm import reputation as r

RULES = [r.Rule("block", "net"), r.Rule("allow", "example.net", "/en/"), r.Rule("block", "example.com", "/de/")]


def judged(spark, urls, bad=()):
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    outcomes = spark.createDataFrame([(urls[i], x) for i, x in bad], "url string, bad int")
    return {x.page_id: x for x in r.judged_urls(pages, outcomes, RULES).collect()}


def test_rules_and_parts(spark):
    urls = ["http://A.Example.NET/en/1?x", "https://net/", "http://example.net", "x://example.com/de/?/fr/#a", None,
            "no scheme/net/", "http://badnet/x", "http://a.com?u=http://b.net/", "http://notexample.com/de/", "", "http://é.COM\n/de"]
    got = judged(spark, urls)
    parts = [(got[i].host, got[i].path, got[i].rule) for i in range(len(urls))]
    assert parts == [("a.example.net", "/en/1", "example.net/en/"), ("net", "/", "net/"), ("example.net", "", None),
                     ("example.com", "/de/", "example.com/de/"), ("", "", None), ("", "", None), ("badnet", "/x", None),
                     ("a.com", "", None), ("notexample.com", "/de/", None), ("", "", None), ("é.com\n", "/de", None)]
    assert [got[i].verdict for i in range(4)] == ["allow", "block", "allow", "block"]
    assert judged(spark, []) == {}


def test_bad_hosts_are_blocked_and_unknown_ones_follow_their_domain(spark):
    hosts = ["spam.bad.org"] * 40 + [f"h{i}.good.org" for i in range(40)] + ["new.bad.org", "new.good.org", "once.good.org"]
    bad = [(i, 1) for i in range(40)] + [(i, 0) for i in range(40, 80)] + [(82, 1)]
    got = judged(spark, [f"http://{h}/" for h in hosts], bad)
    assert got[0].verdict == "block" and got[50].verdict == "allow"
    assert got[80].bad_rate > 0.7 > 0.3 > got[81].bad_rate
    assert got[82].verdict == "allow"  # one bad page is not enough


def test_sites_under_a_suffix_of_two_labels_are_apart(spark):
    hosts = [f"h{i}.bad.co.uk" for i in range(40)] + [f"h{i}.good.co.uk" for i in range(40)] + ["new.bad.co.uk", "new.good.co.uk"]
    got = judged(spark, [f"http://{h}/" for h in hosts], [(i, int(i < 40)) for i in range(80)])
    assert got[80].bad_rate > 0.7 > 0.3 > got[81].bad_rate
    assert (got[80].verdict, got[81].verdict) == ("block", "allow")


def test_suffix_and_domain(spark):
    hosts = ["a.b.co.uk", "b.co.uk", "co.uk", "uk", "a.b.com", "x.notco.uk", "p.q.r.s.t", ""]
    groups = r._groups(F.col("host"), ["co.uk", "r.s.t"])
    got = spark.createDataFrame([(x,) for x in hosts], "host string").select(groups["suffix"], groups["domain"]).collect()
    assert [tuple(x) for x in got] == [("co.uk", "b.co.uk"), ("co.uk", "b.co.uk"), ("co.uk", "co.uk"), ("uk", "uk"),
                                       ("com", "b.com"), ("uk", "notco.uk"), ("r.s.t", "q.r.s.t"), ("", "")]


def plain_rates(outcomes, hosts):
    """Posterior bad rate and weight of each host, shrunk level by level; hosts have one-label suffixes."""
    groups = [lambda h: "", lambda h: h.split(".")[-1], lambda h: ".".join(h.split(".")[-2:]), lambda h: h]
    rate, weight = {}, {}
    for depth, group in enumerate(groups[1:], 1):
        n, bad = Counter(group(h) for h, _ in outcomes), Counter()
        for h, x in outcomes:
            bad[group(h)] += x
        total, mean = sum(n.values()), sum(bad.values()) / len(outcomes)
        freedom = total - sum(x * x for x in n.values()) / total
        spread = (sum(n[g] * (bad[g] / n[g] - mean) ** 2 for g in n) - (len(n) - 1) * mean * (1 - mean)) / freedom if freedom else 0
        strength = min(1000, max(1, mean * (1 - mean) / spread - 1)) if spread > 0 else 1000
        for h in hosts:
            above = rate[groups[depth - 1](h), depth - 1] if depth > 1 else mean
            rate[group(h), depth] = (bad[group(h)] + strength * above) / (n[group(h)] + strength)
            weight[h] = n[group(h)] + strength
    return {h: (rate[h, 3], max(0, rate[h, 3] - 1.64 * (rate[h, 3] * (1 - rate[h, 3]) / (weight[h] + 1)) ** 0.5)) for h in hosts}


def test_rates_match_a_plain_calculation(spark):
    random = Random(1)
    hosts = [f"{a}.{b}.{c}" for a in "uvwx" for b in ("one", "two", "three") for c in ("org", "com")]
    outcomes = [(h, int(random.random() < len(h) % 4 / 4)) for h in random.choices(hosts[3:], k=400)]
    got = r.host_reputation(spark.createDataFrame([(h,) for h in [*hosts, None]], "host string"),
                            spark.createDataFrame([*outcomes, (None, 1), (hosts[3], None)], "host string, bad int"))
    want = plain_rates(outcomes, hosts)
    assert {x.host: (x.bad_rate, x.lower_bound) for x in got.collect()} == {h: approx(x) for h, x in want.items()}


def test_pages_are_judged_by_their_articles(spark, scratch):
    page = lambda host, i, n: (i, f"http://{host}/{i}", f"<nav><a href=/>Home</a></nav><article><p>{'word ' * n}</article>")
    pages = [page("thin.example.org", i, 3) for i in range(60)] + [page("full.example.org", i, 200) for i in range(60, 120)]
    pages += [(120, "http://thin.example.org/" + "x" * 100_000, None), (120, None, None), pages[0]]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = jobs.judge_urls(spark, scratch).collect()
    assert len(got) == len(pages)
    assert {(x.host, x.verdict) for x in got if x.host} == {("thin.example.org", "block"), ("full.example.org", "allow")}
