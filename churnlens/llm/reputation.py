"""URL filtering by fixed rules and by the reputation of hosts.

The reputation of a host is the share of its pages that were judged bad. Few
pages are judged, so each host is shrunk towards its registered domain, each
domain towards its suffix, and each suffix towards the whole web, by
beta-binomial priors whose strength is estimated from the data. A host is
blocked when even the lower bound of its posterior rate is too high.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import run_folder, saved

LEVELS = ["suffix", "domain", "host"]
#: Common public suffixes of two labels, under which anyone can register a domain.
PUBLIC_SUFFIXES = tuple(f"{x}.{country}" for country, own in {
    "ar": "com edu gob net org", "au": "asn com edu gov id net org", "br": "com edu gov net org",
    "cn": "ac com edu gov net org", "hk": "com edu gov net org", "id": "ac co go or web", "il": "ac co gov net org",
    "in": "ac co edu firm gen gov ind net org", "jp": "ac ad co ed go gr lg ne or", "kr": "ac co go ne or pe re",
    "mx": "com edu gob net org", "my": "com edu gov net org", "nz": "ac co geek govt net org", "pl": "com edu net org",
    "sg": "com edu gov net org", "th": "ac co go in or", "tr": "com edu gen gov net org", "tw": "com edu gov idv net org",
    "ua": "com edu gov net org", "uk": "ac co gov ltd me net nhs org plc", "za": "ac co gov net org web",
}.items() for x in own.split())
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, where the path starts with ``path``."""
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | F.endswith(host, F.lit("." + self.host))) & F.startswith(path, F.lit(self.path))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path; both empty for null and for urls without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def _groups(host: Column, suffixes: Iterable[str]) -> dict[str, Column]:
    """The suffix of a host, which is its last label or one of ``suffixes``, and the domain with one label more."""
    by_labels = defaultdict(list)
    for suffix in suffixes:
        by_labels[suffix.count(".") + 1].append(suffix)
    last = lambda n: F.substring_index(host, ".", -n)
    suffix, domain = last(1), last(2)
    for n, own in sorted(by_labels.items()):
        suffix, domain = (F.when(last(n).isin(own), last(n + more)).otherwise(x) for more, x in enumerate((suffix, domain)))
    return {"suffix": suffix, "domain": domain}


def _strength(counts: DataFrame) -> tuple[float, float]:
    """Mean bad rate of some groups, and how many judged pages the prior around it is worth.

    By moments: the more the groups' rates differ beyond chance, the weaker the prior.
    """
    rate = F.col("bad") / F.col("n")
    x = counts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("groups"),
                   F.sum(F.col("n") * rate * rate).alias("squares"), F.sum(F.col("n") * F.col("n")).alias("n2")).first()
    if not x.n:
        return 0.5, 2.0
    mean = x.bad / x.n
    chance, freedom = mean * (1 - mean), x.n - x.n2 / x.n
    spread = (x.squares - x.n * mean * mean - (x.groups - 1) * chance) / freedom if freedom > 0 else 0.0
    return mean, min(1000.0, max(1.0, chance / spread - 1)) if spread > 0 else 1000.0


def host_reputation(hosts: DataFrame, outcomes: DataFrame, deviations: float = 1.64,
                    suffixes: Iterable[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """Rows (host, bad_rate, lower_bound) for all distinct ``hosts``.

    ``outcomes`` has host and ``bad`` (0 or 1) per judged page. A host, domain or
    suffix without judged pages takes over the rate above it. Without any
    outcome the rate is one half, with a bound of zero. ``suffixes`` are the public
    suffixes of several labels, in lower case.
    """
    groups = _groups(F.col("host"), suffixes)
    folder = run_folder(hosts.sparkSession, "reputation")
    counts = saved(outcomes.where("host is not null and bad is not null").groupBy("host")
                   .agg(F.count("*").alias("n"), F.sum("bad").alias("bad")).withColumns(groups),
                   folder, "counts")
    rated = hosts.select("host").where("host is not null").distinct().withColumns(groups)
    for depth, level in enumerate(LEVELS):
        own = counts.groupBy(level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        mean, strength = _strength(own)
        above = F.col("rate") if depth else F.lit(mean)
        n, bad = F.coalesce("n", F.lit(0)), F.coalesce("bad", F.lit(0))
        rated = rated.join(own, level, "left").withColumn("rate", (bad + strength * above) / (n + strength)) \
            .withColumn("weight", n + F.lit(strength)).drop("n", "bad")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("weight") + 1))
    # Written, so that a join with it can broadcast the table or split the pages of a large host.
    return saved(rated.select("host", F.col("rate").alias("bad_rate"),
                              F.greatest(F.lit(0.0), F.col("rate") - deviations * deviation).alias("lower_bound")), folder, "hosts")


def judged_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], most_bad: float = 0.5,
                suffixes: Iterable[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """Rows (page_id, host, path, rule, verdict, bad_rate) for every page.

    ``outcomes`` has the url of each judged page and ``bad`` (0 or 1). The longest fitting rule decides; pages
    that no rule fits are blocked if the lower bound of their host's bad rate is
    over ``most_bad``. Null urls have an empty host, which is rated like any other. A
    repeated page gives a row each time.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = outcomes.select(host.alias("host"), "bad")
    ranked = sorted(rules, key=lambda x: -len(x.name))
    fits = [(x, x.fits(F.col("host"), F.col("path"))) for x in ranked]
    rule = F.coalesce(*(F.when(fit, F.lit(x.name)) for x, fit in fits), F.lit(None).cast("string"))
    fixed = F.coalesce(*(F.when(fit, F.lit(x.verdict)) for x, fit in fits), F.lit(None).cast("string"))
    own = F.when(F.col("lower_bound") > most_bad, "block").otherwise("allow")
    return urls.join(host_reputation(urls, judged, suffixes=suffixes), "host") \
        .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(fixed, own).alias("verdict"), "bad_rate")
