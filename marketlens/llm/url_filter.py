"""Verdicts on URLs: rules for hosts and paths, and for the rest a logistic regression.

The regression reads hashed character n-grams of a URL's host and path, and is
trained on a small table of labelled URLs."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

#: Host and path prefix -> verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: A small labelled table, made up for this filter: sites that sell, gamble, track or spam, and ordinary ones.
BLOCKED = """
http://best-casino-bonus.example/play http://online-casino.example/win https://poker-slots.example/jackpot https://casino-royal.example/
https://sports-bets.example/odds http://bets-and-wins.example/free https://free-spins.example/bonus https://win-money-now.example/
http://cheap-meds.example/order https://pills-online.example/buy http://discount-pills.example/cheap https://pharma-pills.example/no-prescription
http://adult-dating.example/ https://adult-video.example/free https://xxx-video.example/watch http://porn-tube.example/ https://sex-cams.example/live
https://ads-server.example/click http://ads.tracker.example/pixel https://track-clicks.example/ad https://adtrack.example/banner http://popup-ads.example/
http://link-farm.example/seo https://spam-links.example/ http://spam-blog.example/post https://seo-farm.example/backlinks http://spammy-site.example/
http://free-downloads-crack.example/keygen https://warez-crack.example/serial https://payday-loans.example/apply http://fast-loans.example/cheap
https://replica-watches.example/cheap http://cheap-watches.example/sale https://free-gift-cards.example/claim http://get-rich-quick.example/
""".split()
ALLOWED = """
https://www.city-library.example/opening-hours https://news.example/world/2024 https://www.daily-news.example/politics/article https://blog.garden.example/roses
https://docs.python-guide.example/en/latest https://en.encyclopedia.example/wiki/History https://de.encyclopedia.example/wiki/Geschichte
https://fr.encyclopedia.example/wiki/Histoire https://es.encyclopedia.example/wiki/Historia https://www.university.example/courses https://physics.university.example/people
https://m.weather.example/forecast https://www.hospital.example/patients https://museum.example/exhibitions https://www.theatre.example/tickets
https://recipes.example/bread https://blog.kitchen.example/soup https://travel.example/en/italy https://www.trains.example/timetable https://maps.example/street
https://forum.bicycle.example/thread/12 https://www.school.example/teachers https://research.institute.example/papers https://journal.example/issue/7
https://www.government.example/forms https://court.example/decisions https://parliament.example/debates https://www.football-club.example/matches
https://orchestra.example/concerts https://www.bookshop.example/novels https://author.example/biography https://www.farmers-market.example/stalls
https://code.example/project/readme https://www.software.example/manual https://blog.engineering.example/databases https://photo.example/landscapes
https://the-history-of-things.example/en https://other-thoughts.example/ https://www.mountain-hut.example/de/ https://on-the-river.example/fr/
""".split()

TABLE_BITS, GRAMS = 16, (3, 4, 5)


def parted(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host``, its A-Z in lower case, and ``path``; both are empty for a null or one without ``://``."""
    rest = F.when(F.locate("://", "url") > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumn("host", host).withColumn("path", F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1))


def rule_for(host: str, path: str, rules: dict[tuple[str, str], str]) -> tuple[str, str] | None:
    """The longest of ``rules``, by host and path, whose host is ``host`` or above it and whose path begins ``path``."""
    labels = host.split(".")
    above = {".".join(labels[i:]) for i in range(len(labels))}
    fits = [rule for rule in rules if rule[0] in above and path.startswith(rule[1])]
    return max(fits, key=lambda rule: len(rule[0] + rule[1]), default=None)


def grams(host: str, path: str) -> list[int]:
    """Weights used by a URL: the hashed n-grams of its host and of its path."""
    out = []
    for text in (f"h^{host}$".encode(), f"p^{path}$".encode()):
        out += [zlib.crc32(text[i : i + n], text[0]) & (1 << TABLE_BITS) - 1 for n in GRAMS for i in range(1, len(text) - n + 1)]
    return out or [0]


def fitted(urls: list[tuple[str, str, bool]], steps: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights, the last a constant, from ``(host, path, blocked)`` rows."""
    weights = np.zeros((1 << TABLE_BITS) + 1)
    if not urls:
        return weights
    rows = [grams(host, path) for host, path, _ in urls]
    truth, sizes = np.array([x[2] for x in urls], float), np.array([len(x) for x in rows])
    used, index = np.unique(np.concatenate(rows), return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), sizes)
    value = 1 / np.sqrt(sizes)
    own, seen, constant, seen_constant = np.zeros(len(used)), np.full(len(used), 1e-8), 0.0, 1e-8
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(np.bincount(owner, own[index]) * value + constant))) - truth
        slope = np.bincount(index, (error * value)[owner]) / len(rows) + penalty * own
        seen += slope**2
        seen_constant += error.mean() ** 2
        own -= 0.5 * slope / np.sqrt(seen)
        constant -= 0.5 * error.mean() / np.sqrt(seen_constant)
    weights[used], weights[-1] = own, constant
    return weights


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] = RULES, sample: int = 5000) -> DataFrame:
    """Per row of ``pages(page_id, url)``: ``page_id, host, path, rule, verdict, block_score, url``.

    A rule such as ``example.com/de/`` fits its host and all subdomains where the
    path begins with the rule's; the longest wins.  Without a rule, a URL is
    blocked if the regression gives that more than even odds.  It is fitted on
    ``sample`` rows at most of ``labelled(url, verdict)``, chosen by a hash of the
    URL; without any, nothing is blocked.  Null URLs have an empty host and
    path; repeated rows get equal verdicts.  Other columns are not read."""
    own = {(host, "/" + path): rule for rule in rules for host, _, path in [rule.partition("/")]}
    known = parted(labelled.where("url is not null").select("url", "verdict").distinct())
    known = known.orderBy(F.xxhash64("url"), "url", "verdict").limit(sample).collect()
    weights = fitted([(x.host, x.path, x.verdict == "block") for x in known])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rule, verdict, score = [], [], []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                row = grams(host, path)
                odds = weights[row].sum() / np.sqrt(len(row)) + weights[-1]
                rule.append(own.get(rule_for(host, path, own)))
                verdict.append(rules[rule[-1]] if rule[-1] else "block" if odds > 0 else "allow")
                score.append(1 / (1 + np.exp(-odds)))
            yield pa.RecordBatch.from_pydict({
                **{name: batch.column(name) for name in ("page_id", "host", "path")}, "rule": pa.array(rule, pa.string()),
                "verdict": pa.array(verdict, pa.string()), "block_score": pa.array(score, pa.float64()), "url": batch.column("url")})

    return parted(pages.select("page_id", "url")).mapInArrow(
        judged, "page_id long, host string, path string, rule string, verdict string, block_score double, url string")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to fetch every page, by the rules and what the small labelled table teaches."""
    labelled = spark.createDataFrame([(url, "block") for url in BLOCKED] + [(url, "allow") for url in ALLOWED], "url string, verdict string")
    return judge_urls(read_table(spark, base, "pages"), labelled)
