"""URL filtering by rules and, where no rule fits, by the reputation of the host.

Reputation is the share of good pages, shrunk by empirical Bayes: a host with
few labelled pages leans on its registered domain, that on its suffix, and that
on all pages. How strongly each level leans is estimated from how much its
members differ.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ["suffix", "domain", "host"]
#: Common public suffixes of several labels, under which anyone can register; a single last label always is one.
SUFFIXES = frozenset(f"{second}.{country}" for country, seconds in {
    "ar": "com edu gob gov net org", "au": "asn com edu gov id net org", "bd": "com edu gov net org", "br": "art blog com edu gov net org",
    "cn": "ac com edu gov net org", "co": "com edu gov net org", "eg": "com edu gov net org", "es": "com edu gob nom org",
    "hk": "com edu gov idv net org", "id": "ac co go net or sch web", "il": "ac co gov muni net org", "in": "ac co edu firm gen gov ind net nic org res",
    "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go ne or sc", "kr": "ac co go ne or pe re", "mx": "com edu gob net org",
    "my": "com edu gov net org", "ng": "com edu gov net org", "nz": "ac co geek govt iwi maori net org school", "pe": "com edu gob net org",
    "ph": "com edu gov net org", "pk": "com edu gov net org", "pl": "com edu gov net org", "pt": "com edu gov org",
    "sa": "com edu gov net org", "sg": "com edu gov net org", "th": "ac co go in net or", "tr": "bel com edu gov k12 net org web",
    "tw": "com edu gov idv net org", "ua": "com edu gov in net org", "uk": "ac co gov ltd me net nhs org plc police sch",
    "uy": "com edu gub net org", "ve": "co com edu gob net org", "vn": "ac com edu gov net org", "za": "ac co edu gov law net org school web",
}.items() for second in seconds.split())
#: A word that carries repeated or stray symbols, as in generated junk.
JUNK_WORD = r"[\p{L}\p{N}.,](!!|%%%|\$\$\$|###|\*\*\*|&amp;&amp;&amp;)|> ?\| | \| "


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): after the first ``://`` up to ``/ ? #``, then up to ``? #``; empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def matched_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that covers the page, or null.

    A rule covers its host and all subdomains where the path starts with its own.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        of, _, start = rule.partition("/")
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def looks_good(html: Column, most_junk: float = 0.05) -> Column:
    """Whether at most a twentieth of a page's words carry junk symbols; null without markup."""
    return F.regexp_count(html, F.lit(JUNK_WORD)) <= most_junk * (F.regexp_count(html, F.lit(r"\s")) + 1)


def suffix_labels(host: Column, suffixes: Collection[str]) -> Column:
    """How many labels the longest of ``suffixes`` that ends the host has; 1 if none does."""
    found = F.lit(1)
    for n in sorted({s.count(".") + 1 for s in suffixes} - {1}):
        known = [s for s in suffixes if s.count(".") + 1 == n]
        found = F.when(F.substring_index(host, ".", -n).isin(known), n).otherwise(found)
    return found


def host_reputations(outcomes: DataFrame, suffixes: Collection[str] = SUFFIXES) -> DataFrame:
    """(host, rate, spread) from columns host and good: posterior mean and deviation of a host's share of good pages.

    Rows with a null outcome only name their host. ``suffix`` is the longest of
    ``suffixes`` that ends a host, or else its last label; ``domain`` has one label more.
    """
    counted = outcomes.groupBy("host").agg(
        F.count("good").cast("double").alias("n"), F.coalesce(F.sum(F.col("good").cast("double")), F.lit(0.0)).alias("good")
    )
    labels = F.split("host", r"\.")
    size = suffix_labels(F.col("host"), suffixes)
    domain, suffix = (F.array_join(F.slice(labels, -F.least(n, F.size(labels)), n), ".") for n in (size + 1, size))
    hosts = stored(counted.select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "good"), "host-outcomes")
    total = hosts.agg(F.sum("good"), F.sum("n")).first()
    level = hosts.select("suffix").distinct().withColumn("prior", F.lit(((total[0] or 0) + 1) / ((total[1] or 0) + 2)))
    for name, below in zip(LEVELS, [*LEVELS[1:], None]):
        counts = hosts.groupBy(name).agg(F.sum("n").alias("n"), F.sum("good").alias("good")) if below else hosts.select(name, "n", "good")
        level = stored(level.join(counts, name), f"{name}-outcomes")
        # Members' squared distance from their priors, against what chance alone gives.
        noise = F.col("prior") * (1 - F.col("prior"))
        seen = level.where("n > 0").agg(
            F.sum((F.col("good") - F.col("n") * F.col("prior")) ** 2 / F.col("n")).alias("far"),
            F.sum(noise).alias("chance"), F.sum(noise * (F.col("n") - 1)).alias("pairs"),
        ).first()
        alike = (seen.far - seen.chance) / seen.pairs if seen.pairs else 0.0
        weight = 1 / min(max(alike, 1e-3), 0.5) - 1
        size = F.col("n") + weight
        rate = (F.col("good") + weight * F.col("prior")) / size
        level = level.select(name, rate.alias("rate"), F.sqrt(rate * (1 - rate) / (size + 1)).alias("spread"))
        if below:
            members = hosts.select(name, below).distinct()
            level = members.join(level, name).select(below, F.col("rate").alias("prior"))
            if below == "domain":
                level = level.groupBy(below).agg(F.max("prior").alias("prior"))
    return level


def judge_urls(
    pages: DataFrame, rules: dict[str, str], good: Column, floor: float = 0.5, deviations: float = 2.0, suffixes: Collection[str] = SUFFIXES
) -> DataFrame:
    """page_id, host, path, rule, verdict, rate and bound for every row with a url.

    A rule decides where one fits. Elsewhere a page is blocked if its host's
    share of good pages lies below ``floor`` with confidence: ``bound``, the
    posterior mean plus ``deviations`` deviations, is under it. Null urls have an
    empty host, which has a reputation like any other; ``good`` may be null. Sites
    are told apart by the public ``suffixes``.
    """
    host, path = url_parts(F.col("url"))
    parts = stored(pages.select("page_id", host.alias("host"), path.alias("path"), good.alias("good")), "url-parts")
    known = stored(host_reputations(parts, suffixes), "reputations")
    judged = parts.withColumn("rule", matched_rule(F.col("host"), F.col("path"), rules)).join(known, "host")
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None)
    bound = F.least(F.col("rate") + deviations * F.col("spread"), F.lit(1.0))
    own = F.when(bound < floor, "block").otherwise("allow")
    verdict = F.coalesce(verdicts[F.col("rule")], own) if rules else own
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "rate", bound.alias("bound"))
