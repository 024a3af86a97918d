"""URL filter: explicit rules first, else the reputation of the page's host.

Reputation comes from labelled page outcomes. Counts of good and bad pages are shrunk
through beta-binomial priors: a suffix leans on all pages, a registered domain on its
suffix, a host on its domain, so a host with few labels is judged mostly by its parents
and one with many by itself. A host passes if the lower bound of its posterior share of
good pages reaches the threshold. Everything is DataFrame expressions; labels are counted
per host before anything is joined.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.suffixes import TWO_LABEL_SUFFIXES

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/ ? #`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that covers the url, or null.

    A rule covers its host and all subdomains where the path starts with the rule's path.
    """
    tests = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, rest = rule.partition("/")
        tests.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + rest), F.lit(rule)))
    return F.coalesce(*tests) if tests else F.lit(None).cast("string")


def _listed(pair: Column, suffixes: Collection[str]) -> Column:
    """Whether two labels are one of ``suffixes``; one long literal, as thousands of them slow planning."""
    return F.lit(f" {' '.join(suffixes)} ").contains(F.concat(F.lit(" "), pair, F.lit(" ")))


def suffix_of(host: Column, suffixes: Collection[str] = TWO_LABEL_SUFFIXES) -> Column:
    """``com`` for most hosts, ``co.uk`` for those under one of the two-label ``suffixes``."""
    pair = F.substring_index(host, ".", -2)
    return F.when(_listed(pair, suffixes), pair).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column, suffixes: Collection[str] = TWO_LABEL_SUFFIXES) -> Column:
    """The registered domain: the suffix and the label before it."""
    return F.when(_listed(F.substring_index(host, ".", -2), suffixes),
                  F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def host_reputation(hosts: DataFrame, outcomes: DataFrame, bound_sd: float = 1.64,
                    suffixes: Collection[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """``host, n_labelled, mean, bound`` for every distinct host of ``hosts`` and ``outcomes``.

    ``outcomes`` has ``host`` and boolean ``good``; rows with a null in either or an
    empty host are left out. ``mean`` is the posterior share of good pages, ``bound`` lies ``bound_sd``
    standard deviations below it. The weight of each prior is fitted to how much the shares
    of its children differ. Without any outcome every mean is one half. ``suffixes`` are those
    of two labels; all others have one.
    """
    counts = (outcomes.filter("host != '' AND good IS NOT NULL").groupBy("host")
              .agg(F.count("*").alias("n"), F.count_if("good").alias("g"))
              .unionByName(hosts.select("host", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("g"))
                           .filter("host IS NOT NULL").distinct())
              .groupBy("host").agg(F.sum("n").alias("n"), F.sum("g").alias("g"))
              .withColumn("domain", domain_of(F.col("host"), suffixes)).withColumn("suffix", suffix_of(F.col("host"), suffixes)))
    level = counts.groupBy().agg(((F.coalesce(F.sum("g"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("up"))
    parents: list[str] = []
    for names in (["suffix"], ["suffix", "domain"], ["suffix", "domain", "host"]):
        own = counts.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("g").alias("g"))
        # The first parent is a single row: all pages together.
        own = own.join(level.select(*parents, "up"), parents) if parents else own.join(F.broadcast(level))
        level = _shrunk(own, names)
        parents = names
    spread = F.sqrt(F.col("up") * (1 - F.col("up")) / (F.col("n") + F.col("weight") + 1))
    return level.select("host", F.col("n").alias("n_labelled"), F.col("up").alias("mean"),
                        (F.col("up") - bound_sd * spread).alias("bound"))


def _shrunk(own: DataFrame, names: list[str]) -> DataFrame:
    """Posterior means ``up`` of one level whose rows carry their parent's mean as ``up``.

    The prior's weight is the moment estimate over the level: expected squared distance of
    ``g / n`` from the parent is ``q (1/n + (1 - 1/n) / (weight + 1))`` with ``q = up (1 - up)``.
    """
    q = F.col("up") * (1 - F.col("up"))
    seen = F.col("n") > 1
    extra = F.sum(F.when(seen, F.col("n") * F.pow(F.col("g") / F.col("n") - F.col("up"), 2) - q))
    room = F.sum(F.when(seen, q * (F.col("n") - 1)))
    share = F.least(F.lit(0.5), F.greatest(F.lit(0.001), F.coalesce(extra / room, F.lit(0.1))))
    weight = own.groupBy().agg((1 / share - 1).alias("weight"))
    return own.join(F.broadcast(weight)).select(
        *names, "n", "weight", ((F.col("g") + F.col("weight") * F.col("up")) / (F.col("n") + F.col("weight"))).alias("up"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], min_good: float = 0.6) -> DataFrame:
    """``page_id, host, path, rule, verdict, bound`` for every page; ``verdict`` is ``allow`` or ``block``.

    ``rules`` maps ``host/path`` to a verdict. ``outcomes`` has ``url`` and boolean
    ``good``. Where no rule covers a url, it is allowed if its host's ``bound`` reaches
    ``min_good``. A null url or one without ``://`` has an empty host, which is judged like
    any other.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    known = host_reputation(urls.select("host"), outcomes.select(url_host(F.col("url")).alias("host"), "good"))
    given = reduce(lambda c, r: c.when(F.col("rule") == r, F.lit(rules[r])), rules, F.when(F.lit(False), F.lit("")))
    judged = given.otherwise(F.when(F.col("bound") >= min_good, F.lit("allow")).otherwise(F.lit("block")))
    return urls.join(known.select("host", "bound"), "host", "left").select(
        "page_id", "host", "path", "rule", judged.alias("verdict"), "bound")
