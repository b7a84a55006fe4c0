"""URL filters: explicit rules first, then an empirical-Bayes reputation of the host.

Few hosts have enough labelled pages to be judged by their own share of bad ones. So the
share is shrunk: a suffix towards all pages, a registered domain towards its suffix, and a
host towards its domain. How strongly follows from how much the groups of a level differ.
A host is blocked when even the lower bound of its bad share is above a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.frames import pack, read, unpack

# A rule holds for its host and all subdomains where the path begins like its own; the longest wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Suffixes of two labels under which domains are registered.
WIDE_SUFFIXES = ["ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
                 "com.mx", "com.tr", "gov.uk", "org.uk"]
MAX_BAD_SHARE = 0.35
# Standard deviations between the mean and the bound, about 5 % on one side.
BOUND = 1.645


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, ASCII capitals lowered; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


# IP addresses have no suffix or domain in common; each stands alone.
ADDRESS = r"^(\d+(\.\d+){3}|\[.*\])$"


def _strength(groups: DataFrame) -> tuple[float, float]:
    """Bad share of all pages, and how many pages the prior of a group counts for.

    Two pages of one group are both bad more often than two of different groups; the
    beta-binomial model turns that excess into the weight of the prior.
    """
    pages, bad, pairs, both = groups.agg(
        F.sum("n"), F.sum("bad"), F.sum(F.col("n").cast("double") * (F.col("n") - 1)),
        F.sum(F.col("bad").cast("double") * (F.col("bad") - 1))).first()
    mean = (float(bad or 0) + 0.5) / (float(pages or 0) + 1)
    alike = ((both or 0.0) / pairs - mean ** 2) / (mean * (1 - mean)) if pairs else 0.0
    alike = min(max(alike, 0.001), 0.999)
    return mean, 1 / alike - 1


def reputations(outcomes: DataFrame) -> DataFrame:
    """For each ``host`` of labelled pages and hosts without labels: posterior ``share`` of bad pages and its ``bound``.

    ``outcomes`` has the columns ``host`` and ``bad`` (boolean; null: not labelled).
    """
    name = F.regexp_replace("host", r"^.*@|:\d*$", "")
    labels = F.when(name.rlike(ADDRESS), F.array(name)).otherwise(F.split(name, r"\."))
    last = lambda k: F.array_join(F.slice(labels, F.greatest(F.size(labels) - k + 1, F.lit(1)), F.lit(k)), ".")
    wide = last(2).isin(WIDE_SUFFIXES)
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad")) \
        .withColumn("suffix", F.when(wide, last(2)).otherwise(last(1))) \
        .withColumn("domain", F.when(wide, last(3)).otherwise(last(2)))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    mean, weight = _strength(suffixes)
    shrunk = lambda prior, weight: (prior * weight + F.col("bad")) / (F.lit(weight) + F.col("n"))
    suffixes = suffixes.select("suffix", shrunk(F.lit(mean), weight).alias("suffix_share"))
    domains_weight, hosts_weight = _strength(domains)[1], _strength(hosts)[1]
    domains = domains.join(suffixes, "suffix") \
        .select("domain", "suffix", shrunk(F.col("suffix_share"), domains_weight).alias("domain_share"))
    share = shrunk(F.col("domain_share"), hosts_weight)
    spread = F.sqrt(share * (1 - share) / (F.col("n") + hosts_weight + 1))
    return hosts.join(domains, ["suffix", "domain"]).select("host", share.alias("share"), (share - BOUND * spread).alias("bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] | None = None,
               max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits, ``bad_share`` and ``verdict`` (allow or block).

    ``outcomes`` has ``page_id`` and ``bad``; a page labelled more than once is bad if any label
    says so. Without a rule, a page is blocked if the lower bound of its host's bad share is
    above ``max_bad_share``. Null urls and those without ``://`` have an empty host, which is
    judged like any other. Repeated pages are judged alike and count in the host's share each time.
    """
    table = pack(pages, page_id=F.col("page_id"), host=host_of(F.col("url")), path=path_of(F.col("url")))
    labelled = outcomes.groupBy(F.col("page_id").alias("labelled")).agg(F.max("bad").alias("bad"))
    known = reputations(table.select("page_id", "host").join(labelled, F.col("page_id") == F.col("labelled"), "left"))
    judged = table.join(known.withColumnRenamed("host", "of"), F.col("host") == F.col("of"))
    rules = RULES if rules is None else rules
    judged = judged.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    own = F.when(F.col("bound") > max_bad_share, "block").otherwise("allow")
    return unpack(judged, host=F.col("host"), path=F.col("path"), rule=F.col("rule"), bad_share=F.col("share"),
                  verdict=F.coalesce(by_rule, own))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page under ``root``. A page is bad if its label says toxic or of poor quality."""
    outcomes = read(spark, root, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return judge_urls(read(spark, root, "pages").select("page_id", "url"), outcomes).drop("url")
