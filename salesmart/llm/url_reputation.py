"""Judge urls by the reputation of their hosts, with explicit rules before it.

Labelled page outcomes are counted per host. A host's rate of bad pages is then shrunk towards its
registered domain's, the domain's towards its suffix's, and the suffix's towards the overall rate.
Each level is a beta-binomial prior whose weight comes from how much the rates of siblings differ
beyond chance, so hosts with few pages are judged mostly by their family. A host is blocked when even
the lower bound of its posterior rate is well above the overall rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.workspace import Workspace

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, lower-cased in ASCII."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def noisy_page(html: Column) -> Column:
    """Outcome of a page by its text: true where runs of symbols fill more than a hundredth of it.
    Null for a page without html."""
    symbols = F.length(html) - F.length(F.translate(html, "%$*|!", ""))
    return F.when(F.length(html) > 0, symbols > 0.01 * F.length(html))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule ``(verdict, host, path)`` that fits, as its text and its verdict.

    A rule fits its host and all subdomains where the url's path starts with the rule's."""
    name = verdict = F.lit(None).cast("string")
    for decision, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, F.lit(rule_host + rule_path)).otherwise(name)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def _prior_weight(children: DataFrame) -> float:
    """Pages that a prior counts for, from the spread of ``bad / pages`` around ``prior``."""
    chance = F.col("prior") * (1 - F.col("prior"))
    gap = F.col("bad") / F.col("pages") - F.col("prior")
    row = children.agg(F.sum(F.col("pages") * gap * gap).alias("spread"), F.sum(chance).alias("expected"),
                       F.sum((F.col("pages") - 1) * chance).alias("scale")).first()
    if not row["scale"]:
        return 1.0
    alike = min(max((row["spread"] - row["expected"]) / row["scale"], 0.001), 0.999)
    return 1 / alike - 1


def host_reputation(spark: SparkSession, outcomes: DataFrame, second_level: Sequence[str] = ("co.uk", "com.au"),
                    bound: float = 1.645) -> DataFrame:
    """Posterior rate of bad pages per host from ``outcomes (host, bad boolean)``.

    Returns ``host``, ``pages``, ``bad``, ``rate`` and ``low``, the lower bound ``bound`` standard
    deviations below the rate. The suffix is the last label of a host, or two where
    ``second_level`` lists them; the registered domain has one label more. Rows with a null outcome
    or host are not counted; without any outcome the result is empty.
    """
    space = Workspace(spark, "host-reputation")
    labels = F.split("host", r"\.")
    last_two = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".")
    size = F.when(last_two.isin(*second_level), 2).otherwise(1)
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), F.size(labels)), ".")
    totals = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    hosts = space.write(
        outcomes.where("host is not null and bad is not null").groupBy("host")
        .agg(F.count("*").alias("pages"), F.sum(F.col("bad").cast("long")).alias("bad"))
        .withColumn("suffix", last(size)).withColumn("domain", last(size + 1)), "hosts")
    domains = space.write(hosts.groupBy("domain", "suffix").agg(*totals), "domains")
    suffixes = space.write(domains.groupBy("suffix").agg(*totals), "suffixes")
    all_pages = suffixes.agg(*totals).first()
    overall = (all_pages["bad"] or 0) / (all_pages["pages"] or 1)

    def shrunk(level: DataFrame) -> tuple[DataFrame, float]:
        weight = _prior_weight(level)
        return level.withColumn("rate", (F.col("bad") + weight * F.col("prior")) / (F.col("pages") + weight)), weight

    suffixes, _ = shrunk(suffixes.withColumn("prior", F.lit(overall)))
    domains, _ = shrunk(domains.join(suffixes.select("suffix", F.col("rate").alias("prior")), "suffix"))
    domains = space.write(domains, "domain-rates")
    hosts, weight = shrunk(hosts.join(domains.select("domain", F.col("rate").alias("prior")), "domain"))
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("pages") + weight + 1))
    return space.write(hosts.select("host", "pages", "bad", "rate", (F.col("rate") - bound * spread).alias("low")),
                       "reputation")


def judge_urls(spark: SparkSession, pages: DataFrame, outcome: Column, rules: Sequence[tuple[str, str, str]] = (),
               limit: float = 0.5, id_column: str = "page_id", url_column: str = "url",
               excess: float = 2.0) -> DataFrame:
    """Allow or block every page: by the longest rule that fits, else by its host's reputation.

    A host is blocked when the lower bound of its rate of bad pages is over ``limit``, or when the odds at
    that bound are over ``excess`` times those of all pages. ``outcome`` is a boolean expression over ``pages``, true for a bad page and null for one without a
    label. Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``low``, the bound that
    the verdict rests on. A null url, or one without ``://``, has an empty host and path; such pages
    share one reputation. A host without labelled pages is allowed.
    """
    placed = pages.select(F.col(id_column).alias("page_id"), url_host(F.col(url_column)).alias("host"),
                          url_path(F.col(url_column)).alias("path"), outcome.alias("bad"))
    known = host_reputation(spark, placed.select("host", "bad"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    total = known.agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages")).first()
    overall = (total["bad"] or 0) / (total["pages"] or 1)
    usual = excess * overall / (1 - overall + excess * overall)
    own = F.when(F.col("low") > min(limit, usual), "block").otherwise("allow")
    return placed.drop("bad").join(known.select("host", "low"), "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, own).alias("verdict"), "low")
