"""URL filter by rules and by the reputation of hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.llm.tables import ascii_lower, read_corpus, saved

# verdict, host, start of the path; the longest that fits a page decides
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
_URL = r"^[\s\S]*?://([^/?#]*)([^?#]*)"


def with_parts(pages: DataFrame) -> DataFrame:
    """Adds ``_host`` and ``_path`` of ``url``; both empty for NULL and for a url without ``://``."""
    url = F.coalesce("url", F.lit(""))
    return pages.withColumn("_host", ascii_lower(F.regexp_extract(url, _URL, 1))).withColumn(
        "_path", F.regexp_extract(url, _URL, 2)
    )


def _strength(level: DataFrame) -> Column:
    """How many outcomes the prior of ``level`` (n, good, parent) weighs, as a scalar.

    Beta-binomial moments: rates that scatter around their parents' no more than
    chance explains get a strong prior, others a weak one.
    """
    chance = F.col("parent") * (1 - F.col("parent"))
    scatter = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("parent"), F.lit(2)))
    excess = (scatter - F.sum(chance)) / F.nullif(F.sum((F.col("n") - 1) * chance), F.lit(0.0))
    kept = F.least(F.lit(0.99), F.greatest(F.lit(0.001), F.coalesce(excess, F.lit(0.5))))
    return level.agg(1 / kept - 1).scalar()


def reputations(outcomes: DataFrame, certainty: float = 2.0) -> DataFrame:
    """Share of good pages to expect of each host, from outcomes (_host, is_good).

    A host's rate is shrunk towards its registered domain's (the last two
    labels), that one's towards its suffix's and this towards the rate of all
    pages, each as strongly as the hosts, domains and suffixes resemble their
    parents. Returns _host, ``expected`` and the posterior bounds ``least`` and
    ``most``, ``certainty`` standard deviations away. NULL outcomes count as none;
    hosts without any get no row.
    """
    hosts = outcomes.where("is_good is not null").groupBy("_host")
    hosts = saved(hosts.agg(F.count("*").alias("n"), F.sum(F.col("is_good").cast("long")).alias("good")), "hosts")
    hosts = hosts.withColumn("_domain", F.substring_index("_host", ".", -2)).withColumn(
        "_suffix", F.substring_index("_host", ".", -1)
    )
    total = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    domains = hosts.groupBy("_domain", "_suffix").agg(*total)
    suffixes = domains.groupBy("_suffix").agg(*total)
    expected = (F.col("good") + F.col("strength") * F.col("parent")) / (F.col("n") + F.col("strength"))

    level = suffixes.withColumn("parent", suffixes.agg(F.sum("good") / F.sum("n")).scalar())
    for key, children in (("_suffix", domains), ("_domain", hosts)):
        parents = level.withColumn("strength", _strength(level)).select(key, expected.alias("parent"))
        level = children.join(parents, key)
    error = F.sqrt(F.col("expected") * (1 - F.col("expected")) / (F.col("n") + F.col("strength") + 1))
    return (
        level.withColumn("strength", _strength(level))
        .withColumn("expected", expected)
        .select("_host", "expected", (F.col("expected") - certainty * error).alias("least"), (F.col("expected") + certainty * error).alias("most"))
    )


def longest_rule(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest of ``rules`` that fits _host and _path, else NULL."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = (F.col("_host") == host) | F.col("_host").endswith(f".{host}")
        fits &= F.col("_path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def judged(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str, str]], good_share: float = 0.5) -> DataFrame:
    """``pages`` with ``_host``, ``_path``, ``_rule`` (NULL if none fits) and ``_verdict``, allow or block.

    Without a rule a page is blocked if its host's share of good pages is below
    ``good_share`` even at the upper posterior bound; hosts without outcomes are
    allowed. Repeated pages are judged alike, a page without url as host ''.
    """
    rule, says = longest_rule(rules)
    known = reputations(outcomes).select(F.col("_host").alias("_known"), "most")
    by_host = F.when(F.col("most") < good_share, "block").otherwise("allow")
    return (
        with_parts(pages)
        .join(known, F.col("_host") == F.col("_known"), "left")
        .withColumn("_rule", rule)
        .withColumn("_verdict", F.coalesce(says, by_host))
        .drop("_known", "most")
    )


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Labels pages by their text: _host and ``is_good`` (NULL without html).

    Good pages are mostly letters, mostly lower case and do not repeat few words.
    """
    shown = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    letters = F.length(F.regexp_replace(shown, r"[^\p{L}]+", ""))
    capitals = F.length(F.regexp_replace(shown, r"[^\p{Lu}]+", ""))
    visible = F.length(F.regexp_replace(shown, r"\s+", ""))
    words = F.filter(F.split(shown, r"\s+"), lambda w: w != "")
    varied = F.size(F.array_distinct(words)) >= 0.3 * F.size(words)
    good = (letters >= 0.85 * visible) & (capitals <= 0.3 * letters) & varied
    return with_parts(pages).select("_host", good.alias("is_good"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every page: by the longest rule that fits, else by its host's reputation."""
    pages = read_corpus(spark, folder, "pages")
    return judged(pages.select("page_id", "url"), page_outcomes(pages), RULES).select(
        "page_id",
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_rule").alias("rule"),
        F.col("_verdict").alias("verdict"),
    )
