"""URL filters: rules found through their rarest literal token.

A rule is a regular expression over host and path, with the literal tokens that
every URL it matches contains. Each rule is filed under the one of them that
fewest URLs have. The tokens of a URL fetch its candidate rules with a join,
and only those run their expression. Rules are a table, so there may be millions
of them. Everything runs on built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from littoral.tables import read_table

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host + path; of several matches the highest ``weight`` decides.

    ``name`` is reported as the rule; None for rules that stay anonymous.
    """

    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    weight: int = 0
    name: str | None = None


def prefix_rule(prefix: str, verdict: str) -> UrlRule:
    """Rule for a host with all its subdomains and the paths that start as given; longer ones win.

    The last path segment may be cut anywhere, so it is no token unless a slash ends it.
    """
    host, slash, path = prefix.partition("/")
    whole = re.split(r"[^0-9a-z]+", f"{host}/{path.rpartition('/')[0]}".lower())
    return UrlRule(rf"^(?:[^/]*\.)?\Q{host}{slash}{path}\E", tuple(t for t in whole if t), verdict,
                   len(prefix), prefix)


def host_word_rule(word: str, verdict: str = BLOCK) -> UrlRule:
    """Rule for hosts with the word as a whole part between dots or hyphens."""
    return UrlRule(rf"^(?:[^/]*[.-])?{word}(?:[.-][^/]*)?(?:/|$)", (word,), verdict)


SITE_RULES = (
    prefix_rule("org/", ALLOW),
    prefix_rule("example.org/es/", BLOCK),
    prefix_rule("example.org/en/1", BLOCK),
    prefix_rule("com/fr/", ALLOW),
    prefix_rule("com/de/", BLOCK),
)

# Words in host names of sites that no corpus wants.
UNWANTED_HOST_WORDS = ("adult", "bets", "betting", "casino", "escort", "jackpot", "malware", "phishing",
                       "pills", "poker", "porn", "spam", "torrent", "viagra", "warez", "xxx")

DEFAULT_RULES = SITE_RULES + tuple(host_word_rule(word) for word in UNWANTED_HOST_WORDS)


def url_part(url: F.Column, group: int) -> F.Column:
    """Host (1) or path (2) of a URL; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", group)


def url_host(url: F.Column) -> F.Column:
    """Host with ASCII letters in lower case."""
    return F.translate(url_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rule_table(spark: SparkSession, rules: Iterable[UrlRule] = DEFAULT_RULES) -> DataFrame:
    """A short list of rules as a table: pattern, tokens, weight, verdict and rule (the name)."""
    rows = [F.struct(F.lit(rule.pattern).alias("pattern"),
                     F.array(*map(F.lit, rule.tokens)).cast("array<string>").alias("tokens"),
                     F.lit(rule.weight).alias("weight"), F.lit(rule.verdict).alias("verdict"),
                     F.lit(rule.name).cast("string").alias("rule")) for rule in rules]
    kind = "array<struct<pattern:string,tokens:array<string>,weight:int,verdict:string,rule:string>>"
    return spark.range(1).select(F.inline(F.array(*rows).cast(kind)))


def filed_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Rules with the one ``token`` of theirs that fewest URLs have; the empty token if they have none."""
    own = rules.withColumn("token", F.explode(F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit("")))))
    counts = (tokens.join(own.select("token").distinct(), "token", "left_semi")
              .groupBy("token").agg(F.count("*").alias("n")))
    return (own.join(counts, "token", "left").groupBy("pattern", "weight", "verdict", "rule")
            .agg(F.min_by("token", F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token")))


def judge_urls(pages: DataFrame, rules: DataFrame | None = None, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``id_col``, host, path, rule and verdict of each row; URLs without a matching rule are allowed.

    ``rules`` is a table as ``rule_table`` gives it, by default that of
    ``DEFAULT_RULES``. A rule without tokens, or with null ones, runs on every URL. A
    null URL counts as one without ``://``: host and path are empty. Each
    distinct URL is judged once. Other columns are not read.
    """
    rules = rule_table(pages.sparkSession) if rules is None else rules
    rows = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                        url_part(F.col(url_col), 2).alias("path"))
    target = F.concat("host", "path")
    words = F.array_union(F.split(F.lower("target"), "[^0-9a-z]+"), F.array(F.lit("")))
    tokens = rows.select(target.alias("target")).distinct().select("target", F.explode(words).alias("token"))
    judged = (tokens.join(filed_rules(rules, tokens), "token").filter(F.rlike("target", F.col("pattern")))
              .groupBy("target").agg(F.max(F.struct("weight", "verdict", "rule")).alias("best")))
    return (rows.withColumn("target", target).join(judged, "target", "left")
            .select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict")))


def judge_urls_query(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return judge_urls(read_table(spark, tables, "pages"))
