"""URL filters: rules found through their rarest literal token.

A rule can only match a URL that holds all of the rule's literal tokens. Each
rule is filed under the one that the fewest URLs hold; a URL's own tokens fetch
the rules to try, and only those run their regular expression.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ticksmith.llm.staging import read_table

#: Sites and their sections; the longest that fits decides.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words that mark advertising, spam, gambling and adult hosts when they stand alone between dots and hyphens.
HOST_WORDS = ("ads", "adserver", "bets", "casino", "gambling", "pills", "porn", "spam", "viagra", "xxx")


def _folded(text) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokens(text: str) -> list[str]:
    return [token for token in re.split("[^a-z0-9]+", text) if token]


def site_rule(rule: str, verdict: str) -> tuple[str, str, int, str, list[str]]:
    """A rule for a host with its subdomains and the start of a path, as in ``example.com/news/``."""
    host, slash, path = rule.partition("/")
    whole = slash + path[:path.rfind("/") + 1]
    return rule, verdict, 1000 + len(rule), rf"^([^/]*\.)?\Q{rule}\E", _tokens(f"{host}{whole}")


def host_word_rule(word: str) -> tuple[str, str, int, str, list[str]]:
    """A rule without a name that blocks hosts holding ``word``; every site rule goes before it."""
    return None, "block", 0, rf"^([^/]*[.-])?{word}[.-]", [word]


def _table(spark: SparkSession, rules: list[tuple]) -> DataFrame:
    """The rules as a table; ``rule_id`` rises with precedence."""
    rows = [F.struct(F.lit(k).cast("long").alias("rule_id"), F.lit(rule).cast("string").alias("rule"),
                     F.lit(verdict).alias("verdict"), F.lit(pattern).alias("pattern"),
                     F.array(*map(F.lit, tokens)).alias("tokens"))
            for k, (rule, verdict, _, pattern, tokens) in enumerate(sorted(rules, key=lambda r: r[2]))]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, site_rules: dict[str, str] | None = None, host_words: tuple[str, ...] = HOST_WORDS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page, repeated rows included.

    The host stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end
    (A-Z folded), the path from there up to ``?``, ``#`` or the end; without
    ``://`` and for null both are empty. A site rule fits its host and all
    subdomains if the path starts with the rule's; the longest decides and is
    named in ``rule``. Otherwise ``rule`` is null, and a host that holds one of
    ``host_words`` is blocked, any other URL allowed. Other columns are ignored.
    """
    site_rules = SITE_RULES if site_rules is None else site_rules
    rules = _table(pages.sparkSession, [site_rule(*r) for r in site_rules.items()] + [host_word_rule(w) for w in host_words])
    parts = pages.select("page_id", F.monotonically_increasing_id().alias("row"), F.coalesce("url", F.lit("")).alias("url"))
    found = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    parts = parts.select("page_id", "row", _folded(F.regexp_extract("url", found, 1)).alias("host"),
                         F.regexp_extract("url", found, 2).alias("path"))
    tokens = F.array_distinct(F.split(_folded(F.concat("host", "path")), "[^a-z0-9]+"))

    wanted = rules.select("rule_id", F.explode("tokens").alias("token"))
    seen = parts.select(F.explode(tokens).alias("token")).join(wanted.select("token").distinct(), "token").groupBy(
        "token").agg(F.count("*").alias("urls"))
    index = wanted.join(seen, "token").groupBy("rule_id").agg(F.min(F.struct("urls", "token")).alias("rarest"))
    index = index.select("rule_id", F.col("rarest.token").alias("token")).join(rules.select("rule_id", "pattern"), "rule_id")

    tried = parts.withColumn("token", F.explode(tokens)).join(index, "token", "left")
    fits = F.when(F.expr("concat(host, path) rlike pattern"), F.col("rule_id"))
    best = tried.groupBy("page_id", "row", "host", "path").agg(F.max(fits).alias("rule_id"))
    return best.join(rules.select("rule_id", "rule", "verdict"), "rule_id", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the URL filters on all pages."""
    return judge_urls(read_table(spark, root, "pages"))
