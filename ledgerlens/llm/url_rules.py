"""URL filtering by pattern rules, found through their rarest literal token.

Every rule names tokens that any URL it matches must hold. It is filed under the one that the
fewest URLs have. The tokens of the URLs fetch candidate rules by an equality join, and only
those candidates run their regular expression, so the work doesn't grow with rules times URLs.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE_SCHEMA = "rule string, pattern string, tokens array<string>, verdict string, rank long"
_TOKEN_BREAK = "[^0-9a-z]+"

#: Address rules outrank pattern rules.
_ADDRESS_RANK = 1_000_000

#: Words in host names of sites that are left out of training data.
UNWANTED_HOST_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam")


def address_rule(address: str, verdict: str) -> tuple:
    """A rule for a host with its subdomains, and the paths that start with the given one;
    the longest such rule wins. ``address``: the host in lower case, ``/``, and more."""
    host, slash, path = address.partition("/")
    # The path may end inside a token, which then isn't one of the URL's.
    whole = re.sub("[0-9a-z]+$", "", (slash + path).lower())
    tokens = [token for token in re.split(_TOKEN_BREAK, f"{host}{whole}") if token]
    return address, rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tokens, verdict, _ADDRESS_RANK + len(address)


def host_word_rule(word: str, verdict: str) -> tuple:
    """A rule for hosts that have a word between dots or hyphens."""
    return word, rf"^([^/]*[.-])?{re.escape(word)}([.-]|/|$)", [word], verdict, len(word)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z) and the path as written; both empty without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def apply_url_rules(pages: DataFrame, rules: DataFrame, default: str = "allow", url_column: str = "url") -> DataFrame:
    """All pages with ``host``, ``path``, ``rule`` and ``verdict``.

    Of several matching rules the highest rank wins, then the last by name. Pages without a
    match, null and malformed URLs included, have a null rule and the default verdict.
    ``rules`` has the columns of ``RULE_SCHEMA``; a rule without tokens is tried on every URL.
    """
    host, path = host_and_path(F.col(url_column))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    address = F.concat("host", "path")
    tokens = F.array_distinct(F.concat(F.split(F.lower("address"), _TOKEN_BREAK), F.array(F.lit(""))))
    found = pages.select("host", "path", address.alias("address")).distinct().select("*", F.explode(tokens).alias("token"))

    literals = rules.select("rule", F.explode_outer("tokens").alias("token")).withColumn("token", F.coalesce("token", F.lit("")))
    counts = found.join(literals.select("token").distinct(), "token").groupBy("token").count()
    rarest = literals.join(counts, "token", "left").groupBy("rule").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).getField("token").alias("token"))
    best = F.max(F.struct("rank", "rule", "verdict"))
    matched = found.join(rules.drop("tokens").join(rarest, "rule"), "token").where(
        F.regexp_like("address", F.col("pattern"))).groupBy("host", "path").agg(best.alias("best"))
    return pages.join(matched, ["host", "path"], "left").withColumns({
        "rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default)),
        "by_address": F.coalesce(F.col("best.rank") >= _ADDRESS_RANK, F.lit(False))}).drop("best")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every URL of the ``pages`` table."""
    pages = spark.read.parquet(os.path.join(folder, "pages.parquet")).select("page_id", "url")
    rules = [address_rule("com/", "allow"), address_rule("example.com/en/", "block"),
             address_rule("www.example.com/en/", "allow"), address_rule("net/es/", "block"),
             address_rule("net/fr/", "block"), *(host_word_rule(word, "block") for word in UNWANTED_HOST_WORDS)]
    return apply_url_rules(pages, spark.createDataFrame(rules, RULE_SCHEMA)).select(
        "page_id", "host", "path", F.when(F.col("by_address"), F.col("rule")).alias("rule"), "verdict")
