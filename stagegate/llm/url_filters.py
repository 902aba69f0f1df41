"""URL allow and block rules, looked up by their rarest literal token.

A rule names a host and the start of a path.  It fits the host itself and all
of its subdomains, when the URL's path starts with the rule's path.  Of the
rules that fit, the one with the longest text decides.

Every rule is indexed by the one of its whole tokens that the given URLs use
least.  A URL's tokens fetch the rules that could fit, and only those run
their regular expression.  Everything is built-in functions and equality
joins, so the rule list may be as long as it likes.

A null URL, or one without ``://``, has an empty host and path; no rule fits
it.  Rows that repeat a page_id each get a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULE_SCHEMA = "host string, path string, verdict string"
DEFAULT_RULES = (
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def default_rules(spark: SparkSession) -> DataFrame:
    """The rules that apply when a caller has none of their own."""
    return spark.createDataFrame(list(DEFAULT_RULES), RULE_SCHEMA)


def _literal(column: str) -> Column:
    """The column's text as a regular expression that matches just this text."""
    return F.regexp_replace(column, r"([^A-Za-z0-9_\x{80}-\x{10FFFF}])", r"\\$1")


def _tokens(text: Column) -> Column:
    """The distinct runs of letters and digits between punctuation marks."""
    return F.array_distinct(F.filter(F.split(text, r"[./?#:@&=_~%+-]"), lambda t: t != ""))


def split_urls(pages: DataFrame) -> DataFrame:
    """page_id, host (A-Z lower-cased) and path of each URL."""
    url = F.coalesce(F.col("url"), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.select(F.col("page_id").alias("page_id"), F.translate(host, UPPER, LOWER).alias("host"),
                        path.alias("path"))


def _indexed_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Each rule with its pattern, under its token of fewest uses among the URLs.

    Of rules that differ in their verdict only, the one that blocks counts.

    A path that does not end in a separator may end inside a URL's token, so
    its last token is no index entry; the host always supplies one.
    """
    whole_host = F.when(F.col("path") == "", F.lit(r"(/|\z)")).otherwise("")
    rules = (rules.groupBy(F.translate("host", UPPER, LOWER).alias("host"), "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("rule", F.concat("host", "path"))
             .withColumn("pattern", F.concat(F.lit(r"^([^/]*\.)?"), _literal("rule"), whole_host)))
    whole = F.regexp_replace("rule", r"[^./?#:@&=_~%+-]*$", "")
    whole = F.when(F.col("path") == "", F.col("host")).otherwise(whole)
    listed = rules.withColumn("token", F.explode(_tokens(whole)))
    uses = (url_tokens.join(listed.select("token").distinct(), "token", "left_semi")
            .groupBy("token").agg(F.count(F.lit(1)).alias("uses")))
    return (listed.join(uses, "token", "left")
            .groupBy("rule", "pattern", "verdict")
            .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "token")).alias("least"))
            .select(F.col("least.token").alias("token"), "rule", "pattern", F.col("verdict").alias("says")))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule (the one that decides, else null) and verdict."""
    urls = (split_urls(pages).withColumn("_row", F.monotonically_increasing_id())
            .withColumn("_target", F.concat("host", "path")))
    by_token = urls.withColumn("token", F.explode_outer(_tokens(F.col("_target"))))
    index = _indexed_rules(rules, by_token.select("token"))
    fits = by_token.join(index, (by_token["token"] == index["token"])
                         & F.expr("_target rlike pattern"), "left")
    best = F.max(F.when(F.col("rule").isNotNull(), F.struct(F.length("rule").alias("n"), "rule", "says")))
    return (fits.groupBy("_row", "page_id", "host", "path").agg(best.alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.says", F.lit(otherwise)).alias("verdict")))
