"""URL filters: each URL runs only the few rules that share a rare token with it.

A rule is indexed by one literal token that every matching URL contains, the one that
fewest of the URLs at hand contain.  A URL's tokens fetch their rules by a join, and
only those rules' regular expressions run.

There are two kinds of rules.  A site rule such as ``example.net/en/`` fits a host with
all its subdomains and every path that starts with its own.  A text rule such as
``*/tag/*`` fits anywhere in host and path; ``*`` stands for any text.  The longest
fitting site rule decides, else the longest text rule, else the URL is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table

SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TEXT_RULES = {
    "*free-bets.*": "block", "*.cheap-pills.*": "block", "*cheap-pills.*": "block", "*casino.*": "block",
    "*/porn/*": "block", "*/tag/*": "block", "*/login/*": "block", "*/cart/*": "block",
}
SPECIAL = r"([.\\+?\[\](){}|^$])"


def rule_table(spark: SparkSession, site: dict[str, str], text: dict[str, str]) -> DataFrame:
    """``rule``, ``verdict``, ``site`` and the regular expression ``pattern`` of each rule."""
    rows = [(r, v, True) for r, v in site.items()] + [(r, v, False) for r, v in text.items()]
    literal = F.regexp_replace("rule", SPECIAL, r"\\$1")
    return (spark.createDataFrame(rows, "rule string, verdict string, site boolean")
            .withColumn("pattern", F.when(F.col("site"), F.concat(F.lit(r"^([^/]*\.)?"), F.regexp_replace(literal, r"\*", r"\\*")))
                        .otherwise(F.concat(F.lit("(?s)^"), F.regexp_replace(literal, r"\*", ".*"), F.lit("$"))))
            # A token counts only if no neighbouring letter, digit or * could make it longer.
            .withColumn("tokens", F.expr(r"""
                regexp_extract_all(if(site, concat('/', rule, if(endswith(rule, '/'), '', '*')), rule),
                                   r'(?<![a-zA-Z0-9*])[a-zA-Z0-9]+(?![a-zA-Z0-9*])', 0)""")))


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_tokens(address: Column) -> Column:
    """The runs of ASCII letters and digits in a URL, and '' for rules that have no token."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(address, "[^a-zA-Z0-9]+")))


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Give each rule the one of its tokens that is rarest in ``tokens``, or '' if it has none."""
    listed = rules.select("rule", "site", F.explode_outer("tokens").alias("token"))
    counts = tokens.join(listed.select("token").distinct(), "token").groupBy("token").count()
    rarest = (listed.join(counts, "token", "left").groupBy("rule", "site")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), F.coalesce("token", F.lit(""))
                                  .alias("token")))["token"].alias("token")))
    return rules.join(rarest, ["rule", "site"])


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id``, ``host``, ``path``, the site ``rule`` that fits, the ``text_rule`` and the ``verdict``.

    NULL or a URL without ``://`` has an empty host and path and is allowed unless a rule
    fits empty text.  Each host and path is judged once, however many rows have it.  Of
    equally long rules the last in alphabetical order decides.
    """
    rows = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    tokens = (rows.select("host", "path").distinct()
              .select("host", "path", F.explode(url_tokens(F.concat("host", "path"))).alias("token")))
    best = lambda site: F.max(F.when(F.col("site") == site, F.struct(F.length("rule").alias("n"), "rule", "verdict")))
    found = (tokens.join(index_rules(rules, tokens), "token")
             .where(F.regexp(F.concat("host", "path"), F.col("pattern")))
             .groupBy("host", "path").agg(best(True).alias("by_site"), best(False).alias("by_text")))
    return (rows.join(found, ["host", "path"], "left")
            .select("id", "host", "path", F.col("by_site.rule").alias("rule"), F.col("by_text.rule").alias("text_rule"),
                    F.coalesce("by_site.verdict", "by_text.verdict", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL may be used for training."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, SITE_RULES, TEXT_RULES)).withColumnRenamed("id", "page_id")
