"""Allow and block rules for URLs, found through their rarest literal token.

A rule names either a place (a host with its subdomains, and a path prefix) or words in a
host. Rules are a table, so a list of any length can be loaded from files. Of the whole
tokens that every URL matching a rule must contain, the one that the fewest URLs have is
the rule's index key. URLs are split into tokens once; only the rules found under these
tokens run their regular expression. Rules without any token are tried on every URL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglex.llm.tables import ascii_lower, broadcast_if_small, saved

RULE_SCHEMA = "position long, verdict string, host string, path string, words string"
#: What stands between tokens. Other scripts than Latin count as letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host with its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str = ""
    words: None = None


@dataclass(frozen=True)
class HostPattern:
    """``verdict`` for hosts that hold the words of ``words`` in a row, such as ``free-bets``."""

    verdict: str
    words: str
    host: None = None
    path: None = None


PLACE_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

#: Host words of gambling, adult, spam, advert and pharmacy sites.
HOST_PATTERNS = tuple(
    HostPattern("block", words)
    for words in ("casino", "bets", "poker", "adult", "porn", "xxx", "spam", "ads", "pills", "viagra")
)


def rule_table(spark: SparkSession, rules: Sequence[UrlRule | HostPattern]) -> DataFrame:
    """A short list of rules as a table. Long lists are better read from files."""
    row = f"struct<{RULE_SCHEMA}>"
    rows = [F.struct(*map(F.lit, (k, r.verdict, r.host, r.path, r.words))).cast(row) for k, r in enumerate(rules)]
    return spark.range(1).select(F.inline(F.array(*rows).cast(f"array<{row}>")))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise(F.lit(""))
    host = ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _quoted(text: str) -> Column:
    """A text column as a regular expression that matches just this text."""
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def _prepared(rules: DataFrame) -> DataFrame:
    """Rules with their regular expression, the tokens they need, and their rank."""
    rules = rules.select(
        "position",
        "verdict",
        ascii_lower(F.coalesce("host", F.lit(""))).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        ascii_lower(F.col("words")).alias("words"),
    )
    is_place = F.col("words").isNull()
    place = F.concat(F.when(F.col("host") == "", r"^[^\n]*").otherwise(r"^(?:[^/]*\.)?"), _quoted("host"), F.lit(r"\n"), _quoted("path"))
    pattern = F.concat(F.lit(r"^(?:[^\n]*[.-])?"), _quoted("words"), F.lit(r"(?:[.-][^\n]*)?\n"))
    # A URL's path may go on after the rule's last character, so a token there may be cut.
    whole = F.regexp_replace("path", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+\z", "")
    tokens = F.array_distinct(F.split(ascii_lower(F.when(is_place, F.concat_ws("/", "host", whole)).otherwise(F.col("words"))), _BETWEEN))
    label = F.when(is_place, F.concat("host", "path")).otherwise(F.col("words"))
    rank = F.struct(
        is_place.alias("is_place"),
        F.length(label).alias("length"),
        (-F.col("position")).alias("earlier"),
        "verdict",
        label.alias("label"),
    )
    needed = F.filter(tokens, lambda x: x != "")
    return rules.select(
        rank.alias("rank"),
        F.when(is_place, place).otherwise(pattern).alias("regex"),
        F.when(F.size(needed) > 0, needed).otherwise(F.array(F.lit(""))).alias("tokens"),
    )


def judge_urls(pages: DataFrame, rules: DataFrame | None = None, default: str = "allow") -> DataFrame:
    """Judge the url of every row of ``pages`` and keep its other columns.

    ``rules`` has the columns of ``RULE_SCHEMA``: a verdict for either a host and path or
    for words. An empty host stands for all hosts. Without ``rules``, ``PLACE_RULES`` and
    ``HOST_PATTERNS`` apply.

    Adds host, path, rule (label of the longest place rule that fits, else null),
    pattern (of a host pattern that decided, else null) and verdict. A place rule
    outranks every pattern; of patterns, the longest wins. Ties go to the rule with the
    smallest position, then to ``block``. A null URL, or one without ``://``, has an empty
    host and path and gets ``default`` unless a rule for all hosts fits.
    """
    if rules is None:
        rules = rule_table(pages.sparkSession, (*PLACE_RULES, *HOST_PATTERNS))
    rules = saved(_prepared(rules), "url-rules")

    host, path = url_parts(F.col("url"))
    urls = saved(pages.select(host.alias("host"), path.alias("path")).groupBy("host", "path").agg(F.count("*").alias("urls")), "urls")
    found = F.split(ascii_lower(F.concat_ws("/", "host", "path")), _BETWEEN)
    url_tokens = urls.select("host", "path", "urls", F.explode(F.array_union(F.array(F.lit("")), found)).alias("token"))
    rule_tokens = rules.select("rank", "regex", F.explode("tokens").alias("token"))
    wanted = broadcast_if_small(rule_tokens.select("token").distinct())
    frequency = url_tokens.join(wanted, "token").groupBy("token").agg(F.sum("urls").alias("seen"))
    rarest = F.min_by("token", F.struct(F.coalesce("seen", F.lit(0)), "token")).alias("token")
    index = saved(rule_tokens.join(frequency, "token", "left").groupBy("rank", "regex").agg(rarest), "url-rule-index")

    fits = F.expr("concat(host, '\\n', path) rlike regex")
    best = url_tokens.join(broadcast_if_small(index), "token").where(fits).groupBy("host", "path").agg(F.max("rank").alias("_best"))
    is_place, label = F.col("_best.is_place"), F.col("_best.label")
    return (
        pages.drop("host", "path", "rule", "pattern", "verdict", "_best")
        .withColumns({"host": host, "path": path})
        .join(best, ["host", "path"], "left")
        .withColumns(
            {
                "rule": F.when(is_place, label),
                "pattern": F.when(~is_place, label),
                "verdict": F.coalesce("_best.verdict", F.lit(default)),
            }
        )
        .drop("_best")
    )
