"""URL filtering by pattern rules, indexed by their rarest literal token.

A rule is a regular expression over host and path, and names literal tokens
that every matching URL contains. Each rule is indexed under the one of its
tokens that fewest URLs hold. A URL's own tokens then fetch the few rules worth
trying, and only those run their regular expressions; a long rule list costs a
look-up per token instead of one pattern match per rule and URL.

Distinct addresses are judged once and their verdicts joined back, so one very
common URL costs no more than any other.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN_BREAK = r"[^A-Za-z0-9]+"
#: Longest rule list that is broadcast; longer lists are joined by a shuffle on the token.
BROADCAST_RULES = 100_000


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` searches host + path; ``tokens`` are whole alphanumeric runs in every match.

    The rule with the highest ``rank`` decides, and among equals the longest ``name``.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0


def site_rule(verdict: str, place: str) -> UrlRule:
    """A rule for a host with its subdomains and a path prefix, such as ``example.com/en/``."""
    host, _, path = place.partition("/")
    # A prefix may end inside a longer token, so a last token without a delimiter after it can't index.
    ended = re.sub(r"[A-Za-z0-9]+$", "", f"{host}/{path}")
    tokens = tuple(dict.fromkeys(t for t in re.split(TOKEN_BREAK, ended) if t))
    return UrlRule(place, verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape('/' + path)}", tokens, rank=1)


def host_word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for hosts that hold ``word`` between dots or dashes."""
    return UrlRule(word, verdict, rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-][^/]*)?(?:/|$)", (word,))


SITE_RULES: tuple[UrlRule, ...] = (
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
)
#: Words in a host name that mark adult and gambling sites.
HOST_WORDS = ("adult", "casino", "escort", "gambling", "porn", "sex", "xxx")
RULES: tuple[UrlRule, ...] = (*SITE_RULES, *(host_word_rule("block", word) for word in HOST_WORDS))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _indexed(spark: SparkSession, tokens: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """The rules, each with its rarest token among ``tokens`` (one row per URL and token)."""
    listed = spark.createDataFrame(
        [(i, r.name, r.verdict, r.pattern, r.rank, t) for i, r in enumerate(rules) for t in r.tokens],
        "rule_id int, rule string, verdict string, pattern string, rank int, token string",
    )
    if len(rules) <= BROADCAST_RULES:
        listed = F.broadcast(listed)
    used = tokens.join(listed.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    # A token that no URL holds is the rarest of all: its rule can't match and fetches nothing.
    return listed.join(used, "token", "left").groupBy("rule_id").agg(
        F.min_by(
            F.struct("token", "rule", "verdict", "pattern", "rank"), F.struct(F.coalesce("n", F.lit(0)), F.col("token"))
        ).alias("r")
    ).select("r.*")


def judge_addresses(addresses: DataFrame, rules: Sequence[UrlRule] = RULES) -> DataFrame:
    """The deciding rule of each address (``host``, ``path``) that some rule matches.

    Returns ``host``, ``path``, ``rule``, ``verdict`` and ``rank``; addresses
    without a match are left out.
    """
    for r in rules:
        if not r.tokens:
            raise ValueError(f"rule {r.name!r} names no literal token to index it by")
    address = F.concat("host", "path")
    tokens = addresses.select("host", "path", F.explode(F.array_distinct(F.split(address, TOKEN_BREAK))).alias("token"))
    index = _indexed(addresses.sparkSession, tokens, rules)
    if len(rules) <= BROADCAST_RULES:
        index = F.broadcast(index)
    tried = tokens.join(index, "token").filter(F.expr("concat(host, path) rlike pattern"))
    best = F.max_by(F.struct("rule", "verdict", "rank"), F.struct("rank", F.length("rule"), "rule"))
    return tried.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.*")


def filter_urls(pages: DataFrame, url: str = "url", rules: Sequence[UrlRule] = RULES, otherwise: str = "allow") -> DataFrame:
    """Each row's host, path, deciding rule and verdict.

    Returns ``pages`` without the columns named ``host``, ``path``, ``rule``,
    ``verdict`` or ``rank``, which are replaced. A NULL URL, or one without
    ``://``, has an empty host and path and no rule, and gets ``otherwise``, as
    does any URL that no rule matches. Repeated rows each get their verdict.
    """
    made = ("host", "path", "rule", "verdict", "rank")
    parts = pages.select(
        F.struct(*[F.col(c) for c in pages.columns]).alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")
    )
    verdicts = judge_addresses(parts.select("host", "path").distinct(), rules)
    return parts.join(verdicts, ["host", "path"], "left").select(
        *[F.col(f"row.{c}").alias(c) for c in pages.columns if c not in made],
        "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"), "rank",
    )


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL; ``rule`` names a site rule, ``host_word`` a word that decided instead."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    by_site = F.col("rank") == 1
    return filter_urls(pages).select(
        "page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"), "verdict",
        F.when(~by_site, F.col("rule")).alias("host_word"),
    )
