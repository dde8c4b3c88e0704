"""URL filter rules, found through their rarest literal token.

A rule names a host and a path prefix, or is a regular expression with at least one literal token. Each URL is cut into
tokens; only rules indexed under one of them run their regular expression on it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """``name``: the rule as written. ``pattern``: what must match host + path. ``tokens``: literals in every match."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    reported: bool = True


def prefix_rule(verdict: str, name: str) -> Rule:
    """A rule like ``example.org/en/1``: the host and its subdomains, with paths that start like this one.

    The last token of the path may go on in a URL, so it is indexed only if a sign ends it.
    """
    host, slash, path = name.partition("/")
    whole = TOKEN.findall(host) + re.findall(r"(?<![a-z0-9])[a-z0-9]+(?=[^a-z0-9])", (slash + path).lower())
    return Rule(name, verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(whole))


def word_rule(verdict: str, word: str) -> Rule:
    """Any URL with this word as a whole token of its host or path."""
    return Rule(word, verdict, rf".*(?<![A-Za-z0-9])(?i:{re.escape(word)})(?![A-Za-z0-9])", (word,), reported=False)


HOST_RULES = tuple(prefix_rule(*x) for x in (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")))
#: Words of pages that carry no running text or shouldn't be learned from.
WORD_RULES = tuple(word_rule("block", x) for x in (
    "casino", "porn", "xxx", "viagra", "torrent", "login", "signin", "checkout", "cart", "admin"))


def host_of(url: Column) -> Column:
    """Lower-cased host: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without one."""
    rest = F.substring_index(after_scheme(url), "/", 1)
    return F.translate(F.substring_index(F.substring_index(rest, "?", 1), "#", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty for a URL without ``://``."""
    rest = F.substring_index(F.substring_index(after_scheme(url), "?", 1), "#", 1)
    return F.regexp_extract(rest, r"(?s)^[^/]*(/.*)$", 1)


def after_scheme(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))


def token_counts(addresses: DataFrame, tokens: set[str]) -> dict[str, int]:
    """How many addresses hold each of the rules' tokens; as many rows as the rules have tokens."""
    found = F.array_intersect(F.split(F.lower("address"), "[^a-z0-9]+"), F.array(*map(F.lit, sorted(tokens))))
    rows = addresses.select(F.explode(found).alias("token")).groupBy("token").count().collect()
    return {row["token"]: row["count"] for row in rows}


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = HOST_RULES + WORD_RULES, default: str = "allow") -> DataFrame:
    """Adds host, path, rule and verdict to pages with a ``url``; columns of these names are replaced.

    The longest matching host rule decides and is reported. Without one, word rules decide and ``rule`` stays NULL;
    without any match the verdict is the default. NULL or malformed URLs have an empty host and path. An empty table
    gives no rows. A rule without a literal token is an error, as no URL could find it.
    """
    if unfindable := [rule.name for rule in rules if not rule.tokens]:
        raise ValueError(f"rules without a literal token: {unfindable}")
    parts = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    counts = token_counts(parts.select(F.concat("host", "path").alias("address")), {t for rule in rules for t in rule.tokens})
    index = defaultdict(list)
    for rule in sorted(rules, key=lambda rule: (not rule.reported, -len(rule.name))):
        index[min(rule.tokens, key=lambda token: (counts.get(token, 0), token))].append((rule.reported, len(rule.name), rule.name, rule.verdict, rule.pattern))
    index = dict(index)

    # Each worker compiles a rule when its token first comes up, and keeps it for the following batches.
    compiled: dict[str, re.Pattern] = {}

    @F.pandas_udf("rule string, verdict string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        def one(address: str) -> tuple[str | None, str]:
            candidates = [rule for token in set(TOKEN.findall(address.lower())) for rule in index.get(token, ())]
            for reported, _, name, verdict, pattern in sorted(candidates, key=lambda rule: (-rule[0], -rule[1], rule[2])):
                if pattern not in compiled:
                    compiled[pattern] = re.compile(pattern, re.S)
                if compiled[pattern].match(address):
                    return name if reported else None, verdict
            return None, default

        return pd.DataFrame([one(address) for address in host + path], columns=["rule", "verdict"])

    return parts.withColumn("judged", judged("host", "path")).withColumns(
        {"rule": F.col("judged.rule"), "verdict": F.col("judged.verdict")}).drop("judged")
