"""Allow or block web pages by pattern rules over their addresses.

Each rule is filed under its rarest literal token. A URL looks up the rules of its own tokens,
so only a few regular expressions run per URL however many rules there are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """A pattern over host and path, such as ``||site.org/en/``, with its verdict.

    ``||`` at the start means this host or a subdomain, ``^`` a place where no letter or digit
    stands, ``*`` any text. Of the rules that fit, the highest ``rank`` wins, then the longest
    pattern, then block.
    """

    pattern: str
    verdict: str
    rank: int = 0

    @property
    def text(self) -> str:
        return self.pattern.removeprefix("||")

    def regex(self) -> str:
        parts = {"*": ".*", "^": "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"}
        body = "".join(parts.get(c) or re.escape(c) for c in self.text)
        return (r"^(?:[^/]*\.)?" if self.pattern.startswith("||") else "") + body

    def tokens(self) -> set[str]:
        """Lower-cased tokens that every fitting address has as whole tokens."""
        start = "^" if self.pattern.startswith("||") else "*"
        whole = re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])", f"{start}{self.text}*")
        return {token.lower() for token in whole}


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host with its subdomains and a path prefix, written like ``site.org/en/``."""
    return UrlRule(f"||{site}", verdict, rank=1)


# Words in an address that mark link farms, betting, adult content and drug sales.
SPAM_WORDS = ("ads", "adult", "bet", "bets", "casino", "farm", "loans", "pills", "poker", "porn", "spam", "track", "viagra", "xxx")
SPAM_RULES = tuple(UrlRule(f"^{word}^", "block") for word in SPAM_WORDS)


def judge_urls(pages: DataFrame, rules: list[UrlRule], id_column: str = "page_id", url_column: str = "url", default: str = "allow") -> DataFrame:
    """Host, path, deciding pattern and verdict of each page's URL.

    The host runs from after the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; the path from there to ``?``, ``#`` or the end. NULL URLs and those without
    ``://`` have an empty host and path. Where no rule fits, pattern is NULL and the verdict is
    ``default``. Repeated rows give repeated results.
    """
    address = F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    host = F.translate(F.regexp_extract(address, "^[^/]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = pages.select(F.col(id_column).alias("id"), host.alias("host"), F.regexp_extract(address, "(?s)/.*$", 0).alias("path"))

    wanted = sorted({token for rule in rules for token in rule.tokens()})
    tokens = parts.select(F.explode(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+")).alias("token"))
    seen = dict(tokens.where(F.col("token").isin(wanted)).groupBy("token").count().collect()) if wanted else {}
    index: dict[str, list[UrlRule]] = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens(), key=lambda t: (seen.get(t, 0), t), default="")].append(rule)

    def judge(batches):
        regexes = {rule: re.compile(rule.regex(), re.DOTALL) for rule in rules}
        for batch in batches:
            found: list[UrlRule | None] = []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                address = host + path
                candidates = [rule for token in {"", *re.split("[^a-z0-9]+", address.lower())} for rule in index.get(token, ())]
                fitting = [rule for rule in candidates if regexes[rule].search(address)]
                found.append(max(fitting, key=lambda r: (r.rank, len(r.text), r.verdict == "block", r.pattern), default=None))
            patterns = pa.array([rule and rule.pattern for rule in found], pa.string())
            verdicts = pa.array([rule.verdict if rule else default for rule in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, patterns, verdicts], [*batch.schema.names, "pattern", "verdict"])

    id_type = parts.schema["id"].dataType.simpleString()
    return parts.mapInArrow(judge, f"id {id_type}, host string, path string, pattern string, verdict string").withColumnRenamed("id", id_column)
