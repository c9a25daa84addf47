"""Allow and block rules for page addresses, found through their rarest token.

A rule is a host and a path prefix. Its text is cut into literal tokens, and the rule is
filed under the one that fewest addresses hold. An address looks up its own tokens, and
only the rules found there run their regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile("[A-Za-z0-9]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host`` and all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return rf"(?s)(?:[^/]*\.)?{re.escape(self.text)}"

    @property
    def tokens(self) -> list[str]:
        """Tokens that every fitting address holds whole: the last one may go on in the address."""
        found = list(_TOKEN.finditer(self.text))
        return [m[0] for m in found if m.end() < len(self.text)]


def url_host(url: str) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(urls: DataFrame, tokens: list[str]) -> dict[str, int]:
    """How many of the (host, path) rows hold each of ``tokens``; others aren't counted."""
    held = F.array_distinct(F.split(F.concat("host", "path"), "[^A-Za-z0-9]+"))
    wanted = F.array_intersect(held, F.array(*map(F.lit, tokens)))
    rows = urls.select(F.explode(wanted).alias("token")).groupBy("token").count().collect()
    return {r["token"]: r["count"] for r in rows}


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """All columns of ``pages`` but url and any named like the results, then host, path, rule, verdict.

    The longest fitting rule decides (of equally long ones, the first in the list); where
    none fits, ``rule`` is null and the verdict is ``default``. A null address, or one
    without ``://``, has an empty host and path.
    """
    results = {"host", "path", "rule", "verdict"}
    others = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in results | {"url"}]
    judged = pages.select(*others, url_host("url").alias("host"), url_path("url").alias("path"))

    tokens = sorted({t for rule in rules for t in rule.tokens})
    seen = token_counts(judged, tokens) if tokens else {}
    filed, always = defaultdict(list), []
    for place, rule in enumerate(rules):
        key = min(rule.tokens, key=lambda t: (seen.get(t, 0), t), default=None)
        (always if key is None else filed[key]).append((-len(rule.text), place))
    filed = dict(filed)

    def judge(batches):
        patterns = [re.compile(rule.pattern) for rule in rules]
        for batch in batches:
            found = []
            for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist()):
                address = host + path
                candidates = always + [x for t in set(_TOKEN.findall(address)) for x in filed.get(t, ())]
                found.append(next((k for _, k in sorted(candidates) if patterns[k].match(address)), None))
            texts = pa.array([None if k is None else rules[k].text for k in found], pa.string())
            verdicts = pa.array([default if k is None else rules[k].verdict for k in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts, verdicts],
                                             names=[*batch.schema.names, "rule", "verdict"])

    schema = judged.withColumns({"rule": F.lit("").cast("string"), "verdict": F.lit("").cast("string")}).schema
    for field in schema.fields:
        field.nullable = True
    return judged.mapInArrow(judge, schema)
