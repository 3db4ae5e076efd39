"""URL filter by a weighted vocabulary.

An Aho-Corasick automaton finds all terms of a URL in one pass.  A term counts where it stands
alone, between characters that are neither letters nor digits.  One strict term rejects the URL,
and so do several different soft terms.  Rules for hosts and paths come first.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitledger.llm.lines import ascii_lower

STRICT = ("porn", "xxx", "hentai", "camgirls", "escorts", "warez", "phishing", "malware")
SOFT = ("sex", "nude", "adult", "casino", "betting", "poker", "slots", "torrent", "crack", "keygen", "viagra", "pills", "dating",
        "hookup", "loan", "payday")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, for paths that begin with `path`."""

    verdict: str
    host: str
    path: str = "/"


def term_counts(url: Column, strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT) -> Column:
    """strict (occurrences) and soft (different terms) of each URL."""
    @F.pandas_udf("strict int, soft int")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term in {*strict, *soft}:
            automaton.add_word(term, term)
        automaton.make_automaton()
        strictly = set(strict)

        def found(text: str) -> tuple[int, int]:
            hits = [term for end, term in automaton.iter(text)
                    if not text[end + 1:end + 2].isalnum() and not (end >= len(term) and text[end - len(term)].isalnum())]
            return sum(t in strictly for t in hits), len({t for t in hits if t not in strictly})

        for urls in batches:
            yield pd.DataFrame([found((u or "").lower()) for u in urls], columns=["strict", "soft"], dtype="int32")

    return count(url)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = (), soft_limit: int = 2, url: str = "url",
               strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT) -> DataFrame:
    """`pages` with host, path, strict, soft, rule and verdict (allow or block).

    The longest rule that fits decides; without one, a strict term or `soft_limit` different soft
    terms block.  A null URL or one without `://` has an empty host and path and is judged by its
    terms alone.  Columns of `pages` with the names of results are replaced.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    address = F.coalesce(F.col(url), F.lit(""))
    out = pages.withColumns({"host": ascii_lower(F.regexp_extract(address, parts, 1)), "path": F.regexp_extract(address, parts, 2),
                             "_terms": term_counts(F.col(url), strict, soft)})
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith("path", F.lit(rule.path))
        fitting = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(fitting)
    blocked = (F.col("_terms.strict") > 0) | (F.col("_terms.soft") >= soft_limit)
    out = out.withColumns({"strict": F.col("_terms.strict"), "soft": F.col("_terms.soft"), "_rule": fitting})
    return out.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce(
        "_rule.verdict", F.when(blocked, "block").otherwise("allow"))}).drop("_terms", "_rule")
