"""URL filtering by weighted vocabulary and by host and path rules.

One Aho-Corasick automaton finds all terms of a URL in one pass.  A term
counts only where no letter or digit touches it.  One strict term rejects a
URL, and so do several distinct soft terms.  Host and path rules decide first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from strata.llm.text import table

# Terms that alone mark a page as adult, gambling or fraud.
STRICT_TERMS = ("adult", "bets", "betting", "casino", "cialis", "escort", "gambling", "hentai", "malware", "nsfw", "nude", "phishing",
                "poker", "porn", "porno", "sex", "slots", "spam", "viagra", "warez", "xvideos", "xxx")
# Terms that are common on bad pages but harmless alone.
SOFT_TERMS = ("ad", "ads", "bonus", "cam", "cheap", "click", "crack", "credit", "deal", "deals", "farm", "free", "girls", "hot",
              "jackpot", "keygen", "loan", "money", "offer", "pills", "popup", "promo", "torrent", "track", "tracker", "win",
              "winner")
SOFT_LIMIT = 2
# (host, path prefix, verdict); a host also covers its subdomains.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))

_HOST_PATH = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path of a URL; both empty if it is NULL or has no ``://``."""
    found = _HOST_PATH.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


def build_automaton(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for weight, terms in ((1, soft), (2, strict)):
        for term in terms:
            automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


def count_terms(automaton: ahocorasick.Automaton, url: str | None) -> tuple[int, int]:
    """Distinct strict and soft terms of a URL that no letter or digit touches."""
    text = unquote(url or "", errors="replace").lower()
    strict, soft = set(), set()
    for end, (term, weight) in automaton.iter(text):
        start = end - len(term)
        if (start < 0 or not text[start].isalnum()) and (end + 1 == len(text) or not text[end + 1].isalnum()):
            (strict if weight == 2 else soft).add(term)
    return len(strict), len(soft)


def match_rule(rules: dict[str, list[tuple[str, str]]], host: str, path: str) -> tuple[str, str] | None:
    """The longest rule, as (rule, verdict), that covers a host and begins its path."""
    best, suffix = None, host
    while suffix:
        for prefix, verdict in rules.get(suffix, ()):
            if path.startswith(prefix) and (best is None or len(suffix + prefix) > len(best[0])):
                best = (suffix + prefix, verdict)
        suffix = suffix.partition(".")[2]
    return best


def filter_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules: Sequence[tuple[str, str, str]] = RULES,
                strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
                soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Host, path, deciding rule, verdict and term counts of every URL.

    A URL without host (NULL, or no ``://``) meets no rule; its terms still
    count.  With no rule and no rejecting terms the verdict is ``allow``.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for host, path, verdict in rules:
        by_host.setdefault(host, []).append((path, verdict))
    strict, soft = tuple(strict), tuple(soft)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(strict, soft)
        for batch in batches:
            rows = []
            for link in batch[url]:
                host, path = split_url(link)
                rule, verdict = match_rule(by_host, host, path) or (None, None)
                hard, mild = count_terms(automaton, link)
                rows.append((host, path, rule, verdict or ("block" if hard or mild >= soft_limit else "allow"), hard, mild))
            judged = pd.DataFrame(rows, columns=["host", "path", "rule", "verdict", "strict_terms", "soft_terms"])
            judged.insert(0, key, batch[key].array)
            yield judged

    kind = pages.schema[key].dataType.simpleString()
    return pages.select(key, url).mapInPandas(
        judge, f"`{key}` {kind}, host string, path string, rule string, verdict string, strict_terms int, soft_terms int")


def run_filter_urls(spark: SparkSession, root: str) -> DataFrame:
    return filter_urls(table(spark, root, "pages"))
