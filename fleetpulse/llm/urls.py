"""Page filtering by URL: explicit rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over the
URL. A term counts only between characters that are no letters, so "cheapside"
holds no "cheap". One strict term, or several distinct soft ones, reject a page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms that reject a page on their own: pornography and gambling in English, German,
# French and Spanish, software piracy, and networks of pages made for search engines.
STRICT_TERMS = (
    *("adult", "bdsm", "camgirl", "camgirls", "erotic", "erotica", "erotik", "erotique", "escort", "escorts", "fetish"),
    *("hentai", "milf", "nude", "nudes", "porn", "porno", "pornos", "putas", "sex", "sexe", "sexo", "xxx"),
    *("casino", "kasino", "slots", "spielautomaten", "tragaperras"),
    *("keygen", "keygens", "warez"),
    *("content-farm", "link-farm", "spam-farm"),
)
# Terms of gambling, medicines, credit, advertising and link spam that are common in
# harmless URLs, too.
SOFT_TERMS = (
    *("apuestas", "bet", "bets", "betting", "bingo", "bonus", "bono", "gewinn", "jackpot", "lotto", "paris", "poker", "roulette", "sportifs", "wetten", "win"),
    *("cialis", "pharmacy", "pill", "pills", "viagra"),
    *("cash", "credit", "instant", "kredit", "loan", "loans", "payday"),
    *("ad", "ads", "banner", "banners", "click", "popup", "sponsored", "track", "tracker", "tracking"),
    *("backlinks", "cheap", "crack", "cracked", "deal", "deals", "discount", "free", "gratis", "replica", "serial", "spam", "torrent"),
)
SOFT_HITS = 2

_JUDGED = "page_id long, host string, path string, rule string, verdict string"
_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_UPPER_TO_LOWER), found[2]) if found else ("", "")


class Rules:
    """Allow and block rules of a host and a path, such as ``example.com/en/``."""

    def __init__(self, rules: dict[str, str]):
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in rules.items():
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule, verdict))

    def longest(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits, and its verdict."""
        labels = host.split(".")
        hosts = (".".join(labels[k:]) for k in range(len(labels)))
        fitting = [(rule, verdict) for h in hosts for start, rule, verdict in self.by_host.get(h, ()) if path.startswith(start)]
        return max(fitting, key=lambda x: len(x[0]), default=(None, None))


class Vocabulary:
    """Strict and soft terms, found together."""

    def __init__(self, strict: tuple[str, ...], soft: tuple[str, ...], soft_hits: int):
        self.soft_hits = soft_hits
        self.terms = ahocorasick.Automaton()
        for weight, terms in ((1, soft), (soft_hits, strict)):
            for term in terms:
                self.terms.add_word(term, (term, weight))
        self.terms.make_automaton()

    def rejects(self, url: str) -> bool:
        text = f" {url.translate(_UPPER_TO_LOWER)} "
        hits = {}
        for end, (term, weight) in self.terms.iter(text):
            if not text[end + 1].isalpha() and not text[end - len(term)].isalpha():
                hits[term] = weight
        return sum(hits.values()) >= self.soft_hits


def judge_urls(
    pages: DataFrame, rules: dict[str, str], strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS, soft_hits: int = SOFT_HITS
) -> DataFrame:
    """Whether to keep each page: page_id, host, path, rule, verdict ("allow" or "block").

    ``rules`` maps a host with a path to a verdict. A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest one that
    fits decides, and the vocabulary decides where none does (rule is null). A
    null URL, or one without ``://``, has an empty host and path; its text is
    still searched for terms. Only page_id and url are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, vocabulary = Rules(rules), Vocabulary(strict, soft, soft_hits)
        for batch in batches:
            out = []
            for url in batch["url"].to_pylist():
                host, path = split_url(url)
                rule, verdict = known.longest(host, path)
                out.append((host, path, rule, verdict or ("block" if vocabulary.rejects(url or "") else "allow")))
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch["page_id"], *(pa.array(c, pa.string()) for c in columns)], names=["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url").mapInArrow(run, _JUDGED)
