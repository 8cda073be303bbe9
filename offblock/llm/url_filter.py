"""URL classification by site rules, falling back to a weighted vocabulary when no rule matches. Requires no shuffle."""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offblock.llm.batches import sanitize_text, with_batch_columns

ALLOW, BLOCK = "allow", "block"

# Terms for which a single match flags an adult, gambling, drug-selling or piracy site.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sexcam",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)

# Terms that also appear on legitimate sites, weighted by how strongly they indicate unwanted content.
SOFT_TERMS = {
    "adult": 0.6,
    "bet": 0.6,
    "bets": 0.7,
    "betting": 0.7,
    "bonus": 0.4,
    "cheap": 0.4,
    "crack": 0.6,
    "dating": 0.5,
    "download": 0.3,
    "escort": 0.8,
    "free": 0.3,
    "gambling": 0.7,
    "girls": 0.4,
    "hot": 0.3,
    "jackpot": 0.7,
    "loans": 0.5,
    "lottery": 0.6,
    "naked": 0.7,
    "nude": 0.8,
    "payday": 0.6,
    "pharmacy": 0.5,
    "pills": 0.7,
    "poker": 0.7,
    "prize": 0.5,
    "replica": 0.6,
    "roulette": 0.7,
    "sex": 0.8,
    "sexy": 0.7,
    "slots": 0.7,
    "spam": 0.7,
    "torrent": 0.7,
    "webcam": 0.4,
    "win": 0.3,
}

_HITS_SCHEMA = "strict_hits bigint, soft_hits bigint, soft_weight double, terms array<string>, rejected boolean"


class SiteRule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase blocklist terms.

    A URL is rejected if it has any strict term, or if its distinct soft terms meet the count and weight thresholds.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    least_soft_terms: int = 2
    least_soft_weight: float = 1.0

    def count_hits(self, urls: pa.Array) -> list[pa.Array]:
        """Find all terms in one Aho-Corasick pass per URL, ignoring matches adjacent to a letter."""
        automaton = ahocorasick.Automaton()
        strict_terms = frozenset(self.strict)
        for term in (*strict_terms, *self.soft):
            automaton.add_word(term, term)
        automaton.make_automaton()

        rows = []
        for url in urls.to_pylist():
            text = f" {unquote(url).lower()} "
            hits = Counter(
                term
                for end, term in (automaton.iter(text) if len(automaton) else ())
                if not text[end - len(term)].isalpha() and not text[end + 1].isalpha()
            )
            strict_hits = sum(hits[term] for term in strict_terms.intersection(hits))
            weights = [self.soft[term] for term in hits if term not in strict_terms]
            soft_weight = round(sum(weights), 9)
            meets_soft_thresholds = (
                len(weights) >= self.least_soft_terms
                and soft_weight >= self.least_soft_weight
            )
            rows.append(
                (
                    strict_hits,
                    hits.total() - strict_hits,
                    soft_weight,
                    sorted(hits),
                    strict_hits > 0 or meets_soft_thresholds,
                )
            )
        types = (
            pa.int64(),
            pa.int64(),
            pa.float64(),
            pa.list_(pa.string()),
            pa.bool_(),
        )
        return [
            pa.array([row[i] for row in rows], dtype) for i, dtype in enumerate(types)
        ]


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if absent."""
    return F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path, from after the host to ``?``, ``#`` or the end; empty if the URL has no ``://``."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Add the ``host``, ``path``, matched ``rule``, ``verdict`` and vocabulary match columns for each ``url``.

    The longest matching rule takes precedence; ties prefer the longer host, then a block rule. If no rule matches,
    ``rule`` is null and the URL is blocked when ``rejected`` is true. Terms are matched against the full lowercased,
    percent-decoded URL; ``terms`` lists the distinct matches and ``soft_weight`` sums the weights of the soft ones.

    All rows are kept, including duplicates, and existing columns with the output names are replaced. A null URL is
    treated as empty: it has an empty host and path, and is allowed.
    """
    host, path = F.col("host"), F.col("path")
    rule_name = F.lit(None).cast("string")
    verdict = F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK)
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"the rule for {rule.name} must {ALLOW} or {BLOCK}, not {rule.verdict}"
            )
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_name = F.when(is_match, rule.name).otherwise(rule_name)
        verdict = F.when(is_match, rule.verdict).otherwise(verdict)

    url = sanitize_text("url")
    with_hits = with_batch_columns(pages, vocabulary.count_hits, url, _HITS_SCHEMA)
    parsed = with_hits.withColumns({"host": url_host(url), "path": url_path(url)})
    return parsed.withColumns({"rule": rule_name, "verdict": verdict})
