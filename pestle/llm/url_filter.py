"""Allow or block web pages by explicit rules, falling back to host trust scores from the link graph."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pestle.llm.link_graph import propagate_trust
from pestle.llm.rows import pack_rows, unpack_rows
from pestle.storage import Scratch, materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host of an anchor's href. Relative links are skipped, as they cannot point to another site.
OUTGOING_LINK_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)

# Words that mark a host name as gambling, adult, drug or link spam.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame,
    *,
    min_distrust: float = 0.05,
    steps: int = 20,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to pages with ``url`` and ``html``.

    The longest matching rule applies; ties go to the first listed. If no rule matches, a seed
    (``host``, ``trusted``) keeps its verdict, and any other host is blocked if its distrust is at least
    ``min_distrust`` and exceeds its trust. Keep ``rules`` short and pass large blocklists as ``seeds``,
    where a host listed as both trusted and blocked is treated as blocked.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Null HTML has no
    links. Each input row produces one output row, and duplicate pages add no weight to their links.
    """
    packed_df = pack_rows(
        pages, host=extract_host(F.col("url")), path=extract_path(F.col("url"))
    )
    with Scratch(pages.sparkSession) as scratch:
        valid_seeds = seeds.filter((F.col("host") != "") & F.col("trusted").isNotNull())
        deduped_seeds = scratch.store(
            valid_seeds.groupBy("host").agg(F.min("trusted").alias("trusted")), "seeds"
        )
        scores = propagate_trust(host_links(pages), deduped_seeds, steps=steps).join(
            deduped_seeds, "host", "left"
        )
        is_distrusted = (F.col("distrust") >= min_distrust) & (
            F.col("distrust") > F.col("trust")
        )
        hosts = materialize(
            scores.withColumn("blocked", F.coalesce(~F.col("trusted"), is_distrusted)),
            "host-verdicts",
        )

    rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    output_columns = {
        "host": "host",
        "path": "path",
        "rule": rule["name"],
        "verdict": F.coalesce(
            rule["verdict"], F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)
        ),
        "trust": F.coalesce("trust", F.lit(0.0)),
        "distrust": F.coalesce("distrust", F.lit(0.0)),
    }
    return unpack_rows(packed_df.join(hosts, "host", "left"), output_columns)


def infer_seed_hosts(
    pages: DataFrame, rules: Sequence[UrlRule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Infer seeds when no curated list exists: hosts whose name has a spam word or whose root path matches a rule."""
    host = F.col("host")
    has_spam_word = F.arrays_overlap(F.split(host, "[^a-z]+"), F.lit(list(spam_words)))
    trusted = F.when(has_spam_word, False).otherwise(
        _longest_matching_rule(rules, host, F.lit("/"))["verdict"] == ALLOW
    )
    return (
        pages.select(extract_host(F.col("url")).alias("host"))
        .distinct()
        .withColumn("trusted", trusted)
        .dropna()
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Return a (``host``, ``target``) edge for each page and each host it links to."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(OUTGOING_LINK_PATTERN), 1)
    )
    links = pages.select(
        extract_host(F.col("url")).alias("host"), F.explode(targets).alias("target")
    )
    return links.filter(F.col("host") != "").withColumn(
        "target", _ascii_lower(F.col("target"))
    )


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the path, lowercasing ASCII letters only."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""

    def add_when_clause(acc: Column, rule: UrlRule) -> Column:
        result = F.struct(
            F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return acc.when(rule.fits(host, path), result)

    no_match = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    return reduce(
        add_when_clause, sorted(rules, key=lambda rule: -len(str(rule))), no_match
    )
