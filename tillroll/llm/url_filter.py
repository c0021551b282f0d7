"""Allowing or blocking pages by their URL, with built-in functions only.

Rules on hosts and paths decide first. Where none fits, a page is blocked if its canonical URL is on a list,
which may be of any size: a Bloom filter lets most pages through without a shuffle, and only its possible
hits go to the exact join.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bloom import BITS_PER_KEY, BlockedBloomFilter
from tillroll.llm.columns import ascii_lower, with_struct_fields
from tillroll.llm.hot_keys import skew_join
from tillroll.runtime import materialize

ALLOW, BLOCK = "allow", "block"
# Query parameters that only say how a visitor came.
TRACKING_PARAMETERS = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


@dataclass(frozen=True)
class Rule:
    """A verdict on a lower-case host and all its subdomains, for the paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, query or fragment, with A to Z in lower case."""
    return ascii_lower(_extract_url_part(url, 1))


def path_of(url: Column) -> Column:
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page; empty if there is no ``://``.

    Gone are the scheme, credentials, a default port, ``www.`` or ``m.``, doubled and final slashes, an index
    file's name, tracking parameters and the fragment. The other parameters are sorted.
    """
    host = F.regexp_replace(
        extract_host(url),
        r"^(?:.*@)?(?:(?:www|m)\.(?=.*\.))?|\.?(?::(?:80|443)?)?\z",
        "",
    )
    single_slashes = F.regexp_replace(path_of(url), r"/\.?(?=/)", "")
    path = F.regexp_replace(single_slashes, r"/(?:index\.(?:html?|php))?\z", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda one: (one != "") & ~one.rlike(TRACKING_PARAMETERS),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat_ws("?", F.concat(host, path), query)


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    key: str = "page_id",
    url: str = "url",
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """For each page its key, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed``.

    Both tables have the column ``url``. Of the rules that fit, the longest wins, and of equally long ones
    that which blocks. A URL that is null or has no ``://`` has an empty host and path, and is never listed.
    """
    address = F.col(url)
    entries = blocklist.select(canonical_url(address).alias("canonical_url")).distinct()
    listed = (
        materialize(entries)
        .filter(F.col("canonical_url") != "")
        .withColumn("listed", F.lit(True))
    )
    parts = {
        "host": extract_host(address),
        "path": path_of(address),
        "canonical_url": canonical_url(address),
    }
    parsed = materialize(
        pages.select(key, *(part.alias(name) for name, part in parts.items()))
    )

    possible, unlisted = BlockedBloomFilter.of(
        listed, "canonical_url", bits_per_key
    ).split(parsed, "canonical_url")
    confirmed = skew_join(
        materialize(possible), listed.hint("shuffle_hash"), "canonical_url"
    )
    checked = confirmed.unionByName(unlisted, allowMissingColumns=True).fillna(
        {"listed": False}
    )

    ruled = with_struct_fields(
        checked, _match_rules(rules, F.when(F.col("listed"), BLOCK).otherwise(ALLOW))
    )
    return ruled.select(
        key, "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def _extract_url_part(url: Column, number: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, number)


def _match_rules(rules: Sequence[Rule], default: Column) -> Column:
    def outcome(rule: str | None, verdict: Column) -> Column:
        return F.struct(
            F.lit(rule).cast("string").alias("rule"), verdict.alias("verdict")
        )

    ordered = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    )
    fitting = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            outcome(str(rule), F.lit(rule.verdict)),
        )
        for rule in ordered
    ]
    return F.coalesce(*fitting, outcome(None, default))
