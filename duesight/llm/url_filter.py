"""Allow or block pages by URL using only DataFrame functions.

A few hand-written rules match entire hosts or path prefixes. A block list, which may have billions of
entries, matches individual pages. A Bloom filter built from the list rules out most pages map-side.
Only candidate matches are shuffled and hash-joined with the list to eliminate false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from duesight.functions.values import literal
from duesight.llm.bloom import BlockedBloomFilter
from duesight.llm.frames import ColumnPassthrough, count_by_key, require, salted_join
from duesight.llm.urls import canonical_url, url_host, url_path
from duesight.operators.relational import with_columns, project, union_by_name
from duesight.scratch import Scratch


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self):
        require(self.verdict in ("allow", "block"), f"unknown verdict {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def fits(self) -> str:
        host_predicate = (
            f"endswith(concat('.', host), {literal('.' + self.host.lower())})"
        )
        return f"{host_predicate} AND startswith(path, {literal(self.path)})"


def filter_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Check each page's ``url`` against ``rules`` and the ``url`` column of ``block_list``.

    Adds ``host``, ``path``, ``rule`` (the name of the longest matching rule, or null), ``listed``
    (whether the canonical URL is on the block list) and ``verdict``: the matching rule's verdict if any,
    otherwise 'block' for listed pages and 'allow' for the rest. Block rules win ties on length.

    Null URLs and URLs without ``://`` get an empty host and path, are never listed, and are allowed. In
    the block list, such URLs and duplicates are ignored. Rows are evaluated independently, regardless of id.
    """
    passthrough = ColumnPassthrough(pages, "url")
    blocked_urls = project(
        ColumnPassthrough(block_list, "url").rows, canonical=canonical_url("url")
    )
    blocked_urls = Scratch(pages.sparkSession).save(
        blocked_urls.dropna().distinct(), "block-list"
    )
    bloom = BlockedBloomFilter.build(
        blocked_urls, "canonical", max_bytes=max_filter_bytes
    )
    probed = bloom.probe(
        with_columns(passthrough.rows, canonical=canonical_url("url")),
        "canonical",
        "possible",
    )

    candidates = probed.filter("possible")
    checked_candidates = salted_join(
        candidates,
        with_columns(blocked_urls, listed="true"),
        "canonical",
        weights=count_by_key(candidates, "canonical"),
        salt="spark_partition_id()",
        how="left",
        hint="shuffle_hash",
    )
    parsed = with_columns(
        union_by_name([probed.filter("NOT possible"), checked_candidates]),
        host=url_host("url"),
        path=url_path("url"),
    )
    return passthrough.finish(
        with_columns(parsed, rule=_best_matching_rule(rules)),
        host="host",
        path="path",
        rule="rule.name",
        listed="listed IS NOT NULL",
        verdict="coalesce(rule.verdict, if(listed, 'block', 'allow'))",
    )


def _best_matching_rule(rules: Sequence[UrlRule]) -> str:
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    match_exprs = [
        f"if({rule.fits}, struct({literal(rule.name)} AS name, '{rule.verdict}' AS verdict), NULL)"
        for rule in ranked_rules
    ]
    return f"coalesce({', '.join([*match_exprs, 'CAST(NULL AS struct<name: string, verdict: string>)'])})"
