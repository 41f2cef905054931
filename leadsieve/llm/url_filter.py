"""Filter crawled pages by host and path rules, falling back to host reputation when no rule matches.

The rules also seed the link graph. A host whose root path is blocked is a blocked seed. A host whose root path is
allowed, or that has allow rules and no block rules, is a trusted seed. Everything runs in Spark SQL and rules are
matched with equi-joins, so the per-page cost is the same for millions of rules as for a few.

Rules match the raw host. The graph uses the normalized host, without user info, port or trailing dot, so a blocked
site can neither evade its reputation as ``spam.example:8080`` nor spread its links across host variants.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadsieve.errors import InputError
from leadsieve.functions.expressions import (
    with_columns,
    literal,
    literal_list,
    project,
    named_struct,
    aggregate_by,
)
from leadsieve.llm.link_graph import PropagationConfig, propagate_trust
from leadsieve.llm.rows import ascii_lower
from leadsieve.operators.lookups import lookup_join
from leadsieve.operators.ordering import first_per_group
from leadsieve.runtime import spill, spill_measured

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"

# IPv6 addresses are enclosed in brackets and contain colons that are not port separators.
HOST_WITHOUT_PORT_PATTERN = r"\A(?:\[[^\]]*+\]|[^:]*+)"

# Comments and scripts are matched only to skip the anchors inside them.
ANCHOR_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|a(\s[^>]*+))"
ABSOLUTE_HREF_PATTERN = r"""(?i)\shref\s*+=\s*+["']?+\s*+(?:https?:)?+(//[^\s"']*+)"""

# Values of the rel attribute that mark a link as not endorsed by the page.
NOFOLLOW_PATTERN = (
    r"""(?i)\srel\s*+=\s*+(?:["'][^"']*?\b)?(?:nofollow|sponsored|ugc)\b"""
)


@dataclass(frozen=True)
class ReputationConfig:
    """Reputation settings. A host is blocked if distrust / (trust + distrust + ``doubt``) exceeds ``threshold``.

    Seeds start with a score of 1. ``doubt`` is a smoothing term that avoids blocking hosts on very little evidence.
    """

    threshold: float = 0.5
    doubt: float = 0.05
    propagation: PropagationConfig = PropagationConfig()

    def __post_init__(self) -> None:
        if not 0 <= self.threshold <= 1 or self.doubt <= 0:
            raise InputError(
                "The threshold must lie between 0 and 1, and the doubt be positive"
            )


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """(host, path, verdict) from a short list such as ``{"example.net/en/": "allow"}``."""
    map_expr = f"CAST(map({literal_list(text for entry in verdicts.items() for text in entry)}) AS map<string, string>)"
    rules = with_columns(
        spark.sql(f"SELECT explode({map_expr}) AS (rule, verdict)"),
        host="substring_index(rule, '/', 1)",
    )
    return project(
        rules, "host", path="substr(rule, length(host) + 1)", verdict="verdict"
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return (url, target) for each link with a host in the full ``html``, except nofollow, sponsored and ugc links."""
    anchors = project(
        pages,
        "url",
        anchor=f"explode(regexp_extract_all(html, {literal(ANCHOR_PATTERN)}))",
    )
    followable_anchors = anchors.filter(
        f"contains(anchor, '//') AND NOT anchor RLIKE {literal(NOFOLLOW_PATTERN)}"
    )
    targets = project(
        followable_anchors,
        "url",
        target=f"regexp_extract(anchor, {literal(ABSOLUTE_HREF_PATTERN)})",
    )
    return project(targets.filter("target != ''"), "url", target="'https:' || target")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame | None = None,
    standing: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, trust, distrust, suspicion) for every row of ``pages``.

    The host is the ASCII-lowercased part of ``url`` from the first ``://`` to the next ``/``, ``?`` or ``#``, and the
    path continues to the next ``?`` or ``#``. A rule (host, path, verdict) matches its host and all subdomains by path
    prefix. The longest rule takes precedence; ties are broken by the longer host, then by block over allow.
    ``links`` is a (url, target) DataFrame and defaults to the output of :func:`extract_page_links`.

    A URL that is null or has no ``://`` gets an empty host and path, is excluded from the graph and is allowed. URLs
    may be of any length. Null and duplicate ids are preserved, and other columns are ignored. Rules without a host are
    ignored, a null rule path is treated as empty, and any verdict other than allow or block raises an error. Empty
    input returns no rows.
    """
    rules, max_labels = _deduplicate_rules(rules)
    url_exprs = {
        "host": _extract_host("url"),
        "path": f"coalesce(regexp_extract(url, {literal(HOST_AND_PATH_PATTERN)}, 2), '')",
    }
    urls = spill(
        project(pages, "page_id", **url_exprs, serial="monotonically_increasing_id()")
    )
    edge_exprs = {
        "source": _normalize_host(_extract_host("url")),
        "target": _normalize_host(_extract_host("target")),
    }
    links = project(extract_page_links(pages) if links is None else links, **edge_exprs)
    edges = spill(links.filter("source != '' AND target != ''").distinct())
    host_variants = project(
        urls, host=f"explode(array(host, {_normalize_host('host')}))"
    )
    distinct_hosts = host_variants.union(
        edges.selectExpr("explode(array(source, target))")
    ).distinct()
    hosts = spill(
        with_columns(
            _with_rule_lookup_keys(distinct_hosts, rules, max_labels),
            name=_normalize_host("host"),
        )
    )
    scores = propagate_trust(
        edges, hosts.filter("host = name"), standing.propagation
    ).withColumnRenamed("host", "name")
    suspicion = f"round(distrust / (trust + distrust + {literal(standing.doubt)}), 9)"
    scored_hosts = with_columns(
        hosts.select("host", "name", "shapes").join(scores, "name").drop("name"),
        suspicion=suspicion,
    )
    classified = _with_longest_prefix_rule(
        lookup_join(urls, spill(scored_hosts), ["host"], ["serial"]), rules
    )
    verdict = f"coalesce(verdict, IF(suspicion > {literal(standing.threshold)}, '{BLOCK}', '{ALLOW}'))"
    classified = with_columns(
        classified, rule="IF(verdict IS NULL, NULL, domain || prefix)", verdict=verdict
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust", "suspicion"
    )


def _extract_host(url: str) -> str:
    return ascii_lower(
        f"coalesce(regexp_extract({url}, {literal(HOST_AND_PATH_PATTERN)}, 1), '')"
    )


def _normalize_host(host: str) -> str:
    return f"trim(TRAILING '.' FROM regexp_extract(substring_index({host}, '@', -1), {literal(HOST_WITHOUT_PORT_PATTERN)}, 0))"


def _deduplicate_rules(rules: DataFrame) -> tuple[DataFrame, int]:
    """Return the deduplicated, materialized (domain, prefix, verdict) rules and the maximum label count of a domain."""
    normalized = project(
        rules.filter("host != ''"),
        "verdict",
        domain=ascii_lower("host"),
        prefix="coalesce(path, '')",
    )
    is_valid = f"bool_and(coalesce(verdict IN ('{ALLOW}', '{BLOCK}'), false))"
    deduplicated, metrics = spill_measured(
        aggregate_by(
            normalized,
            "domain",
            "prefix",
            is_valid=is_valid,
            verdict=f"max_by(verdict, verdict = '{BLOCK}')",
        ),
        invalid="max(IF(is_valid, NULL, domain || prefix))",
        depth="max(size(split(domain, '[.]')))",
    )
    if metrics["invalid"]:
        raise InputError(
            f"The verdict of the rule {metrics['invalid']} is neither {ALLOW} nor {BLOCK}"
        )
    return deduplicated.drop("is_valid"), metrics["depth"] or 1


def _with_rule_lookup_keys(
    hosts: DataFrame, rules: DataFrame, max_labels: int
) -> DataFrame:
    """Add each host's seed scores and ``shapes``, the (domain, prefix length) pairs used to look up its rules."""
    domains = aggregate_by(
        rules,
        "domain",
        lengths="collect_set(length(prefix))",
        front_page="max_by(verdict, prefix) FILTER (WHERE prefix IN ('', '/'))",
        only_allows=f"bool_and(verdict = '{ALLOW}')",
    )
    suffixes = f"array_distinct(transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels)))"
    host_rules = aggregate_by(
        lookup_join(
            with_columns(hosts, domain=f"explode({suffixes})"),
            domains,
            ["domain"],
            ["host"],
        ),
        "host",
        shapes=f"flatten(collect_list(transform(lengths, n -> {named_struct(domain='domain', length='n')})))",
        front_page="max_by(front_page, length(domain)) FILTER (WHERE front_page IS NOT NULL)",
        only_allows="bool_and(only_allows)",
    )
    trust = f"int(coalesce(front_page = '{ALLOW}', only_allows, false))"
    return project(
        host_rules,
        "host",
        "shapes",
        trust=trust,
        distrust=f"int(front_page <=> '{BLOCK}')",
    )


def _with_longest_prefix_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Truncate each path to every prefix length in its host's rules, join on the prefix and keep the longest match."""
    prefixes = with_columns(
        urls.selectExpr("* EXCEPT (shapes)", "inline_outer(shapes)"),
        prefix="left(path, length)",
    )
    matched = lookup_join(prefixes, rules, ["domain", "prefix"], ["serial"])
    return first_per_group(
        matched,
        ["serial"],
        "verdict IS NULL, length(domain || prefix) DESC, length(domain) DESC",
    )
