import random
import re

import numpy as np
import pytest

from leadsieve.errors import InputError
from leadsieve.llm import jobs, link_graph
from leadsieve.llm.link_graph import PropagationConfig, propagate_trust
from leadsieve.llm.url_filter import (
    ReputationConfig,
    classify_urls,
    extract_page_links,
    create_rule_table,
)
from leadsieve.sources.tables import create_local_table
from tests.llm.corpora import ASCII_LOWER, read_table_rows, with_conflicting_columns
from tests.support import (
    LARGE_DATA_CONF,
    get_executed_plan,
    collect_sorted_rows,
    session_options,
)

# The sites and pages in this file are synthetic test data.
PAGES_SCHEMA = "page_id bigint, url string, html string"
FAST_CONVERGENCE_CONFIG = ReputationConfig(
    propagation=PropagationConfig(damping=0.5, tolerance=0.1)
)


def reference_rule_match(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].translate(ASCII_LOWER), url_match[2]) if url_match else ("", "")
    )
    matching_rules = []
    for rule in rules:
        domain = rule.partition("/")[0]
        if f".{host}".endswith(f".{domain}") and path.startswith(
            rule.removeprefix(domain)
        ):
            matching_rules.append((len(rule), len(domain), rule))
    return host, path, max(matching_rules)[2] if matching_rules else None


def exact_pagerank(edges, seeds, damping):
    """Solve the personalized PageRank linear system, redistributing the scores of dangling hosts to the seeds."""
    adjacency = np.zeros((len(seeds), len(seeds)))
    for source, target in edges:
        adjacency[target, source] = source != target
    adjacency[:, ~adjacency.any(axis=0)] = seeds[:, None]
    return np.linalg.solve(
        np.eye(len(seeds)) - damping * adjacency / adjacency.sum(axis=0),
        (1 - damping) * seeds,
    )


def test_job_applies_longest_matching_rule_without_python_udfs(spark, medium_dir):
    verdicts_df = jobs.url_verdicts(spark, medium_dir)
    assert not any(
        keyword in get_executed_plan(verdicts_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    expected = []
    for page in read_table_rows(medium_dir, "pages"):
        host, path, rule = reference_rule_match(page["url"], jobs.URL_RULES)
        expected.append(
            (page["page_id"], host, path, rule, jobs.URL_RULES.get(rule, "allow"))
        )
    assert [row[:5] for row in collect_sorted_rows(verdicts_df)] == sorted(expected)


def test_scores_match_exact_pagerank_with_high_in_degree_host(spark, monkeypatch):
    monkeypatch.setattr(link_graph, "NEIGHBOURS_PER_LIST", 4)
    rng = random.Random(1)
    edges = [
        (rng.randrange(25), rng.choice([0, *rng.sample(range(30), 2)]))
        for _ in range(120)
    ]
    trust = np.eye(32)[[1, 2, 31]].sum(axis=0)
    distrust = 3 * np.eye(32)[28]
    links_df = create_local_table(
        spark, [*edges, (None, 1), (1, None)], "source int, target int"
    )
    seeds_df = create_local_table(
        spark,
        zip(range(32), trust, distrust),
        "host int, trust double, distrust double",
    )
    _, *scores = np.array(
        collect_sorted_rows(
            propagate_trust(
                links_df, seeds_df, PropagationConfig(damping=0.7, tolerance=1e-4)
            )
        )
    ).T
    assert scores[0] == pytest.approx(exact_pagerank(edges, trust, 0.7), abs=2e-4)
    assert scores[1] == pytest.approx(
        exact_pagerank([edge[::-1] for edge in edges], distrust, 0.7), abs=2e-4
    )


def test_iteration_shuffles_scores_and_contributions_but_not_links(spark, monkeypatch):
    plans, original_stored = [], link_graph._stored
    monkeypatch.setattr(
        link_graph,
        "_stored",
        lambda hosts_df: plans.append(get_executed_plan(hosts_df))
        or original_stored(hosts_df),
    )
    monkeypatch.setattr(link_graph, "NEIGHBOURS_PER_BUCKET", 50)
    links_df = spark.range(100).selectExpr("id AS source", "id % 3 AS target")
    with session_options(spark, LARGE_DATA_CONF):
        propagate_trust(
            links_df,
            spark.sql("SELECT 7L AS host, 1 AS trust, 0 AS distrust"),
            PropagationConfig(0.1, 0.5),
        )
    assert "Bucketed: true" in plans[-1] and plans[-1].count("Exchange") == 2
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("host_links")
    ]


def test_hosts_without_rule_are_classified_by_link_reputation(spark):
    links = {
        "good": ["friend", "paper"],
        "friend": [],
        "paper": ["elsewhere.spam", "friend"],
        "spam": ["victim"],
        "victim": [],
        "farm": ["spam", "elsewhere.spam"],
        "doorway": ["farm"],
        "hermit": [],
    }
    rows = [
        (
            page_id,
            f"https://{name}.test/",
            "".join(f'<a href="http://{target}.test/x">' for target in targets),
        )
        for page_id, (name, targets) in enumerate(links.items())
    ]
    rules_df = create_rule_table(spark, {"good.test/": "allow", "spam.test/": "block"})
    with session_options(spark, LARGE_DATA_CONF):
        verdicts = classify_urls(
            create_local_table(spark, rows, PAGES_SCHEMA),
            rules_df,
            standing=FAST_CONVERGENCE_CONFIG,
        ).collect()
    assert {row.host for row in verdicts if row.verdict == "block"} == {
        "spam.test",
        "farm.test",
        "doorway.test",
    }
    assert {row.host for row in verdicts if row.trust} == {
        "good.test",
        "friend.test",
        "paper.test",
    }


def test_host_reputation_ignores_port_userinfo_and_trailing_dot(spark):
    host_variants = [
        "spam.test",
        "spam.test:8080",
        "spam.test.",
        "good.test@spam.test",
        "a:b@spam.test.:",
    ]
    rows = [
        (page_id, f"http://{host}/", None)
        for page_id, host in enumerate(
            [*host_variants, "spam.test@good.test", "[::2]:80"]
        )
    ]
    rows += [
        (7, "http://[::1]:80/", '<a href="http://Spam.test:443/">'),
        (8, "http://[::1]/", None),
    ]
    verdicts = classify_urls(
        create_local_table(spark, rows, PAGES_SCHEMA),
        create_rule_table(spark, {"spam.test/": "block"}),
        standing=FAST_CONVERGENCE_CONFIG,
    )
    verdicts = {row.host: row for row in verdicts.collect()}
    assert {host for host, row in verdicts.items() if row.verdict == "allow"} == {
        "spam.test@good.test",
        "[::2]:80",
    }
    assert [host for host, row in verdicts.items() if row.rule] == ["spam.test"]
    assert len({verdicts[host].distrust for host in host_variants}) == 1 and len(
        verdicts
    ) == len(rows)


def test_extracts_only_visible_followable_links(spark):
    html = """<A id=x\nHREF = 'HTTP://One.test/a'><a href=//two.test><a href="/to?http://no.test"><abbr href=//no.test>
        <a rel="noopener nofollow" href="https://no.test"><a href=//no.test rel=ugc><a rel=me href="//three.test/ugc">
        <!-- <a href="http://no.test"> --><script>'<a href="http://no.test">'</script><a href="mailto:a@no.test">"""
    pages_df = create_local_table(
        spark, [(1, "u", html + "<a " * 100_000), (2, "u", None)], PAGES_SCHEMA
    )
    expected = ["https://One.test/a", "https://three.test/ugc", "https://two.test"]
    assert collect_sorted_rows(extract_page_links(pages_df)) == [
        ("u", target) for target in expected
    ]


def test_handles_edge_case_rows(spark):
    rules = {**jobs.URL_RULES, "b.test/a": "block", "a.b.test": "allow"}
    urls = [
        None,
        "",
        "example.net/",
        "x://",
        "http://NET/",
        "http://Énet/",
        "http://planet/",
        "http://a.net:80/",
    ]
    urls += [
        "http://a.net",
        "http://example.net/en",
        "http://example.net?/en/",
        "http://A.example.net/en/\n#/x",
    ]
    urls += ["http://example.net/EN/", "a/?to=ftp://org/fr/", "http://a.b.test/a"]
    urls.append(f"h://{'a.' * 50_000}net/{'b' * 100_000}")
    rows = [
        *((page_id, url, None) for page_id, url in enumerate(urls)),
        *[(None, "http://net/", "")] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_local_table(spark, rows, PAGES_SCHEMA),
        "host",
        "path",
        "rule",
        "verdict",
        "serial",
    )
    verdicts = collect_sorted_rows(
        classify_urls(pages_df, create_rule_table(spark, rules))
    )
    assert [row[:4] for row in verdicts] == [
        (page_id, *reference_rule_match(url, rules))
        for page_id, url, _ in rows[-2:] + rows[:-2]
    ]
    assert all(
        row[4] == rules.get(row[3], "block" if ".net" in row[1] else "allow")
        for row in verdicts
    )
    assert (
        collect_sorted_rows(
            classify_urls(pages_df.limit(0), create_rule_table(spark, {}))
        )
        == []
    )
    with pytest.raises(InputError, match="net/ is neither"):
        classify_urls(pages_df, create_rule_table(spark, {"net/": "deny"}))
