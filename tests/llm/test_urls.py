import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from adweir.llm import queries
from adweir.llm.queries import URL_RULES
from adweir.llm.urls import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    Rule,
    classify_urls,
    propagate_trust_scores,
)
from tests.llm.support import collect_multiset, make_df, get_physical_plan


def make_pages_df(spark, rows):
    return make_df(spark, rows, page_id="int64", url="string", html="string")


def test_applies_rules_and_parses_edge_case_urls(spark):
    # The URLs in this file are synthetic test data.
    expected = {
        "http://A.Example.ORG/es/1?x": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12#/es/": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "x://com/de/a://b\nc": ("com", "/de/a://b\nc", "com/de/", BLOCK),
        "http://b.org?/a": ("b.org", "", None, ALLOW),
        "http://Ü.org:80/": ("Ü.org:80", "/", None, ALLOW),
        "http://tie.test/a": ("tie.test", "/a", "tie.test/a", BLOCK),
        "http://l.test/" + "a" * 99_999: ("l.test", "/" + "a" * 99_999, None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(i or None, url, None) for i, url in enumerate(expected)] * 2
    rules = [*URL_RULES, Rule(ALLOW, "tie.test", "/a"), Rule(BLOCK, "tie.test", "/a")]
    classified_df = classify_urls(make_pages_df(spark, rows), rules)
    result = collect_multiset(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert result == Counter((page_id, *expected[url]) for page_id, url, _ in rows)


def test_distrust_propagates_backward_and_trust_propagates_forward(spark):
    html_by_host = {
        "casino.test": '<a href="http://victim.test/">',
        "victim.test": '<a href="/casino.test"> <a data-href="//casino.test">'
        + "<a b" * 50_000,
        "feeder.test": "<A class=x HREF='HTTPS://Casino.test?a'>",
        "far.test": "<a href=//feeder.test>",
        "good.org": '<a href="http://vouched.test">',
        "vouched.test": '<a href="http://casino.test/">',
        "casinos.test": "",
    }
    rows = [
        (page_id, f"http://{host}/", html)
        for page_id, (host, html) in enumerate(html_by_host.items())
    ]
    result = classify_urls(
        make_pages_df(spark, rows),
        URL_RULES,
        ["casino"],
        PropagationConfig(tolerance=0.35),
    )
    blocked_hosts = {row.host for row in result.collect() if row.verdict == BLOCK}
    assert blocked_hosts == {"casino.test", "feeder.test", "far.test"}


def test_distrust_split_across_link_farm_accumulates_at_hub(spark):
    link_farm_hosts = [f"farm{i}.test" for i in range(300)]
    html_by_host = dict.fromkeys(link_farm_hosts, '<a href="//casino.test">') | {
        "casino.test": None
    }
    html_by_host["hub.test"] = "".join(
        f'<a href="//{host}">' for host in link_farm_hosts
    )
    rows = [
        (page_id, f"http://{host}/", html)
        for page_id, (host, html) in enumerate(html_by_host.items())
    ]
    blocked_df = classify_urls(make_pages_df(spark, rows), [], ["casino"]).where(
        f"verdict = '{BLOCK}'"
    )
    expected = {"casino.test": 0.15, "hub.test": 0.15 * 0.85**2}
    assert dict(blocked_df["host", "distrust"].collect()) == pytest.approx(expected)


def test_scores_match_exact_pagerank_solution(spark, no_broadcasts):
    rng = random.Random(3)
    num_hosts = 30
    damping = 0.2
    edges = {
        (src, rng.choice([0, rng.randrange(num_hosts)]))
        for src in [*range(3, num_hosts)] * 3
    } | {(0, 5)}
    seed_scores = np.zeros((2, num_hosts))
    seed_scores[0, [3, 4]], seed_scores[1, [0, 9]] = (1, 0.5), (1, 0.25)
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges))] = 1

    links_df = spark.createDataFrame(sorted(edges), "host bigint, linked bigint")
    seeds_df = spark.createDataFrame(
        zip(range(num_hosts), *seed_scores.tolist()), ["host", "trust", "distrust"]
    )
    actual_scores = np.zeros((2, num_hosts))
    for host, *scores in propagate_trust_scores(
        links_df, seeds_df, PropagationConfig(damping, 0.002)
    ).collect():
        actual_scores[:, host] = scores
    for scores, seed_vector, matrix in zip(
        actual_scores, seed_scores, (adjacency, adjacency.T)
    ):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        exact_scores = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T,
            (1 - damping) * seed_vector,
        )
        assert scores == pytest.approx(exact_scores, abs=0.001)


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_pages_df(spark, []), []).collect() == []


def test_query_rule_verdicts_match_sql_without_python_udfs(spark, corpus_dir):
    result = queries.url_verdicts(spark, corpus_dir)
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/pages.parquet").create_view("pages")
    rule_verdicts_df = result.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
    )
    assert collect_multiset(rule_verdicts_df) == Counter(
        connection.sql(queries.URL_RULE_VERDICTS_SQL).fetchall()
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
