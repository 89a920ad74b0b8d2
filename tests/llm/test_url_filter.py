import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit, xxhash64

from kithmart.llm.calibration import fit_platt_scaling
from kithmart.llm.markov import fit_markov
from kithmart.llm.queries import url_verdicts
from kithmart.llm.recipe import URL_RULES
from kithmart.llm.url_filter import UrlRule, apply_rules, fit_url_model, classify_urls
from tests.llm.support import make_documents_df
from tests.support import make_df, read_table, collect_sorted

PAGE_SCHEMA = "page_id bigint, url string"

# These URLs are synthetic test data.
URL_CASES = {
    "https://WWW.Example.ORG/es/A?x=/y#z": (
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "http://example.org?a=/es/": ("example.org", "", None, None),
    "http://com/de/#://b.org/": ("com", "/de/", "com/de/", "block"),
    "http://Éa.com/FR/\n1": ("Éa.com", "/FR/\n1", None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def reference_witten_bell_score(
    train_texts: list[str], text: str, context: int
) -> float:
    def iter_transitions(string):
        symbols = ["edge", *string.encode(), "edge"]
        for i in range(1, len(symbols)):
            yield [
                tuple(symbols[i - order : i]) for order in range(min(i, context) + 1)
            ], symbols[i]

    transition_counts = defaultdict(Counter)
    for histories, symbol in (
        transition for string in train_texts for transition in iter_transitions(string)
    ):
        for history in histories:
            transition_counts[history][symbol] += 1
    log_probs = []
    for histories, symbol in iter_transitions(text):
        probability = 1 / 257
        for counts in filter(None, map(transition_counts.get, histories)):
            probability = (counts[symbol] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_probs.append(math.log2(probability))
    return sum(log_probs) / len(log_probs)


def reference_rule_match(url):
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.encode().lower().decode(), slash + path
    rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    matches = [(rule.host + rule.path, rule.verdict) for rule in rules]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, None)),
    )


def test_first_rule_takes_precedence_when_lengths_tie(spark):
    page_df = make_documents_df(spark, [(1, "http://a.net/xy")], PAGE_SCHEMA)
    rules = [UrlRule("block", "a.net", "/"), UrlRule("allow", "net", "/xy")]
    assert [
        apply_rules(page_df, ordered_rules).first().verdict
        for ordered_rules in (rules, rules[::-1])
    ] == ["block", "allow"]


def test_rules_match_by_host_suffix_and_path_prefix(spark):
    result = apply_rules(
        make_documents_df(spark, list(enumerate(URL_CASES)), PAGE_SCHEMA), URL_RULES
    )
    assert [
        row[1:]
        for row in collect_sorted(result, "page_id", "host", "path", "rule", "verdict")
    ] == list(URL_CASES.values())


def test_markov_model_matches_reference_witten_bell(spark):
    train_texts = ["abracadabra", "abé", "", "cadabra", "cadabra"]
    test_texts = ["abra", "", "zé", "abracadabra"]
    train_df = make_df(spark, [(text,) for text in train_texts], "url string")
    encoded = pa.array([text.encode() for text in test_texts])
    expected = [
        reference_witten_bell_score(train_texts, text, 6) for text in test_texts
    ]
    assert fit_markov(train_df, "url", 6).log_likelihoods(
        encoded
    ).tolist() == pytest.approx(expected)


def test_model_retains_all_ngrams_from_bounded_sample(spark):
    examples = spark.range(40_000).selectExpr(
        "md5(string(id)) AS url", "IF(id % 2 = 0, 'allow', 'block') AS verdict"
    )
    model = fit_url_model(examples, sample_urls=12_000)
    sampled_rows = (
        examples.filter("verdict = 'allow' AND pmod(xxhash64(url), 5) > 0")
        .sort(xxhash64("url"))
        .take(12_000)
    )
    texts = [f"|{row.url}|" for row in sampled_rows]
    ngrams = {
        text[start : start + size]
        for text in texts
        for size in range(1, 7)
        for start in range(len(text))
    }
    assert len(model.accepted) == len(ngrams) > 500_000
    assert len(fit_url_model(examples, sample_bytes=64).accepted) <= 2 * 33 * 6


def test_unmatched_urls_are_assigned_to_most_similar_class(spark):
    url_templates = {
        "allow": "library{}.{}/articles/history-{}.html",
        "block": "win-cash{}.{}/casino/bonus?id={}",
    }
    rows = [
        (verdict, f"http://{template.format(i % 9, tld, i * 37)}")
        for verdict, template in url_templates.items()
        for tld in (verdict, "test")
        for i in range(150)
    ]
    rules = [UrlRule("allow", "allow"), UrlRule("block", "block")]
    unmatched_df = classify_urls(
        make_documents_df(spark, rows, "kind string, url string"), rules
    ).filter("rule IS NULL")
    assert Counter(collect_sorted(unmatched_df, "kind", "verdict")) == {
        ("allow", "allow"): 150,
        ("block", "block"): 150,
    }


def test_classifies_all_edge_case_rows(spark):
    rows = [
        *enumerate(URL_CASES),
        (None, "http://a.net/" + "x" * 600_000),
        *[(20, "http://a.net/")] * 2,
    ]
    pages_df = make_documents_df(spark, rows, PAGE_SCHEMA).withColumns(
        {"host": lit(1), "verdict": lit(2), "ratio": lit(3)}
    )
    classified = classify_urls(pages_df, URL_RULES).collect()
    assert len(classified) == len(rows)
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.block_probability <= 1
        for row in classified
    )
    assert {row.ratio for row in classified} == {3}


@pytest.mark.parametrize("rows", [[], [(1, "http://a.org/"), (2, "http://b.net/")]])
def test_unmatched_urls_are_allowed_when_a_training_class_is_missing(spark, rows):
    classified_df = classify_urls(
        make_documents_df(spark, rows, PAGE_SCHEMA), URL_RULES
    )
    assert collect_sorted(classified_df, "verdict", "block_probability") == [
        ("allow", None)
    ] * len(rows)


def test_calibration_recovers_logistic_coefficients(spark):
    examples = spark.range(100_000).selectExpr(
        "id % 100 / 16 - 3 AS raw", "id DIV 100 / 1000 AS draw"
    )
    calibration = fit_platt_scaling(
        examples, [col("raw")], expr("draw < 1 / (1 + exp(1 - 2 * raw))")
    )
    assert (calibration.intercept, *calibration.slopes) == pytest.approx(
        (-1, 2), abs=0.03
    )


def test_query_classifies_every_page_and_model_agrees_with_rules(spark, large_data):
    classified = url_verdicts(spark, large_data).collect()
    expected = sorted(
        (row["page_id"], *reference_rule_match(row["url"]))
        for row in read_table(large_data, "pages")
    )
    assert (
        sorted((*row[:4], row.rule and row.verdict) for row in classified) == expected
    )
    agreements = [
        (row.block_probability > 0.5) == (row.verdict == "block")
        for row in classified
        if row.rule
    ]
    assert sum(agreements) > 0.9 * len(agreements)
    assert {row.verdict for row in classified if not row.rule} == {"allow", "block"}
