"""Test URL rule matching against a brute-force reference. All hosts are synthetic."""

import random

from cindergrid.frames import create_small_dataframe
from cindergrid.llm.queries import URL_RULES
from cindergrid.llm.url_rules import RULE_SCHEMA, apply_url_rules
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns


def test_edge_case_urls(spark):
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?to=/es/", "example.org", "", None, "allow"),
        (
            "http://A.EXAMPLE.org/es/x#y",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        ("http://Éxample.org/ES/", "Éxample.org", "/ES/", "org/", "allow"),
        ("http://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("http://example.org./es/", "example.org.", "/es/", None, "allow"),
        ("://com/de/\n?u=http://example.org/", "com", "/de/\n", "com/de/", "block"),
        (
            "x://" + "a." * 50_000 + "com/fr/",
            "a." * 50_000 + "com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        *[
            (
                "ftp://example.org/en/19",
                "example.org",
                "/en/19",
                "example.org/en/1",
                "block",
            )
        ]
        * 2,
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, [row[:1] for row in expected], "url string"),
        "host",
        "salt",
        "best",
    )
    result_df = apply_url_rules(
        pages_df, create_small_dataframe(spark, URL_RULES, RULE_SCHEMA)
    )
    assert_same_rows(
        result_df,
        [(url, "own a.b", "own salt", "own best", *rest) for url, *rest in expected],
    )


def test_nested_and_tied_rules_match_brute_force(spark, with_settings):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = random.Random(9)

    def generate_url_parts(max_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return host, ("/" + "".join(rng.choices("a/ ", k=5)))[: rng.randint(0, 6)]

    rules = [
        (*generate_url_parts(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    url_parts = [generate_url_parts(4) for _ in range(1500)] + [
        ("a.a", generate_url_parts(1)[1]) for _ in range(800)
    ]

    def evaluate_rules(host: str, path: str) -> tuple:
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        ranked = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in matches
        ]
        *_, verdict, rule = max(ranked, default=("block", None))
        return f"http://{host}{path}", host, path, rule, verdict

    expected = [evaluate_rules(*parts) for parts in url_parts]
    input_rules = [
        (host.replace("a", "A"), path or None, verdict) for host, path, verdict in rules
    ]
    input_rules += [*rules[:20], (None, "/", "block"), ("a", "/aaaaa", None)]
    pages_df = create_small_dataframe(
        spark, [row[:1] for row in expected], "url string"
    )
    assert_same_rows(
        apply_url_rules(
            pages_df,
            create_small_dataframe(spark, input_rules, RULE_SCHEMA),
            default="block",
        ),
        expected,
    )


def test_uses_default_verdict_when_rules_are_empty(spark):
    result_df = apply_url_rules(
        create_small_dataframe(spark, [("http://a.b/c",)], "url string"),
        create_small_dataframe(spark, [], RULE_SCHEMA),
    )
    assert_same_rows(result_df, [("http://a.b/c", "a.b", "/c", None, "allow")])
