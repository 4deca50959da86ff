"""Test PII redaction against reference regexes and brute-force co-occurrence counts. All personal data is synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from cindergrid.llm import queries
from cindergrid.llm.personal_data import RedactionPolicy, sanitise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    if kind == "ip":
        return max(map(float, value.split("."))) <= 255
    if kind == "card":
        return (
            16 <= len(digits) <= 19
            and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10
            == 0
        )
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def extract_spans(row: dict, *kinds: str) -> list[tuple]:
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["spans"]
        if span["kind"] in kinds
    ]


LONG_RUNS = f"{'7' * 200_000} x {'a' * 200_000}"
REDACTION_CASES = {
    "👩 mail ann@example.com, é 10.0.0.255 not 10.0.0.256": "👩 mail [EMAIL], é [IP] not 10.0.0.256",
    "a@b.c_d@e.f": "[EMAIL][EMAIL]",
    "pay 4111-1111 1111-1111 not 4111111111111112.": "pay [CARD] not 4111111111111112.",
    "+1 (202) 555-0100 or +123": "[PHONE] or +123",
    "+192.168.100.200 and x@1.2.3.4": "[PHONE] and [EMAIL]",
    "Ask JANE doe, not Jane Doefer": "Ask [NAME], not Jane Doefer",
    f"{LONG_RUNS} z@{'b.' * 50_000}c": f"{LONG_RUNS} [EMAIL]",
    "".join(f"ü u{number}@example.org " for number in range(20_000)): "ü [EMAIL] "
    * 20_000,
}


@pytest.fixture(scope="module")
def odd_rows(spark) -> list[dict]:
    rng = random.Random(3)
    fragments = [
        "1",
        "25",
        "0",
        ".",
        ".",
        "@",
        "a",
        "+",
        " ",
        "-",
        "(",
        "é",
        "4111111111111111",
        "1.2.3.4",
        "_",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(400)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *REDACTION_CASES, *fuzz_texts]),
        "key",
        "spans",
        "entities",
        "salt",
    )
    return collect_sorted(
        sanitise(docs, RedactionPolicy(names=["Jane Doe"], min_texts=1000))
    )


def test_identifier_spans_match_reference_patterns(odd_rows):
    for row in odd_rows:
        if len(row["text"] or "") < 10_000:
            assert extract_spans(row, *PATTERNS) == reference_spans(row["text"])


def test_redacts_pii_and_leaves_clean_text_unchanged(odd_rows):
    sanitised = {row["text"]: row["sanitised"] for row in odd_rows}
    assert all(
        sanitised[text] == expected for text, expected in REDACTION_CASES.items()
    )
    assert [
        (row["sanitised"], row["spans"]) for row in odd_rows[: len(EDGE_CASE_TEXTS)]
    ] == [(t, []) for t in EDGE_CASE_TEXTS]
    assert {(row["key"], row["entities"], row["salt"]) for row in odd_rows} == {
        ("own key", "own entities", "own salt")
    }


def test_disclosing_terms_are_generalised_or_removed(spark):
    disclosing_texts = [
        f"the Thatcher of Zyxton, day {day}: ANN@example.com"
        for day in ("one", "two", "three")
    ]
    duplicate_texts = ["the lighthouse keeper is bob@example.com"] * 5
    clean_texts = [f"the day {number} of one or two or three" for number in range(40)]
    rows = collect_sorted(
        sanitise(documents(spark, [*disclosing_texts, *duplicate_texts, *clean_texts]))
    )
    assert rows[0]["sanitised"] == "the th* of [REMOVED], day one: [EMAIL]"
    assert extract_spans(rows[0], "email", "term") == [
        ("email", 33, 48),
        ("term", 4, 12),
        ("term", 16, 22),
    ]
    assert [row["sanitised"] for row in rows[3:]] == [
        "the lighthouse keeper is [EMAIL]"
    ] * 5 + clean_texts


def test_disclosing_terms_match_brute_force_co_occurrence_counts(spark):
    rng = random.Random(4)

    def generate_document() -> str:
        person_ids = rng.sample(range(12), rng.choice([0, 0, 1, 2]))
        hints = [
            f"hint{person_id}x{rng.randrange(4)}"
            for person_id in [*person_ids, *person_ids, rng.randrange(60)]
        ]
        return " ".join(
            [
                generate_text(rng, 5),
                *hints,
                *[f"p{person_id}@example.org" for person_id in person_ids],
            ]
        )

    texts = [generate_document() for _ in range(300)]
    texts += texts[:40]
    entities = {text: set(re.findall(r"\S+@\S+", text)) for text in texts}
    terms = {text: set(re.findall(r"\w+", text)) for text in texts}
    doc_freq = Counter(item for text in texts for item in entities[text] | terms[text])
    pair_counts, deduplicated_pair_counts = (
        Counter(
            (entity, term)
            for text in corpus
            for entity in entities[text]
            for term in terms[text]
        )
        for corpus in (texts, set(texts))
    )

    def is_disclosing(entity: str, term: str) -> bool:
        pmi = math.log(
            len(texts) * pair_counts[entity, term] / doc_freq[entity] / doc_freq[term]
        )
        return deduplicated_pair_counts[entity, term] >= 3 and pmi >= 0.8 * math.log(
            len(texts) / doc_freq[entity]
        )

    rows = collect_sorted(
        sanitise(documents(spark, texts), RedactionPolicy(max_disclosure=0.8))
    )
    for row in rows:
        words, doc_entities = (
            re.finditer(r"(?<!\S)\w+(?!\S)", row["text"]),
            entities[row["text"]],
        )
        expected = [
            ("term", *word.span())
            for word in words
            if any(is_disclosing(e, word[0]) for e in doc_entities)
        ]
        assert extract_spans(row, "term") == expected
    assert sum(bool(extract_spans(row, "term")) for row in rows) > 50


def test_sample_corpus_spans_match_reference_without_python_udfs(
    spark, sample_dir, capsys
):
    result = queries.personal_data_spans(spark, sample_dir)
    for row, document in zip(
        collect_sorted(result), sample_rows(sample_dir), strict=True
    ):
        expected = reference_spans(document["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected)
            for kind in PATTERNS
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialised_spans.encode()).hexdigest()
        )
        assert row["spans"].split(",term")[0] == serialised_spans
    result.explain()
    assert not re.search("Python|Arrow|NestedLoop", capsys.readouterr().out)
