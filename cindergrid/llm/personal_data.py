"""Detect and redact personal data (PII) using only built-in Spark functions.

Masking an address is not enough if it can be inferred from the surrounding words. Identifiers matched by regex are
treated as protected entities, and corpus statistics measure how much each term discloses about each entity. Using
document frequencies, an entity has information content log 1/p(entity), of which a term discloses the pointwise
mutual information (PMI) log p(entity | term)/p(entity). If that reaches a configured fraction, the term is
generalised, or removed if its generalisation also reaches the threshold.
This follows Sánchez and Batet, "C-sanitized" (2016).
"""

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.frames import with_pushdown_barrier, hint_shuffle_join
from cindergrid.functions.reuse import let
from cindergrid.llm.expressions import (
    fingerprint,
    prefix_scan,
    pack_passthrough_columns,
)
from cindergrid.llm.tables import checkpoint_and_coalesce, stored
from cindergrid.operators.skew import salted_join

# Possessive quantifiers and anchoring matches to the start of a run keep matching linear on very long runs.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
IDENTIFIER_KINDS = ["email", "ip", "card", "phone"]

TERM_CHARACTER_PATTERN = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = f"{TERM_CHARACTER_PATTERN}+"
REDACTION_PLACEHOLDER = "[REMOVED]"


def first_letters(term: Column) -> Column:
    """Generalise a term to its two-character prefix and a wildcard, like truncating a postal code."""
    return F.concat(F.substring(term, 1, 2), F.lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """Disclosure thresholds and redaction settings.

    A term must disclose less than the fraction ``max_disclosure`` of an entity's information content. The two must
    co-occur in at least ``min_texts`` distinct texts to count as a disclosure, since any rare word appears to identify
    the single text that contains it. ``names`` lists additional words or phrases to protect. ``generalise`` maps a
    lower-case term to a broader one.
    """

    max_disclosure: float = 0.9
    min_texts: int = 3
    names: Sequence[str] = ()
    generalise: Callable[[Column], Column] = first_letters


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Add the ``spans`` of personal data in each full ``text``, and the ``sanitised`` text.

    A span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``replacement``. Spans are
    ordered by kind (``IDENTIFIER_KINDS``, 'name', 'term'), then by start. Spans of different kinds may overlap, in
    which case their union is redacted. A document is only sanitised for the entities it contains, so one without
    entities is unchanged, and null text stays null with no spans. Every row contributes to the probabilities, and
    duplicate rows get identical results. Only texts that contain an entity are shuffled.
    """
    text, entities = F.col("text"), F.col("entities")
    rows = pack_passthrough_columns(docs, ["spans", "sanitised"], text=text)
    annotated = with_pushdown_barrier(
        rows.withColumn("entities", _entity_spans(text, policy.names)), "entities"
    )
    pii_docs = annotated.filter(F.size(entities) > 0).withColumn(
        "key", fingerprint(text)
    )
    names = F.array_distinct(F.transform(entities, _normalise_entity))
    texts = stored(
        pii_docs.groupBy("key", text, names.alias("names")).agg(
            F.count("*").alias("copies")
        ),
        "exposed",
    )

    term_spans = _term_spans(
        texts, _find_disclosing_terms(annotated, texts, docs.count(), policy), policy
    )
    joined = salted_join(
        pii_docs,
        term_spans,
        texts.select("key", F.col("copies").alias("count")),
        "left",
    )
    masked = joined.withColumn(
        "masks", _drop_nested_spans(F.concat(entities, F.coalesce("terms", F.array())))
    )
    spans = F.concat(entities, F.filter("masks", lambda span: span["kind"] == "term"))
    redacted = masked.select(
        "row",
        spans.alias("spans"),
        _apply_masks(text, F.col("masks")).alias("sanitised"),
    )
    result = redacted.union(
        annotated.filter(F.size(entities) == 0).select("row", entities, text)
    )
    public_spans = F.transform(
        "spans", lambda span: span.dropFields("value", "end_byte")
    )
    return result.select("row.*", public_spans.alias("spans"), "sanitised")


def _entity_spans(text: Column, names: Sequence[str]) -> Column:
    def detect(
        kind: str,
        pattern: str,
        precheck: Column,
        is_valid: Callable[[Column], Column] = F.isnotnull,
    ) -> Column:
        valid_spans = F.filter(
            _match_spans(text, pattern, kind), lambda span: is_valid(span["value"])
        )
        return F.when(precheck, valid_spans).otherwise(F.array())

    def detect_numeric(has_digit: Column) -> Column:
        return F.concat(
            detect("ip", IP_PATTERN, has_digit, _is_ip_address),
            detect(
                "card",
                CARD_PATTERN,
                has_digit,
                lambda card: let(_extract_digits(card), _is_card_number),
            ),
            detect(
                "phone",
                PHONE_PATTERN,
                has_digit,
                lambda phone: F.length(_extract_digits(phone)).between(8, 15),
            ),
        )

    spans = [
        detect("email", EMAIL_PATTERN, text.contains("@")),
        let(text.rlike("[0-9]"), detect_numeric),
    ]
    if name_pattern := "|".join(
        map(re.escape, sorted(filter(None, names), key=len, reverse=True))
    ):
        spans.append(
            detect(
                "name",
                f"(?iu)(?<!{TERM_CHARACTER_PATTERN})(?:{name_pattern})(?!{TERM_CHARACTER_PATTERN})",
                text.isNotNull(),
            )
        )
    return F.concat(*spans)


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(digits: Column) -> Column:
    """Check for 16 to 19 digits with a valid Luhn checksum, which doubles every second digit from the right."""

    def add_digit(acc: Column, position: Column) -> Column:
        weighted = F.substring(digits, -position, 1).cast("int") * (2 - position % 2)
        return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit)
    return F.when(F.length(digits).between(16, 19), checksum % 10 == 0).otherwise(False)


def _normalise_entity(span: Column) -> Column:
    """Return a canonical ``kind:value`` name for an entity, ignoring case and card or phone number formatting."""
    value = F.when(
        span["kind"].isin("card", "phone"), _extract_digits(span["value"])
    ).otherwise(F.lower(span["value"]))
    return F.concat_ws(":", span["kind"], value)


def _match_spans(text: Column, pattern: str, kind: str) -> Column:
    """Return a span for each regex match. End offsets are the cumulative lengths of the matches and preceding gaps."""

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            (end["points"] - F.length(value)).alias("start"),
            end["points"].alias("end"),
            F.lit(f"[{kind.upper()}]").alias("replacement"),
            value.alias("value"),
            end["bytes"].alias("end_byte"),
        )

    def end_offsets(segments: Column) -> Column:
        char_ends, byte_ends = (
            prefix_scan(F.transform(segments, size), operator.add)
            for size in (F.length, F.octet_length)
        )
        return F.zip_with(
            char_ends,
            byte_ends,
            lambda a, b: F.struct(a.alias("points"), b.alias("bytes")),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.when(
            F.size(values) > 0, F.slice(F.split(text, pattern), 1, F.size(values))
        ).otherwise(values)
        return F.zip_with(
            values,
            let(
                F.zip_with(gaps, values, lambda gap, value: F.concat(gap, value)),
                end_offsets,
            ),
            build_span,
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _find_disclosing_terms(
    docs: DataFrame, texts: DataFrame, n_documents: int, policy: RedactionPolicy
) -> DataFrame:
    """Return (``key``, ``term``) pairs for the terms and generalisations that disclose an entity in the same text."""

    def is_disclosing(n_both: str, n_entity: str) -> Column:
        information_content = F.log(n_documents / F.col(n_entity))
        pmi = information_content + F.log(F.col(n_both) / F.col("n_term"))
        return (pmi > 0) & (pmi >= policy.max_disclosure * information_content)

    def explode_terms(df: DataFrame, *columns: Column | str) -> DataFrame:
        distinct_terms = F.array_distinct(
            F.regexp_extract_all(F.lower("text"), F.lit(TERM_PATTERN), 0)
        )
        expanded_terms = F.array_union(
            "own", F.transform("own", lambda term: policy.generalise(term))
        )
        return df.withColumn("own", distinct_terms).select(
            *columns, F.explode(expanded_terms).alias("term")
        )

    # Prune by an upper bound: disclosure peaks for an entity found in exactly those documents that contain both
    # the term and any entity.
    candidates = (
        explode_terms(docs, (F.size("entities") > 0).alias("is_exposed"))
        .groupBy("term")
        .agg(F.count("*").alias("n_term"), F.count_if("is_exposed").alias("count"))
        .filter(
            (F.col("count") >= policy.min_texts)
            & F.when(F.col("count") > 0, is_disclosing("count", "count"))
        )
    )
    candidates = checkpoint_and_coalesce(candidates)
    subjects = checkpoint_and_coalesce(_find_frequent_entities(texts, policy.min_texts))
    text_terms = explode_terms(
        texts.join(hint_shuffle_join(subjects), "key", "semi"), "key", "copies"
    )
    text_terms = salted_join(
        text_terms, candidates.drop("count"), candidates.drop("n_term")
    )
    cooccurrences = checkpoint_and_coalesce(
        text_terms.join(hint_shuffle_join(subjects), "key")
    )
    disclosures = checkpoint_and_coalesce(
        cooccurrences.groupBy("subject", "term", "n_entity", "n_term")
        .agg(F.sum("copies").alias("n_both"), F.count("*").alias("count"))
        .filter(
            (F.col("count") >= policy.min_texts) & is_disclosing("n_both", "n_entity")
        )
        .select("subject", "term", "count")
    )
    return checkpoint_and_coalesce(
        salted_join(cooccurrences, disclosures.drop("count"), disclosures)
        .select("key", "term")
        .distinct()
    )


def _find_frequent_entities(texts: DataFrame, min_texts: int) -> DataFrame:
    """For each text ``key``, return its entities found in ``min_texts`` or more texts, with frequency ``n_entity``.

    ``n_entity`` counts documents. Entities that occur in exactly the same texts have identical statistics and are
    grouped into one ``subject``. A long list of addresses is therefore joined to each term once, not once per address.
    """
    mentions = texts.select("key", "copies", F.explode("names").alias("name"))
    subject = F.bit_xor(F.xxhash64("key")).alias("subject")
    frequent_entities = checkpoint_and_coalesce(
        mentions.groupBy("name")
        .agg(F.count("*").alias("count"), F.sum("copies").alias("n_entity"), subject)
        .filter(F.col("count") >= min_texts)
    )
    subjects = salted_join(
        mentions,
        frequent_entities.drop("count"),
        frequent_entities.select("name", "count"),
    )
    return subjects.select("key", "subject", "n_entity").distinct()


def _term_spans(
    texts: DataFrame, disclosing_terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Collect the spans of disclosing terms into ``terms``, for each text ``key`` that has any."""
    span, term = F.col("span"), F.col("term")
    occurrences = (
        texts.join(hint_shuffle_join(disclosing_terms), "key", "semi")
        .select(
            "key",
            F.explode(_match_spans(F.col("text"), TERM_PATTERN, "term")).alias("span"),
        )
        .withColumn("term", F.lower(span["value"]))
        .join(hint_shuffle_join(disclosing_terms), ["key", "term"], "semi")
    )
    removals = hint_shuffle_join(
        disclosing_terms.withColumn("removal", F.lit(REDACTION_PLACEHOLDER))
    )
    generalised = occurrences.withColumn("term", policy.generalise(term)).join(
        removals, ["key", "term"], "left"
    )
    updated_span = span.withField(
        "replacement", F.coalesce("removal", term, F.lit(REDACTION_PLACEHOLDER))
    )
    return generalised.groupBy("key").agg(F.collect_list(updated_span).alias("terms"))


def _drop_nested_spans(spans: Column) -> Column:
    """Sort spans by position and drop those contained in another. For equal ranges, an entity wins over a term."""

    def sort_key(span: Column) -> Column:
        return F.struct(
            span["start"], -span["end"], span["kind"] == "term", span.alias("span")
        )

    def keep_outermost(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: (i == 0) | (span["end"] > F.get(max_ends, i - 1)),
            ),
        )

    return let(F.sort_array(F.transform(spans, sort_key))["span"], keep_outermost)


def _apply_masks(text: Column, masks: Column) -> Column:
    """Replace each masked span in the text. Slicing by byte offset avoids counting characters from the start."""

    def replace_spans(data: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(masks, i - 1)["end_byte"], F.lit(0))
            gap_length = F.greatest(
                span["end_byte"] - F.octet_length(span["value"]) - prev_end, F.lit(0)
            )
            return F.concat(
                F.substring(data, prev_end + 1, gap_length).cast("string"),
                span["replacement"],
            )

        tail = F.substring(
            data, F.element_at(masks, -1)["end_byte"] + 1, F.length(data)
        ).cast("string")
        return F.concat_ws("", F.transform(masks, build_segment), tail)

    return let(text.cast("binary"), replace_spans)
