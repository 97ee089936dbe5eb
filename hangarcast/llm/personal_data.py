"""Detect and mask personally identifiable information (PII).

Regexes detect fixed-format PII: email addresses, IP addresses, card numbers and phone numbers. A
skip-chain model adds context-dependent PII: names, secrets and personal numbers. The model never
removes a regex span. Documents are processed within their partitions, without a shuffle.

A card or phone number directly adjacent to other digits fails pattern validation. It is reported
as a generic number instead, so it is still masked.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from hangarcast.llm.samples import bounded_sample
from hangarcast.llm.skip_chain import LABELS, SkipChainModel, Span, train
from hangarcast.llm.tasks import apply_arrow_udf, sanitize_text

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, *LABELS[1:])
MAX_TRAINING_TEXTS = 5_000

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_SOLID_CARD = re.compile(r"(?<![0-9])[0-9]{16,19}(?![0-9])")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def fit_pii_tagger(
    labelled_df: DataFrame, max_texts: int = MAX_TRAINING_TEXTS
) -> SkipChainModel:
    """Train a PII tagger on at most ``max_texts`` rows of ``text`` and ``spans`` (kind, start, end).

    Null ``spans`` are treated as empty. A model trained on an empty DataFrame adds no spans to the
    regex matches.
    """
    valid_spans = F.filter(
        "spans", lambda span: span.kind.isNotNull() & (span.start < span.end)
    )
    training_df = labelled_df.select(
        sanitize_text("text").alias("text"), valid_spans.alias("spans")
    )
    sample = bounded_sample(training_df, "text", max_texts).collect()
    spans = [[Span(s.kind, s.start, s.end) for s in row.spans or []] for row in sample]
    return train([row.text for row in sample], spans)


def pii_spans(spark: SparkSession, text: Column | str, model: SkipChainModel) -> Column:
    """Return the PII spans (``kind``, ``start``, ``end``) in the full text as an array column.

    Spans are sorted in ``KINDS`` order, then by start offset. Null and empty texts have no spans.
    Spans of different pattern kinds may overlap.
    """
    broadcast_model = spark.sparkContext.broadcast(model)

    def tag_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_find_all_spans(texts, broadcast_model.value), _SPANS)

    return_type = "array<struct<kind: string, start: long, end: long>>"
    return apply_arrow_udf(spark, tag_batch, return_type, sanitize_text(text))


def find_pii(docs: DataFrame, model: SkipChainModel) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in ``text``, keeping duplicate rows and null ids."""
    return docs.select(
        "doc_id", pii_spans(docs.sparkSession, "text", model).alias("spans")
    )


def mask_pii_column(
    spark: SparkSession, text: Column | str, model: SkipChainModel
) -> Column:
    """Replace each PII span with a placeholder for its kind, e.g. ``[EMAIL]``. Nulls stay null.

    Overlapping spans are merged into one placeholder with the kind of the first span.
    """
    broadcast_model = spark.sparkContext.broadcast(model)

    def mask_batch(texts: pa.Array) -> pa.Array:
        masked = map(
            _mask_spans,
            texts.to_pylist(),
            _find_all_spans(texts, broadcast_model.value),
        )
        return pa.array(masked, pa.string())

    return when(
        isnotnull(text),
        apply_arrow_udf(spark, mask_batch, "string", sanitize_text(text)),
    )


def mask_pii(docs: DataFrame, model: SkipChainModel) -> DataFrame:
    """Mask PII in ``text`` and recompute ``n_chars``, if present, for the rows that changed."""
    updates = {"text": (masked := mask_pii_column(docs.sparkSession, "text", model))}
    if "n_chars" in docs.columns:
        length = F.length(masked).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(masked != col("text"), length).otherwise(
            col("n_chars")
        )
    return docs.withColumns(updates)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost matches that pass validation.

    Substrings of a rejected match are not retried.
    """
    spans = list(_find_email_spans(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip_address),
        ("card", _CARD, _is_card_number),
        ("phone", _PHONE, lambda match: 8 <= len(_extract_digits(match)) <= 15),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_all_spans(texts: pa.Array, model: SkipChainModel) -> list[list[Span]]:
    strings = texts.to_pylist()
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    rule_spans = [
        _find_rule_based_spans(text) if is_candidate else []
        for text, is_candidate in zip(strings, candidate_mask)
    ]
    return [
        sorted(
            spans + model_spans, key=lambda span: (KINDS.index(span.kind), span.start)
        )
        for spans, model_spans in zip(rule_spans, model.tag(strings, rule_spans))
    ]


def _find_rule_based_spans(text: str) -> list[Span]:
    """Return the pattern spans, plus ``number`` spans for matches the first pass missed.

    These are card numbers adjacent to other digits, and matches that only appear once the known
    spans are masked out.
    """
    spans = find_pattern_spans(text)
    card_spans = (
        Span("card", *m.span())
        for m in _SOLID_CARD.finditer(text)
        if _is_card_number(m[0])
    )
    if not (known_spans := {*spans, *card_spans}):
        return []
    masked_chars = list(text)
    for span in known_spans:
        masked_chars[span.start : span.end] = "#" * (span.end - span.start)
    missed_spans = known_spans.difference(spans).union(
        find_pattern_spans("".join(masked_chars))
    )
    return spans + [span._replace(kind="number") for span in missed_spans]


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match email domains and extend left. Matching the local part first takes quadratic time."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
