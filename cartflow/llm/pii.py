"""Detect and mask personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass over a text finds every anchor: at-signs, digits, URL scheme separators
and identifier labels. Parsers run only at those positions. No shuffle is required.
"""

import string
from collections import defaultdict
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm import pii_parsers as parsers
from cartflow.llm.corpus import with_row_fields
from cartflow.session import limit_arrow_batches

# Maps each kind of PII to its parser and lowercase anchors. Spans with the same start offset
# are listed in this order.
PII_DETECTORS = {
    "email": (parsers.email, ["@"]),
    "ip": (parsers.ip, list(string.digits)),
    "card": (parsers.card, list(string.digits)),
    "phone": (parsers.phone, [f"+{digit}" for digit in string.digits]),
    "payment": (parsers.card_among_numbers, list(string.digits)),
    "dialled": (parsers.phone_among_numbers, [f"+{digit}" for digit in string.digits]),
    "login": (parsers.login, ["://"]),
    "ipv6": (parsers.ipv6, ["://", "ip", "ipv6"]),
    "telephone": (parsers.telephone, ["tel", "telephone", "phone", "mobile", "fax"]),
    "account": (parsers.account, ["account", "acct", "customer", "passport"]),
    "ssn": (parsers.ssn, ["ssn", "social security"]),
    "iban": (parsers.iban, ["iban"]),
    "street": (parsers.street, ["address", "ship to", "lives at"]),
    "secret": (
        parsers.secret,
        [
            "password",
            "passwd",
            "pwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "apikey",
        ],
    ),
    "key": (parsers.key, ["akia", "asia"]),
}
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    """A PII match in a text. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class PiiScanner:
    """Detects PII spans in text."""

    def __init__(self):
        rules_by_anchor = defaultdict(list)
        for rank, (kind, (parse, anchors)) in enumerate(PII_DETECTORS.items()):
            for anchor in anchors:
                rules_by_anchor[anchor].append((rank, kind, parse))
        self._automaton = ahocorasick.Automaton()
        for anchor, anchor_rules in rules_by_anchor.items():
            self._automaton.add_word(
                anchor, (len(anchor), anchor[0].isalpha(), anchor_rules)
            )
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans sorted by start offset.

        Matches of the same kind are leftmost and non-overlapping. Rejected candidates are not retried.
        """
        # Map each code point to one ASCII character so that lowercasing preserves anchor offsets.
        normalized_text = text.encode("ascii", "replace").lower().decode()
        cursors, matches = [0] * len(PII_DETECTORS), []
        for last_index, (length, is_label, rules) in self._automaton.iter(
            normalized_text
        ):
            start = last_index + 1 - length
            if is_label and start and text[start - 1].isalnum():
                continue
            for rank, kind, parse in rules:
                if start >= cursors[rank]:
                    candidate = parse(text, start, last_index + 1, cursors[rank])
                    cursors[rank] = candidate.end
                    if candidate.is_valid:
                        matches.append(
                            (
                                candidate.start,
                                rank,
                                Span(kind, candidate.start, candidate.end),
                            )
                        )
        return [span for _, _, span in sorted(matches)]


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with a placeholder such as [EMAIL]. Overlapping spans share the first span's placeholder."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Mask PII in the ``text`` column and add ``pii_spans``, whose offsets refer to the original text.

    Null text stays null and has no spans. Rows are processed independently, so ids and duplicates
    have no effect. Other columns pass through, except that an existing ``pii_spans`` is overwritten.
    """

    @F.arrow_udf(f"spans {SPANS_TYPE}, masked string")
    def scan(texts: pa.Array) -> pa.Array:
        scanner, results = PiiScanner(), []
        for value in texts:
            text = value.as_py() or ""
            spans = scanner.spans(text)
            # Most texts contain no PII, so avoid serializing them back to the JVM.
            results.append((spans, mask_spans(text, spans) if spans else None))
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        return pa.array(
            results, pa.struct({"spans": pa.list_(span_type), "masked": pa.string()})
        )

    limit_arrow_batches(docs.sparkSession)
    scanned = docs.select(F.struct("*").alias("row"), scan("text").alias("found"))
    masked_row = with_row_fields(
        text=F.coalesce("found.masked", "row.text"), pii_spans=F.col("found.spans")
    )
    return scanned.select(masked_row).select("row.*")
