"""Secret scans: certain patterns, and weak parts that count only together.

Passwords in assignments, access identifiers and long hexadecimal strings are
reported wherever they occur. A forty-character key, a client identifier or a
service endpoint alone is usually harmless. These weak parts are joined by
interval within their text: a part is reported when the parts that complete a
credential lie within ``reach`` characters.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from lexiclass.llm.spans import Span, digest, spans_text
from lexiclass.llm.storage import by_size, texts

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# Weak parts by the role they play in a credential.
WEAK = {
    "identifier": re.compile(r"(?<![A-Z0-9])(?:ASIA|AIDA|AROA)[A-Z0-9]{16}(?![A-Z0-9])|(?:client|account|tenant)_id[\"']?\x20{0,8}[:=]\x20{0,8}[\"']?[A-Za-z0-9-]{6,}"),
    "key": re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"),
    "endpoint": re.compile(r"(?:https?|s3|jdbc:[a-z]{2,12})://[^\s\"'<>]{4,}"),
}
# What must lie near a weak part, each group by one of its roles.
COMPLETED_BY = {
    "identifier": (("key", "assign"),),
    "key": (("identifier", "access"),),
    "endpoint": (("identifier", "access"), ("key", "assign")),
}


def certain_spans(text: str) -> list[Span]:
    """Spans that need no company, by start and then kind."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def weak_parts(text: str) -> list[Span]:
    """Candidates that mean something only beside their counterparts."""
    found = []
    for role, pattern in WEAK.items():
        for m in pattern.finditer(text):
            part = m[0]
            if role == "key" and not (re.search("[a-z]", part) and re.search("[A-Z]", part) and re.search("[0-9]", part)):
                continue
            found.append((role, m.start(), m.end()))
    return found


def linked_parts(certain: list[Span], weak: list[Span], reach: int) -> list[Span]:
    """The weak parts whose counterparts lie within ``reach`` characters.

    The distance is the gap between both spans. Spans of one role never overlap,
    so each part needs one binary search per counterpart however many a text holds.
    """
    starts: dict[str, list[int]] = {}
    ends: dict[str, list[int]] = {}
    for kind, start, end in sorted(certain + weak, key=lambda s: s[1]):
        starts.setdefault(kind, []).append(start)
        ends.setdefault(kind, []).append(end)

    def near(role: str, start: int, end: int) -> bool:
        at = bisect_left(ends.get(role, []), start - reach)
        return at < len(starts.get(role, [])) and starts[role][at] <= end + reach

    return [part for part in weak
            if all(any(near(role, part[1], part[2]) for role in group) for group in COMPLETED_BY[part[0]])]


def scan_text(text: str, reach: int) -> tuple[list[Span], list[Span]]:
    """Certain spans, and linked weak parts that overlap none of them."""
    certain = certain_spans(text)
    taken, added, last = sorted((s, e) for _, s, e in certain), [], 0
    for kind, start, end in sorted(linked_parts(certain, weak_parts(text), reach), key=lambda s: s[1]):
        at = bisect_left(taken, (start, start))
        if start >= last and (at == len(taken) or taken[at][0] >= end) and (at == 0 or taken[at - 1][1] <= start):
            added.append((kind, start, end))
            last = end
    return certain, added


def scan_secrets(docs: DataFrame, reach: int = 500) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, n_linked, base_sha256, spans`` for every document.

    ``base_sha256`` covers the certain spans, ``spans`` lists them and the
    linked parts by start. Null and empty texts have no spans. Rows are scanned
    one by one, so repeated rows give repeated results.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in by_size(batches, 8_000_000):
            rows = []
            for text in frame["text"]:
                certain, linked = scan_text(text, reach)
                kinds = [kind for kind, _, _ in certain]
                every = sorted(certain + linked, key=lambda s: s[1])
                rows.append((*map(kinds.count, KINDS), len(linked), digest(spans_text(certain)), spans_text(every)))
            out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_linked", "base_sha256", "spans"])
            yield out.assign(doc_id=frame["doc_id"].array)

    return texts(docs).mapInPandas(scan, "doc_id long, n_assign long, n_access long, n_hex long, n_linked long, base_sha256 string, spans string")
