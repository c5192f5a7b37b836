"""Personal data in texts: exact patterns, and a tagger that adds what they miss.

E-mail and IP addresses, payment cards and phone numbers are found by pattern.
A character tagger, trained on a bounded sample of texts labelled by those
patterns, reads the surroundings of every digit and every ``@`` and adds spans
in places where a pattern fails, such as an unusual separator. All four kinds
hold a digit or an ``@``, so text without either needs no tagging.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiclass.llm.sequence_tagger import SequenceTagger, symbols
from lexiclass.llm.spans import Span, digest, spans_text
from lexiclass.llm.storage import by_size, texts

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ANCHOR = re.compile(r"[0-9@]")

WINDOW, STEP = 96, 48
MARGIN = (WINDOW - STEP) // 2


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> list[Span]:
    """Each match holds one ``@``, so the search goes from sign to sign and stays linear."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and LOCAL_PART.match(text, start - 1, start):
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            found.append(("email", start, m.end()))
            last = m.end()
        else:
            last = at + 1
        at = text.find("@", max(last, at + 1))
    return found


def pattern_spans(text: str) -> list[Span]:
    """Spans of the four patterns, by kind and then start."""
    if not ANCHOR.search(text):
        return []
    found = emails(text)
    found += [("ip", m.start(), m.end()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows around digits and ``@``: the start of each one's middle part, and its symbols."""
    row = np.zeros(len(text) + 2 * WINDOW, np.uint8)
    row[MARGIN: MARGIN + len(text)] = symbols(text)
    places = np.fromiter((m.start() for m in ANCHOR.finditer(text)), np.int64)
    near = np.concatenate([places - MARGIN, places, places + MARGIN]) // STEP
    starts = np.unique(near[(near >= 0) & (near * STEP < len(text))]) * STEP
    return starts, row[starts[:, None] + np.arange(WINDOW)]


def span_tags(size: int, spans: list[Span]) -> np.ndarray:
    """0 outside, ``2k + 1`` where a span of kind ``k`` begins and ``2k + 2`` inside it."""
    tags = np.zeros(size, np.uint8)
    for kind, start, end in spans:
        tags[start:end] = 2 * KINDS.index(kind) + 2
        tags[start] -= 1
    return tags


def tagged_spans(starts: np.ndarray, tags: np.ndarray, size: int) -> list[Span]:
    """Spans of one text from its decoded windows.

    Each character takes the tag of the window in whose middle part it lies, so
    spans that cross windows come out whole.
    """
    middle = tags[:, MARGIN: MARGIN + STEP]
    places = (starts[:, None] + np.arange(STEP)).ravel()
    flat = middle.ravel()
    keep = (flat > 0) & (places < size)
    places, flat = places[keep], flat[keep]
    if not len(places):
        return []
    kind = (flat - 1) // 2
    begins = np.flatnonzero(np.r_[True, (np.diff(places) > 1) | (np.diff(kind.astype(int)) != 0) | (flat[1:] % 2 == 1)])
    ends = np.r_[begins[1:], len(places)] - 1
    return [(KINDS[kind[b]], int(places[b]), int(places[e]) + 1) for b, e in zip(begins, ends)]


def added_spans(text: str, known: list[Span], tagged: list[Span]) -> list[Span]:
    """Tagged spans that touch no known one and can be what their kind says."""
    taken = np.zeros(len(text) + 1, bool)
    for _, start, end in known:
        taken[start:end] = True

    def plausible(kind: str, part: str) -> bool:
        digits = re.sub("[^0-9]", "", part)
        return {"email": "@" in part, "ip": 4 <= len(digits) <= 12, "phone": 8 <= len(digits) <= 15,
                "card": 16 <= len(digits) <= 19 and luhn(digits)}[kind]

    return [(kind, start, end) for kind, start, end in tagged
            if not taken[start:end].any() and plausible(kind, text[start:end])]


def train_tagger(docs: DataFrame, sample_docs: int = 8000, sample_windows: int = 2000, seed: int = 5) -> SequenceTagger | None:
    """Fit the tagger on windows of at most ``sample_docs`` texts, drawn by hash; None without any labelled span."""
    plain = texts(docs)
    place = F.xxhash64(F.lit(seed), "doc_id")
    drawn = plain.select("doc_id", place.alias("place")).distinct().orderBy("place", "doc_id").limit(sample_docs)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in by_size(batches, 8_000_000):
            rows = []
            for text in frame["text"]:
                if not ANCHOR.search(text):
                    continue
                tags = np.zeros(len(text) + 2 * WINDOW, np.uint8)
                tags[MARGIN: MARGIN + len(text)] = span_tags(len(text), pattern_spans(text))
                starts, ids = windows(text)
                own = tags[starts[:, None] + np.arange(WINDOW)]
                rows += [(i.tobytes(), t.tobytes(), bool(t.any())) for i, t in zip(ids, own)]
            yield pd.DataFrame(rows, columns=["ids", "tags", "labelled"])

    labelled = plain.join(drawn.select("doc_id"), "doc_id", "left_semi").mapInPandas(label, "ids binary, tags binary, labelled boolean")
    order = (F.xxhash64(F.lit(seed), "ids"), "ids", "tags")
    half = sample_windows // 2
    rows = [r for kind in (True, False) for r in labelled.where(F.col("labelled") == kind).distinct().orderBy(*order).limit(half).collect()]
    if not any(r["labelled"] for r in rows):
        return None
    ids, tags = (np.frombuffer(b"".join(r[k] for r in rows), np.uint8).reshape(-1, WINDOW) for k in ("ids", "tags"))
    return SequenceTagger(2 * len(KINDS) + 1, seed=seed).fit(ids, tags)


def find_personal_data(docs: DataFrame, tagger: SequenceTagger | None) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, n_added, base_sha256, spans`` for every document.

    Counts and ``base_sha256`` cover the pattern spans; ``spans`` lists those and
    the added ones by kind and start. Null and empty texts have none. Texts are
    read whole, each row by itself.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in by_size(batches, 4_000_000):
            own = frame["text"].tolist()
            base = [pattern_spans(text) for text in own]
            extra: list[list[Span]] = [[] for _ in own]
            if tagger and (read := [n for n, text in enumerate(own) if ANCHOR.search(text)]):
                cut = [windows(own[n]) for n in read]
                ids = np.concatenate([w for _, w in cut])
                tags = np.concatenate([tagger.decode(ids[at: at + 1024]) for at in range(0, len(ids), 1024)])
                ends = np.cumsum([len(starts) for starts, _ in cut])
                for n, (starts, _), part in zip(read, cut, np.split(tags, ends[:-1])):
                    extra[n] = added_spans(own[n], base[n], tagged_spans(starts, part, len(own[n])))
            rows = []
            for found, added in zip(base, extra):
                kinds = [kind for kind, _, _ in found]
                every = sorted(found + added, key=lambda s: (KINDS.index(s[0]), s[1]))
                rows.append((*map(kinds.count, KINDS), len(added), digest(spans_text(found)), spans_text(every)))
            out = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "n_added", "base_sha256", "spans"])
            yield out.assign(doc_id=frame["doc_id"].array)

    return texts(docs).mapInPandas(find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, n_added long, base_sha256 string, spans string")
