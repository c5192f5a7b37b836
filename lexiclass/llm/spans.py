"""Writing spans found in texts as one string per text, and digests of it."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

# kind, start and end in code points, end exclusive
Span = tuple[str, int, int]


def spans_text(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
