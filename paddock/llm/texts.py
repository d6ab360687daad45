"""Portions of texts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def portions(texts: Sequence[str | None], size: int) -> Iterator[slice]:
    """Consecutive texts of about ``size`` characters in all; a longer text stands alone."""
    start = total = 0
    for k, text in enumerate(texts):
        n = len(text or "")
        if total and total + n > size:
            yield slice(start, k)
            start, total = k, 0
        total += n + 1
    if start < len(texts):
        yield slice(start, len(texts))
