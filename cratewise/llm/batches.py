"""Cutting batches of texts so that what a task holds depends on characters, not on rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

ROWS = 1000
CHARACTERS = 1 << 21


def text_slices(texts: Sequence[str | None], rows: int = ROWS, characters: int = CHARACTERS) -> Iterator[slice]:
    """Slices that cover ``texts`` in order, each of at most ``rows`` texts and ``characters``
    characters, or of one longer text."""
    start = held = 0
    for i, text in enumerate(texts):
        length = len(text or "")
        if i > start and (i - start == rows or held + length > characters):
            yield slice(start, i)
            start, held = i, 0
        held += length
    if start < len(texts):
        yield slice(start, len(texts))
