"""Cut long texts where words end, so that a text of any length is read in small pieces."""

from __future__ import annotations

from collections.abc import Iterator

PIECE = 1 << 20


def pieces(text: bytes, size: int = PIECE) -> Iterator[bytes]:
    """``text`` in pieces of about ``size`` bytes that end with a blank; a longer word stays whole."""
    at = 0
    while len(text) - at > size:
        end = text.rfind(b" ", at, at + size) + 1 or text.find(b" ", at + size) + 1 or len(text)
        yield text[at:end]
        at = end
    if at < len(text):
        yield text[at:]
