"""Words of long texts, a piece at a time, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

PIECE = 1 << 20
BLANKS = bytes([0x20, *range(0x09, 0x0E)])


def folding(separators: bytes) -> bytes:
    """A table for `bytes.translate`: A-Z become a-z, then separators become spaces."""
    return bytes(0x20 if lower in separators else lower for lower in bytes(range(256)).lower())


def word_pieces(text: bytes, table: bytes, piece: int = PIECE) -> Iterator[list[bytes]]:
    """The folded words of a text in order, in lists of about `piece` bytes, whole words only."""
    text = text.translate(table)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + piece)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end
