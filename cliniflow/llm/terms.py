"""Terms of whole texts as byte strings, cut without a Python step per character."""

from __future__ import annotations

from collections.abc import Iterator

_RUN = 1 << 20
_LOWER = bytes(range(ord("a"), ord("z") + 1))
_DIGITS = b"0123456789"


def _table(kept: bytes) -> bytes:
    """Byte map that lower-cases A-Z, keeps ``kept`` and all non-ASCII, and blanks the rest."""
    return bytes(b if b >= 128 else b + 32 if 65 <= b <= 90 else b if b in kept else 32
                 for b in range(256))


LETTERS = _table(_LOWER)
LETTERS_AND_DIGITS = _table(_LOWER + _DIGITS)


def term_runs(text: str | None, table: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists that each cover about a million bytes of it.

    Terms are the longest runs of bytes that ``table`` keeps. Null has none.
    """
    data = (text or "").encode("utf-8", "surrogatepass").translate(table)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _RUN)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
