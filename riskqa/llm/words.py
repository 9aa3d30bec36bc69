"""Words of a text."""

from __future__ import annotations

# Bytes of words: digits, ASCII letters in lower case, and every byte of characters beyond ASCII; all else separates.
WORD_BYTES = bytes(
    c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 0x20 for c in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A to Z in lower case; none for null."""
    return (text or b"").translate(WORD_BYTES).split()
