"""Words of texts without regard to ASCII case, for counting and matching.

A word is a run of digits, letters and characters beyond ASCII; A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator

BLOCK_BYTES = 1 << 20
"""A longer text is split in blocks of about this many bytes, so its words take bounded memory."""

_FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else ord(" ") for b in range(256)).lower()


def folded_words(text: bytes | None, block: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, a block at a time; a null text has none."""
    folded = (text or b"").translate(_FOLDED)
    start = 0
    while start < len(folded):
        end = folded.find(b" ", start + block)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end
