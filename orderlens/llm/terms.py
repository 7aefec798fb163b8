"""Terms of texts: maximal runs of letters, or of letters and digits, with A-Z lower-cased."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of a text whose terms are listed at a time.
BLOCK_BYTES = 1 << 20


def term_table(digits: bool = False) -> bytes:
    """For :func:`term_blocks`: what every byte becomes. All characters beyond ASCII are letters."""

    def image(byte: int) -> int:
        letter = byte >= 128 or chr(byte).isalpha()
        return ord(chr(byte).lower()) if byte < 128 and letter else byte if letter or (digits and chr(byte).isdigit()) else 32

    return bytes(map(image, range(256)))


def term_blocks(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, a long text in several lists; no term is cut."""
    text = text.translate(table)
    start = 0
    while len(text) - start > BLOCK_BYTES:
        stop = text.find(b" ", start + BLOCK_BYTES)
        if stop < 0:
            break
        yield text[start:stop].split()
        start = stop
    yield text[start:].split()
