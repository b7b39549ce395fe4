"""Terms of texts, cut at fixed byte classes and with only A-Z lower-cased."""

from __future__ import annotations

import pyarrow as pa


def _folded(digits: bool) -> bytes:
    """Per byte, what stands for it: itself, its lower-case letter, or a space between terms."""
    kept = lambda b: b >= 0x80 or chr(b).isalpha() or digits and chr(b).isdigit()
    return bytes(ord(chr(b).lower()) if b < 0x80 and kept(b) else b if kept(b) else 0x20 for b in range(256))


LETTERS = _folded(digits=False)  # terms of ASCII letters and all other characters beyond ASCII
LETTERS_AND_DIGITS = _folded(digits=True)


def terms_of(text: bytes, table: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included."""
    return text.translate(table).split()


def utf8(texts: pa.Array) -> list[bytes]:
    """The bytes of each text; null becomes empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
