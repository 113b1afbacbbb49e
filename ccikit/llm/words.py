"""Splitting UTF-8 text into words at C speed.

Text reaches Python as bytes (``cast('binary')``), so nothing is decoded. Only the
letters A to Z are lower-cased; every byte above 0x7F belongs to a word.
"""

from __future__ import annotations

_KEPT = {*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
_PLAIN = bytes(b if b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of anything but ASCII white space."""
    return text.lower().split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of digits, letters and non-ASCII characters."""
    return text.translate(_PLAIN).split() if text else []
