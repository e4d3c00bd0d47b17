"""Unicode normalization for visually equivalent text."""

from __future__ import annotations

import unicodedata

# Soft hyphen, zero-width space, zero-width non-joiner and joiner, left-to-right and right-to-left
# marks, word joiner and byte order mark.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"


def normalize_unicode(text: str) -> str:
    """Remove invisible characters and normalize ligatures, widths and accents with NFKC.

    These are common in typeset text and would otherwise split words or prevent them from matching.
    """
    for character in _INVISIBLE_CHARS:
        text = text.replace(character, "")
    return unicodedata.normalize("NFKC", text)
