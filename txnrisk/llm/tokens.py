"""Words of texts as bytes, for tasks that count them: runs of ASCII letters and digits and of all other characters."""

from __future__ import annotations

import string

_KEPT = (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
_TABLE = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
# ASCII punctuation, controls and white space become spaces; only A-Z are lower-cased.
_TABLE = bytes(b if b in _KEPT else 32 for b in _TABLE)


def split_words(text: bytes | None) -> list[bytes]:
    """The lower-cased words of a UTF-8 text; none for a null text."""
    return text.translate(_TABLE).split() if text else []
