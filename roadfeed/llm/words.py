"""Words of UTF-8 text, split without decoding it."""

from __future__ import annotations

# Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a
# space; bytes above 127 belong to non-ASCII characters and stay parts of words.
_FOLDED = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    """Lower-case runs of letters, digits and non-ASCII characters; none for null."""
    return text.translate(_FOLDED).split() if text else []
