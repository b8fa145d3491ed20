"""Splitting UTF-8 text into words, and the labelled-row split used for learning."""

from __future__ import annotations

from pyspark.sql import functions as F

# ASCII letters fold to lower case; every other ASCII character that is not a
# digit separates words; bytes of non-ASCII characters belong to words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))


def folded(text: bytes) -> bytes:
    """The text in lower case with separators as spaces; byte positions stay."""
    return text.translate(_FOLD)


def folded_words(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def hash_part(key: F.Column, parts: int) -> F.Column:
    """A stable part number of a row from its key, for splits into training and held-out rows."""
    return F.crc32(key.cast("string").cast("binary")) % parts
