"""Text expressions."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property. Spark's `trim` removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Maps accented lowercase Latin letters to their ASCII base letters.
_UNACCENTED_LETTERS = {
    letter: plain
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}

# In shorter names, such as acronyms, a one-letter difference is significant.
MIN_FUZZY_MATCH_LENGTH = 10


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def is_digits(text: Column) -> Column:
    """Check whether the text consists of one or more ASCII digits."""
    return text.rlike(r"\A[0-9]+\z")


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, remove accents and punctuation, and collapse whitespace."""
    lowered = F.lower(text)
    translated = F.translate(
        lowered, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    unaccented = F.when(F.octet_length(text) == F.length(text), lowered).otherwise(
        translated
    )
    cleaned = F.regexp_replace(unaccented, r"['\u2019\u0300-\u036f]", "")
    return F.trim(F.regexp_replace(cleaned, r"[^\p{L}\p{M}\p{N}]+", " "))


def fuzzy_blocking_keys(name: Column) -> Column:
    """Hash the name and its single-character deletions, so names one edit apart share a key.

    Digits are never deleted, as Site 12 is not a typo for Site 13. Short names get no deletions.
    """

    def hash_deletion(pos: Column) -> Column:
        keep_original = (pos == 0) | F.substr(name, pos, F.lit(1)).between("0", "9")
        return F.xxhash64(
            F.when(keep_original, name).otherwise(F.overlay(name, F.lit(""), pos, 1))
        )

    max_pos = F.when(
        F.length(name) >= MIN_FUZZY_MATCH_LENGTH, F.length(name)
    ).otherwise(0)
    return F.array_distinct(F.transform(F.sequence(F.lit(0), max_pos), hash_deletion))


def is_fuzzy_match(name: Column, other: Column) -> Column:
    """Check if names sharing a `fuzzy_blocking_keys` hash are within one edit or transposition."""
    is_anagram = F.sort_array(F.split(name, "")) == F.sort_array(F.split(other, ""))
    return (F.levenshtein(name, other, 1) >= 0) | is_anagram
