"""Text normalization for search: words, accent folding, plural folding, trigrams."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


@cache
def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base character plus
    combining marks, paired with that base character (so 'á' -> 'a', 'ñ' -> 'n').

    Derived from the whole Unicode database on first use rather than listed by hand.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def lower(text: Column) -> Column:
    """Lower case, one character for each: Spark alone would make two of 'İ' and look at what
    follows a 'Σ'."""
    return F.lower(F.translate(text, "İΣ", "iσ"))


def fold_accents(col: Column) -> Column:
    """Remove accents: map precomposed letters to their base letter and drop
    any combining marks already present in the text."""
    accented, bases = _accent_table()
    return F.regexp_replace(F.translate(col, accented, bases), r"\p{M}+", "")


def normalize_word(word: Column) -> Column:
    """Lower-case, fold accents, then strip a plural ending: a final 'es' when the
    word is longer than 4 characters, else a final 's' when longer than 3."""
    return _strip_plural(fold_accents(lower(word)))


def _strip_plural(w: Column) -> Column:
    n = F.length(w)
    return (F.when((n > 4) & w.endswith("es"), F.substring(w, F.lit(1), n - 2))
             .when((n > 3) & w.endswith("s"), F.substring(w, F.lit(1), n - 1))
             .otherwise(w))


def folded_text(text: Column) -> Column:
    """Lower-cased text with precomposed accented letters mapped to their base letter.
    Both steps map letters to letters, so word boundaries are unchanged."""
    accented, bases = _accent_table()
    return F.translate(lower(text), accented, bases)


def normalized_words(text: Column) -> Column:
    """Array of normalized words of a text (duplicates kept). The text is folded
    once as a whole; each extracted word then only needs its plural stripped."""
    return F.transform(F.regexp_extract_all(folded_text(text), F.lit(WORD_PATTERN), 0),
                       _strip_plural)


def trigrams(text: Column) -> Column:
    """Array of every run of three consecutive characters (code points); empty for
    texts shorter than three.

    The text is split into code points once and bound to a lambda variable, so each
    window is three array lookups: linear in the text length."""
    def windows(chars: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(chars) - 3, F.lit(-1))),
            lambda i: F.concat(F.get(chars, i), F.get(chars, i + 1), F.get(chars, i + 2)))

    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    grams = F.transform(F.array(chars), lambda cs: F.when(F.size(cs) >= 3, windows(cs))
                        .otherwise(F.array().cast("array<string>")))[0]
    return F.when(text.isNotNull(), grams)
