"""Text Column expressions: display names, case-blind matching, accent folding,
character trigrams and edit distance. All run as built-in Spark expressions."""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that fold to two letters: sharp s, and the ae / oe ligatures.
MULTI_LETTER_FOLDS = [("ß", "ss"), ("æ", "ae"), ("œ", "oe")]

# Hangul syllables are numbered by lead, vowel and tail (0: none) in this block.
HANGUL_FIRST, HANGUL_LAST, VOWELS, TAILS = 0xAC00, 0xD7A3, 21, 28


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first, last) -> Column:
    """first || ' ' || last as stored; null when either part is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def contains_ci(c, text: str) -> Column:
    """Literal, case-blind containment (Unicode lower-casing; accents count)."""
    return F.lower(_col(c)).contains(F.lower(F.lit(text)))


def any_contains_ci(cols, text: str | None) -> Column:
    """OR of contains_ci over several columns; an empty or blank text matches every row."""
    if text is None or not text.strip():
        return F.lit(True)
    return functools.reduce(lambda a, b: a | b, [F.coalesce(contains_ci(c, text), F.lit(False)) for c in cols])


def starts_with_ci(c, prefix: str) -> Column:
    return F.lower(_col(c)).startswith(F.lower(F.lit(prefix)))


def equals_ci(a, b) -> Column:
    return F.lower(_col(a)) == F.lower(_col(b))


@functools.lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Translate table derived from the Unicode database: every character whose
    canonical decomposition differs once combining marks are dropped maps to what is
    left (or is deleted when nothing is left). Hangul syllables, which leave several
    letters, follow from arithmetic instead."""
    mapped_from, mapped_to, deleted = [], [], []
    for cp in range(0x80, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF or HANGUL_FIRST <= cp <= HANGUL_LAST:
            continue
        ch = chr(cp)
        if unicodedata.category(ch).startswith("M"):
            deleted.append(ch)
            continue
        nfd = unicodedata.normalize("NFD", ch)
        kept = "".join(x for x in nfd if not unicodedata.category(x).startswith("M"))
        if kept == ch:
            continue
        if len(kept) == 1:
            mapped_from.append(ch)
            mapped_to.append(kept)
        elif not kept:
            deleted.append(ch)
    return "".join(mapped_from) + "".join(deleted), "".join(mapped_to)


def _jamo(first: int, count: int) -> Column:
    return F.lit("".join(chr(first + k) for k in range(count)))


def _split_hangul(c: Column) -> Column:
    """Hangul syllables as the two or three letters that their number is made up of."""
    def letters(ch: Column) -> Column:
        number = F.ascii(ch) - HANGUL_FIRST
        tail = number % TAILS
        split = F.concat(F.substring(_jamo(0x1100, 19), F.floor(number / (VOWELS * TAILS)).cast("int") + 1, F.lit(1)),
                         F.substring(_jamo(0x1161, VOWELS), F.floor(number % (VOWELS * TAILS) / TAILS).cast("int") + 1, F.lit(1)),
                         F.when(tail > 0, F.substring(_jamo(0x11A8, TAILS - 1), tail, F.lit(1))).otherwise(F.lit("")))
        return F.when(ch.between(chr(HANGUL_FIRST), chr(HANGUL_LAST)), split).otherwise(ch)

    return F.when(c.rlike(f"[{chr(HANGUL_FIRST)}-{chr(HANGUL_LAST)}]"), F.array_join(F.transform(F.split(c, ""), letters), "")).otherwise(c)


def fold(c) -> Column:
    """Accent- and case-blind form: lower-case, canonical decomposition with the
    combining marks dropped, and the multi-letter folds. Idempotent."""
    matching, replace = _fold_table()
    out = F.translate(_split_hangul(F.lower(_col(c))), matching, replace)
    for src, dst in MULTI_LETTER_FOLDS:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def equals_folded(a, b) -> Column:
    """Accent- and case-blind equality."""
    return fold(a) == fold(b if not isinstance(b, str) else F.lit(b))


def fold_python(text: str) -> str:
    """The same folding on a Python string, for search texts given as parameters."""
    out = text.lower()
    out = "".join(x for x in unicodedata.normalize("NFD", out) if not unicodedata.category(x).startswith("M"))
    for src, dst in MULTI_LETTER_FOLDS:
        out = out.replace(src, dst)
    return out


def name_key(first, last) -> Column:
    """A full name without regard to case, accents and spacing."""
    return F.trim(F.regexp_replace(fold(full_name(first, last)), r"(?U)\s+", " "))


WORD_SPLIT = r"[^\p{L}\p{N}]+"


def trigrams(c) -> Column:
    """Distinct character trigrams: lower-case, split into runs of letters and
    digits, pad each word with two spaces before and one after, take every
    3-character substring. Null text gives an empty set."""
    words = F.filter(F.split(F.lower(F.coalesce(_col(c), F.lit(""))), WORD_SPLIT), lambda w: F.length(w) > 0)
    grams = F.transform(
        words,
        lambda w: F.transform(
            F.sequence(F.lit(1), F.length(w) + 1),
            lambda i: F.substring(F.concat(F.lit("  "), w, F.lit(" ")), i, 3),
        ),
    )
    return F.array_distinct(F.flatten(grams))


def similarity_of_sets(a: Column, b: Column) -> Column:
    """|A ∩ B| / |A ∪ B| of two trigram sets; 0.0 when both are empty."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(0.0)).otherwise(F.size(F.array_intersect(a, b)).cast("double") / union)


def similarity(a, b) -> Column:
    return similarity_of_sets(trigrams(a), trigrams(b))


def edit_distance(a, b) -> Column:
    """Levenshtein distance in code points, unit costs, case-sensitive."""
    return F.levenshtein(_col(a), _col(b) if not isinstance(b, str) else F.lit(b))


def edit_distance_within(a, b, k: int) -> Column:
    """Distance when it is at most k, else null (early-stopping form)."""
    d = F.levenshtein(_col(a), F.lit(b) if isinstance(b, str) else _col(b), k)
    return F.when(d >= 0, d)
