"""Text building blocks: normalisation, TAB fields, tokens and grams.

Column expressions are built from Spark built-ins and higher-order functions;
the ``*_rows`` variants expand grams with generators (``explode`` of
``sequence``), which stay in generated code and suit jobs that aggregate the
grams anyway. Everything runs inside the JVM; nothing here is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAB = "\t"

# Two-character escape sequences left in crawled text: a backslash, then n or t.
ESCAPE_PATTERN = r"\\[nt]"
# Any run of characters that are neither letters nor TAB.
NON_LETTER_RUN = r"[^\p{L}\t]+"
# A maximal run of letters, the unit of language profiles.
LETTER_RUN = r"\p{L}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_letters(c: Column | str) -> Column:
    """Lower case, each character by itself.

    ``lower`` alone looks at the context of a capital sigma and turns a dotted
    capital I into two characters.
    """
    return F.lower(F.translate(_col(c), "İΣ", "iσ"))


def normalize_text(c: Column | str) -> Column:
    """Escapes and non-letter runs become one space, TABs stay, lower case.

    No trimming and no accent folding; normalising twice changes nothing.
    """
    c = _col(c)
    no_escapes = F.regexp_replace(c, ESCAPE_PATTERN, " ")
    return lower_letters(F.regexp_replace(no_escapes, NON_LETTER_RUN, " "))


def tab_fields(c: Column | str) -> Column:
    """Split at TABs after removing trailing TABs.

    This is the field count of a JVM ``String.split``: an empty string has one
    empty field, a string of only TABs has none, leading empty fields count.
    """
    c = _col(c)
    trimmed = F.rtrim(c, F.lit(TAB))
    return (F.when(c == "", F.array(F.lit("")))
             .when(trimmed == "", F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, TAB, -1)))


def split_tokens(c: Column | str, min_length: int = 1) -> Column:
    """Split at single U+0020 spaces, keeping pieces of ``min_length`` or more."""
    pieces = F.split(_col(c), " ", -1)
    return F.filter(pieces, lambda w: F.length(w) >= F.lit(max(min_length, 1)))


def char_ngrams(tokens: Column | str, min_n: int = 3, max_n: int = 10) -> Column:
    """All within-word substrings of length ``min_n`` to ``max_n``.

    Per token, grams come by length and then by start offset; tokens shorter
    than ``min_n`` give nothing and no padding is added.
    """
    long_enough = F.filter(_col(tokens), lambda w: F.length(w) >= F.lit(min_n))

    def grams_of(w: Column) -> Column:
        top = F.least(F.length(w), F.lit(max_n))
        return F.flatten(F.transform(
            F.sequence(F.lit(min_n), top),
            lambda n: F.transform(
                F.sequence(F.lit(1), F.length(w) - n + 1),
                lambda s: F.substring(w, s, n))))

    return F.flatten(F.transform(long_enough, grams_of))


def letter_words(c: Column | str) -> Column:
    """Lower-cased maximal letter runs of a text."""
    return F.regexp_extract_all(lower_letters(c), F.lit(LETTER_RUN), 0)


def profile_grams(c: Column | str, max_n: int = 3) -> Column:
    """Character 1- to ``max_n``-grams of each space-padded letter word.

    Every occurrence is kept; the lone-space gram is skipped. These are the
    grams language profiles count and language detection scores.
    """
    padded = F.transform(letter_words(c), lambda w: F.concat(F.lit(" "), w, F.lit(" ")))

    def grams_of(w: Column) -> Column:
        return F.flatten(F.transform(
            F.sequence(F.lit(1), F.least(F.length(w), F.lit(max_n))),
            lambda n: F.transform(
                F.sequence(F.lit(1), F.length(w) - n + 1),
                lambda s: F.substring(w, s, n))))

    grams = F.flatten(F.transform(padded, grams_of))
    return F.filter(grams, lambda g: g != F.lit(" "))
