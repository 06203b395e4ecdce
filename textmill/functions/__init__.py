"""Column-level building blocks shared by the operators."""

from textmill.functions.text import (
    char_ngrams,
    letter_words,
    normalize_text,
    profile_grams,
    split_tokens,
    tab_fields,
)

__all__ = [
    "char_ngrams",
    "letter_words",
    "normalize_text",
    "profile_grams",
    "split_tokens",
    "tab_fields",
]
