"""Tokenisation of text into hashtags, words, sentences and tag cloud terms. Null input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    btrim,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
)

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"
# Punctuation removed from hashtags.
TAG_PUNCTUATION = "[,.!?:;]"
# Delimiters used to split a hashtag into tag cloud terms.
TERM_SEPARATORS = r"""[ '\-()*":;\[\]|{},.!?]+"""
WORD = r"[\p{L}\p{N}]+"
SENTENCE_BOUNDARY = r"(?<=[.!?])\s+"


def hashtags(text: Column | str) -> Column:
    """Extract lowercased hashtags, preserving order, duplicates and the leading ``#``.

    Only spaces and line feeds are delimiters, and punctuation is removed, so ``#a,#b`` yields the single tag
    ``#a#b``, ``...#a`` yields ``#a`` and ``(#a)`` yields none.
    """
    tokens = split(replace(text, lit("\n"), lit(" ")), " ")
    # Cleaning is the most expensive step, so filter to possible hashtags first.
    candidates = F.filter(tokens, lambda token: token.contains("#"))
    cleaned = transform(
        candidates, lambda token: regexp_replace(lower(token), TAG_PUNCTUATION, "")
    )
    return F.filter(cleaned, lambda token: token.startswith("#"))


def words(text: Column | str) -> Column:
    """Extract lowercased words (runs of Unicode letters and digits), preserving order."""
    return transform(regexp_extract_all(text, lit(WORD), 0), lambda word: lower(word))


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITE_SPACE))


def sentences(text: Column | str) -> Column:
    """Split text into sentences at whitespace after ``.``, ``!`` or ``?``. Blank text yields an empty array."""
    return array_remove(split(trim_whitespace(text), SENTENCE_BOUNDARY), "")


def longest_sentence(text: Column | str) -> Column:
    """Return the longest sentence by code point count (the first on ties), or null if there is none."""
    ranked = transform(
        sentences(text),
        lambda sentence, index: struct(
            length(sentence), -index, sentence.alias("sentence")
        ),
    )
    return array_max(ranked)["sentence"]


def cloud_terms(hashtag: Column | str) -> Column:
    """Split a hashtag into lowercased terms of at least two characters: ``#no-deal`` yields ``#no`` and ``deal``."""
    terms = transform(split(hashtag, TERM_SEPARATORS), lambda term: lower(term))
    return F.filter(terms, lambda term: length(term) >= 2)


def hash_terms(terms: Column | str, n_buckets: int) -> Column:
    """Hash each term in an array into one of ``n_buckets`` buckets and return the bucket IDs as strings."""
    return transform(
        terms, lambda term: pmod(F.hash(term), lit(n_buckets)).cast("string")
    )
