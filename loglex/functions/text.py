"""Column expressions for plain text: words, cleaning and character n-grams.

Words follow the classic whitespace tokenizer: maximal runs of characters other
than space, tab, LF, CR and form feed. Vertical tab, no-break space and every
other character belong to words; case, punctuation and Unicode are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of characters other than space, tab, LF, CR and form feed.
WORD_PATTERN = r"[^ \t\n\r\f]+"

# Cleaning keeps ASCII letters, ASCII digits, space, tab, LF, vertical tab, form feed
# and CR; this pattern matches every other character, which is deleted.
NOT_KEPT_PATTERN = r"[^a-zA-Z0-9 \t\n\x0B\f\r]"

# A line with no word at all (empty, or only separators).
NO_WORD_PATTERN = r"^[ \t\n\r\f]*\z"


def words(text: Column) -> Column:
    """Array of the words of ``text`` in order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def clean(text: Column) -> Column:
    """Delete every character that is not an ASCII letter, digit or whitespace.

    Nothing is replaced or trimmed: ``don't`` becomes ``dont`` and ``café`` ``caf``.
    """
    return F.regexp_replace(text, NOT_KEPT_PATTERN, "")


def check_n(n) -> int:
    """Validate an n-gram length: an integer of at least 1."""
    if isinstance(n, bool) or not isinstance(n, int) or n < 1:
        raise ValueError(f"n must be an integer of at least 1, got {n!r}")
    return n


def word_ngrams(word: Column, n: int) -> Column:
    """Array of the overlapping ``n``-character slices of one word, in order.

    Words shorter than ``n`` give an empty array; there is no padding.
    """
    n = check_n(n)
    return F.when(
        F.length(word) >= n,
        F.transform(F.sequence(F.lit(1), F.length(word) - n + 1), lambda i: F.substring(word, i, n)),
    ).otherwise(F.array().cast("array<string>"))


def ngram_starts(word: Column, n: int) -> Column:
    """1-based start offsets of the ``n``-character slices of a word of at least n
    characters. Exploding these and cutting with ``substring`` keeps the slicing in
    generated code, unlike a higher-order ``transform``."""
    n = check_n(n)
    return F.sequence(F.lit(1), F.length(word) - n + 1).cast("array<int>")
