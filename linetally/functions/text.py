"""Text cleaning and tokenizing as built-in column expressions.

Two cleaners exist because the corpus jobs were written twice with
different rules:

* the *ordered* cleaner deletes a list of strings one after another, so a
  deletion can create a later match (``re-do`` -> ``redo`` -> ``ro``);
* the *single-pass* cleaner deletes the first matching alternative at each
  position of one left-to-right scan (``re-do`` -> ``redo``).

Both delete before lower-casing, so ``singing`` -> ``s`` but ``SINGING`` ->
``singing``.  None of the deleted strings holds white space, so cleaning a
whole line and then splitting it gives the same words as cleaning word by
word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.patterns import (
    ASCII_SPACE,
    ORDERED_REMOVALS,
    SINGLE_PASS_ALTERNATIVES,
    TOKENIZER_SPACE,
    UNICODE_SPACE,
    single_pass_pattern,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_ordered(text, removals=ORDERED_REMOVALS) -> Column:
    """Delete every occurrence of each removal in turn, then lower-case.

    Runs of single characters fold into one ``translate``: deleting single
    characters one by one or all at once gives the same text.
    """
    c = _col(text)
    pending: list[str] = []
    for item in removals:
        if len(item) == 1:
            pending.append(item)
            continue
        if pending:
            c = F.translate(c, "".join(pending), "")
            pending = []
        c = F.replace(c, F.lit(item), F.lit(""))
    if pending:
        c = F.translate(c, "".join(pending), "")
    return F.lower(c)


def clean_single_pass(text, alternatives=SINGLE_PASS_ALTERNATIVES) -> Column:
    """One left-to-right deletion pass, then double quotes, then lower-case."""
    c = F.regexp_replace(_col(text), single_pass_pattern(alternatives), "")
    return F.lower(F.replace(c, F.lit('"'), F.lit("")))


def words(text, space: str = UNICODE_SPACE) -> Column:
    """Maximal runs of characters outside ``space``; never an empty word."""
    return F.regexp_extract_all(_col(text), F.lit(f"[^{space}]+"), 0)


def unicode_words(text) -> Column:
    """Words split at Unicode white space (Python's str.split)."""
    return words(text, UNICODE_SPACE)


def tokenizer_words(text) -> Column:
    """Words split at space, tab, LF, CR and FF (java.util.StringTokenizer)."""
    return words(text, TOKENIZER_SPACE)


def ascii_words(text) -> Column:
    """Words split at space, tab, LF, VT, FF and CR, no empty word."""
    return words(text, ASCII_SPACE)


def split_keep_empty(text) -> Column:
    """Split at runs of ASCII white space the way Java's split("\\\\s+") does.

    An empty line gives one empty word, a line of only white space gives
    none, leading white space gives a leading empty word and trailing white
    space gives nothing.
    """
    c = _col(text)
    blank = c.rlike(rf"\A[{ASCII_SPACE}]+\z")
    trimmed = F.regexp_replace(c, rf"[{ASCII_SPACE}]+\z", "")
    return F.when(blank, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"[{ASCII_SPACE}]+", -1)
    )


def is_blank(text) -> Column:
    """True for an empty line or one made only of Unicode white space."""
    return _col(text).rlike(rf"\A[{UNICODE_SPACE}]*\z")


def cleaned_words(text) -> Column:
    """Words of a line after the ordered cleaner, empty results dropped."""
    return unicode_words(clean_ordered(text))


def single_pass_words(text) -> Column:
    """Words of a line after the single-pass cleaner, empty words kept."""
    return split_keep_empty(clean_single_pass(text))
