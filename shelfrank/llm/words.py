"""What counts as a word: a run of characters other than ASCII white space."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

# Finds the words of a text inside Python tasks.
WORD = re.compile(NOT_SPACE + "+")

# Lower-cases A-Z and leaves every other letter alone.
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def words(text: str | Column) -> Column:
    """The words of a text, in order; none for a NULL text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(c, F.lit("")), SPACE + "+"), "")


def word_count(text: str | Column) -> Column:
    """Number of words in a text as a long; 0 for NULL."""
    return F.size(words(text)).cast("long")
