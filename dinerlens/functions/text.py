"""Plain-substring text flags on case-folded review text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword lists of the review flags, matched as plain substrings of the
# lower-cased text, with no word boundaries and no negation handling.
POSITIVE_WORDS = ("excellent", "perfect", "amazing", "fantastic", "wonderful")
NEGATIVE_WORDS = ("bad", "terrible", "awful", "disappointing", "poor")
SERVICE_WORDS = ("service",)
FOOD_WORDS = ("food", "dish", "meal", "cuisine", "taste")


def fold_lower(c: Column) -> Column:
    """Lower-case text with one-to-one simple case mapping.

    Java's full mapping turns capital dotted I into two characters
    (``i`` plus a combining dot), so ``SERVİCE`` would not contain
    ``service``; mapping it to ``I`` first gives the simple mapping a SQL
    engine applies. Only texts holding that letter pay for the translation.
    """
    return F.lower(F.when(c.contains("İ"), F.translate(c, "İ", "I")).otherwise(c))


def contains_any(folded: Column, words: Iterable[str]) -> Column:
    """True when any of ``words`` is a substring; NULL text gives false."""
    hit = None
    for w in words:
        term = folded.contains(F.lit(w))
        hit = term if hit is None else (hit | term)
    return F.coalesce(hit, F.lit(False))
