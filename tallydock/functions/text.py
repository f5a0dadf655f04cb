"""Text normalization for names, emails and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column) -> Column:
    """Trim surrounding spaces and apply Unicode lowercasing. Accents are preserved."""
    # Lowercase under the root collation so the result does not depend on the JVM locale.
    return F.collate(F.lower(F.collate(F.trim(text), "UNICODE")), "UTF8_BINARY")


def extract_digits(text: Column) -> Column:
    """Remove everything except ASCII digits from ``text``."""
    return F.regexp_replace(text, "[^0-9]+", "")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))
