"""Entities found in free text: e-mail addresses, phone numbers and dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Patterns of the three entity kinds, as the business defines them.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}"
PHONE_PATTERN = r"(?<![0-9])[0-9]{11}(?![0-9])"
DATE_PATTERN = r"(?<![0-9])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9])"

ENTITY_KINDS = (("emails", "Emails", EMAIL_PATTERN), ("phones", "Phones", PHONE_PATTERN),
                ("dates", "Dates", DATE_PATTERN))


def _all_matches(text: Column, pattern: str) -> Column:
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def extract_entities(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Leftmost non-overlapping matches of each kind, in text order, repeats kept."""
    text = F.col(text_col)
    return documents.select(
        id_col, *[_all_matches(text, pat).alias(name) for name, _, pat in ENTITY_KINDS])


def entity_summary(entities: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One 'Kind: a, b' line per non-empty kind; NULL summary when every kind is empty."""
    lines = [F.when(F.size(name) > 0, F.concat(F.lit(f"{label}: "), F.array_join(name, ", ")))
             for name, label, _ in ENTITY_KINDS]
    kinds = sum((F.when(F.size(name) > 0, 1).otherwise(0) for name, _, _ in ENTITY_KINDS), F.lit(0))
    return entities.select(id_col, kinds.cast("int").alias("kinds"),
                           F.when(kinds > 0, F.concat_ws("\n", *lines)).alias("summary"))


def entity_rows(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of the entity table: id, raw text and comma-joined entities of each kind, in one projection."""
    text = F.col(text_col)
    return documents.select(F.col(id_col).alias("id"), text.alias("raw_text"),
                            *[F.array_join(_all_matches(text, pat), ", ").alias(name)
                              for name, _, pat in ENTITY_KINDS])
