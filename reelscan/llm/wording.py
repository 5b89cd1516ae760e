"""Words of texts as DataFrame expressions, without Python workers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def with_words(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add ``words``: runs of a-z, 0-9 and non-ASCII characters, after A-Z are lower-cased; null texts have none."""
    parts = rows.withColumn("parts", F.split(F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _UPPER.lower()), _SEPARATORS))
    lead = (F.get("parts", F.lit(0)) == "").cast("int")
    tail = (F.get("parts", F.size("parts") - 1) == "").cast("int")
    return parts.withColumn("words", F.slice("parts", lead + 1, F.greatest(F.size("parts") - lead - tail, F.lit(0)))).drop("parts")


def word_at(words: str, place: Column) -> Column:
    """The word at a place counted from 0, null outside the text."""
    return F.get(F.col(words), place)


def word_places(words: str = "words") -> Column:
    """One row per word: its place, from 0."""
    return F.explode(F.sequence(F.lit(0), F.size(words) - 1))
