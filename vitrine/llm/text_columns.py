"""Words and shingles of a text column as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than space and tab to carriage return."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def shingles_of(words: Column) -> Column:
    """A hash of each run of five words; of the whole sequence if it is shorter; none without words."""
    runs = F.greatest(F.size(words) - 4, F.signum(F.size(words)).cast("int"))
    starts = F.slice(F.sequence(F.lit(1), F.greatest(runs, F.lit(1))), F.lit(1), runs)
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, 5)))
