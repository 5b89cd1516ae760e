"""Picking rows by key without moving the others: a small set of marks is broadcast instead of the keys.

A key's hash marks one bit of a table of ``WORDS`` words of 64 bits. Rows
whose bit is unmarked certainly don't have any of the keys; the few that share
a bit by chance are sorted out afterwards by an exact join or grouping. The
table never has more than ``WORDS`` rows, however many keys there are, so it
can always be broadcast, and wide rows stay in the task that reads them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20


def _word(keys: Sequence[str]) -> F.Column:
    return F.pmod(F.shiftright(F.xxhash64(*keys), 6), F.lit(WORDS))


def _bit(keys: Sequence[str]) -> F.Column:
    # Shifting by a column only takes the shift's lowest six bits.
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(*keys).bitwiseAND(63).cast("int"))


def key_marks(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The marks of all keys in ``rows``: at most ``WORDS`` rows (mark_word, mark_bits)."""
    return rows.groupBy(_word(keys).alias("mark_word")).agg(F.bit_or(_bit(keys)).alias("mark_bits"))


def split_by_marks(rows: DataFrame, marks: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that may have a marked key, and those that have none."""
    marked = F.coalesce(F.col("mark_bits").bitwiseAND(_bit(keys)) != 0, F.lit(False))
    joined = rows.withColumn("of_word", _word(keys)).join(F.broadcast(marks), F.col("of_word") == F.col("mark_word"), "left")
    return joined.where(marked).select(*rows.columns), joined.where(~marked).select(*rows.columns)


def with_keys_of(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that may have a key of ``wanted``, and few others; join the result with ``wanted`` to be exact."""
    return split_by_marks(rows, key_marks(wanted, keys), keys)[0]


def distinct_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows of one key are identical. Only rows of repeated keys are shuffled."""
    repeated = rows.groupBy(*keys).agg(F.count("*").alias("n_rows")).where("n_rows > 1")
    several, single = split_by_marks(rows, key_marks(repeated, keys), keys)
    return single.unionByName(several.dropDuplicates(list(keys)))
