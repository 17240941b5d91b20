"""Bloom filter pruning that avoids shuffling non-matching rows when joining wide rows to a small key set.

Each key sets four bits in the filter, which is broadcast as a table of its non-zero words, so the rows
never leave the JVM. The filter has a size cap and is used regardless of key count. Above roughly eight
million keys its false positive rate rises, which only adds shuffle cost: an exact join always follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from wardline.llm.bloom import FILTER_WORDS
from wardline.llm.staging import disable_broadcast

# Approximate size of a broadcast table row, as a multiple of the filter word it holds.
_ROW_OVERHEAD = 8
# This load factor gives a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4


def filter_possible_matches(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Return all rows whose integer ``column`` is in the materialized ``keys``, plus some false positives."""
    return _apply_bloom_filter(rows, keys, column, "left_semi")


def exclude_possible_matches(
    rows: DataFrame, keys: DataFrame, column: str
) -> DataFrame:
    """Return the rows that cannot match ``keys``: the complement of ``filter_possible_matches``."""
    return _apply_bloom_filter(rows, keys, column, "left_anti")


def join_suspected(
    rows: DataFrame, keys: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, left or left anti join with a materialized table, shuffling only possible matches."""
    joined = filter_possible_matches(rows, keys, column).join(
        disable_broadcast(keys), column, how
    )
    return (
        joined
        if how == "inner"
        else joined.unionByName(
            exclude_possible_matches(rows, keys, column), allowMissingColumns=True
        )
    )


def _apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, column: str, how: str
) -> DataFrame:
    n_words = 1 + min(
        keys.count() // _KEYS_PER_WORD,
        FILTER_WORDS.of(rows.sparkSession) // _ROW_OVERHEAD,
    )
    hash_expr = f"xxhash64(bigint({column}))"
    word_index_expr = f"pmod(shiftright({hash_expr}, 24), {n_words})"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    bloom_filter = keys.groupBy(expr(word_index_expr).alias("_word")).agg(
        expr(f"bit_or({mask_expr})").alias("_bits")
    )
    return rows.join(
        broadcast(bloom_filter),
        expr(f"_word = {word_index_expr} AND (~_bits & ({mask_expr})) = 0"),
        how,
    )
