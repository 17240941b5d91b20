"""Exact prefix filtering for set-similarity joins within large groups (Xiao, Wang, Lin and Yu, 2008).

Under any fixed ordering of a group's shingles, the overlap of two sets starts at their first common shingle.
For similar sets it must fall in both prefixes, and its position bounds the size of the other set. With rare
shingles first, texts that only share a template have no such shingle and are pruned in linear time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, pmod, xxhash64

from wardline.llm.batches import (
    lengths_to_offsets,
    flatten_values,
    concat_ranges,
    lengths_to_run_ids,
    list_array_from_offsets,
)
from wardline.llm.staging import store

_MEMBER_COLUMNS = ["group", "item", "label", "size"]


def find_candidate_links(members: DataFrame, threshold_percent: int) -> DataFrame:
    """Find candidate pairs with different labels in materialized ``group, blocks, item, label, size, shingles`` rows.

    Returns new groups as ``group, item, label, size, leads``. Every similar pair with different labels shares a
    group where its smaller set has ``leads`` set, so pairs in which neither has it need no comparison.
    """
    # The maximum size of a set that could be similar to this one, if this were their first common shingle.
    max_match_size = (
        f"(size - place) * {100 + threshold_percent}L DIV {threshold_percent} - size"
    )
    entries = store(_prefixes(members, threshold_percent)).selectExpr(
        *_MEMBER_COLUMNS, "posexplode(prefix) AS (place, shingle)"
    )
    entries = entries.selectExpr(
        *_MEMBER_COLUMNS[1:],
        "xxhash64(group, shingle) AS key",
        f"{max_match_size} AS largest",
    )
    entries = entries.withColumn("leads", col("largest") >= col("size"))
    buckets = entries.groupBy("key").agg(
        expr("min(item) FILTER (WHERE leads) AS group"),
        expr("min(size) FILTER (WHERE leads) AS smallest"),
        expr("min(label) < max(label) AS is_mixed"),
    )
    # Materializing the buckets lets adaptive execution split a join skewed by a very common shingle.
    candidates = entries.join(
        store(buckets.where("is_mixed AND smallest IS NOT NULL")), "key"
    ).where("largest >= smallest")
    return candidates.groupBy(*_MEMBER_COLUMNS).agg(bool_or("leads").alias("leads"))


def _prefixes(members: DataFrame, threshold_percent: int) -> DataFrame:
    """Return each set's prefix: enough of its rarest shingles that any similar set must contain one.

    Frequencies are estimated from one block per group. This affects how much is pruned, but never correctness.
    """

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            flatten_values(block["shingles"].combine_chunks())[0], return_counts=True
        )
        offsets = np.array([0, np.count_nonzero(counts > 1)])
        frequency_columns = {
            "common": list_array_from_offsets(shingles[counts > 1], offsets),
            "counts": list_array_from_offsets(counts[counts > 1], offsets),
        }
        return pa.table(
            {
                "group": block["group"][:1],
                "blocks": block["blocks"][:1],
                **frequency_columns,
            }
        )

    def extract_prefixes(block: pa.Table, frequency_table: pa.Table) -> pa.Table:
        shingles, offsets = flatten_values(block["shingles"].combine_chunks())
        common_shingles, counts = (
            np.append(flatten_values(frequency_table[name].combine_chunks())[0], 0)
            for name in ("common", "counts")
        )
        indices = np.searchsorted(common_shingles[:-1], shingles)
        sizes = np.diff(offsets)
        # Input sets are sorted and this sort is stable, so frequency ties are ordered the same way in every set.
        order = np.lexsort(
            (
                np.where(common_shingles[indices] == shingles, counts[indices], 0),
                lengths_to_run_ids(sizes),
            )
        )
        prefix_lengths = sizes * (100 - threshold_percent) // 100 + 1
        prefixes = list_array_from_offsets(
            shingles[order[concat_ranges(offsets[:-1], prefix_lengths)]],
            lengths_to_offsets(prefix_lengths),
        )
        return block.select(_MEMBER_COLUMNS).append_column("prefix", prefixes)

    salted_members = members.withColumn("block", pmod(xxhash64("item"), "blocks"))
    schema = "group long, blocks long, common array<long>, counts array<long>"
    frequencies = store(
        salted_members.where("block = 0")
        .groupBy("group")
        .applyInArrow(count_shingles, schema)
    )
    replicated_frequencies = frequencies.withColumn(
        "block", expr("explode(sequence(0L, blocks - 1))")
    ).groupBy("group", "block")
    cogrouped = salted_members.groupBy("group", "block").cogroup(replicated_frequencies)
    return cogrouped.applyInArrow(
        extract_prefixes,
        "group long, item long, label long, size int, prefix array<long>",
    )
