"""Mix sources to target weights by sampling whole documents to fit each source's word budget."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    floor,
    inline,
    least,
    lit,
    regexp_count,
    row_number,
    struct,
    when,
)

from wardline.functions.draws import uniform
from wardline.llm.quality import WORD_PATTERN
from wardline.llm.staging import (
    disable_broadcast,
    deduplicate_by_id,
    store,
    text_or_empty,
)
from wardline.llm.subset_sum import MAX_RESERVE, fit_budget
from wardline.operators.ranking import number_in_order
from wardline.settings import get_shuffle_partitions

_QUOTAS = (
    "origin string, size long, source_size long, target double, epochs long, quota long"
)


@dataclass(frozen=True)
class Recipe:
    """Configuration for each source's contribution to the mix."""

    # Assigned round-robin to the sources in code point order, with the null source last.
    weights: Sequence[float] = (5, 2, 1)
    # Size of the mix as a fraction of the total word count.
    budget_share: float = 1.0
    # Caps each source at this multiple of its size. Any shortfall is redistributed to the others by weight.
    max_epochs: int = 3
    seed: int = 0
    # Maximum words of a source's budget handled by the knapsack solver, at about 30 bytes of task memory each.
    max_reserve: int = MAX_RESERVE

    def __post_init__(self) -> None:
        if (
            not self.weights
            or min(self.weights) <= 0
            or self.budget_share < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "weights and max_epochs must be positive, and budget_share not negative"
            )


def plan_mix(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """Return the sampling plan: ``doc_id, size, source_size, target, taken, copies`` per document, with sizes in words.

    Each source is repeated for as many full epochs as fit its target. To fill the remainder, documents
    are counted by exact size, a bounded knapsack decides how many of each size get an extra copy, and
    they are picked in seeded random order, with ties broken by id. The result is independent of row
    order and partitioning.

    A null text has zero words. Zero-word documents are included only in full epochs, and never if their
    source has no words. Long documents are included whole or not at all, even if the source then misses
    its target. Null is treated as a separate source. Null and duplicate ids are handled as in
    ``deduplicate_by_id``. Other columns are ignored, and empty input returns an empty result.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
    # Non-null join key that preserves the source sort order, with nulls last.
    source_key = coalesce(concat(lit("+"), col("source").cast("string")), lit("-"))
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = store(
        docs.select("doc_id", source_key.alias("origin"), word_count.alias("size"))
    )

    # One row per source and distinct size, so each source has at most about sqrt(2 * its word count) rows.
    histogram = store(doc_sizes.groupBy("origin", "size").count())
    by_source = histogram.join(
        _allocate_word_budgets(histogram, recipe), "origin"
    ).groupBy("origin")
    quotas = store(
        by_source.applyInArrow(
            lambda sizes: _compute_source_quotas(sizes, recipe), _QUOTAS
        )
    )

    n_copies = col("epochs") + (col("place") <= col("quota")).cast("long")
    return _with_quota_and_rank(doc_sizes, quotas, recipe.seed).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (n_copies * col("size")).alias("taken"),
        n_copies.alias("copies"),
    )


def mix_sources(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """Return the mixed dataset, with all columns, repeating each document as specified by ``plan_mix``."""
    docs = deduplicate_by_id(docs)
    copy_counts = plan_mix(docs, recipe).where("copies > 0").select("doc_id", "copies")
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        disable_broadcast(store(copy_counts)), "doc_id"
    )
    return rows.select(inline(array_repeat("row", col("copies").cast("int"))))


def _allocate_word_budgets(histogram: DataFrame, recipe: Recipe) -> DataFrame:
    """Allocate by water-filling: raise the words per unit of weight until uncapped sources fill the remaining budget."""
    sources = store(
        histogram.groupBy("origin").agg(
            F.sum(col("size") * col("count")).alias("source_size")
        )
    )
    weight = lit([float(weight) for weight in recipe.weights])[
        col("position") % len(recipe.weights)
    ]
    sources = store(
        number_in_order(sources, ["origin"]).select(
            "origin", "source_size", weight.alias("weight")
        )
    )

    cap = recipe.max_epochs * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * col("weight")
        remaining_budget = recipe.budget_share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            remaining_budget / F.sum(when(~is_capped, col("weight")))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "origin",
                "source_size",
                least(words_per_weight * col("weight"), cap).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _compute_source_quotas(sizes: pa.Table, recipe: Recipe) -> pa.Table:
    sizes = sizes.sort_by("size")
    source_size = sizes["source_size"][0].as_py()
    target = sizes["target"][0].as_py()
    epochs, budget = divmod(round(target), max(source_size, 1))
    quotas = fit_budget(
        sizes["size"].to_numpy(),
        sizes["count"].to_numpy(),
        budget,
        recipe.seed,
        recipe.max_reserve,
    )
    result = sizes.select(["origin", "size", "source_size", "target"])
    return result.append_column(
        "epochs", pa.array(np.full(len(sizes), epochs))
    ).append_column("quota", pa.array(quotas))


def _with_quota_and_rank(
    doc_sizes: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Add the quota and ``place``, each document's 1-based rank within its source and size.

    The random draws are bucketed by range so that ranking a very common size is spread across many tasks.
    """
    with_draw = doc_sizes.withColumn("draw", uniform(seed, "mix", "doc_id"))
    bucketed = with_draw.withColumn(
        "slice", floor(col("draw") * get_shuffle_partitions(doc_sizes.sparkSession))
    )
    bucket_keys = ["origin", "size", "slice"]
    rank_offset = F.sum("count").over(
        Window.partitionBy("origin", "size").orderBy("slice")
    ) - col("count")
    buckets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, rank_offset.alias("before"))
        .join(quotas, ["origin", "size"])
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("draw", "doc_id")
    )
    return bucketed.join(buckets, bucket_keys).withColumn(
        "place", col("before") + rank_in_bucket
    )
